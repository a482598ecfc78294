"""Periodic runs, whitening and text likelihoods against plain versions of themselves, on small made-up rows."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from harbormaster.llm import hidden_markov, periodic_runs, whitening


def runs_by_trial(words, least):
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and len(run) >= max(least, 3 * period) and not smaller:
                found.append([start, len(run), period])
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_trial_of_all_periods():
    pick = random.Random(4)
    for _ in range(300):
        texts = [[w for _ in range(pick.randint(0, 5)) for w in pick.choices(range(3), k=pick.randint(1, 9)) * pick.randint(1, 7)]
                 for _ in range(pick.randint(1, 4))]
        least, want, before = pick.choice((3, 24)), [], 0
        for text in texts:
            want += [[start + before, *rest] for start, *rest in runs_by_trial(text, least)]
            before += len(text)
        words = np.array([w for text in texts for w in text], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        assert periodic_runs.word_runs(words, owner, least).tolist() == want


def test_collapsed_texts(spark):
    docs = spark.createDataFrame(
        [(1, "so " + "ha ho\n" * 20 + "end", 0), (2, "a b " * 11, 0), (2, "a b " * 11, 0), (3, None, 0), (4, "", 0), (5, " \t ", 0),
         (None, "x " * 24, 0), (6, "long " * 200_000, 0)], "doc_id bigint, text string, runs int")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, [(1, 40, 2)], "so ha ho end"), (2, [], " ".join("ab" * 11)), (2, [], " ".join("ab" * 11)), (3, [], ""), (4, [], ""), (5, [], ""),
        (None, [(0, 24, 1)], "x"), (6, [(0, 200_000, 1)], "long")], key=str)
    summary = {r.doc_id: r for r in periodic_runs.run_summary(docs).collect()}
    assert (summary[1].start, summary[1].length, summary[1].period, summary[1].exponent_milli) == (1, 40, 2, 20_000)
    assert summary[3].start is None and summary[3].n_runs == 0 and summary[3].runs_sha256 == summary[3].collapsed_sha256
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 1 << 35])
def test_bitwise_products_are_exact(size):
    x = np.random.default_rng(2).integers(-size, size, (130, 4))
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert sums == exact.sum(0).tolist()
    assert products == [(exact[:, i] * exact[:, j]).sum() for i in range(4) for j in range(i, 4)]


def test_whitened_vectors(spark, tmp_path):
    """Odd rows among the vectors: missing, short and endless ones, and one vector twice."""
    entries = np.random.default_rng(1).standard_normal((400, 12)) * np.arange(1, 13)
    entries[399] = entries[398]
    rows = [(k, v.tolist()) for k, v in enumerate(entries)]
    odd = [(500, None), (501, [1.0, None] * 6), (502, [math.inf] * 12), (503, [math.nan] * 12), (504, [1.0]), (505, [])]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    x = np.floor(1024 * entries).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    top = np.argsort(-values)[:8]
    white = (x - x.mean(0)) @ directions[:, top] / np.sqrt(values[top])
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    found = whitening.whitened_components(spark, str(tmp_path)).collect()
    assert len(found) == 3200 and {r.n for r in found} == {400}
    for r in found:
        assert abs(abs(r.whitened) - abs(white[r.vec_id, r.component - 1])) < 1e-8 and r.deviation == deviation[r.vec_id]
        assert abs(r.explained - values[top][r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_nothing_to_whiten(spark, tmp_path):
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0])] * 3), ("null", [(1, None)])):
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_components(spark, str(tmp_path / name)).count() == 0


def test_gain_sums_over_all_sequences_of_states():
    pick = np.random.default_rng(0)
    model = hidden_markov.States(np.array([0.2, 0.8]), np.array([[0.9, 0.1], [0.3, 0.7]]), pick.uniform(0.1, 3, (hidden_markov.CLASSES, 2)))
    tokens = pick.integers(0, hidden_markov.CLASSES, 9).astype(np.uint16)
    total = 0.0
    for path in product(range(2), repeat=9):
        steps = math.prod(model.step[a, b] for a, b in zip(path, path[1:]))
        total += model.start[path[0]] * steps * math.prod(model.emit[w, s] for w, s in zip(tokens, path))
    assert abs(hidden_markov.state_gain(tokens, np.array([0, 9]), model)[0] - math.log10(total)) < 1e-12


def test_gain_of_long_texts_equals_word_by_word_recursion():
    pick = np.random.default_rng(0)
    model = hidden_markov.States(np.array([0.2, 0.8]), np.array([[0.9, 0.1], [0.3, 0.7]]), pick.uniform(0.1, 3, (hidden_markov.CLASSES, 2)))
    first = np.array([0, 1, 300, 428, 1500])
    tokens = pick.integers(0, hidden_markov.CLASSES, 1500).astype(np.uint16)
    for gain, start, end in zip(hidden_markov.state_gain(tokens, first, model), first, first[1:]):
        reached, total = model.start, 0.0
        for k, word in enumerate(tokens[start:end]):
            reached = (reached @ model.step if k else reached) * model.emit[word]
            total += math.log10(reached.sum())
            reached = reached / reached.sum()
        assert abs(gain - total) < 1e-9


def test_baum_welch_counts_equal_those_over_all_paths():
    pick = np.random.default_rng(3)
    model = hidden_markov.States(np.array([0.4, 0.6]), np.array([[0.5, 0.5], [0.2, 0.8]]), pick.uniform(0.1, 3, (hidden_markov.CLASSES, 2)))
    tokens, starts, steps = np.array([5, 7, 5, 9], np.uint16), np.zeros(2), np.zeros((2, 2))
    paths = {}
    for path in product(range(2), repeat=4):
        paths[path] = model.start[path[0]] * math.prod(model.step[a, b] for a, b in zip(path, path[1:])) * math.prod(
            model.emit[w, s] for w, s in zip(tokens, path))
    for path, weight in paths.items():
        share = weight / sum(paths.values())
        starts[path[0]] += share
        for a, b in zip(path, path[1:]):
            steps[a, b] += share
    found = hidden_markov.expected_counts(tokens, np.array([0, 4]), model)
    assert np.allclose(found[0], starts) and np.allclose(found[1], steps) and np.isclose(found[2].sum(), 4)


def test_likelihoods_of_texts(spark, monkeypatch):
    """Two made-up languages; most words are too rare for the list of frequent ones."""
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 20)
    pick, rows = random.Random(7), []
    for k in range(300):
        letters = "abcd" if k % 2 else "wxyz"
        rows.append((k, " ".join("".join(pick.choices(letters, k=pick.randint(1, 3))) for _ in range(60)), k % 7 == 2))
    rows += [(300, None, False), (301, "", True), (302, "Unheard-of WORDS " * 3, True), (303, "a" * 300 + " b", False), (303, "a" * 300 + " b", False)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held boolean").withColumn("n", F.lit(0))
    found = {r.doc_id: r for r in hidden_markov.score_texts(docs, ~F.col("held")).collect()}
    words = {k: [*(text or "").lower().split(), ""] for k, text, _ in rows}
    seen = Counter(w for k, _, held in rows if not held for w in words[k])
    total = sum(seen.values())
    for k, tokens in words.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert abs(found[k].base_score - base) < 1e-8 and found[k].score < 0
    held = [k for k, _, h in rows[:300] if h]
    assert sum(found[k].score for k in held) > sum(found[k].base_score for k in held) + 5 * len(held)


def test_likelihoods_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    assert hidden_markov.score_texts(docs.limit(0), F.lit(True)).count() == 0
    found = hidden_markov.score_texts(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in found] == [(0, 0, 0.0)] * 2 and all(-20 < r.score < 0 for r in found)
