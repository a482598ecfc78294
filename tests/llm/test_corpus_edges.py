"""Odd tables, scripts and sizes for the corpus operators, and the pipeline from end to end; all texts are made up."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from harbormaster.llm import decontamination, jaccard_join, language_id, line_chunks, nearest_neighbours, sharding, token_store

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=80, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(words))


def test_no_languages_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, None, None, "s", 0)], DOCS)
    for rows in (docs, docs.limit(0)):
        find = language_id.language_of(language_id.train_context_trees(language_id.sample_texts(rows)), spark)
        assert {r.p.lang_pred for r in rows.select(find("text").alias("p")).collect()} <= {"und"}


def test_every_row_twice_still_finds_twenty_neighbours(spark):
    vectors = np.random.default_rng(8).standard_normal((300, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] * 2, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 15 and all(len(x) == 20 for x in found.values())


def test_near_copies_in_a_script_without_spaces(spark):
    rows = []
    for k in range(20):
        text = "".join(random.Random(k).choices([chr(c) for c in range(0x4E00, 0x5200)], k=200))
        rows += [(k, text), (100 + k, text[:90] + "中" + text[91:])]
    found = {r.doc_id: r.class_id for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[100 + k] == found[k] == k for k in range(20))


def test_words_ignore_the_case_of_latin_letters_only():
    texts = pa.array(["Émile ÀLA", "émile àla", "Ж Р", "ж р", "中文 one", "中 文 one"])
    words, counts = jaccard_join.word_hashes(*_bytes(texts))
    parts = np.split(words, np.cumsum(counts)[:-1])
    assert (parts[0] == parts[1]).all() and not (parts[2] == parts[3]).any() and (parts[4] == parts[5]).all()


def _bytes(texts):
    encoded = [t.encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def test_links_equal_all_pairs(spark):
    """Copies with more and more words replaced, against every pair compared."""
    rows = []
    for k in range(12):
        words = prose(k, 100).split()
        for changes in range(8):
            edited = words[:]
            for at in random.Random(changes).sample(range(100), changes):
                edited[at] = f"new{changes}"
            rows.append((10 * k + changes, " ".join(edited)))
    sets = {i: {tuple(text.split()[j : j + 5]) for j in range(96)} for i, text in rows}
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.n_links for r in found.collect()} == links


def test_short_benchmark_items_count_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Twenty characters ok"), (2, "cat"), (3, ""), (4, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "so twenty  characters OK, yes"), (2, "concatenate"), (3, "twenty characters oklahoma"), (4, "a cat.")],
                                 "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 1, 0), (4, 2, 0)}


def test_edits_equal_a_full_table():
    pick = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(pick.choices("abc", k=pick.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            before, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != d)))
        assert decontamination.fewest_edits(pattern, text) == min(row)


def test_closing_braces_stay(spark):
    code = [f"int f{k}(int x) {{\n  if (x > {k}) {{\n    x += {k};\n  }}\n}}\n" for k in range(3)]
    docs = spark.createDataFrame([(k, text, "c", "s", 0) for k, text in enumerate(code)], DOCS)
    assert [r.text for r in line_chunks.drop_repeated_lines(docs).orderBy("doc_id").collect()] == code


def test_clashing_column_names(spark):
    text = "\n".join(prose(k, 9) for k in range(5))
    docs = spark.createDataFrame([(1, text, 7, 8), (2, text, 7, 8), (3, "alone", 7, 8)], "doc_id bigint, text string, _added0 int, _ADDED1 int")
    found = line_chunks.drop_repeated_lines(docs)
    assert found.columns == docs.columns and {tuple(r)[2:] for r in found.collect()} == {(7, 8)} and found.count() == 2


@pytest.mark.parametrize("shards", [3, 20])
def test_any_number_of_shards_keeps_every_row(spark, tmp_path, shards):
    """Shards that are even already give and take nothing, and are not rewritten."""
    docs = spark.createDataFrame([(k, "x" * 99, k % shards) for k in range(40 * shards)], "doc_id bigint, text string, old int")
    written = sharding.write_shards(sharding.reshard(docs, F.col("old"), shards), str(tmp_path / "shards"))
    rows = written.collect()
    assert sorted(r.doc_id for r in rows) == [*range(40 * shards)] and len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_words_and_separators_as_the_tokenizer_has_them():
    encoder, pick = token_store.WordEncoder(token_store.default_tokenizer(), 500), random.Random(3)
    texts = ["a\x1cb", "<|ENDOFTEXT|> <|endoftext|>", None, "\x1f", ""]
    texts += ["".join(pick.choices("aAbé. ,\x1c\x1d\n\t　漢Éİß'x-", k=pick.randint(0, 40))) for _ in range(3000)]
    ids, counts = encoder.encode(pa.array(texts))
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [*map(len, want)] and ids.tolist() == [i for one in want for i in one]


def write_tables(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tmp_path):
    item, passage = prose("item", 20), "\n".join(prose(f"p{k}", 12) for k in range(3))
    own = {k: prose(k, 120) for k in range(40)}
    rows = [(k, text, "aa", "s", len(text)) for k, text in own.items()]
    rows += [(100, own[0], "aa", "s", 0), (101, own[1].replace(own[1].split()[60], "changed"), "aa", "s", 0), (102, own[2] + " x " + item, "aa", "s", 0),
             (103, prose(103) + "\n" + passage, "aa", "s", 0), (104, prose(104) + "\n" + passage, "aa", "s", 0), (105, "", "aa", "s", 0),
             (106, None, "aa", "s", 0), (107, "12 34", "aa", "s", 0), (108, prose(108) + " " + item, "aa", "s", 0)]
    folder = write_tables(spark, tmp_path, rows, [(1, item)])
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {*own, 103, 104}


def test_pipeline_of_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0


def test_leaks_equal_a_search_of_every_item_in_every_text(spark):
    """Items that begin alike, tiny ones, edits at every piece, texts longer than a block, repeated rows and null ids."""
    pick, head = random.Random(11), prose("head", 6)
    items = [(k, f"{head} {prose(f'own {k}', 10 + k)}") for k in range(12)] + [(50, "cat"), (51, "Ünï çödé"), (52, "漢字" * 30), (53, prose("rate", 4)[:39]), (None, prose("no id", 15))]
    texts = [head, "a Cat.", "concatenate cat", "ünï  ÇÖDÉ!", "x" + "漢字" * 30, items[-2][1] + "s", items[-1][1], "", None, "cat " * 3000]
    for _, item in items[:12]:
        edited = list(item)
        for k in pick.sample(range(len(item)), pick.randint(0, len(item) // 14)):
            edited[k] = pick.choice(["", "#", edited[k] + "+"])
        texts.append(prose(item, 30) + " " + "".join(edited) + " " + prose(item + "b", 30))
    rows = [(k, t) for k, t in enumerate(texts)] + [(0, head), (None, items[3][1]), (None, items[4][1]), (3, texts[3])]
    want = []
    for doc_id, text in rows:
        for item_id, item in items:
            text, item = decontamination.plain(text or ""), decontamination.plain(item)
            if len(item) < decontamination.LEAST_CHARACTERS:
                found = 0 if any(text.startswith(item, s) and decontamination.stands_alone(text, s, s + len(item)) for s in range(len(text))) else None
            else:
                found = edits if (edits := decontamination.fewest_edits(item, text)) <= len(item) * decontamination.ERROR_RATE else None
            want += [(doc_id, item_id, found)] if found is not None else []
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items * 2, "item_id bigint, text string")
    got = [(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert len(want) > 15 and sorted(got, key=str) == sorted(want, key=str)
    named = docs.selectExpr("*", "1 AS _added0", "2 AS row")
    clean = decontamination.without_leaks(named, benchmark)
    leaky = {(d, t) for d, t in rows if any(w[0] == d for w in want) and d is not None}
    assert clean.columns == named.columns
    assert sorted((r.doc_id for r in clean.collect()), key=str) == sorted((d for d, t in rows if d is not None and (d, t) not in leaky), key=str)


def test_pieces_are_found_across_blocks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 500)
    item, text = prose("far", 20), prose("long", 2000)
    for at in (0, 490, 499, 501, 5000, len(text)):
        held = text[:at] + " " + item + " " + text[at:]
        filtered = next(decontamination.list_hits([one_row(held)], Shared(spark, item)))
        assert len(filtered.column("hits")[0]) >= decontamination.edit_budget(item, decontamination.ERROR_RATE) + 1


def one_row(text):
    return pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text], "row": [1]})


class Shared:
    """Stands in for a broadcast filter of one item's pieces."""

    def __init__(self, spark, item):
        rows = decontamination.list_pieces([pa.RecordBatch.from_pydict({"item": [1], "body": [item]})], decontamination.ERROR_RATE)
        self.value = decontamination.PieceFilter(spark.createDataFrame(next(rows).to_pandas()))


def test_few_copies_of_vectors_are_held_at_once():
    batch = pa.RecordBatch.from_pydict({"vec_id": list(range(10_000))})
    for copies in (0, 8, 3000, 10**6):
        parts = list(nearest_neighbours.slices(batch, copies))
        assert pa.Table.from_batches(parts).column("vec_id").to_pylist() == list(range(10_000))
        assert all(part.num_rows == 1 or part.num_rows * copies <= nearest_neighbours.SENT_ROWS for part in parts)
