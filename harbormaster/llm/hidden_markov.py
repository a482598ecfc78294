"""A hidden Markov language model: how likely a text is, word by word, given what a corpus reads like.

Every word belongs to a class: each of the most frequent words has its own, the others share classes
by hash. A hidden state emits classes, and a class its words by their counts in the corpus. The
states are trained with Baum-Welch: each round, tasks add up expected counts over their texts, and
Spark sums them by class. Number of states and classes are fixed, so the model has a bounded size;
the table of word counts grows with the corpus and is only ever joined.

The probability of a text sums over all sequences of states. The forward recursion is linear, so
stretches of a text become small matrices side by side, whose product is exactly the recursion over the whole text.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.texts import id_remainder, read_documents, split_words, text_blocks
from harbormaster.settings import shared_root

# The most frequent words, whose counts every task knows; at most so many, each of at most so many bytes.
FREQUENT_WORDS = 1 << 18
FREQUENT_BYTES = 64
OWN_CLASSES = 49_152
SHARED_CLASSES = 16_384
CLASSES = OWN_CLASSES + SHARED_CLASSES

STATES = 8
ROUNDS = 8
# Words of a text that are handled one after another; stretches are handled side by side.
STRETCH = 128
BLOCK_BYTES = 1 << 22


def text_tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct words of a block of texts, the number of each token's word, and each text's first token.

    Words are white-space separated, with A to Z in lower case. The empty word ends each text.
    """
    for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
        words, first = split_words(data + np.uint8(32) * (data - np.uint8(65) < 26), offsets)
        coded = words.cast(pa.binary()).dictionary_encode()
        ends = len(coded.dictionary)
        yield (pa.concat_arrays([coded.dictionary, pa.array([b""])]),
               np.insert(coded.indices.to_numpy(), first[1:], ends), first + np.arange(len(first)))


def count_words(docs: DataFrame) -> DataFrame:
    """Columns word (binary) and n: how often each word occurs, the empty word for the ends of texts."""
    def count(batches):
        for batch in batches:
            for words, tokens, _ in text_tokens(batch.column("text")):
                yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(tokens, minlength=len(words)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n bigint").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Word counts of a corpus: all in all, of the frequent words, and of the words of each class."""

    tokens: int
    distinct: int
    least: int
    words: pa.Array
    counts: np.ndarray
    class_sizes: np.ndarray

    def classes_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class, and its count where it is frequent, else -1."""
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        classes, others = place.astype(np.uint16), np.flatnonzero((place < 0) | (place >= OWN_CLASSES))
        hashes = np.fromiter(map(zlib.crc32, words.take(pa.array(others)).to_pylist()), np.uint32, len(others))
        classes[others] = OWN_CLASSES + hashes % SHARED_CLASSES
        return classes, np.append(self.counts, -1)[place]


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Frequent words and class sizes from a table of word counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.octet_length("word") <= FREQUENT_BYTES)
    # Counts are compared by their eight leading bits, which have few different values.
    low = F.greatest(F.floor(F.log2("n")) - 7, F.lit(0)).cast("int")
    rounded = F.call_function("shiftleft", F.call_function("shiftright", F.col("n"), low), low)
    held, least = 0, 1
    for row in sorted(frequent.groupBy(rounded.alias("n")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row.n
    else:
        least = 1
    known = frequent.where(F.col("n") >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = known["word"].combine_chunks().cast(pa.binary()), known["n"].to_numpy()
    shared = counts.groupBy((F.crc32("word") % SHARED_CLASSES).alias("k")).agg(F.sum(F.col("n") + 1).alias("size")).toArrow()
    sizes = np.zeros(CLASSES, np.int64)
    sizes[OWN_CLASSES:] = 1  # for words that the corpus lacks
    sizes[OWN_CLASSES + shared["k"].to_numpy()] += shared["size"].to_numpy()
    own = n[:OWN_CLASSES] + 1
    sizes[: len(own)] = own
    np.subtract.at(sizes, [OWN_CLASSES + zlib.crc32(w) % SHARED_CLASSES for w in words[:OWN_CLASSES].to_pylist()], own)
    return Vocabulary(int(total[0]), int(total[1]), int(least), words, n, sizes)


ENCODED = ("row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, count_log double, "
           "classes binary, rare array<binary>")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as classes of two bytes, with what its frequent words add to its scores, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            done = 0
            for words, tokens, first in text_tokens(batch.column("text")):
                classes, counts = shared.value.classes_of(words)
                starts, n = first[:-1], np.diff(first)
                here = batch.slice(done, len(n))
                known, rare = (counts >= 0)[tokens], np.flatnonzero((counts < 0)[tokens])
                logs = np.log10(np.maximum(counts, 0) + 1.0)[tokens]
                coded = classes[tokens].view(np.uint8)
                texts = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(coded)])
                others = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), words.take(pa.array(tokens[rare])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(n))), here.column("doc_id"), here.column("training"), pa.array(n),
                     pa.array(np.add.reduceat(known.astype(np.int64), starts)), pa.array(np.add.reduceat(logs, starts)), texts, others],
                    ["row", "doc_id", "training", "n_tokens", "n_known", "count_log", "classes", "rare"])
                done, row = done + len(n), row + len(n)

    return docs.select(F.col("doc_id").cast("long"), "text", "training").mapInArrow(encode, ENCODED)


@dataclass(frozen=True)
class States:
    """Start and transition probabilities, and how much likelier each state emits a class than the corpus as a whole."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def class_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of some texts in a row, and each text's first, in blocks of bounded size."""
    for _, _, data, offsets in text_blocks(column, BLOCK_BYTES // 4):
        yield np.frombuffer(data.tobytes(), np.uint16), offsets // 2


def stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token, length and number within its text of each stretch, longest stretches first."""
    lengths = np.diff(first)
    parts = -(-lengths // STRETCH)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first[:-1], parts) + number * STRETCH
    size = np.minimum(np.repeat(first[1:], parts) - start, STRETCH)
    order = np.argsort(-size, kind="stable")
    return start[order], size[order], number[order]


def expected_counts(tokens: np.ndarray, first: np.ndarray, model: States) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of each state, every stretch taken as a sequence of its own."""
    start, size, _ = stretches(first)
    going = np.searchsorted(-size, -np.arange(size[0]), "left")
    ahead, scales, seen = [], [], []
    for t, m in enumerate(going):
        seen.append(tokens[start[:m] + t])
        emit = model.emit[seen[t]]
        a = emit * (ahead[-1][:m] @ model.step if t else model.start)
        scales.append(a.sum(1, keepdims=True))
        ahead.append(a / scales[t])
    steps, back, states = np.zeros_like(model.step, float), np.ones_like(ahead[-1]), [ahead[-1]]
    for t in range(len(going) - 2, -1, -1):
        m = going[t + 1]
        later = model.emit[seen[t + 1]] * back / scales[t + 1]
        steps += ahead[t][:m].T @ later
        back = np.ones_like(ahead[t])
        back[:m] = later @ model.step.T
        states.append(ahead[t] * back)
    seen, where = np.concatenate(seen[::-1]), np.concatenate(states)
    emitted = np.stack([np.bincount(seen, where[:, k], CLASSES) for k in range(where.shape[1])], 1)
    return states[-1].sum(0, dtype=float), steps * model.step, emitted


def train_states(encoded: DataFrame, class_sizes: np.ndarray, states: int = STATES, rounds: int = ROUNDS, seed: int = 1) -> States:
    """Baum-Welch over the column ``classes`` of all rows, from a seeded random start.

    A state is drawn towards the corpus as a whole by as many tokens as it has classes, which makes no class
    impossible and keeps states from learning small corpora by heart.
    """
    spark, share = encoded.sparkSession, class_sizes / class_sizes.sum()
    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    start, emitted = np.ones(states), np.random.default_rng(seed).exponential(share[:, None], (CLASSES, states))
    names = [f"s{k}" for k in range(states)]
    for turn in range(rounds + 1):
        if turn:
            emitted = emitted + np.maximum(np.minimum(emitted, 1).sum(0), 1) * share[:, None]
        ratio = np.divide(emitted / emitted.sum(0), share[:, None], out=np.ones_like(emitted), where=share[:, None] > 0)
        model = States(*(x.astype(np.float32) for x in (start / start.sum(), step / step.sum(1, keepdims=True), ratio)))
        if turn == rounds:
            return model
        shared = spark.sparkContext.broadcast(model)

        def expect(batches):
            total = np.zeros((CLASSES + states + 1, states))
            for batch in batches:
                for tokens, first in class_blocks(batch.column("classes")):
                    found = expected_counts(tokens, first, shared.value)
                    total += np.concatenate([found[2], found[1], found[0][None]])
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *total[used].astype(np.float32).T], ["k", *names])

        schema = "k int, " + ", ".join(f"{s} float" for s in names)
        sums = encoded.select("classes").mapInArrow(expect, schema).groupBy("k").agg(*[F.sum(s).alias(s) for s in names]).toArrow()
        total = np.zeros((CLASSES + states + 1, states))
        total[sums["k"].to_numpy()] = np.stack([sums[s].to_numpy() for s in names], 1)
        emitted, step, start = total[:CLASSES], total[CLASSES:-1] + 0.01, total[-1] + 0.01
        shared.unpersist()


def state_gain(tokens: np.ndarray, first: np.ndarray, model: States) -> np.ndarray:
    """log10 of how much likelier each text's classes are under the model than by their shares alone."""
    start, size, number = stretches(first)
    text, states = np.searchsorted(first, start, "right") - 1, len(model.start)
    step, logs = model.step.astype(float), np.zeros(len(start))
    product = np.where((number == 0)[:, None, None], np.eye(states), step)
    for t in range(size[0]):
        m = int(np.searchsorted(-size, -t, "left"))
        if t:
            product[:m] = (product[:m].reshape(-1, states) @ step).reshape(m, states, states)
        product[:m] *= model.emit[tokens[start[:m] + t]][:, None]
        if t % 16 == 15 or t == size[0] - 1:
            scale = product.max((1, 2))
            product /= scale[:, None, None]
            logs += np.log10(scale)
    gain, reached = np.bincount(text, logs, len(first) - 1), np.tile(model.start.astype(float), (len(first) - 1, 1))
    order = np.argsort(number, kind="stable")
    for turn in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        passed = np.einsum("nk,nkj->nj", reached[text[turn]], product[turn])
        gain[text[turn]] += np.log10(passed.sum(1))
        reached[text[turn]] = passed / passed.sum(1, keepdims=True)
    return gain


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the texts for which ``training`` is true.

    Columns doc_id, n_tokens, n_known (tokens that the training texts hold), train_tokens, base_score (log10
    probability by word counts alone) and score (by the hidden Markov model). A null or empty text is a mere end.
    Repeated rows count each time and have equal scores; other columns are ignored. A text is read whole, in
    memory of about 20 times its size for a moment.
    """
    spark, home = docs.sparkSession, f"{shared_root(docs.sparkSession)}/word-states-{uuid.uuid4().hex}"
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    count_words(docs.where("training")).write.parquet(f"{home}/counts")
    counts = spark.read.schema("word binary, n bigint").parquet(f"{home}/counts")
    vocabulary = read_vocabulary(counts)
    encode_texts(docs, vocabulary).write.parquet(f"{home}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{home}/encoded")
    model = spark.sparkContext.broadcast(train_states(encoded.where("training"), vocabulary.class_sizes))

    def gains(batches):
        for batch in batches:
            found = [state_gain(*block, model.value) for block in class_blocks(batch.column("classes"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *found]))], [*batch.schema.names[:-1], "gain"])

    columns = ["row", "doc_id", "n_tokens", "n_known", "count_log"]
    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, count_log double, gain double"
    scored = encoded.select(*columns, "classes").mapInArrow(gains, schema)
    unusual = counts.where((F.col("n") < vocabulary.least) | (F.octet_length("word") > FREQUENT_BYTES))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(unusual, "word").groupBy("row")
            .agg(F.count("*").alias("also_known"), F.sum(F.log10(F.col("n") + 1)).alias("also_log")))
    logs = F.col("count_log") + F.coalesce("also_log", F.lit(0.0))

    def all_words(extra: int) -> Column:
        return F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.distinct + extra)))

    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (logs - all_words(1)).alias("base_score"),
        (F.col("gain") + logs - all_words(SHARED_CLASSES)).alias("score"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by their ids, is held out from training."""
    held_out = id_remainder("doc_id", 7) == 2
    scores = score_texts(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
