"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes. A byte that was
seen after a context costs -log2 of its share there; a byte that was not costs the
context's escape, then its cost after the next shorter context, down to a uniform
byte. The counts are frozen after training, so a text's code length in a language is
a sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbormaster.llm.texts import id_remainder, read_documents, text_blocks

ORDER = 3
# The training sample: at most so many texts and bytes of each language.
TEXTS_PER_LANGUAGE = 400
BYTES_PER_LANGUAGE = 2_000_000
# A text gives at most this share of those bytes, from its start, so a long one leaves room for others.
LARGEST_SHARE = 0.1
# A context keeps its own counts once it was seen so often.
LEAST_SEEN = 4
UNDETERMINED = "und"


@dataclass(frozen=True)
class ContextTrees:
    """Frozen context trees of all languages over one alphabet of folded bytes."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # byte -> symbol; 0 is any byte not seen in training
    longest: np.ndarray  # code of the last ORDER symbols -> node of the longest known context
    bits: np.ndarray  # [node * symbols + next symbol, language] -> bits

    @property
    def size(self) -> int:
        return int(self.symbols.max()) + 1

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language; a text starts after a run of spaces."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            return total
        text = self.symbols[data]
        starts, space = offsets[filled], self.symbols[32]
        context = np.zeros(len(text), np.int32)
        for back in range(ORDER, 0, -1):
            before = np.full(len(text), space, np.int32)
            before[back:] = text[:-back]
            for ahead in range(back):
                at = starts + ahead
                before[at[at < len(text)]] = space
            context = context * self.size + before
        bits = self.bits[self.longest[context] * self.size + text]
        total[filled] = np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
        return total


def folded_bytes() -> np.ndarray:
    """Fold case, digits and white space byte by byte, so a shouted text reads as a quiet one."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    fold[0x80:0x9F] += 32  # second byte of the accented Latin capitals
    fold[ord("0") : ord("9") + 1] = ord("0")
    fold[:32] = 32
    return fold


def train_context_trees(samples: dict[str, list[bytes]]) -> ContextTrees:
    """Count contexts in the sample texts of each language and freeze their code lengths. No samples, no languages."""
    if not samples:
        return ContextTrees((), np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    languages = tuple(sorted(samples))
    fold = folded_bytes()
    pad = b" " * ORDER
    joined = [fold[np.frombuffer(pad + pad.join(samples[name]), np.uint8)] for name in languages]
    seen = np.unique(np.concatenate([*joined, np.array([32], np.uint8)]))
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    texts = [symbol[t].astype(np.int64) for t in joined]

    costs, known, below, first = [], np.zeros(1, np.int64), np.full((1, size, len(languages)), 8.0), 0
    longest = np.zeros(1, np.int32)
    for order in range(ORDER + 1):
        codes = []
        for t in texts:
            code = np.zeros(max(len(t) - order, 0), np.int64)
            for back in range(order, 0, -1):
                code = code * size + t[order - back : len(t) - back]
            codes.append(code)
        contexts, times = np.unique(np.concatenate(codes), return_counts=True)
        contexts = contexts[times >= LEAST_SEEN] if order else np.zeros(1, np.int64)
        counts = np.zeros((len(contexts), size, len(languages)))
        for k, (t, code) in enumerate(zip(texts, codes)):
            at = np.minimum(np.searchsorted(contexts, code), max(len(contexts) - 1, 0))
            hit = contexts[at] == code if len(contexts) else np.zeros(len(code), bool)
            np.add.at(counts[:, :, k], (at[hit], t[order:][hit]), 1)
        if order:
            parent = np.searchsorted(known, contexts % size ** (order - 1))
            longest = np.tile(longest, size)
            longest[contexts] = first + np.arange(len(contexts))
        else:
            parent = np.zeros(1, np.int64)
        total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
            own = -np.log2(counts / (total + distinct))
        below = np.where(counts > 0, own, escape + below[parent])
        costs.append(below)
        known, first = contexts, first + len(contexts)
    table = np.concatenate(costs).reshape(-1, len(languages)).astype(np.float32)
    return ContextTrees(languages, symbol[fold], longest.astype(np.int32), table)


def sample_texts(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE,
                 bytes_per_language: int = BYTES_PER_LANGUAGE) -> dict[str, list[bytes]]:
    """A repeatable, bounded sample of each language that has text, in the order of a hash of the id.

    Texts are whole, except those longer than ``LARGEST_SHARE`` of the bytes.
    """
    rows = labelled.where("lang is not null and text != '' and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("lang", "doc_id").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    start = F.substring(F.col("text").cast("binary"), 1, max(1, int(bytes_per_language * LARGEST_SHARE)))
    texts = rows.join(F.broadcast(chosen), "doc_id").select("lang", "doc_id", start.alias("text"))
    so_far = F.sum(F.octet_length("text")).over(by_hash.rowsBetween(Window.unboundedPreceding, 0))
    found: dict[str, list[bytes]] = {}
    for row in texts.withColumn("so_far", so_far).where(F.col("so_far") <= bytes_per_language).toLocalIterator():
        found.setdefault(row.lang, []).append(bytes(row.text))
    return found


def language_of(trees: ContextTrees, spark: SparkSession) -> Callable[..., Column]:
    """A column function text -> struct(lang_pred, score, bits_per_byte).

    The score is the share of the chosen language when each language weighs
    2^-(code length). A null text, or one without a letter, is ``und`` with score 0;
    so is every text when no language was learned.
    """
    model = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred string, score double, bits_per_byte double>")
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        trees = model.value
        names = np.array([*trees.languages, UNDETERMINED], dtype=object)
        best, score, rate = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts))
        known = letters.to_numpy(zero_copy_only=False).astype(bool)
        for lo, hi, data, offsets in text_blocks(texts) if len(names) > 1 else ():
            bits = trees.code_lengths(data, offsets)
            least, here = bits.min(1), known[lo:hi]
            best[lo:hi] = np.where(here, bits.argmin(1), len(names) - 1)
            score[lo:hi] = np.where(here, 1 / np.exp2(least[:, None] - bits).sum(1), 0)
            rate[lo:hi] = np.where(here, least / np.maximum(np.diff(offsets), 1), 0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)],
                                          names=["lang_pred", "score", "bits_per_byte"])

    return lambda text: predict(text, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two of three folds of ids.

    Returns doc_id, held_out (the third fold), lang_pred, score and the bits per byte of
    the winning code. Repeated rows are answered each.
    """
    docs = read_documents(spark, data_dir)
    trees = train_context_trees(sample_texts(docs.where(id_remainder("doc_id", 3) != 1)))
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    found = language_of(trees, spark)("text").alias("found")
    return docs.select("doc_id", held_out, found).select("doc_id", "held_out", "found.*")
