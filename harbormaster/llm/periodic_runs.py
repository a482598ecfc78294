"""Finds stretches of words that repeat with a period, and keeps one period of each.

A dictionary of basic factors names the factors of 1, 2, 4, 8, ... words that start at each
word: a factor's name is the pair of names of its halves. For every length, the distance from
a factor to its next occurrence proposes a period. Neighbouring factors with equal distances
form a progression, which is extended to the whole run. A run of three periods or more always
holds a factor of its period's length, rounded up to a power of two, whose next occurrence is
one period away. So each period belongs to one length, and no run is found twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbormaster.llm.texts import split_words, text_blocks

# A run has at least so many words, and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def word_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs, in order of start and period.

    ``words`` are numbers of words and ``text`` the ascending number of each word's text. A run
    lies within one text, has its smallest period, and cannot be extended.
    """
    found, size, longest = [np.zeros((0, 3), np.int64)], 1, int(np.bincount(text).max(initial=0))
    # Factors that occur once in their text cannot be part of a repeated longer one, so they drop out.
    at, names = np.arange(len(words)), text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    dense = np.empty(len(words) + 1, np.int64)
    while len(at) and size < 2 * longest:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        ahead = np.zeros(len(at), np.int64)
        ahead[order[:-1][again]] = (at[order[1:]] - at[order[:-1]])[again]

        near = np.flatnonzero((ahead > size // 2) & (ahead <= size))
        if len(near):
            breaks = np.flatnonzero((np.diff(at[near]) != 1) | (np.diff(ahead[near]) != 0))
            first, last = near[np.append(0, breaks + 1)], near[np.append(breaks, len(near) - 1)]
            runs = np.stack([at[first], at[last] - at[first] + size + ahead[first], ahead[first]], 1)
            found.append(runs[runs[:, 1] >= np.maximum(least, LEAST_PERIODS * runs[:, 2])])

        rank = np.empty(len(at), np.int64)
        rank[order] = np.append(0, np.cumsum(~again))
        repeated = np.zeros(len(at), bool)
        repeated[order[1:]] = again
        repeated[order[:-1]] |= again
        dense.fill(-1)
        dense[at[repeated]] = rank[repeated]
        at = at[repeated]
        second = dense[np.minimum(at + size, len(words))]
        whole = second >= 0
        at, names, size = at[whole], (dense[at] * (len(rank) + 1) + second)[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, numbered in its own words, and its words without their repeats, joined by spaces."""
    runs_of, kept_texts = [], []
    for _, _, data, offsets in text_blocks(texts, 1 << 22):
        words, first = split_words(data, offsets)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        runs = word_runs(words.dictionary_encode().indices.to_numpy(), text)
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(covered[:-1]) == 0
        ends = np.append(0, np.cumsum(kept))[first]
        joined = pc.binary_join(pa.LargeListArray.from_arrays(ends, words.filter(pa.array(kept))), pa.scalar(b" ", pa.large_binary()))
        kept_texts.append(joined.cast(pa.string()))
        owner = text[runs[:, 0]]
        columns = [pa.array(c) for c in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
        spans = np.searchsorted(owner, np.arange(len(first))).astype(np.int32)
        runs_of.append(pa.ListArray.from_arrays(pa.array(spans), pa.StructArray.from_arrays(columns, ["start", "length", "period"])))
    return pa.concat_arrays(runs_of), pa.concat_arrays(kept_texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Columns doc_id, runs (start, length and period in words, by start, then period) and the collapsed text.

    A run is a stretch of at least 24 words and three periods. Of each run the first period stays. A null or
    empty text has no runs and an empty text. Repeated rows each have their own result, and other columns are
    ignored. A text is searched whole, in memory of about 15 times its size.
    """
    def collapse(batches):
        for batch in batches:
            if batch.num_rows:
                runs, texts = collapse_texts(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run that repeats most often, and digests of all runs and of the collapsed text."""
    def rank(run):
        return F.struct((run.length / run.period).alias("times"), (-run.start).alias("start"), (-run.period).alias("period"), run.length.alias("length"))

    top = F.array_max(F.transform("runs", rank))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = collapse_runs(docs).withColumn("top", top)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
