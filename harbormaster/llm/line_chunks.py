"""Removes runs of lines that repeat across documents.

A run of several lines is a chain of pairs of neighbouring lines. Every pair that an
earlier document has too is removed, so a repeated run goes from its first line to its
last, wherever it stands in a text. A line that repeats without a neighbour stays, and so do
short runs, such as the closing braces of two functions. Blank lines are no lines here; they go with the line above them.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.texts import read_documents, unused_names

# Bytes of a line's key. The key of a pair is those of its two lines.
KEY_BYTES = 8


# Characters of a repeated run, without white space around lines, from which on it is removed.
LEAST_CHARACTERS = 60


def line_key(line: str) -> bytes:
    return xxhash.xxh3_64_digest(line.encode("utf-8"))


def filled_lines(text: str) -> list[str]:
    """The lines with text, without the white space around them."""
    return [body for line in text.splitlines() if (body := line.strip())]


def pair_keys(lines: list[str]) -> list[bytes]:
    keys = [line_key(line) for line in lines]
    return [one + two for one, two in zip(keys, keys[1:])]


def list_pairs(batches):
    """doc_id and key of each pair of neighbouring lines, once for a document."""
    for batch in batches:
        doc_ids, keys = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = set(pair_keys(filled_lines(text)))
            doc_ids += [doc_id] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])


def list_lines(batches):
    """Key and text of each line."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if len(lines := list(dict.fromkeys(filled_lines(text)))) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(map(line_key, lines), pa.binary()), pa.array(lines, pa.string())],
                                                 names=["line", "body"])


def without_pairs(text: str, repeated: set[bytes]) -> str:
    """A text without both lines of each listed pair, if long enough in a row; empty if only blank lines are left."""
    lines = filled_lines(text)
    pairs = [key in repeated for key in pair_keys(lines)]
    gone = []
    for listed, run in groupby(zip([one or two for one, two in zip([False, *pairs], [*pairs, False])], lines), itemgetter(0)):
        sizes = [len(line) for _, line in run]
        gone += [listed and sum(sizes) >= LEAST_CHARACTERS] * len(sizes)
    kept, number = [], -1
    for line in text.splitlines(keepends=True):
        number += bool(line.strip())
        if number < 0 or not gone[number]:
            kept.append(line)
    left = "".join(kept)
    return left if left.strip() else ""


def keep_lines(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Texts without the pairs of lines whose keys are listed."""
    return pa.array([None if text is None else without_pairs(text, set(keys or ()))
                     for text, keys in zip(texts.to_pylist(), repeated.to_pylist())], pa.string())


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """doc_id and keys of the pairs of lines that a document with a smaller id has too.

    A key counts only if all lines under each of its halves are equal byte by byte.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null and doc_id is not null")
    pairs = texts.mapInArrow(list_pairs, "doc_id bigint, key binary")
    shared = pairs.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    lines = texts.mapInArrow(list_lines, "line binary, body string").groupBy("line", "body").agg(F.count("*"))
    # Different lines under one key of 64 bits are so rare that every task can hold them all.
    unlike = F.broadcast(lines.groupBy("line").agg(F.count("*").alias("bodies")).where("bodies > 1").select("line"))
    for half in (1, 1 + KEY_BYTES):
        shared = shared.join(unlike, F.substring("key", half, KEY_BYTES) == F.col("line"), "left_anti")
    later = pairs.join(shared, "key").where("doc_id > first_doc")
    return later.groupBy("doc_id").agg(F.collect_set("key").alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, the text without repeated runs of lines, and n_chars, if there is one, brought up to date.

    Every removed line is still in a document with a smaller id. Documents left without
    any text are dropped; those that came empty or null, or without an id, stay as they are.
    """
    lines_of, repeated, left = unused_names(docs, 3)
    found = repeated_pairs(docs).withColumnsRenamed({"doc_id": lines_of, "repeated": repeated})
    joined = docs.join(found, docs.doc_id == F.col(lines_of), "left")
    cut = F.arrow_udf(keep_lines, "string").asNondeterministic()  # else the filter below runs it a second time
    kept = cut(F.when(F.col(repeated).isNotNull(), F.col("text")), F.col(repeated))
    changed = joined.withColumn(left, kept).where(F.col(repeated).isNull() | (F.trim(left) != ""))
    text = F.coalesce(left, "text")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that has text left, without the runs of lines that earlier documents have."""
    return drop_repeated_lines(read_documents(spark, data_dir))
