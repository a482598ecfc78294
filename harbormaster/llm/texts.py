"""Helpers shared by the corpus operators: table access and whole texts as numpy bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def unused_names(df: DataFrame, count: int) -> list[str]:
    """Names that no column of ``df`` has, whatever their case."""
    taken = {name.lower() for name in df.columns}
    return list(islice((name for k in numbers() if (name := f"_added{k}") not in taken), count))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: the folds of learned operators."""
    return F.crc32(F.col(column).cast("string")) % divisor


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def text_blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of rows of about ``limit`` bytes, so temporary arrays stay small.

    Yields (first row, end row, their bytes, row offsets within those bytes). A text
    longer than the limit forms a block of its own.
    """
    data, offsets = utf8_rows(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, rows)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // limit)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)])


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts' bytes in a row, as a binary array, and the number of each text's first word.

    Words are what the characters U+0020 and U+0009 to U+000D leave between them; no word crosses texts.
    """
    letter = (data != 32) & (data - np.uint8(9) > 4)
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[heads] = letter[heads]
    first = np.searchsorted(np.flatnonzero(start), offsets)
    ends = np.append(np.flatnonzero(start[letter]), np.count_nonzero(letter)).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[letter]))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers), first
