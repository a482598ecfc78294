"""Finds passages of a benchmark in documents, small edits included.

An item of n characters may differ from a passage by e = n * error_rate edits. Cut into
e + 1 pieces, at least one piece must then occur unchanged (the pigeonhole principle).
Documents are scanned once for the hashes of pieces, with a bit filter of fixed size that
every task holds. Hits are joined to the table of pieces, and Myers' bit-parallel edit
distance verifies their surroundings. Neither the benchmark nor the documents pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.jaccard_join import mixed
from harbormaster.llm.texts import read_documents, unused_names
from harbormaster.settings import shared_root
from harbormaster.sources.tables import table_path

ERROR_RATE = 0.05
# Items shorter than this count only where they stand unchanged, between word boundaries.
LEAST_CHARACTERS = 40
# A piece is looked up by its first characters: ANCHOR of them at every place of a text, then up to LONGEST.
ANCHOR, LONGEST = 12, 20
# The filter has 2 ** FILTER_BITS bits, whatever the size of the benchmark; a larger one only lets more false hits through.
FILTER_BITS = 27
# Characters of text that are hashed at a time.
BLOCK = 1 << 20

FACTOR = np.uint64(0x9E3779B97F4A7C15)
HITS = "array<struct<piece: bigint, at: bigint>>"
LEAKS = "array<struct<item_id: bigint, edits: int, passage: string>>"


def plain(text: str) -> str:
    """Lower case with single spaces: differences in case and layout hide no passage."""
    return " ".join(text.lower().split())


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any substring of ``text``, and where the first such one ends (Myers 1999)."""
    places: dict[str, int] = {}
    for k, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << k
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, edits = full, 0, len(pattern)
    best, end = edits, 0
    for k, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rises, falls = down | ~(horizontal | up) & full, up & horizontal
        edits += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(vertical | rises) & full, rises & vertical
        if edits < best:
            best, end = edits, k
    return best, end


def fewest_edits(pattern: str, text: str) -> int:
    return closest(pattern, text)[0]


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on before ``start`` or from ``end`` on."""
    return not (start and text[start - 1 : start + 1].isalnum() or text[end - 1 : end + 1].isalnum() and end < len(text))


def edit_budget(item: str, error_rate: float) -> int:
    return int(len(item) * error_rate) if len(item) >= LEAST_CHARACTERS else 0


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def hashes(codes: np.ndarray, start: np.ndarray | None, length: int) -> np.ndarray:
    """Hash of the ``length`` characters from each start on, or from every place on."""
    total = np.full(len(codes) - length + 1 if start is None else len(start), length, np.uint64)
    for k in range(length):
        total *= FACTOR
        total += codes[k : k + len(total)] if start is None else codes[start + k]
    return mixed(total)


def piece_hash(piece: str) -> int:
    piece = piece[:LONGEST]
    return int(hashes(code_points(piece), np.zeros(1, np.int64), len(piece)).view(np.int64)[0])


def list_pieces(batches, error_rate: float) -> Iterator[pa.RecordBatch]:
    """Each item's pieces: hash, place in the item, hash of the first characters, and length up to LONGEST."""
    for batch in batches:
        for item, body in zip(batch.column("item").to_pylist(), batch.column("body").to_pylist()):
            parts = edit_budget(body, error_rate) + 1
            cuts = [len(body) * k // parts for k in range(parts + 1)]
            pieces = [body[start:end] for start, end in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                "item": pa.array([item] * parts, pa.int64()), "piece": pa.array(map(piece_hash, pieces), pa.int64()),
                "place": pa.array(cuts[:-1], pa.int64()), "anchor": pa.array([piece_hash(p[:ANCHOR]) for p in pieces], pa.int64()),
                "length": pa.array([min(len(p), LONGEST) for p in pieces], pa.int32())})


class PieceFilter:
    """Which hashes may be those of pieces. Two bits stand for each; none is missed, and few others pass."""

    def __init__(self, pieces: DataFrame):
        both = pieces.select(F.explode(F.array("piece", "anchor")).alias("key"))
        mask, bits = (1 << FILTER_BITS) - 1, 1 << 15
        bit = both.select(F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", 64 - FILTER_BITS))).alias("bit"))
        rows = bit.groupBy(F.expr(f"bit div {bits}").alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % bits).alias("bitmap"))
        self.bytes = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for row in rows.toLocalIterator():  # their total size is that of the filter
            self.bytes[row.part * bits // 8 : (row.part + 1) * bits // 8] = np.frombuffer(row.bitmap, np.uint8)
        self.lengths = sorted(row.length for row in pieces.select("length").distinct().collect())  # at most LONGEST

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys that may be pieces."""
        def is_set(bit: np.ndarray) -> np.ndarray:
            return self.bytes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

        found = np.flatnonzero(is_set(keys & np.uint64((1 << FILTER_BITS) - 1)))
        return found[is_set(keys[found] >> np.uint64(64 - FILTER_BITS))]

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place and length of each piece that a text seems to hold, in order of place."""
        whole, found = code_points(text), [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first in range(0, len(whole), BLOCK):
            codes = whole[first : first + BLOCK + LONGEST - 1].astype(np.uint64)
            anchors = self.passing(hashes(codes, None, ANCHOR)) if len(codes) >= ANCHOR else np.zeros(0, np.int64)
            for length in self.lengths:
                if length < ANCHOR:
                    at = np.arange(max(0, len(codes) - length + 1))
                else:
                    at = anchors[anchors + length <= len(codes)]
                at = at[at < BLOCK]
                keys = hashes(codes, at, length)
                here = self.passing(keys)
                found.append((keys[here], at[here] + first, np.full(len(here), length)))
        keys, at, lengths = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        return keys[order], at[order], lengths[order]


def blocks_of_texts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about BLOCK characters together; a longer text is a range of its own."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield first, k
            first, size = k, 0
        size += len(text) + 1
    if texts:
        yield first, len(texts)


def list_hits(batches, shared) -> Iterator[pa.RecordBatch]:
    """The rows that seem to hold a piece, with all such hits."""
    for batch in batches:
        texts = [plain(t or "") for t in batch.column("text").to_pylist()]
        for lo, hi in blocks_of_texts(texts):
            # Plain texts hold no line break, so no piece goes across two of them.
            joined = "\n".join(texts[lo:hi])
            starts = np.cumsum([0, *(len(t) + 1 for t in texts[lo : hi - 1])])
            keys, at, lengths = shared.value.hits(joined)
            short = np.flatnonzero(lengths < ANCHOR)
            if len(short):  # tiny items are whole words, and one place in a text is enough
                owner, seen, drop = np.searchsorted(starts, at, "right") - 1, set(), []
                for k in short.tolist():
                    mark = (int(owner[k]), int(keys[k]))
                    if mark in seen or not stands_alone(joined, int(at[k]), int(at[k] + lengths[k])):
                        drop.append(k)
                    else:
                        seen.add(mark)
                keys, at = np.delete(keys, drop), np.delete(at, drop)
            if not len(at):
                continue
            owner = np.searchsorted(starts, at, "right") - 1
            rows, first = np.unique(owner, return_index=True)
            hits = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(at - starts[owner])], ["piece", "at"])
            lists = pa.ListArray.from_arrays(pa.array([*first, len(at)], pa.int32()), hits)
            taken = batch.take(pa.array(rows + lo))
            yield pa.RecordBatch.from_arrays([*taken.columns, lists], names=["doc_id", "text", "row", "hits"])


def best_match(text: str, item: str, starts: list[int], error_rate: float) -> tuple[int, str] | None:
    """Fewest edits between an item and the text around its likely starts, and the passage; None beyond the budget."""
    exact = [s for s in sorted(starts) if s >= 0 and text.startswith(item, s)
             and (len(item) >= LEAST_CHARACTERS or stands_alone(text, s, s + len(item)))]
    if exact:
        return 0, item
    if len(item) < LEAST_CHARACTERS:
        return None
    budget = edit_budget(item, error_rate)
    windows: list[list[int]] = []
    for start in sorted(starts):
        lo, hi = max(0, start - budget), start + len(item) + budget
        if windows and lo <= windows[-1][1]:
            windows[-1][1] = hi
        else:
            windows.append([lo, hi])
    edits, end = min((edits, lo + end) for lo, hi in windows for edits, end in [closest(item, text[lo:hi])])
    return (edits, text[max(0, end - len(item)) : end]) if edits <= budget else None


def verify_with(error_rate: float):
    """A column function (text, its likely items) -> the items found in it."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())]))

    @F.arrow_udf(LEAKS)
    def verify(texts: pa.Array, likely: pa.Array) -> pa.Array:
        out = []
        for text, items in zip(texts, likely):
            text = plain(text.as_py())
            found = ((item["item_id"].as_py(), best_match(text, item["body"].as_py(), item["starts"].as_py(), error_rate)) for item in items)
            out.append([{"item_id": i, "edits": match[0], "passage": match[1]} for i, match in found if match])
        return pa.array(out, kind)

    return verify


def row_key() -> Column:
    """Tells rows apart where ids repeat; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def leaks_by_row(docs: DataFrame, benchmark: DataFrame, error_rate: float) -> DataFrame:
    """row (its ``row_key``), doc_id, item_id, edits, passage of each benchmark item found in each document."""
    spark, home = docs.sparkSession, f"{shared_root(docs.sparkSession)}/leaks-{uuid.uuid4().hex}"
    body = F.arrow_udf(lambda texts: pa.array([plain(t) for t in texts.to_pylist()], pa.string()), "string")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), body("text").alias("body")).distinct()
    items = items.where("body != ''").select(F.xxhash64("item_id", "body").alias("item"), "item_id", "body")
    items.write.parquet(f"{home}/items")
    items = spark.read.parquet(f"{home}/items")
    items.select("item", "body").mapInArrow(lambda x: list_pieces(x, error_rate), "item bigint, piece bigint, place bigint, anchor bigint, length int") \
        .write.parquet(f"{home}/pieces")
    pieces = spark.read.parquet(f"{home}/pieces")
    shared = spark.sparkContext.broadcast(PieceFilter(pieces))

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", row_key())
    texts.mapInArrow(lambda x: list_hits(x, shared), f"doc_id bigint, text string, row bigint, hits {HITS}").write.parquet(f"{home}/hits")
    hits = spark.read.parquet(f"{home}/hits")
    likely = (hits.select("row", F.inline("hits")).join(pieces.select("piece", "item", "place"), "piece")
              .groupBy("row", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("starts"))
              .join(items, "item").groupBy("row").agg(F.collect_list(F.struct("item_id", "body", "starts")).alias("likely")))
    found = hits.select("row", "doc_id", "text").join(likely, "row")
    return found.select("row", "doc_id", F.explode(verify_with(error_rate)("text", "likely")).alias("leak")).select("row", "doc_id", "leak.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, edits, passage.

    Null and empty items and texts match nothing. Equal items count once, equal documents each. An item that only
    differs in case or white space is found with 0 edits. A text is held whole by one task.
    """
    return leaks_by_row(docs, benchmark, error_rate).drop("row")


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no benchmark item is found, all columns unchanged."""
    row, doc_id = unused_names(docs, 2)
    leaked = leaks_by_row(docs, benchmark, error_rate).select(F.col("row").alias(row), F.col("doc_id").alias(doc_id)).distinct()
    # As a table its size is known when the join is planned: texts are only shuffled if it is too large to broadcast.
    path = f"{shared_root(docs.sparkSession)}/leaky-{uuid.uuid4().hex}"
    leaked.write.parquet(path)
    leaked = docs.sparkSession.read.parquet(path)
    return docs.join(leaked, (row_key() == F.col(row)) & F.col("doc_id").eqNullSafe(F.col(doc_id)), "left_anti")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("item_id bigint, text string").parquet(table_path(data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
