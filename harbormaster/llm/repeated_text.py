"""Removes text that repeats an earlier document, by prefix-free parsing.

A rolling hash picks trigger positions, which cut each text into overlapping phrases:
every 50-byte string belongs to exactly one phrase, the one of the smallest hash within it.
Equal strings therefore always lie at equal triggers. Documents that repeat each other
share phrases, so the dictionary of distinct phrases decides most of the corpus at once. Only
where different phrases share a trigger are their 50-byte suffixes put in order themselves
and compared.

Hashes travel in packed arrays, in buckets whose number grows with the text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.jaccard_join import mixed
from harbormaster.llm.texts import read_documents, text_blocks
from harbormaster.settings import shared_root

LENGTH = 50
TRIGGER = 24
# Text per bucket; a bucket's hashes take about a quarter of it.
BUCKET_BYTES = 16_000_000
NO_ID = (1 << 63) - 1  # documents without an id come after all others

FACTORS = mixed(np.arange(1, 9, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

PACKED = "bucket int, keys binary, phrases binary, docs binary, known_keys binary, known_phrases binary, known_docs binary"
FOUND = "doc bigint, key bigint, phrase int, repeats boolean"


class Strings:
    """The 50-byte strings of a block of texts, by their first byte."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.size, padded = len(data), np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
        self.eights = np.ndarray((len(data) + LENGTH,), "<u8", padded, 0, (1,))
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.text)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)

    def hashes(self, start: np.ndarray) -> np.ndarray:
        total = self.eights[start + LENGTH - 8] * FACTORS[7]
        for k in range(LENGTH // 8):
            total += self.eights[start + 8 * k] * FACTORS[k]
        return mixed(total)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First string, number of strings, trigger hash and 32-bit phrase hash of each phrase."""
        if not len(self.start):
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.uint32))
        least = np.zeros(self.size + LENGTH - TRIGGER, np.uint64)
        for k in range(TRIGGER // 8):
            least += self.eights[8 * k : 8 * k + len(least)] * FACTORS[k]
        least, width, wanted = mixed(least), 1, LENGTH - TRIGGER + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = least[self.start]
        new = np.ones(len(trigger), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(trigger)))
        parts = -(-sizes // wanted)  # texts that repeat themselves have longer runs; cut them
        if parts.max() > 1:
            first = np.repeat(first, parts) + wanted * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            sizes = np.diff(np.append(first, len(trigger)))
        ends = self.hashes(self.start[first]) + mixed(self.hashes(self.start[first + sizes - 1]) + sizes.astype(np.uint64))
        return first, sizes, trigger[first], (mixed(ends) >> np.uint64(32)).astype(np.uint32)


def planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes, and so on. The high bytes of sorted or
    small numbers are alike, so shuffles compress them away."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(cells: list[bytes], kind: type) -> np.ndarray:
    """The numbers of several cells in a row."""
    size = np.dtype(kind).itemsize
    rows = np.concatenate([np.frombuffer(cell, np.uint8).reshape(size, -1).T for cell in cells])
    return np.ascontiguousarray(rows).view(kind).ravel()


def packed(keys: np.ndarray, phrases: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal hashes to buckets by key. Of equal phrases only the first document's has to travel to
    its key's bucket; the others are known to repeat it and are spread over all buckets."""
    order = np.lexsort((docs, phrases, keys))
    keys, phrases, docs = keys[order], phrases[order], docs[order]
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[1:] == keys[:-1]) & (phrases[1:] == phrases[:-1])
    heads = np.flatnonzero(~same)
    least = np.repeat(docs[heads], np.diff(np.append(heads, len(keys)))) if len(keys) else docs
    twice = same & (docs == least)  # a text that repeats itself only
    known = same & ~twice
    bucket = np.where(known, mixed(docs.astype(np.uint64) + keys), keys) % np.uint64(buckets)
    order = np.lexsort((known, bucket))[: len(keys)]
    order = order[~twice[order]]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    rows = {name: [] for name in ("bucket", "keys", "phrases", "docs", "known_keys", "known_phrases", "known_docs")}
    for b in np.flatnonzero(np.diff(cuts)):
        here = order[cuts[b] : cuts[b + 1]]
        new, old = here[~known[here]], here[known[here]]
        rows["bucket"].append(int(b))
        for prefix, which in (("", new), ("known_", old)):
            rows[f"{prefix}keys"].append(planes(keys[which]))
            rows[f"{prefix}phrases"].append(planes(phrases[which]))
            rows[f"{prefix}docs"].append(planes(docs[which]))
    yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
        [("bucket", pa.int32()), *((name, pa.binary()) for name in list(rows)[1:])]))


def resolve(rows: pa.Table) -> pa.Table:
    """Phrases of one bucket that repeat an earlier document's, and those that might in part."""
    def column(name: str, kind: type) -> np.ndarray:
        return from_planes(rows.column(name).to_pylist(), kind)

    keys, phrases, docs = column("keys", np.uint64), column("phrases", np.uint32), column("docs", np.int64)
    order = np.lexsort((docs, phrases, keys))
    keys, phrases, docs = keys[order], phrases[order], docs[order]
    new_key, new_phrase = np.ones(len(keys), bool), np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new_phrase[1:] = new_key[1:] | (phrases[1:] != phrases[:-1])
    heads, groups = np.flatnonzero(new_phrase), np.flatnonzero(new_key)
    if len(keys):
        repeats = docs > np.repeat(docs[heads], np.diff(np.append(heads, len(keys))))
        in_group = np.diff(np.append(groups, len(keys)))
        several = np.add.reduceat(new_phrase, groups, dtype=np.int64) > 1
        unsure = ~repeats & np.repeat(several & (np.minimum.reduceat(docs, groups) < np.maximum.reduceat(docs, groups)), in_group)
    else:
        repeats = unsure = np.zeros(0, bool)
    keep = repeats | unsure
    known = column("known_docs", np.int64)
    return pa.table({
        "doc": np.concatenate([docs[keep], known]),
        "key": np.concatenate([keys[keep], column("known_keys", np.uint64)]).view(np.int64),
        "phrase": np.concatenate([phrases[keep], column("known_phrases", np.uint32)]).view(np.int32),
        "repeats": np.concatenate([repeats[keep], np.ones(len(known), bool)])})


def blocks_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Strings, np.ndarray, np.ndarray]]:
    for lo, hi, data, offsets in text_blocks(batch.column("text")):
        yield lo, hi, Strings(data, offsets), data, offsets


def pack_phrases(batches, buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def flush():
        columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        return packed(*columns, buckets)

    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for lo, _, strings, _, _ in blocks_of(batch):
            first, _, trigger, phrase = strings.phrases()
            held.append((trigger, phrase, docs[lo + strings.text[first]]))
            if sum(len(x[0]) for x in held) > 1 << 20:
                yield from flush()
    if held:
        yield from flush()


def pack_strings(batches, buckets: int) -> Iterator[pa.RecordBatch]:
    """The single strings of the phrases named in the column ``unsure``."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush():
        columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        return packed(*columns, buckets)

    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for lo, hi, strings, _, _ in blocks_of(batch):
            first, sizes, trigger, phrase = strings.phrases()
            named = matches(batch.column("unsure").slice(lo, hi - lo), strings.text[first], trigger, phrase)
            which = np.flatnonzero(np.repeat(named, sizes))
            held.append((strings.hashes(strings.start[which]), short(np.repeat(trigger, sizes)[which]), docs[lo + strings.text[which]]))
            if sum(len(x[0]) for x in held) > 1 << 20:
                yield from flush()
    if held:
        yield from flush()


def short(trigger: np.ndarray) -> np.ndarray:
    """The trigger in 32 bits. Single strings travel with it, so only phrases of that trigger are searched for them."""
    return (trigger >> np.uint64(32)).astype(np.uint32)


def matches(lists: pa.Array, text: np.ndarray, key: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Which (text, key, phrase) are in that text's list of structs."""
    values = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())) if len(values) else np.zeros(0, np.int64)

    def joined(text, key, phrase):
        return mixed(key + mixed(text.astype(np.uint64) << np.uint64(32) | phrase))

    listed = joined(owner, values.field("key").to_numpy().view(np.uint64), values.field("phrase").to_numpy().view(np.uint32))
    return np.isin(joined(text, key, phrase), listed)


def owned(lists: pa.Array, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Which (text, phrase) are in that text's list, whatever the key."""
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    listed = lists.flatten().field("phrase").to_numpy().view(np.uint32)
    return np.isin(text.astype(np.uint64) << np.uint64(32) | phrase, owner.astype(np.uint64) << np.uint64(32) | listed)


def digest(batches) -> Iterator[pa.RecordBatch]:
    """Remove the repeated strings listed for each text."""
    for batch in batches:
        doc_ids, out = batch.column("doc_id"), []
        for lo, hi, strings, data, offsets in blocks_of(batch):
            first, sizes, trigger, phrase = strings.phrases()
            whole = matches(batch.column("phrases").slice(lo, hi - lo), strings.text[first], trigger, phrase)
            lists = batch.column("strings").slice(lo, hi - lo)
            named = owned(lists, strings.text[first], short(trigger))
            which = np.flatnonzero(np.repeat(named, sizes))
            single = which[matches(lists, strings.text[which], strings.hashes(strings.start[which]),
                                   short(np.repeat(trigger, sizes)[which]))]
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, strings.start[first[whole]], 1)
            np.add.at(depth, strings.start[(first + sizes)[whole] - 1] + LENGTH, -1)
            np.add.at(depth, strings.start[single], 1)
            np.add.at(depth, strings.start[single] + LENGTH, -1)
            removed = np.cumsum(depth[:-1]) > 0
            for k in range(hi - lo):
                text, gone = data[offsets[k] : offsets[k + 1]], removed[offsets[k] : offsets[k + 1]]
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
        columns = [*zip(*out)] if out else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [doc_ids, *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Returns per row doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the bytes left.
    Rows with one doc_id don't repeat each other; a null text is empty.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 12 + size // BUCKET_BYTES

    def resolved(hashes: DataFrame) -> DataFrame:
        return hashes.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(resolve, FOUND)

    def listed(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("doc").agg(F.collect_list(F.struct("key", "phrase")).alias(name))

    path = f"{shared_root(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    resolved(texts.select("doc", "text").mapInArrow(lambda x: pack_phrases(x, buckets), PACKED)).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    unsure = texts.join(listed(found.where("not repeats"), "unsure"), "doc").select("doc", "text", "unsure")
    strings = resolved(unsure.mapInArrow(lambda x: pack_strings(x, buckets), PACKED)).where("repeats")
    none = F.array().cast("array<struct<key: bigint, phrase: int>>")
    whole = (texts.join(listed(found.where("repeats"), "phrases"), "doc", "left").join(listed(strings, "strings"), "doc", "left")
             .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", F.coalesce("phrases", none).alias("phrases"), F.coalesce("strings", none).alias("strings")))
    return whole.mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the text that earlier documents have."""
    return remove_repeats(read_documents(spark, data_dir))
