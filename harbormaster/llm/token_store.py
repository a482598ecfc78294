"""Token ids on disk as directly addressable codes.

An id is split into bytes, low byte first. Level 0 holds the low byte of every id, and
each next level only the ids that go on. A bitmap per level tells which ids go on, and
a rank directory counts the set bits before each block of it, so any single token is
found by one table look-up per level, with no block to decode. A segment of ids is one
binary value of an uncompressed Parquet table, in ascending order of documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harbormaster.llm.texts import read_documents, slices, utf8_rows
from harbormaster.settings import shared_root

END_ID = 2
SEGMENT_TOKENS = 1_000_000
# Bits of the continuation bitmap per entry of the rank directory.
RANK_BITS = 512

SEGMENTS = ("part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
            "codes binary")


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        ones = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(1, dtype=np.uint32)
        ranks = np.concatenate([np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)])[:-1]
        levels.append((len(rest), rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.astype("<u4").tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    header = struct.pack(f"<I{len(levels)}I", len(levels), *(n for n, _ in levels))
    return header + b"".join(body for _, body in levels)


class PackedIds:
    """Reads ids of one segment, all at once or any single one."""

    def __init__(self, codes: bytes):
        (levels,) = struct.unpack_from("<I", codes)
        at, self.levels = 4 + 4 * levels, []
        for n in struct.unpack_from(f"<{levels}I", codes, 4):
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(codes, np.uint8, n, at)
            bits = np.frombuffer(codes, np.uint8, blocks * RANK_BITS // 8, at + n)
            ranks = np.frombuffer(codes, "<u4", blocks, at + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value, shift = 0, 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            inside = np.unpackbits(bits[block * RANK_BITS // 8 : (i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(inside[: i % RANK_BITS].sum())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            if len(ids):
                here[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)] |= ids << 8
            ids = here
        return ids


# A word of small Latin-1 letters is normalized and split in a known way.
SIMPLE_WORD = re.compile("[a-zß-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


# Characters that Arrow splits words at, but no tokenizer.
SEPARATORS = "[\x1c-\x1f]"


def fewer_spellings(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and a space between a letter and a full stop or comma after it."""
    data, offsets = utf8_rows(texts)
    data = data[offsets[0] : offsets[-1]]
    if b"<|" not in data.tobytes():  # special tokens are told by their case
        data = data + np.uint8(32) * (data - np.uint8(65) < 26)
    cuts = np.flatnonzero((data[:-1] - np.uint8(97) < 26) & ((data[1:] == 44) | (data[1:] == 46))) + 1
    offsets = offsets - offsets[0]
    offsets = offsets + np.searchsorted(cuts, offsets)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.insert(data, cuts, 32))])


class WordEncoder(dict):
    """White-space separated words -> their ids; remembers words it has met.

    For a tokenizer that ignores case and white space, and never joins a letter and a full stop or comma. Plain words
    go straight to its BPE model, which gives the same ids as its whole pipeline. Once half of ``most_words`` are
    new, those not used since the last time are forgotten.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters, self.most_words, self.older = self.tokenizer.model, byte_letters(), most_words, {}

    def __missing__(self, word: str) -> list[int]:
        ids = self.older.get(word)
        if ids is None:
            ids = self.new_ids(word)
        if len(self) >= self.most_words // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def new_ids(self, word: str) -> list[int]:
        if SIMPLE_WORD.fullmatch(word):
            return [token.id for token in self.model.tokenize(word.encode("utf-8").decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, SEPARATORS)
        if odd.true_count:
            ids, counts = self.encode(pc.if_else(odd, "", texts))
            for k in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
                own = self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids
                ids, counts[k] = np.insert(ids, counts[:k].sum(), own), len(own)
            return ids, counts
        words = pc.utf8_split_whitespace(fewer_spellings(texts))
        distinct = words.flatten().dictionary_encode()
        found = [self[word] for word in distinct.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = np.cumsum(lengths) - lengths
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        which = distinct.indices.to_numpy()
        each = lengths[which]
        ends = np.cumsum(each)
        place = np.arange(int(each.sum())) + np.repeat(starts[which] - (ends - each), each)
        word_ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        token_ends = np.concatenate([np.zeros(1, np.int64), ends])[word_ends]
        return flat[place], np.diff(token_ends)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return WordEncoder(path)


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts and write their ids in ascending doc_id order (null ids first, then by text).

    A null or empty text has the end id alone.
    """

    def encode(batches):
        encoder, part, written = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, doc_tokens, pending = [], [], []

        def segment():
            nonlocal written
            ids = np.concatenate(pending)
            row = {"part": part, "first_token": written, "n_tokens": len(ids), "doc_ids": doc_ids[:],
                   "doc_tokens": doc_tokens[:], "codes": pack_ids(ids)}
            written += len(ids)
            for held in (doc_ids, doc_tokens, pending):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("codes", pa.binary())]))

        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts, 1 << 23):
                ids, counts = encoder.encode(texts.slice(lo, hi - lo))
                pending.append(np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32))
                doc_ids += batch.column("doc_id").slice(lo, hi - lo).to_pylist()
                doc_tokens += (counts + 1).tolist()
                if sum(map(len, pending)) >= SEGMENT_TOKENS:
                    yield segment()
        if pending:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the written codes: doc_id, start among all ids, n_tokens, ids_crc32."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part")))

    def digest(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                ids = PackedIds(batch.column("codes")[k].as_py()).all().astype("<u4")
                counts = np.array(batch.column("doc_tokens")[k].as_py(), np.int64)
                ends = np.cumsum(counts)
                first = batch.column("first_token")[k].as_py()
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("part")[k].as_py()] * len(counts), pa.int32()),
                     pa.array(batch.column("doc_ids")[k].as_py(), pa.int64()), pa.array(first + ends - counts), pa.array(counts),
                     pa.array(sums, pa.int64())], names=["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(
        digest, "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(parts, "part").select(
        "doc_id", (F.col("before_part") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_table_digest(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents and return what the written table holds of each.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless a path is given.
    """
    path = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_table(read_documents(spark, data_dir), tokenizer_path or default_tokenizer(), path)
    return read_token_table(spark, path)
