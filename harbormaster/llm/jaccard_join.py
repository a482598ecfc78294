"""Near-duplicate texts: a Jaccard join of word shingles by chosen paths.

A set walks down a binary tree. At each node it moves on with the shingle that comes
first under the node's own hash, so two sets make the same choice with a chance equal to
their Jaccard similarity. Sets that chose the same shingles all the way to a leaf meet in
a bucket. At a similarity of 0.8 a pair shares 1.6 of the two branches of each node on
average, so it rarely loses all of them; for unlike texts the branches die out. Several
independent trees bring the recall to its target.

Sets that met in a bucket and have like signatures form candidate groups. Those are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import uuid
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.texts import read_documents, text_blocks
from harbormaster.settings import shared_root

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
LEVELS = 4
# Sets compared with each other in one task.
BLOCK_SETS = 2048
# Members of a bucket whose signatures agree less than this are no candidates: almost
# five standard deviations below the threshold.
LEAST_AGREEMENT = 0.55

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def runs_for(recall: float, similarity: float, levels: int = LEVELS) -> int:
    """Trees needed for a pair of this similarity to meet with the wanted chance."""
    lost = 0.0
    for _ in range(levels):
        lost = (1 - similarity + similarity * lost) ** 2
    return max(1, ceil(log(1 - recall) / log(lost)))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return table(BASE), table(pow(BASE, -1, 1 << 64))


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where a character starts that is a word of its own, as its script has no spaces between words.

    These are U+3000 to U+9FFF, Thai and Lao, Myanmar and Khmer; all take three bytes.
    """
    found = (data >= 0xE3) & (data <= 0xE9)
    lead, after = data[:-1], data[1:]
    found[:-1] |= (lead == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    found[:-1] |= (lead == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F))
    return found


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and the number of words of each text."""
    byte = np.arange(256)
    letters = (byte >= 128) | (byte >= 97) & (byte <= 122) | (byte >= 65) & (byte <= 90) | (byte >= 48) & (byte <= 57)
    codes = mixed(np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64) + np.uint64(BASE))
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    if len(accented):
        data = data.copy()
        data[accented] += 32
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    single = np.flatnonzero(unspaced(data))
    first[single] = last[single + 2] = True
    first[single[single + 3 < len(data)] + 3] |= inside[1:-1][single[single + 3 < len(data)] + 3]
    last[single[single > 0] - 1] |= inside[1:-1][single[single > 0] - 1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=sums[1:])
    counts = np.diff(np.searchsorted(starts, offsets))
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), counts


def shingles(words: np.ndarray, counts: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number per text. A shorter text is one shingle."""
    power, _ = powers(1 << 20)
    ends = np.cumsum(counts)
    begins = ends - counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begins, sizes)
    stop = np.repeat(ends, sizes)
    found = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = at + k
        here = word < stop
        found += np.where(here, words[np.minimum(word, len(words) - 1)], np.uint64(k)) * power[k + 1]
    return mixed(found), sizes


def sequence_ids(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit id for each text's sequence of words."""
    ends = np.cumsum(counts)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    power, _ = powers(1 << max(20, int(len(words)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[place], dtype=np.uint64)])
    return mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def chosen_paths(found: np.ndarray, sizes: np.ndarray, runs: int, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Leaf paths [text, runs * 2^levels] and the choices themselves, 16 bits each, as a signature."""
    starts = np.cumsum(sizes) - sizes
    paths, signature, node = [], [], 0
    for run in range(runs):
        path = np.full((len(sizes), 1), run, np.uint64)
        for level in range(1, levels + 1):
            choices = []
            for _ in range(2**level):
                node += 1
                seed = mixed(np.array([node], np.uint64) * np.uint64(BASE))[0]
                order = (found ^ seed) * (seed | np.uint64(1))
                order ^= order >> np.uint64(32)
                choices.append(np.minimum.reduceat(order * MIX_A, starts))
            choices = np.stack(choices, 1)
            signature.append((choices & np.uint64(0xFFFF)).astype(np.uint16))
            leaf = np.arange(choices.shape[1], dtype=np.uint64)
            path = mixed(np.repeat(path, 2, axis=1) * np.uint64(BASE) + choices + leaf)
        paths.append(path)
    return np.concatenate(paths, 1).view(np.int64), np.concatenate(signature, 1)


def write_paths(docs: DataFrame, path: str, runs: int) -> None:
    """Per document with a word: doc_id, set_id (equal for equal word sequences), leaf paths and signature."""

    def walk(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                words, counts = word_hashes(data, offsets)
                filled = np.flatnonzero(counts)
                if not len(filled):
                    continue
                counts = counts[filled]
                found, sizes = shingles(words, counts)
                paths, signature = chosen_paths(found, sizes, runs)
                rows = np.arange(len(filled) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo).take(pa.array(filled)),
                     pa.array(sequence_ids(words, counts)),
                     pa.ListArray.from_arrays(pa.array(rows * paths.shape[1], pa.int32()), pa.array(paths.ravel())),
                     pa.array([row.tobytes() for row in signature], pa.binary())],
                    names=["doc_id", "set_id", "paths", "signature"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        walk, "doc_id bigint, set_id bigint, paths array<bigint>, signature binary").write.parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): columns node and head, the smallest node, of each linked node.

    Alternates the large-star and small-star steps, which pull every node towards the smallest one near it, and
    cuts the lineage with a checkpoint after each round. It ends once each node has one edge, to a node that has none.
    """
    def nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("head"))

    def unfinished(pairs: DataFrame) -> bool:
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
        uses = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
        return not uses.where("up > 1 OR up = 1 AND n > 1").isEmpty()

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    done = edges.isEmpty()
    while not done:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(nearest(both), "a").where("b > a AND b != head").select(F.col("b").alias("a"), F.col("head").alias("b"))
        heads = nearest(large)
        small = (large.join(heads, "a").where("b != head").select(F.col("b").alias("a"), F.col("head").alias("b"))
                 .unionAll(heads.select("a", F.col("head").alias("b"))))
        edges = small.where("a != b").distinct().checkpoint()
        done = not unfinished(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("head")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("head")).distinct())


def alike(signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether enough choices are equal; their share estimates the Jaccard similarity."""
    return (signatures == other).mean(1) >= LEAST_AGREEMENT


def spanning_links(signatures: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all members of a bucket that are alike, directly or through others.

    Each member is compared with all that no link has reached yet, so copies cost little.
    """
    links, left = [], np.arange(len(signatures))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = alike(signatures[left], signatures[one])
            links += [(one, other) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def link_buckets(batches):
    """Pairs a, b of linked sets, from rows sorted by bucket."""
    def link(rows: pa.Table) -> pa.RecordBatch:
        buckets, ids = rows.column("bucket").to_numpy(), rows.column("set_id").to_numpy()
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[starts, len(ids)])
        first = np.repeat(starts, sizes)
        near = alike(signatures, signatures[first])
        simple = np.logical_and.reduceat(near, starts)  # all members are like the first one
        at = np.flatnonzero(np.repeat(simple, sizes) & (first != np.arange(len(ids))))
        one, other = [first[at]], [at]
        for start, size in zip(starts[~simple], sizes[~simple]):
            if size > 2 and (links := spanning_links(signatures[start : start + size])):
                a, b = np.array(links).T
                one.append(start + a)
                other.append(start + b)
        return pa.RecordBatch.from_arrays([pa.array(ids[np.concatenate(x)]) for x in (one, other)], names=["a", "b"])

    waiting = []  # the last bucket may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1]))
        if waiting and waiting[-1].column("bucket")[0].as_py() != buckets[0]:
            yield link(pa.Table.from_batches(waiting))
            waiting = []
        if last:
            yield link(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield link(pa.Table.from_batches(waiting))


def candidate_groups(sets: DataFrame) -> DataFrame:
    """node, head: groups of like sets that met in a bucket, directly or through others.

    All members of a bucket are compared with each other by signature, those of a large one in blocks.
    """
    met = sets.select("set_id", F.explode("paths").alias("path"))
    buckets = (met.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
               .select("path", F.ceil(F.col("members") / BLOCK_SETS).cast("int").alias("blocks")))
    block = F.pmod(F.hash("set_id"), "blocks")
    shared = (met.join(buckets, "path").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("set_id", F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other")).alias("bucket")))
    signed = shared.join(sets.select("set_id", "signature"), "set_id")
    links = signed.repartition("bucket").sortWithinPartitions("bucket", "set_id").mapInArrow(link_buckets, "a bigint, b bigint")
    return connected(links)


def overlaps(left: list[np.ndarray], right: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """Sizes of all intersections [left, right] of sets of numbers, by products of 0/1 matrices."""
    tokens = np.concatenate([*left, *right])
    names, which, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1  # numbers in one set only can't be in an intersection
    column = np.where(times[which] > 1, shared[which], -1)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared[-1]) + 1 if len(names) else 0, step):
        here = (column >= low) & (column < low + step)
        table = np.zeros((len(left) + len(right), min(step, int(shared[-1]) + 1 - low)), np.float32)
        table[row[here], column[here] - low] = 1
        common += table[: len(left)] @ table[len(left) :].T
    return common


def compare_block(rows: pa.Table, similarity: float) -> pa.Table:
    """Count the links among the sets of a block, or between two blocks, and join linked sets under one head."""
    texts = rows.column("text").combine_chunks()
    ids, ours = rows.column("set_id").to_numpy(), rows.column("block").to_numpy()
    copies = rows.column("copies").to_numpy()
    sets, names = [], []
    for _, _, data, offsets in text_blocks(texts):
        words, counts = word_hashes(data, offsets)
        found, sizes = shingles(words, counts)
        names.append(sequence_ids(words, counts))
        sets += [np.unique(x) for x in np.split(found, np.cumsum(sizes)[:-1])]
    # Rows that share a doc_id bring each other's texts along; only the text of the set counts, once.
    _, once = np.unique(np.where(np.concatenate(names) == ids, ids, ids[0]), return_index=True)
    keep = np.array([k for k in once if np.concatenate(names)[k] == ids[k]], np.int64)
    sets, ids, ours, copies = [sets[k] for k in keep], ids[keep], ours[keep], copies[keep]
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    one, two = np.flatnonzero(ours == low), np.flatnonzero(ours == high)
    links, head = np.zeros(len(ids), np.int64), np.arange(len(ids))
    size = np.array([len(x) for x in sets])

    def root(k: int) -> int:
        while head[k] != k:
            head[k] = head[head[k]]
            k = head[k]
        return k

    for at in range(0, len(one), 512):
        part = one[at : at + 512]
        common = overlaps([sets[k] for k in part], [sets[k] for k in two])
        linked = common >= similarity * (size[part][:, None] + size[two] - common) - 1e-3
        linked &= part[:, None] != two
        links[part] += linked @ copies[two]
        if low != high:
            links[two] += copies[part] @ linked
        for k, near in zip(part, linked):
            new = two[near]
            for other in new[head[new] != root(k)]:
                a, b = root(k), root(other)
                head[max(a, b)] = min(a, b)
    heads = ids[[root(k) for k in range(len(ids))]] if len(ids) else ids
    whole = np.full(len(ids), rows.column("blocks")[0].as_py() == 1)
    return pa.table({"set_id": ids, "links": links, "head": heads, "whole": whole})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    n_links counts the other documents whose sets of five-word shingles have at least the
    given Jaccard similarity; class_id is the smallest doc_id among the documents that
    such links connect. Texts with equal words are one set with copies. A text without a
    word has no links and is its own class.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = f"{shared_root(spark)}/paths-{uuid.uuid4().hex}"
    write_paths(docs, path, runs_for(recall, similarity))
    members = spark.read.parquet(path)
    sets = members.groupBy("set_id").agg(F.first("paths").alias("paths"), F.first("signature").alias("signature"))
    counted = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    groups = candidate_groups(sets)
    blocks = groups.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (groups.join(blocks, "head").join(counted, groups.node == counted.set_id)
              .withColumn("block", F.pmod(F.hash("node"), "blocks")))
    texts = (docs.join(placed, docs.doc_id.eqNullSafe(placed.doc_id))
             .select("head", "set_id", "copies", "blocks", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("head", "set_id", "copies", "blocks", "block", "text",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    compared = texts.groupBy("head", "low", "high").applyInArrow(
        lambda rows: compare_block(rows, similarity), "set_id bigint, links bigint, head bigint, whole boolean").checkpoint()

    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    # Only groups of several blocks still have to be put together.
    classes = compared.where("whole").select(F.col("set_id").alias("node"), "head").unionAll(
        connected(compared.where("NOT whole").select(F.col("set_id").alias("a"), F.col("head").alias("b"))))
    known = (counted.join(links, "set_id", "left").join(classes, counted.set_id == classes.node, "left")
             .select("set_id", F.col("doc_id").alias("first_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"),
                     F.coalesce("head", "set_id").alias("head")))
    class_ids = known.groupBy("head").agg(F.min("first_id").alias("class_id"))
    known = known.join(class_ids, "head").select("set_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    found = members.select("doc_id", "set_id").join(known, "set_id").select("doc_id", "class_id", "n_links")
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[A-Za-z0-9[^\x00-\x7F]]"), F.lit(False)))
    return found.unionAll(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_documents(spark, data_dir))
