"""Sampled SentencePiece segmentations that decode to exactly the text they came from.

A text may be cut into vocabulary pieces in many ways: the paths of a lattice. Forward
filtering sums the weights of all paths up to each character; backward sampling then
draws one path from the end, each in proportion to its weight. Draws come from a hash of
the row's key, so a row gets the same segmentation in every run.

Pieces never join two words, so the lattice of a text is a chain of word lattices. Each
distinct word of a batch is filtered once, and all its occurrences are sampled together.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.texts import read_documents, slices, utf8_rows

# Weight of a piece: (rank + 1) ** -SHARPNESS. Pieces of a BPE vocabulary are ranked by
# frequency; above 1, the draw favours segmentations into few, frequent pieces.
SHARPNESS = 2.0
SEED = 17
# Every path to a byte covers the same bytes, so a constant factor per byte changes no
# share; this one keeps the sums of common words near 1. Characters spelled in bytes shrink
# them by up to 1e8 a byte, so sums are scaled back before they leave the range of doubles.
PER_BYTE = 20.0
RESCALE_EVERY = 16


class PieceTrie:
    """The pieces of a SentencePiece model with byte fallback, as a trie over their bytes."""

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.spelled, self.bytes = [b""] * size, np.zeros(256, np.int32)
        children: list[dict[int, int]] = [{}]
        piece, weight = [-1], [0.0]
        for i in range(size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                self.spelled[i] = bytes([int(text[3:5], 16)])
                self.bytes[self.spelled[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.spelled[i] = text.replace("▁", " ").encode("utf-8")
                node = 0
                for byte in self.spelled[i]:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        piece.append(-1)
                        weight.append(0.0)
                    node = children[node][byte]
                piece[node] = i
                weight[node] = (1.0 - model.get_score(i)) ** -sharpness * PER_BYTE ** len(self.spelled[i])
        self.piece, self.weight = np.array(piece, np.int32), np.array(weight)
        self.byte_weight = float(size) ** -sharpness * PER_BYTE
        # Sorted node * 256 + byte, and the child each leads to: far smaller than a table of all bytes.
        edges = sorted((256 * node + byte, child) for node, by_byte in enumerate(children) for byte, child in by_byte.items())
        self.edges, self.children = np.array(edges, np.int32).reshape(-1, 2).T.copy()
        self.longest = max(map(len, self.spelled))

    def follow(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The child of each node by a byte; 0 if it has none."""
        edge = 256 * node + byte
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return np.where(self.edges[at] == edge, self.children[at], 0)

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space that precedes its first word."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8")

    def ways(self, data: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces found in the words, longest first: first byte, last byte, piece and weight.

        Characters that are no piece of their own are spelled in bytes.
        """
        char = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        char_last, alone = np.zeros(len(data), np.int64), np.zeros(len(data), bool)
        char_last[char[:-1]] = char[1:] - 1
        start, node, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
        at = start
        while len(start):
            node = self.follow(node, data[at])
            on = np.flatnonzero(node)
            start, node, at = start[on], node[on], at[on]
            ends = np.flatnonzero(self.piece[node] >= 0)
            found.append((start[ends], at[ends], self.piece[node[ends]], self.weight[node[ends]]))
            alone[start[ends][at[ends] == char_last[start[ends]]]] = True
            on = np.flatnonzero(at + 1 < word_end[start])
            start, node, at = start[on], node[on], at[on] + 1
        spelled = np.flatnonzero(np.repeat(~alone[char[:-1]], np.diff(char)))
        found.insert(0, (spelled, spelled, self.bytes[data[spelled]], np.full(len(spelled), self.byte_weight)))
        return tuple(np.concatenate(x) for x in zip(*found[::-1]))


class WordLattices:
    """Lattices of distinct words, each preceded by a space. A node is the place of a byte.

    Node n has the ways first[n] to first[n + 1]; each has the share of all paths to n up to
    and including it, the node before it (-1: the word's start) and its piece.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_rows(pc.binary_join_element_wise("", words, " "))
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        sizes = np.diff(offsets)
        begins = np.repeat(offsets[:-1], sizes)
        start, last, piece, weight = trie.ways(data, np.repeat(offsets[1:], sizes))
        order = np.argsort(last, kind="stable")
        start, last, self.piece, weight = start[order], last[order], piece[order], weight[order]
        self.back = np.where(start > begins[start], start - 1, -1)
        self.last = offsets[1:] - 1
        self.first = np.searchsorted(last, np.arange(len(data) + 1))

        # Forward filtering, the same byte of all words at a time.
        depth = last - begins[last]
        depth = depth.astype(np.uint16 if len(depth) and depth.max() < 1 << 16 else np.int64)
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.flatnonzero(np.diff(depth[by_depth])) + 1
        total = np.zeros(len(data) + 1)
        total[-1] = 1.0  # what back = -1 reads: nothing precedes a word
        for step, now in enumerate(np.split(by_depth, cuts) if len(data) else ()):
            weight[now] *= total[self.back[now]]
            groups = np.append(0, np.flatnonzero(np.diff(last[now])) + 1)
            here = last[now[groups]]
            total[here] = np.add.reduceat(weight[now], groups)
            if step % RESCALE_EVERY == RESCALE_EVERY - 1:  # later ways read the last few sums only
                scale = total[here]
                for back in range(min(trie.longest, step + 1)):
                    total[here - back] /= scale
                weight[now] /= np.repeat(scale, np.diff(np.append(groups, len(now))))
        sums = np.cumsum(weight / np.add.reduceat(weight, self.first[:-1])[last]) if len(data) else weight
        nodes_before = np.cumsum(np.diff(last, prepend=last[:1]) > 0)  # each node's shares add up to 1
        self.share = (sums - nodes_before).astype(np.float32)
        self.share[self.first[1:] - 1] = 2.0  # the last way takes what rounding leaves

    def sample(self, nodes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling of one path for each word occurrence, given by its last node.

        ``state`` has a 64-bit random state each. Returns all pieces in reading order and
        the number of pieces of each occurrence.
        """
        active, drawn = np.arange(len(nodes)), []
        counts = np.zeros(len(nodes), np.int64)
        while len(active):
            state = mixed(state)
            draw = (state >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            way = self.first[nodes]
            later = np.flatnonzero(draw >= self.share[way])
            while len(later):
                way[later] += 1
                later = later[draw[later] >= self.share[way[later]]]
            drawn.append((active, self.piece[way]))
            counts[active] += 1
            nodes = self.back[way]
            on = np.flatnonzero(nodes >= 0)
            active, nodes, state = active[on], nodes[on], state[on]
        ends = np.cumsum(counts)
        pieces = np.zeros(int(counts.sum()), np.int32)
        for step, (which, piece) in enumerate(drawn):
            pieces[ends[which] - 1 - step] = piece
        return pieces, counts


def mixed(x: np.ndarray) -> np.ndarray:
    """A step of the splitmix64 generator."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_texts(trie: PieceTrie, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in a row, and the number of pieces of each text; an empty text has none."""
    filled = pc.fill_null(texts, "")
    words = pc.split_pattern(filled, " ")
    distinct = words.flatten().dictionary_encode()
    lattices = WordLattices(trie, distinct.dictionary)
    nodes = lattices.last[distinct.indices.to_numpy()]
    starts = words.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    per_text = np.diff(starts)
    place = np.arange(len(nodes)) - np.repeat(starts[:-1], per_text)
    state = mixed(np.repeat(keys.astype(np.uint64), per_text) + mixed(place.astype(np.uint64)))
    pieces, counts = lattices.sample(nodes, state)
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])[starts]
    sizes = np.diff(ends)
    empty = pc.equal(filled, "").to_numpy(zero_copy_only=False)
    if empty.any():
        pieces = pieces[~np.repeat(empty, sizes)]
        sizes[empty] = 0
    return pieces, sizes


def segment(spark: SparkSession, model_path: str, seed: int = SEED) -> Callable[[str, str], Column]:
    """A column function (text, key) -> struct(pieces, n_pieces, restored).

    ``restored`` tells that decoding the pieces gives the text back. A null text has no
    pieces, like an empty one. Rows with equal keys and texts get equal segmentations.
    """
    model = spark.sparkContext.broadcast(PieceTrie(model_path))

    @F.arrow_udf("struct<pieces: array<int>, n_pieces: int, restored: boolean>")
    def draw(texts: pa.Array, keys: pa.Array) -> pa.Array:
        trie = model.value
        keys = keys.to_numpy(zero_copy_only=False)
        pieces, sizes, restored = [], [np.zeros(0, np.int64)], []
        for lo, hi in slices(texts, 1 << 20):
            part = texts.slice(lo, hi - lo)
            found, counts = sample_texts(trie, part, keys[lo:hi])
            ends = np.cumsum(counts).tolist()
            ids = found.tolist()
            for text, end, count in zip(part.to_pylist(), ends, counts.tolist()):
                restored.append(trie.decode(ids[end - count : end]) == (text or ""))
            pieces.append(found)
            sizes.append(counts)
        sizes = np.concatenate(sizes)
        offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)]).astype(np.int32)
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())),
             pa.array(sizes, pa.int32()), pa.array(restored, pa.bool_())], names=["pieces", "n_pieces", "restored"])

    return lambda text, key: draw(text, F.xxhash64(F.col(key), F.lit(seed)))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segment_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, pieces, n_pieces and restored of each whole text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless a path is given.
    """
    found = segment(docs.sparkSession, model_path or default_model())("text", "doc_id").alias("found")
    return docs.select("doc_id", found).select("doc_id", "found.*")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return segment_documents(read_documents(spark, data_dir))
