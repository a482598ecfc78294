"""Corpus operators against brute force, exact round trips and expected values, on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from harbormaster.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_chunks,
    nearest_neighbours,
    piece_sampling,
    repeated_text,
    sharding,
    token_store,
    toxicity,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, a shared passage, empty and null texts, a null id and a repeated row."""
    base, passage = prose(1), prose(2, 20)
    near = base.replace(base.split()[40], "changed")
    texts = [(1, base), (2, base), (3, near), (4, prose(3) + " " + passage), (5, passage + "\n" + prose(4)), (6, ""),
             (7, None), (None, prose(5)), (8, "Ünï çödé ▁ 漢字 😀\n\n  tabs\t"), (8, "Ünï çödé ▁ 漢字 😀\n\n  tabs\t"), (9, "!!! 123"),
             (10, "x" * 3000), (11, "one two")]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def by_id(row):
    return (row[0] is None, row[0] or 0, row[1] or "")


def test_repeated_text_equals_brute_force(docs):
    def order(doc_id):
        return (doc_id is None, doc_id or 0)

    first, want = {}, []
    for doc_id, text in sorted(rows_of(docs), key=by_id):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], order(doc_id))
    for doc_id, text in rows_of(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < order(doc_id):
                gone[k : k + 50] = b"\1" * 50
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_text.remove_repeats(docs).collect()), key=str) == sorted(want, key=str)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found[1] == found[2] == found[3] == (1, 2)
    assert found[4] == (4, 0) and found[6] == (6, 0) and found[7] == (7, 0) and found[8] == (8, 1)
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_like_members_of_a_bucket_meet_whatever_else_is_in_it():
    """Members 1 and 3 are alike, as are 2 and 4; the first member is like none of them."""
    pick = np.random.default_rng(5)
    unlike, one, two = pick.integers(0, 1 << 16, (3, 60)).astype(np.uint16)
    rows = [(7, 10, unlike), (7, 11, one), (7, 12, two), (7, 13, one), (7, 14, two), (8, 10, unlike), (8, 15, unlike), (9, 11, one), (9, 12, two)]
    table = pa.table({"bucket": [r[0] for r in rows], "set_id": [r[1] for r in rows], "signature": [r[2].tobytes() for r in rows]})
    for size in (1, 2, 3, 20):
        found = [tuple(x.values()) for b in jaccard_join.link_buckets(table.to_batches(size)) for x in b.to_pylist()]
        assert sorted(found) == [(10, 15), (11, 13), (12, 14)]


def test_near_duplicates_among_texts_from_one_pool(spark):
    """Pairs of near copies, among many texts that share two fifths of their passages."""
    common, rows = prose(0, 170), []
    for k in range(150):
        own = prose(1000 + k, 130)
        rows += [(k, f"{common} {own}"), (1000 + k, f"{common} {own} {prose(5000 + k, 8)}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert sum(found[k] == found[1000 + k] == k for k in range(150)) >= 149


def test_token_table_round_trip(spark, docs, tmp_path):
    path = token_store.default_tokenizer()
    token_store.write_token_table(docs, path, str(tmp_path / "tokens"))
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows_of(docs), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_token_table(spark, str(tmp_path / "tokens")).collect()), key=lambda r: r[1]) == want


def test_any_packed_id_is_addressable():
    ids = np.random.default_rng(1).integers(0, 1 << 17, 3000).astype(np.uint32)
    packed = token_store.PackedIds(token_store.pack_ids(ids))
    assert (packed.all() == ids).all() and all(packed[k] == ids[k] for k in range(0, 3000, 37))
    assert len(token_store.PackedIds(token_store.pack_ids(ids[:0])).all()) == 0


def test_sampled_pieces_restore_the_text(docs):
    one, two = ([tuple(r) for r in piece_sampling.segment_documents(docs).collect()] for _ in range(2))
    assert one == two and all(restored for *_, restored in one)


def test_pieces_are_drawn_by_weight():
    """All segmentations of one word appear as often as their weights say."""
    trie = piece_sampling.PieceTrie(piece_sampling.default_model())
    lattices = piece_sampling.WordLattices(trie, pa.array(["the"]))
    n = 200_000
    pieces, counts = lattices.sample(np.repeat(lattices.last, n), piece_sampling.mixed(np.arange(n, dtype=np.uint64)))
    weights = {}

    def extend(left, path, weight):
        if not left:
            weights[path] = weight
        for i, spelled in enumerate(trie.spelled):
            if i > 258 and spelled and left.startswith(spelled):
                node = 0
                for byte in spelled:
                    node = int(trie.follow(np.array([node]), byte)[0])
                extend(left[len(spelled) :], (*path, i), weight * trie.weight[node])

    extend(b" the", (), 1.0)
    ends = np.cumsum(counts)
    best = max(weights, key=weights.get)
    share = np.mean([tuple(pieces[e - c : e]) == best for e, c in zip(ends[:20000], counts)])
    assert abs(share - weights[best] / sum(weights.values())) < 0.02


def test_long_runs_of_characters_spelled_in_bytes_leave_other_texts_alone():
    trie = piece_sampling.PieceTrie(piece_sampling.default_model())
    unusual, usual = "\U0001F9FF" * 400, prose(6)
    both, counts = piece_sampling.sample_texts(trie, pa.array([unusual, usual]), np.array([1, 2]))
    alone, _ = piece_sampling.sample_texts(trie, pa.array([usual]), np.array([2]))
    assert trie.decode(both[: counts[0]].tolist()) == unusual
    assert both[counts[0] :].tolist() == alone.tolist()


def test_benchmark_passages_with_edits(spark):
    item = prose(7, 30)
    edited = item[:50] + "#" + item[51:120] + item[122:]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id bigint, text string")
    texts = spark.createDataFrame([(1, prose(8) + " " + item.upper()), (2, edited), (3, prose(9)), (4, None), (5, "short")],
                                  "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(1, 1, 0), (2, 1, 3), (5, 3, 0)}
    assert decontamination.fewest_edits("kitten", "the sitting cat") == 2


def test_repeated_passages_go_from_end_to_end(spark):
    """Passages of 2 to 8 lines inside otherwise different texts."""
    rows, want = [], {}
    for size in range(2, 9):
        passage = [prose(100 * size + k, 30) for k in range(size)]
        for copy in range(2):
            above, below = ([prose(f"{size} {copy} {side} {k}", 9) for k in range(3)] for side in "ab")
            rows.append((10 * size + copy, "\n".join([*above, *passage, *below])))
            want[10 * size + copy] = "\n".join([*above, *([] if copy else passage), *below])
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(docs).collect()} == want


def test_copies_leave_no_single_lines(spark):
    texts = ["\n".join(prose(f"{size} {k}", 9) for k in range(size)) for size in range(2, 11)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in enumerate(texts * 3)], DOCS)
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_repeated_lines(spark):
    shared = "\n".join(prose(k, 9) for k in range(20, 40))
    single = shared.splitlines()[3]
    rows = [(1, shared), (2, shared), (3, "own line\n" + shared + "\nlast line"), (4, prose(50)), (5, None), (6, ""),
            (7, "\n" + shared.replace("\n", "\r\n\n") + "\n\n"), (8, "above\n" + single + "\nbelow"), (None, shared)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(docs).collect()}
    assert kept == {1: shared, 3: "own line\nlast line", 4: rows[3][1], 5: None, 6: "", 8: rows[7][1], None: shared}


def test_nearest_neighbours_recall(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3020, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for k in range(0, 3000, 20):
        score = vectors @ vectors[k]
        score[k] = -np.inf
        hits += len(found[k] & set(np.argsort(-score)[:20].tolist()))
    assert len(found) == 150 and all(len(x) == 20 for x in found.values()) and hits / 3000 >= 0.9


def test_equal_vectors_are_neighbours_by_id(spark):
    """Fifty copies, one of them in many repeated rows: each query finds the smallest other ids."""
    rows = [(k, [1.0, 2.0]) for k in range(50)] + [(3, [1.0, 2.0])] * 40 + [(60, [-1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [*range(1, 21)], 20: [*range(20)], 40: [*range(20)], 60: [*range(20)]}


def test_languages(spark):
    samples = {"aa": [b"the cat and the dog and the bird"] * 9, "bb": ["der hund und die katze über".encode()] * 9}
    find = language_id.language_of(language_id.train_context_trees(samples), spark)
    texts = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, "12 !"), (4, None), (5, "")], "doc_id int, text string")
    found = {r.doc_id: r.p.lang_pred for r in texts.select("doc_id", find("text").alias("p")).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_long_texts_leave_every_language_a_sample(spark):
    rows = [(k, "long " * 1000, "aa") for k in range(3)] + [(k, "long " * 1000 if k % 5 == 0 else "short", "bb") for k in range(10, 40)]
    rows += [(50, "", "cc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.sample_texts(docs, bytes_per_language=2000)
    assert set(found) == {"aa", "bb"} and len(found["aa"]) == 3 and len(found["bb"]) == 30
    assert all(sum(map(len, texts)) <= 2000 for texts in found.values())


def test_toxicity_on_held_out_texts(spark, sf001):
    labels = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet"))
    rows = toxicity.toxicity_scores(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85 and hits / sum(r.predicted for r in rows) > 0.85
    assert all(0 <= r.score <= 1 for r in rows)


def test_flow_moves_the_fewest_bytes():
    have, want = [50, 0, 10, 0], [15, 15, 15, 15]
    flow = sharding.cheapest_flow(have, want, [[int(i != j) for j in range(4)] for i in range(4)])
    assert [sum(row) for row in flow] == have and [sum(c) for c in zip(*flow)] == want
    assert sum(flow[i][j] for i in range(4) for j in range(4) if i != j) == 35


def test_shards_are_even_and_complete(sf001, spark):
    rows = sharding.balanced_shards(spark, sf001).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 1000 and len(sizes) == 16 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
