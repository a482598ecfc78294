"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Vectors get one more component that gives all of them the same length, so the largest
inner product becomes the smallest distance. Each tree halves a sample at the median of a
random projection, again and again; all vectors are then routed to its leaves. A query
walks all trees at once: one priority queue holds the open branches of every tree, nearest
first. The vectors in the leaves it reaches are ranked by their exact inner product.
How many leaves a query visits is measured on the sample, to reach the wanted recall.
The nearest leaves come first: what they hold sets a floor that spares most later candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbormaster.sources.tables import table_path

NEIGHBOURS = 20
# Trees are fitted on at most so many vectors; every vector is indexed.
SAMPLE = 50_000
TREES = 8
LEAF_VECTORS = 512
# Share of the true neighbours that searches are set to find.
RECALL = 0.95
# Queries tried on the sample to see how many leaves that takes.
TRIALS = 200
# The best of so many vectors are every query's first candidates.
FIRST_VECTORS = 2000
# Leaves of each tree, on average, that are searched before the floor is raised.
NEAR_LEAVES = 2
# A task holds about so many copies of vectors at once on their way to leaves.
SENT_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: children of node i are 2i + 1 and 2i + 2."""

    normals: np.ndarray  # [tree, node, component]
    cuts: np.ndarray  # [tree, node]
    longest: float
    depth: int

    def lifted(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Append the component that makes indexed vectors equally long; queries get 0 there."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0)) if indexed else np.zeros(len(vectors))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each indexed vector in each tree: [vector, tree]."""
        lifted, found = self.lifted(vectors, True), []
        for normals, cuts in zip(self.normals, self.cuts):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((lifted * normals[node]).sum(1) > cuts[node])
            found.append(node)
        return np.stack(found, 1).astype(np.int32)

    def search(self, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs nearest to a query. A branch is as far as its farthest cut."""
        margins = self.normals @ self.lifted(query[None], False)[0] - self.cuts if self.depth else None
        first_leaf = 2**self.depth - 1
        queue = [(0.0, tree, 0) for tree in range(len(self.normals))]
        found = []
        while queue and len(found) < visits:
            far, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(margins[tree, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node))
        return found


def fit_forest(sample: np.ndarray, longest: float, vectors: int, trees: int = TREES, seed: int = 11) -> Forest:
    """Fit trees deep enough for ``vectors`` rows, as far as the sample can place the cuts."""
    depth = max(0, int(np.ceil(np.log2(max(vectors, 1) / LEAF_VECTORS))))
    depth = min(depth, max(0, int(np.log2(max(len(sample), 1) / 8))))
    random = np.random.default_rng(seed)
    dimensions = sample.shape[1] + 1
    normals = random.standard_normal((trees, 2**depth - 1, dimensions))
    cuts = np.zeros((trees, 2**depth - 1))
    empty = Forest(normals, cuts, longest, depth)
    lifted = empty.lifted(sample, True)
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            for k in range(2**level - 1, 2 ** (level + 1) - 1):
                members = np.flatnonzero(node == k)
                if len(members) > 1:  # the line between two members follows the data's shape
                    one, other = lifted[random.choice(members, 2, replace=False)]
                    if (one != other).any():
                        normals[tree, k] = one - other
                normals[tree, k] /= np.linalg.norm(normals[tree, k])
                along = lifted[members] @ normals[tree, k]
                cuts[tree, k] = np.median(along) if len(members) else 0.0
                node[members] = 2 * k + 1 + (along > cuts[tree, k])
    return empty


def visits_needed(forest: Forest, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """Leaves to visit so that the sample's own vectors find this share of their neighbours."""
    every = len(forest.normals) * 2**forest.depth
    asked = np.arange(0, len(sample), max(1, len(sample) // TRIALS))
    if not forest.depth or len(sample) <= neighbours:
        return every
    leaves, order = forest.leaves(sample), np.zeros((len(forest.normals), 2 ** (forest.depth + 1) - 1), np.int64)
    reached = []
    for k in asked:
        score = sample @ sample[k]
        score[k] = -np.inf
        true = np.argpartition(-score, neighbours - 1)[:neighbours]
        for place, (tree, leaf) in enumerate(forest.search(sample[k], every)):
            order[tree, leaf] = place + 1
        reached.append(order[np.arange(leaves.shape[1]), leaves[true]].min(1))
    return int(np.ceil(np.quantile(np.concatenate(reached), recall)))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of rows that are no null, zero, or partly null or non-finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
            .where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, limit: int) -> np.ndarray:
    """Places of the highest scores of each query, ties to the smaller vec_id."""
    order = np.lexsort((vec, -score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < limit]


def slices(batch: pa.RecordBatch, copies: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts so small that ``copies`` of each row make about ``SENT_ROWS`` rows."""
    size = max(1, SENT_ROWS // max(1, copies))
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors found for each query, itself excluded.

    Rows with equal vectors tie and go by vec_id, so no more than ``neighbours`` + 1 of them
    can be among the nearest; only those are indexed, however many copies there are. Queries
    with equal vectors are searched as one, for one vector more, as each may find itself.
    """
    spark, wanted = vectors.sparkSession, neighbours + 1
    every = usable(vectors)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = every.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= wanted).drop("copy").distinct()
    spelled = F.concat_ws(" ", F.col("vector").cast("array<string>"))
    asked = usable(queries).withColumn("question", F.unhex(F.md5(spelled)))
    questions = asked.groupBy("question").agg(F.first("vector").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count, longest = every.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    by_hash = [F.xxhash64("vec_id"), "vec_id"]
    chosen = every.orderBy(*by_hash).limit(SAMPLE).distinct().orderBy(*by_hash).toArrow()
    sample = matrix(chosen.column("vector"))
    fitted = fit_forest(sample, longest, count)
    visits = visits_needed(fitted, sample, neighbours, recall)
    forest = spark.sparkContext.broadcast(fitted)
    few = spark.sparkContext.broadcast(chosen.slice(0, FIRST_VECTORS).combine_chunks())

    def route(batches):
        trees = len(forest.value.normals)
        for batch in (part for whole in batches for part in slices(whole, trees)):
            leaves = forest.value.leaves(matrix(batch.column("vector")))
            rows = np.repeat(np.arange(batch.num_rows), trees)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(trees, dtype=np.int32), batch.num_rows)), pa.array(leaves.ravel()),
                 *(batch.column(name).take(pa.array(rows)) for name in ("vec_id", "vector"))],
                names=["tree", "leaf", "vec_id", "vector"])

    def walk(begin, end):
        """Send each question to the leaves that its search reaches from place ``begin`` up to ``end``."""
        def send(batches):
            for batch in (part for whole in batches for part in slices(whole, end - begin)):
                reached = [forest.value.search(query, end)[begin:] for query in matrix(batch.column("vector"))]
                if any(reached):
                    rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in reached]))
                    tree, leaf = np.array([x for found in reached for x in found], np.int32).T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree), pa.array(leaf), *(batch.column(name).take(rows) for name in ("question", "vector", "floor"))],
                        names=["tree", "leaf", "question", "vector", "floor"])
        return send

    def rank(questions: pa.Table | pa.RecordBatch, members: pa.Table, floor: np.ndarray) -> pa.Table:
        """The best members for each question, as far as they reach its floor."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(floor) and len(members):
            vec, vectors, asked = members.column("vec_id").to_numpy(), matrix(members.column("vector")), matrix(questions.column("vector"))
            for at in range(0, len(asked), 256):
                scores = np.einsum("qd,vd->qv", asked[at : at + 256], vectors)
                row, column = np.nonzero(scores >= floor[at : at + 256, None])
                row, other, scores = at + row, vec[column], scores[row, column]
                top = best(row, other, scores, wanted)
                found.append((row[top], other[top], scores[top]))
        row, other, scores = map(np.concatenate, zip(*found))
        return pa.table({"question": questions.column("question").take(pa.array(row)), "vec_id": other, "score": scores})

    def rank_few(batches):
        for batch in batches:
            yield from rank(batch, few.value, np.full(batch.num_rows, -np.inf)).to_batches()

    def rank_leaf(questions: pa.Table, members: pa.Table) -> pa.Table:
        floor = questions.column("floor").to_numpy()
        return rank(questions, members, floor - 1e-9 * np.abs(floor))  # sums may be rounded in another order

    def ranked(candidates: DataFrame, key: str, limit: int) -> DataFrame:
        place = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
        return (candidates.groupBy(key, "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= limit))

    kind, result = dict(every.dtypes)["vector"], "question binary, vec_id bigint, score double"
    leaves = indexed.mapInArrow(route, f"tree int, leaf int, vec_id bigint, vector {kind}").groupBy("tree", "leaf")
    found = questions.mapInArrow(rank_few, result).checkpoint()
    near = min(visits, NEAR_LEAVES * TREES)
    for begin, end in ((0, near), (near, visits)):
        if begin < end:
            least = F.when(F.count("*") == wanted, F.min("score")).otherwise(float("-inf"))
            floors = found.groupBy("question").agg(least.alias("floor"))
            sent = questions.join(floors, "question").mapInArrow(
                walk(begin, end), f"tree int, leaf int, question binary, vector {kind}, floor double")
            more = sent.groupBy("tree", "leaf").cogroup(leaves).applyInArrow(rank_leaf, result)
            found = ranked(found.unionAll(more), "question", wanted).select("question", "vec_id", "score").checkpoint()
    answers = asked.select(F.col("vec_id").alias("query_id"), "question").join(found, "question").where("vec_id != query_id")
    return ranked(answers, "query_id", neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.schema("vec_id bigint, embedding array<float>").parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
