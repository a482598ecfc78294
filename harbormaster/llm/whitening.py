"""Whitens vectors: projects them on their principal components, each with variance one.

Entries become whole numbers, so sums over any number of rows are exact and do not depend on
how rows are dealt to tasks. Cross-products are taken bit by bit: the k-th bits of one dimension,
over 64 rows, fill one machine word. Two such words share as many ones as rows have both bits
set, and each count weighs as much as its two bits together. Only the finished covariance becomes floating-point.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.sources.tables import table_path

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
# Entries stay below this size once scaled; vectors with larger ones take no part.
LARGEST = 1 << 40
# Rows whose bits are packed together.
BLOCK_ROWS = 4096


def whole_numbers(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors and their entries as whole numbers, floor(1024 * entry) + 100000."""
    usable = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False).to_numpy(zero_copy_only=False))
    entries = pc.list_flatten(vectors.take(pa.array(usable))).cast(pa.float64())
    entries = np.floor(SCALE * entries.to_numpy(zero_copy_only=False).reshape(-1, dimensions))
    fits = (np.abs(entries) < LARGEST).all(1)  # false for NaN, which nulls have become
    return usable[fits], entries[fits].astype(np.int64) + SHIFT


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Words of 64 rows each, for every dimension and bit of its entries: (dimensions, bits, words)."""
    x = np.ascontiguousarray(np.pad(x, ((0, -len(x) % 64), (0, 0))).T)
    planes = [np.packbits((x >> k & 1).astype(bool), axis=1, bitorder="little") for k in range(bits)]
    return np.stack(planes, 1).view(np.uint64)


def exact_kind(largest: int) -> type:
    """The number type that holds sums up to ``largest`` exactly: machine integers, else unbounded ones."""
    return np.int64 if largest < 1 << 63 else object


def cross_products(x: np.ndarray) -> tuple[list[int], list[int]]:
    """Exact sums of x[:, i], and of x[:, i] * x[:, j] for all i <= j.

    Entries are first shifted by their column's smallest, which leaves them few bits; the sums are then put right.
    """
    (n, dimensions), least = x.shape, x.min(0)
    bits = int((x - least).max()).bit_length() or 1
    kind = exact_kind(n << 2 * bits)
    planes, weights = bit_planes(x - least, bits), np.array([1 << k for k in range(bits)], kind)
    flat = planes.reshape(-1, planes.shape[2])
    sums = [int(s) for s in np.bitwise_count(planes).sum(2, dtype=np.int64) @ weights]
    products, low = [], [int(m) for m in least]
    for i in range(dimensions):
        shared = sum(np.bitwise_count(planes[i, k] & flat[i * bits :]).sum(1, dtype=np.int64) * weights[k] for k in range(bits))
        shared = shared.reshape(-1, bits) @ weights
        products += [int(y) + low[i] * sums[j] + low[j] * sums[i] + n * low[i] * low[j] for j, y in enumerate(shared, i)]
    return [s + n * m for s, m in zip(sums, low)], products


@dataclass(frozen=True)
class Whitening:
    """What a set of vectors has in common: their number, sums, principal components and eigenvalues."""

    n: int
    sums: list[int]
    trace: float
    components: np.ndarray
    eigenvalues: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened rows, and each row's exact squared distance from the mean, times n squared."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        y = x - whole  # the mean is whole + rest / n
        white = (y - rest / self.n) @ self.components / np.sqrt(self.eigenvalues)
        largest = int(np.abs(y).max(initial=0))
        kind = exact_kind(len(rest) * largest * max(largest, self.n))
        squares, mixed = (y.astype(kind) ** 2).sum(1), y.astype(kind) @ rest.astype(kind)
        constant = sum(int(r) ** 2 for r in rest)
        return white, [self.n**2 * int(a) - 2 * self.n * int(b) + constant for a, b in zip(squares, mixed)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from column ``embedding`` of all rows; None if no vector is usable or all are equal.

    Vectors take part if they have the most frequent length and all their entries are finite, of a size below
    2**30. Tasks send exact sums only, one for each pair of dimensions.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("d")).count().where("d > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return None
    dimensions = usual.d

    def add_up(batches):
        total = np.zeros(1 + dimensions + dimensions * (dimensions + 1) // 2, object)
        for batch in batches:
            _, x = whole_numbers(batch.column("embedding"), dimensions)
            for block in np.split(x, range(BLOCK_ROWS, len(x), BLOCK_ROWS)):
                if len(block):
                    sums, products = cross_products(block)
                    total += np.array([len(block), *sums, *products], object)
        if total[0]:
            sums = pa.array(map(Decimal, total), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), sums], ["k", "total"])

    found = vectors.select("embedding").mapInArrow(add_up, "k int, total decimal(38,0)").groupBy("k").agg(F.sum("total").alias("total"))
    totals = [int(row.total) for row in found.orderBy("k").collect()]
    if not totals:
        return None
    n, sums, products = totals[0], totals[1 : dimensions + 1], iter(totals[dimensions + 1 :])
    covariance = np.zeros((dimensions, dimensions))
    for i in range(dimensions):
        for j in range(i, dimensions):
            covariance[i, j] = covariance[j, i] = (n * next(products) - sums[i] * sums[j]) / n**2
    eigenvalues, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    top = [k for k in np.argsort(-eigenvalues, kind="stable")[:components] if eigenvalues[k] > 1e-12 * trace]
    return Whitening(n, sums, trace, directions[:, top], eigenvalues[top]) if top else None


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Columns vec_id, whitened (one number for each component) and deviation, for every usable vector.

    ``deviation`` is the squared distance from the mean, times n squared, exactly. Null, short, and non-finite
    vectors are left out; repeated rows stay, and other columns are ignored.
    """
    def project(batches):
        for batch in batches:
            rows, x = whole_numbers(batch.column("embedding"), len(model.sums))
            white, deviation = model.apply(x)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                 pa.array(map(Decimal, deviation), pa.decimal128(38, 0))], ["vec_id", "whitened", "deviation"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        project, "vec_id bigint, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference."""
    z = [F.col("whitened")[k] for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.avg(c) for c in z], *[F.avg(z[i] * z[j]) for i, j in pairs]).first()
    return max(abs(mean - found[i] * found[j] - (i == j)) for (i, j), mean in zip(pairs, found[components:]))


def whitened_components(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector of the table ``embeddings``, one row for each of its first principal components.

    There are fewer components if the vectors vary in fewer directions, and no rows if they don't vary at all.
    ``deviation`` is null where it exceeds a long.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    white = whiten(vectors, model)
    explained = F.array(*[F.lit(float(e) / model.trace) for e in model.eigenvalues])
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("k")].alias("explained"),
        F.lit(identity_error(white, len(model.eigenvalues))).alias("identity_error"))
