"""Which features a model relies on: accuracy lost when one feature's values change places among the rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbormaster.operators.models import score_prepared
from harbormaster.spec import FeatureSpec

# Rows among which values change places, chosen at random; no task sorts many more.
BLOCK_ROWS = 100_000


def rearranged(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """All rows once as they are (moved is NULL), and once for each feature, named in ``moved``, with its values rearranged.

    A hash deals rows to blocks and orders each block; every row takes the value of the one before it, the first
    that of the last. So each value is used exactly as often as before, and the same rows always change alike.
    """
    blocks = 1 + rows.count() // BLOCK_ROWS
    moved = F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, spec.features))).alias("moved")
    long = rows.select(spec.key, spec.label, *[F.col(f).cast("double").alias(f) for f in spec.features], moved)
    long = long.withColumn("place", F.xxhash64(F.lit(spec.seed), F.coalesce("moved", F.lit("")), spec.key))
    within = Window.partitionBy("moved", F.pmod("place", F.lit(blocks))).orderBy("place", spec.key)
    value = F.coalesce(*[F.when(F.col("moved") == f, F.col(f)) for f in spec.features])
    last = F.last(value).over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    taken = long.withColumn("taken", F.when(F.row_number().over(within) == 1, last).otherwise(F.lag(value).over(within)))
    return taken.select(spec.key, spec.label, "moved", *[
        F.when(F.col("moved") == f, F.col("taken")).otherwise(F.col(f)).alias(f) for f in spec.features])


def importance(model: PipelineModel, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(feature, n_test, correct_before, correct_after, importance, rank) over prepared rows with unique keys."""
    scored = score_prepared(model, rearranged(rows, spec), spec, keep=["moved", spec.label])
    right = scored.groupBy("moved").agg(F.count("*").alias("n_test"), F.count_if(F.col("prediction") == F.col(spec.label)).alias("correct"))
    before = right.where("moved IS NULL").select(F.col("correct").alias("correct_before"))
    lost = right.where("moved IS NOT NULL").join(F.broadcast(before)).withColumn(
        "importance", (F.col("correct_before") - F.col("correct")) / F.col("n_test"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "moved"))  # one row for each feature
    return lost.select(F.col("moved").alias("feature"), "n_test", "correct_before", F.col("correct").alias("correct_after"),
                       "importance", rank.alias("rank"))
