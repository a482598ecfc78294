"""Replays the training job through time: what would each quarter have been worth to the model of its first day?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.functions.columns import present_double
from harbormaster.operators import cleaning, metrics, models
from harbormaster.operators.cleaning import FillValues
from harbormaster.plans.common import Inputs
from harbormaster.plans.training import FITS_AT_ONCE, FOREST
from harbormaster.spec import FeatureSpec


def fill_values_before(rows: DataFrame, spec: FeatureSpec, days: list[date], time: str = "quarter") -> dict[date, FillValues]:
    """Fill values as of each of some days, from the rows before it, all in one scan for means and one for modes.

    The number of days must be small: each has its own aggregates.
    """
    def earlier(day, value):
        return F.when(F.col(time) < F.lit(day), value)

    counts = [F.count(earlier(day, F.lit(1))).alias(f"rows_{k}") for k, day in enumerate(days)]
    means = [F.avg(earlier(day, present_double(F.col(c)))).alias(f"{c}_{k}") for k, day in enumerate(days) for c in spec.mean_fill]
    found = rows.agg(*counts, *means).first()
    modes = {}
    for c in spec.mode_fill:
        uses = rows.where(F.col(c).isNotNull()).groupBy(c).agg(
            *[F.count(earlier(day, F.lit(1))).alias(f"n_{k}") for k, day in enumerate(days)])
        best = [F.min(F.when(F.col(f"n_{k}") > 0, F.struct(-F.col(f"n_{k}"), c))).alias(f"best_{k}") for k in range(len(days))]
        modes[c] = uses.agg(*best).first()
    return {day: FillValues(found[f"rows_{k}"], {c: found[f"{c}_{k}"] for c in spec.mean_fill},
                            {c: row[k][c] if row[k] else None for c, row in modes.items()}) for k, day in enumerate(days)}


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """(quarter, n_train, n_test, tn, fp, fn, tp, accuracy, f1) of a forest fitted on all that landed before the quarter."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))  # the day in UTC
    rows = io.manifest().select(spec.key, spec.label, *spec.features, F.trunc(landed, "quarter").alias("quarter")).distinct()
    path = io.path("backtest", "rows")
    rows.write.mode("overwrite").partitionBy("quarter").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    quarters = sorted(r.quarter for r in rows.select("quarter").distinct().collect())[1:]

    def judge(quarter: date, fills: FillValues) -> DataFrame:
        prepared = cleaning.apply_preparation(rows, spec, fills, keep=[spec.key, spec.label, "quarter"])
        model = models.fit_with_preparation(prepared.where(F.col("quarter") < F.lit(quarter)).drop("quarter"), spec, fills,
                                            models.random_forest(spec, **FOREST))
        scored = models.score_prepared(model, prepared.where(F.col("quarter") == F.lit(quarter)), spec, keep=[spec.label])
        return metrics.with_scores(metrics.confusion_cells(scored, label=spec.label)).select(
            F.lit(quarter).alias("quarter"), F.lit(fills.rows).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
            "tn", "fp", "fn", "tp", "accuracy", "f1")

    filled = fill_values_before(rows, spec, quarters) if quarters else {}
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:  # no quarter needs another one's model
        results = list(pool.map(judge, filled.keys(), filled.values()))
    if not results:
        return spark.createDataFrame([], "quarter date, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
                                         "accuracy double, f1 double")
    return reduce(DataFrame.unionAll, results)
