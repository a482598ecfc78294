"""Drift from counts that add up, for batches that arrive in pieces.

Rows become counts per batch, feature and bucket: a decile bin of the baseline or a category. Counts
of different pieces of a batch are simply added, so late rows can still join their batch. PSI is
computed from the sums, for every batch and monitored feature, whether or not the batch has values for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbormaster.functions.columns import PSI_EPS, bin_index, present_double, psi_term, sql_ident
from harbormaster.operators.drift import (
    BUCKETS,
    Baseline,
    build_baseline,
    category_shares,
    expected_shares,
    load_baseline,
    normal_cuts,
)
from harbormaster.spec import FeatureSpec


def numeric_buckets(base: Baseline) -> dict[str, tuple[list[float], list[float]]]:
    """Cuts and expected shares of each numeric feature that has a baseline.

    Entries that hold only a mean and a standard deviation stand for a normal distribution.
    """
    found = {}
    for name, entry in base.numeric.items():
        if entry.cuts and sum(entry.bin_counts):
            found[name] = (entry.cuts, expected_shares(entry.bin_counts))
        elif entry.mean is not None:
            found[name] = (normal_cuts(entry.mean, entry.std), [1 / BUCKETS] * BUCKETS)
    return found


def batch_counts(base: Baseline, rows: DataFrame, batch: str) -> DataFrame:
    """(batch, feature, bucket, n) of all monitored features; a NULL feature counts the batch's rows."""
    buckets = {f: bin_index(present_double(F.col(f)), cuts).cast("string") for f, (cuts, _) in numeric_buckets(base).items()}
    buckets |= {f: F.col(f).cast("string") for f in base.categorical_features}
    entries = [F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("bucket"))]
    entries += [F.struct(F.lit(f).alias("feature"), bucket.alias("bucket")) for f, bucket in buckets.items()]
    long = rows.select(batch, F.inline(F.array(*entries))).where("feature IS NULL OR bucket IS NOT NULL")
    return long.groupBy(batch, "feature", "bucket").agg(F.count("*").alias("n"))


def baseline_shares(base: Baseline) -> DataFrame:
    """(feature, kind, bucket, share, absent): absent is the PSI term of a bucket without rows."""
    categories = category_shares(base).where(F.col("feature").isin(list(base.categorical_features))).select(
        "feature", F.lit("categorical").alias("kind"), F.col("value").alias("bucket"), F.col("e_share").alias("share"))
    rows = [(f, "numeric", str(k), share) for f, (_, shares) in numeric_buckets(base).items() for k, share in enumerate(shares)]
    numeric = categories.sparkSession.createDataFrame(rows, "feature string, kind string, bucket string, share double")
    return numeric.unionByName(categories).withColumn("absent", psi_term(F.lit(0.0), F.col("share")))


def drift_of_counts(base: Baseline, counts: DataFrame, batch: str, batches: DataFrame | None = None) -> DataFrame:
    """(batch, records, feature, kind, psi, n, unseen_share) from counts of ``batch_counts``, pieces added up.

    ``batches`` lists all batches to report, if some may have no rows at all. A feature without values in a batch
    is compared as if all its shares were 0; one without values in the baseline has no row. unseen_share is the part
    of a category's n values that the baseline lacks.
    """
    summed = counts.groupBy(batch, "feature", "bucket").agg(F.sum("n").alias("n"))
    records = summed.where("feature IS NULL").select(batch, F.col("n").alias("records"))
    if batches is not None:
        records = batches.select(batch).distinct().join(records, batch, "left")
    shares = baseline_shares(base)
    found = summed.where("feature IS NOT NULL").join(shares, ["feature", "bucket"], "left")
    known = F.when(F.col("share").isNotNull(), F.col("n"))
    found = found.withColumn("seen", F.sum(known).over(Window.partitionBy(batch, "feature")))
    part = known / (F.col("seen") + F.when(F.col("kind") == "numeric", PSI_EPS).otherwise(0.0))
    totals = found.groupBy(batch, "feature").agg(
        F.sum("n").alias("total"), F.max("seen").alias("seen"), F.sum(psi_term(part, F.col("share")) - F.col("absent")).alias("gain"))
    features = shares.groupBy("feature", "kind").agg(F.sum("absent").alias("all_absent"))
    monitored = F.array(*map(F.lit, [*numeric_buckets(base), *base.categorical_features])).cast("array<string>")
    grid = records.select(batch, "records", F.explode(monitored).alias("feature")).join(features, "feature")
    unseen = F.coalesce((F.col("total") - F.coalesce("seen", F.lit(0))) / F.col("total"), F.lit(0.0))
    return grid.join(totals, [batch, "feature"], "left").select(
        batch, F.coalesce("records", F.lit(0)).alias("records"), "feature", "kind",
        (F.col("all_absent") + F.coalesce("gain", F.lit(0.0))).alias("psi"), F.coalesce("total", F.lit(0)).alias("n"),
        F.when(F.col("kind") == "categorical", unseen).alias("unseen_share"))


def with_mean(report: DataFrame, batch: str) -> DataFrame:
    """The report with each batch's mean PSI over its features, unweighted, on all its rows."""
    return report.join(report.groupBy(batch).agg(F.avg("psi").alias("mean_psi")), batch)


def recode_categories(base: Baseline, codes: dict[str, str]) -> Baseline:
    """The baseline with each feature's categories replaced by codes; ``codes`` maps a feature to SQL over ``value``."""
    value = F.col("value")
    for name, code in codes.items():
        value = F.when(F.col("feature") == name, F.expr(code).cast("string")).otherwise(value)
    counts = base.categorical.select("feature", value.alias("value"), "base_n").groupBy("feature", "value").agg(F.sum("base_n").alias("base_n"))
    return Baseline(base.numeric, counts, base.categorical_features)


def drift_between(rows: DataFrame, baseline: Baseline, batch: str, batches: DataFrame | None = None) -> DataFrame:
    """Drift of every batch of a table, in one scan: only the counts, few rows for each batch, are kept for the comparison."""
    return with_mean(drift_of_counts(baseline, batch_counts(baseline, rows, batch).checkpoint(), batch, batches), batch)


def drift_from_first(rows: DataFrame, batch: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(batch, feature, kind, psi, n, mean_psi): each batch of any table against its first, by value of ``batch``.

    Rows without a batch are left out. Columns may have any names.
    """
    names = {f"c{k}": name for k, name in enumerate([*numeric, *categorical])}
    short = list(names)
    spec = FeatureSpec(features=tuple(short), numeric=tuple(short[: len(numeric)]), categorical=tuple(short[len(numeric) :]))
    rows = rows.select(batch.alias("batch"), *[F.col(sql_ident(name)).alias(c) for c, name in names.items()]).where("batch IS NOT NULL")
    first = rows.agg(F.min("batch")).first()[0]
    built = build_baseline(rows.where(F.col("batch") == F.lit(first)), spec).checkpoint()
    found = drift_between(rows.where(F.col("batch") > F.lit(first)), load_baseline(built, spec), "batch")
    name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("feature")]
    return found.select("batch", name.alias("feature"), "kind", "psi", "n", "mean_psi")
