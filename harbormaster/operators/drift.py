"""Population Stability Index (PSI) drift monitoring.

The baseline is a per-feature summary of the training rows: moments, decile
cuts and bin counts for numeric features, value counts for categorical ones.
Its numeric part is bounded by (features x bins) numbers, so the cuts are
inlined into the plan as literals and a batch is binned by a CASE chain inside
one projection: no join, no broadcast, one map-side-combined aggregation per
batch group. Categorical shares join the batch's aggregated value counts to the
baseline's value counts, so the join only ever sees (group, feature, value)
counts, never rows.

With baseline shares e, batch shares a and eps = 1e-6, every PSI here is
sum((a - e) * ln((a + eps) / (e + eps))).
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbormaster.functions.columns import PSI_EPS, bin_index, present_double, psi_term
from harbormaster.operators.stats import value_counts
from harbormaster.spec import FeatureSpec

BUCKETS = 10

BASELINE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("cuts", T.ArrayType(T.DoubleType())),
    T.StructField("bin_counts", T.ArrayType(T.LongType())),
    T.StructField("value_counts", T.MapType(T.StringType(), T.LongType())),
])


def decile_fractions(buckets: int = BUCKETS) -> list[float]:
    return [k / buckets for k in range(1, buckets)]


def numeric_long(df: DataFrame, columns, ids=()) -> DataFrame:
    """(ids..., feature, value) with value NULL when missing (NULL or NaN)."""
    return df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), present_double(F.col(c)).alias("value")) for c in columns
    ])))


def exact_cuts(long: DataFrame, fractions: list[float]) -> DataFrame:
    """(feature, cuts) from (feature, value): the values at rank fraction * (n - 1), linearly interpolated."""
    return cuts_of_counts(long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")), fractions)


def cuts_of_counts(counts: DataFrame, fractions: list[float]) -> DataFrame:
    """``exact_cuts`` from (feature, value, n), where equal values are counted already.

    The distinct values are range-partitioned. A running count within each partition, added to the
    sizes of the partitions before it, then gives every value's ranks, so no task holds a whole
    feature. Only those sizes, one per partition and feature, are broadcast.
    """
    placed = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    feature = Window.partitionBy("feature")
    earlier = F.sum("size").over(feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy("feature", "part").agg(F.sum("n").alias("size")).select(
        "feature", "part", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("size").over(feature).alias("total"))
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (placed.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(sizes), ["feature", "part"])
              .select("feature", "value", "total", "n", (F.col("before") + F.col("upto")).alias("upto")))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("value")))

    places = [(F.col("total") - 1) * F.lit(p) for p in fractions]
    found = ranked.groupBy("feature").agg(F.max("total").alias("total"), *[
        value_at(side(place)).alias(f"{name}_{k}")
        for k, place in enumerate(places) for name, side in (("low", F.floor), ("high", F.ceil))])
    cuts = [F.when(F.col(f"low_{k}") == F.col(f"high_{k}"), F.col(f"low_{k}")).otherwise(
        (F.ceil(place) - place) * F.col(f"low_{k}") + (place - F.floor(place)) * F.col(f"high_{k}"))
        for k, place in enumerate(places)]
    return found.select("feature", F.array(*cuts).alias("cuts"))


def quantile_edges(df: DataFrame, columns, buckets: int = BUCKETS, exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """(feature, n, mean, std, cuts) over present values.

    exact=True: cut k is the value at rank k/buckets * (n - 1), linearly
    interpolated.
    exact=False: ``percentile_approx`` with rank error about n / accuracy and a
    bounded sketch per task; every cut is a value of the column.
    """
    fr = decile_fractions(buckets)
    long = numeric_long(df, columns).where(F.col("value").isNotNull())
    stats = [F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")]
    if exact:
        return long.groupBy("feature").agg(*stats).join(exact_cuts(long, fr), "feature")
    sketch = F.percentile_approx(F.col("value"), F.array(*[F.lit(p) for p in fr]), accuracy)
    return long.groupBy("feature").agg(*stats, sketch.alias("cuts"))


def binned_counts(df: DataFrame, cuts: dict[str, list[float]], group: list[str],
                  extra_counts=(), buckets: int = BUCKETS) -> DataFrame:
    """One row per group: ``__bins_<f>`` array<bigint> of bin counts and ``__n_<f>``.

    ``extra_counts`` columns get just a non-NULL count ``__n_<c>``. A group
    keeps every feature even when a feature has no present value there.
    """
    binned = df.select(*group, *[
        bin_index(present_double(F.col(f)), cuts[f]).alias(f"__b_{i}") for i, f in enumerate(cuts)
    ], *[F.col(c) for c in extra_counts])
    aggs: list[Column] = []
    for i, f in enumerate(cuts):
        b = F.col(f"__b_{i}")
        aggs.append(F.array(*[F.count(F.when(b == k, F.lit(1))) for k in range(buckets)]).alias(f"__bins_{f}"))
        aggs.append(F.count(b).alias(f"__n_{f}"))
    for c in extra_counts:
        aggs.append(F.count(F.col(c)).alias(f"__n_{c}"))
    if group:
        return binned.groupBy(*group).agg(*aggs)
    return binned.agg(*aggs)


@dataclass
class NumericBaseline:
    feature: str
    n: int
    mean: float | None
    std: float | None
    cuts: list[float]
    bin_counts: list[int]


@dataclass
class Baseline:
    """A loaded baseline: numeric entries on the driver (bounded by features x bins)
    and categorical value counts as a DataFrame (feature, value, base_n)."""
    numeric: dict[str, NumericBaseline]
    categorical: DataFrame | None = None
    categorical_features: tuple[str, ...] | list[str] = ()


def many_valued(counts: DataFrame, most: int) -> list[str]:
    """Features with more than ``most`` different values in (feature, value, n)."""
    return [r.feature for r in counts.groupBy("feature").count().where(F.col("count") > most).collect()]


def build_baseline(rows: DataFrame, spec: FeatureSpec, exact: bool = True,
                   buckets: int = BUCKETS, apart: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Baseline rows (BASELINE_SCHEMA) from raw rows: two passes for numeric, one for categorical.

    Features named in ``apart`` get no value counts here, as they are kept in a table of their own.
    """
    stats = {r["feature"]: r for r in quantile_edges(rows, spec.numeric, buckets, exact).collect()}
    cuts = {f: [float(x) for x in (stats[f]["cuts"] if f in stats else [])] for f in spec.numeric}
    bins = binned_counts(rows, cuts, [], buckets=buckets)
    numeric_rows = []
    for f in spec.numeric:
        s = stats.get(f)
        numeric_rows.append(F.struct(
            F.lit(f).alias("feature"), F.lit("numeric").alias("kind"),
            F.lit(int(s["n"]) if s else 0).cast("bigint").alias("n"),
            F.lit(s["mean"] if s else None).cast("double").alias("mean"),
            F.lit(s["std"] if s else None).cast("double").alias("std"),
            F.array(*[F.lit(x) for x in cuts[f]]).cast("array<double>").alias("cuts"),
            F.col(f"__bins_{f}").cast("array<bigint>").alias("bin_counts"),
            F.lit(None).cast("map<string,bigint>").alias("value_counts"),
        ))
    numeric = bins.select(F.inline(F.array(*numeric_rows)))
    counts = value_counts(rows, spec.categorical, dropna=True)
    categorical = counts.groupBy("feature").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.map_from_entries(F.collect_list(F.when(~F.col("feature").isin(list(apart)), F.struct("value", "n")))).alias("value_counts"),
    ).select(
        "feature", F.lit("categorical").alias("kind"), "n",
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"),
        F.lit(None).cast("array<double>").alias("cuts"), F.lit(None).cast("array<bigint>").alias("bin_counts"),
        F.when(~F.col("feature").isin(list(apart)), F.col("value_counts")).cast("map<string,bigint>").alias("value_counts"),
    )
    return numeric.unionByName(categorical)


def load_baseline(baseline: DataFrame, spec: FeatureSpec, apart: DataFrame | None = None) -> Baseline:
    """Split baseline rows into driver-side numeric entries and categorical counts.

    ``apart`` holds the counts (feature, value, n) of features with too many values for the baseline rows.
    """
    numeric = {}
    rows = baseline.where(F.col("value_counts").isNull() & ~F.col("kind").eqNullSafe("categorical")).collect()
    for r in rows:
        numeric[r["feature"]] = NumericBaseline(
            r["feature"], int(r["n"] or 0), r["mean"], r["std"],
            [float(x) for x in (r["cuts"] or [])],
            [int(x) for x in (r["bin_counts"] or [])],
        )
    cat = baseline.where(F.col("value_counts").isNotNull()).select(
        "feature", F.explode("value_counts").alias("value", "base_n"))
    if apart is not None:
        cat = cat.unionByName(apart.withColumnRenamed("n", "base_n"))
    cat_features = [f for f in spec.categorical]
    return Baseline(numeric, cat, cat_features)


def normal_cuts(mean: float | None, std: float | None, buckets: int = BUCKETS) -> list[float]:
    """mean + std * z_k over the standard normal k/buckets quantiles; std 1.0 when NULL or 0."""
    m = 0.0 if mean is None else float(mean)
    s = 1.0 if (std is None or std == 0) else float(std)
    z = NormalDist()
    return [m + s * z.inv_cdf(p) for p in decile_fractions(buckets)]


def _numeric_psi(counts: Column, n: Column, expected: list[float]) -> Column:
    a = [counts.getItem(k) / (n + F.lit(PSI_EPS)) for k in range(len(expected))]
    terms = [psi_term(a[k], F.lit(float(expected[k]))) for k in range(len(expected))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def expected_shares(bin_counts: list[int]) -> list[float]:
    total = float(sum(bin_counts))
    return [c / (total + PSI_EPS) for c in bin_counts]


def category_shares(base: Baseline) -> DataFrame:
    """(feature, value, base_n, e_share, term0): baseline shares and the PSI term of an absent value."""
    w = Window.partitionBy("feature")
    return (
        base.categorical
        .withColumn("e_share", F.col("base_n") / F.sum("base_n").over(w))
        .withColumn("term0", psi_term(F.lit(0.0), F.col("e_share")))
    )


def drift_by_group(base: Baseline, batch: DataFrame, spec: FeatureSpec, group: str | None = None,
                   moments: bool = False, features=None) -> DataFrame:
    """PSI of every monitored feature, per value of ``group`` (or once for the whole batch).

    Columns: [group], feature, kind, psi, n, n_base, unseen, unseen_share, counts.
    Numeric features use the stored cuts and real baseline bin shares, or with
    ``moments`` normal cuts rebuilt from mean and std with shares 1/buckets.
    Categorical PSI sums over the baseline's values; a value the batch lacks
    scores (0 - e) * ln(eps / (e + eps)), written as a per-feature constant
    plus a correction for the values the batch does have, so no grid of
    groups x baseline values is ever built.
    """
    features = list(features) if features is not None else list(spec.features)
    gcol = group or "__all"
    if group is None:
        batch = batch.withColumn("__all", F.lit(0))
    numeric = [f for f in features if f in base.numeric]
    categorical = [f for f in features if f in base.categorical_features and f not in base.numeric]

    cuts, expected = {}, {}
    for f in numeric:
        nb = base.numeric[f]
        if moments:
            cuts[f] = normal_cuts(nb.mean, nb.std)
            expected[f] = [1.0 / BUCKETS] * BUCKETS
        else:
            cuts[f] = nb.cuts
            expected[f] = expected_shares(nb.bin_counts)
    wide = binned_counts(batch, cuts, [gcol], extra_counts=categorical)

    num_rows = [F.struct(
        F.lit(f).alias("feature"), F.lit("numeric").alias("kind"),
        _numeric_psi(F.col(f"__bins_{f}"), F.col(f"__n_{f}"), expected[f]).alias("psi"),
        F.col(f"__n_{f}").alias("n"),
        F.lit(int(base.numeric[f].n)).cast("bigint").alias("n_base"),
        F.col(f"__bins_{f}").alias("counts"),
    ) for f in numeric]
    cat_rows = [F.struct(
        F.lit(f).alias("feature"), F.lit("categorical").alias("kind"),
        F.lit(None).cast("double").alias("psi"),
        F.col(f"__n_{f}").alias("n"),
        F.lit(None).cast("bigint").alias("n_base"),
        F.lit(None).cast("array<bigint>").alias("counts"),
    ) for f in categorical]
    per_feature = wide.select(F.col(gcol), F.inline(F.array(*(num_rows + cat_rows))))
    if not categorical:
        out = per_feature.withColumn("unseen", F.lit(None).cast("bigint"))
    else:
        shares = category_shares(base).where(F.col("feature").isin(categorical))
        constant = shares.groupBy("feature").agg(F.sum("term0").alias("c_psi"), F.sum("base_n").alias("c_base"))
        counts = value_counts(batch, categorical, ids=[gcol], dropna=True).withColumnRenamed("n", "batch_n")
        joined = counts.join(shares, ["feature", "value"], "left")
        w = Window.partitionBy(gcol, "feature")
        seen_total = F.sum(F.when(F.col("e_share").isNotNull(), F.col("batch_n")).otherwise(0)).over(w)
        a_share = F.col("batch_n") / F.greatest(F.lit(1), seen_total)
        joined = joined.withColumn("a_share", a_share)
        partial = joined.groupBy(gcol, "feature").agg(
            F.sum(F.when(F.col("e_share").isNotNull(),
                         psi_term(F.col("a_share"), F.col("e_share")) - F.col("term0"))).alias("c_partial"),
            F.sum(F.when(F.col("e_share").isNull(), F.col("batch_n")).otherwise(0)).alias("c_unseen"),
        )
        out = (
            per_feature.join(partial, [gcol, "feature"], "left")
            .join(constant, "feature", "left")
            .withColumn("psi", F.when(F.col("kind") == "categorical",
                                      F.coalesce(F.col("c_psi"), F.lit(0.0)) + F.coalesce(F.col("c_partial"), F.lit(0.0)))
                        .otherwise(F.col("psi")))
            .withColumn("n_base", F.when(F.col("kind") == "categorical", F.col("c_base")).otherwise(F.col("n_base")))
            .withColumn("unseen", F.when(F.col("kind") == "categorical", F.coalesce(F.col("c_unseen"), F.lit(0))))
        )
    return _finish(out, group, gcol)


def _finish(out: DataFrame, group: str | None, gcol: str) -> DataFrame:
    out = out.withColumn(
        "unseen_share",
        F.when(F.col("kind") == "categorical",
               F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("unseen") / F.col("n"))))
    cols = ([] if group is None else [F.col(gcol)]) + [
        "feature", "kind", "psi", F.col("n").cast("bigint").alias("n"),
        F.col("n_base").cast("bigint").alias("n_base"), F.col("unseen").cast("bigint").alias("unseen"),
        "unseen_share", "counts"]
    return out.select(*cols)


def verdict(report: DataFrame, threshold: float = 0.2, group: str | None = None) -> DataFrame:
    """(group?, n_features, mean_psi, threshold, retrain): unweighted mean, 0.0 when empty, strict >."""
    g = [group] if group else []
    agg = report.groupBy(*g) if g else report
    out = agg.agg(F.count(F.lit(1)).alias("n_features"),
                  F.coalesce(F.avg("psi"), F.lit(0.0)).alias("mean_psi"))
    return out.select(*g, "n_features", "mean_psi", F.lit(float(threshold)).alias("threshold"),
                      (F.col("mean_psi") > F.lit(float(threshold))).alias("retrain"))


def with_verdict(report: DataFrame, threshold: float = 0.2, group: str | None = None) -> DataFrame:
    """Report rows with their group's mean_psi and retrain repeated on each row."""
    g = [group] if group else []
    w = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    mean = F.coalesce(F.avg("psi").over(w), F.lit(0.0))
    return report.withColumn("mean_psi", mean).withColumn("retrain", F.col("mean_psi") > F.lit(float(threshold)))


def align_categories(base: Baseline, batch: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(feature, value, base_n, batch_n): baseline values left-joined to batch counts."""
    counts = value_counts(batch, base.categorical_features, dropna=True).withColumnRenamed("n", "batch_n")
    return base.categorical.join(counts, ["feature", "value"], "left").select(
        "feature", "value", F.col("base_n").cast("bigint").alias("base_n"),
        F.coalesce(F.col("batch_n"), F.lit(0)).cast("bigint").alias("batch_n"))


def count_shares(aligned: DataFrame) -> DataFrame:
    """(feature, value, e_share, a_share) from aligned counts."""
    w = Window.partitionBy("feature")
    return aligned.select(
        "feature", "value",
        (F.col("base_n") / F.sum("base_n").over(w)).alias("e_share"),
        (F.col("batch_n") / F.greatest(F.lit(1), F.sum("batch_n").over(w))).alias("a_share"),
    )


def monitored_features(baseline: DataFrame, batch_columns: list[str]) -> DataFrame:
    """(feature, kind): baseline entries the batch has; numeric entries without a mean are skipped."""
    kind = F.when(F.col("value_counts").isNotNull(), F.lit("categorical")).otherwise(F.coalesce("kind", F.lit("numeric")))
    return (baseline.where(F.col("feature").isin(list(batch_columns)))
            .select("feature", kind.alias("kind"), "mean")
            .where((F.col("kind") == "categorical") | F.col("mean").isNotNull())
            .select("feature", "kind"))
