"""Column statistics in long form: one scan, one grouping by feature.

Unpivoting to (feature, value) means more columns do not mean more scans, and
distinct counts need one distinct aggregation instead of one ``Expand`` branch
per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbormaster.functions.columns import present_double


def _stack(wide: DataFrame, ids: list[str], rows: list[tuple[str, list[Column]]],
           names: list[str]) -> DataFrame:
    """Turn one aggregated row per group into one row per feature."""
    structs = [F.struct(F.lit(feature).alias("feature"), *[c.alias(n) for c, n in zip(cols, names)])
               for feature, cols in rows]
    return wide.select(*ids, F.inline(F.array(*structs)))


def count_non_null(df: DataFrame) -> DataFrame:
    """(feature, non_null, rows) for every column; NaN counts as a value."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)])
    rows = [(c, [F.col(f"__nn_{i}"), F.col("__rows")]) for i, c in enumerate(cols)]
    return _stack(wide, [], rows, ["non_null", "rows"])


def _as_text(df: DataFrame, c: str) -> Column:
    """A column's value as exact text for distinct counting; NaN is one value."""
    dtype = dict(df.dtypes)[c]
    col = F.col(c)
    if dtype in ("double", "float"):
        # -0.0 and 0.0 are one value, as Spark's grouping treats them.
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    if dtype == "timestamp":
        # Local text would merge the repeated hour when clocks go back.
        col = F.unix_micros(col)
    return col.cast("string")


def count_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(feature, unique): exact distinct non-NULL values per column.

    Values go to (feature, value-as-text) pairs, which are de-duplicated
    map-side and shuffled once; every column shares that one shuffle.
    """
    columns = list(columns or df.columns)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), _as_text(df, c).alias("value")) for c in columns
    ])))
    distinct = long.where(F.col("value").isNotNull()).dropDuplicates(["feature", "value"])
    counts = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("unique"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    # Columns that are entirely NULL still get a row with 0.
    return names.join(counts, "feature", "left").select(
        "feature", F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column, approx) by HyperLogLog++; one aggregate with constant memory per column."""
    wide = df.agg(*[F.approx_count_distinct(_as_text(df, c), rsd).alias(f"__a_{i}")
                    for i, c in enumerate(columns)])
    rows = [(c, [F.col(f"__a_{i}").cast("bigint")]) for i, c in enumerate(columns)]
    return _stack(wide, [], rows, ["approx"]).withColumnRenamed("feature", "column")


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, n, mean) over values neither NULL nor NaN."""
    aggs = []
    for i, c in enumerate(columns):
        v = present_double(F.col(c))
        aggs += [F.count(v).alias(f"__n_{i}"), F.avg(v).alias(f"__m_{i}")]
    wide = df.agg(*aggs)
    rows = [(c, [F.col(f"__n_{i}"), F.col(f"__m_{i}")]) for i, c in enumerate(columns)]
    return _stack(wide, [], rows, ["n", "mean"])


def column_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, min, max) as double, ignoring NULL and NaN; repeats cannot change it."""
    aggs = []
    for i, c in enumerate(columns):
        v = present_double(F.col(c))
        aggs += [F.min(v).alias(f"__lo_{i}"), F.max(v).alias(f"__hi_{i}")]
    wide = df.agg(*aggs)
    rows = [(c, [F.col(f"__lo_{i}"), F.col(f"__hi_{i}")]) for i, c in enumerate(columns)]
    return _stack(wide, [], rows, ["min", "max"])


def value_counts(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                 dropna: bool = False) -> DataFrame:
    """(ids..., feature, value, n): rows per exact text value; NULL is its own group unless dropna."""
    ids = list(ids)
    long = df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    if dropna:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*ids, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_profile(df: DataFrame, columns: Sequence[str], label: str | None = None) -> DataFrame:
    """(feature, count, unique, min, max, mean) for each column; the label gets no mean."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    prof = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.count_distinct("value").alias("unique"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )
    mean = F.col("mean")
    if label is not None:
        mean = F.when(F.col("feature") == label, F.lit(None).cast("double")).otherwise(mean)
    return prof.select("feature", "count", "unique", "min", "max", mean.alias("mean"))


def grouped_numeric_profile(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """(group, feature, count, unique, min, max, mean) over present values.

    Missing values stay in the long form as NULL, so a group whose feature has
    no present value still gets a row with count 0 and NULL statistics.
    """
    long = df.select(F.col(group), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), present_double(F.col(c)).alias("value")) for c in columns
    ])))
    return long.groupBy(group, "feature").agg(
        F.count("value").alias("count"),
        F.count_distinct("value").alias("unique"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """(rank, value, n): the k most frequent values, ties to the smaller text.

    Counting combines map-side, so a value holding a third of the rows costs one
    partial count per task. The top-k keeps k rows per task, so ranking the k
    survivors needs no partitioning.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    ranked = top.select(
        F.posexplode(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col(column).alias("v"), "n"))))
    )
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("col.v").alias(column), F.col("col.n").alias("n"))
