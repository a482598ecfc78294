"""JSON documents: the feature profile, the drift baseline, run and metrics records.

A document that maps feature -> statistics is written as one JSON object on
one line. It is assembled with an aggregate over the per-feature rows (one row
per feature, so its size is bounded by the column count, not the data) and read
back with a declared schema, numbers accepted as numbers or as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbormaster.operators.drift import BASELINE_SCHEMA


def _write_one_document(doc: DataFrame, path: str) -> None:
    doc.coalesce(1).write.mode("overwrite").text(path)


def _read_document(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True)


# --- feature profile: feature -> statistic -> text --------------------------------------------

PROFILE_STATS = ("count", "unique", "min", "max", "mean")


def write_profile(profile: DataFrame, path: str) -> None:
    """One document mapping feature -> {count, unique, min, max, mean} as text; NULL stats left out."""
    stats = F.map_filter(
        F.create_map(*[x for s in PROFILE_STATS for x in (F.lit(s), F.col(s).cast("string"))]),
        lambda k, v: v.isNotNull(),
    )
    doc = profile.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("feature", stats)))).alias("value"))
    _write_one_document(doc, path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """(feature, stats map<string,string>) from a profile document."""
    schema = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
    doc = _read_document(spark, path).select(F.from_json("value", schema).alias("doc"))
    return doc.select(F.explode("doc").alias("feature", "stats"))


# --- drift baseline: feature -> {kind, n, mean, std, cuts, bin_counts, value_counts} ------------

_BASELINE_TEXT = T.MapType(T.StringType(), T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("n", T.StringType()),
    T.StructField("mean", T.StringType()),
    T.StructField("std", T.StringType()),
    T.StructField("cuts", T.ArrayType(T.StringType())),
    T.StructField("bin_counts", T.ArrayType(T.StringType())),
    T.StructField("value_counts", T.MapType(T.StringType(), T.StringType())),
]))


def write_baseline(baseline: DataFrame, path: str, numbers_as_text: bool = False, by: str | None = None) -> None:
    """One document mapping feature -> baseline entry; NULL fields are left out.

    With ``by`` there is one document for each value of that column, in a folder ``<by>=<value>`` of its own.
    """
    entry = F.struct(*[
        (F.col(c).cast("string") if numbers_as_text and c in ("n", "mean", "std") else F.col(c)).alias(c)
        for c in ("kind", "n", "mean", "std", "cuts", "bin_counts", "value_counts")
    ])
    if numbers_as_text:
        entry = entry.withField("value_counts", F.transform_values("value_counts", lambda k, v: v.cast("string")))
    doc = F.to_json(F.map_from_entries(F.collect_list(F.struct("feature", entry)))).alias("value")
    if by is None:
        _write_one_document(baseline.agg(doc), path)
    else:
        baseline.groupBy(by).agg(doc).write.mode("overwrite").partitionBy(by).text(path)


def _num(c, kind: str):
    return F.col(c).try_cast(kind)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Baseline rows (BASELINE_SCHEMA) from a document; absent, null or non-numeric text gives NULL."""
    doc = _read_document(spark, path).select(F.from_json("value", _BASELINE_TEXT).alias("doc"))
    e = doc.select(F.explode("doc").alias("feature", "e")).select("feature", "e.*")
    vc = F.transform_values("value_counts", lambda k, v: v.try_cast("bigint"))
    kind = F.coalesce(F.col("kind"), F.when(F.col("value_counts").isNotNull(), F.lit("categorical"))
                      .otherwise(F.lit("numeric")))
    out = e.select(
        "feature", kind.alias("kind"),
        _num("n", "double").cast("bigint").alias("n"),
        _num("mean", "double").alias("mean"),
        _num("std", "double").alias("std"),
        F.transform("cuts", lambda x: x.try_cast("double")).alias("cuts"),
        F.transform("bin_counts", lambda x: x.try_cast("bigint")).alias("bin_counts"),
        vc.alias("value_counts"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in BASELINE_SCHEMA.fields])


# --- run records and metrics documents ----------------------------------------------------------

RUN_RECORD = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("model_path", T.StringType()),
    T.StructField("n_test", T.LongType()),
])

METRICS_DOCUMENT = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("model_path", T.StringType()),
])


def write_json_rows(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """JSON Lines, replacing an earlier write; with ``partition_by`` one folder per value."""
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def read_json_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
