"""Profiling jobs: counts, distinct values, ranges, means and top values of the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import stats
from harbormaster.operators.cleaning import prepare
from harbormaster.operators.drift import quantile_edges
from harbormaster.plans.common import Inputs
from harbormaster.sources.documents import read_profile, write_profile
from harbormaster.sources.tables import parquet_sink

MANIFEST_RAW_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                        "Ticket", "Fare", "Cabin", "Embarked"]


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, n, mean) of each numeric column over distinct rows, missing values ignored."""
    io = Inputs(spark, data_dir)
    return stats.column_means(io.distinct_manifest(), io.spec.numeric)


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, min, max) of each numeric column; repeats cannot change it, so no de-duplication."""
    io = Inputs(spark, data_dir)
    return stats.column_range(io.manifest(), io.spec.numeric)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, value, n) for Sex, Embarked and Pclass over distinct rows; NULL is a group."""
    io = Inputs(spark, data_dir)
    return stats.value_counts(io.distinct_manifest(), ["Sex", "Embarked", "Pclass"])


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, non_null, rows) for every manifest column, as landed."""
    return stats.count_non_null(Inputs(spark, data_dir).manifest())


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, unique): exact distinct non-NULL values of every manifest column."""
    return stats.count_distinct(Inputs(spark, data_dir).manifest())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, exact, approx): exact distinct counts next to HyperLogLog++ estimates."""
    manifest = Inputs(spark, data_dir).manifest()
    exact = stats.count_distinct(manifest, MANIFEST_RAW_COLUMNS).withColumnRenamed("feature", "column") \
        .withColumnRenamed("unique", "exact")
    approx = stats.approx_distinct_counts(manifest, MANIFEST_RAW_COLUMNS)
    return exact.join(approx, "column").select("column", "exact", "approx")


def most_frequent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, ticket, n): the ten tickets shared by the most distinct rows."""
    io = Inputs(spark, data_dir)
    top = stats.top_values(io.distinct_manifest(), "Ticket", 10)
    return top.select("rank", F.col("Ticket").alias("ticket"), F.col("n").cast("bigint"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, feature, count, unique, min, max, mean) of arrivals per delivery batch."""
    io = Inputs(spark, data_dir)
    return stats.grouped_numeric_profile(io.distinct_arrivals(), "batch_id", io.spec.numeric)


def _train_profile(io: Inputs) -> DataFrame:
    prepared, _ = prepare(io.manifest(), io.spec, fit_on="all")
    train = prepared.where(F.col("split") == "train")
    columns = [io.spec.label, *io.spec.features]
    return stats.feature_profile(train, columns, label=io.spec.label)


def train_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, count, unique, min, max, mean) of the prepared train rows.

    The typed rows are stored as Parquet and, from there, as one JSON document
    feature -> statistic -> text, the form the drift tooling reads.
    """
    io = Inputs(spark, data_dir)
    rows_path = io.path("profile_rows")
    parquet_sink(_train_profile(io), rows_path)
    profile = spark.read.parquet(rows_path)
    write_profile(profile, io.path("profile"))
    return profile


def profile_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, stats) as read back from the stored profile document."""
    io = Inputs(spark, data_dir)
    path = io.path("profile_export")
    write_profile(_train_profile(io), path)
    return read_profile(spark, path)


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, n, cuts): decile cuts within 1% rank error, from bounded sketches."""
    io = Inputs(spark, data_dir)
    edges = quantile_edges(io.train_rows(), io.spec.numeric, exact=False, accuracy=10000)
    return edges.select("feature", F.col("n").cast("bigint"), "cuts")


# SQL statements (DuckDB dialect) of what each job above returns.
_DISTINCT_MANIFEST = "(SELECT DISTINCT * FROM manifest)"
_NUMERIC = ("Pclass", "Age", "SibSp", "Parch", "Fare")
_ALL_COLUMNS = ("PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                "Cabin", "Embarked", "landed_at")


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({_present(c)}) AS n, avg({_present(c)}) AS mean FROM {_DISTINCT_MANIFEST}"
    for c in _NUMERIC)

COLUMN_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, min({_present(c)}) AS min, max({_present(c)}) AS max FROM manifest"
    for c in _NUMERIC)

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {_DISTINCT_MANIFEST} GROUP BY {c}"
    for c in ("Sex", "Embarked", "Pclass"))

NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS non_null, count(*) AS rows FROM manifest" for c in _ALL_COLUMNS)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS unique FROM manifest" for c in _ALL_COLUMNS)

TOP_TICKETS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, Ticket) AS INTEGER) AS rank, Ticket AS ticket, n
FROM (SELECT Ticket, count(*) AS n FROM {_DISTINCT_MANIFEST} GROUP BY Ticket)
ORDER BY n DESC, Ticket LIMIT 10"""

BATCH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT batch_id, '{c}' AS feature, count({_present(c)}) AS count, count(DISTINCT {_present(c)}) AS unique,
       min({_present(c)}) AS min, max({_present(c)}) AS max, avg({_present(c)}) AS mean
FROM (SELECT DISTINCT * FROM arrivals) GROUP BY batch_id""" for c in _NUMERIC)


def _train_profile_sql() -> str:
    from harbormaster.plans.preparation import PREPARED_FEATURES_SQL
    cols = ("Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked")
    parts = [f"""SELECT '{c}' AS feature, count({c}) AS count, count(DISTINCT {c}) AS unique,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
       {"CAST(NULL AS DOUBLE)" if c == "Survived" else f"avg({c})"} AS mean
FROM t""" for c in cols]
    return f"WITH t AS (SELECT * FROM ({PREPARED_FEATURES_SQL}) WHERE split = 'train') " + " UNION ALL ".join(parts)


TRAIN_PROFILE_SQL = _train_profile_sql()
