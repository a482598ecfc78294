"""Declared schemas of the passenger tables and their Parquet readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

ARRIVALS = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("PassengerId", T.LongType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "manifest": MANIFEST,
    "arrivals": ARRIVALS,
    "outcomes": OUTCOMES,
    "model_scores": MODEL_SCORES,
    "manifest_lines": MANIFEST_LINES,
    "score_requests": SCORE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing what an earlier run wrote at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
