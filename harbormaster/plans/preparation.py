"""Preparation jobs: de-duplicate, fill, encode, split and assemble the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import cleaning
from harbormaster.plans.common import Inputs
from harbormaster.sources.tables import parquet_sink

PREPARED_COLUMNS = ["PassengerId", "split", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


def dedupe_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger record once, every column unchanged."""
    return Inputs(spark, data_dir).distinct_manifest()


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and the seven model features in model order, raw."""
    io = Inputs(spark, data_dir)
    return cleaning.select_features(io.distinct_manifest(), io.spec)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split and cross-validation fold from a seeded hash of the key."""
    io = Inputs(spark, data_dir)
    ids = io.table("manifest").select(io.spec.key).distinct()
    return cleaning.keyed_split(ids, io.spec).select(io.spec.key, "h", "split", "fold")


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows without their key, drawn to train and test one by one; equal rows all count."""
    io = Inputs(spark, data_dir)
    prepared, _ = cleaning.prepare(io.manifest(), io.spec)
    rows = cleaning.split_rows(prepared.drop(io.spec.key, "split"), io.spec.train_fraction, io.spec.seed)
    return rows.select("split", io.spec.label, *io.spec.features)


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fill values over all distinct rows: mean age, mean fare, most frequent port."""
    io = Inputs(spark, data_dir)
    frame = cleaning.fill_value_frame(io.distinct_manifest(), io.spec)
    return frame.select(F.col("rows").cast("bigint"), F.col("Age_mean").alias("age_mean"),
                        F.col("Fare_mean").alias("fare_mean"), F.col("Embarked_mode").alias("embarked_mode"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages and fares replaced by the mean over all distinct rows."""
    io = Inputs(spark, data_dir)
    rows = io.distinct_manifest()
    fills = cleaning.fit_fill_values(rows, io.spec)
    return cleaning.impute_mean(rows, io.spec, fills)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing port replaced by the most frequent port."""
    io = Inputs(spark, data_dir)
    rows = io.distinct_manifest()
    fills = cleaning.fit_fill_values(rows, io.spec)
    return cleaning.impute_mode(rows, io.spec, fills)


def encode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex as 1 for exactly 'male', else 0."""
    io = Inputs(spark, data_dir)
    return cleaning.encode_binary(io.distinct_manifest(), io.spec)


def encode_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port codes S 0, C 1, anything else 2, after filling missing ports."""
    io = Inputs(spark, data_dir)
    rows = io.distinct_manifest()
    fills = cleaning.fit_fill_values(rows, io.spec)
    filled = cleaning.impute_mode(rows, io.spec, fills)
    return cleaning.encode_codes(filled, io.spec)


def drop_missing_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(PassengerId, feature, value) per present numeric value."""
    io = Inputs(spark, data_dir)
    return cleaning.drop_missing_long(io.distinct_manifest(), io.spec.key, io.spec.numeric)


def write_prepared(prepared: DataFrame, path: str) -> None:
    """Train and test rows as two Parquet tables, ``split=train`` and ``split=test``, in one pass."""
    parquet_sink(prepared, path, partition_by=["split"])


def read_prepared(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select(*PREPARED_COLUMNS)


def _prepare_and_store(spark: SparkSession, data_dir: str, fit_on: str, name: str) -> DataFrame:
    """Prepare, store the rows, and store the fitted preparation as a model stage.

    The saved ``PipelineModel`` holds the fill values and code tables, so any
    later scorer applies exactly the preparation these rows received.
    """
    from pyspark.ml import PipelineModel

    from harbormaster.operators.models import preparation_stage, save_model

    io = Inputs(spark, data_dir)
    prepared, fills = cleaning.prepare(io.manifest(), io.spec, fit_on=fit_on)
    path = io.path(name)
    write_prepared(prepared.select(*PREPARED_COLUMNS), path)
    save_model(PipelineModel(stages=[preparation_stage(io.spec, fills)]), io.path(f"{name}_preparation"))
    return read_prepared(spark, path)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, encoded and split feature rows; fill values from all distinct rows.

    The rows are written as train and test Parquet tables and returned as read
    back, so later steps start from the stored tables rather than the lineage.
    """
    return _prepare_and_store(spark, data_dir, "all", "prepared")


def prepare_features_fit_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """As prepare_features, with fill values learned from the train rows only."""
    return _prepare_and_store(spark, data_dir, "train", "prepared_fit_train")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's seven features as one ordered array next to its label."""
    io = Inputs(spark, data_dir)
    prepared, _ = cleaning.prepare(io.manifest(), io.spec, fit_on="all")
    return cleaning.assemble_features(prepared, io.spec)


# SQL statements (DuckDB dialect, tables as views under their names) of what
# each job above returns; tests compare the jobs with these.
_DISTINCT_MANIFEST = "(SELECT DISTINCT * FROM manifest)"
_KEY_HASH = "('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT"
_TRAIN_CUT = "3435973836.8"


def _fills_sql(rows: str) -> str:
    return f"""SELECT count(*) AS rows,
       avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean,
       avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_mean,
       (SELECT Embarked FROM {rows} e WHERE Embarked IS NOT NULL
         GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1) AS embarked_mode
FROM {rows} r"""


def _prepared_sql(fit_rows: str) -> str:
    return f"""WITH d AS (SELECT *, {_KEY_HASH} AS h FROM {_DISTINCT_MANIFEST}),
     f AS ({_fills_sql(fit_rows)})
SELECT PassengerId, CASE WHEN h < {_TRAIN_CUT} THEN 'train' ELSE 'test' END AS split, Survived, Pclass,
       CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex,
       CASE WHEN Age IS NULL OR isnan(Age) THEN f.age_mean ELSE Age END AS Age,
       SibSp, Parch,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN f.fare_mean ELSE Fare END AS Fare,
       CASE coalesce(Embarked, f.embarked_mode) WHEN 'S' THEN 0 WHEN 'C' THEN 1 ELSE 2 END AS Embarked
FROM d, f"""


DEDUPED_MANIFEST_SQL = f"SELECT * FROM {_DISTINCT_MANIFEST}"

RAW_FEATURES_SQL = f"""SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked
FROM {_DISTINCT_MANIFEST}"""

FILL_VALUES_SQL = _fills_sql(_DISTINCT_MANIFEST)

MEAN_IMPUTED_SQL = f"""WITH f AS ({FILL_VALUES_SQL})
SELECT PassengerId,
       CASE WHEN Age IS NULL OR isnan(Age) THEN f.age_mean ELSE Age END AS Age,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN f.fare_mean ELSE Fare END AS Fare
FROM {_DISTINCT_MANIFEST}, f"""

MODE_IMPUTED_SQL = f"""WITH f AS ({FILL_VALUES_SQL})
SELECT PassengerId, coalesce(Embarked, f.embarked_mode) AS Embarked FROM {_DISTINCT_MANIFEST}, f"""

SEX_CODES_SQL = f"SELECT PassengerId, CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex FROM {_DISTINCT_MANIFEST}"

PORT_CODES_SQL = f"""WITH f AS ({FILL_VALUES_SQL})
SELECT PassengerId,
       CASE coalesce(Embarked, f.embarked_mode) WHEN 'S' THEN 0 WHEN 'C' THEN 1 ELSE 2 END AS Embarked
FROM {_DISTINCT_MANIFEST}, f"""

PRESENT_VALUES_LONG_SQL = " UNION ALL ".join(
    f"""SELECT PassengerId, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {_DISTINCT_MANIFEST}
WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))""" for c in ("Pclass", "Age", "SibSp", "Parch", "Fare"))

KEYED_SPLIT_SQL = f"""SELECT PassengerId, h, CASE WHEN h < {_TRAIN_CUT} THEN 'train' ELSE 'test' END AS split,
       CAST(h % 3 AS INTEGER) AS fold
FROM (SELECT PassengerId, {_KEY_HASH} AS h FROM (SELECT DISTINCT PassengerId FROM manifest))"""

PREPARED_FEATURES_SQL = _prepared_sql("d")

PREPARED_FEATURES_FIT_TRAIN_SQL = _prepared_sql(f"(SELECT * FROM d WHERE h < {_TRAIN_CUT})")

FEATURE_VECTORS_SQL = f"""SELECT PassengerId, split, Survived AS label,
       [CAST(Pclass AS DOUBLE), CAST(Sex AS DOUBLE), Age, CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE),
        Fare, CAST(Embarked AS DOUBLE)] AS features
FROM ({PREPARED_FEATURES_SQL})"""
