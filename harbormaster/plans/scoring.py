"""Request validation and scoring jobs over logged scoring requests.

Requests are validated in one projection and scored in the same pass; the
model is loaded once per job. Accepted and rejected requests are written as
the ``valid=true`` and ``valid=false`` parts of one output, so rejects land
apart with their errors without scanning the input twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import models
from harbormaster.operators.validation import error_summary, validate_encoded as check_encoded
from harbormaster.operators.validation import validate_raw as check_raw
from harbormaster.plans.common import Inputs
from harbormaster.plans.training import current_model_path
from harbormaster.spec import FeatureSpec

ENCODED = "predict_encoded"
RAW = "predict_raw"


def _store_split(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write with accepted and rejected rows in separate folders; return as read back."""
    df.write.mode("overwrite").partitionBy("valid").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*columns)


def _requests(io: Inputs, endpoint: str) -> DataFrame:
    return io.table("score_requests").where(F.col("endpoint") == endpoint)


def validate_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded requests checked against the seven-field typed schema."""
    io = Inputs(spark, data_dir)
    checked = check_encoded(_requests(io, ENCODED))
    return _store_split(checked, io.path("validated_encoded"), checked.columns)


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw requests checked, Sex and Embarked as text."""
    io = Inputs(spark, data_dir)
    checked = check_raw(_requests(io, RAW))
    return _store_split(checked, io.path("validated_raw"), checked.columns)


def _safe_inputs(checked: DataFrame, spec: FeatureSpec, text: tuple[str, ...] = ()) -> DataFrame:
    """Invalid requests get placeholder inputs so one model pass serves every row."""
    cols = []
    for f in spec.features:
        placeholder = F.lit("") if f in text else F.lit(0)
        cols.append(F.when(F.col("valid"), F.col(f)).otherwise(placeholder).alias(f))
    return checked.select("request_id", "valid", "errors", *cols)


def score_encoded(model: PipelineModel, requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(request_id, valid, errors, prediction) with the model's assembler and classifier."""
    checked = _safe_inputs(check_encoded(requests), spec)
    scored = models.score_prepared(model, checked, spec, keep=["request_id", "valid", "errors"])
    return scored.select("request_id", "valid", "errors",
                         F.when(F.col("valid"), F.col("prediction")).cast("int").alias("prediction"))


def score_raw(model: PipelineModel, requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(request_id, valid, errors, survived): the model's own preparation encodes raw values."""
    checked = _safe_inputs(check_raw(requests), spec, text=("Sex", "Embarked"))
    scored = models.score_raw(model, checked, keep=["request_id", "valid", "errors"])
    return scored.select("request_id", "valid", "errors",
                         F.when(F.col("valid"), F.bround(F.col("prediction"), 0)).cast("int").alias("survived"))


def score_requests_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    io = Inputs(spark, data_dir)
    model = models.load_model(current_model_path(io))
    scored = score_encoded(model, _requests(io, ENCODED), io.spec)
    return _store_split(scored, io.path("scored_encoded"), scored.columns)


def score_requests_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    io = Inputs(spark, data_dir)
    model = models.load_model(current_model_path(io))
    scored = score_raw(model, _requests(io, RAW), io.spec)
    return _store_split(scored, io.path("scored_raw"), scored.columns)


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(endpoint, field, n_failed, n_requests, share) over every logged request."""
    return error_summary(Inputs(spark, data_dir).table("score_requests"))


# SQL statements (DuckDB dialect) of what the validation jobs above return.
_NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number_sql(field: str) -> str:
    t, s = f"json_type(p, '$.{field}')", f"json_extract_string(p, '$.{field}')"
    return f"""(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE)
      WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_NUMBER_TEXT}') THEN TRY_CAST({s} AS DOUBLE)
      WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1.0 ELSE 0.0 END END)"""


def _integer_sql(field: str) -> str:
    d = _number_sql(field)
    return f"(CASE WHEN {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END)"


def _text_sql(field: str) -> str:
    return f"(CASE WHEN json_type(p, '$.{field}') = 'VARCHAR' THEN json_extract_string(p, '$.{field}') END)"


def _validation_sql(endpoint: str, fields: list[tuple[str, str]]) -> str:
    kinds = {"int": _integer_sql, "double": _number_sql, "string": _text_sql}
    values = ", ".join(f"{kinds[k](n)} AS v_{n}" for n, k in fields)
    errors = ", ".join(f"CASE WHEN v_{n} IS NULL THEN '{n}' END" for n, _ in fields)
    outputs = ", ".join(f"CASE WHEN valid THEN v_{n} END AS {n}" for n, _ in fields)
    return f"""WITH r AS (SELECT request_id, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS p
           FROM score_requests WHERE endpoint = '{endpoint}'),
o AS (SELECT request_id, CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' ELSE false END AS obj,
             CASE WHEN json_valid(p) THEN p END AS p FROM r),
v AS (SELECT request_id, obj, {values} FROM o),
e AS (SELECT *, CASE WHEN obj THEN list_filter([{errors}], lambda x: x IS NOT NULL) ELSE ['body'] END AS errors FROM v),
f AS (SELECT *, len(errors) = 0 AS valid FROM e)
SELECT request_id, valid, errors, {outputs} FROM f"""


ENCODED_VALIDATION_SQL = _validation_sql("predict_encoded", [
    ("Pclass", "int"), ("Sex", "int"), ("Age", "double"), ("SibSp", "int"),
    ("Parch", "int"), ("Fare", "double"), ("Embarked", "int")])

RAW_VALIDATION_SQL = _validation_sql("predict_raw", [
    ("Pclass", "int"), ("Sex", "string"), ("Age", "double"), ("SibSp", "int"),
    ("Parch", "int"), ("Fare", "double"), ("Embarked", "string")])

REQUEST_ERRORS_SQL = f"""WITH j AS (SELECT 'predict_encoded' AS endpoint, errors FROM ({ENCODED_VALIDATION_SQL})
           UNION ALL SELECT 'predict_raw', errors FROM ({RAW_VALIDATION_SQL})),
n AS (SELECT endpoint, count(*) AS n_requests FROM j GROUP BY endpoint),
f AS (SELECT endpoint, unnest(errors) AS field FROM j)
SELECT f.endpoint, f.field, count(*) AS n_failed, n.n_requests, count(*) / n.n_requests AS share
FROM f JOIN n USING (endpoint) GROUP BY f.endpoint, f.field, n.n_requests"""
