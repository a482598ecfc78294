"""Drift of batches other than deliveries: raw CSV files, scoring endpoints and the years of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.functions.columns import binary_code_sql, table_code_sql
from harbormaster.operators.drift_counts import drift_between, drift_from_first, recode_categories
from harbormaster.operators.validation import validate_encoded, validate_raw
from harbormaster.plans.common import Inputs
from harbormaster.plans.landing import LANDED_ROWS_SQL
from harbormaster.plans.monitoring import THRESHOLD, drift_sql, training_baseline
from harbormaster.plans.scoring import ENCODED, ENCODED_VALIDATION_SQL, RAW, RAW_VALIDATION_SQL
from harbormaster.sources.csv_lines import landed_rows, parse_lines
from harbormaster.sources.tables import table_path

STRICT_THRESHOLD = 0.1


def csv_file_drift(spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD, baseline: str | None = None) -> DataFrame:
    """Check every raw CSV file against the training baseline, or the one stored at the path ``baseline``.

    Columns file_id, feature, kind, psi, n, mean_psi, threshold and retrain. Only good lines count; a file without any
    is still reported. With a stored baseline, the training table is not read.
    """
    io = Inputs(spark, data_dir)
    lines = io.table("manifest_lines")
    # Parsing and binning together exceed what Spark compiles into one function.
    parsed = parse_lines(lines).checkpoint()
    found = drift_between(landed_rows(parsed), training_baseline(io, stored=baseline), "file_id", lines)
    return found.select("file_id", "feature", "kind", "psi", "n", "mean_psi", F.lit(float(threshold)).alias("threshold"),
                        (F.col("mean_psi") > threshold).alias("retrain"))


def serving_skew(spark: SparkSession, data_dir: str, baseline: str | None = None) -> DataFrame:
    """Compare the valid requests of each scoring endpoint with what the model was trained on.

    Columns endpoint, feature, kind, psi, n, unseen_share and mean_psi. Encoded requests hold codes instead of texts, so the
    baseline's categories are encoded as the model does it.
    """
    io = Inputs(spark, data_dir)
    base = training_baseline(io, stored=baseline)
    codes = {name: binary_code_sql("value", text) for name, text in io.spec.binary}
    codes |= {name: table_code_sql("value", table, io.spec.default_code) for name, table in io.spec.code_tables}
    requests, reports = io.table("score_requests"), []
    for endpoint, check, expected in ((RAW, validate_raw, base), (ENCODED, validate_encoded, recode_categories(base, codes))):
        accepted = check(requests.where(F.col("endpoint") == endpoint), keep=["endpoint"]).where("valid")
        reports.append(drift_between(accepted, expected, "endpoint"))
    return reports[0].unionByName(reports[1]).select("endpoint", "feature", "kind", "psi", "n", "unseen_share", "mean_psi")


def order_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, status and priority of orders: each year against the first. Columns year, feature, kind, psi, n, mean_psi."""
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    found = drift_from_first(orders, F.year("o_orderdate"), ["o_totalprice"], ["o_orderstatus", "o_orderpriority"])
    return found.withColumnRenamed("batch", "year")


# SQL statements (DuckDB dialect) of what each job above returns.
CSV_FILE_DRIFT_SQL = f"""SELECT batch_id AS file_id, feature, kind, psi, n, avg(psi) OVER (PARTITION BY batch_id) AS mean_psi,
       {STRICT_THRESHOLD} AS threshold, avg(psi) OVER (PARTITION BY batch_id) > {STRICT_THRESHOLD} AS retrain
FROM ({drift_sql(f"(SELECT file_id AS batch_id, * FROM ({LANDED_ROWS_SQL}))", batches="(SELECT file_id AS batch_id FROM manifest_lines)")})"""

_CODED_BASELINE = """(SELECT * REPLACE (CASE WHEN Sex = 'male' THEN 1 WHEN Sex IS NOT NULL THEN 0 END AS Sex,
    CASE WHEN Embarked = 'S' THEN 0 WHEN Embarked = 'C' THEN 1 WHEN Embarked IS NOT NULL THEN 2 END AS Embarked)
FROM (SELECT DISTINCT * FROM manifest)
WHERE ('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT < 3435973836.8)"""

_RAW_SKEW = drift_sql(f"(SELECT '{RAW}' AS batch_id, * FROM ({RAW_VALIDATION_SQL}) WHERE valid)")
_ENCODED_SKEW = drift_sql(f"(SELECT '{ENCODED}' AS batch_id, * FROM ({ENCODED_VALIDATION_SQL}) WHERE valid)", _CODED_BASELINE)
SERVING_SKEW_SQL = f"""SELECT batch_id AS endpoint, feature, kind, psi, n,
       CASE WHEN kind = 'categorical' THEN CASE WHEN n = 0 THEN 0.0 ELSE unseen / n END END AS unseen_share,
       avg(psi) OVER (PARTITION BY batch_id) AS mean_psi
FROM (SELECT * FROM ({_RAW_SKEW}) UNION ALL SELECT * FROM ({_ENCODED_SKEW}))"""

_ORDER_YEARS = "(SELECT *, year(o_orderdate) AS batch_id, min(year(o_orderdate)) OVER () AS first FROM orders WHERE o_orderdate IS NOT NULL)"
_ORDER_DRIFT = drift_sql(f"(SELECT * FROM {_ORDER_YEARS} WHERE batch_id > first)", f"(SELECT * FROM {_ORDER_YEARS} WHERE batch_id = first)",
                         ("o_totalprice",), ("o_orderstatus", "o_orderpriority"))
ORDER_DRIFT_SQL = f"""SELECT batch_id AS year, feature, kind, psi, n, avg(psi) OVER (PARTITION BY batch_id) AS mean_psi
FROM ({_ORDER_DRIFT})"""
