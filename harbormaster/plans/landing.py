"""Landing raw header CSV text as typed rows, with bad lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harbormaster.plans.common import Inputs
from harbormaster.sources.csv_lines import csv_sink, landed_rows, parse_lines, rejected_lines


def _parsed(io: Inputs) -> DataFrame:
    """Every line classified once; the result is checkpointed to the shared folder so the
    landed CSV, the quarantine and the returned rows share one parse."""
    return parse_lines(io.table("manifest_lines")).checkpoint(eager=True)


def land_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, line_no, typed manifest fields) per good line; lands header CSV and quarantines bad lines."""
    io = Inputs(spark, data_dir)
    parsed = _parsed(io)
    good = landed_rows(parsed)
    csv_sink(good.drop("file_id", "line_no"), io.path("landed_csv"))
    rejected_lines(parsed).write.mode("overwrite").parquet(io.path("csv_quarantine"))
    return good


def manifest_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, line_no, line, reason) of lines that cannot be landed."""
    return rejected_lines(parse_lines(Inputs(spark, data_dir).table("manifest_lines")))


# SQL statements (DuckDB dialect) of what the landing jobs above return.
_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
_TYPES = [("PassengerId", "BIGINT"), ("Survived", "INTEGER"), ("Pclass", "INTEGER"), ("Name", None),
          ("Sex", None), ("Age", "DOUBLE"), ("SibSp", "INTEGER"), ("Parch", "INTEGER"), ("Ticket", None),
          ("Fare", "DOUBLE"), ("Cabin", None), ("Embarked", None)]


def _typed_sql(i: int, kind: str | None) -> str:
    raw = f"parts[{i + 1}]"
    text = f"(CASE WHEN starts_with({raw}, '\"') THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END)"
    value = f"(CASE WHEN {text} IN ('', 'NA') THEN NULL ELSE {text} END)"
    if kind is None:
        return value
    pattern = "[+-]?[0-9]+" if kind != "DOUBLE" else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {kind}) END)"


def _lines_sql() -> str:
    typed = ", ".join(f"{_typed_sql(i, k)} AS {n}" for i, (n, k) in enumerate(_TYPES))
    texts = [f"(CASE WHEN {_typed_sql(i, None)} IS NOT NULL AND {n} IS NULL THEN 1 ELSE 0 END)"
             for i, (n, k) in enumerate(_TYPES) if k is not None]
    return f"""WITH l AS (SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM manifest_lines),
c AS (SELECT *, regexp_full_match(line, '{_FIELD}(,{_FIELD}){{11}}') AS shape_ok,
             trim(line) = '' OR line = '{_HEADER}' AS skip,
             regexp_extract_all(line, '{_FIELD}(?:,|$)', 1) AS parts FROM l),
t AS (SELECT file_id, line_no, line, shape_ok, skip, parts, {typed} FROM c),
k AS (SELECT *, ({' + '.join(texts)}) = 0 AS type_ok FROM t)
SELECT * FROM k"""


LANDED_ROWS_SQL = f"""SELECT file_id, line_no, {", ".join(n for n, _ in _TYPES)}
FROM ({_lines_sql()}) WHERE NOT skip AND shape_ok AND type_ok"""

CSV_REJECTS_SQL = f"""SELECT file_id, line_no, line, CASE WHEN NOT shape_ok THEN 'shape' ELSE 'type' END AS reason
FROM ({_lines_sql()}) WHERE NOT skip AND NOT (shape_ok AND type_ok)"""
