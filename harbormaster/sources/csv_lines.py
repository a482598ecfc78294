"""Header CSV held as text lines: parse, classify and land.

One line is one record, so every line parses on its own with a regular
expression: a field is either quoted, with inner quotes doubled, or free of
commas and quotes. A line is good when the whole line matches exactly the
header's number of fields and every number field parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbormaster.sources.tables import MANIFEST

# One CSV field: quoted with doubled inner quotes, or unquoted without commas or quotes.
# The possessive quantifiers never go back, so fields of any length take constant stack.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NULL_TEXTS = ("", "NA")


def record_pattern(n_fields: int) -> str:
    return "^" + _FIELD + "(," + _FIELD + "){" + str(n_fields - 1) + "}$"


def _unquote(raw):
    inner = F.regexp_replace(F.substring(raw, 2, 2147483647), '"$', "")
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def parse_lines(lines: DataFrame, schema: T.StructType = MANIFEST, text: str = "line",
                ids: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Classify every line: status 'good', 'skip' or 'bad', reason, and typed fields.

    A trailing carriage return is dropped first. Blank lines and repeats of the
    header are skipped. 'shape' means unbalanced quotes or a wrong field count;
    'type' means a number field that does not parse. Empty fields and NA are NULL.
    """
    fields = [f for f in schema.fields if f.name != "landed_at"]
    header = ",".join(f.name for f in fields)
    clean = F.regexp_replace(F.col(text), "\r$", "")
    staged = lines.select(*ids, clean.alias("line")).withColumn(
        "__shape_ok", F.col("line").rlike(record_pattern(len(fields))))
    parts = F.when(F.col("__shape_ok"), F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit("," + _FIELD), F.lit(1)))
    staged = staged.withColumn("__parts", parts)
    # Three projections (text, typed value, verdict) keep each generated
    # expression small instead of repeating every field's parse in the verdict.
    texts = []
    for i, f in enumerate(fields):
        value = _unquote(F.col("__parts").getItem(i))
        texts.append(F.when(value.isin(*NULL_TEXTS), F.lit(None).cast("string")).otherwise(value).alias(f"__t{i}"))
    staged = staged.select(*ids, "line", "__shape_ok", *texts)
    typed_cols, checks = [], []
    for i, f in enumerate(fields):
        value = F.col(f"__t{i}")
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            typed = F.when(value.rlike(INTEGER_TEXT), value.try_cast(f.dataType))
        elif isinstance(f.dataType, T.DoubleType):
            typed = F.when(value.rlike(DECIMAL_TEXT), value.try_cast("double"))
        else:
            typed = value
        typed_cols.append(typed.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            checks.append((i, f.name))
    staged = staged.select(*ids, "line", "__shape_ok", *[F.col(f"__t{i}") for i, _ in checks], *typed_cols)
    type_ok = F.lit(True)
    for i, name in checks:
        type_ok = type_ok & (F.col(f"__t{i}").isNull() | F.col(name).isNotNull())
    staged = staged.withColumn("__type_ok", type_ok)
    shape_ok, ok = F.col("__shape_ok"), F.col("__type_ok")
    skip = (F.trim(F.col("line")) == "") | (F.col("line") == header)
    status = F.when(skip, "skip").when(~shape_ok, "bad").when(~ok, "bad").otherwise("good")
    reason = F.when(skip, F.lit(None)).when(~shape_ok, "shape").when(~ok, "type")
    return staged.select(*ids, "line", status.alias("status"), reason.alias("reason"),
                         *[f.name for f in fields])


def landed_rows(parsed: DataFrame, schema: T.StructType = MANIFEST,
                ids: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    names = [f.name for f in schema.fields if f.name != "landed_at"]
    return parsed.where(F.col("status") == "good").select(*ids, *names)


def rejected_lines(parsed: DataFrame, ids: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    return parsed.where(F.col("status") == "bad").select(*ids, "line", "reason")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Header CSV with doubled-quote escaping and white space kept, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_scan(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV as written by ``csv_sink``; an explicit schema skips inference.

    Quoted fields may hold line breaks, so a file is read by one task.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
