"""Validation of JSON scoring requests against a typed record schema.

Each request becomes (valid, errors, accepted field values), without a shuffle.
Failed fields are listed in schema order; a body that is not a JSON object
fails as a whole with errors ['body'].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbormaster.functions.requests import (
    field_variant,
    first_item,
    integer_value,
    is_object,
    is_one_value,
    number_value,
    only_item,
    text_value,
)

# The encoded record: five integer fields and two numbers, in record order.
ENCODED_FIELDS: tuple[tuple[str, str], ...] = (
    ("Pclass", "int"), ("Sex", "int"), ("Age", "double"), ("SibSp", "int"),
    ("Parch", "int"), ("Fare", "double"), ("Embarked", "int"),
)
# The raw record: as the encoded one, with Sex and Embarked as text.
RAW_FIELDS: tuple[tuple[str, str], ...] = (
    ("Pclass", "int"), ("Sex", "string"), ("Age", "double"), ("SibSp", "int"),
    ("Parch", "int"), ("Fare", "double"), ("Embarked", "string"),
)

_EXTRACT = {"int": integer_value, "double": number_value, "string": text_value}


def validate_requests(requests: DataFrame, fields: Sequence[tuple[str, str]],
                      payload: str = "payload", keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """(keep..., valid, errors, fields...) with field values NULL unless the request is valid."""
    # A repeated field is no reason to refuse a body; the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # One projection for each step, so that a body is parsed and a field is read once, however often they are used.
    parsed = requests.select(*keep, only_item(F.col(payload)).alias("__items"), is_one_value(F.col(payload)).alias("__one"))
    body = parsed.select(*keep, F.when(F.col("__one"), first_item(F.col("__items"))).alias("__body"))
    read = body.select(*keep, is_object(F.col("__body")).alias("__obj"), *[
        field_variant(F.col("__body"), name).alias(f"__f_{i}") for i, (name, _) in enumerate(fields)])
    staged = read.select(*keep, "__obj", *[
        _EXTRACT[kind](F.col(f"__f_{i}")).alias(f"__v_{i}") for i, (_, kind) in enumerate(fields)])
    failed = F.array_compact(F.array(*[
        F.when(F.col(f"__v_{i}").isNull(), F.lit(name)) for i, (name, _) in enumerate(fields)
    ]))
    errors = F.when(F.col("__obj"), failed).otherwise(F.array(F.lit("body")))
    checked = staged.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return checked.select(*keep, "valid", "errors", *[
        F.when(F.col("valid"), F.col(f"__v_{i}")).cast(kind).alias(name)
        for i, (name, kind) in enumerate(fields)
    ])


def validate_encoded(requests: DataFrame, **kw) -> DataFrame:
    return validate_requests(requests, ENCODED_FIELDS, **kw)


def validate_raw(requests: DataFrame, **kw) -> DataFrame:
    return validate_requests(requests, RAW_FIELDS, **kw)


def error_summary(requests: DataFrame, endpoint: str = "endpoint") -> DataFrame:
    """(endpoint, field, n_failed, n_requests, share) for fields that failed at least once.

    Each endpoint is judged by its own schema; one aggregate counts every
    field's failures, then the counts become rows.
    """
    enc = validate_encoded(requests.where(F.col(endpoint) == "predict_encoded"), keep=[endpoint])
    raw = validate_raw(requests.where(F.col(endpoint) == "predict_raw"), keep=[endpoint])
    both = enc.select(endpoint, "errors").unionByName(raw.select(endpoint, "errors"))
    names = [n for n, _ in ENCODED_FIELDS] + ["body"]
    wide = both.groupBy(endpoint).agg(
        F.count(F.lit(1)).alias("n_requests"),
        *[F.count(F.when(F.array_contains("errors", n), 1)).alias(f"__f_{i}") for i, n in enumerate(names)],
    )
    long = wide.select(endpoint, "n_requests", F.inline(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"__f_{i}").alias("n_failed")) for i, n in enumerate(names)
    ])))
    return long.where(F.col("n_failed") > 0).select(
        endpoint, "field", F.col("n_failed").cast("bigint"), F.col("n_requests").cast("bigint"),
        (F.col("n_failed") / F.col("n_requests")).alias("share"))
