"""Typed extraction of JSON request fields with Spark's variant functions.

Each field of a parsed body is read as a variant and judged by its JSON type
(``schema_of_variant``), all with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string whose whole text is a decimal number, optionally signed, with an
# optional fraction and exponent, and no surrounding white space.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INT_MIN, INT_MAX = -2147483648, 2147483647


def only_item(payload: Column) -> Column:
    """The payload parsed as the only item of a JSON list, as a variant; NULL when that is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))


def is_one_value(payload: Column) -> Column:
    """Whether a payload that parses in a list is exactly one JSON value.

    The parser stops after the first value. Text behind it shows when the payload is
    parsed again as the only field of an object.
    """
    return F.try_parse_json(F.concat(F.lit('{"b":'), payload, F.lit("}"))).isNotNull()


def is_object(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))


def first_item(items: Column) -> Column:
    return F.try_variant_get(items, "$[0]", "variant")


def field_variant(body: Column, name: str) -> Column:
    path = "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return F.try_variant_get(body, path, "variant")


def _field_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def number_value(v: Column) -> Column:
    """A JSON number, a string whose whole text is a number, or true/false as 1/0; else NULL."""
    t = _field_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.rlike(NUMERIC_TYPES), as_double)
        .when((t == "STRING") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def integer_value(v: Column) -> Column:
    """As ``number_value``, but only whole values within the 32-bit range; else NULL."""
    d = number_value(v)
    whole = (d == F.floor(d)) & (d >= F.lit(INT_MIN)) & (d <= F.lit(INT_MAX))
    return F.when(whole, d.cast("int"))


def text_value(v: Column) -> Column:
    """A JSON string, unchanged; any other JSON type gives NULL."""
    return F.when(_field_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
