"""Scalar column expressions: presence tests, keyed hashing, encodings, PSI terms.

Each helper returns a ``Column`` (or SQL text for the saved preparation stage)
made only of Spark's built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smoothing added to shares inside the PSI logarithm and to bin totals.
PSI_EPS = 1e-6
TWO_POW_32 = 4294967296


def is_present(c: Column) -> Column:
    """Neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def present_double(c: Column) -> Column:
    """The value as double, or NULL when it is NULL or NaN."""
    d = c.cast("double")
    return F.when(is_present(d), d)


def keyed_hash(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit number."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_of(h: Column, train_fraction: float) -> Column:
    return F.when(h < F.lit(train_fraction * TWO_POW_32), F.lit("train")).otherwise(F.lit("test"))


def fold_of(h: Column, folds: int) -> Column:
    return (h % F.lit(folds)).cast("int")


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """A Spark SQL double literal that keeps every bit of ``value``."""
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    return f"CAST({sql_string(repr(float(value)))} AS DOUBLE)"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def binary_code_sql(col_sql: str, positive: str) -> str:
    """1 for exactly ``positive`` (case and white space matter), else 0, NULL included."""
    return f"CASE WHEN {col_sql} = {sql_string(positive)} THEN 1 ELSE 0 END"


def table_code_sql(col_sql: str, table: Sequence[tuple[str, int]], default: int) -> str:
    """Fixed code table; anything not listed, NULL included, gets ``default``."""
    branches = " ".join(f"WHEN {col_sql} = {sql_string(k)} THEN {int(v)}" for k, v in table)
    return f"CASE {branches} ELSE {int(default)} END"


def mean_fill_sql(col_sql: str, mean: float) -> str:
    return f"CASE WHEN {col_sql} IS NULL OR isnan({col_sql}) THEN {sql_double(mean)} ELSE CAST({col_sql} AS DOUBLE) END"


def mode_fill_sql(col_sql: str, mode: str | None) -> str:
    if mode is None:
        return col_sql
    return f"coalesce({col_sql}, {sql_string(mode)})"


def bin_index(v: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts <= v, for ascending cuts; NULL for a missing value.

    Bins are (-inf, c1), [c1, c2), ..., [ck, +inf): a value on a cut goes up, and
    repeated cuts leave some bins empty. Written as a CASE chain from the top cut
    down so it compiles into generated code.
    """
    expr = F.when(~is_present(v), F.lit(None).cast("int"))
    for k in range(len(cuts), 0, -1):
        expr = expr.when(v >= F.lit(float(cuts[k - 1])), F.lit(k))
    return expr.otherwise(F.lit(0))


def psi_term(actual: Column, expected: Column, eps: float = PSI_EPS) -> Column:
    """(a - e) * ln((a + eps) / (e + eps)), one bin's or one category's PSI term."""
    return (actual - expected) * F.log((actual + F.lit(eps)) / (expected + F.lit(eps)))


def round_half_even(c: Column, places: int = 4) -> Column:
    return F.bround(c, places)


def f1_from_cells(tp: Column, fp: Column, fn: Column) -> Column:
    """Class-1 F1 = 2TP / (2TP + FP + FN); 0 when that denominator is 0."""
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise((F.lit(2.0) * tp) / denom)
