"""Cleaning, encoding and splitting of a labelled table.

Fitting is separate from applying: ``fit_fill_values`` is one aggregate (plus a
top-1 over value counts for the mode) and returns a handful of scalars;
``preparation_sql`` turns them into plain SQL expressions. The same expressions
serve the batch job, the saved model's first stage and streaming scorers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbormaster.functions.columns import (
    binary_code_sql,
    fold_of,
    keyed_hash,
    mean_fill_sql,
    mode_fill_sql,
    present_double,
    split_of,
    sql_ident,
    table_code_sql,
)
from harbormaster.spec import FeatureSpec


def dedupe_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Collapse exact repeats.

    With ``key`` (rows equal in the key are copies) only the key is compared,
    which shuffles on the key instead of hashing every column. Without it the
    whole row is compared; NULL equals NULL and NaN equals NaN either way.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key])


def select_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Key, label and the model features in model order, raw."""
    return df.select(spec.key, spec.label, *spec.features)


def keyed_split(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Adds h, split and fold from a seeded md5 of the key.

    The assignment depends only on the key, so it is the same under any row
    order, partitioning or re-run, in Spark and in SQL engines alike.
    """
    h = keyed_hash(F.col(spec.key), spec.seed)
    return (
        df.withColumn("h", h)
        .withColumn("split", split_of(F.col("h"), spec.train_fraction))
        .withColumn("fold", fold_of(F.col("h"), spec.folds))
    )


# Copies of one row that are drawn in one task.
COPIES_PER_TASK = 100_000


def split_rows(df: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Adds split to rows without a key: each goes to train with the given probability, equal rows independently.

    Equal rows are counted, and copies numbered within their count. A hash of row, number and seed draws each, so the
    same rows always split alike, however they are partitioned. Many copies of one row are dealt to several tasks.
    """
    row = [F.col(sql_ident(c)) for c in df.columns]
    counted = df.groupBy(*row).agg(F.count("*").alias("__n"))
    parts = counted.withColumn("__part", F.explode(F.expr(f"sequence(0, (__n - 1) div {COPIES_PER_TASK})"))).repartition(*row, "__part")
    first = F.col("__part") * COPIES_PER_TASK
    copies = parts.withColumn("__copy", F.explode(F.sequence(first, F.least(first + COPIES_PER_TASK, F.col("__n")) - 1)))
    # Hashes skip missing values, so their places are hashed as well.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__copy", *row, *[c.isNull() for c in row]), 11) / F.lit(2.0**53)
    return copies.select(*row, F.when(draw < train_fraction, "train").otherwise("test").alias("split"))


def most_frequent(df: DataFrame, column: str, k: int = 1, by: str = "n") -> DataFrame:
    """The k most frequent non-NULL values: count descending, smaller value first on ties.

    ``groupBy().count()`` combines map-side, so a value holding a large share of
    the rows costs one partial count per task; the top-k then runs as
    TakeOrderedAndProject without a full sort.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(by))
    return counts.orderBy(F.col(by).desc(), F.col(column).asc()).limit(k)


@dataclass(frozen=True)
class FillValues:
    rows: int
    means: dict[str, float | None]
    modes: dict[str, str | None]


def fill_value_frame(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row: rows, <c>_mean for the mean-filled columns, <c>_mode for the mode-filled ones.

    One pass. Rows are first summed up for each value of a mode-filled column, so no task holds all
    values of a column; the mode is then the value with most rows. Ties go to the smallest value and
    NULL is never a candidate.
    """
    means = [x for c in spec.mean_fill for x in (F.sum(present_double(F.col(c))).alias(f"{c}_sum"), F.count(present_double(F.col(c))).alias(f"{c}_n"))]
    sums = [F.count(F.lit(1)).alias("rows"), *means]
    if spec.mode_fill:
        columns = [F.col(c) for c in spec.mode_fill]
        parts = df.groupingSets([[c] for c in columns], *columns).agg(*sums, *[F.grouping(c).alias(f"{c}_left_out") for c in spec.mode_fill])
        once = F.col(f"{spec.mode_fill[0]}_left_out") == 0  # each column's values sum up all rows anew
    else:
        parts, once = df.agg(*sums), F.lit(True)

    def total(name: str) -> Column:
        return F.sum(F.when(once, F.col(name)))

    modes = [F.min_by(c, F.when((F.col(f"{c}_left_out") == 0) & F.col(c).isNotNull(), F.struct(-F.col("rows"), c))).alias(f"{c}_mode")
             for c in spec.mode_fill]
    return parts.agg(F.coalesce(total("rows"), F.lit(0)).alias("rows"),
                     *[F.try_divide(total(f"{c}_sum"), total(f"{c}_n")).alias(f"{c}_mean") for c in spec.mean_fill], *modes)


def fit_fill_values(df: DataFrame, spec: FeatureSpec) -> FillValues:
    """Learn fill values from ``df`` (already de-duplicated)."""
    row = fill_value_frame(df, spec).first()
    means = {c: row[f"{c}_mean"] for c in spec.mean_fill}
    modes = {c: row[f"{c}_mode"] for c in spec.mode_fill}
    return FillValues(rows=int(row["rows"]), means=means, modes=modes)


def feature_sql(spec: FeatureSpec, fills: FillValues) -> dict[str, str]:
    """SQL expression of each prepared feature over the raw columns."""
    out: dict[str, str] = {}
    binary = spec.binary_map
    codes = spec.code_map
    for name in spec.features:
        ref = sql_ident(name)
        if name in spec.mode_fill:
            ref = mode_fill_sql(ref, fills.modes.get(name))
        if name in spec.mean_fill:
            mean = fills.means.get(name)
            out[name] = mean_fill_sql(ref, mean if mean is not None else float("nan"))
        elif name in binary:
            out[name] = binary_code_sql(ref, binary[name])
        elif name in codes:
            out[name] = table_code_sql(ref, codes[name], spec.default_code)
        else:
            out[name] = ref
    return out


def prepare_columns(spec: FeatureSpec, fills: FillValues) -> list[Column]:
    """Prepared feature columns, typed: codes int, filled numbers double."""
    cols = []
    for name, expr in feature_sql(spec, fills).items():
        c = F.expr(expr)
        if name in spec.mean_fill:
            c = c.cast("double")
        cols.append(c.alias(name))
    return cols


def apply_preparation(df: DataFrame, spec: FeatureSpec, fills: FillValues,
                      keep: list[str] | None = None) -> DataFrame:
    """Fill and encode in one projection; ``keep`` columns pass through in front."""
    keep = keep or []
    return df.select(*[F.col(c) for c in keep], *prepare_columns(spec, fills))


def prepare(manifest: DataFrame, spec: FeatureSpec, fit_on: str = "all") -> tuple[DataFrame, FillValues]:
    """De-duplicate, fit fill values, fill, encode and split.

    fit_on="all" learns fill values from every distinct row before the split;
    fit_on="train" learns them from the train rows only, so test rows never shape them.
    Returns (PassengerId, split, label, features...) and the fill values.
    """
    distinct = keyed_split(select_features(manifest, spec).distinct(), spec)
    fit_rows = distinct if fit_on == "all" else distinct.where(F.col("split") == "train")
    fills = fit_fill_values(fit_rows, spec)
    prepared = apply_preparation(distinct, spec, fills, keep=[spec.key, "split", spec.label])
    return prepared, fills


def impute_mean(df: DataFrame, spec: FeatureSpec, fills: FillValues) -> DataFrame:
    cols = [F.expr(mean_fill_sql(sql_ident(c), fills.means[c])).cast("double").alias(c)
            for c in spec.mean_fill]
    return df.select(spec.key, *cols)


def impute_mode(df: DataFrame, spec: FeatureSpec, fills: FillValues) -> DataFrame:
    cols = [F.expr(mode_fill_sql(sql_ident(c), fills.modes[c])).alias(c) for c in spec.mode_fill]
    return df.select(spec.key, *cols)


def encode_binary(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    cols = [F.expr(binary_code_sql(sql_ident(c), pos)).alias(c) for c, pos in spec.binary]
    return df.select(spec.key, *cols)


def encode_codes(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    cols = [F.expr(table_code_sql(sql_ident(c), table, spec.default_code)).alias(c)
            for c, table in spec.code_tables]
    return df.select(spec.key, *cols)


def drop_missing_long(df: DataFrame, key: str, columns: list[str] | tuple[str, ...],
                      ids: list[str] | None = None) -> DataFrame:
    """(ids..., feature, value) per present value: missing values drop per feature, not per row."""
    ids = ids if ids is not None else [key]
    wide = df.select(*ids, *[present_double(F.col(c)).alias(c) for c in columns])
    long = wide.unpivot(ids, list(columns), "feature", "value")
    return long.where(F.col("value").isNotNull())


def assemble_features(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(key, split, label, features array<double> in model order)."""
    vec = F.array(*[F.col(c).cast("double") for c in spec.features])
    return prepared.select(spec.key, "split", F.col(spec.label).alias("label"), vec.alias("features"))
