"""Finds groups of passengers on which a candidate model errs more than elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbormaster.functions.columns import bin_index
from harbormaster.operators import cleaning
from harbormaster.operators.drift import quantile_edges
from harbormaster.plans.common import Inputs
from harbormaster.plans.monitoring import DECILE_CUTS_SQL
from harbormaster.plans.preparation import PREPARED_FEATURES_SQL

TRAITS = ("Pclass", "Sex", "Embarked", "age_bin")
ANY = "any"
# Errors this many standard deviations above the expected ones are more than chance.
DEVIATIONS = 1.96


def groups_of(rows: DataFrame, traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """(model_id, traits..., n, wrong) of every combination of fixed and free traits; a free one reads 'any'.

    Rows are first counted by all traits, so only these few counts are repeated for each combination.
    """
    counts = rows.groupBy("model_id", *traits).agg(F.count("*").alias("n"), F.count_if("wrong").alias("wrong"))
    free = reduce(lambda df, c: df.withColumn(c, F.explode(F.array(F.col(c).cast("string"), F.lit(ANY)))), traits, counts)
    return free.groupBy("model_id", *traits).agg(F.sum("n").alias("n"), F.sum("wrong").alias("wrong"))


def weak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, Pclass, Sex, Embarked, age_bin, n, wrong, expected, weak) of logged holdout predictions."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    cuts = quantile_edges(io.train_rows(), ["Age"]).select("cuts").first()
    prepared, _ = cleaning.prepare(io.manifest(), spec)
    traits = prepared.select(spec.key, spec.label, "Pclass", "Sex", "Embarked", bin_index(F.col("Age"), cuts.cuts if cuts else []).alias("age_bin"))
    scores = io.table("model_scores").join(traits, spec.key)
    groups = groups_of(scores.withColumn("wrong", F.col("prediction") != F.col(spec.label)))
    everyone = reduce(lambda a, b: a & b, [F.col(c) == ANY for c in TRAITS])
    model = Window.partitionBy("model_id")
    share = F.max(F.when(everyone, F.col("wrong") / F.col("n"))).over(model)
    expected = F.col("n") * F.col("share")
    excess = F.col("wrong") - expected - 0.5 > DEVIATIONS * F.sqrt(expected * (1 - F.col("share")))
    return groups.withColumn("share", share).select("model_id", *TRAITS, "n", "wrong", expected.alias("expected"), excess.alias("weak"))


# SQL statement (DuckDB dialect) of what the job returns.
WEAK_GROUPS_SQL = f"""WITH prepared AS ({PREPARED_FEATURES_SQL}), cuts AS (SELECT cuts FROM ({DECILE_CUTS_SQL}) WHERE feature = 'Age'),
scored AS (SELECT s.model_id, p.Pclass, p.Sex, p.Embarked, len(list_filter(cuts, lambda x: x <= p.Age)) AS age_bin, s.prediction <> p.Survived AS wrong
           FROM model_scores s JOIN prepared p USING (PassengerId), cuts),
groups AS (SELECT model_id, {", ".join(f"CASE WHEN grouping({c}) = 1 THEN 'any' ELSE CAST({c} AS VARCHAR) END AS {c}" for c in TRAITS)},
                  count(*) AS n, count(*) FILTER (WHERE wrong) AS wrong, grouping({", ".join(TRAITS)}) AS free
           FROM scored GROUP BY model_id, CUBE ({", ".join(TRAITS)})),
shares AS (SELECT model_id, wrong / n AS share FROM groups WHERE free = {2 ** len(TRAITS) - 1})
SELECT model_id, {", ".join(TRAITS)}, n, wrong, n * share AS expected,
       wrong - n * share - 0.5 > {DEVIATIONS} * sqrt(n * share * (1 - share)) AS weak
FROM groups JOIN shares USING (model_id)"""
