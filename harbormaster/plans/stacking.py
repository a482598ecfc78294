"""One model out of several: a regression on the scores that candidate models logged."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.functions.columns import present_double
from harbormaster.operators import models
from harbormaster.operators.cleaning import FillValues, keyed_split
from harbormaster.plans.common import Inputs
from harbormaster.plans.preparation import KEYED_SPLIT_SQL
from harbormaster.plans.selection import labelled_scores
from harbormaster.spec import FeatureSpec

RESULT = "model_id string, n_train bigint, n_test bigint, correct bigint, correct_stacked bigint, gain double"


def scores_side_by_side(scored: DataFrame, names: list[str], key: str) -> DataFrame:
    """(key, label, score_0.., right_0..): one row for each key that every named model scored.

    Column k belongs to ``names[k]``, so names may hold any characters. A score is the probability, or the
    prediction where there is none; a key for which a model logged neither is left out.
    """
    def of(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("model_id") == F.lit(name), value))

    score = F.coalesce(present_double(F.col("probability")), F.col("prediction").cast("double"))
    right = F.col("prediction").eqNullSafe(F.col("label")).cast("bigint")
    columns = [of(n, score).alias(f"score_{k}") for k, n in enumerate(names)]
    columns += [of(n, right).alias(f"right_{k}") for k, n in enumerate(names)]
    return scored.groupBy(key, "label").agg(*columns).dropna(subset=[f"score_{k}" for k in range(len(names))])


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a logistic regression on all models' scores beats each of them on passengers it wasn't fitted on.

    (model_id, n_train, n_test, correct, correct_stacked, gain): gain is the share of test passengers that the combined
    model predicts right beyond what the model does. Only passengers that every model scored count. Each run saves the
    combined model in a folder of its own, and beside it ``features``: which model each of its columns stands for.
    Where no passenger is left to train on, correct_stacked and gain are NULL.
    """
    io = Inputs(spark, data_dir)
    key, run = io.spec.key, f"stacking/{uuid.uuid4().hex}"
    scored = labelled_scores(io)
    names = sorted(r.model_id for r in scored.select("model_id").distinct().collect())
    if not names:
        return spark.createDataFrame([], RESULT)
    spec = FeatureSpec(key=key, label="label", features=tuple(f"score_{k}" for k in range(len(names))),
                       mean_fill=(), mode_fill=(), binary=(), code_tables=())
    keyed_split(scores_side_by_side(scored, names, key), spec).write.partitionBy("split").parquet(io.path(run, "scores"))
    rows = spark.read.parquet(io.path(run, "scores"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    n_train = train.count()
    if n_train:
        model = models.fit_with_preparation(train, spec, FillValues(n_train, {}, {}), models.logistic(spec, max_iter=50))
        models.save_model(model, io.path(run, "model"))
        columns = spark.createDataFrame(list(zip(spec.features, names)), "feature string, model_id string")
        columns.coalesce(1).write.json(io.path(run, "features"))
        test = models.score_raw(model, test, keep=["label", *[f"right_{k}" for k in range(len(names))]])
    else:
        test = test.withColumn("prediction", F.lit(None).cast("int"))
    # One row of sums, then a row for each model.
    sums = test.agg(F.count("*").alias("n_test"), F.sum((F.col("prediction") == F.col("label")).cast("bigint")).alias("correct_stacked"),
                    *[F.coalesce(F.sum(f"right_{k}"), F.lit(0)).alias(f"right_{k}") for k in range(len(names))])
    each = F.array(*[F.struct(F.lit(n).alias("model_id"), F.col(f"right_{k}").alias("correct")) for k, n in enumerate(names)])
    gain = F.when(F.col("n_test") > 0, (F.col("correct_stacked") - F.col("correct")) / F.col("n_test"))
    return sums.select("n_test", "correct_stacked", F.inline(each)).select(
        "model_id", F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "correct", "correct_stacked", gain.alias("gain"))


# What the counts are before any model is fitted (DuckDB dialect).
STACKING_COUNTS_SQL = f"""WITH l AS (SELECT DISTINCT s.model_id, s.PassengerId, s.prediction = m.Survived AS hit
 FROM model_scores s JOIN manifest m USING (PassengerId)),
a AS (SELECT PassengerId FROM l GROUP BY 1 HAVING count(*) = (SELECT count(DISTINCT model_id) FROM l)),
k AS (SELECT l.*, split FROM l JOIN a USING (PassengerId) JOIN ({KEYED_SPLIT_SQL}) USING (PassengerId))
SELECT model_id, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'test' AND hit) AS correct
FROM k GROUP BY model_id"""
