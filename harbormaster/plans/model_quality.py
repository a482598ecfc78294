"""Jobs that judge the serving model: against its retrained successor, and by its own scores without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import drift, models
from harbormaster.operators.importance import importance
from harbormaster.plans.common import Inputs
from harbormaster.plans.monitoring import THRESHOLD
from harbormaster.plans.training import current_model_path, prepared_split, retrain, retrained_model_path


def retrain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that tells whether a retrain pays off: both models on the same test rows.

    The new model is fitted on the train rows plus the labelled arrivals, whatever the drift
    monitor says. Test rows are counted by which of the two models is right.
    """
    io = Inputs(spark, data_dir)
    spec = io.spec
    current = models.load_model(current_model_path(io))
    new_rows = retrain(io).first()["train_rows"]
    new = models.load_model(retrained_model_path(io))
    first = models.score_prepared(current, prepared_split(io, "test"), spec, keep=[spec.label, *spec.features])
    both = models.score_prepared(new, first.withColumnRenamed("prediction", "current"), spec, keep=[spec.label, "current"])
    old_right, new_right = F.col("current") == F.col(spec.label), F.col("prediction") == F.col(spec.label)
    cells = both.agg(
        F.count("*").alias("n_test"),
        F.count_if(old_right & new_right).alias("both_right"), F.count_if(old_right & ~new_right).alias("only_current"),
        F.count_if(~old_right & new_right).alias("only_new"), F.count_if(~old_right & ~new_right).alias("neither"))
    accuracy = {name: (F.col("both_right") + F.col(f"only_{name}")) / F.col("n_test") for name in ("current", "new")}
    return cells.select(
        F.lit(prepared_split(io, "train").count()).cast("bigint").alias("train_rows_current"),
        F.lit(new_rows).cast("bigint").alias("train_rows_new"), *cells.columns,
        accuracy["current"].alias("accuracy_current"), accuracy["new"].alias("accuracy_new"),
        (F.col("only_new") > F.col("only_current")).alias("paid_off"))


def score_drift(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per delivery batch: PSI of the model's probabilities against those of the test rows, and an alarm.

    The bins are the deciles of the test rows' probabilities. No label is needed.
    """
    io = Inputs(spark, data_dir)
    spec, score = io.spec, "probability"
    model = models.load_model(current_model_path(io))
    path = io.path("score_drift", "holdout")
    models.score_prepared(model, prepared_split(io, "test"), spec, keep=[spec.key]).write.mode("overwrite").parquet(path)
    holdout = spark.read.parquet(path)
    stats = drift.quantile_edges(holdout, [score]).first()
    bins = drift.binned_counts(holdout, {score: stats["cuts"]}, []).first()[f"__bins_{score}"]
    base = drift.Baseline({score: drift.NumericBaseline(score, stats["n"], stats["mean"], stats["std"], stats["cuts"], bins)})
    arrived = models.score_raw(model, io.distinct_arrivals(), keep=["batch_id"])
    found = drift.drift_by_group(base, arrived, spec, group="batch_id", features=[score])
    return found.select("batch_id", F.col("n_base").alias("n_holdout"), "n",
                        F.array(*map(F.lit, bins)).cast("array<bigint>").alias("holdout_bins"),
                        F.col("counts").alias("batch_bins"), "psi", (F.col("psi") > threshold).alias("alarm"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, n_test, correct_before, correct_after, importance, rank) of the serving model on the test rows."""
    io = Inputs(spark, data_dir)
    return importance(models.load_model(current_model_path(io)), prepared_split(io, "test"), io.spec)
