"""Model comparison jobs over logged holdout predictions of candidate models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbormaster.operators import metrics
from harbormaster.plans.common import Inputs
from harbormaster.sources.documents import METRICS_DOCUMENT, read_json_rows, write_json_rows


def labelled_scores(io: Inputs) -> DataFrame:
    """model_scores rows with the manifest label of their passenger; unknown passengers drop out."""
    return metrics.label_rows(io.table("model_scores"), io.manifest(), io.spec.key, io.spec.label)


def _cells(io: Inputs) -> DataFrame:
    return metrics.confusion_cells(labelled_scores(io), group=["model_id"])


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = metrics.with_scores(_cells(Inputs(spark, data_dir)))
    return cells.select("model_id", F.col("n").cast("bigint"), (F.col("tn") + F.col("tp")).cast("bigint").alias("correct"),
                        "accuracy")


def f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = metrics.with_scores(_cells(Inputs(spark, data_dir)))
    return cells.select("model_id", "tp", "fp", "fn", "f1")


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_long(_cells(Inputs(spark, data_dir)), ["model_id"])


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, positives, negatives, auc) over rows with a probability; NULL auc without both classes."""
    io = Inputs(spark, data_dir)
    scored = labelled_scores(io)
    auc = metrics.roc_auc(scored, group=["model_id"])
    models = scored.select("model_id").distinct()
    # Models that log only classes still get a row, with zero counts and NULL auc.
    return models.join(auc, "model_id", "left").select(
        "model_id", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc")


def metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics document per model, written and read back with its declared schema."""
    io = Inputs(spark, data_dir)
    cells = metrics.confusion_matrix(metrics.with_scores(_cells(io), rounded=True))
    docs = cells.select("model_id", "accuracy", F.col("f1").alias("f1_score"), "confusion_matrix",
                        F.col("model_id").alias("model_path"))
    path = io.path("metrics_records")
    write_json_rows(docs.repartition("model_id"), path, partition_by="model_id")
    back = read_json_rows(spark, path, METRICS_DOCUMENT).select(
        "accuracy", "f1_score", "confusion_matrix", "model_path")
    return back.select(F.col("model_path").alias("model_id"), "accuracy", "f1_score", "confusion_matrix", "model_path")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, n, accuracy, f1, rank, is_best): higher f1, then accuracy, then smaller id.

    The chosen model is recorded as the one to serve.
    """
    io = Inputs(spark, data_dir)
    cells = metrics.with_scores(_cells(io))
    # One row per model: the ranking window sees as many rows as there are models.
    w = Window.orderBy(F.col("f1").desc(), F.col("accuracy").desc(), F.col("model_id").asc())
    ranked = cells.select("model_id", F.col("n").cast("bigint"), "accuracy", "f1",
                          F.row_number().over(w).cast("int").alias("rank"))
    ranked = ranked.withColumn("is_best", F.col("rank") == 1)
    path = io.path("model_selection")
    ranked.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    out.where("is_best").select(F.col("model_id").alias("serving_model")).coalesce(1) \
        .write.mode("overwrite").json(io.path("chosen_model"))
    return out


def compare_models_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model is better than another beyond chance, from the passengers both scored.

    Passengers are first counted by which models scored them and were right, so pairs of
    models are formed from those few patterns and not from rows. z is McNemar's statistic
    with the sign of the better model; beyond 1.96 the difference is no chance.
    """
    io = Inputs(spark, data_dir)
    right = F.col("prediction").eqNullSafe(F.col("label")).alias("right")
    judged = labelled_scores(io).select(io.spec.key, F.struct("model_id", right).alias("judged"))
    patterns = (judged.groupBy(io.spec.key).agg(F.sort_array(F.collect_set("judged")).alias("models"))
                .groupBy("models").agg(F.count("*").alias("passengers")))
    pairs = (patterns.select("passengers", "models", F.explode("models").alias("a"))
             .select("passengers", "a", F.explode("models").alias("b")).where("a.model_id < b.model_id"))

    def passengers(a: bool, b: bool) -> Column:
        return F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("passengers")).otherwise(0))

    cells = pairs.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        F.sum("passengers").alias("n"), passengers(True, True).alias("both_right"), passengers(True, False).alias("only_a"),
        passengers(False, True).alias("only_b"), passengers(False, False).alias("neither"))
    apart = F.col("only_a") + F.col("only_b")
    z = F.when(apart == 0, 0.0).otherwise((F.col("only_a") - F.col("only_b")) / F.sqrt(apart))
    better = F.when(F.col("z") > 1.96, F.col("model_a")).when(F.col("z") < -1.96, F.col("model_b"))
    return cells.withColumn("z", z).withColumn("better", better)


# SQL statements (DuckDB dialect) of what each job above returns.
_LABELLED = """(SELECT s.model_id, s.prediction, s.probability, m.Survived AS label
 FROM model_scores s JOIN (SELECT DISTINCT PassengerId, Survived FROM manifest) m USING (PassengerId))"""

_CELLS = f"""(SELECT model_id, count(*) AS n,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
 FROM {_LABELLED} GROUP BY model_id)"""

_F1 = "CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END"

MODEL_ACCURACY_SQL = f"SELECT model_id, n, tn + tp AS correct, (tn + tp) / n AS accuracy FROM {_CELLS}"

MODEL_F1_SQL = f"SELECT model_id, tp, fp, fn, {_F1} AS f1 FROM {_CELLS}"

MODEL_CONFUSION_SQL = f"""SELECT model_id, 0 AS label, 0 AS prediction, tn AS n FROM {_CELLS}
UNION ALL SELECT model_id, 0, 1, fp FROM {_CELLS}
UNION ALL SELECT model_id, 1, 0, fn FROM {_CELLS}
UNION ALL SELECT model_id, 1, 1, tp FROM {_CELLS}"""

# Brute force over every (positive, negative) pair of a model.
MODEL_ROC_AUC_SQL = f"""WITH l AS (SELECT * FROM {_LABELLED}),
c AS (SELECT model_id,
             count(*) FILTER (WHERE label = 1 AND probability IS NOT NULL AND NOT isnan(probability)) AS positives,
             count(*) FILTER (WHERE label = 0 AND probability IS NOT NULL AND NOT isnan(probability)) AS negatives
      FROM l GROUP BY model_id),
w AS (SELECT p.model_id, sum(CASE WHEN p.probability > q.probability THEN 1.0
                                  WHEN p.probability = q.probability THEN 0.5 ELSE 0.0 END) AS wins
      FROM l p JOIN l q ON p.model_id = q.model_id AND p.label = 1 AND q.label = 0
      WHERE NOT isnan(p.probability) AND NOT isnan(q.probability)
      GROUP BY p.model_id)
SELECT c.model_id, positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE w.wins / (positives * negatives) END AS auc
FROM c LEFT JOIN w USING (model_id)"""

MODEL_METRICS_DOCUMENT_SQL = f"""SELECT model_id, round_even((tn + tp) / n, 4) AS accuracy, round_even({_F1}, 4) AS f1_score,
       [[tn, fp], [fn, tp]] AS confusion_matrix, model_id AS model_path
FROM {_CELLS}"""

MODEL_PAIRS_SQL = """WITH l AS (SELECT DISTINCT s.PassengerId, s.model_id, s.prediction IS NOT DISTINCT FROM m.Survived AS hit
 FROM model_scores s JOIN manifest m USING (PassengerId)),
c AS (SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
             count(*) FILTER (WHERE a.hit AND b.hit) AS both_right, count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a,
             count(*) FILTER (WHERE b.hit AND NOT a.hit) AS only_b, count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS neither
      FROM l a JOIN l b ON a.PassengerId = b.PassengerId AND a.model_id < b.model_id GROUP BY ALL),
z AS (SELECT *, CASE WHEN only_a + only_b = 0 THEN 0.0 ELSE (only_a - only_b) / sqrt(only_a + only_b) END AS z FROM c)
SELECT *, CASE WHEN z > 1.96 THEN model_a WHEN z < -1.96 THEN model_b END AS better FROM z"""

MODEL_RANKING_SQL = f"""SELECT model_id, n, (tn + tp) / n AS accuracy, {_F1} AS f1,
       CAST(row_number() OVER (ORDER BY {_F1} DESC, (tn + tp) / n DESC, model_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY {_F1} DESC, (tn + tp) / n DESC, model_id) = 1 AS is_best
FROM {_CELLS}"""
