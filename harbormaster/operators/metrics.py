"""Classification metrics from (label, prediction[, probability]) rows.

The four confusion cells come from one aggregate; accuracy and F1 follow from
the cells, so every metric of a model costs one pass and a per-group partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbormaster.functions.columns import f1_from_cells, round_half_even


def confusion_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                    group: list[str] | None = None) -> DataFrame:
    """(group..., n, tn, fp, fn, tp)."""
    group = group or []
    lab, pred = F.col(label), F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((lab == 0) & (pred == 0), 1)).alias("tn"),
        F.count(F.when((lab == 0) & (pred == 1), 1)).alias("fp"),
        F.count(F.when((lab == 1) & (pred == 0), 1)).alias("fn"),
        F.count(F.when((lab == 1) & (pred == 1), 1)).alias("tp"),
    ]
    return scored.groupBy(*group).agg(*aggs) if group else scored.agg(*aggs)


def with_scores(cells: DataFrame, rounded: bool = False) -> DataFrame:
    """Adds accuracy = (tn + tp) / n and class-1 f1; half-to-even to 4 places when rounded."""
    acc = (F.col("tn") + F.col("tp")) / F.col("n")
    f1 = f1_from_cells(F.col("tp"), F.col("fp"), F.col("fn"))
    if rounded:
        acc, f1 = round_half_even(acc, 4), round_half_even(f1, 4)
    return cells.withColumn("accuracy", acc).withColumn("f1", f1)


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Adds [[tn, fp], [fn, tp]]: rows true class 0 then 1, columns predicted 0 then 1."""
    return cells.withColumn(
        "confusion_matrix",
        F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp"))).cast("array<array<bigint>>"))


def confusion_long(cells: DataFrame, group: list[str]) -> DataFrame:
    """(group..., label, prediction, n): the four cells as rows, zero cells kept."""
    rows = [F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("n"))
            for l, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]
    return cells.select(*group, F.inline(F.array(*rows)))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability",
            group: list[str] | None = None) -> DataFrame:
    """(group..., positives, negatives, auc): Mann-Whitney AUC, ties count one half.

    Rows first collapse to (group, score) with positive and negative counts,
    so the window that accumulates negatives below each score runs over
    distinct scores per group, never over rows.
    """
    group = group or []
    s = F.col(score)
    valid = scored.where(s.isNotNull() & ~F.isnan(s))
    by_score = valid.groupBy(*group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    w = Window.partitionBy(*group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    contrib = by_score.withColumn("wins", F.col("pos") * (below + F.col("neg") * F.lit(0.5)))
    totals = contrib.groupBy(*group).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum("wins").alias("wins"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("wins") / (F.col("positives") * F.col("negatives")))
    return totals.select(*group, "positives", "negatives", auc.alias("auc"))


def label_rows(scores: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Attach each row's label by key; rows without a labelled key are left out.

    Labels are de-duplicated on the key first (copies of a key are identical),
    so the join sees one label per key and both sides share one partitioning.
    """
    one = labels.select(key, F.col(label).alias("label")).dropDuplicates([key])
    return scores.join(one, key, "inner")
