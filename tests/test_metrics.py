"""Metrics on stored golden confusion matrices and brute-force AUC."""

import itertools
import random

import pytest

from harbormaster.operators import metrics


def _scored(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label int, prediction int")


@pytest.mark.parametrize("cells,acc,f1", [((71, 13, 12, 49), 0.8276, 0.7967), ((72, 12, 15, 46), 0.8138, 0.7731)])
def test_golden_scores(spark, cells, acc, f1):
    row = metrics.confusion_matrix(metrics.with_scores(
        metrics.confusion_cells(_scored(spark, *cells)), rounded=True)).first()
    assert (row["accuracy"], row["f1"]) == (acc, f1)
    assert row["confusion_matrix"] == [[cells[0], cells[1]], [cells[2], cells[3]]]


def test_f1_is_zero_without_positives(spark):
    row = metrics.with_scores(metrics.confusion_cells(_scored(spark, 5, 0, 0, 0))).first()
    assert row["f1"] == 0.0 and row["accuracy"] == 1.0


def test_auc_matches_pairs_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b"]), rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    rows.append(("c", 1, None))
    df = spark.createDataFrame(rows, "model_id string, label int, probability double")
    got = {r["model_id"]: r for r in metrics.roc_auc(df, group=["model_id"]).collect()}
    for m in ("a", "b"):
        pos = [p for g, y, p in rows if g == m and y == 1]
        neg = [p for g, y, p in rows if g == m and y == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
        assert got[m]["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert "c" not in got
