"""What the training, scoring and profile jobs promise whatever the fit: consistent counts, and better than a guess."""

import math

import pytest

from harbormaster.operators import models
from harbormaster.plans import labels, model_quality, monitoring, preparation, profiling, training


@pytest.fixture(scope="module")
def evaluated(spark, sf001):
    return training.train_and_evaluate(spark, sf001).first()


@pytest.fixture(scope="module")
def holdout(spark, sf001):
    """Test labels by PassengerId."""
    rows = preparation.prepare_features(spark, sf001).where("split = 'test'").select("PassengerId", "Survived").collect()
    return {r.PassengerId: r.Survived for r in rows}


def majority_share(holdout):
    share = sum(holdout.values()) / len(holdout)
    return max(share, 1 - share)


def test_trained_forest_beats_the_majority_label(evaluated, holdout):
    r = evaluated
    assert r.n_test == r.tn + r.fp + r.fn + r.tp == len(holdout)
    assert r.fn + r.tp == sum(holdout.values())
    assert r.accuracy == pytest.approx((r.tn + r.tp) / r.n_test, abs=5.1e-5)
    assert r.f1 == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn), abs=5.1e-5)
    assert r.accuracy > majority_share(holdout)


def test_reloaded_model_scores_as_the_trained_one(spark, sf001, evaluated):
    again = training.evaluate_saved_model(spark, sf001).first().asDict()
    assert again.pop("confusion_matrix") == [[evaluated.tn, evaluated.fp], [evaluated.fn, evaluated.tp]]
    assert again == evaluated.asDict()


def test_every_arrival_gets_one_class_and_late_labels_judge_it(spark, sf001, evaluated):
    scored = training.predict_batch(spark, sf001).select("PassengerId", "batch_id", "prediction").cache()
    arrived = spark.read.parquet(f"{sf001}/arrivals.parquet").select("PassengerId").distinct().count()
    assert scored.count() == scored.select("PassengerId").distinct().count() == arrived
    assert scored.where("prediction is null or prediction not in (0, 1)").count() == 0

    latest = labels.latest_outcomes(spark, sf001)
    expected = dict(scored.join(latest, "PassengerId").groupBy("batch_id").count().collect())
    live = training.live_accuracy_by_batch(spark, sf001).collect()
    assert {r.batch_id: r.n for r in live} == expected
    assert all(r.n == r.tn + r.fp + r.fn + r.tp and r.accuracy == pytest.approx((r.tn + r.tp) / r.n) for r in live)


def test_logistic_regression_beats_the_majority_label(spark, sf001, holdout):
    rows = training.train_logistic(spark, sf001).collect()
    assert {r.PassengerId: r.Survived for r in rows} == holdout
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
    assert sum(r.prediction == r.Survived for r in rows) / len(rows) > majority_share(holdout)


def test_grid_search_chooses_the_best_setting(spark, sf001):
    rows = training.tune_grid_cv(spark, sf001).collect()
    assert {(r.reg_param, r.elastic_net_param) for r in rows} == {(x, y) for x in (0.0, 0.01, 0.1) for y in (0.0, 0.5, 1.0)}
    best = min(rows, key=lambda r: (-r.mean_auc, r.reg_param, r.elastic_net_param))
    assert [r for r in rows if r.chosen] == [best] and all(0.5 < r.mean_auc <= 1 for r in rows)


def test_monitored_features_leave_out_the_label(spark, sf001):
    found = {r.feature: r.kind for r in monitoring.monitored_features(spark, sf001).collect()}
    assert set(found) == {"Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"}
    assert found["Age"] == found["Fare"] == "numeric"


def test_profile_document_reads_back_as_the_profile(spark, sf001):
    profile = {r.feature: r.asDict() for r in profiling.train_feature_profile(spark, sf001).collect()}
    stored = {r.feature: r.stats for r in profiling.profile_json_export(spark, sf001).collect()}
    assert stored.keys() == profile.keys() and "mean" not in stored["Survived"]
    for feature, stats in stored.items():
        for name, text in stats.items():
            assert float(text) == float(profile[feature][name])


def test_approximate_distinct_counts_are_close(spark, sf001):
    exact = {r[0]: r[1] for r in profiling.count_distinct(spark, sf001).collect()}
    for r in profiling.approx_distinct_counts(spark, sf001).collect():
        assert r[1] == pytest.approx(exact[r[0]], rel=0.05)


def test_retrained_model_is_judged_on_the_same_test_rows(spark, sf001, evaluated, holdout):
    r = model_quality.retrain_effect(spark, sf001).first()
    assert r.n_test == r.both_right + r.only_current + r.only_new + r.neither == len(holdout)
    assert r.train_rows_new == labels.retrain_history(spark, sf001).count() > r.train_rows_current
    assert r.accuracy_current == pytest.approx(evaluated.accuracy, abs=5.1e-5)
    assert min(r.accuracy_current, r.accuracy_new) > majority_share(holdout)
    assert r.paid_off == (r.accuracy_new > r.accuracy_current)


def test_score_drift_follows_from_its_counts(spark, sf001, evaluated, holdout):
    rows = model_quality.score_drift(spark, sf001).collect()
    arrived = spark.read.parquet(f"{sf001}/arrivals.parquet").select("PassengerId", "batch_id").distinct()
    assert {r.batch_id: r.n for r in rows} == dict(arrived.groupBy("batch_id").count().collect())
    for r in rows:
        assert sum(r.holdout_bins) == r.n_holdout == len(holdout) and sum(r.batch_bins) == r.n
        shares = [(a / (r.n + 1e-6), e / (r.n_holdout + 1e-6)) for a, e in zip(r.batch_bins, r.holdout_bins)]
        assert r.psi == pytest.approx(sum((a - e) * math.log((a + 1e-6) / (e + 1e-6)) for a, e in shares))
        assert r.alarm == (r.psi > 0.2)


def test_auc_counts_every_pair_with_ties_half(spark):
    rows = [(k % 3 % 2, float(k * 7 % 40 // 3)) for k in range(200)]  # made up
    won = [(p > n) + (p == n) / 2 for a, p in rows for b, n in rows if a and not b]
    frame = spark.createDataFrame(rows, "label int, score double")
    assert models.exact_auc(frame, "label", "score") == sum(won) / len(won)
    assert models.exact_auc(frame.where("label = 1"), "label", "score") == 1.0
    assert models.exact_auc(frame.where("label = 0"), "label", "score") == 0.0
