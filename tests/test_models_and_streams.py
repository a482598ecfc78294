"""Models with their preparation, and streaming jobs across restarts, on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from harbormaster.operators import cleaning, models
from harbormaster.plans import scoring, selection, training
from harbormaster.plans.common import Inputs
from harbormaster.spec import PASSENGERS
from harbormaster import streaming


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cell_majority_forest_matches_majority_labels(spark, small):
    """A forest without bootstrap on Pclass and Sex predicts each cell's majority label."""
    io = Inputs(spark, small)
    prepared, fills = cleaning.prepare(io.manifest(), PASSENGERS)
    train = prepared.where(F.col("split") == "train")
    rf = models.random_forest(PASSENGERS, trees=5, seed=1, max_depth=5, subset="all").setBootstrap(False)
    spec = PASSENGERS.__class__(features=("Pclass", "Sex"))
    model = models.fit_with_preparation(train, spec, fills, rf.setFeaturesCol("features"))
    scored = models.score_prepared(model, train, spec, keep=["Pclass", "Sex"]).distinct().collect()
    majority = {(r["Pclass"], r["Sex"]): int(r["rate"] > 0.5) for r in
                train.groupBy("Pclass", "Sex").agg(F.avg("Survived").alias("rate")).collect()}
    assert {(r["Pclass"], r["Sex"]): r["prediction"] for r in scored} == majority


def test_raw_and_encoded_requests_score_alike(spark, small):
    io = Inputs(spark, small)
    model = models.load_model(training.current_model_path(io))
    # Made-up requests: the same passenger in raw and in encoded form.
    raw = '{"Pclass":1,"Sex":"male","Age":48,"SibSp":0,"Parch":3,"Fare":61.5,"Embarked":"Q"}'
    enc = '{"Pclass":1,"Sex":1,"Age":48,"SibSp":0,"Parch":3,"Fare":61.5,"Embarked":2}'
    schema = "request_id bigint, endpoint string, payload string"
    r = scoring.score_raw(model, spark.createDataFrame([(1, "predict_raw", raw)], schema), PASSENGERS).first()
    e = scoring.score_encoded(model, spark.createDataFrame([(1, "predict_encoded", enc)], schema), PASSENGERS).first()
    assert r["valid"] and e["valid"] and r["survived"] == e["prediction"]


def test_forest_beats_majority_and_round_trips(spark, small):
    scored = training.train_random_forest(spark, small)
    n = scored.count()
    acc = scored.where(F.col("prediction") == F.col("Survived")).count() / n
    train_majority = max(0.5, 1 - scored.agg(F.avg("Survived")).first()[0])
    assert acc > train_majority
    rt = training.model_roundtrip(spark, small)
    assert rt.where(~F.col("same")).count() == 0 and rt.count() == n


def test_score_stream_equals_batch_and_survives_restart(spark, small):
    first = streaming.score_stream(spark, small).collect()
    again = streaming.score_stream(spark, small).collect()
    assert len(first) == len(again) == spark.read.parquet(f"{small}/score_requests.parquet").count()
    assert len({r["request_id"] for r in again}) == len(again)
    batch = {r["request_id"]: r["prediction"] for r in scoring.score_requests_encoded(spark, small).collect()}
    stream = {r["request_id"]: r["prediction"] for r in again if r["endpoint"] == "predict_encoded"}
    assert stream == batch


def test_outcome_upserts_equal_latest_outcomes(spark, small):
    from harbormaster.plans.labels import latest_outcomes

    got = streaming.outcomes_upsert_stream(spark, small)
    streaming.outcomes_upsert_stream(spark, small)
    assert sorted(got.collect()) == sorted(latest_outcomes(spark, small).collect())


def test_ingest_lands_each_arrival_once(spark, small):
    landed = streaming.arrivals_ingest_stream(spark, small)
    landed2 = streaming.arrivals_ingest_stream(spark, small)
    distinct = spark.read.parquet(f"{small}/arrivals.parquet").dropDuplicates(["PassengerId"]).count()
    assert landed.count() == landed2.count() == distinct


def test_drift_stream_equals_batch_report(spark, small):
    from harbormaster.plans.monitoring import drift_by_batch

    got = {(r["batch_id"], r["feature"]): r["psi"] for r in streaming.drift_stream(spark, small).collect()}
    want = {(r["batch_id"], r["feature"]): r["psi"] for r in drift_by_batch(spark, small).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_best_model_is_ranked_first(spark, small):
    rows = selection.select_best_model(spark, small).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["rank"] == 1


def test_label_upsert_finishes_a_stopped_swap(spark, sf001, tmp_path):
    """Buckets deleted by a swap that was stopped come back from the staged copy."""
    import os
    import shutil

    data = str(tmp_path / "data")
    os.mkdir(data)
    shutil.copy(os.path.join(sf001, "outcomes.parquet"), data)
    rows = sorted(streaming.outcomes_upsert_stream(spark, data).collect())
    home = Inputs(spark, data).path("stream_labels").removeprefix("file:")
    shutil.rmtree(f"{home}/table/bucket=3")
    os.remove(f"{home}/checkpoint/commits/0")
    for name in os.listdir(f"{home}/checkpoint/commits"):
        if name.startswith(".0"):
            os.remove(f"{home}/checkpoint/commits/{name}")
    assert sorted(streaming.outcomes_upsert_stream(spark, data).collect()) == rows


def test_labels_reported_after_a_lost_checkpoint_count(spark, sf001, tmp_path):
    """A new checkpoint starts at batch 0 again, but its reports are others."""
    import shutil

    outcomes = spark.read.parquet(f"{sf001}/outcomes.parquet")
    outcomes.where("PassengerId % 2 = 0").coalesce(1).write.parquet(str(tmp_path / "outcomes.parquet"))
    streaming.outcomes_upsert_stream(spark, str(tmp_path))
    shutil.rmtree(Inputs(spark, str(tmp_path)).path("stream_labels", "checkpoint").removeprefix("file:"))
    outcomes.where("PassengerId % 2 = 1").coalesce(1).write.mode("append").parquet(str(tmp_path / "outcomes.parquet"))
    assert streaming.outcomes_upsert_stream(spark, str(tmp_path)).count() == outcomes.select("PassengerId").distinct().count()


def test_hourly_counts_cover_every_arrival(spark, sf001):
    hours = streaming.arrivals_window_counts_stream(spark, sf001)
    arrivals = spark.read.parquet(f"{sf001}/arrivals.parquet").select("PassengerId").distinct().count()
    assert hours.agg(F.sum("n")).first()[0] == arrivals
    assert hours.select("closed").distinct().count() == 2


def test_forest_does_not_depend_on_partitions(spark, sf001):
    train = cleaning.prepare(spark.read.parquet(f"{sf001}/manifest.parquet"), PASSENGERS, fit_on="all")
    scored = []
    for parts in (4, 9):
        model = models.fit_with_preparation(train[0].repartition(parts), PASSENGERS, train[1], models.random_forest(PASSENGERS, trees=5))
        rows = models.score_prepared(model, train[0], PASSENGERS, keep=[PASSENGERS.key])
        scored.append(sorted(rows.collect()))
    assert scored[0] == scored[1]


def test_forest_on_a_large_table_is_fitted_on_few_groups_of_all_rows(spark, monkeypatch):
    """Rows that trees can't tell apart are fitted as weighted groups, and the model still takes raw values."""
    monkeypatch.setattr(models, "SINGLE_ROWS", 200)
    spec = PASSENGERS.__class__(features=("Pclass", "Fare"))
    rows = spark.range(6000).select(
        F.col("id").alias("PassengerId"), (1 + F.col("id") % 3).alias("Pclass"), (F.col("id") / 10).alias("Fare"),
        ((F.col("id") % 3 == 0) != (F.col("id") >= 3000)).cast("int").alias("Survived"))
    bins = models.feature_bins(rows, spec)
    assert [len(s) - 1 for s in bins.getSplitsArray()] == [3, models.BINS]
    groups = models.grouped_rows(rows, spec, bins, 6000).agg(F.count("*"), F.sum("_weight")).first()
    assert groups[0] <= 200 + 3 * models.BINS * 2 and groups[1] == pytest.approx(6000)
    fitted = []
    for parts in (2, 5):
        forest = models.random_forest(spec, trees=9, subset="all")
        model = models.fit_with_preparation(rows.repartition(parts), spec, cleaning.FillValues(6000, {}, {}), forest)
        scored = models.score_prepared(model, rows, spec, keep=["PassengerId", "Survived"])
        assert scored.where("prediction = Survived").count() > 5900
        fitted.append(sorted(scored.collect()))
    assert fitted[0] == fitted[1]
