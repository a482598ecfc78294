"""The monitor replayed over batches that all start a retrain, on passengers made up for these tests."""

import random
from datetime import datetime, timedelta

import pytest

from harbormaster.operators import drift
from harbormaster.plans import monitoring
from harbormaster.plans.common import Inputs
from harbormaster.sources.tables import SCHEMAS
from harbormaster.spec import PASSENGERS


def _write_tables(spark, folder, batches):
    made, day = random.Random(3), datetime(2025, 1, 1)

    def passenger(key, shift):
        age = made.choice([None, float("nan"), made.randint(1, 60) + shift * 5.0])
        return {"PassengerId": key, "Survived": key % 2, "Pclass": made.randint(1, 3), "Sex": made.choice(["male", "female", None]),
                "Age": age, "SibSp": made.choice([0, 0, 1]), "Parch": 0, "Fare": made.random() * 50 + shift, "Embarked": made.choice("SCQ"[: 2 + shift % 2])}

    arrivals = [passenger(1000 + k, k // 40 + 1) | {"batch_id": k // 40 * 3} for k in range(batches * 40)]
    tables = {
        "manifest": [passenger(k, 0) | {"landed_at": day} for k in range(300)],
        "arrivals": arrivals,
        "outcomes": [{"PassengerId": r["PassengerId"], "Survived": 1, "reported_at": day + timedelta(1)} for r in arrivals[::3]],
    }
    for name, rows in tables.items():
        full = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_retrain_brings_the_baseline_of_its_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitoring, "BATCHES_AT_ONCE", 2)
    io = Inputs(spark, _write_tables(spark, tmp_path, 6))
    replay = monitoring.replay_monitor(io, 0.0, "replay")
    assert [(v.batch_id, v.version) for v in sorted(replay.verdicts)] == [(3 * k, k) for k in range(6)]
    counts = replay.row_counts()
    for version in (1, 4):
        rows = replay.rows(version)
        assert rows.count() == counts[version]
        want = {r["feature"]: r for r in drift.build_baseline(rows, PASSENGERS).collect()}
        path = io.path("replay", "baselines", f"version={version}")
        for r in monitoring.read_baseline(spark, path).collect():
            expected = want.pop(r["feature"])
            assert (r["n"], r["bin_counts"], r["value_counts"]) == (expected["n"], expected["bin_counts"], expected["value_counts"])
            assert r["cuts"] == pytest.approx(expected["cuts"]) and (r["mean"], r["std"]) == pytest.approx((expected["mean"], expected["std"]))
        assert not want
        batch = replay.arrivals.where(f"batch_id = {3 * version}")
        psi = drift.verdict(drift.drift_by_group(monitoring.open_baseline(io, path), batch, PASSENGERS)).first()["mean_psi"]
        assert next(v.mean_psi for v in replay.verdicts if v.version == version) == pytest.approx(psi)


def test_more_retrains_take_no_more_jobs(spark, tmp_path):
    jobs = []
    for batches in (3, 12):
        data = _write_tables(spark, tmp_path / str(batches), batches)
        spark.sparkContext.setJobGroup(data, "replay")
        assert monitoring.drift_replay(spark, data, threshold=0.0).where("retrain").count() == batches
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(data)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 10
