"""PSI properties and edge cases on small built tables."""

import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from harbormaster.operators import drift
from harbormaster.functions.columns import bin_index
from harbormaster.plans import monitoring
from harbormaster.spec import FeatureSpec

SPEC = FeatureSpec(numeric=("x",), categorical=("c",), features=("x", "c"))


def _rows(spark, xs, cs):
    return spark.createDataFrame(list(zip(range(len(xs)), xs, cs)), "batch_id long, x double, c string")


def test_bins_follow_repeated_cuts(spark):
    cuts = [0.0, 0.0, 0.0, 1.0, 1.0, 2.0, 3.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 3.0, 5.0, 9.0, None, float("nan")]], "v double")
    got = [r[0] for r in df.select(bin_index(F.col("v"), cuts)).collect()]
    assert got == [0, 3, 3, 5, 8, 9, 9, None, None]


def test_psi_of_same_data_is_zero_and_bins_sum(spark):
    xs = [float(i % 17) for i in range(400)] + [None, float("nan")]
    cs = ["a", "b", "b", None, "c"] * 80 + ["a", "a"]
    rows = _rows(spark, xs, cs)
    base = drift.load_baseline(drift.build_baseline(rows, SPEC), SPEC)
    rep = {r["feature"]: r for r in drift.drift_by_group(base, rows, SPEC).collect()}
    assert rep["x"]["psi"] == pytest.approx(0.0, abs=1e-9)
    assert rep["c"]["psi"] == pytest.approx(0.0, abs=1e-9)
    assert sum(rep["x"]["counts"]) == rep["x"]["n"] == 400


def test_psi_is_positive_for_shift_and_counts_empty_feature(spark):
    base_rows = _rows(spark, [float(i) for i in range(100)], ["a", "b"] * 50)
    shifted = _rows(spark, [float(i) + 50 for i in range(100)], ["a"] * 90 + ["z"] * 10)
    base = drift.load_baseline(drift.build_baseline(base_rows, SPEC), SPEC)
    rep = {r["feature"]: r for r in drift.drift_by_group(base, shifted, SPEC).collect()}
    assert rep["x"]["psi"] > 0.5
    assert rep["c"]["unseen"] == 10 and rep["c"]["unseen_share"] == pytest.approx(0.1)
    empty = _rows(spark, [None] * 5, [None] * 5)
    rep = {r["feature"]: r for r in drift.drift_by_group(base, empty, SPEC).collect()}
    # All batch shares 0: each of the ten bins holding a tenth scores (0 - e) * ln(eps / (e + eps)).
    e = 10 / (100 + 1e-6)
    assert rep["x"]["psi"] == pytest.approx(10 * (-e) * math.log(1e-6 / (e + 1e-6)))
    assert rep["x"]["n"] == 0 and rep["c"]["n"] == 0


def test_verdict_is_strict(spark):
    rep = spark.createDataFrame([(0.1,), (0.3,)], "psi double")
    assert drift.verdict(rep, 0.2).first()["retrain"] is False
    rep = spark.createDataFrame([(0.1,), (0.31,)], "psi double")
    assert drift.verdict(rep, 0.2).first()["retrain"] is True
    empty = spark.createDataFrame([], "psi double")
    row = drift.verdict(empty, 0.2).first()
    assert row["mean_psi"] == 0.0 and row["retrain"] is False


def test_normal_cuts_default_std():
    cuts = drift.normal_cuts(10.0, 0.0)
    assert cuts[4] == pytest.approx(10.0) and cuts[8] == pytest.approx(10.0 + 1.2815515655446004)


def test_psi_of_300_categories(spark):
    names = [f"c{k}" for k in range(300)]
    base = drift.load_baseline(drift.build_baseline(_rows(spark, [1.0] * 600, names * 2), SPEC), SPEC)
    report = drift.drift_by_group(base, _rows(spark, [1.0] * 10, ["c0"] * 10), SPEC)
    psi = report.where("kind = 'categorical'").first()["psi"]
    e, eps = 1 / 300, 1e-6
    want = (1 - e) * math.log((1 + eps) / (e + eps)) - 299 * e * math.log(eps / (e + eps))
    assert math.isclose(psi, want, rel_tol=1e-9)

def test_baseline_document_reads_numbers_as_text(spark, tmp_path):
    from harbormaster.sources.documents import read_baseline, write_baseline

    rows = _rows(spark, [1.5, 2.0, None, 4.25] * 10, ["a", "b", "a", None] * 10)
    built = drift.build_baseline(rows, SPEC)
    for as_text in (False, True):
        path = str(tmp_path / f"doc_{as_text}")
        write_baseline(built, path, numbers_as_text=as_text)
        back = read_baseline(spark, path).select("feature", "mean", "std", "n", "value_counts")
        assert sorted(back.collect()) == sorted(built.select("feature", "mean", "std", "n", "value_counts").collect())


def test_exact_cuts_equal_numpy(spark):
    random = np.random.default_rng(5)
    columns = {"a": random.standard_normal(5000), "b": random.integers(0, 4, 5000).astype(float), "c": np.full(5000, 7.5)}
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], "a double, b double, c double")
    found = {r["feature"]: r["cuts"] for r in drift.quantile_edges(rows, list(columns)).collect()}
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, np.arange(1, 10) / 10).tolist(), rel=1e-12, abs=1e-12)


def test_a_given_baseline_replaces_the_history(spark, sf001, tmp_path):
    """With a stored document, a drift job needs the arrivals only."""
    shutil.copy(os.path.join(sf001, "arrivals.parquet"), tmp_path)
    want = monitoring.drift_report(spark, sf001).collect()
    path = monitoring.Inputs(spark, sf001).path("baseline")
    assert sorted(monitoring.drift_report(spark, str(tmp_path), baseline=path).collect()) == sorted(want)
    assert monitoring.drift_verdict(spark, str(tmp_path), threshold=0.0, baseline=path).first()["retrain"]
    assert not monitoring.drift_verdict(spark, str(tmp_path), threshold=99.0, baseline=path).first()["retrain"]


def test_replay_follows_batches_up_to_the_first_retrain(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    single = {r["batch_id"]: r["mean_psi"] for r in monitoring.drift_by_batch(spark, data).collect()}
    threshold = sorted(single.values())[-2]  # one batch at least exceeds it
    rows = sorted(monitoring.drift_replay(spark, data, threshold).collect())
    assert [r["batch_id"] for r in rows] == sorted(single)
    assert all(r["mean_psi"] == pytest.approx(single[r["batch_id"]]) for r in rows if r["version"] == 0)
    retrains = 0
    for r in rows:
        assert r["version"] == retrains and r["retrain"] == (r["mean_psi"] > threshold)
        retrains += r["retrain"]
    assert retrains
