"""Drift of any batches, splits of rows without a key, feature importance and backtests, on made-up rows and small tables."""

import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harbormaster import streaming
from harbormaster.operators import drift, drift_counts, models
from harbormaster.operators.cleaning import split_rows
from harbormaster.operators.importance import rearranged
from harbormaster.plans import backtest, batch_drift, model_quality, monitoring, preparation, training
from harbormaster.sources.tables import SCHEMAS
from harbormaster.spec import PASSENGERS, FeatureSpec

TINY = FeatureSpec(key="id", label="y", features=("a", "b"), numeric=("a",), categorical=("b",))


def test_rows_without_a_key_are_drawn_one_by_one(spark, monkeypatch):
    """One row makes up a third of the table, and its copies fall on both sides."""
    monkeypatch.setattr("harbormaster.operators.cleaning.COPIES_PER_TASK", 500)
    rows = [(1, None, 2.0)] * 3000 + [(k, "x", float("nan")) for k in range(6000)]
    df = spark.createDataFrame(rows, "a int, `b.c` string, d double")
    found = [Counter(map(str, split_rows(df.repartition(n), 0.8, 42).collect())) for n in (4, 9)]
    assert found[0] == found[1] and sum(found[0].values()) == 9000
    split = split_rows(df, 0.8, 42)
    train = split.where("split = 'train'").count()
    assert abs(train / 9000 - 0.8) < 2 / 9000**0.5
    assert abs(split.where("a = 1 AND d = 2 AND split = 'train'").count() / 3000 - 0.8) < 0.03
    assert split_rows(df.limit(0), 0.8, 42).count() == 0


def test_split_keeps_every_prepared_row(spark, sf001):
    split = preparation.split_without_key(spark, sf001)
    prepared = preparation.prepare_features(spark, sf001).select(*split.columns[1:])
    assert Counter(map(str, split.drop("split").collect())) == Counter(map(str, prepared.collect()))
    share = {r.split: r.s for r in split.groupBy("split").agg(F.avg("Survived").alias("s")).collect()}
    assert abs(share["train"] - share["test"]) < 0.05


def test_values_change_places_within_their_column(spark, monkeypatch):
    monkeypatch.setattr("harbormaster.operators.importance.BLOCK_ROWS", 100)
    rows = spark.createDataFrame([(k, k % 2, float(k % 50), 7) for k in range(1000)], "id int, y int, a double, b int")
    found = rearranged(rows, TINY)
    assert found.exceptAll(rearranged(rows.repartition(7), TINY)).count() == 0
    for moved in (None, "a", "b"):
        part = found.where(F.col("moved").eqNullSafe(F.lit(moved)))
        assert Counter(r.a for r in part.collect()) == {float(v): 20 for v in range(50)}
        changed = part.join(rows.select("id", F.col("a").alias("was")), "id").where("a != was").count()
        assert (changed > 900) == (moved == "a") and part.where("b != 7").count() == 0


def test_importance_of_the_serving_model(spark, sf001):
    rows = model_quality.feature_importance(spark, sf001).orderBy("rank").collect()
    run = training.current_run(training.Inputs(spark, sf001)).first()
    (tn, _), (_, tp) = run.confusion_matrix
    assert {r.correct_before for r in rows} == {tn + tp} and {r.n_test for r in rows} == {run.n_test}
    assert [r["rank"] for r in rows] == [*range(1, 8)] and rows[0].feature == "Sex" and rows[0].importance > 0.05
    assert sorted(rows, key=lambda r: (-r.importance, r.feature)) == rows


def test_backtest_looks_only_back(spark, sf001, tmp_path):
    rows = {r.quarter: r for r in backtest.backtest_by_quarter(spark, sf001).collect()}
    manifest = spark.read.parquet(f"{sf001}/manifest.parquet")
    last = max(rows)
    manifest.where(F.col("landed_at") < F.lit(last)).write.parquet(str(tmp_path / "manifest.parquet"))
    again = {r.quarter: r for r in backtest.backtest_by_quarter(spark, str(tmp_path)).collect()}
    assert again == {q: r for q, r in rows.items() if q < last}
    total = sum(r.n_test for r in rows.values())
    died = sum(r.tn + r.fp for r in rows.values())
    assert sum(r.tn + r.tp for r in rows.values()) > max(died, total - died)


def test_backtest_fits_quarters_side_by_side(spark, sf001, tmp_path, monkeypatch):
    manifest = spark.read.parquet(f"{sf001}/manifest.parquet")
    manifest.where("landed_at < '2024-10-01'").write.parquet(str(tmp_path / "manifest.parquet"))
    fit, both = models.fit_with_preparation, threading.Barrier(2, timeout=60)

    def fit_together(*args):
        both.wait()  # fails unless the other quarter's fit begins as well
        return fit(*args)

    monkeypatch.setattr(models, "fit_with_preparation", fit_together)
    monkeypatch.setattr(backtest, "FOREST", {"trees": 2})
    assert len(backtest.backtest_by_quarter(spark, str(tmp_path)).collect()) == 2


def test_fill_values_as_of_each_day(spark):
    rows = spark.createDataFrame([("2024-01-01", 10.0, "S"), ("2024-04-01", 20.0, "C"), ("2024-04-01", float("nan"), "C"), ("2024-07-01", 90.0, None)],
                                 "day string, a double, b string").withColumn("day", F.to_date("day"))
    days = [r.day for r in rows.select("day").distinct().orderBy("day").collect()]
    found = backtest.fill_values_before(rows, FeatureSpec(mean_fill=("a",), mode_fill=("b",)), days, "day")
    assert [(f.rows, f.means["a"], f.modes["b"]) for f in found.values()] == [(0, None, None), (1, 10.0, "S"), (3, 15.0, "C")]


def test_counts_of_pieces_add_up(spark):
    base_rows = spark.createDataFrame([(k, k % 2, float(k), "xyz"[k % 3]) for k in range(300)], "id int, y int, a double, b string")
    base = drift.load_baseline(drift.build_baseline(base_rows, TINY), TINY)
    rows = spark.createDataFrame([(k % 3, float(k * k % 400), "xw"[k % 2]) for k in range(200)] + [(9, None, None)], "batch int, a double, b string")
    whole = drift_counts.batch_counts(base, rows, "batch")
    pieces = [drift_counts.batch_counts(base, part, "batch") for part in rows.randomSplit([0.3, 0.7], 1)]
    listed = spark.createDataFrame([(5,)], "batch int").union(rows.select("batch"))
    one, two = (sorted(drift_counts.drift_of_counts(base, counts, "batch", listed).collect(), key=str)
                for counts in (whole, pieces[0].unionAll(pieces[1])))
    for a, b in zip(one, two, strict=True):
        assert a[:4] == b[:4] and a.psi == pytest.approx(b.psi) and a.n == b.n
    known = {(r.batch, r.feature): r for r in drift.drift_by_group(base, rows, TINY, group="batch").collect()}
    for r in one:
        if r.batch != 5:
            assert r.psi == pytest.approx(known[r.batch, r.feature].psi) and r.n == known[r.batch, r.feature].n
            assert r.unseen_share == known[r.batch, r.feature].unseen_share
    empty = {(r.batch, r.feature): (r.records, r.n) for r in one if r.n == 0}
    assert empty == {(5, "a"): (0, 0), (5, "b"): (0, 0), (9, "a"): (1, 0), (9, "b"): (1, 0)}


def test_new_column_names_change_only_names(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/orders.parquet")
    year, named = F.year("o_orderdate"), rows.withColumnsRenamed({"o_totalprice": "price in $.c", "o_orderstatus": "status"})
    one = drift_counts.drift_from_first(rows, year, ["o_totalprice"], ["o_orderstatus"])
    two = drift_counts.drift_from_first(named, year, ["price in $.c"], ["status"])
    names = {"price in $.c": "o_totalprice", "status": "o_orderstatus"}
    assert {(r.batch, r.feature): round(r.psi, 9) for r in one.collect()} == {
        (r.batch, names[r.feature]): round(r.psi, 9) for r in two.collect()}


def test_csv_files_against_a_stored_baseline(spark, sf001, tmp_path):
    """The training table is absent; only files and a baseline document are there."""
    monitoring.drift_baseline(spark, sf001)
    stored = monitoring.Inputs(spark, sf001).path("baseline")
    spark.read.parquet(f"{sf001}/manifest_lines.parquet").write.parquet(str(tmp_path / "manifest_lines.parquet"))
    one = {r[:2]: r for r in batch_drift.csv_file_drift(spark, str(tmp_path), baseline=stored).collect()}
    two = {r[:2]: r for r in batch_drift.csv_file_drift(spark, sf001, threshold=0.0).collect()}
    assert one.keys() == two.keys() and len(one) > 0 and all(r.retrain for r in two.values())
    assert all(one[k].psi == pytest.approx(two[k].psi) and one[k].n == two[k].n for k in one)


def test_late_records_join_their_hour(spark, sf001, tmp_path):
    """The same arrivals in one piece and in several, read by a URL."""
    whole = streaming.drift_by_hour(spark, sf001)
    arrivals = spark.read.parquet(f"{sf001}/arrivals.parquet")
    arrivals.repartition(5).write.parquet(str(tmp_path / "arrivals.parquet"))
    spark.read.parquet(f"{sf001}/manifest.parquet").coalesce(1).write.parquet(str(tmp_path / "manifest.parquet"))
    source = spark.readStream.schema(SCHEMAS["arrivals"]).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "arrivals.parquet"))
    pieces = streaming.drift_by_hour(spark, f"file:{tmp_path}", source)
    one, two = ({(r.hour, r.feature): (r.records, r.n, round(r.psi, 9)) for r in x.collect()} for x in (whole, pieces))
    assert one == two
    assert whole.where("feature = 'Age'").agg(F.sum("records")).first()[0] == arrivals.select("PassengerId").distinct().count()


def test_single_files_stream_by_url(spark, sf001):
    plain, url = (streaming.arrivals_ingest_stream(spark, path).count() for path in (sf001, f"file:{sf001}"))
    assert plain == url > 0


def test_fits_are_dealt_by_row_count():
    assert [models.fit_partitions(n) for n in (0, 1000, 125_000, 10**9)] == [1, 3, 19, 1582]
    assert PASSENGERS.label == "Survived"


def test_many_categories_are_kept_beside_the_document(spark, sf001, monkeypatch):
    """Both text columns count as having many values; reports stay the same."""
    want = {tuple(r)[:2]: r.psi for r in monitoring.drift_report(spark, sf001).collect()}
    monkeypatch.setattr(monitoring, "DOCUMENT_VALUES", 4)
    found = {tuple(r)[:2]: r.psi for r in monitoring.drift_report(spark, sf001).collect()}
    stored = monitoring.Inputs(spark, sf001).path("baseline")
    beside = spark.read.parquet(monitoring.values_path(stored))
    assert beside.count() > 4 and {r.feature for r in monitoring.monitored_features(spark, sf001).collect()} == set(PASSENGERS.features)
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)
    assert monitoring.read_baseline(spark, stored).where("size(value_counts) > 4").count() == 0
