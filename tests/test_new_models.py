"""Models that compete for service: one trained on raw CSV lines, and one combined from others' scores."""

import pytest

from harbormaster.plans import csv_training, stacking, training
from harbormaster.plans.common import Inputs
from harbormaster.plans.preparation import KEYED_SPLIT_SQL
from harbormaster.sources.tables import MANIFEST, SCHEMAS
from tests.compare import assert_same_rows

HEADER = ",".join(n for n in MANIFEST.fieldNames() if n != "landed_at")


def test_csv_lines_become_a_model_that_must_win(spark, sf001):
    rows = {r.model: r for r in csv_training.train_from_csv(spark, sf001).collect()}
    new, current = rows["new"], rows["current"]
    assert new.n_test == current.n_test and new.tn + new.fp == current.tn + current.fp
    for r in rows.values():
        assert r.n_test == r.tn + r.fp + r.fn + r.tp and r.accuracy == (r.tn + r.tp) / r.n_test
        assert r.f1 == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn))
        assert r.tn + r.tp > max(r.tn + r.fp, r.fn + r.tp)
    assert new.in_service == ((new.f1, new.accuracy) > (current.f1, current.accuracy)) != current.in_service

    io = Inputs(spark, sf001)
    serving = csv_training.model_in_service(io)
    assert (serving == training.current_model_path(io)) == current.in_service
    assert training.predict_batch(spark, sf001, model=serving).where("prediction in (0, 1)").count() > 0


def test_lines_without_a_usable_record_are_set_apart(spark, tmp_path):
    """Passengers made up for this test: one comes twice, one id has two records, four lines are unusable."""
    good = [f'{k},{k % 2},{1 + k % 3},"Doe, J. {k}",{("male", "female")[k % 2]},{20 + k % 40},0,0,T{k},{k}.5,,S' for k in range(60)]
    bad = {"shape": "61,1,1", "type": "62,1,first,X,male,30,0,0,T,1,,S", "incomplete": "63,1,1,X,male,30,,0,T,1,,S", "label": "64,2,1,X,male,30,0,0,T,1,,S"}
    lines = [HEADER, *good, good[7] + "\r", good[8].replace("Doe", "Roe"), "", *bad.values()]
    spark.createDataFrame([(1, k, line) for k, line in enumerate(lines)], SCHEMAS["manifest_lines"]).write.parquet(str(tmp_path / "manifest_lines.parquet"))
    people = [(k, k % 2, 1 + k % 3, f"Doe {k}", ("male", "female")[k % 2], 30.0, 0, 0, "T", 1.0, None, "S", None) for k in range(60)]
    spark.createDataFrame(people, MANIFEST).write.parquet(str(tmp_path / "manifest.parquet"))

    new = csv_training.train_from_csv(spark, str(tmp_path)).where("model = 'new'").first()
    assert new.n_train + new.n_test == 61
    apart = spark.read.parquet(Inputs(spark, str(tmp_path)).path("csv_training", "*", "quarantine"))
    assert {(r.reason, r.line_no, r.line) for r in apart.collect()} == {(why, lines.index(line), line) for why, line in bad.items()}


def test_combined_model_is_judged_on_passengers_it_has_not_seen(spark, sf001, duck):
    rows = stacking.stack_models(spark, sf001).collect()
    assert_same_rows([r[:4] for r in rows], duck.sql(stacking.STACKING_COUNTS_SQL).fetchall())
    assert len({(r.n_train, r.n_test, r.correct_stacked) for r in rows}) == 1
    assert all(r.gain == (r.correct_stacked - r.correct) / r.n_test for r in rows)
    n, died = duck.sql(f"""SELECT count(*), count(*) FILTER (WHERE Survived = 0) FROM (SELECT DISTINCT PassengerId, Survived FROM manifest)
        JOIN ({KEYED_SPLIT_SQL}) USING (PassengerId) WHERE split = 'test' AND PassengerId IN (SELECT PassengerId FROM model_scores)""").fetchall()[0]
    assert rows[0].n_test == n and rows[0].correct_stacked > max(died, n - died)


def test_combination_learns_which_model_to_trust(spark, tmp_path):
    """Made-up scores: one model is always right, one always wrong, one logs classes only and missed some passengers."""
    people = [(k, k % 2, 1, "X", "male", 30.0, 0, 0, "T", 1.0, None, "S", None) for k in range(400)]
    spark.createDataFrame(people, MANIFEST).write.parquet(str(tmp_path / "manifest.parquet"))
    scores = [("a.b c", k, k % 2, 0.2 + 0.6 * (k % 2), None) for k in range(400)]
    scores += [("A.B c", k, 1 - k % 2, 0.5, None) for k in range(400)]
    scores += [("`x`", k, 0, (None, float("nan"))[k % 2], None) for k in range(300)]
    spark.createDataFrame(scores, SCHEMAS["model_scores"]).write.parquet(str(tmp_path / "model_scores.parquet"))
    rows = {r.model_id: r for r in stacking.stack_models(spark, str(tmp_path)).collect()}
    n = rows["`x`"].n_test
    assert rows.keys() == {"a.b c", "A.B c", "`x`"} and n + rows["`x`"].n_train == 300
    assert rows["a.b c"].correct == rows["a.b c"].correct_stacked == n and rows["a.b c"].gain == 0
    assert rows["A.B c"].correct == 0 and rows["A.B c"].gain == 1
    again = spark.createDataFrame([], SCHEMAS["model_scores"])
    again.write.parquet(str(tmp_path / "empty" / "model_scores.parquet"))
    spark.createDataFrame(people, MANIFEST).write.parquet(str(tmp_path / "empty" / "manifest.parquet"))
    assert stacking.stack_models(spark, str(tmp_path / "empty")).collect() == []
