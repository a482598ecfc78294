"""Cleaning and splitting on hand-made rows, including odd values."""

from pyspark.sql import functions as F

from harbormaster.operators import cleaning
from harbormaster.spec import PASSENGERS, FeatureSpec

COLUMNS = "PassengerId long, Survived int, Pclass int, Sex string, Age double, SibSp int, Parch int, Fare double, Embarked string"


def _rows(spark):
    rows = [
        (1, 1, 1, "male", 20.0, 0, 0, 0.0, "S"),
        (2, 0, 3, "Male", None, 1, 0, 10.0, None),
        (3, 1, 2, " female", float("nan"), 0, 1, None, "C"),
        (4, 0, 3, None, 40.0, 0, 0, float("nan"), "C"),
        (5, 0, 3, "male ", 30.0, 0, 0, 20.0, ""),
        (5, 0, 3, "male ", 30.0, 0, 0, 20.0, ""),
        (6, 1, 1, "m", 10.0, 2, 2, 30.0, "S"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_fill_values_ignore_missing_and_repeats(spark):
    rows = cleaning.dedupe_rows(_rows(spark), "PassengerId")
    fills = cleaning.fit_fill_values(rows, PASSENGERS)
    assert fills.rows == 6
    assert fills.means["Age"] == (20 + 40 + 30 + 10) / 4
    assert fills.means["Fare"] == (0 + 10 + 20 + 30) / 4
    # 'S' and 'C' tie at two rows each; the smaller text wins.
    assert fills.modes["Embarked"] == "C"


def test_prepare_encodes_exactly_and_fills(spark):
    prepared, _ = cleaning.prepare(_rows(spark), PASSENGERS)
    got = {r["PassengerId"]: r for r in prepared.collect()}
    assert [got[i]["Sex"] for i in range(1, 7)] == [1, 0, 0, 0, 0, 0]
    assert [got[i]["Embarked"] for i in range(1, 7)] == [0, 1, 1, 1, 2, 0]
    assert got[3]["Age"] == 25.0 and got[4]["Fare"] == 15.0 and got[1]["Fare"] == 0.0
    assert all(v is not None for r in got.values() for v in r)


def test_imputation_is_idempotent(spark):
    rows = cleaning.dedupe_rows(_rows(spark), "PassengerId")
    fills = cleaning.fit_fill_values(rows, PASSENGERS)
    once = cleaning.impute_mean(rows, PASSENGERS, fills)
    again = cleaning.impute_mean(once, PASSENGERS, fills)
    assert sorted(once.collect()) == sorted(again.collect())


def test_keyed_split_ignores_partitioning(spark):
    ids = spark.range(1, 5001).withColumnRenamed("id", "PassengerId")
    a = cleaning.keyed_split(ids.repartition(1), PASSENGERS)
    b = cleaning.keyed_split(ids.repartition(7), PASSENGERS)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "train").count() / 5000
    assert 0.77 < share < 0.83
    assert {r["fold"] for r in a.select("fold").distinct().collect()} == {0, 1, 2}


def test_drop_missing_long_drops_per_feature(spark):
    rows = cleaning.dedupe_rows(_rows(spark), "PassengerId")
    long = cleaning.drop_missing_long(rows, "PassengerId", ["Age", "Fare"])
    got = {(r["PassengerId"], r["feature"]) for r in long.collect()}
    assert (2, "Age") not in got and (2, "Fare") in got
    assert (3, "Age") not in got and (4, "Fare") not in got and (1, "Fare") in got


def test_fill_values_of_several_columns_come_from_one_pass(spark):
    spec = FeatureSpec(mean_fill=("a",), mode_fill=("b", "c"))
    rows = [(1.0, "x", None), (float("nan"), "y", "q"), (None, None, None), (4.0, "y", "p"), (4.0, "x", None), (3.0, None, None), (0.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b string, c string")
    assert tuple(cleaning.fill_value_frame(df, spec).first()) == (7, 2.4, "x", "p")
    assert tuple(cleaning.fill_value_frame(df.limit(0), spec).first()) == (0, None, None, None)
