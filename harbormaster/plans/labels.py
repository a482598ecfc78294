"""Label jobs: resolve late outcome reports and build the retraining history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harbormaster.operators import labels
from harbormaster.plans.common import Inputs


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(PassengerId, Survived, reported_at, source): the latest report per passenger."""
    io = Inputs(spark, data_dir)
    return labels.latest_reports(io.table("outcomes"), io.spec.key)


def labelled_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arrivals that have a valid late label, raw, with Survived attached."""
    io = Inputs(spark, data_dir)
    latest = labels.latest_reports(io.table("outcomes"), io.spec.key)
    return labels.labelled_arrivals(io.table("arrivals"), latest, io.spec.key)


def retrain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(origin, PassengerId, raw columns): manifest train rows plus labelled arrivals."""
    io = Inputs(spark, data_dir)
    return labels.retrain_history(io.manifest(), labelled_arrivals(spark, data_dir), io.spec)


# SQL statements (DuckDB dialect) of what each job above returns.
LATEST_OUTCOMES_SQL = """SELECT PassengerId, arg_max(Survived, reported_at) AS Survived, max(reported_at) AS reported_at,
       arg_max(source, reported_at) AS source
FROM outcomes GROUP BY PassengerId"""

LABELLED_ARRIVALS_SQL = f"""SELECT a.PassengerId, a.batch_id, a.recorded_at, a.arrived_at, o.Survived, a.Pclass, a.Name, a.Sex,
       a.Age, a.SibSp, a.Parch, a.Ticket, a.Fare, a.Cabin, a.Embarked
FROM (SELECT DISTINCT * FROM arrivals) a JOIN ({LATEST_OUTCOMES_SQL}) o USING (PassengerId)"""

RETRAIN_HISTORY_SQL = f"""SELECT 'manifest' AS origin, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
       Cabin, Embarked
FROM (SELECT DISTINCT * FROM manifest)
WHERE ('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT < 3435973836.8
UNION ALL
SELECT 'arrivals', PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM ({LABELLED_ARRIVALS_SQL})"""
