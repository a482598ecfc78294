"""Drift monitoring jobs: baseline, bins, PSI per feature and per delivery batch, verdicts.

The baseline is built from the raw (not imputed, not encoded) train rows of the
manifest and compared with raw arrivals, so fill values never look like drift.
It is stored as one JSON document and every comparison reads it back from there.
Jobs that take ``baseline`` compare with an existing document at that path instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import drift, drift_history
from harbormaster.operators.stats import value_counts
from harbormaster.plans.common import Inputs, path_exists
from harbormaster.sources.documents import read_baseline, write_baseline

THRESHOLD = 0.2
# A feature with more values than this has them in a table beside the baseline document.
DOCUMENT_VALUES = 10_000
# A replay compares so many batches in one job, each with all baselines that the others before it may start.
BATCHES_AT_ONCE = 300


def store_baseline(io: Inputs, rows: DataFrame, name: str = "baseline", exact: bool = True) -> DataFrame:
    """Build the baseline of ``rows``, store it as a document and return it as read back."""
    path = io.path(name)
    # The build reads the rows three times (cuts, bins, categories): cache just
    # the monitored columns until the document is written.
    cached = rows.select(*io.spec.numeric, *io.spec.categorical).persist()
    try:
        counts = value_counts(cached, io.spec.categorical, dropna=True)
        apart = drift.many_valued(counts, DOCUMENT_VALUES)
        counts.where(F.col("feature").isin(apart)).write.mode("overwrite").parquet(values_path(path))
        write_baseline(drift.build_baseline(cached, io.spec, exact=exact, apart=apart), path)
    finally:
        cached.unpersist()
    return read_baseline(io.spark, path)


def values_path(document: str) -> str:
    return f"{document.rstrip('/')}-values"


def open_baseline(io: Inputs, document: str) -> drift.Baseline:
    """A stored baseline document with the values kept beside it, if there are any."""
    beside = values_path(document)
    apart = io.spark.read.schema("feature string, value string, n bigint").parquet(beside) if path_exists(io.spark, beside) else None
    return drift.load_baseline(read_baseline(io.spark, document), io.spec, apart)


def training_baseline(io: Inputs, exact: bool = True, stored: str | None = None) -> drift.Baseline:
    """The baseline document at the path ``stored``, or else a new one of the train rows."""
    if stored is not None:
        return open_baseline(io, stored)
    name = "baseline" if exact else "baseline_approx"
    store_baseline(io, io.train_rows(), name, exact)
    return open_baseline(io, io.path(name))


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: moments, decile cuts and bin counts, or value counts, of the raw train rows."""
    io = Inputs(spark, data_dir)
    return store_baseline(io, io.train_rows())


def baseline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, mean, std, n, value_counts) read back from the stored baseline document.

    The reader takes numbers written as numbers or as text, so documents
    written by other tools load the same way.
    """
    io = Inputs(spark, data_dir)
    path = io.path("baseline_document")
    write_baseline(drift.build_baseline(io.train_rows(), io.spec), path)
    return read_baseline(spark, path).select("feature", "mean", "std", "n", "value_counts")


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, cuts): exact, linearly interpolated decile cuts of the raw train rows."""
    io = Inputs(spark, data_dir)
    return drift.quantile_edges(io.train_rows(), io.spec.numeric).select("feature", "cuts")


def _numeric_report(io: Inputs, moments: bool = False) -> DataFrame:
    base = training_baseline(io)
    return drift.drift_by_group(base, io.distinct_arrivals(), io.spec, moments=moments,
                                features=io.spec.numeric)


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, bin, n): distinct arrivals per baseline decile bin, empty bins kept."""
    rep = _numeric_report(Inputs(spark, data_dir))
    return rep.select("feature", F.posexplode("counts").alias("bin", "n")).select(
        "feature", F.col("bin").cast("int"), F.col("n").cast("bigint"))


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, psi, n_base, n) over the baseline's decile bins with real baseline shares."""
    return _numeric_report(Inputs(spark, data_dir)).select("feature", "psi", "n_base", "n")


def psi_from_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, psi, n) against normal deciles rebuilt from the stored mean and std."""
    return _numeric_report(Inputs(spark, data_dir), moments=True).select("feature", "psi", "n")


def align_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, value, base_n, batch_n) for every baseline category."""
    io = Inputs(spark, data_dir)
    return drift.align_categories(training_baseline(io), io.distinct_arrivals(), io.spec)


def count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, value, e_share, a_share) of the aligned categories."""
    return drift.count_shares(align_categories(spark, data_dir))


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, psi, n, unseen_share) over the baseline's categories."""
    io = Inputs(spark, data_dir)
    rep = drift.drift_by_group(training_baseline(io), io.distinct_arrivals(), io.spec,
                               features=io.spec.categorical)
    return rep.select("feature", "psi", "n", "unseen_share")


def monitored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, kind): baseline entries, plus the label's profile entry, that arrivals carry."""
    io = Inputs(spark, data_dir)
    baseline = store_baseline(io, io.train_rows())
    train = io.train_rows()
    label = train.agg(F.count(io.spec.label).alias("n")).select(
        F.lit(io.spec.label).alias("feature"), F.lit("numeric").alias("kind"), F.col("n").cast("bigint"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"),
        F.lit(None).cast("array<double>").alias("cuts"), F.lit(None).cast("array<bigint>").alias("bin_counts"),
        F.lit(None).cast("map<string,bigint>").alias("value_counts"))
    return drift.monitored_features(baseline.unionByName(label), io.table("arrivals").columns)


def report(io: Inputs, exact: bool = True, baseline: str | None = None) -> DataFrame:
    """Full per-feature report of all distinct arrivals against the stored baseline."""
    return drift.drift_by_group(training_baseline(io, exact, baseline), io.distinct_arrivals(), io.spec)


def drift_report(spark: SparkSession, data_dir: str, baseline: str | None = None) -> DataFrame:
    """(feature, kind, psi, n) for every monitored feature."""
    return report(Inputs(spark, data_dir), baseline=baseline).select("feature", "kind", "psi", "n")


def approx_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As drift_report, with baseline deciles from bounded-memory approximate quantiles."""
    return report(Inputs(spark, data_dir), exact=False).select("feature", "kind", "psi", "n")


def drift_verdict(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD,
                  baseline: str | None = None) -> DataFrame:
    """(n_features, mean_psi, threshold, retrain) over drift_report."""
    return drift.verdict(drift_report(spark, data_dir, baseline), threshold)


def batch_report(io: Inputs, base: drift.Baseline, batch: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    rep = drift.drift_by_group(base, batch, io.spec, group="batch_id")
    return drift.with_verdict(rep, threshold, group="batch_id")


def drift_by_batch(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD,
                   baseline: str | None = None) -> DataFrame:
    """(batch_id, feature, kind, psi, n, mean_psi, retrain): each delivery batch judged alone."""
    io = Inputs(spark, data_dir)
    rep = batch_report(io, training_baseline(io, stored=baseline), io.distinct_arrivals(), threshold)
    return rep.select("batch_id", "feature", "kind", "psi", "n", "mean_psi", "retrain")


def unseen_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, feature, n, unseen, unseen_share) of categorical values the baseline never saw."""
    io = Inputs(spark, data_dir)
    rep = drift.drift_by_group(training_baseline(io), io.distinct_arrivals(), io.spec, group="batch_id",
                               features=io.spec.categorical)
    return rep.select("batch_id", "feature", "n", "unseen", "unseen_share")


def drift_check(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD,
                baseline: str | None = None) -> DataFrame:
    """The monitoring job: per-feature PSI, their mean and the retrain decision.

    When the decision is to retrain, the training job runs again on the train
    rows plus the newly labelled arrivals, storing a new model and baseline.
    """
    from harbormaster.plans.training import retrain

    io = Inputs(spark, data_dir)
    path = io.path("drift_check")
    checked = drift.with_verdict(report(io, baseline=baseline), threshold).select(
        "feature", "kind", "psi", "n", "mean_psi", "retrain")
    checked.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    if result.where(F.col("retrain")).limit(1).count() > 0:
        retrain(io)
    return result


class Verdict(NamedTuple):
    batch_id: int | None
    version: int
    mean_psi: float
    retrain: bool


@dataclass
class Replay:
    """The monitor replayed over delivery batches: its verdicts, and what each version of the baseline was built from."""

    arrivals: DataFrame
    verdicts: list[Verdict]
    fired: list[int]  # the batches that started a retrain; version k + 1 follows the k-th
    train: DataFrame
    history: DataFrame | None = None

    def rows(self, version: int) -> DataFrame:
        """The rows behind a version's baseline: the train rows, later with all arrivals labelled until its retrain."""
        if version == 0:
            return self.train
        return self.history.where((F.col("since") < 0) | (F.col("batch_id") <= self.fired[version - 1])).drop("since", "batch_id")

    def row_counts(self) -> list[int]:
        """Number of rows of each version."""
        if not self.fired:
            return [self.train.count()]
        new = {r["batch_id"]: r["count"] for r in self.history.groupBy("batch_id").count().collect()}
        totals, pending = [self.train.count()], sorted(b for b in new if b is not None)
        total, at = new.get(None, 0), 0
        for last in self.fired:
            while at < len(pending) and pending[at] <= last:
                total, at = total + new[pending[at]], at + 1
            totals.append(total)
        return totals


def replay_monitor(io: Inputs, threshold: float, home: str) -> Replay:
    """Judge all delivery batches in order; a batch whose drift exceeds the threshold replaces the baseline.

    The next baseline is that of the retraining history: train rows plus arrivals labelled up to that batch. Each version's
    baseline is kept as a document, ``baseline_v0`` and then ``baselines/version=<k>``. The number of jobs grows with
    the batches by one run of ``BATCHES_AT_ONCE``, however many retrains there are.
    """
    from harbormaster.plans.training import labelled_history

    spark, spec, arrivals, train = io.spark, io.spec, io.distinct_arrivals().checkpoint(), io.train_rows()
    store_baseline(io, train, f"{home}/baseline_v0")
    base = open_baseline(io, io.path(home, "baseline_v0"))
    first = drift.verdict(drift.drift_by_group(base, arrivals, spec, group="batch_id"), threshold, group="batch_id").collect()
    batches = sorted(r["batch_id"] for r in first if r["batch_id"] is not None)
    fired = min((r["batch_id"] for r in first if r["retrain"] and r["batch_id"] is not None), default=None)
    verdicts = [Verdict(r["batch_id"], 0, r["mean_psi"], r["retrain"]) for r in first
                if fired is None or r["batch_id"] is not None and r["batch_id"] <= fired]
    if fired is None:
        return Replay(arrivals, verdicts, [], train)

    numbered = F.broadcast(spark.createDataFrame(list(enumerate(batches)), "batch int, batch_id bigint"))
    history = labelled_history(io, keep=("batch_id",)).where("origin = 'manifest' OR batch_id IS NOT NULL").join(
        numbered.withColumnRenamed("batch", "since"), "batch_id", "left").fillna(-1, ["since"])
    history.write.mode("overwrite").parquet(io.path(home, "history"))
    history = spark.read.parquet(io.path(home, "history"))
    known = drift_history.category_counts(history, spec, "since").checkpoint()
    baselines = drift_history.numeric_baselines(history, spec, len(batches))

    current = done = batches.index(fired)
    retrains, later = [current], arrivals.where(F.col("batch_id") > fired).join(numbered, "batch_id")
    numbers, texts = (count(later, spec, "batch").checkpoint() for count in (drift_history.number_counts, drift_history.category_counts))
    while done + 1 < len(batches):
        run = range(done + 1, min(done + 1 + BATCHES_AT_ONCE, len(batches)))
        psi = drift_history.mean_drift(numbers, texts, baselines, known, [current, *run], spec)
        for batch in run:
            mean = psi[current, batch]
            verdicts.append(Verdict(batches[batch], len(retrains), mean, mean > threshold))
            if mean > threshold:
                current = batch
                retrains.append(batch)
        done = run[-1]
    _store_versions(io, history, known, baselines, retrains, home)
    return Replay(arrivals, verdicts, [batches[k] for k in retrains], train, history)


def _store_versions(io: Inputs, history: DataFrame, known: DataFrame, baselines: drift_history.NumericBaselines,
                    retrains: list[int], home: str) -> None:
    """Write the baseline document of each retrain, all in one job."""
    path, apart = io.path(home, "baselines"), drift.many_valued(known.select("feature", "value").distinct(), DOCUMENT_VALUES)
    versions = F.broadcast(io.spark.createDataFrame([(k, n) for n, k in enumerate(retrains, 1)], "as_of int, version int"))
    documents = drift_history.baseline_documents(history, known, baselines, retrains, io.spec, apart)
    write_baseline(documents.join(versions, "as_of"), path, by="version")
    if apart:
        beside = drift_history.category_counts_as_of(known.where(F.col("feature").isin(apart)), retrains).join(versions, "as_of")
        beside.select("feature", "value", F.col("base_n").alias("n"), F.concat("version", F.lit("-values")).alias("version")).write.mode(
            "append").partitionBy("version").parquet(path)  # where values_path looks for them


def drift_replay(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """(batch_id, version, baseline_rows, mean_psi, retrain): the monitor replayed in batch order.

    Batches are judged against the current baseline, which each retrain replaces.
    """
    replay = replay_monitor(Inputs(spark, data_dir), threshold, "replay")
    rows = replay.row_counts()
    return spark.createDataFrame([(v.batch_id, v.version, rows[v.version], v.mean_psi, v.retrain) for v in replay.verdicts],
                                 "batch_id bigint, version int, baseline_rows bigint, mean_psi double, retrain boolean")


# SQL statements (DuckDB dialect) of what each job above returns.
_TRAIN_RAW = """(SELECT * FROM (SELECT DISTINCT * FROM manifest)
 WHERE ('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT < 3435973836.8)"""
_NUMERIC = ("Pclass", "Age", "SibSp", "Parch", "Fare")
_CATEGORICAL = ("Sex", "Embarked")
_DECILES = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"


def _numeric_long(rows: str, ids: str = "", columns: tuple[str, ...] = _NUMERIC) -> str:
    return "(" + " UNION ALL ".join(
        f"SELECT {ids}'{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM {rows} "
        f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in columns) + ")"


def _categorical_long(rows: str, ids: str = "", columns: tuple[str, ...] = _CATEGORICAL) -> str:
    return "(" + " UNION ALL ".join(
        f"SELECT {ids}'{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM {rows} WHERE {c} IS NOT NULL" for c in columns) + ")"


def _cuts_sql(rows: str, columns: tuple[str, ...] = _NUMERIC) -> str:
    return f"SELECT feature, quantile_cont(v, {_DECILES}) AS cuts FROM {_numeric_long(rows, columns=columns)} GROUP BY feature"


DECILE_CUTS_SQL = _cuts_sql(_TRAIN_RAW)


def drift_sql(rows: str, baseline: str = _TRAIN_RAW, numeric: tuple[str, ...] = _NUMERIC,
              categorical: tuple[str, ...] = _CATEGORICAL, batches: str | None = None, cuts: str | None = None,
              expected: str = "coalesce(ec.n, 0) / (et.tot_e + 1e-6)") -> str:
    """Drift of each ``batch_id`` of the subquery ``rows``: columns batch_id, feature, kind, psi, n, n_base, unseen."""
    cuts = cuts or _cuts_sql(baseline, numeric)
    return f"""WITH cuts AS ({cuts}),
batches AS (SELECT DISTINCT batch_id FROM {batches or rows}),
tl AS {_numeric_long(baseline, columns=numeric)},
ecnt AS (SELECT t.feature, len(list_filter(c.cuts, lambda x: x <= t.v)) AS bin, count(*) AS n
         FROM tl t JOIN cuts c USING (feature) GROUP BY ALL),
etot AS (SELECT feature, count(*) AS tot_e FROM tl GROUP BY feature),
bl AS {_numeric_long(rows, "batch_id, ", numeric)},
acnt AS (SELECT l.batch_id, l.feature, len(list_filter(c.cuts, lambda x: x <= l.v)) AS bin, count(*) AS n
         FROM bl l JOIN cuts c USING (feature) GROUP BY ALL),
atot AS (SELECT batch_id, feature, count(*) AS tot_a FROM bl GROUP BY ALL),
grid AS (SELECT bt.batch_id, c.feature, b AS bin FROM batches bt, cuts c, range(10) r(b)),
shares AS (SELECT g.batch_id, g.feature, g.bin, coalesce(att.tot_a, 0) AS tot_a, et.tot_e,
                  coalesce(ac.n, 0) / (coalesce(att.tot_a, 0) + 1e-6) AS share_a, {expected} AS share_e
           FROM grid g JOIN etot et USING (feature)
           LEFT JOIN atot att ON att.batch_id = g.batch_id AND att.feature = g.feature
           LEFT JOIN acnt ac ON ac.batch_id = g.batch_id AND ac.feature = g.feature AND ac.bin = g.bin
           LEFT JOIN ecnt ec ON ec.feature = g.feature AND ec.bin = g.bin),
num AS (SELECT batch_id, feature, 'numeric' AS kind,
               sum((share_a - share_e) * ln((share_a + 1e-6) / (share_e + 1e-6))) AS psi,
               max(tot_a) AS n, max(tot_e) AS n_base, CAST(NULL AS BIGINT) AS unseen
        FROM shares GROUP BY batch_id, feature),
evc AS (SELECT feature, value, count(*) AS base_n FROM {_categorical_long(baseline, columns=categorical)} GROUP BY ALL),
etc AS (SELECT feature, sum(base_n) AS tot_e FROM evc GROUP BY feature),
avc AS (SELECT batch_id, feature, value, count(*) AS n FROM {_categorical_long(rows, "batch_id, ", categorical)} GROUP BY ALL),
seen AS (SELECT a.batch_id, a.feature, sum(a.n) AS seen_n FROM avc a JOIN evc e USING (feature, value) GROUP BY ALL),
alln AS (SELECT batch_id, feature, sum(n) AS all_n FROM avc GROUP BY ALL),
cshares AS (SELECT bt.batch_id, e.feature, e.value,
                   coalesce(a.n, 0) / greatest(1, coalesce(s.seen_n, 0)) AS share_a, e.base_n / et.tot_e AS share_e,
                   coalesce(an.all_n, 0) AS all_n, coalesce(s.seen_n, 0) AS seen_n, et.tot_e
            FROM batches bt CROSS JOIN evc e JOIN etc et ON et.feature = e.feature
            LEFT JOIN avc a ON a.batch_id = bt.batch_id AND a.feature = e.feature AND a.value = e.value
            LEFT JOIN seen s ON s.batch_id = bt.batch_id AND s.feature = e.feature
            LEFT JOIN alln an ON an.batch_id = bt.batch_id AND an.feature = e.feature),
cat AS (SELECT batch_id, feature, 'categorical' AS kind,
               sum((share_a - share_e) * ln((share_a + 1e-6) / (share_e + 1e-6))) AS psi,
               max(all_n) AS n, max(tot_e) AS n_base, max(all_n) - max(seen_n) AS unseen
        FROM cshares GROUP BY batch_id, feature)
SELECT * FROM num UNION ALL SELECT * FROM cat"""


def _report_sql(by_batch: bool, moments: bool = False) -> str:
    if by_batch:
        rows = "(SELECT DISTINCT * FROM arrivals)"
    else:
        rows = "(SELECT * REPLACE (0 AS batch_id) FROM (SELECT DISTINCT * FROM arrivals))"
    if not moments:
        return drift_sql(rows)
    from statistics import NormalDist
    z = [NormalDist().inv_cdf(k / 10) for k in range(1, 10)]
    sd = "CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END"
    cuts = (f"SELECT feature, [{', '.join(f'm + {sd} * ({x!r})' for x in z)}] AS cuts FROM "
            f"(SELECT feature, avg(v) AS m, stddev_samp(v) AS sd FROM {_numeric_long(_TRAIN_RAW)} GROUP BY feature)")
    return drift_sql(rows, cuts=cuts, expected="0.1")


QUANTILE_EDGES_SQL = DECILE_CUTS_SQL

HISTOGRAM_BINS_SQL = f"""WITH cuts AS ({DECILE_CUTS_SQL}),
bl AS {_numeric_long("(SELECT DISTINCT * FROM arrivals)")},
cnt AS (SELECT l.feature, len(list_filter(c.cuts, lambda x: x <= l.v)) AS bin, count(*) AS n
        FROM bl l JOIN cuts c USING (feature) GROUP BY ALL)
SELECT c.feature, CAST(b AS INTEGER) AS bin, coalesce(cnt.n, 0) AS n
FROM cuts c CROSS JOIN range(10) r(b) LEFT JOIN cnt ON cnt.feature = c.feature AND cnt.bin = b"""

PSI_NUMERIC_SQL = f"SELECT feature, psi, n_base, n FROM ({_report_sql(False)}) WHERE kind = 'numeric'"

PSI_FROM_MOMENTS_SQL = f"SELECT feature, psi, n FROM ({_report_sql(False, moments=True)}) WHERE kind = 'numeric'"

ALIGNED_CATEGORIES_SQL = f"""WITH evc AS (SELECT feature, value, count(*) AS base_n FROM {_categorical_long(_TRAIN_RAW)} GROUP BY ALL),
avc AS (SELECT feature, value, count(*) AS n FROM {_categorical_long("(SELECT DISTINCT * FROM arrivals)")} GROUP BY ALL)
SELECT e.feature, e.value, e.base_n, coalesce(a.n, 0) AS batch_n FROM evc e LEFT JOIN avc a USING (feature, value)"""

CATEGORY_SHARES_SQL = f"""SELECT feature, value, base_n / sum(base_n) OVER (PARTITION BY feature) AS e_share,
       batch_n / greatest(1, sum(batch_n) OVER (PARTITION BY feature)) AS a_share
FROM ({ALIGNED_CATEGORIES_SQL})"""

PSI_CATEGORICAL_SQL = f"""SELECT feature, psi, n, CASE WHEN n = 0 THEN 0.0 ELSE unseen / n END AS unseen_share
FROM ({_report_sql(False)}) WHERE kind = 'categorical'"""

DRIFT_REPORT_SQL = f"SELECT feature, kind, psi, n FROM ({_report_sql(False)})"

DRIFT_VERDICT_SQL = f"""SELECT count(*) AS n_features, coalesce(avg(psi), 0.0) AS mean_psi, 0.2 AS threshold,
       coalesce(avg(psi), 0.0) > 0.2 AS retrain
FROM ({DRIFT_REPORT_SQL})"""

DRIFT_BY_BATCH_SQL = f"""SELECT batch_id, feature, kind, psi, n, avg(psi) OVER (PARTITION BY batch_id) AS mean_psi,
       avg(psi) OVER (PARTITION BY batch_id) > 0.2 AS retrain
FROM ({_report_sql(True)})"""

UNSEEN_SHARE_SQL = f"""SELECT batch_id, feature, n, unseen, CASE WHEN n = 0 THEN 0.0 ELSE unseen / n END AS unseen_share
FROM ({_report_sql(True)}) WHERE kind = 'categorical'"""

DRIFT_CHECK_SQL = f"""SELECT feature, kind, psi, n, avg(psi) OVER () AS mean_psi, avg(psi) OVER () > 0.2 AS retrain
FROM ({DRIFT_REPORT_SQL})"""

HOURLY_DRIFT_SQL = f"""WITH hourly AS (SELECT DISTINCT * REPLACE (time_bucket(INTERVAL 1 hour, recorded_at) AS batch_id) FROM arrivals)
SELECT batch_id AS hour, feature, records, kind, psi, n FROM ({drift_sql("hourly")})
JOIN (SELECT batch_id, count(*) AS records FROM hourly GROUP BY batch_id) USING (batch_id)"""
