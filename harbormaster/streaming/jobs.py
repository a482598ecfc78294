"""Streaming jobs over the passenger tables.

Sinks are made replay-safe in one of three ways:
- foreachBatch writes keyed by the micro-batch id or delivery batch with
  dynamic partition overwrite, so a re-run batch replaces its own output;
- streaming de-duplication whose seen-keys state lives in the checkpoint;
- a keyed upsert that rewrites only the hash buckets a micro-batch touches,
  staged by batch id so a crash between stage and swap is re-run cleanly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import models
from harbormaster.operators.drift_counts import batch_counts, drift_of_counts
from harbormaster.operators.labels import latest_reports
from harbormaster.plans.common import Inputs, is_file, path_exists
from harbormaster.plans.monitoring import batch_report, store_baseline, training_baseline
from harbormaster.plans.scoring import ENCODED, RAW, score_encoded, score_raw
from harbormaster.plans.training import current_model_path
from harbormaster.sources.tables import SCHEMAS, table_path

LABEL_BUCKETS = 16


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files.

    A table stored as a folder streams that folder; a table stored as one
    file streams the data folder filtered to that file's name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def score_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """(request_id, endpoint, valid, errors, prediction) for every request, scored as it arrives.

    The model is loaded once per run. Each micro-batch is scored once, then
    written under its batch id; rejected requests also go to their own sink.
    """
    io = Inputs(spark, data_dir)
    spec = io.spec
    model = models.load_model(current_model_path(io))
    out, rejects = io.path("stream_scores", "out"), io.path("stream_scores", "rejects")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enc = score_encoded(model, batch.where(F.col("endpoint") == ENCODED), spec) \
            .withColumn("endpoint", F.lit(ENCODED))
        raw = score_raw(model, batch.where(F.col("endpoint") == RAW), spec) \
            .withColumnRenamed("survived", "prediction").withColumn("endpoint", F.lit(RAW))
        scored = enc.unionByName(raw).withColumn("micro_batch", F.lit(batch_id)).persist()
        try:
            _replace_partitions(scored, out, "micro_batch")
            _replace_partitions(scored.where(~F.col("valid")), rejects, "micro_batch")
        finally:
            scored.unpersist()

    stream = source if source is not None else read_stream(spark, data_dir, "score_requests")
    _run(stream.writeStream.foreachBatch(write_batch), io.path("stream_scores", "checkpoint"))
    return spark.read.parquet(out).select("request_id", "endpoint", "valid", "errors", "prediction")


def drift_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """(batch_id, feature, kind, psi, n, mean_psi, retrain) per delivery batch as batches arrive.

    The baseline is read once per run. Output is partitioned by delivery batch
    and overwritten per batch, so a batch delivered or processed again replaces
    its earlier rows.
    """
    io = Inputs(spark, data_dir)
    base = training_baseline(io)
    out = io.path("stream_drift", "out")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([io.spec.key])
        rep = batch_report(io, base, rows).select("batch_id", "feature", "kind", "psi", "n", "mean_psi", "retrain")
        _replace_partitions(rep, out, "batch_id")

    stream = source if source is not None else read_stream(spark, data_dir, "arrivals")
    _run(stream.writeStream.foreachBatch(write_batch), io.path("stream_drift", "checkpoint"))
    back = spark.read.parquet(out).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return back.select("batch_id", "feature", "kind", "psi", "n", "mean_psi", "retrain")


def upsert_latest(table: DataFrame | None, updates: DataFrame, key: str, time: str) -> DataFrame:
    """Latest row per key over the current table and a batch of updates."""
    both = updates if table is None else table.unionByName(updates)
    return latest_reports(both, key, time)


def outcomes_upsert_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """(PassengerId, Survived, reported_at, source): keyed label table, latest report wins.

    Each micro-batch reduces to its latest report per passenger, merges with
    the table's rows in the hash buckets it touches, stages the merged buckets
    under the batch id and swaps them in with dynamic partition overwrite. A run
    that finds a batch's buckets completely staged was stopped during the swap,
    when the table may lack some of them: it swaps them in again as they are.
    """
    io = Inputs(spark, data_dir)
    key, time = io.spec.key, "reported_at"
    table_dir, checkpoint = io.path("stream_labels", "table"), io.path("stream_labels", "checkpoint")
    columns = ["PassengerId", "Survived", "reported_at", "source"]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(LABEL_BUCKETS)).cast("int")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint's own id keeps copies staged under an earlier checkpoint from passing for this one's.
        query = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        staged = io.path("stream_labels", "staging", query, f"batch={batch_id}")
        if path_exists(spark, f"{staged}/_SUCCESS"):
            _replace_partitions(spark.read.parquet(staged), table_dir, "bucket")
            return
        updates = latest_reports(batch.select(*columns), key, time).select(*columns)
        touched = [r["bucket"] for r in updates.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        current = None
        if path_exists(spark, table_dir):
            current = spark.read.parquet(table_dir).where(F.col("bucket").isin(touched)).select(*columns)
        merged = upsert_latest(current, updates, key, time)
        merged.select(*columns, bucket.alias("bucket")).write.mode("overwrite").parquet(staged)
        _replace_partitions(spark.read.parquet(staged), table_dir, "bucket")

    stream = source if source is not None else read_stream(spark, data_dir, "outcomes")
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(table_dir).select(*columns)


def arrivals_ingest_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Distinct arrivals landed once each, across micro-batches and restarts.

    Streaming de-duplication on the key keeps the seen keys in the checkpoint's
    state store; the file sink commits each batch atomically in its log.
    """
    io = Inputs(spark, data_dir)
    out = io.path("stream_arrivals", "landed")
    stream = source if source is not None else read_stream(spark, data_dir, "arrivals")
    deduped = stream.dropDuplicates([io.spec.key])
    _run(deduped.writeStream.format("parquet").option("path", out).outputMode("append"),
         io.path("stream_arrivals", "checkpoint"))
    return spark.read.parquet(out)


WINDOW = "1 hour"
# Records can be recorded up to 60 days before their batch arrives.
LATENESS = "60 days"


def arrivals_window_counts_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """(window_start, window_end, n, closed) of distinct arrivals per hour of recording time.

    Each micro-batch adds its own hourly counts, so late records of any age count and a
    replayed batch replaces what it wrote. An hour is closed once the newest record is so
    much later that no further record of it is expected.
    """
    io = Inputs(spark, data_dir)
    out = io.path("stream_windows", "out")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hours = (batch.groupBy(F.window("recorded_at", WINDOW).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n"), F.max("recorded_at").alias("newest")))
        rows = hours.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "n", "newest",
                            F.lit(batch_id).alias("micro_batch"))
        _replace_partitions(rows, out, "micro_batch")

    stream = source if source is not None else read_stream(spark, data_dir, "arrivals")
    _run(stream.dropDuplicates([io.spec.key]).writeStream.foreachBatch(write_batch), io.path("stream_windows", "checkpoint"))
    counts = spark.read.parquet(out)
    newest = counts.agg(F.max("newest").alias("last"))
    return (counts.groupBy("window_start", "window_end").agg(F.sum("n").alias("n")).join(F.broadcast(newest))
            .select("window_start", "window_end", "n",
                    (F.col("window_end") <= F.col("last") - F.expr(f"INTERVAL {LATENESS}")).alias("closed")))


def drift_by_hour(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """(hour, feature, records, kind, psi, n) of distinct arrivals per hour of recording time, against the training baseline.

    Each micro-batch adds its own counts per hour and bucket, so records count however late they arrive, and a
    replayed batch replaces what it wrote. The first run stores the baseline that all later ones compare with.
    """
    io = Inputs(spark, data_dir)
    out, stored = io.path("stream_hours", "counts"), io.path("stream_hours", "baseline")
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        store_baseline(io, io.train_rows(), "stream_hours/baseline")
    base = training_baseline(io, stored=stored)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("recorded_at") / 3600) * 3600)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_counts(base, batch.withColumn("hour", hour), "hour")
        _replace_partitions(counts.withColumn("micro_batch", F.lit(batch_id)), out, "micro_batch")

    stream = source if source is not None else read_stream(spark, data_dir, "arrivals")
    _run(stream.dropDuplicates([io.spec.key]).writeStream.foreachBatch(write_batch), io.path("stream_hours", "checkpoint"))
    found = drift_of_counts(base, spark.read.parquet(out), "hour")
    return found.select("hour", "feature", "records", "kind", "psi", "n")
