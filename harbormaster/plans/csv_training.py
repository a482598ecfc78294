"""From raw CSV lines to a model in service, in one run."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import cleaning, metrics, models
from harbormaster.plans.common import Inputs, path_exists
from harbormaster.plans.training import FOREST, current_model_path, prepared_split
from harbormaster.sources.csv_lines import parse_lines
from harbormaster.sources.documents import read_json_rows, write_json_rows
from harbormaster.sources.tables import MANIFEST

NEEDED = ("PassengerId", "Pclass", "SibSp", "Parch")
RESULT = ("model", "n_train", "n_test", "tn", "fp", "fn", "tp", "accuracy", "f1", "in_service")
RUN_ROWS = ("model string, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
            "accuracy double, f1 double, in_service boolean, model_path string")


def fault(label: str, needed: tuple[str, ...] = NEEDED) -> Column:
    """Why a parsed line can't be learned from: its parse error, 'incomplete' or 'label'; NULL if it can."""
    incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in needed])
    unlabelled = ~F.coalesce(F.col(label).isin(0, 1), F.lit(False))
    return F.coalesce("reason", F.when(incomplete, "incomplete").when(unlabelled, "label"))


def judge(io: Inputs, test: DataFrame, model: str, path: str, n_train: int) -> DataFrame:
    """One row: how the model saved at ``path`` does on raw labelled records, which it prepares itself."""
    scored = models.score_raw(models.load_model(path), test, keep=[io.spec.label])
    cells = metrics.with_scores(metrics.confusion_cells(scored, label=io.spec.label))
    return cells.select(F.lit(model).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                        "tn", "fp", "fn", "tp", "accuracy", "f1", F.lit(path).alias("model_path"))


def model_in_service(io: Inputs) -> str:
    """Path of the model that the last run on CSV lines left in service; before any such run, the trained one."""
    path = io.path("csv_training", "service")
    if not path_exists(io.spark, path):
        return current_model_path(io)
    return read_json_rows(io.spark, path, RUN_ROWS).where("in_service").first()["model_path"]


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw CSV lines, and serve the new model only if it beats the current one on the same test records.

    One row per model, 'new' and 'current' (the one of ``train_and_evaluate``), with the rows it was fitted on, its
    confusion counts, accuracy and F1. The higher F1 wins, then the higher accuracy; on a tie the current model stays.
    Records equal in every field count once. Each run has a folder of its own with its model and tables:
    ``quarantine``, the lines that give no usable record, with file, number and reason, and ``records``, split into train
    and test. ``csv_training/service`` records the outcome. Without a record to train on it raises ValueError.
    """
    io = Inputs(spark, data_dir)
    spec, run = io.spec, f"csv_training/{uuid.uuid4().hex}"
    parse_lines(io.table("manifest_lines")).write.parquet(io.path(run, "lines"))  # parsed once, for both readers
    lines = spark.read.parquet(io.path(run, "lines")).where("status != 'skip'").withColumn("reason", fault(spec.label))
    lines.where("reason IS NOT NULL").select("file_id", "line_no", "line", "reason").write.parquet(io.path(run, "quarantine"))
    fields = [name for name in MANIFEST.fieldNames() if name in lines.columns]
    records = lines.where("reason IS NULL").select(*fields).distinct()
    split = cleaning.keyed_split(records, spec).drop("h", "fold")
    split.write.partitionBy("split").parquet(io.path(run, "records"))
    records = spark.read.schema(split.schema).parquet(io.path(run, "records"))

    fills = cleaning.fit_fill_values(records, spec)
    prepared = cleaning.apply_preparation(records.where("split = 'train'"), spec, fills, keep=[spec.key, spec.label])
    n_train = prepared.count()
    if not n_train:
        raise ValueError(f"no line in {data_dir} gives a record to train on")
    new, current = io.path(run, "model"), current_model_path(io)
    models.save_model(models.fit_with_preparation(prepared, spec, fills, models.random_forest(spec, **FOREST)), new)

    test = records.where("split = 'test'")
    rows = judge(io, test, "new", new, n_train).unionAll(judge(io, test, "current", current, prepared_split(io, "train").count())).collect()
    # On a tie the current model stays.
    winner = max(rows, key=lambda r: (r.f1, r.accuracy or 0, r.model == "current")).model
    decided = spark.createDataFrame([(*r[:9], r.model == winner, r.model_path) for r in rows], RUN_ROWS)
    for place in (io.path(run, "run"), io.path("csv_training", "service")):
        write_json_rows(decided.coalesce(1), place)
    return decided.select(*RESULT)
