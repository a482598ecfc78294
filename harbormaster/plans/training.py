"""Training, evaluation and batch scoring jobs.

One training run prepares the manifest (fill values from all distinct rows),
stores the train and test rows, fits the forest on the stored train rows,
saves it together with its preparation, scores the stored test rows and writes
a run record with the metrics and the model's location. Later jobs find the
model through that record.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators import cleaning, metrics, models
from harbormaster.operators.labels import labelled_arrivals as attach_labels
from harbormaster.operators.labels import latest_reports
from harbormaster.operators.labels import retrain_history as history_rows
from harbormaster.plans.common import Inputs, path_exists
from harbormaster.plans.preparation import PREPARED_COLUMNS, read_prepared, write_prepared
from harbormaster.sources.documents import (
    METRICS_DOCUMENT,
    RUN_RECORD,
    read_json_rows,
    write_json_rows,
)
from harbormaster.functions.columns import fold_of, keyed_hash

FOREST = {"trees": 100, "seed": 42, "max_depth": 10}
# Forests that a job with several of them fits side by side: one alone leaves most of a cluster idle.
FITS_AT_ONCE = 4


def _cells_to_row(cells: DataFrame) -> DataFrame:
    return metrics.confusion_matrix(metrics.with_scores(cells, rounded=True))


def _from_record(record: DataFrame) -> DataFrame:
    m = F.col("confusion_matrix")
    return record.select(
        F.col("n_test").cast("bigint"),
        m[0][0].alias("tn"), m[0][1].alias("fp"), m[1][0].alias("fn"), m[1][1].alias("tp"),
        "accuracy", "f1")


def train_run(io: Inputs) -> DataFrame:
    """Prepare, fit, save, score the holdout and write the run record; returns the record."""
    spark, spec = io.spark, io.spec
    prepared, fills = cleaning.prepare(io.manifest(), spec, fit_on="all")
    prepared_path = io.path("training", "prepared")
    write_prepared(prepared.select(*PREPARED_COLUMNS), prepared_path)
    train = read_prepared(spark, prepared_path, "train")
    test = read_prepared(spark, prepared_path, "test")
    model = models.fit_with_preparation(train, spec, fills, models.random_forest(spec, **FOREST))
    model_path = io.path("training", f"model-{uuid.uuid4().hex}")  # the run record names it once it is whole
    models.save_model(model, model_path)
    scored = models.score_prepared(model, test, spec, keep=[spec.key, spec.label])
    cells = metrics.confusion_cells(scored, label=spec.label)
    record = _cells_to_row(cells).select(
        "accuracy", "f1", "confusion_matrix", F.lit(model_path).alias("model_path"),
        F.col("n").cast("bigint").alias("n_test"))
    run_path = io.path("training", "run")
    write_json_rows(record.coalesce(1), run_path)
    return read_json_rows(spark, run_path, RUN_RECORD)


def current_run(io: Inputs) -> DataFrame:
    """The stored run record, training first when there is none yet."""
    path = io.path("training", "run")
    if path_exists(io.spark, path):
        record = read_json_rows(io.spark, path, RUN_RECORD)
        if not record.isEmpty():
            return record
    return train_run(io)


def current_model_path(io: Inputs) -> str:
    return current_run(io).select("model_path").first()["model_path"]


def prepared_split(io: Inputs, split: str) -> DataFrame:
    current_run(io)
    return read_prepared(io.spark, io.path("training", "prepared"), split)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_test, tn, fp, fn, tp, accuracy, f1) of a freshly fitted 100-tree forest on the holdout."""
    return _from_record(train_run(Inputs(spark, data_dir)))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the recorded model, score the stored test rows and write the metrics document."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    model = models.load_model(current_model_path(io))
    test = prepared_split(io, "test")
    scored = models.score_prepared(model, test, spec, keep=[spec.key, spec.label])
    cells = _cells_to_row(metrics.confusion_cells(scored, label=spec.label))
    doc = cells.select("accuracy", F.col("f1").alias("f1_score"), "confusion_matrix",
                       F.lit(current_model_path(io)).alias("model_path"))
    path = io.path("evaluation")
    write_json_rows(doc.coalesce(1), path)
    back = read_json_rows(spark, path, METRICS_DOCUMENT)
    m = F.col("confusion_matrix")
    return back.select(
        (m[0][0] + m[0][1] + m[1][0] + m[1][1]).cast("bigint").alias("n_test"),
        m[0][0].alias("tn"), m[0][1].alias("fp"), m[1][0].alias("fn"), m[1][1].alias("tp"),
        "accuracy", F.col("f1_score").alias("f1"), "confusion_matrix")


def _fit_and_score(io: Inputs, estimator, name: str) -> DataFrame:
    spark, spec = io.spark, io.spec
    prepared, fills = cleaning.prepare(io.manifest(), spec, fit_on="all")
    path = io.path(name, "prepared")
    write_prepared(prepared.select(*PREPARED_COLUMNS), path)
    model = models.fit_with_preparation(read_prepared(spark, path, "train"), spec, fills, estimator)
    models.save_model(model, io.path(name, "model"))
    scored = models.score_prepared(model, read_prepared(spark, path, "test"), spec, keep=[spec.key, spec.label])
    out_path = io.path(name, "scored")
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(spec.key, spec.label, "prediction", "probability")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(PassengerId, Survived, prediction, probability) of a fresh forest on every test row."""
    io = Inputs(spark, data_dir)
    return _fit_and_score(io, models.random_forest(io.spec, **FOREST), "forest")


def train_logistic(spark: SparkSession, data_dir: str, reg_param: float = 0.0,
                   elastic_net_param: float = 0.0) -> DataFrame:
    """(PassengerId, Survived, prediction, probability) of an elastic-net logistic regression."""
    io = Inputs(spark, data_dir)
    lr = models.logistic(io.spec, max_iter=50, reg_param=reg_param, elastic_net_param=elastic_net_param)
    return _fit_and_score(io, lr, "logistic")


# The tuning grid: regularisation strength x elastic-net mixing.
REG_PARAMS = (0.0, 0.01, 0.1)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)


def tune_grid_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reg_param, elastic_net_param, mean_auc, chosen) by 3-fold CV on keyed folds; refits the best."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    prepared, fills = cleaning.prepare(io.manifest(), spec, fit_on="all")
    path = io.path("tuning", "prepared")
    write_prepared(prepared.select(*PREPARED_COLUMNS), path)
    train = read_prepared(spark, path, "train").withColumn(
        "fold", fold_of(keyed_hash(F.col(spec.key), spec.seed), spec.folds))
    frame = models.assembler(spec).transform(models.encoded_frame(train, spec, [spec.label, "fold"])).select(
        spec.label, "fold", "features")  # each fold is cached, so without the columns that features repeats
    lr = models.logistic(spec, max_iter=50)
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS))
            .addGrid(lr.elasticNetParam, list(ELASTIC_NET_PARAMS)).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=models.auc_evaluator(spec),
                        foldCol="fold", parallelism=4, seed=spec.seed)
    cv_model = cv.fit(frame)
    results = [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(auc))
               for pm, auc in zip(grid, cv_model.avgMetrics)]
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    chosen = models.logistic(spec, max_iter=50, reg_param=best[0], elastic_net_param=best[1])
    model = models.fit_with_preparation(read_prepared(spark, path, "train"), spec, fills, chosen)
    models.save_model(model, io.path("tuning", "model"))
    rows = [(r, e, a, (r, e) == (best[0], best[1])) for r, e, a in results]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, chosen boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """(PassengerId, prediction_before, prediction_after, same) across a save and load, done twice."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    prepared, fills = cleaning.prepare(io.manifest(), spec, fit_on="all")
    path = io.path("roundtrip", "prepared")
    write_prepared(prepared.select(*PREPARED_COLUMNS), path)
    model = models.fit_with_preparation(read_prepared(spark, path, "train"), spec, fills,
                                        models.random_forest(spec, **FOREST))
    folder = io.path("roundtrip", "model")
    models.save_model(model, folder)
    models.save_model(models.load_model(folder), folder)
    loaded = models.load_model(folder)
    test = read_prepared(spark, path, "test")
    before = models.score_prepared(model, test, spec, keep=[spec.key]).select(
        spec.key, F.col("prediction").alias("prediction_before"))
    after = models.score_prepared(loaded, test, spec, keep=[spec.key]).select(
        spec.key, F.col("prediction").alias("prediction_after"))
    both = before.join(after, spec.key, "full")
    return both.select(spec.key, "prediction_before", "prediction_after",
                       F.coalesce(F.col("prediction_before") == F.col("prediction_after"), F.lit(False)).alias("same"))


def predictions(io: Inputs, model_path: str | None = None) -> DataFrame:
    """Every distinct arrival scored with a saved model, the recorded one unless given; written, then read back."""
    spec = io.spec
    model = models.load_model(model_path or current_model_path(io))
    scored = models.score_raw(model, io.distinct_arrivals(), keep=[spec.key, "batch_id"])
    path = io.path("predictions")
    scored.select(spec.key, "batch_id", "prediction").write.mode("overwrite").parquet(path)
    return io.spark.read.parquet(path)


def predict_batch(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """(PassengerId, batch_id, prediction) for every distinct arrival, raw values prepared by the model.

    ``model`` is the path of a saved model, for instance a retrained one.
    """
    return predictions(Inputs(spark, data_dir), model)


def live_accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, n, tn, fp, fn, tp, accuracy, f1) of the serving model once late labels arrive."""
    io = Inputs(spark, data_dir)
    spec = io.spec
    latest = latest_reports(io.table("outcomes"), spec.key)
    labelled = predictions(io).join(latest.select(spec.key, F.col(spec.label).alias("label")), spec.key, "inner")
    cells = metrics.with_scores(metrics.confusion_cells(labelled, group=["batch_id"]))
    return cells.select("batch_id", F.col("n").cast("bigint"), "tn", "fp", "fn", "tp", "accuracy", "f1")


def labelled_history(io: Inputs, keep: tuple[str, ...] = ()) -> DataFrame:
    arrivals = io.table("arrivals")
    labelled = attach_labels(arrivals, latest_reports(io.table("outcomes"), io.spec.key), io.spec.key)
    return history_rows(io.manifest(), labelled, io.spec, keep)


def fit_on_history(io: Inputs, history: DataFrame, path: str) -> PipelineModel:
    """The forest fitted on raw labelled rows, with fill values from these rows, and saved at ``path``."""
    spec = io.spec
    fills = cleaning.fit_fill_values(history, spec)
    prepared = cleaning.apply_preparation(history, spec, fills, keep=[spec.label])
    model = models.fit_with_preparation(prepared, spec, fills, models.random_forest(spec, **FOREST))
    models.save_model(model, path)
    return model


def retrain(io: Inputs) -> DataFrame:
    """Refit the forest on the train rows plus labelled arrivals, with fill values from those rows.

    Stores the new model and a new drift baseline; scores the original test
    rows. Returns (retrain, train_rows, accuracy, f1). Each retrain saves its model
    apart, so one that is being read stays whole; the record names the newest.
    """
    from harbormaster.plans.monitoring import store_baseline

    spark, spec = io.spark, io.spec
    history_path = io.path("retrained", "history")
    labelled_history(io).write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    model_path = io.path("retrained", f"model-{uuid.uuid4().hex}")
    model = fit_on_history(io, history, model_path)
    store_baseline(io, history, "retrained/baseline")
    scored = models.score_prepared(model, prepared_split(io, "test"), spec, keep=[spec.key, spec.label])
    record = _cells_to_row(metrics.confusion_cells(scored, label=spec.label)).select(
        "accuracy", "f1", "confusion_matrix", F.lit(model_path).alias("model_path"), F.col("n").cast("bigint").alias("n_test"))
    write_json_rows(record.coalesce(1), io.path("retrained", "run"))
    train_rows = history.count()
    return read_json_rows(spark, io.path("retrained", "run"), RUN_RECORD).select(
        F.lit(True).alias("retrain"), F.lit(train_rows).cast("bigint").alias("train_rows"), "accuracy", "f1")


def retrained_model_path(io: Inputs) -> str:
    """Where the newest retrained model lies. Jobs that take ``model`` can score with it."""
    return read_json_rows(io.spark, io.path("retrained", "run"), RUN_RECORD).first()["model_path"]


def retrain_on_drift(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """(retrain, train_rows, accuracy, f1): refit only when the mean PSI exceeds the threshold."""
    from harbormaster.plans.monitoring import THRESHOLD, report
    from harbormaster.operators.drift import verdict

    io = Inputs(spark, data_dir)
    fire = verdict(report(io), THRESHOLD if threshold is None else threshold).first()["retrain"]
    if fire:
        out = retrain(io)
        path = io.path("retrained", "result")
        out.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    record = current_run(io)
    return record.select(F.lit(False).alias("retrain"), F.lit(None).cast("bigint").alias("train_rows"),
                         "accuracy", "f1")
