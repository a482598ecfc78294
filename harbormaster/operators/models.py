"""MLlib models that carry their own preparation.

A saved model is ``PipelineModel([SQLTransformer, VectorAssembler, classifier])``.
The first stage holds the fitted fill values and code tables as SQL literals,
so raw records score without any other state, and every stage is a built-in
that saves and loads without custom code. A forest fitted on a large table has
a ``Bucketizer`` before the assembler.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbormaster.operators.cleaning import FillValues, feature_sql
from harbormaster.operators.drift import cuts_of_counts, decile_fractions, numeric_long
from harbormaster.spec import FeatureSpec

PREFIX = "_x_"
BIN_PREFIX = "_bin_"
WEIGHT = "_weight"
# MLlib's trees tell no more values of a feature apart than this (its maxBins).
BINS = 32
# A forest draws single rows from a table of up to so many, and groups of equal binned rows from a larger one.
SINGLE_ROWS = 100_000


def feature_names(spec: FeatureSpec) -> list[str]:
    return [PREFIX + f for f in spec.features]


def preparation_stage(spec: FeatureSpec, fills: FillValues) -> SQLTransformer:
    """Fill and encode raw columns into double feature columns ``_x_<feature>``."""
    exprs = ", ".join(f"CAST({e} AS DOUBLE) AS `{PREFIX}{name}`" for name, e in feature_sql(spec, fills).items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def encoded_frame(prepared: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Already prepared/encoded feature columns renamed to the model's input names."""
    return prepared.select(*keep, *[F.col(f).cast("double").alias(PREFIX + f) for f in spec.features])


def assembler(spec: FeatureSpec, prefix: str = PREFIX) -> VectorAssembler:
    return VectorAssembler(inputCols=[prefix + f for f in spec.features], outputCol="features")


def fit_partitions(rows: int) -> int:
    """Partitions for so many training rows: their number and their size both grow with its square root.

    It depends on nothing else, which is part of what makes a fit repeatable on any cluster.
    """
    return 1 + round(rows**0.5 / 20)


def random_forest(spec: FeatureSpec, trees: int = 100, seed: int = 42, max_depth: int = 10,
                  subset: str = "sqrt") -> RandomForestClassifier:
    """Gini forest with bootstrap; depth capped because MLlib grows trees breadth-first."""
    return RandomForestClassifier(labelCol=spec.label, featuresCol="features", numTrees=trees, seed=seed,
                                  maxDepth=max_depth, featureSubsetStrategy=subset, cacheNodeIds=True)


def logistic(spec: FeatureSpec, max_iter: int = 50, reg_param: float = 0.0,
             elastic_net_param: float = 0.0) -> LogisticRegression:
    return LogisticRegression(labelCol=spec.label, featuresCol="features", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=elastic_net_param)


def feature_bins(prepared: DataFrame, spec: FeatureSpec) -> Bucketizer:
    """Bins with about equally many rows for each feature; one with few values has a bin for each of them.

    The rows are read once, to count the values; all else follows from the counts.
    """
    long = numeric_long(prepared, spec.features).where("value IS NOT NULL")
    counts = long.groupBy("feature", "value").agg(F.count("*").alias("n")).persist()
    try:
        place = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
        least = counts.withColumn("place", place).where(F.col("place") <= BINS + 1).collect()
        values = {f: sorted(r["value"] for r in least if r["feature"] == f) for f in spec.features}
        many = [f for f in spec.features if len(values[f]) > BINS]
        cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] or [0.0] for f, v in values.items()}
        if many:
            found = cuts_of_counts(counts.where(F.col("feature").isin(many)), decile_fractions(BINS)).collect()
            cuts |= {r["feature"]: r["cuts"] for r in found}
    finally:
        counts.unpersist()
    ends = float("-inf"), float("inf")
    return Bucketizer(splitsArray=[sorted({*ends, *cuts[f]}) for f in spec.features],
                      inputCols=feature_names(spec), outputCols=[BIN_PREFIX + f for f in spec.features])


def grouped_rows(prepared: DataFrame, spec: FeatureSpec, bins: Bucketizer, rows: int) -> DataFrame:
    """(label, bins..., weight): rows equal in label and bins as groups whose weights sum to ``rows``.

    A bootstrap draws whole groups, so rows that are frequent are split into several groups. There are
    at most ``SINGLE_ROWS`` groups more than combinations of bins and label, however many rows there are.
    """
    binned = bins.transform(encoded_frame(prepared, spec, [spec.label]))
    # As plain numbers: trees would take the buckets' own metadata for unordered categories.
    columns = [spec.label, *[F.col(b).cast("int").alias(b) for b in bins.getOutputCols()]]
    equal = binned.select(*columns).groupBy(spec.label, *bins.getOutputCols()).agg(F.count("*").alias("n"))
    groups = F.ceil(F.col("n") * (SINGLE_ROWS / rows)).cast("int")
    return equal.select(spec.label, *bins.getOutputCols(), F.explode(F.array_repeat(F.col("n") / groups, groups)).alias(WEIGHT))


def fit_with_preparation(prepared_train: DataFrame, spec: FeatureSpec, fills: FillValues,
                         estimator) -> PipelineModel:
    """Fit ``estimator`` on prepared rows and wrap it with its preparation stage.

    Forests draw their samples partition by partition, so rows are dealt to partitions by their
    values and in a fixed order: the same rows and seed give the same model anywhere.
    """
    rows = prepared_train.count()
    if isinstance(estimator, RandomForestClassifier) and rows > SINGLE_ROWS:
        return _fit_on_groups(prepared_train, spec, fills, estimator, rows)
    values = [*spec.features, spec.label]
    deal = [spec.key] if spec.key in prepared_train.columns else values
    order = dict.fromkeys([*deal, *values])  # keys may repeat
    dealt = prepared_train.repartition(fit_partitions(rows), *deal).sortWithinPartitions(*order)
    frame = assembler(spec).transform(encoded_frame(dealt, spec, [spec.label]))
    fitted = estimator.fit(frame)
    return PipelineModel(stages=[preparation_stage(spec, fills), assembler(spec), fitted])


def _fit_on_groups(prepared_train: DataFrame, spec: FeatureSpec, fills: FillValues, forest: RandomForestClassifier,
                   rows: int) -> PipelineModel:
    """Fit a forest on all rows, as weighted groups that its trees could not tell apart anyway."""
    bins = feature_bins(prepared_train, spec)
    groups = grouped_rows(prepared_train, spec, bins, rows).persist()
    try:
        order = [*bins.getOutputCols(), spec.label]
        dealt = groups.repartition(fit_partitions(groups.count()), *order).sortWithinPartitions(*order)
        binned = assembler(spec, BIN_PREFIX)
        fitted = forest.copy({forest.weightCol: WEIGHT}).fit(binned.transform(dealt))
    finally:
        groups.unpersist()
    return PipelineModel(stages=[preparation_stage(spec, fills), bins, binned, fitted])


def score_raw(model: PipelineModel, raw: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., prediction int, probability double) from raw records."""
    out = model.transform(raw)
    return _scores(out, keep)


def score_prepared(model: PipelineModel, prepared: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Score already encoded rows with the model's assembler and classifier only."""
    tail = PipelineModel(stages=model.stages[1:])
    out = tail.transform(encoded_frame(prepared, spec, keep))
    return _scores(out, keep)


def _scores(out: DataFrame, keep: list[str]) -> DataFrame:
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability").getItem(1).alias("probability"))


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model folder, replacing an earlier save at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def exact_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve: the share of (positive, negative) pairs whose positive scores higher, ties half.

    Equal scores are counted first and the distinct ones range-partitioned, so no task holds all of
    them. Each range gives one row of sums to the driver.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) > 0.5).alias("pos"), F.count_if(F.col(label) <= 0.5).alias("neg"))
    placed = counts.repartitionByRange("score").withColumn("part", F.spark_partition_id())
    upto = F.sum("neg").over(Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    pairs = F.col("pos") * (2 * F.col("upto") - F.col("neg"))  # twice the pairs won, to stay whole
    ranges = placed.withColumn("upto", upto).groupBy("part").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(pairs).alias("pairs")).collect()
    won = below = positives = 0
    for r in sorted(ranges, key=lambda r: r["part"]):
        won += r["pairs"] + 2 * r["pos"] * below
        below, positives = below + r["neg"], positives + r["pos"]
    if not below:
        return 1.0 if positives else 0.5
    return won / (2 * positives * below) if positives else 0.0


class AucEvaluator(Evaluator):
    """Exact area under the ROC curve of a classifier's raw predictions."""

    def __init__(self, label: str):
        super().__init__()
        self.label = label

    def _evaluate(self, dataset: DataFrame) -> float:
        return exact_auc(dataset.withColumn("_score", vector_to_array("rawPrediction").getItem(1)), self.label, "_score")


def auc_evaluator(spec: FeatureSpec) -> AucEvaluator:
    return AucEvaluator(spec.label)
