"""Toxicity scores: gradient-boosted trees over dense text features, calibrated.

A lexicon of words and word beginnings that mark toxic texts is learned from labelled
texts. Each text then becomes a few densities and rates, boosted trees turn those into
a score, and isotonic regression turns the score into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.texts import id_remainder, read_documents, text_blocks
from harbormaster.sources.tables import table_path

# The training sample and the lexicon are bounded; scoring reads every whole text.
LABELLED_TEXTS = 6000
LEXICON_TERMS = 1000
# Share of toxic texts among those with a term, against the share among all, as log odds.
LEAST_LOG_ODDS = 2.0
LEAST_TOXIC_TEXTS = 4
STEMS = (4, 5, 6)
SCORE_THRESHOLD = 0.3

# Pronouns that address the reader, in the larger western European languages.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros voi tuo tua você vocês jij jou jouw".split())
# Digits and signs written in place of letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                            "*": "", ".": "", "-": "", "_": ""})
EDGES = ".,;:!?\"'()[]{}<>|«»„“”…-*_"

FEATURES = ("hit_density", "hits", "heaviest", "near_reader", "capitals", "exclamations", "punctuation", "disguises",
            "words")


class WordWeights(dict):
    """Word -> weight of its heaviest lexicon term; remembers words it has met."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        plain = word.strip(EDGES)
        forms = {plain} if plain.isalpha() else {plain, plain.translate(LOOKALIKES)}
        weight = max((self.lexicon.get(term, 0.0) for form in forms for term in (form, *stems(form))), default=0.0)
        if len(self) >= 500_000:
            self.clear()
        self[word] = weight
        return weight


def stems(word: str) -> list[str]:
    """Beginnings of a word, marked with a hyphen."""
    return [word[:n] + "-" for n in STEMS if len(word) >= n]


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Terms far more frequent in toxic than in other texts, with their log odds.

    ``texts`` has text and toxic (0/1). Counted as texts per term, so repeats in one text add nothing.
    """
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    words = texts.select("toxic", F.monotonically_increasing_id().alias("row"), word).where("word != ''")
    beginnings = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEMS]
    terms = words.select("toxic", "row", F.explode(F.array(F.col("word"), *beginnings)).alias("term"))
    counts = (terms.where("term is not null").distinct().groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    toxic, total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all") - F.col("toxic") + 0.5)) - float(
        np.log((toxic + 0.5) / (total - toxic + 0.5)))
    best = (counts.where(F.col("toxic") >= LEAST_TOXIC_TEXTS).withColumn("odds", odds)
            .where(F.col("odds") >= LEAST_LOG_ODDS)
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(LEXICON_TERMS))
    return {row.term: row.odds for row in best.collect()}


def shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: share of capitals, exclamation and question marks, other signs, and disguised letters."""
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    loud = (data == 33) | (data == 63)
    sign = ~letter & (data > 32)
    disguise = np.zeros(len(data), bool)
    disguise[1:-1] = sign[1:-1] & letter[:-2] & letter[2:]
    before = np.zeros((len(data) + 1, 4), np.int64)
    np.cumsum(np.stack([upper, loud, sign, disguise], 1), axis=0, out=before[1:])
    return (before[offsets[1:]] - before[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]


def word_features(text: str, weights: WordWeights) -> tuple[float, float, float, float, float]:
    """Lexicon density, hits, heaviest hit, closeness of a hit to a second-person word, and words."""
    words = text.lower().split()
    found = np.array([*map(weights.__getitem__, words)])
    hits = np.flatnonzero(found)
    if not len(hits):
        return 0.0, 0.0, 0.0, 0.0, float(np.log1p(len(words)))
    readers = np.array([i for i, word in enumerate(words) if word in SECOND_PERSON])
    near = 0.0
    if len(readers):
        after = np.searchsorted(readers, hits)
        gap = np.minimum(np.abs(readers[np.minimum(after, len(readers) - 1)] - hits),
                         np.abs(hits - readers[np.maximum(after - 1, 0)]))
        near = 1 / (1 + float(gap.min()))
    return found.sum() / len(words), float(len(hits)), found.max(), near, float(np.log1p(len(words)))


def text_features(docs: DataFrame, lexicon: dict[str, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the dense features of each whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches):
        weights = WordWeights(shared.value)
        for batch in batches:
            column = batch.column("text")
            rates = [shares(data, offsets) for _, _, data, offsets in text_blocks(column)]
            rates = np.concatenate(rates) if rates else np.zeros((0, 4))
            words = np.array([word_features(t.as_py() or "", weights) for t in column]).reshape(-1, 5)
            features = [*words[:, :4].T, *rates.T, words[:, 4]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), *(pa.array(x, pa.float64()) for x in features)],
                names=[*keep, *FEATURES])

    chosen = docs.select(*keep, "text")
    kept = ", ".join(f"`{name}` {kind}" for name, kind in chosen.dtypes if name in keep)
    return chosen.mapInArrow(measure, f"{kept}, " + ", ".join(f"{name} double" for name in FEATURES))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    stages: PipelineModel | None  # None: the labels held one class only
    base_rate: float


def train_toxicity(texts: DataFrame) -> ToxicityModel:
    """Fit lexicon, trees and calibration on a bounded set of texts with doc_id and toxic (0/1).

    The features of each half are taken with the lexicon of the other half, so a term that
    marks one training text by chance doesn't look reliable to the trees.
    """
    spark = texts.sparkSession
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    rows = []
    for k in (0, 1):
        lexicon = learn_lexicon(texts.where(half == 1 - k))
        rows += text_features(texts.where(half == k), lexicon, ("doc_id", "toxic")).collect()
    labels = {row.toxic for row in rows}
    base_rate = sum(row.toxic for row in rows) / max(len(rows), 1)
    if len(labels) < 2:
        return ToxicityModel({}, None, base_rate)
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="features")
    table = assembler.transform(spark.createDataFrame(rows).coalesce(2)).withColumn("toxic", F.col("toxic").cast("double"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(table.where(~calibrates))
    held = trees.transform(table.where(calibrates)).withColumn("margin", vector_to_array("rawPrediction")[1])
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="calibrated").fit(held)
    return ToxicityModel(learn_lexicon(texts), PipelineModel([assembler, trees, isotonic]), base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, 0 to 1, of each row; an empty or null text is scored from empty features."""
    if model.stages is None:
        return docs.select("doc_id", F.lit(float(model.base_rate)).alias("score"))
    assembler, trees, isotonic = model.stages.stages
    scored = trees.transform(assembler.transform(text_features(docs, model.lexicon)))
    scored = isotonic.transform(scored.withColumn("margin", vector_to_array("rawPrediction")[1]))
    return scored.select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> DataFrame:
    """At most ``limit`` whole texts with a toxic label, chosen by a hash of the id."""
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labelled texts of three of four folds of ids."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.schema("doc_id bigint, quality int, toxic int").parquet(table_path(data_dir, "labels"))
    sample = labelled_sample(docs, labels.where(id_remainder("doc_id", 4) != 2)).persist()
    model = train_toxicity(sample)
    sample.unpersist()
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"))
