"""Turns a table of documents into token pieces for training, in five stages.

Each stage works on all that the one before it kept. All but the last return the columns
of the documents table; the last returns sampled SentencePiece segmentations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.llm.decontamination import read_benchmark, without_leaks
from harbormaster.llm.jaccard_join import near_duplicates
from harbormaster.llm.language_id import UNDETERMINED, language_of, sample_texts, train_context_trees
from harbormaster.llm.line_chunks import drop_repeated_lines
from harbormaster.llm.piece_sampling import segment_documents
from harbormaster.llm.texts import read_documents, unused_names
from harbormaster.settings import shared_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and those that no learned language codes in less than 8 bits a byte."""
    found, (name,) = language_of(train_context_trees(sample_texts(docs)), spark)("text"), unused_names(docs, 1)
    known = (F.col(name).lang_pred != UNDETERMINED) & (F.col(name).bits_per_byte < 8)
    return docs.withColumn(name, found).where(known).drop(name)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document has, and documents of which nothing is left."""
    return drop_repeated_lines(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs.doc_id.eqNullSafe(kept["_kept"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least 20 characters, small edits included."""
    return without_leaks(docs, read_benchmark(spark, sf_dir).where(F.length(F.trim("text")) >= 20))


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segment every text into sampled pieces that decode to the same text."""
    return segment_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a table in the shared folder."""
    home, docs = f"{shared_root(spark)}/pipeline-{uuid.uuid4().hex}", read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
    return docs
