"""Shared inputs of the jobs: tables, their de-duplicated forms and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbormaster.operators.cleaning import dedupe_rows, keyed_split, select_features
from harbormaster.settings import dataset_home
from harbormaster.sources.tables import read_table
from harbormaster.spec import PASSENGERS, FeatureSpec

# Bump when a change alters what stored artifacts contain.
ARTIFACT_VERSION = "v2"


class Inputs:
    """The tables of one data folder and where that folder's artifacts live."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: FeatureSpec = PASSENGERS):
        self.spark = spark
        self.data_dir = data_dir
        self.spec = spec
        self.home = f"{dataset_home(spark, data_dir)}/{ARTIFACT_VERSION}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.home, *parts])

    def manifest(self) -> DataFrame:
        return self.table("manifest")

    def distinct_manifest(self) -> DataFrame:
        """One row per passenger: rows equal in the key are copies."""
        return dedupe_rows(self.manifest(), self.spec.key)

    def split_manifest(self) -> DataFrame:
        return keyed_split(self.distinct_manifest(), self.spec)

    def train_rows(self) -> DataFrame:
        """Key, label and raw features of the distinct manifest rows of the train split."""
        distinct = select_features(self.manifest(), self.spec).distinct()
        return keyed_split(distinct, self.spec).where(F.col("split") == "train").drop("h", "split", "fold")

    def distinct_arrivals(self) -> DataFrame:
        """Key, batch and raw features of each arrival; copies are equal in every column."""
        return self.table("arrivals").select(self.spec.key, "batch_id", *self.spec.features).distinct()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isFile()
