"""Where jobs keep their outputs: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor and the driver can reach it, so models, baselines and landed
    tables written there survive the loss of any single machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def dataset_home(spark: SparkSession, data_dir: str) -> str:
    """A stable folder for the outputs derived from one input folder."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    stem = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(absolute.rstrip("/"))) or "data"
    return f"{shared_root(spark)}/harbormaster/{stem}-{digest}"
