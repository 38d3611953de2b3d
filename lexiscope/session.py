"""Session-level helpers: shared work folders and input spreading."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs
    never fall back to a machine-local folder: on a cluster every executor and
    a restarted driver must see the same files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark reads and writes."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


# Tasks per core when a small input is spread, so that a few very large
# pages do not leave most cores idle at the end of the stage.
TASKS_PER_CORE = 3


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over at least the cluster's parallelism.

    Large inputs already arrive in many file splits and pass through untouched.
    A small table stored as one row group arrives as a single split; the text
    work on it would then run in one task, so it is spread round-robin.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism * TASKS_PER_CORE)
    return df
