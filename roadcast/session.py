"""Session helpers: the shared working folder and small-table checks."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, model bundles and stream checkpoints
    below it, so it must be visible to every executor (HDFS, S3, a shared
    mount). Only a session that runs on one machine gets a temporary folder
    where the setting is missing.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="roadcast-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name below the shared working folder, unique per call."""
    return "/".join([checkpoint_dir(spark), "roadcast", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    This cuts lineage (a lost executor recomputes from the written files, not
    from the start of the plan) and lets later stages reuse the result.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small.

    Above the limit the frame is returned as is, and the planner (with AQE)
    chooses a shuffle join from runtime sizes.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
