"""Session helpers: checkpoint and scratch folders taken from the session.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is the only
place jobs write intermediate tables and job outputs. A local session without
that setting (tests, a laptop) gets a fresh temporary folder instead; a
non-local session without it is an error, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="reelrank-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Folder for job outputs: the parent of the checkpoint folder's data."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path for one run of job ``name``.

    The folder itself is not created; writers create it. Because the path is
    new, writing there never replaces anything another run made.
    """
    root = work_dir(spark)
    return f"{root}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    An aggregate joined on its own grouping key keeps its partitioning, and a hot
    key of the other side then can't be split. A table read back has none.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
