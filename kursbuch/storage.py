"""Where jobs put what they write.

On a cluster every executor must see the same folder, so jobs never fall back
to a machine-local temporary directory.  The shared root is the folder the
cluster names in ``spark.checkpoint.dir``; a job that needs scratch space or a
place for its output tables takes a fresh sub-folder of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: the session's setting, else the folder given to its context."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/kursbuch/{label}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession, source_root: str) -> str:
    """Stable folder for the tables built from one source folder.

    Tables built from different sources never share a folder, and reruns on
    the same source find their previous versions and state there.
    """
    import hashlib
    import re

    clean = source_root.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", clean.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/kursbuch/warehouse/{tag}-{digest}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    Cuts the lineage of a frame that a job reads from several branches: the
    plan above it runs once, and later reads prune columns from the files.
    Unlike ``DataFrame.checkpoint`` on an uncached frame, the plan is not run
    a second time to write it.  The folder is on the shared root, so the rows
    survive the loss of the executors that computed them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
