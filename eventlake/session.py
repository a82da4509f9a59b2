"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all day and hour boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session
    with no such setting gets a folder of its own, which is then registered as
    the checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/eventlake-runs/{job}/{uuid.uuid4().hex}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that later steps read it from there."""
    shared_root(df.sparkSession)
    return df.checkpoint()
