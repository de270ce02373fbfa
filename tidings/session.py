"""Session helpers: time zone, checkpoint folder and scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every timestamp in the data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job scratch tables go there, never to a machine-local
    folder.  When the session names no checkpoint folder, one below the
    session's warehouse folder (shared storage on a cluster) is used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidings/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to a new table in the shared folder and read from there.

    Cuts lineage like ``checkpoint()``, but works each row out only once and in columns.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
