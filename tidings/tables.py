"""Reading the named input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns an operator selects are read: Parquet column pruning and
filter pushdown happen in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.session import checkpoint_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named table; also makes sure the session has its checkpoint folder for later lineage cuts."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
