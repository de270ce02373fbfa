"""Other input formats: key/value SequenceFiles and '(key,value)' tuple lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"


def read_sequence_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, key, value) text pairs of Hadoop SequenceFiles with Text keys and values.

    Spark SQL has no SequenceFile source, so this is the one reader built
    on an RDD; it is converted to a DataFrame at once.
    """
    out = None
    for path in paths:
        rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
        df = spark.createDataFrame(rdd, "key string, value string").withColumn("path", F.lit(path))
        out = df if out is None else out.unionByName(df)
    return out.select("path", "key", "value")


def read_tuple_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Fields of '(key,value,...)' lines: every parenthesis and backslash deleted, split on every comma."""
    lines = spark.read.text(paths)
    fields = F.split(F.translate(F.col("value"), "()\\", ""), ",")
    return lines.select(fields.alias("fields")).select(
        F.col("fields")[0].alias("key"), F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0))).alias("values"), "fields"
    )
