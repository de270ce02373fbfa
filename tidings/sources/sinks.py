"""Writers: routed outputs, LIBSVM text and versioned serving snapshots.

Every writer goes through Spark's file sources, so paths may be on any
shared file system.  A snapshot becomes visible only through its manifest,
which is written after all of its tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_routed_outputs(df: DataFrame, route: F.Column, path: str) -> None:
    """Writes one folder per route value, replacing only the routes present in ``df``."""
    (
        df.withColumn("route", route)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("route")
        .parquet(path)
    )


def format_value(v: F.Column) -> F.Column:
    """A double as short decimal text: integral values without a decimal point."""
    integral = (v == F.floor(v)) & (F.abs(v) < 1e15)
    text = F.lower(F.regexp_replace(v.cast("string"), r"\.0(E|$)", "$1"))
    return F.when(integral, v.cast("long").cast("string")).otherwise(text)


def libsvm_line(label: F.Column, features: F.Column) -> F.Column:
    """'label id:value id:value ...' with features in their given order."""
    pairs = F.transform(features, lambda f: F.concat(f["id"].cast("string"), F.lit(":"), format_value(f["value"])))
    return F.concat_ws(" ", label, pairs)


def write_libsvm(encoded: DataFrame, path: str, by: tuple[str, ...] = ("day",)) -> None:
    """(label, features) samples as text, in one folder per day or other ``by`` columns."""
    encoded.select(*by, libsvm_line(F.col("label"), F.col("features")).alias("line")).write.mode(
        "overwrite"
    ).partitionBy(*by).text(path)


def read_libsvm(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("day").cast("date").alias("day"), F.col("value").alias("line"))


class VersionTaken(RuntimeError):
    """Raised when another writer has committed the version that this one was about to."""


def _commits(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def snapshot_number(spark: SparkSession, root: str) -> int:
    """The number of the newest committed version of a snapshot, 0 if there is none."""
    path, files = _commits(spark, root)
    return max((int(f.getPath().getName()) for f in files.listStatus(path)), default=0) if files.exists(path) else 0


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version."""
    number = snapshot_number(spark, root)
    return spark.read.parquet(f"{root}/versions/{spark.read.text(f'{root}/commits/{number}').first()[0]}") if number else None


def replace_snapshot(rows: DataFrame, root: str, version: str, after: int | None = None) -> DataFrame:
    """Writes a new version of a snapshot and commits it; earlier versions stay readable.

    A version is committed by creating the file of its number, which must not exist yet.  A writer whose rows build on an earlier
    version passes its number as ``after``: of two that build on the same one, the second gets ``VersionTaken``
    and has to begin again from the first one's rows.  Readers always find a complete version.
    """
    spark = rows.sparkSession
    number = (snapshot_number(spark, root) if after is None else after) + 1
    name = f"{version}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{root}/versions/{name}")
    path, files = _commits(spark, root)
    try:
        out = files.create(spark._jvm.org.apache.hadoop.fs.Path(path, str(number)), False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in str(error.java_exception.getClass()):
            raise VersionTaken(f"version {number} of {root} was committed by another writer") from error
        raise
    out.write(bytearray(name.encode()))
    out.close()
    return spark.read.schema(rows.schema).parquet(f"{root}/versions/{name}")


class PublishFailed(RuntimeError):
    """Raised when a required table is missing or empty; nothing of the version is visible."""


def publish_snapshot(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame | None, list[str]]],
    root: str,
    version: str,
    required: list[str],
) -> DataFrame:
    """Writes every table sorted by its key under ``root/tables/<version>/``, then the manifest.

    Returns (name, version, row_count, published).  Each table is written
    once and counted from its written copy.  The manifest that makes the
    version visible is written only when every required table exists and
    has rows; otherwise readers keep the previous version.
    """
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = {}
    for name in dict.fromkeys([*required, *tables]):
        df, key = tables.get(name, (None, []))
        if df is None:
            counts[name] = 0
            continue
        path = f"{root}/tables/{version}/{name}"
        df.repartitionByRange(n, *key).sortWithinPartitions(*key).write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    ok = all(counts[name] > 0 for name in required)
    rows = [(name, version, int(n), ok) for name, n in counts.items()]
    result = spark.createDataFrame(rows, "name string, version string, row_count bigint, published boolean")
    if ok:
        manifest = result.withColumn("published_at", F.lit(dt.datetime.now(dt.timezone.utc)))
        manifest.coalesce(1).write.mode("overwrite").json(f"{root}/manifests/version={version}")
    return result


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest version that has a manifest; its tables are complete."""
    try:
        manifests = spark.read.json(f"{root}/manifests")
    except AnalysisException:
        return None
    row = manifests.agg(F.max(F.col("version").cast("string"))).first()  # folder names are read as numbers
    return row[0] if row else None
