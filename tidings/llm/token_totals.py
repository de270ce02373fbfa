"""Token totals by source, language and tokenizer version, kept up to date by changes.

Documents come, go and are counted anew.  Each change adds a signed amount to the
totals of its group, so totals never need a recount of the corpus: an insert adds a document
and its tokens, a delete takes them away, and a revised count adds the difference.

Changes arrive in batches.  A batch is summed by group and saved under a new name, and then a marker
named after the batch puts those sums in force in one step.  A batch that comes again finds its marker and
changes nothing; one that failed before its marker left nothing in force.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, n_documents long, n_tokens long, attempt string"


def signed_sums(changes: DataFrame) -> DataFrame:
    """(source, lang, tokenizer, n_documents, n_tokens): what a batch of changes adds to each group.

    ``changes`` has ``change`` (insert, delete or revise), the group columns, ``n_tokens`` and, for a revision,
    ``old_tokens``.  Null counts are 0, null group columns form groups of their own, and other kinds of changes add nothing.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    count, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    tokens = F.when(F.col("change") == "revise", count - old).otherwise(sign * count)
    return changes.groupBy(*GROUP).agg(F.sum(sign).cast("long").alias("n_documents"), F.sum(tokens).cast("long").alias("n_tokens"))


class TokenTotals:
    """Totals kept in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        for part in ("sums", "commits", "pending"):
            self._files.mkdirs(self._path(f"{self.folder}/{part}"))

    def _path(self, name: str):
        return self._hadoop.Path(name)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of changes; returns False, and does nothing, if that batch is already in."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        marker = self._path(f"{self.folder}/commits/{batch}")
        if self._files.exists(marker):
            return False
        attempt = uuid.uuid4().hex
        signed_sums(changes).coalesce(1).write.parquet(f"{self.folder}/sums/attempt={attempt}")
        pending = self._path(f"{self.folder}/pending/{attempt}")
        out = self._files.create(pending, False)
        out.write(bytearray(attempt.encode()))
        out.close()
        return not self._files.exists(marker) and self._files.rename(pending, marker)

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, n_documents, n_tokens) over all batches in force; groups without documents are left out."""
        sums = self.spark.read.schema(_SUMS).parquet(f"{self.folder}/sums")
        in_force = self.spark.read.text(f"{self.folder}/commits").withColumnRenamed("value", "attempt")
        added = sums.join(in_force, "attempt").groupBy(*GROUP)
        return added.agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where(F.col("n_documents") != 0)
