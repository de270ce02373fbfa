"""Dealing documents into shards with jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table.  The
key draws a fixed series of random numbers, each of which says at which number of shards the
key moves next; its shard is the last such move within the given number.  When shards are
appended, a key either stays or moves to one of the new shards.

The draws are hashes of the key and the number of the draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.ranking import positions_in_groups
from tidings.session import saved
from tidings.tables import read_table

#: Draws of a key, at most.  A key makes about ln(shards) moves; more than this many have a chance below 1e-40.
MOST_DRAWS = 128

SHARDS = 24


def jump_shard(key: str | Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards`` - 1; all null keys share one."""
    key = F.col(key) if isinstance(key, str) else key

    def draw(state: Column, number: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, number), 11) + 1) / F.lit(2.0**53)
        following = F.least(F.floor((state["next"] + 1) / chance), F.lit(shards).cast("long"))
        moved = F.struct(state["next"].alias("shard"), following.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_DRAWS))), start, draw, lambda s: s["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every document.

    ``size`` is the UTF-8 length of the text plus 8 bytes for its header, ``slot`` the document's
    gapless place in its shard by id, and ``grown_shard`` its shard if one more were appended.  Only these
    numbers are shuffled, never texts.  A null text counts as empty; rows that repeat an id share its shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(doc_id, shards).alias("shard"),
        jump_shard(doc_id, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ordered = positions_in_groups(saved(placed, "placed"), ["shard"], [F.col("doc_id"), F.col("_row")])
    return ordered.select("doc_id", "size", "text_crc32", "shard", (F.col("pos") - 1).cast("long").alias("slot"), "grown_shard")


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 24 shards; documents are dealt by key."""
    return shard_documents(read_table(spark, folder, "documents"), SHARDS).withColumn("law", F.lit("key"))
