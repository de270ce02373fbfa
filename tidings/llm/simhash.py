"""Near-duplicate documents by SimHash, with pivot distance tables.

A document's fingerprint has 64 bits: a bit is set when it is set in over half of
the hashes of the document's word shingles.  Documents whose fingerprints differ
in few bits are linked, and every document gets the least id it can reach.

Equal fingerprints are first reduced to one.  Every remaining fingerprint carries a table of
its Hamming distances to a set of reference fingerprints.  By the triangle inequality, two
fingerprints within ``distance`` bits differ by no more than that in any entry, so a larger
difference discards a pair; only survivors are compared bit by bit.  So that
pairs don't have to be formed across the whole corpus, fingerprints meet only where enough of their bits agree:
cut into ``distance`` + 2 blocks, a pair within that distance has at least two equal blocks.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.operators.graph import connected_components
from tidings.session import saved
from tidings.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42

#: Reference fingerprints, spread over all bits by hashing their numbers.
REFERENCES = [xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(16)]

#: Words that are hashed at once; a memory bound that never changes a result.
CHUNK_WORDS = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text: 0 for one without words; a shorter text is a single shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, shingles, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, shingles) + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = [0, *(ends[: len(part) - size] + 1).tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as the signed 64-bit integer with the same bits."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in each(texts)], np.uint64).view(np.int64))

    return compute.asNondeterministic()(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(src, dst): all pairs of different fingerprints within ``distance`` bits; input is one column ``fp`` without repeats."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    table = F.transform(F.array(*[F.lit(_signed(r)) for r in REFERENCES]), lambda r: F.bit_count(F.col("fp").bitwiseXOR(r)).cast("byte"))
    dealt = fingerprints.select("fp", table.alias("distances")).select(
        "fp", "distances", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "bits")
    )
    a, b = dealt.alias("a"), dealt.alias("b")
    near = F.forall(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y) <= distance), lambda ok: ok)
    exact = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance
    met = (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
    return a.join(b, met & near & exact).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every row: the least id among all documents reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other; a
    group in which every id is null has a null component.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fp")), "fingerprints")
    least = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(links(least.select("fp"), distance)).select(F.col("node").alias("fp"), "component")
    joined = least.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(joined.join(named, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def run_link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
