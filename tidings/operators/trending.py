"""Trending lists: the current entries of every list, and the articles that mention them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import strip_ascii, tokens
from tidings.operators.ranking import partitions_of, positions_in_groups, top_k_per_group
from tidings.session import saved

NEWEST = 10

#: Entries that one task looks for at a time.
HELD_ENTRIES = 1_000_000


def current_lists(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(list, rank, entry): every list as last downloaded up to ``as_of``, hottest entry first.

    A list that is missing from the newest download keeps the lines of its own last one.  Entries lose
    surrounding white space, blank ones are dropped, and an entry that a list repeats keeps its hottest place.
    """
    known = lines.where(F.col("snapshot_at") <= F.lit(as_of))
    newest = known.groupBy("list").agg(F.max("snapshot_at").alias("snapshot_at"))
    entries = known.join(newest, ["list", "snapshot_at"]).select("list", "line_no", strip_ascii(F.col("line")).alias("entry"))
    places = entries.where(F.col("entry") != "").groupBy("list", "entry").agg(F.min("line_no").alias("line_no"))
    return positions_in_groups(places, ["list"], [F.col("line_no"), F.col("entry")], "rank").select("list", "rank", "entry")


class _Phrases:
    """Runs of tokens as a tree: for each depth its steps in order, and the row of the run that ends there, or -1."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.entries, words = rows["entries"].combine_chunks(), rows["words"].combine_chunks()
        self.terms = pc.unique(words.flatten())
        codes, sizes = pc.index_in(words.flatten(), value_set=self.terms).to_numpy(), pc.list_value_length(words).to_numpy()
        starts, node, self.depths = np.cumsum(sizes) - sizes, np.zeros(len(words), np.int64), []
        for depth in range(sizes.max()):
            longer = np.flatnonzero(sizes > depth)
            steps, node[longer] = np.unique(node[longer] * len(self.terms) + codes[starts[longer] + depth], return_inverse=True)
            ends, ended = np.full(len(steps), -1), np.flatnonzero(sizes == depth + 1)
            ends[node[ended]] = ended
            self.depths.append((steps, ends))

    def found(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """(entries, url) for every run that a document holds."""
        # The last place belongs to no document and ends every run.
        row = np.append(pc.list_parent_indices(docs["words"]).to_numpy(), -1)
        code = np.append(pc.fill_null(pc.index_in(pc.list_flatten(docs["words"]), value_set=self.terms), -1).to_numpy(), -1)
        start = np.flatnonzero(code >= 0)
        node, pairs = np.zeros(len(start), np.int64), []
        for depth, (steps, ends) in enumerate(self.depths):
            step = node * len(self.terms) + code[start + depth]
            node = np.minimum(np.searchsorted(steps, step), len(steps) - 1)
            goes_on = (code[start + depth] >= 0) & (row[start + depth] == row[start]) & (steps[node] == step)
            start, node = start[goes_on], node[goes_on]
            ended = ends[node] >= 0
            pairs.append(row[start[ended]] * np.int64(len(self.entries)) + ends[node[ended]])
        doc, phrase = np.divmod(np.unique(np.concatenate(pairs)), len(self.entries))
        return pa.RecordBatch.from_arrays([self.entries.take(pa.array(phrase)), docs["url"].take(pa.array(doc))], names=["entries", "url"])


def _find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First come the phrases to hold, then the documents to look through."""
    waiting, held = [], None
    for batch in batches:
        to_hold = batch.num_rows - batch["entries"].null_count
        if to_hold:
            waiting.append(batch.slice(0, to_hold))
        if to_hold < batch.num_rows and (held or waiting):
            held = held or _Phrases(waiting)
            waiting = []
            yield held.found(batch.slice(to_hold))


def mentions(entries: DataFrame, corpus: DataFrame, held_entries: int = HELD_ENTRIES) -> DataFrame:
    """(entry, url): documents of ``corpus`` whose tokens hold all tokens of an entry as one unbroken run.

    A task looks for many entries at once while it reads a document, so only mentions become rows,
    never an entry and a document that merely share a word.
    """
    phrases = entries.select("entry").distinct().withColumn("words", tokens(F.col("entry"))).where(F.size("words") > 0)
    phrases = saved(phrases.groupBy("words").agg(F.collect_list("entry").alias("entries")), "phrases")
    blocks, shares = max(1, -(-phrases.count() // held_entries)), partitions_of(corpus)
    all_shares, all_blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shares, blocks))
    held = phrases.select("entries", "words", F.lit(None).cast("string").alias("url"), F.pmod(F.xxhash64("words"), F.lit(blocks)).alias("block"), all_shares.alias("share"))
    asking = corpus.where("url is not null").select(
        F.lit(None).cast("array<string>").alias("entries"), F.col("tokens").alias("words"), "url", all_blocks.alias("block"), F.pmod(F.xxhash64("url"), F.lit(shares)).alias("share")
    )
    dealt = held.unionByName(asking).repartitionById(blocks * shares, (F.col("block") * shares + F.col("share")).cast("int"))
    ordered = dealt.sortWithinPartitions(F.col("entries").isNull()).select("entries", "words", "url")
    return ordered.mapInArrow(_find_phrases, "entries array<string>, url string").select(F.explode("entries").alias("entry"), "url")


def entry_articles(lists: DataFrame, docs: DataFrame, corpus: DataFrame, newest: int = NEWEST) -> DataFrame:
    """For each list entry, how many articles mention it, and the newest of them.

    An entry that no article mentions has one row with ``doc_rank`` 0 and no url.
    """
    found = saved(mentions(lists, corpus).join(docs.select("url", "fetched_at"), "url"), "mentions")
    counts = found.groupBy("entry").agg(F.count(F.lit(1)).alias("n_articles"))
    latest = top_k_per_group(found, ["entry"], [F.desc("fetched_at"), F.col("url")], newest, "doc_rank")
    listed = lists.join(counts.join(latest, "entry"), "entry", "left")
    none = F.lit(0)
    return listed.select(
        "list", "rank", "entry", F.coalesce("n_articles", none).cast("long").alias("n_articles"),
        F.coalesce("doc_rank", none).cast("int").alias("doc_rank"), "url", "fetched_at",
    )
