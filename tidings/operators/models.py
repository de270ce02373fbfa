"""Learned text models: topic classifiers, category and tag taggers, topics and embeddings.

Classifiers, taggers and word vectors are tables with a row for each term, learned in one pass over
counts and applied by joining them to the terms of documents.  So every word has a weight of its own, and
vocabularies and label lists of any size stay in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import labels as label_fns
from tidings.operators.terms import annotate_terms
from tidings.session import saved

TOPIC_LABELS = ("Entertainment", "Sports", "World", "Autos", "Education", "Lifestyle")
# Spelling variants of a first category part that name the same topic label.
TOPIC_ALIASES = {"Auto": "Autos"}

#: Added to each count of a term with and without a topic.
SMOOTHING = 0.01

#: Terms seen less often than about so many times speak with less weight.
CERTAIN_COUNT = 3.0

#: Weights of terms for labels that one task holds while it scores documents, and the least number of tasks.
HELD_WEIGHTS = 12_000_000
HELD_TERMS = 2_000_000
LEAST_TASKS = 12

#: Unit vectors are kept in whole steps of this size, so that their sums don't depend on the order of rows.
VECTOR_STEP = 2.0**-20


def _terms(docs: DataFrame, key: str) -> DataFrame:
    """(key, term, n) for every document and term."""
    counted = annotate_terms(docs.select(F.col(key).alias("url"), "tokens"))
    return counted.select(F.col("url").alias(key), "term", F.col("tf").alias("n"))


def weighed(docs: DataFrame, weights: DataFrame, held_terms: int = HELD_TERMS) -> DataFrame:
    """(url, known, sums): how many tokens of a document have weights, and the sum of each weight over them.

    ``weights`` has the term first, then a column for each weight.  Terms are dealt into blocks that fit into a task, and a
    document travels once to each block, so its words never become rows.
    """
    width = len(weights.columns) - 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, terms, values = [], None, None
        for batch in batches:
            to_hold = batch.num_rows - batch["term"].null_count
            if to_hold:
                waiting.append(batch.slice(0, to_hold))
            some = batch.slice(to_hold)
            if some.num_rows and waiting:
                rows = pa.Table.from_batches(waiting)
                terms, values, waiting = rows["term"].combine_chunks(), rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, width), []
            if some.num_rows and terms is not None:
                at = pc.fill_null(pc.index_in(pc.list_flatten(some["tokens"]), value_set=terms), -1).to_numpy()
                row, at = pc.list_parent_indices(some["tokens"]).to_numpy()[at >= 0], at[at >= 0]
                sums = np.stack([np.bincount(row, values[at, i], some.num_rows) for i in range(width)], axis=1).astype(float)  # bincount gives integers if no word is known
                offsets = np.arange(0, sums.size + 1, width, dtype=np.int32)
                columns = [some["url"], pa.array(np.bincount(row, minlength=some.num_rows)), pa.ListArray.from_arrays(offsets, sums.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["url", "known", "sums"])

    blocks = max(1, -(-weights.count() // held_terms))
    shares = -(-LEAST_TASKS // blocks)
    all_blocks, all_shares = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shares))
    kind = docs.schema["url"].dataType
    held = weights.select("term", F.array(*weights.columns[1:]).alias("values"), F.lit(None).cast(kind).alias("url"), F.lit(None).cast("array<string>").alias("tokens"), F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), all_shares.alias("share"))
    asking = docs.select(F.lit(None).cast("string").alias("term"), F.lit(None).cast("array<double>").alias("values"), "url", "tokens", all_blocks.alias("block"), F.pmod(F.xxhash64("url"), F.lit(shares)).alias("share"))
    dealt = held.unionByName(asking).repartitionById(blocks * shares, (F.col("block") * shares + F.col("share")).cast("int"))
    ordered = dealt.sortWithinPartitions(F.col("term").isNull()).select("term", "values", "url", "tokens")
    return ordered.mapInArrow(add, f"url {kind.simpleString()}, known long, sums array<double>")


def topic_label(path: F.Column) -> F.Column:
    first = F.try_element_at(path, F.lit(1))
    alias = F.coalesce(*[F.when(first == k, F.lit(v)) for k, v in TOPIC_ALIASES.items()], first)
    return alias


class TopicClassifiers:
    """A yes/no model for each topic label: a table of weights by term, and one constant.

    A document's margin is the constant plus the mean weight of its known tokens.  A term weighs its corpus IDF times
    the log ratio of its shares in documents with and without the label.  The constant puts the limit between the means of
    both kinds of training documents, as many deviations from one as from the other.  A label that none or all
    of the training documents have gets a constant decision.
    """

    def __init__(self, weights: DataFrame, constants: dict[str, float]):
        self.weights, self.constants = weights, constants

    @classmethod
    def fit(cls, corpus: DataFrame, categories: DataFrame, model_root: str | None = None) -> TopicClassifiers:
        """Learns from the documents with a rule category; ``categories`` has (url, category_path)."""
        size = corpus.count()
        terms = _terms(corpus, "url")
        topics = categories.where("category_path is not null").select("url", topic_label(F.col("category_path")).alias("topic"))
        topics = saved(topics.join(corpus.select("url"), "url"), "topics")
        positives = {r["topic"]: r["n"] for r in topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
        learned_from = sum(positives.values())
        learned = [label for label in TOPIC_LABELS if 0 < positives.get(label, 0) < learned_from]

        def said(label: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("topic") == label, F.col("n"))), F.lit(0)).alias(label)

        idf = F.log((F.lit(size) + 1.0) / (F.count(F.lit(1)) + 1.0)).alias("idf")
        counted = terms.join(topics, "url", "left").groupBy("term").agg(idf, F.sum(F.when(F.col("topic").isNotNull(), F.col("n"))).alias("all"), *map(said, learned))
        counted = saved(counted.where(F.col("all").isNotNull()), "topic-counts")
        totals = counted.agg(F.count(F.lit(1)).alias("terms"), *[F.sum(c).alias(c) for c in ("all", *learned)]).first()

        def ratio(label: str) -> Column:
            unseen = SMOOTHING * totals["terms"]
            with_it = (F.col(label) + SMOOTHING) / F.lit(totals[label] + unseen)
            without = (F.col("all") - F.col(label) + SMOOTHING) / F.lit(totals["all"] - totals[label] + unseen)
            return (F.col("idf") * F.log(with_it / without)).alias(label)

        weights = saved(counted.select("term", *map(ratio, learned)), "topic-weights")
        constants = {label: 1.0 if positives.get(label, 0) else -1.0 for label in TOPIC_LABELS}
        model = cls(weights, constants)
        if learned:
            sides = model.margins(corpus.join(topics, "url", "left_semi")).join(topics, "url")
            kinds = [(F.when(F.col("topic") == label, F.col(label)), F.when(F.col("topic") != label, F.col(label))) for label in learned]
            spread = sides.agg(*[f(side) for pair in kinds for side in pair for f in (F.avg, F.stddev_pop)]).first()
            for at, label in enumerate(learned):
                yes, yes_spread, no, no_spread = spread[4 * at : 4 * at + 4]
                limit = (yes * (no_spread + 1e-9) + no * (yes_spread + 1e-9)) / (yes_spread + no_spread + 2e-9)
                constants[label] = constants[label] - round(limit, 9)
        if model_root:
            by_label = F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(label).alias("weight")) for label in learned]))
            if learned:
                weights.select("term", by_label).write.partitionBy("label").parquet(f"{model_root}/weights")
            corpus.sparkSession.createDataFrame(list(constants.items()), "label string, constant double").write.parquet(f"{model_root}/constants")
        return model

    def margins(self, corpus: DataFrame) -> DataFrame:
        """(url, one margin for each label)."""
        learned = self.weights.columns[1:]
        if not learned:
            return corpus.select("url", *[F.lit(self.constants[label]).alias(label) for label in TOPIC_LABELS])
        sums = weighed(corpus, self.weights).where("known > 0").groupBy("url")
        sums = sums.agg(*[F.round(F.sum(F.col("sums")[i]) / F.sum("known"), 9).alias(label) for i, label in enumerate(learned)])
        added = {label: F.coalesce(F.col(label), F.lit(0.0)) if label in learned else F.lit(0.0) for label in TOPIC_LABELS}
        return corpus.select("url").join(sums, "url", "left").select("url", *[(F.lit(self.constants[label]) + added[label]).alias(label) for label in TOPIC_LABELS])

    def score(self, corpus: DataFrame) -> DataFrame:
        """(url, label, margin, yes) for every document and label."""
        margins = F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(label).alias("margin")) for label in TOPIC_LABELS]))
        return self.margins(corpus).select("url", margins).withColumn("yes", F.col("margin") > 0)

    def labels(self, corpus: DataFrame) -> DataFrame:
        """(url, model_categories): the labels a document's classifiers said yes to, sorted."""
        said = F.array_compact(F.array(*[F.when(F.col(label) > 0, F.lit(label)) for label in sorted(TOPIC_LABELS)]))
        return self.margins(corpus).select("url", said.alias("model_categories"))


def learn_labels(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """(term, label, weight): how strongly a term speaks for a label, saved at ``path``.

    ``docs`` has (url, tokens), ``labels`` (url, label).  A term divides its weight among the labels of its documents.  It weighs
    more the further their shares are from those in all documents, and less if it was hardly ever seen.  The empty term
    stands for documents without evidence and has the labels' shares in all documents.
    """
    counts = saved(_terms(docs, "url").join(labels, "url").groupBy("term", "label").agg(F.sum("n").alias("n")), "label-counts")
    priors = counts.groupBy("label").agg(F.sum("n").alias("of_label"))
    total = float(priors.agg(F.sum("of_label")).first()[0] or 1)
    by_term = counts.join(priors, "label").join(counts.groupBy("term").agg(F.sum("n").alias("of_term")), "term")
    by_term = by_term.select("term", "label", (F.col("n") / F.col("of_term")).alias("share"), (F.col("of_label") / total).alias("prior"), "of_term")
    told = F.sum(F.col("share") * F.log(F.col("share") / F.col("prior"))) * F.first("of_term") / (F.first("of_term") + CERTAIN_COUNT)
    strength = by_term.groupBy("term").agg(F.round(told, 9).alias("told"))
    weights = by_term.join(strength, "term").select("term", "label", (F.col("share") * F.col("told")).alias("weight"))
    weights.where("weight > 0").unionByName(priors.select(F.lit("").alias("term"), "label", (F.col("of_label") / total).alias("weight"))).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class _HeldLabels:
    """Weights of terms for a block of labels, to score documents against."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.terms = rows["term"].combine_chunks()
        self.sizes = pc.list_value_length(rows["names"]).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.weights = np.concatenate([c.flatten().to_numpy() for c in rows["values"].chunks])
        names = [c.flatten() for c in rows["names"].chunks]
        labels = pc.unique(pa.chunked_array(names))
        self.labels = labels.take(pc.sort_indices(labels))
        self.codes = np.concatenate([pc.index_in(c, value_set=self.labels).to_numpy() for c in names])

    def best(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """(key, total, names, values): the sum of a document's scores for these labels, and the ``k`` greatest."""
        at = pc.fill_null(pc.index_in(batch["names"].flatten(), value_set=self.terms), -1).to_numpy()
        counts, ends = batch["values"].flatten().to_numpy(), np.cumsum(pc.list_value_length(batch["names"]).to_numpy())
        totals, found, scores = np.zeros(batch.num_rows), [], []
        for row, (start, end) in enumerate(zip([0, *ends], ends)):
            known = at[start:end] >= 0
            terms, n = at[start:end][known], counts[start:end][known]
            sizes = self.sizes[terms]
            entries = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
            sums = np.bincount(self.codes[entries], self.weights[entries] * np.repeat(n, sizes), len(self.labels))
            told = np.flatnonzero(sums)
            sums = np.round(sums[told], 12)
            # Labels are in order, and a stable sort keeps it among equal scores.
            first = np.argsort(-sums, kind="stable")[:k]
            totals[row] = sums.sum()
            found.append(told[first])
            scores.append(sums[first])
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        names = pa.ListArray.from_arrays(offsets, self.labels.take(pa.array(np.concatenate(found))))
        columns = [batch["key"], pa.array(totals), names, pa.ListArray.from_arrays(offsets, np.concatenate(scores))]
        told = pa.RecordBatch.from_arrays(columns, names=["key", "total", "names", "values"])
        return told.filter(pa.array(np.diff(offsets) > 0))


def top_labels(terms: DataFrame, weights: DataFrame, k: int, key: str, held_weights: int = HELD_WEIGHTS) -> DataFrame:
    """(key, top): the ``k`` most probable (label, prob) by the terms (key, term, n); a document's probabilities over all labels sum to 1.

    Labels are dealt into blocks whose weights fit into a task.  A document travels once to each block and
    comes back with its best labels there, so a score for each word and label is never a row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], None
        for batch in batches:
            to_hold = len(batch) - batch["term"].null_count
            if to_hold:
                waiting.append(batch.slice(0, to_hold))
            if to_hold < len(batch) and (held or waiting):
                held = held or _HeldLabels(waiting)
                waiting = []
                yield held.best(batch.slice(to_hold), k)

    blocks = max(1, -(-weights.count() // held_weights))
    shares = -(-LEAST_TASKS // blocks)
    kind = terms.schema[key].dataType
    block = F.pmod(F.xxhash64("label"), F.lit(blocks)).alias("block")
    packed = weights.groupBy("term", block).agg(F.collect_list(F.struct("label", "weight")).alias("e"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    held = packed.select("block", everywhere, F.lit(None).cast(kind).alias("key"), "term", F.col("e.label").alias("names"), F.col("e.weight").alias("values"))
    docs = terms.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term", F.col("n").cast("double").alias("n")))).alias("e"))
    asking = docs.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64(key), F.lit(shares)).cast("int").alias("share"),
        F.col(key).alias("key"), F.lit(None).cast("string").alias("term"), F.col("e.term").alias("names"), F.col("e.n").alias("values"),
    )
    cell = (F.col("block") * shares + F.col("share")).cast("int")
    dealt = held.unionByName(asking).repartitionById(blocks * shares, cell).sortWithinPartitions(F.col("term").isNull())
    best = dealt.select("key", "term", "names", "values").mapInArrow(score, f"key {kind.simpleString()}, total double, names array<string>, values array<double>").withColumnRenamed("key", key)
    merged = F.array_sort(F.flatten(F.collect_list(F.zip_with("values", "names", lambda s, label: F.struct((-s).alias("s"), label.alias("label"))))))
    found = best.groupBy(key).agg(F.sum("total").alias("total"), merged.alias("all"))
    return found.select(key, F.transform(F.slice("all", 1, k), lambda e: F.struct(e["label"].alias("label"), (-e["s"] / F.col("total")).alias("prob"))).alias("top"))


def usual_labels(weights: DataFrame, k: int) -> DataFrame:
    """One row (usual): the ``k`` labels most frequent in all documents, for those without evidence."""
    shares = weights.where("term = ''").select("label", F.round("weight", 12).alias("s"))
    total = shares.agg(F.sum("s")).first()[0] or 1.0
    first = shares.orderBy(F.col("s").desc(), "label").limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("s")).alias("s"), "label")))
    return first.agg(F.transform(ordered, lambda e: F.struct(e["label"].alias("label"), (-e["s"] / F.lit(total)).alias("prob"))).alias("usual"))


class Taggers:
    """The weight tables of the category and the tag model."""

    def __init__(self, categories: DataFrame, tags: DataFrame):
        self.categories, self.tags = categories, tags

    @classmethod
    def fit(cls, docs: DataFrame, categories: DataFrame, selected_tags: DataFrame, model_root: str) -> Taggers:
        """Category model from rule paths (joined by ':'); tag model from the selected tags.  Both are saved below ``model_root``."""
        paths = categories.where("category_path is not null").select("url", F.array_join("category_path", ":").alias("label"))
        tags = selected_tags.select("url", F.explode("tags").alias("label"))
        return cls(learn_labels(docs, paths, f"{model_root}/category"), learn_labels(docs, tags, f"{model_root}/tag"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Adds categories (top 5, trimmed) and tags (top 200, trimmed with ``title``) to docs with tokens."""
        keyed = saved(docs.drop("categories", "tags").withColumn("_row", F.monotonically_increasing_id()), "to-tag")
        terms = saved(_terms(keyed, "_row"), "terms-to-tag")
        titles = keyed.select("_row", F.coalesce("title", F.lit("")).alias("title"))

        def chosen(weights: DataFrame, k: int, select: Callable[[Column], Column], name: str) -> DataFrame:
            """(_row, name): trimmed here, so that the long lists of labels are neither written nor joined again."""
            top = titles.join(top_labels(terms, weights, k, "_row"), "_row", "left").crossJoin(F.broadcast(usual_labels(weights, k)))
            # Exploding a single list makes it a column of its own; otherwise it is worked out again for each label.
            top = top.select("_row", "title", F.explode(F.array(F.coalesce("top", "usual"))).alias("top"))
            return saved(top.select("_row", select(F.col("top")).alias(name)), "chosen-labels")

        categories = chosen(self.categories, label_fns.CATEGORY_TOP, label_fns.select_categories, "categories")
        tags = chosen(self.tags, label_fns.TAG_TOP, lambda top: label_fns.select_tags(top, F.col("title")), "tags")
        return keyed.join(categories, "_row", "left").join(tags, "_row", "left").drop("_row")


def tag_documents(
    corpus: DataFrame, titles: DataFrame, categories: DataFrame, selected_tags: DataFrame, model_root: str
) -> DataFrame:
    """(url, categories, tags): fitted category and tag models, trimmed by the selection rules.

    ``categories`` has (url, category_path); ``selected_tags`` has (url, tags).
    """
    docs = corpus.join(titles, "url", "left")
    taggers = Taggers.fit(docs, categories, selected_tags, model_root)
    return taggers.apply(docs).select("url", "categories", "tags")


@lru_cache(200_000)
def _signs(term: str, dim: int, seed: int) -> np.ndarray:
    """A fixed random direction for a term: +1 or -1 in each of ``dim`` places."""
    bits = b"".join(blake2b(f"{seed}:{part}:{term}".encode()).digest() for part in range(-(-dim // 512)))
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=dim).astype(np.int8) * 2 - 1


def _drawn_directions(tokens: Column | str, dim: int, seed: int) -> Column:
    """The unit vector of the sum of a document's term directions, in steps; all zero without tokens."""

    @F.arrow_udf("array<int>")
    def project(column: pa.Array) -> pa.Array:
        def rows():
            for words in column:
                total = np.zeros(dim)
                for word in words.as_py() or []:
                    total += _signs(word, dim, seed)
                yield np.rint(total / max(np.linalg.norm(total), 1e-9) / VECTOR_STEP).astype(np.int32)

        return pa.array(rows(), pa.list_(pa.int32()))

    return project.asNondeterministic()(tokens)


def word_vectors(corpus: DataFrame, dim: int, seed: int) -> DataFrame:
    """(term, vector): unit vectors of terms, in steps, close for terms that occur in the same documents.

    They are the table of co-occurrences, less what chance would give, projected to ``dim`` random directions. The table itself, as
    wide as the vocabulary, is never built: documents are projected first, and a term adds up those it occurs in.
    """
    projected = saved(corpus.select("url", "tokens", _drawn_directions("tokens", dim, seed).alias("d")), "projected-documents")
    middle = projected.agg(*[F.avg(F.col("d")[i]) for i in range(dim)]).first()
    terms = projected.select(F.explode(F.array_distinct("tokens")).alias("term"), "d")
    sums = terms.groupBy("term").agg(F.count(F.lit(1)).alias("docs"), *[F.sum(F.col("d")[i]).alias(f"d{i}") for i in range(dim)])
    centred = F.array(*[F.col(f"d{i}") - F.col("docs") * F.lit(float(middle[i] or 0)) for i in range(dim)])
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    named = sums.select("term", centred.alias("v")).withColumn("length", F.greatest(length, F.lit(1e-9)))
    return named.select("term", F.transform("v", lambda x: F.rint(x / F.col("length") / VECTOR_STEP).cast("int")).alias("vector"))


def doc_embeddings(corpus: DataFrame, dim: int, seed: int, model_path: str | None = None) -> DataFrame:
    """(url, embedding): the mean vector of each document's tokens; null for one without tokens.

    The word vectors are a table, saved at ``model_path`` if given.
    """
    vectors = word_vectors(corpus, dim, seed)
    if model_path:
        vectors.write.parquet(model_path)
        vectors = corpus.sparkSession.read.parquet(model_path)
    else:
        vectors = saved(vectors, "word-vectors")
    sums = _terms(corpus, "url").join(vectors, "term").groupBy("url")
    sums = sums.agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col("vector")[i]).alias(f"d{i}") for i in range(dim)])
    means = sums.select("url", F.array(*[F.col(f"d{i}") * F.lit(VECTOR_STEP) / F.col("n") for i in range(dim)]).alias("embedding"))
    return corpus.select("url").join(means, "url", "left")
