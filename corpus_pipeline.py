"""From raw documents to token ids: language, near-duplicates, secrets, mixing, encoding.

Each stage takes the documents that the one before it kept and returns documents;
the last adds their token ids.  ``run`` applies all stages in turn and saves the
result of each in the session's shared folder, so that a lost executor never
sends the work back past the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import byte_bpe, language_id, mixing, secrets, simhash
from tidings.session import saved
from tidings.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in no learned language; the others get their predicted language.

    When no document tells its language, none can be learned, and every document with letters stays as it is.
    """
    model = language_id.fit_from_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumns({"lang": language_id.identify(spark, model, "text")["lang"], "_learned": language_id.in_learned_language(spark, model, "text")})
    return found.where("_learned").drop("_learned")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the least id, or any if none has an id.

    Rows are told apart by keys of their own, since ids can be missing or repeated.
    """
    keyed = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")), "keyed")
    groups = simhash.near_duplicates(keyed, "key", "doc.text").select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "key")
    first = keyed.select("key", order.alias("order")).join(groups, "key").groupBy("component_id").agg(F.min("order").alias("order"))
    return keyed.join(first.select("order.key"), "key", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret in a text by a mark."""
    ratios = secrets.fit_ratios(secrets.count_transitions(docs))
    return docs.withColumn("text", secrets.redacted_text(spark, ratios, "text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that domains reach their target shares of the tokens."""
    labels = read_table(spark, folder, "labels").select("doc_id", mixing.quality_domain().alias("domain"))
    whole = docs.select(F.struct("*").alias("doc"))  # out of the way of the columns that mixing adds
    weighted = saved(mixing.weigh(whole, labels, list(mixing.TARGETS), "doc.doc_id", "doc.text"), "weighted")
    mixed = mixing.mix(weighted, mixing.TARGETS).where(F.col("copies") > 0)
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds packed token ids and their number."""
    return byte_bpe.encode_documents(docs, byte_bpe.Vocabulary(spark, byte_bpe.vocabulary_path()))


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents table of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
