"""Term statistics of the article corpus: tokens, counts, IDF, forward and inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import article_text, tokens
from tidings.operators.ranking import positions_in_groups

BLOCK_SIZE = 1000

#: From this document frequency on a term counts as common; there is at most one such term for as many rows.
COMMON_DF = 500


def article_corpus(docs: DataFrame) -> DataFrame:
    """One token list per document: title then paragraphs, in text order, repeats kept."""
    text = article_text(F.col("title"), F.col("paragraphs"))
    return docs.select("url", "lang", tokens(text).alias("tokens"))


def annotate_terms(corpus: DataFrame) -> DataFrame:
    """(url, term) with tf and the document's token total; documents without tokens have no rows.

    Terms are counted within each document's sorted tokens, so a task never keeps more than one document.
    ``doc`` is a number for each document, much shorter than its url; it holds once the rows are saved.
    """
    ordered = corpus.select("url", F.monotonically_increasing_id().alias("doc"), F.size("tokens").cast("bigint").alias("n_tokens"), F.sort_array("tokens").alias("t"))
    ordered = ordered.where(F.col("n_tokens") > 0)
    # The places where a term begins; the next one tells how often it came.
    begins = F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (F.get("t", i) != F.get("t", i - 1)))
    begun = ordered.select("url", "doc", "n_tokens", "t", begins.alias("begins"))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("t")))
    counts = F.arrays_zip(F.transform("begins", lambda i: F.get("t", i)).alias("term"), F.zip_with(ends, "begins", lambda end, i: (end - i).cast("bigint")).alias("tf"))
    return begun.select("url", F.inline(counts).alias("term", "tf"), "n_tokens", "doc")


def corpus_size(corpus: DataFrame) -> int:
    """Number of documents (empty ones included); a single scalar action."""
    return corpus.count()


def term_idf(terms: DataFrame, n_docs: int) -> DataFrame:
    """df and idf = ln((N + 1) / (df + 1)) per term (partial counts combine before the shuffle)."""
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", "df", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def forward_index(terms: DataFrame, idf: DataFrame, common_df: int = COMMON_DF) -> DataFrame:
    """(url, term, tf, weight = tf * idf); terms found in every document keep weight 0.

    Terms in at least ``common_df`` documents are few but make up most rows. They are sent to the rows, which stay
    where their document is; only rows of rarer terms are shuffled to meet their IDF.
    """
    known = idf.select("term", "idf", "df")
    common, rare = known.where(F.col("df") >= common_df), known.where(F.col("df") < common_df)
    stay = terms.join(F.broadcast(common), "term")
    move = terms.join(F.broadcast(common.select("term")), "term", "left_anti").join(rare, "term")
    return stay.unionByName(move).select("url", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"), "df", "doc")


def inverted_index(forward: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each term's postings by weight descending then url, cut into blocks of ``block_size``.

    Positions come from ``positions_in_groups`` so a term found in a large
    share of documents is ranked across many tasks; each block is then one
    small group.
    """
    ranked = positions_in_groups(
        forward.select("term", "url", "weight"), ["term"], [F.col("weight").desc(), F.col("url")], "pos"
    )
    blocked = ranked.withColumn("block", ((F.col("pos") - 1) / block_size).cast("int"))
    grouped = blocked.groupBy("term", "block").agg(
        F.sort_array(F.collect_list(F.struct("pos", "url", "weight"))).alias("p"),
    )
    df = forward.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return grouped.join(df, "term").select(
        "term",
        "block",
        "df",
        F.transform("p", lambda e: F.struct(e["url"].alias("url"), e["weight"].alias("weight"))).alias("postings"),
    )


def doc_weights(forward: DataFrame, key: str = "url") -> DataFrame:
    """Per document (named by ``key``): number of distinct terms and the L2 norm of its TF-IDF vector."""
    return forward.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )
