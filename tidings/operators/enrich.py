"""Document enrichment: publisher by domain or URL prefix, categories from site evidence.

Rules are small, so they are joined by broadcast (after a size check).
Longest-match lookups never compare every rule with every URL: a domain
rule is found by exploding the host's dot-boundary suffixes, and a prefix
rule by cutting the URL at each distinct rule length, both followed by an
equi-join.  The per-URL pick after the explode is grouped by URL, which
the inputs are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import ASCII_SPACE, article_text, schemeless_lower_host, strip_ascii, tokens, url_host, url_with_lower_host
from tidings.sources.rules import RuleSet, as_rule_set, split_path

HANDLER_ORDER = ("inlink", "site_label", "crumbs", "url_prefix")


def host_suffixes(host: Column) -> Column:
    """'a.b.example' -> ['a.b.example', 'b.example', 'example']."""
    parts = F.split(host, r"\.")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."))


def _level(value: Column) -> Column:
    return F.try_element_at(value, F.lit(3)).try_cast("int")


def publisher_by_domain(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, host, rule_domain, publisher, level) by the longest dot-boundary domain rule."""
    rules = as_rule_set(rules)
    domain_rules = rules.small(
        rules.of("publisher_domain").select(
            F.col("key1").alias("rule_domain"), F.try_element_at("value", F.lit(1)).alias("publisher"), _level(F.col("value")).alias("level")
        )
    )
    hosts = urls.select("url").distinct().withColumn("host", url_host(F.col("url")))
    cands = hosts.select("url", "host", F.explode(host_suffixes(F.col("host"))).alias("rule_domain"))
    hits = cands.join(domain_rules, "rule_domain").groupBy("url").agg(
        F.max_by(F.struct("rule_domain", "publisher", "level"), F.length("rule_domain")).alias("m")
    )
    return hosts.join(hits, "url", "left").select("url", "host", "m.rule_domain", "m.publisher", "m.level")


def _longest_prefix(keyed: DataFrame, text: Column, prefix_rules: DataFrame, value_cols: list[str], rules) -> DataFrame:
    """Longest rule prefix of ``text`` per url: cut at every distinct rule length, then equi-join."""
    lengths = [r[0] for r in prefix_rules.select(F.length("prefix")).distinct().collect()]
    sizes = F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>")
    with_text = keyed.select("url", text.alias("_t"))
    cuts = F.transform(sizes, lambda n: F.when(F.length("_t") >= n, F.substring(F.col("_t"), F.lit(1), n)))
    cands = with_text.select("url", F.explode(cuts).alias("prefix")).where(F.col("prefix").isNotNull())
    return cands.join(rules.small(prefix_rules), "prefix").groupBy("url").agg(
        F.max_by(F.struct("prefix", *value_cols), F.length("prefix")).alias("m")
    )


def publisher_by_prefix(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule_prefix, publisher, level) by the longest URL-prefix rule, scheme included."""
    rules = as_rule_set(rules)
    prefix_rules = rules.of("publisher_prefix").select(
        F.col("key1").alias("prefix"), F.try_element_at("value", F.lit(1)).alias("publisher"), _level(F.col("value")).alias("level")
    )
    distinct = urls.select("url").distinct()
    hits = _longest_prefix(distinct, url_with_lower_host(F.col("url")), prefix_rules, ["publisher", "level"], rules)
    return distinct.join(hits, "url", "left").select(
        "url", F.col("m.prefix").alias("rule_prefix"), "m.publisher", "m.level"
    )


def publisher(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, publisher, publisher_level): the prefix rule when it matches, else the domain rule."""
    rules = as_rule_set(rules)
    by_prefix = publisher_by_prefix(urls, rules)
    by_domain = publisher_by_domain(urls, rules)
    prefix_hit = F.col("p.rule_prefix").isNotNull()
    return by_domain.alias("d").join(by_prefix.alias("p"), "url").select(
        "url",
        F.when(prefix_hit, F.col("p.publisher")).otherwise(F.col("d.publisher")).alias("publisher"),
        F.when(prefix_hit, F.col("p.level")).otherwise(F.col("d.level")).alias("publisher_level"),
    )


def clean_title(title: Column) -> Column:
    return strip_ascii(title)


def clean_paragraphs(paragraphs: Column) -> Column:
    """Drop null, empty and all-blank paragraphs; null becomes an empty array."""
    return F.filter(
        F.coalesce(paragraphs, F.array().cast("array<string>")),
        lambda p: p.isNotNull() & (F.btrim(p, F.lit(ASCII_SPACE)) != ""),
    )


def convert_crawl_docs(decoded_crawl: DataFrame, rules: DataFrame) -> DataFrame:
    """Composite documents: host, cleaned title and paragraphs, language and publisher."""
    rules = as_rule_set(rules)
    pubs = publisher(decoded_crawl, rules)
    base = decoded_crawl.select(
        "url",
        url_host(F.col("url")).alias("host"),
        "global_id",
        clean_title(F.col("title")).alias("title"),
        clean_paragraphs(F.col("paragraphs")).alias("paragraphs"),
        "lang",
        "fetched_at",
    )
    return base.join(pubs, "url", "left").select(
        "url", "host", "global_id", "title", "paragraphs", "lang", "publisher", "publisher_level", "fetched_at"
    )


def category_by_inlink(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, inlink_url, category_path) for documents with an inlink."""
    rules = as_rule_set(rules)
    inlink_rules = rules.small(
        rules.of("category_inlink").select(
            F.col("key1").alias("host"), F.col("key2").alias("link"), split_path(F.try_element_at("value", F.lit(1))).alias("category_path")
        )
    )
    linked = docs.where(F.col("inlink_url").isNotNull()).select(
        "url", "inlink_url", url_host(F.col("url")).alias("host"), url_with_lower_host(F.col("inlink_url")).alias("link")
    )
    return linked.join(inlink_rules, ["host", "link"], "left").select("url", "inlink_url", "category_path")


def category_by_site_label(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, site_label, category_path) for documents with a site label."""
    rules = as_rule_set(rules)
    label_rules = rules.small(
        rules.of("category_site_label").select(
            F.col("key1").alias("host"), F.col("key2").alias("label"), split_path(F.try_element_at("value", F.lit(1))).alias("category_path")
        )
    )
    labelled = docs.where(F.col("site_label").isNotNull()).select(
        "url", "site_label", url_host(F.col("url")).alias("host"), strip_ascii(F.col("site_label")).alias("label")
    )
    return labelled.join(label_rules, ["host", "label"], "left").select("url", "site_label", "category_path")


def category_by_breadcrumb(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, matched_crumbs, category_path): the longest run of leading crumbs with a rule."""
    rules = as_rule_set(rules)
    crumb_rules = rules.small(
        rules.of("category_crumbs").select(
            F.col("key1").alias("host"), F.col("key2").alias("crumbs"), split_path(F.try_element_at("value", F.lit(1))).alias("category_path")
        )
    )
    trails = docs.where(F.col("breadcrumbs").isNotNull() & (F.size("breadcrumbs") > 0)).select(
        "url", url_host(F.col("url")).alias("host"), F.transform("breadcrumbs", lambda c: strip_ascii(c)).alias("trail")
    )
    cands = trails.select(
        "url", "host", F.posexplode(F.transform("trail", lambda _c, i: F.array_join(F.slice("trail", 1, i + 1), ","))).alias("k", "crumbs")
    )
    hits = cands.join(crumb_rules, ["host", "crumbs"]).groupBy("url").agg(
        F.max_by(F.struct("crumbs", "category_path"), "k").alias("m")
    )
    return trails.select("url").join(hits, "url", "left").select(
        "url", F.col("m.crumbs").alias("matched_crumbs"), F.col("m.category_path").alias("category_path")
    )


def category_by_url_prefix(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule_prefix, category_path) by the longest scheme-less prefix rule."""
    rules = as_rule_set(rules)
    prefix_rules = rules.of("category_url_prefix").select(
        F.col("key1").alias("prefix"), split_path(F.try_element_at("value", F.lit(1))).alias("category_path")
    )
    distinct = urls.select("url").distinct()
    hits = _longest_prefix(distinct, schemeless_lower_host(F.col("url")), prefix_rules, ["category_path"], rules)
    return distinct.join(hits, "url", "left").select(
        "url", F.col("m.prefix").alias("rule_prefix"), F.col("m.category_path").alias("category_path")
    )


def _candidates(rules: RuleSet) -> Column:
    """All rule keys that could apply to a document, as (file, key1, key2, weight); of those with a rule, the heaviest wins."""
    host = url_host(F.col("url"))

    def key(file: str, key1: Column, key2: Column, weight: Column) -> Column:
        return F.struct(F.lit(file).alias("file"), key1.alias("key1"), key2.alias("key2"), weight.cast("int").alias("weight"))

    def prefixes(file: str, text: Column) -> Column:
        sizes = F.array(*[F.lit(n) for n in rules.prefix_lengths(file)]).cast("array<int>")
        return F.transform(F.filter(sizes, lambda n: F.length(text) >= n), lambda n: key(file, F.substring(text, F.lit(1), n), F.lit(""), n))

    trail = F.transform(F.coalesce("breadcrumbs", F.array().cast("array<string>")), lambda c: strip_ascii(c))
    return F.concat(
        F.transform(host_suffixes(host), lambda d: key("publisher_domain", d, F.lit(""), F.length(d))),
        prefixes("publisher_prefix", url_with_lower_host(F.col("url"))),
        F.array(
            key("category_inlink", host, url_with_lower_host(F.col("inlink_url")), F.lit(1)),
            key("category_site_label", host, strip_ascii(F.col("site_label")), F.lit(1)),
        ),
        F.transform(trail, lambda _c, i: key("category_crumbs", host, F.array_join(F.slice(trail, 1, i + 1), ","), i + 1)),
        prefixes("category_url_prefix", schemeless_lower_host(F.col("url"))),
    )


def apply_rules(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, publisher, publisher_level, category_path, category_origin) of every document, in one pass over them.

    Each document lists the keys of all rules that could apply to it; one join with the rules keeps those that
    exist, and one grouping by url picks the publisher (a prefix rule before a domain rule) and the category (the
    first handler that matches); among rules of one kind the longest match wins.
    """
    rules = as_rule_set(rules)
    kinds = ["publisher_domain", "publisher_prefix", *[f"category_{n}" for n in reversed(HANDLER_ORDER)]]
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("file"))
    known = rules.table.where(F.col("file").isin(kinds)).select("file", "key1", F.coalesce("key2", F.lit("")).alias("key2"), "value")
    hits = docs.select("url", F.inline(_candidates(rules))).join(rules.small(known), ["file", "key1", "key2"])
    publishes, order = F.col("file").startswith("publisher"), F.struct(rank, "weight")
    won = hits.groupBy("url").agg(
        F.max_by("value", F.when(publishes, order)).alias("p"), F.max_by(F.struct("file", "value"), F.when(~publishes, order)).alias("c")
    )
    return docs.select("url").join(won, "url", "left").select(
        "url",
        F.try_element_at("p", F.lit(1)).alias("publisher"),
        _level(F.col("p")).alias("publisher_level"),
        split_path(F.try_element_at("c.value", F.lit(1))).alias("category_path"),
        F.replace("c.file", F.lit("category_"), F.lit("")).alias("category_origin"),
    )


def rule_usage(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(file, key1, key2, line_no, n_matched, n_decides) of every publisher and category rule.

    A rule matches a document when it is the longest match of its own file, and decides it when no
    file that goes first has a match.  Rules without documents have zeros.
    """
    rules = as_rule_set(rules)
    # Files that go first come first, publishers and categories apart.
    orders = [["publisher_prefix", "publisher_domain"], [f"category_{n}" for n in HANDLER_ORDER]]
    files = [file for order in orders for file in order]
    known = rules.table.where(F.col("file").isin(files)).select("file", "key1", F.coalesce("key2", F.lit("")).alias("key2"))
    hits = docs.select("url", F.inline(_candidates(rules))).join(rules.small(known), ["file", "key1", "key2"])
    rule = F.struct("file", "key1", "key2")
    won = hits.groupBy("url").agg(*[F.max_by(rule, F.when(F.col("file") == f, F.col("weight"))).alias(f) for f in files])
    winners = []
    for order in orders:
        first = F.coalesce(*order)
        winners += [F.when(F.col(f).isNotNull(), F.struct(F.col(f).alias("rule"), (first["file"] == f).alias("decides"))) for f in order]
    used = won.select(F.inline(F.array_compact(F.array(*winners)))).groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_matched"), F.count_if("decides").alias("n_decides")
    )
    every = rules.table.where(F.col("file").isin(files)).withColumn("rule", F.struct("file", "key1", F.coalesce("key2", F.lit("")).alias("key2")))
    none = F.lit(0).cast("long")
    return every.join(used, "rule", "left").select(
        "file", "key1", "key2", "line_no", F.coalesce("n_matched", none).alias("n_matched"), F.coalesce("n_decides", none).alias("n_decides")
    )


def rule_categories(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, category_path, category_origin): the first handler that matches, in handler order."""
    return apply_rules(docs, rules).select("url", "category_path", "category_origin")


def expand_categories(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``extra_categories``: paths of the expansion rules whose category and keyword a document has, sorted.

    ``docs`` has ``title``, ``paragraphs`` and ``category_path``.  Keywords are looked up in the
    document's own tokens, so no term leaves its row.
    """
    rules = as_rule_set(rules)
    expansions = rules.of("category_expand").select(
        F.col("key1").alias("_joined"),
        F.struct(
            F.lower("key2").alias("term"),
            F.transform(F.split(F.try_element_at("value", F.lit(1)), ","), lambda p: F.trim(p)).alias("extra"),
        ).alias("rule"),
    ).groupBy("_joined").agg(F.collect_list("rule").alias("_rules"))
    joined = docs.withColumn("_joined", F.array_join("category_path", ":")).join(rules.small(expansions), "_joined", "left")
    words = tokens(article_text(F.col("title"), F.col("paragraphs")))
    # Binding the tokens to a variable works them out once for all rules.
    applied = F.transform(F.array(words), lambda w: F.filter("_rules", lambda r: F.array_contains(w, r["term"])))
    extra = F.flatten(F.transform(F.flatten(applied), lambda r: r["extra"]))
    none = F.array().cast("array<string>")
    return joined.withColumn(
        "extra_categories", F.when(F.col("_rules").isNotNull(), F.array_sort(F.array_distinct(extra))).otherwise(none)
    ).drop("_joined", "_rules")
