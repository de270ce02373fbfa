"""Publisher, category and scoring rule files, loaded into typed, conflict-free rules.

Rule files are configuration: their size does not grow with the crawl, so
the typed rules are small enough to broadcast.  ``RuleSet`` still counts
them before a broadcast and falls back to a shuffle join beyond its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import ASCII_SPACE

# Fields each rule file needs, and which of them form the key (1-based).
RULE_LAYOUT = {
    "publisher_domain": (4, (1,)),
    "publisher_prefix": (4, (1,)),
    "category_inlink": (4, (1, 2)),
    "category_site_label": (3, (1, 2)),
    "category_crumbs": (3, (1, 2)),
    "category_url_prefix": (2, (1,)),
    "category_expand": (3, (1, 2)),
    "index_scoring": (7, (2,)),
}
# Key fields whose text is a domain (lower-cased) or a URL / prefix (host part lower-cased).
DOMAIN_KEYS = {("publisher_domain", 1), ("category_inlink", 1), ("category_site_label", 1), ("category_crumbs", 1)}
URL_KEYS = {("publisher_prefix", 1), ("category_inlink", 2)}
SCHEMELESS_KEYS = {("category_url_prefix", 1)}

BROADCAST_LIMIT = 1_000_000


def lower_url_host(u: Column) -> Column:
    """Lower-case the host part of 'scheme://host/...' and leave the rest unchanged."""
    scheme = F.regexp_extract(u, r"^([^:/]*://)", 1)
    rest = F.substring(u, F.length(scheme) + 1, 1 << 30)
    host = F.regexp_extract(rest, r"^([^/:]*)", 1)
    return F.concat(scheme, F.lower(host), F.substring(rest, F.length(host) + 1, 1 << 30))


def lower_prefix_host(p: Column) -> Column:
    """Lower-case the text before the first '/' of a scheme-less prefix."""
    host = F.regexp_extract(p, r"^([^/]*)", 1)
    return F.concat(F.lower(host), F.substring(p, F.length(host) + 1, 1 << 30))


def _key_expr(file: str, pos: int, fields: Column) -> Column:
    raw = F.try_element_at(fields, F.lit(pos))
    if (file, pos) in DOMAIN_KEYS:
        return F.lower(raw)
    if (file, pos) in URL_KEYS:
        return lower_url_host(raw)
    if (file, pos) in SCHEMELESS_KEYS:
        return lower_prefix_host(raw)
    return raw


def load_rules(rule_lines: DataFrame) -> DataFrame:
    """(file, key1, key2, value, line_no, n_lines): the last line per key wins.

    Lines are stripped of surrounding ASCII white space (CR included);
    empty and '#' lines are skipped; fields are split on tab and trimmed of
    spaces.  Lines with too few fields are dropped; ``n_lines > 1`` marks a
    conflicting key.
    """
    stripped = rule_lines.select("file", "line_no", F.btrim("line", F.lit(ASCII_SPACE)).alias("line"))
    kept = stripped.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    split = kept.select("file", "line_no", F.transform(F.split("line", "\t"), lambda f: F.trim(f)).alias("fields"))
    parts = []
    for file, (needed, keys) in RULE_LAYOUT.items():
        rows = split.where((F.col("file") == file) & (F.size("fields") >= needed))
        key1 = _key_expr(file, keys[0], F.col("fields"))
        key2 = _key_expr(file, keys[1], F.col("fields")) if len(keys) > 1 else F.lit(None).cast("string")
        value = F.array(*[F.try_element_at(F.col("fields"), F.lit(i)) for i in range(1, needed + 1) if i not in keys])
        parts.append(rows.select("file", key1.alias("key1"), key2.alias("key2"), value.alias("value"), "line_no"))
    typed = parts[0]
    for p in parts[1:]:
        typed = typed.unionByName(p)
    latest = typed.groupBy("file", "key1", "key2").agg(
        F.max_by(F.struct("value", "line_no"), "line_no").alias("last"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return latest.select(
        "file", "key1", "key2", F.col("last.value").alias("value"), F.col("last.line_no").alias("line_no"), "n_lines"
    )


class RuleSet:
    """Loaded rules, materialised once, with their measured row count.

    Rule tables are configuration; the count is the proof that broadcasting
    any subset of them is safe.  Beyond ``BROADCAST_LIMIT`` rows, joins fall
    back to shuffles.
    """

    def __init__(self, table: DataFrame, rows: int):
        self.table = table
        self.rows = rows

    def of(self, file: str) -> DataFrame:
        return self.table.where(F.col("file") == file)

    def prefix_lengths(self, file: str) -> list[int]:
        """The different lengths of a file's prefix rules."""
        return sorted(r[0] for r in self.of(file).select(F.length("key1")).distinct().collect() if r[0])

    def small(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.rows <= BROADCAST_LIMIT else df


def as_rule_set(rules: "RuleSet | DataFrame") -> RuleSet:
    """A ``RuleSet`` from loaded rules (checkpointed and counted once)."""
    if isinstance(rules, RuleSet):
        return rules
    table = rules.checkpoint(eager=True)
    return RuleSet(table, table.count())


def split_path(path: Column) -> Column:
    """'A:B:C' -> ['A', 'B', 'C'], each part trimmed."""
    return F.transform(F.split(path, ":"), lambda p: F.trim(p))
