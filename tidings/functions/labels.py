"""Column expressions for classifier output: scored label lists and their trimming rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every label in a prediction string carries a fixed prefix of this length
# ("__label__"), which is dropped.
LABEL_PREFIX_LEN = 9
CATEGORY_TOP = 5
TAG_TOP = 200


def parse_scored_labels(pred: Column) -> Column:
    """'__label__a:0.6;__label__b:0.3' -> array<struct<label, prob>>, order and repeats kept.

    Pieces are split at their last ':' so labels may hold colons.  Empty
    pieces, pieces without ':' and pieces whose probability is not a number
    are skipped.
    """
    pieces = F.filter(F.split(F.coalesce(pred, F.lit("")), ";"), lambda p: p != "")

    def parse(p: Column) -> Column:
        prob_text = F.substring_index(p, ":", -1)
        head = F.substring(p, 1, F.length(p) - F.length(prob_text) - 1)
        prob = prob_text.try_cast("double")
        entry = F.struct(
            F.substring(head, LABEL_PREFIX_LEN + 1, 1 << 30).alias("label"),
            prob.alias("prob"),
        )
        return F.when(p.contains(":") & prob.isNotNull(), entry)

    return F.filter(F.transform(pieces, parse), lambda e: e.isNotNull())


def select_categories(scored: Column) -> Column:
    """Of the top five, keep the first, then any with prob > 0.1 and prob > first / 3."""
    top = F.slice(scored, 1, CATEGORY_TOP)
    first = F.element_at(top, 1)["prob"]
    kept = F.filter(top, lambda e, i: (i == 0) | ((e["prob"] > 0.1) & (e["prob"] > first / 3)))
    return F.transform(kept, lambda e: e["label"])


def select_tags(scored: Column, title: Column) -> Column:
    """Of the top 200: the anchor (first prob > 0.001), strong early tags, and title words.

    A later entry is kept when its 0-based position is below 5, prob > 0.01
    and prob > anchor / 10, or when its label is a case-sensitive substring
    of the title.  Order and repeats are kept.
    """
    top = F.slice(scored, 1, TAG_TOP)
    anchor_pos = F.array_position(F.transform(top, lambda e: e["prob"] > 0.001), True).cast("int")
    anchor = F.when(anchor_pos > 0, F.element_at(top, F.greatest(anchor_pos, F.lit(1)))["prob"])
    title_text = F.coalesce(title, F.lit(""))

    def kept(found: Column) -> Column:
        at, prob = found["at"], found["prob"]
        return F.filter(
            found["top"],
            lambda e, i: ((i + 1) == at)
            | ((at > 0) & (i < 5) & (e["prob"] > 0.01) & (e["prob"] > prob / 10))
            | title_text.contains(e["label"]),
        )

    # As the only entry of a list, the anchor is looked up once, not again for each label.
    found = F.array(F.struct(top.alias("top"), anchor_pos.alias("at"), anchor.alias("prob")))
    return F.transform(F.element_at(F.transform(found, kept), 1), lambda e: e["label"])
