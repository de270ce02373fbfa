"""Click-model data: sample parsing, feature statistics, the feature dictionary, encoding,
downsampling, exposure labelling, dense features, splits and AUC.

Statistics and dictionary ids come from all samples before negatives are
downsampled.  Feature names repeat in every sample (``score``, ``hour:..``),
so per-name work is a grouped aggregation with map-side combining, and the
dictionary join broadcasts only after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.samples import sample_features, sample_fields
from tidings.operators import asof
from tidings.operators.ranking import positions_in_groups, running_totals
from tidings.session import checkpoint_root

NEGATIVE_RATE = 0.1
HORIZON_S = 86_400
DICTIONARY_BROADCAST_LIMIT = 2_000_000


class UnknownFeature(ValueError):
    """Raised when a sample holds a feature name missing from the dictionary."""


def parse_samples(lines: DataFrame) -> DataFrame:
    """(day, request_id, label, features) per line with at least two fields; repeats kept."""
    f = sample_fields(F.col("line"))
    split = lines.select("day", f.alias("f"))
    return split.where(F.size("f") >= 2).select(
        "day",
        F.col("f")[0].alias("request_id"),
        F.col("f")[1].alias("label"),
        sample_features(F.col("f")).alias("features"),
    )


def feature_counts(samples: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per feature name (optionally per ``by`` columns), whatever the value."""
    by = by or []
    named = samples.select(*by, F.explode("features").alias("f")).select(*by, F.col("f.name").alias("name"))
    return named.groupBy(*by, "name").agg(F.count(F.lit(1)).alias("n"))


def feature_coverage(samples: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per name: occurrences and positive values in positive ('1') and negative samples, plus a total row."""
    by = by or []
    pos = F.col("label") == "1"
    exploded = samples.select(*by, pos.alias("pos"), F.explode("features").alias("f"))
    gt0 = F.col("f.value") > 0
    per_name = exploded.groupBy(*by, F.col("f.name").alias("name")).agg(
        F.count_if(F.col("pos")).alias("n_pos"),
        F.count_if(~F.col("pos")).alias("n_neg"),
        F.count_if(F.col("pos") & gt0).alias("pos_gt0"),
        F.count_if(~F.col("pos") & gt0).alias("neg_gt0"),
    ).withColumn("is_total", F.lit(False))
    n = F.count(F.lit(1))
    total = samples.groupBy(*by).agg(n.alias("n_pos")).select(
        *by, F.lit("total").alias("name"), "n_pos", F.col("n_pos").alias("n_neg"), F.col("n_pos").alias("pos_gt0"),
        F.col("n_pos").alias("neg_gt0"), F.lit(True).alias("is_total"),
    )
    cols = [*by, "name", "is_total", "n_pos", "n_neg", "pos_gt0", "neg_gt0"]
    return per_name.select(*cols).unionByName(total.select(*cols))


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """(name, old_share, new_share, shift): how features differ between two sets of samples.

    A share is the part of the samples that hold the name.  ``shift`` is the greatest distance between the
    distributions of the name's values on both sides, null when one side has no value.
    """
    samples = old.select(F.lit(0).alias("side"), "features").unionByName(new.select(F.lit(1).alias("side"), "features"))
    totals = samples.agg(F.count_if(F.col("side") == 0), F.count_if(F.col("side") == 1)).first()
    was, now = F.count_if(F.col("side") == 0), F.count_if(F.col("side") == 1)
    held = samples.select("side", F.explode(F.array_distinct("features.name")).alias("name")).where(F.col("name").isNotNull())
    shares = held.groupBy("name").agg((was / max(totals[0], 1)).alias("old_share"), (now / max(totals[1], 1)).alias("new_share"))
    values = samples.select("side", F.inline("features")).where(F.col("name").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    steps = values.groupBy("name", "value").agg(was.alias("was"), now.alias("now"))
    sizes = steps.groupBy("name").agg(F.sum("was").alias("all_was"), F.sum("now").alias("all_now")).where("all_was > 0 and all_now > 0")
    # Whole numbers until the last division, so equal distributions have a shift of exactly 0.
    lead = (F.col("was") * F.col("all_now") - F.col("now") * F.col("all_was")).cast("double")
    risen = running_totals(steps.join(sizes, "name").withColumn("lead", lead), ["name"], "value", "lead", "before")
    gap = F.abs(F.col("before") + F.col("lead")) / (F.col("all_was").cast("double") * F.col("all_now"))
    return shares.join(risen.groupBy("name").agg(F.max(gap).alias("shift")), "name", "left").select("name", "old_share", "new_share", "shift")


def extend_dictionary(old: DataFrame, names: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """(name, id, is_new, used): old ids kept, new names numbered after the largest old id.

    ``names`` holds the current names (column ``name``, plus any ``order``
    columns); new names are numbered by ``order`` then name, consecutively,
    using range partitions plus offsets rather than one global window.
    """
    firsts = [F.min(c).alias(f"_o{i}") for i, c in enumerate(order or [])]
    current = names.groupBy("name").agg(*firsts) if firsts else names.select("name").distinct()
    base = old.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = current.join(old.select("name"), "name", "left_anti").withColumn("_g", F.lit(0))
    keys = [F.col(f"_o{i}") for i in range(len(order or []))] + [F.col("name")]
    numbered = positions_in_groups(fresh, ["_g"], keys, "_pos").select(
        "name", (F.col("_pos") + F.lit(base)).cast("long").alias("id"), F.lit(True).alias("is_new"), F.lit(True).alias("used")
    )
    kept = old.select("name", "id").join(current.select("name", F.lit(True).alias("_used")), "name", "left").select(
        "name", "id", F.lit(False).alias("is_new"), F.coalesce("_used", F.lit(False)).alias("used")
    )
    return kept.unionByName(numbered)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Adds a stable ``row_id`` and materialises it, so recomputation cannot renumber rows."""
    checkpoint_root(df.sparkSession)
    return df.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()


def segment_names(old: DataFrame, samples: DataFrame, segment: str) -> DataFrame:
    """(segment, name, id): the names that each segment's samples use, numbered for that segment alone.

    Names of the old dictionary keep their id.  The others follow its greatest id, by the first day on which the
    segment saw them and then by name.
    """
    names = samples.select(segment, "day", F.explode("features.name").alias("name")).where(F.col("name").isNotNull())
    known = names.groupBy(segment, "name").agg(F.min("day").alias("_day")).join(old.select("name", "id"), "name", "left")
    base = old.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = positions_in_groups(known.where(F.col("id").isNull()), [segment], [F.col("_day"), F.col("name")], "_pos")
    numbered = added.select(segment, "name", (F.col("_pos") + F.lit(base)).cast("long").alias("id"))
    return known.where(F.col("id").isNotNull()).select(segment, "name", "id").unionByName(numbered)


def encode_samples(samples: DataFrame, dictionary: DataFrame, on_unknown: str = "fail", by: tuple[str, ...] = ()) -> DataFrame:
    """Feature names replaced by ids, order and repeats kept; ``row_id`` identifies samples.

    ``on_unknown='fail'`` raises ``UnknownFeature``; ``'drop'`` removes such features.
    ``by`` names columns that say which of several dictionaries a sample uses.
    """
    ids = dictionary.select(*by, "name", "id")
    n_names = ids.count()
    lookup = F.broadcast(ids) if n_names <= DICTIONARY_BROADCAST_LIMIT else ids
    exploded = samples.select("row_id", *by, F.posexplode("features").alias("pos", "f")).select(
        "row_id", *by, "pos", F.col("f.name").alias("name"), F.col("f.value").alias("value")
    )
    joined = exploded.join(lookup, [*by, "name"], "left")
    if on_unknown == "fail":
        missing = joined.where(F.col("id").isNull()).select("name").limit(1).collect()
        if missing:
            raise UnknownFeature(f"feature {missing[0][0]!r} is not in the dictionary")
    joined = joined.where(F.col("id").isNotNull())
    regrouped = joined.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("pos", "id", "value"))).alias("_l"))
    encoded = F.transform(
        F.coalesce("_l", F.array().cast("array<struct<pos:int,id:bigint,value:double>>")),
        lambda e: F.struct(e["id"].alias("id"), e["value"].alias("value")),
    )
    rest = [c for c in samples.columns if c not in ("features",)]
    return samples.select(*rest).join(regrouped, "row_id", "left").select(*rest, encoded.alias("features"))


def keep_negative(seed: int, rate: float, row: list[Column]) -> Column:
    """A reproducible keep decision from the seed and the row's content alone."""
    h = F.xxhash64(F.lit(seed), *row)
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return u < rate


def downsample_negatives(samples: DataFrame, seed: int, rate: float = NEGATIVE_RATE, content: list[str] | None = None) -> DataFrame:
    """Keeps every sample not labelled exactly '0', and label-'0' samples with probability ``rate``."""
    content = content or [c for c in samples.columns if c != "row_id"]
    keep = (F.col("label") != "0") | F.col("label").isNull() | keep_negative(seed, rate, [F.col(c) for c in content])
    return samples.where(keep)


def exposures_of_days(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per event_id of 'expose' events on days first..last (UTC)."""
    start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    e = log.where(
        (F.col("event_type") == "expose") & (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
    )
    return e.dropDuplicates(["event_id"])


def label_impressions(
    log: DataFrame, dumps: DataFrame, first: dt.date, last: dt.date | None = None, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Exposures of days first..last with their latest earlier feature dump and click label.

    The dump is the newest one for the same (user, video) taken between the
    start of D-2 and the exposure (ties: greatest dump_id); exposures
    without one are dropped.  The label is '1' when a click on the same
    (user, video) follows within ``horizon_s`` seconds.
    """
    last = last or first
    start = dt.datetime.combine(first - dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    keys = ["user_id", "item_id"]
    exp = exposures_of_days(log, first, last).select("event_id", *keys, "event_ts", "platform", "area", "rank_score")
    window_dumps = dumps.where((F.col("dumped_at") >= F.lit(start)) & (F.col("dumped_at") < F.lit(end)))
    matched = asof.latest_before(
        exp, window_dumps, keys, "event_id", "event_ts", "dump_id", "dumped_at", "dump_id", inclusive=True
    )
    clicks = log.where(
        (F.col("event_type") == "click")
        & (F.col("event_ts") > F.lit(start))
        & (F.col("event_ts") <= F.lit(end + dt.timedelta(seconds=horizon_s)))
    ).select(*keys, F.col("event_ts").alias("click_ts"))
    next_click = asof.earliest_after(exp, clicks, keys, "event_id", "event_ts", "click_ts", strict=True)
    day = F.to_date("event_ts")
    dump_floor = F.to_timestamp(F.date_sub(day, 2))
    labelled = (
        exp.join(matched, "event_id")
        .where(F.col("dump_id").isNotNull() & (F.col("dumped_at") >= dump_floor))
        .join(next_click, "event_id", "left")
    )
    horizon_end = F.col("event_ts") + F.make_dt_interval(secs=F.lit(horizon_s))
    label = F.when(F.col("click_ts").isNotNull() & (F.col("click_ts") <= horizon_end), "1").otherwise("0")
    with_dump = labelled.join(dumps.select("dump_id", "request_id", "features"), "dump_id")
    return with_dump.select(
        day.alias("day"), "event_id", "request_id", *keys, label.alias("label"), "features", "event_ts", "platform",
        "area", "rank_score",
    )


LABELLED_COLUMNS = ["day", "event_id", "request_id", "user_id", "item_id", "label", "features"]


def dense_features(labelled: DataFrame) -> DataFrame:
    """norm_score (min-max per user and day), log_age = ln(1 + i:age_h) and hour of day."""
    bounds = labelled.groupBy("user_id", "day").agg(F.min("rank_score").alias("lo"), F.max("rank_score").alias("hi"))
    r = labelled.join(bounds, ["user_id", "day"])
    norm = F.when(F.col("rank_score").isNull(), F.lit(None).cast("double")).when(
        F.col("hi") == F.col("lo"), F.lit(0.0)
    ).otherwise((F.col("rank_score") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    age = F.try_element_at(F.filter("features", lambda f: f["name"] == "i:age_h"), F.lit(1))["value"]
    log_age = F.when(age >= 0, F.log1p(age))
    return r.select("event_id", norm.alias("norm_score"), log_age.alias("log_age"), F.hour("event_ts").alias("hour"))


def rolling_split(labelled: DataFrame, day: dt.date, mode: str = "production") -> DataFrame:
    """(day, event_id, set) for days D-2..D: all 'train' in production; D is 'test' when measuring."""
    first = day - dt.timedelta(days=2)
    rows = labelled.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(day)))
    test = F.lit(mode == "measure") & (F.col("day") == F.lit(day))
    return rows.select("day", "event_id", F.when(test, "test").otherwise("train").alias("set"))


def auc_by(scored: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rank-sum AUC per group with ties counting half: (by..., n_pos, n_neg, auc).

    Works from a histogram of (group, score) counts; the negatives below each
    score come from ``running_totals``, so no group is ordered in one task.
    """
    pos = F.col(label) == "1"
    hist = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg")
    )
    # Negatives scoring below each distinct score, summed across range partitions.
    ranked = running_totals(hist, by, score, "_neg", "_below")
    wins = F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))
    agg = ranked.groupBy(*by).agg(
        F.sum("_pos").cast("bigint").alias("n_pos"), F.sum("_neg").cast("bigint").alias("n_neg"), F.sum(wins).alias("_w")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))
