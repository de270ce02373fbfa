"""Click-model jobs: training days, model training, export, measurement.

The default day D is the newest day with exposures in the session log.
Training days are D-2..D (production) or D-2..D-1 with D held out
(measurement), as in the daily rolling schedule.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import boosting, clicks
from tidings.session import saved, scratch_folder
from tidings.sources import sinks
from tidings.tables import read_table

SEED = 42
MIN_FEATURES_WARN = 10
log = logging.getLogger(__name__)


def last_exposure_day(sessions: DataFrame) -> dt.date:
    ts = sessions.where(F.col("event_type") == "expose").agg(F.max("event_ts")).first()[0]
    return ts.astimezone(dt.timezone.utc).date()


def parsed_samples(spark: SparkSession, root: str) -> DataFrame:
    return clicks.parse_samples(read_table(spark, root, "sample_lines"))


def run_parse_samples(spark: SparkSession, root: str) -> DataFrame:
    return parsed_samples(spark, root)


def run_downsample_negatives(spark: SparkSession, root: str) -> DataFrame:
    return clicks.downsample_negatives(parsed_samples(spark, root), SEED)


def run_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    return clicks.feature_counts(parsed_samples(spark, root))


def run_feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return clicks.feature_coverage(parsed_samples(spark, root))


def sample_dictionary(spark: SparkSession, root: str, samples: DataFrame) -> DataFrame:
    names = samples.select(F.explode("features.name").alias("name"))
    return clicks.extend_dictionary(read_table(spark, root, "feature_dictionary"), names)


def run_extend_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The feature dictionary with the names of all samples, written as its new version."""
    return extend_stored_dictionary(parsed_samples(spark, root), read_table(spark, root, "feature_dictionary"), scratch_folder(spark, "dictionary"))


def extend_stored_dictionary(samples: DataFrame, first: DataFrame, store: str) -> DataFrame:
    """Commits the next version of the dictionary in ``store``, which begins with ``first``, with the names of the samples.

    If another writer extends the same version first, this one fails with ``VersionTaken``, so no id is given twice.
    """
    spark = samples.sparkSession
    number = sinks.snapshot_number(spark, store)
    old = sinks.read_snapshot(spark, store) if number else first
    extended = clicks.extend_dictionary(old.select("name", "id"), samples.select(F.explode("features.name").alias("name")))
    return sinks.replace_snapshot(extended, store, f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}", number)


def encoded_sample_lines(spark: SparkSession, root: str) -> DataFrame:
    samples = clicks.with_row_ids(parsed_samples(spark, root))
    dictionary = sample_dictionary(spark, root, samples).checkpoint()
    return clicks.encode_samples(samples, dictionary)


def run_encode_samples(spark: SparkSession, root: str) -> DataFrame:
    return encoded_sample_lines(spark, root).select("day", "label", "features")


def run_write_libsvm(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "libsvm")
    sinks.write_libsvm(encoded_sample_lines(spark, root), out)
    return sinks.read_libsvm(spark, out)


def labelled_days(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    return clicks.label_impressions(
        read_table(spark, root, "session_log"), read_table(spark, root, "feature_dumps"), first, last
    )


def run_label_impressions(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    return labelled_days(spark, root, day, day).select(*clicks.LABELLED_COLUMNS)


def run_dense_features(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    return clicks.dense_features(labelled_days(spark, root, day, day))


def run_rolling_split(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    labelled = labelled_days(spark, root, day - dt.timedelta(days=2), day)
    return clicks.rolling_split(labelled, day, "measure")


def run_click_auc(spark: SparkSession, root: str) -> DataFrame:
    """The ranker's own score against click labels on the newest day, per platform."""
    day = last_exposure_day(read_table(spark, root, "session_log"))
    labelled = labelled_days(spark, root, day, day)
    return clicks.auc_by(labelled, ["platform"], score="rank_score")


@dataclass
class TrainingDays:
    """Encoded samples of a range of days and the dictionary their ids come from."""

    samples: DataFrame
    dictionary: DataFrame
    size: int


def click_training_days(
    spark: SparkSession, root: str, first: dt.date, last: dt.date, seed: int = SEED, out: str | None = None
) -> TrainingDays:
    """Labels, profiles, numbers, downsamples and encodes the exposures of first..last.

    Feature statistics and new dictionary ids come from all samples before
    sampling; new names are numbered by (first day seen, name).  With
    ``out``, per-day counts, coverage, the dictionary and LIBSVM text are
    written below it.
    """
    labelled = labelled_days(spark, root, first, last).select(*clicks.LABELLED_COLUMNS)
    labelled = clicks.with_row_ids(labelled)
    names = labelled.select("day", F.explode("features.name").alias("name"))
    dictionary = clicks.extend_dictionary(read_table(spark, root, "feature_dictionary"), names, [F.col("day")]).checkpoint()
    kept = clicks.downsample_negatives(labelled, seed, content=["day", "event_id", "request_id", "label", "features"])
    encoded = clicks.encode_samples(kept, dictionary).select("day", "event_id", "label", "features").checkpoint()
    size = int(dictionary.agg(F.max("id")).first()[0] or 0)
    if out:
        clicks.feature_counts(labelled, ["day"]).write.mode("overwrite").partitionBy("day").parquet(f"{out}/feature_counts")
        coverage = clicks.feature_coverage(labelled, ["day"])
        coverage.write.mode("overwrite").partitionBy("day").parquet(f"{out}/feature_coverage")
        dictionary.write.mode("overwrite").parquet(f"{out}/dictionary/all")
        dictionary.where("used").write.mode("overwrite").parquet(f"{out}/dictionary/current")
        sinks.write_libsvm(encoded, f"{out}/libsvm")
        per_day = labelled.select("day", F.explode("features.name").alias("name")).groupBy("day").agg(
            F.count_distinct("name").alias("n")
        )
        for row in per_day.where(F.col("n") < MIN_FEATURES_WARN).collect():
            log.warning("day %s has only %d distinct features", row["day"], row["n"])
    return TrainingDays(encoded, dictionary, size)


def exposure_days(sessions: DataFrame) -> tuple[dt.date, dt.date]:
    row = sessions.where(F.col("event_type") == "expose").agg(F.min("event_ts"), F.max("event_ts")).first()
    return row[0].astimezone(dt.timezone.utc).date(), row[1].astimezone(dt.timezone.utc).date()


def run_click_training_day(spark: SparkSession, root: str) -> DataFrame:
    """Training samples for every day with exposures in the session log."""
    first, last = exposure_days(read_table(spark, root, "session_log"))
    out = scratch_folder(spark, "training-days")
    days = click_training_days(spark, root, first, last, SEED, out)
    return days.samples


@dataclass
class TrainedModel:
    model: boosting.ClickModel
    frame: DataFrame
    nodes: DataFrame
    days: TrainingDays
    path: str


def train_click_model(spark: SparkSession, root: str, day: dt.date, measure: bool = False) -> TrainedModel:
    """Trains on D-2..D (or D-2..D-1 when measuring), saves the trees and names the features of their splits."""
    out = scratch_folder(spark, "click-model")
    days = click_training_days(spark, root, day - dt.timedelta(days=2), day, SEED, out)
    frame = boosting.training_frame(days.samples)
    model = boosting.train(frame.where(F.col("day") < F.lit(day)) if measure else frame)
    path = f"{out}/model"
    model.table(spark).write.parquet(path)
    nodes = boosting.node_table(spark.read.parquet(path), days.dictionary)
    return TrainedModel(model, frame, saved(nodes, "click-nodes"), days, path)


SEGMENT = ["platform", "area"]


def training_segments(spark: SparkSession, root: str, first: dt.date, last: dt.date, out: str, seed: int = SEED) -> DataFrame:
    """Encoded samples of first..last for every platform and area, each with its own feature dictionary.

    Below ``out``, LIBSVM text is written by platform, area and day, and the dictionaries by platform and area.
    """
    labelled = clicks.with_row_ids(labelled_days(spark, root, first, last).select(*clicks.LABELLED_COLUMNS, *SEGMENT))
    keyed = labelled.withColumn("segment", F.to_json(F.struct(*SEGMENT)))  # never null, unlike its parts
    old = read_table(spark, root, "feature_dictionary").select("name", "id")
    names = saved(clicks.segment_names(old, keyed, "segment"), "segment-names")
    # As many segments as platforms times countries, whatever the size of the log.
    segments = [r[0] for r in keyed.select("segment").distinct().collect()]
    shared = old.select(F.explode(F.array(*[F.lit(s) for s in segments]).cast("array<string>")).alias("segment"), "name", "id")
    parts = F.from_json("segment", "platform string, area string")
    shared.unionByName(names).distinct().select(parts.alias("s"), "name", "id").select("s.*", "name", "id").write.mode("overwrite").partitionBy(
        *SEGMENT
    ).parquet(f"{out}/dictionary")
    kept = clicks.downsample_negatives(keyed, seed, content=["day", "event_id", "request_id", "label", "features"])
    encoded = saved(clicks.encode_samples(kept, names, "drop", ("segment",)).select(*SEGMENT, "day", "event_id", "label", "features"), "segments")
    sinks.write_libsvm(encoded, f"{out}/libsvm", (*SEGMENT, "day"))
    return encoded


def run_click_training_segments(spark: SparkSession, root: str) -> DataFrame:
    """Training sets by platform and area for the three newest days of exposures."""
    day = last_exposure_day(read_table(spark, root, "session_log"))
    return training_segments(spark, root, day - dt.timedelta(days=2), day, scratch_folder(spark, "segments"))


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Features of the archived training samples against those of the ranking server's dumps."""
    return clicks.feature_drift(parsed_samples(spark, root), read_table(spark, root, "feature_dumps"))


def run_train_click_model(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    trained = train_click_model(spark, root, day)
    scored = boosting.model_probability(trained.model, trained.frame)
    return scored.select("event_id", "label", F.col("model_probability").alias("probability"))


class ReleaseFailed(RuntimeError):
    """Raised when the exported node table does not reproduce the model."""


def export_and_check(trained: TrainedModel, nodes: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(event_id, model_probability, table_probability); fails the release on any difference."""
    scored = boosting.score_trees(boosting.model_probability(trained.model, trained.frame), nodes)
    out = saved(scored.select("event_id", "model_probability", "table_probability"), "click-scores")
    worst = out.agg(F.max(F.abs(F.col("model_probability") - F.col("table_probability")))).first()[0]
    if worst is not None and not worst <= tolerance:
        raise ReleaseFailed(f"node table differs from the model by {worst}")
    return out


def release_model(spark: SparkSession, trained: TrainedModel, day: dt.date, release: str) -> DataFrame:
    """Writes trees, dictionary and model below ``release`` and scores the samples from the written files alone.

    Feature ids come from the released names and dictionary.  The manifest is written last, so a release that
    failed its check, or was cut short, has none.
    """
    trained.nodes.drop("feature_index", "gain").write.parquet(f"{release}/trees")
    trained.days.dictionary.write.parquet(f"{release}/dictionary")
    trained.model.table(spark).write.parquet(f"{release}/model")
    trees, dictionary = (spark.read.parquet(f"{release}/{part}") for part in ("trees", "dictionary"))
    used = F.broadcast(trees.select("feature").where("feature is not null").distinct())  # bounded by the model's size
    ids = dictionary.select(F.col("name").alias("feature"), F.col("id").alias("feature_index")).join(used, "feature", "left_semi")
    export_and_check(trained, trees.join(F.broadcast(ids), "feature", "left"))
    manifest = spark.createDataFrame([(day.isoformat(), "model", "trees", "dictionary")], "day string, model string, trees string, dictionary string")
    manifest.write.json(f"{release}/_manifest")
    return trees


def run_export_and_score_trees(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    trained = train_click_model(spark, root, day)
    return export_and_check(trained, trained.nodes)


def run_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    day = last_exposure_day(read_table(spark, root, "session_log"))
    trained = train_click_model(spark, root, day)
    return boosting.feature_importance(trained.nodes)


def run_train_click_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Production release: train, export with names, check the written files, publish model and dictionary."""
    day = last_exposure_day(read_table(spark, root, "session_log"))
    return release_model(spark, train_click_model(spark, root, day), day, scratch_folder(spark, "click-release"))


def run_measure_click_model(spark: SparkSession, root: str) -> DataFrame:
    """AUC on the training days and the held-out day after every boosting round."""
    day = last_exposure_day(read_table(spark, root, "session_log"))
    trained = train_click_model(spark, root, day, measure=True)
    scored = boosting.score_trees(trained.frame, trained.nodes)
    per_round = scored.select(
        F.when(F.col("day") < F.lit(day), "train").otherwise("test").alias("set"),
        "label",
        F.posexplode(boosting.round_probabilities(scored)).alias("r", "p"),
    ).select("set", "label", (F.col("r") + 1).alias("round"), "p")
    auc = clicks.auc_by(per_round, ["round", "set"], score="p")
    return auc.select(F.col("round").cast("int").alias("round"), "set", "auc", (F.col("n_pos") + F.col("n_neg")).alias("n"))
