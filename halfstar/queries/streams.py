"""Streaming jobs that process all available data and then stop.

Rerunning a query with the same `output` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import raw
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path
from halfstar.streaming.ingest import RatingFactIngest, RatingFileIngest
from halfstar.streaming.monitoring import (
    ItemEffects,
    ModelErrorMonitor,
    RequestOutcomes,
    load_or_fit_model,
)
from halfstar.streaming.trends import WeeklyChart, WeeklyMeans


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest raw rating lines from a directory of text files with exactly-once semantics.

    If `landing` is not set, the dataset's archived lines are restored to `output` on the first run.
    """
    output = output or new_scratch_path(spark)
    landing = landing or raw.restore_text_files_once(
        Dataset(spark, data_dir).rating_lines, f"{output}/lines"
    )
    return RatingFileIngest(raw.stream_lines(spark, landing), output).catch_up()


def stream_rating_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append deduplicated events with movie metadata to a fact table; quarantine invalid ones."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    return RatingFactIngest(
        dataset.stream("rating_feed"), dataset.movies, output
    ).catch_up()


def stream_weekly_mean_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each week's rating count, mean rating and late event count."""
    feed = Dataset(spark, data_dir).stream("rating_feed")
    return WeeklyMeans(feed, output or new_scratch_path(spark)).catch_up()


def stream_weekly_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each week's top ten movies by rating count."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    return WeeklyChart(dataset.stream("rating_feed"), dataset.movies, output).catch_up()


def stream_item_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update regularized item effects over historical ratings and the feed."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    return ItemEffects(
        dataset.stream("rating_feed"), dataset.usable_ratings, output
    ).catch_up()


def stream_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track a fixed model's daily error on incoming ratings to monitor drift."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    model = load_or_fit_model(dataset.usable_ratings, f"{output}/model")
    return ModelErrorMonitor(dataset.stream("rating_feed"), model, output).catch_up()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each request's prediction to the matching ratings that follow within a week."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    model = load_or_fit_model(dataset.usable_ratings, f"{output}/model")
    streams = dataset.stream("score_requests"), dataset.stream("rating_feed")
    return RequestOutcomes(*streams, model, output).catch_up()
