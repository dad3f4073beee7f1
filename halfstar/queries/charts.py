"""Queries that return histogram, box plot and trend curve data for use with any plotting tool."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis import overview, popularity, timeline, users
from halfstar.models import diagnostics
from halfstar.plans.charts import store_charts
from halfstar.plans.splits import ALL, Rows, store_nested_split
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def hist_rating_type(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Build a histogram of ratings with bin width 0.2, grouped by whole-star or half-star type."""
    return overview.rating_type_histogram(rows.of(spark, data_dir).usable_ratings)


def hist_release_year(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Build a 30-bin histogram of ratings by movie release year, for years after 1970."""
    data = rows.of(spark, data_dir)
    return timeline.release_year_histogram(data.ratings, data.movies)


def hist_rating_year(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Build a 30-bin histogram of ratings by rating year, for years after 1970."""
    return timeline.rating_year_histogram(rows.of(spark, data_dir).ratings)


def hist_item_activity(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Build a 10-bin, log-scale histogram of rating counts per movie."""
    return overview.activity_histogram(rows.of(spark, data_dir).ratings, "item_id")


def hist_user_activity(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Build a 10-bin, log-scale histogram of rating counts per user."""
    return overview.activity_histogram(rows.of(spark, data_dir).ratings, "user_id")


def hist_item_effect(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Build a 10-bin histogram of unregularized movie effects."""
    return diagnostics.item_effect_histogram(rows.of(spark, data_dir).usable_ratings)


def hist_active_user_mean(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Build a 30-bin histogram of mean ratings for users with at least 100 ratings."""
    return users.active_user_histogram(rows.of(spark, data_dir).usable_ratings)


def boxplot_by_release_year(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Compute quartiles, whiskers and outliers of movie rating counts per release year."""
    data = rows.of(spark, data_dir)
    return popularity.counts_boxplot(data.ratings, data.movies)


def boxplot_outlier_items(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return movies whose rating count is outside the box plot whiskers for their release year."""
    data = rows.of(spark, data_dir)
    return popularity.count_outliers(data.ratings, data.movies)


def weekly_trend_smooth(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Compute a smoothed trend of weekly mean ratings with a 95% confidence band."""
    return timeline.weekly_trend(rows.of(spark, data_dir).usable_ratings)


def study_chart_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    splits: str | None = None,
) -> DataFrame:
    """Write all chart tables from one split and return their numeric values in long format."""
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    if not splits:
        store_nested_split(data.usable_ratings, output)
    return store_charts(splits or output, data.movies, output)
