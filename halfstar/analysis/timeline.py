"""Ratings over time: by release year, rating year and rating week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.popularity import item_counts
from halfstar.functions.columns import exprs
from halfstar.functions.time import EPOCH_YEAR, nearest_week, utc_year
from halfstar.operators.histogram import histogram
from halfstar.operators.ranking import rank_by_frequency
from halfstar.operators.smoothing import loess
from halfstar.operators.support import group_sizes


def ratings_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings per movie release year, ranked by descending count."""
    year_counts = (
        item_counts(ratings, movies).groupBy("release_year").agg(F.sum("n").alias("n"))
    )
    return rank_by_frequency(year_counts, "release_year")


def ratings_by_rating_year(ratings: DataFrame) -> DataFrame:
    """Count ratings per rating year, ranked by descending count."""
    return rank_by_frequency(_rating_years(ratings), "rating_year")


def release_year_histogram(
    ratings: DataFrame, movies: DataFrame, after: int = 1970, bins: int = 30
) -> DataFrame:
    """Return a histogram of ratings by release year, for releases later than `after`."""
    recent = item_counts(ratings, movies).filter(F.col("release_year") > after)
    return histogram(recent, "release_year", bins, weight="n")


def rating_year_histogram(
    ratings: DataFrame, after: int = EPOCH_YEAR, bins: int = 30
) -> DataFrame:
    """Return a histogram of ratings by rating year, for years later than `after`."""
    recent = _rating_years(ratings).filter(F.col("rating_year") > after)
    return histogram(recent, "rating_year", bins, weight="n")


def weekly_mean_rating(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean per week; null timestamps are grouped under a null week."""
    weeks = ratings.groupBy(nearest_week().alias("week"))
    return weeks.agg(*exprs("count(*) AS n", "avg(rating) AS mean_rating"))


def weekly_trend(ratings: DataFrame, span: float = 0.75, points: int = 80) -> DataFrame:
    """Fit a LOESS curve with a 95% band to the weekly means, weighting valid weeks equally."""
    weeks = weekly_mean_rating(ratings).filter(utc_year("week") > EPOCH_YEAR)
    return loess(weeks, "week", "mean_rating", span, points)


def _rating_years(ratings: DataFrame) -> DataFrame:
    return group_sizes(ratings.select(utc_year().alias("rating_year")), "rating_year")
