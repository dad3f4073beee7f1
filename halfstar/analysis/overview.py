"""Summary statistics and distributions for a ratings dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.films import release_year
from halfstar.functions.ratings import HALF_RATING, WHOLE_RATING, on_scale, rating_type
from halfstar.functions.time import utc_year
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import lookup_small_left, combine_aggregates
from halfstar.operators.ranking import rank_by_frequency, get_top_k
from halfstar.operators.support import group_sizes


def dataset_overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a one-row summary of the dataset.

    It contains the total, zero-star and three-star rating counts, distinct movies and users, the
    mean of in-range ratings, and the earliest rating and release years.
    """
    per_item = (
        ratings.withColumn("stars", F.when(on_scale(), F.col("rating")))
        .groupBy("item_id")
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(rating = 0) AS n_zero",
                "count_if(rating = 3) AS n_three",
                "count(stars) AS n_on_scale",
                "sum(stars) AS stars",
                "min(ts) AS first_ts",
            )
        )
    )
    items = per_item.join(
        movies.select("item_id", release_year().alias("year")), "item_id", "left"
    )
    totals = items.agg(
        *exprs(
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(sum(n_zero), 0) AS n_zero",
            "coalesce(sum(n_three), 0) AS n_three",
            "count(*) AS n_items",
            "try_divide(sum(stars), sum(n_on_scale)) AS mean_rating",
            "min(year) AS first_release_year",
        ),
        utc_year(F.min("first_ts")).alias("first_rating_year"),
    )
    user_count = ratings.agg(F.count_distinct("user_id").alias("n_users"))
    return combine_aggregates(totals, user_count).select(
        "n_rows",
        "n_zero",
        "n_three",
        "n_items",
        "n_users",
        "mean_rating",
        "first_rating_year",
        "first_release_year",
    )


def head_rows(ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """Return the first `k` ratings in file order, with movie title and genres."""
    head = get_top_k(ratings, ["rating_id"], k)
    return lookup_small_left(head, movies, "item_id").select(
        *ratings.columns, "title", "genres"
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count each rating value, ranked by descending frequency."""
    return rank_by_frequency(group_sizes(ratings, "rating"), "rating")


def rating_type_histogram(ratings: DataFrame, width: float = 0.2) -> DataFrame:
    """Return a histogram of ratings, split into whole-star and half-star ratings."""
    counts = group_sizes(ratings, "rating").withColumn("rating_type", rating_type())
    types = (WHOLE_RATING, HALF_RATING)
    return histogram(
        counts, "rating", width=width, weight="n", by="rating_type", categories=types
    )


def activity_histogram(ratings: DataFrame, key: str, bins: int = 10) -> DataFrame:
    """Return a histogram of log10 rating counts per movie or user, as selected by `key`."""
    return histogram(group_sizes(ratings, key), F.log10("n"), bins)
