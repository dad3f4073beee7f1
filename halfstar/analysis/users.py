"""Per-user mean ratings and activity levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.operators.histogram import histogram
from halfstar.operators.support import with_support

# Minimum rating count for a user to be considered active.
ACTIVE_RATINGS = 100


def user_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean rating for each user."""
    return ratings.groupBy("user_id").agg(
        *exprs("count(*) AS n", "avg(rating) AS mean_rating")
    )


def user_and_global_means(ratings: DataFrame) -> DataFrame:
    """Return `user_means` with `global_mean`, averaged over all ratings rather than user means."""
    global_mean = ratings.agg(F.avg("rating")).first()[0]
    return user_means(ratings).withColumn("global_mean", F.expr(double(global_mean)))


def active_user_means(ratings: DataFrame, min_n: int = ACTIVE_RATINGS) -> DataFrame:
    """Return `user_means` for users with at least `min_n` ratings."""
    return user_means(ratings).filter(F.col("n") >= min_n)


def active_user_histogram(
    ratings: DataFrame, min_n: int = ACTIVE_RATINGS, bins: int = 30
) -> DataFrame:
    """Return a histogram of active users' mean ratings."""
    return histogram(active_user_means(ratings, min_n), "mean_rating", bins)


def active_user_ratings(ratings: DataFrame, min_n: int = ACTIVE_RATINGS) -> DataFrame:
    """Return all ratings by active users, with per-user and per-movie rating counts."""
    return with_support(
        ratings.select("rating_id", "user_id", "item_id", "rating"), min_n
    )
