"""Movie popularity by total rating count and by ratings per year since release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.films import release_year
from halfstar.operators.boxplot import boxplot, outliers
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import get_top_k_with_ties, with_position, with_rank
from halfstar.operators.support import group_sizes
from halfstar.sources.scratch import materialize

# Earliest release year and reference year for computing ratings per year. The reference year is
# fixed so that results do not depend on the run date.
RATE_SINCE = 1993
RATE_AS_OF = 2018


def item_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count `n`, catalogue columns and `release_year` for each rated movie."""
    catalogue = movies.withColumn("release_year", release_year())
    return group_sizes(ratings, "item_id").join(catalogue, "item_id", "left")


def most_rated_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank all rated movies by descending rating count."""
    ranked = with_position(group_sizes(ratings, "item_id"), [F.desc("n"), "item_id"])
    return ranked.join(movies, "item_id", "left").select(
        "item_id", "title", "n", "position"
    )


def first_rating_per_item(
    ratings: DataFrame, movies: DataFrame, year: int = 1915
) -> DataFrame:
    """Return the rating with the lowest `rating_id` for each movie released in `year`."""
    movies_in_year = movies.filter(release_year() == year)
    first_ratings = (
        lookup(ratings, movies_in_year.select("item_id"), "item_id", "semi")
        .groupBy("item_id")
        .agg(
            *exprs("min(rating_id) AS rating_id", "min_by(rating, rating_id) AS rating")
        )
    )
    return movies_in_year.join(first_ratings, "item_id")


def top_items_of_year(
    ratings: DataFrame, movies: DataFrame, year: int = 1995, k: int | None = None
) -> DataFrame:
    """Rank movies released in `year` by rating count, keeping ranks up to `k` if given."""
    counts = item_counts(ratings, movies).filter(F.col("release_year") == year)
    ranked = with_rank(
        materialize(counts.select("item_id", "title", "n")), "n", "n_rank"
    )
    return ranked if k is None else ranked.filter(F.col("n_rank") <= k)


def item_rating_rate(
    ratings: DataFrame,
    movies: DataFrame,
    since: int = RATE_SINCE,
    as_of: int = RATE_AS_OF,
) -> DataFrame:
    """Return the mean rating and `rate` for each movie released in or after `since`.

    `rate` is the number of ratings per year between the release year and `as_of`.
    """
    totals = ratings.groupBy("item_id").agg(
        *exprs("count(*) AS n", "avg(rating) AS mean_rating")
    )
    recent = movies.withColumn("years", as_of - release_year()).filter(
        f"years <= {as_of - since}"
    )
    return totals.join(recent, "item_id").selectExpr(
        "item_id", "title", "n", "years", "mean_rating", "try_divide(n, years) AS rate"
    )


def top_items_by_rate(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 25,
    since: int = RATE_SINCE,
    as_of: int = RATE_AS_OF,
) -> DataFrame:
    """Return the `k` movies with the most ratings per year since release, including ties."""
    rates = materialize(item_rating_rate(ratings, movies, since, as_of))
    return get_top_k_with_ties(rates, "rate", k, "rate_rank")


def counts_boxplot(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return box plot statistics of per-movie rating counts for each release year."""
    counts = item_counts(ratings, movies).withColumnRenamed("n", "n_ratings")
    return boxplot(counts, "n_ratings", "release_year").withColumnRenamed(
        "n", "n_items"
    )


def count_outliers(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies whose rating count is an outlier for their release year."""
    counts = item_counts(ratings, movies).select(
        "item_id", "title", "release_year", "n"
    )
    return outliers(materialize(counts), "n", "release_year")
