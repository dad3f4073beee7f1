"""Ratings by genre.

"Genre" has four meanings here: a regex match in the `genres` string, a pipe-delimited token, a
tag (a distinct, non-empty token), and the full genre combination.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.analysis.popularity import item_counts
from halfstar.functions.columns import exprs
from halfstar.functions.films import genre_pieces, genre_tags
from halfstar.functions.metrics import rounded_sort_key
from halfstar.functions.time import utc_year
from halfstar.operators.coding import Codebook
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import (
    get_top_k_per_group,
    get_top_k_with_ties,
    with_position,
    with_rank,
    with_share,
)
from halfstar.operators.skew import cluster_by, find_hot_keys, estimate_num_partitions
from halfstar.sources.scratch import materialize

# Default patterns for `genre_match_counts`.
COMMON_GENRES = ("Drama", "Comedy", "Thriller", "Romance")


def item_tags(movies: DataFrame) -> DataFrame:
    """Return the `tags` array for each movie in the catalogue."""
    return movies.select("item_id", genre_tags().alias("tags"))


def explode_by_tag(
    ratings: DataFrame, movies: DataFrame, by: str | None = None
) -> DataFrame:
    """Explode each rating into one row per movie tag, in `genre`. Untagged movies yield no rows.

    If `by` is set, rows are first clustered by that key into partitions of bounded size.
    """
    tags = item_tags(movies)
    if by is None:
        tagged = lookup(ratings, tags, "item_id", "inner")
    else:
        codebook = Codebook.of(tags)
        num_partitions = estimate_num_partitions(ratings, ratings.count())
        encoded = lookup(ratings, codebook.encode(tags), "item_id", "inner")
        tagged = codebook.decode(
            cluster_by(
                encoded,
                by,
                find_hot_keys(ratings, [by], num_partitions),
                num_partitions,
            )
        )
    return tagged.withColumn("genre", F.explode("tags")).drop("tags")


def genre_match_counts(
    ratings: DataFrame, movies: DataFrame, patterns: Sequence[str] = COMMON_GENRES
) -> DataFrame:
    """For each regex, count the ratings of movies whose `genres` string contains a match."""
    counts = [
        F.struct(
            F.lit(pattern).alias("pattern"),
            F.zeroifnull(
                F.sum(F.when(F.col("genres").rlike(pattern), F.col("n")))
            ).alias("n"),
        )
        for pattern in patterns
    ]
    return (
        item_counts(ratings, movies)
        .agg(F.array(*counts).alias("all"))
        .select(F.inline("all"))
    )


def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count occurrences of each genre token across ratings. Null `genres` counts as a null genre.

    Ratings are aggregated per genre combination before exploding.
    """
    combinations = (
        item_counts(ratings, movies).groupBy("genres").agg(F.sum("n").alias("n"))
    )
    exploded = combinations.select(F.explode_outer(genre_pieces()).alias("genre"), "n")
    return exploded.groupBy("genre").agg(F.sum("n").alias("n"))


def top_genres(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent genres, including ties."""
    return get_top_k_with_ties(
        materialize(genre_counts(ratings, movies)), "n", k, "n_rank"
    )


def genre_share(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's occurrence count, share of all occurrences and rank."""
    ranked = with_rank(with_share(genre_counts(ratings, movies), "n"), "n", "n_rank")
    return ranked.withColumn("n_rank", F.col("n_rank").cast("int"))


def genre_combo_intervals(
    ratings: DataFrame, movies: DataFrame, min_n: int = 1000
) -> DataFrame:
    """Return mean rating +/- two standard errors per combination with at least `min_n` ratings."""
    per_item = ratings.groupBy("item_id").agg(
        *exprs(
            "count(*) AS n", "sum(rating) AS total", "sum(rating * rating) AS squares"
        )
    )
    variance = "try_divide(greatest(squares - total * total / n, 0), n - 1)"
    intervals = (
        per_item.join(movies, "item_id", "left")
        .groupBy("genres")
        .agg(*exprs("sum(n) AS n", "sum(total) AS total", "sum(squares) AS squares"))
        .filter(F.col("n") >= min_n)
        .selectExpr(
            "genres", "n", "total / n AS mean_rating", f"sqrt({variance} / n) AS se"
        )
        .selectExpr("*", "mean_rating - 2 * se AS lo", "mean_rating + 2 * se AS hi")
    )
    ranked = with_position(
        intervals, [rounded_sort_key("mean_rating"), F.asc_nulls_last("genres")]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_items_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most rated movies for each tag, including ties."""
    tagged = item_counts(ratings, movies).select(
        F.explode(genre_tags()).alias("genre"), "item_id", "title", "n"
    )
    return get_top_k_per_group(
        tagged, ["genre"], [F.desc("n")], k, "n_rank", keep_ties=True
    )


def genre_year_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, distinct users and mean rating per tag and year.

    `share` is the tag's fraction of all tag occurrences in that year.
    """
    with_year = ratings.filter("ts IS NOT NULL").withColumn("rating_year", utc_year())
    trends = (
        explode_by_tag(with_year, movies, by="user_id")
        .groupBy("genre", "rating_year")
        .agg(
            *exprs(
                "count(*) AS n",
                "count(DISTINCT user_id) AS n_users",
                "avg(rating) AS mean_rating",
            )
        )
    )
    year_total = F.sum("n").over(Window.partitionBy("rating_year"))
    return trends.withColumn("share", F.col("n") / year_total)
