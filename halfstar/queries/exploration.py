"""Exploratory queries on movies, users, genres and time.

Counts include all rows; means use only ratings within the valid range.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis import estimates, genres, overview, popularity, timeline, users
from halfstar.plans.reports import store_exploration
from halfstar.plans.splits import ALL, Rows
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write counts and means of the `dev` ratings by movie, user, type, year, week and genre."""
    dataset = Dataset(spark, data_dir)
    return store_exploration(
        dataset.usable_ratings, dataset.movies, output or new_scratch_path(spark)
    )


def dataset_overview(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Return a one-row summary: rating, movie and user counts, mean rating and earliest years."""
    dataset = rows.of(spark, data_dir)
    return overview.dataset_overview(dataset.ratings, dataset.movies)


def head_rows(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Return the first six ratings joined with movie metadata."""
    dataset = rows.of(spark, data_dir)
    return overview.head_rows(dataset.ratings, dataset.movies)


def rating_distribution(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Count occurrences of each rating value, ranked by descending count."""
    return overview.rating_distribution(rows.of(spark, data_dir).ratings)


def most_rated_items(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Rank all rated movies by rating count."""
    dataset = rows.of(spark, data_dir)
    return popularity.most_rated_items(dataset.ratings, dataset.movies)


def first_rating_per_item(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the first stored rating of each movie released in 1915."""
    dataset = rows.of(spark, data_dir)
    return popularity.first_rating_per_item(dataset.ratings, dataset.movies)


def top_items_of_year(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Rank movies released in 1995 by rating count."""
    dataset = rows.of(spark, data_dir)
    return popularity.top_items_of_year(dataset.ratings, dataset.movies)


def item_rating_rate(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Return ratings per year since release and the mean rating for each movie from 1993 onward."""
    dataset = rows.of(spark, data_dir)
    return popularity.item_rating_rate(dataset.usable_ratings, dataset.movies)


def top_items_by_rate(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the top 25 movies by ratings per year since release, including ties."""
    dataset = rows.of(spark, data_dir)
    return popularity.top_items_by_rate(dataset.usable_ratings, dataset.movies)


def ratings_by_release_year(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Count ratings per movie release year, ranked by descending count."""
    dataset = rows.of(spark, data_dir)
    return timeline.ratings_by_release_year(dataset.ratings, dataset.movies)


def ratings_by_rating_year(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Count ratings by the year they were submitted, ranked by descending count."""
    return timeline.ratings_by_rating_year(rows.of(spark, data_dir).ratings)


def weekly_mean_rating(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the mean rating per week to show drift over time."""
    return timeline.weekly_mean_rating(rows.of(spark, data_dir).usable_ratings)


def genre_match_counts(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Count ratings of movies whose genres contain Drama, Comedy, Thriller or Romance."""
    dataset = rows.of(spark, data_dir)
    return genres.genre_match_counts(dataset.ratings, dataset.movies)


def genre_counts(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Count ratings per individual genre."""
    dataset = rows.of(spark, data_dir)
    return genres.genre_counts(dataset.ratings, dataset.movies)


def top_genres(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Return the top ten individual genres by rating count, including ties."""
    dataset = rows.of(spark, data_dir)
    return genres.top_genres(dataset.ratings, dataset.movies)


def genre_share(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Return each individual genre's rank and share of all genre occurrences."""
    dataset = rows.of(spark, data_dir)
    return genres.genre_share(dataset.ratings, dataset.movies)


def genre_combo_intervals(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the mean rating and confidence interval per genre combination with 1,000+ ratings."""
    dataset = rows.of(spark, data_dir)
    return genres.genre_combo_intervals(dataset.usable_ratings, dataset.movies)


def top_items_per_genre(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the top ten movies per genre by rating count, including ties."""
    dataset = rows.of(spark, data_dir)
    return genres.top_items_per_genre(dataset.ratings, dataset.movies)


def genre_year_trends(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the rating count, distinct user count, mean rating and share per genre and year."""
    dataset = rows.of(spark, data_dir)
    return genres.genre_year_trends(dataset.usable_ratings, dataset.movies)


def user_mean_ratings(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return each user's mean rating alongside the global mean."""
    return users.user_and_global_means(rows.of(spark, data_dir).usable_ratings)


def active_user_means(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the mean rating of each user with at least 100 ratings."""
    return users.active_user_means(rows.of(spark, data_dir).usable_ratings)


def active_user_ratings(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return ratings from users with 100+ ratings, along with per-user and per-movie counts."""
    return users.active_user_ratings(rows.of(spark, data_dir).ratings)


def approx_audience_counts(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return approximate distinct user and movie counts per genre, by year and overall."""
    dataset = rows.of(spark, data_dir)
    return estimates.approx_distinct_counts(dataset.ratings, dataset.movies)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return approximate quantiles of per-movie and per-user rating counts and mean ratings."""
    return estimates.activity_quantiles(rows.of(spark, data_dir).usable_ratings)


def approx_most_rated_items(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the 100 most rated movies, with count error within 1/100,000 of the total ratings."""
    dataset = rows.of(spark, data_dir)
    return estimates.heavy_hitters(dataset.ratings, dataset.movies)
