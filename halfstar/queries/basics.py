"""Single-step queries that serve as building blocks for the larger analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis import facts, popularity
from halfstar.functions.columns import double, exprs
from halfstar.functions.films import genre_pieces, release_year
from halfstar.functions.ratings import rating_type
from halfstar.functions.time import instant, nearest_week, utc_year
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    fit_full_model,
    fit_items,
    fit_items_and_users,
)
from halfstar.operators import joins, ranking, splits, support
from halfstar.sources import raw
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import materialize


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `user_id`, `item_id` and `stars` for each rating."""
    return Dataset(spark, data_dir).ratings.selectExpr(
        "user_id", "item_id", "rating AS stars"
    )


def ratings_with_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its movie's title and genres."""
    data = Dataset(spark, data_dir)
    return facts.with_movie_metadata(data.ratings, data.movies)


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with movie metadata, derived columns and the movie's `age` when rated."""
    data = Dataset(spark, data_dir)
    enriched = facts.rating_facts(data.ratings, data.movies)
    return enriched.selectExpr("*", "rating_year - release_year AS age")


def ratings_of_recent_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of movies released after 1970."""
    data = Dataset(spark, data_dir)
    recent_item_ids = data.movies.filter(release_year() > 1970).select("item_id")
    return joins.lookup(data.ratings, recent_item_ids, "item_id", "semi")


def ratings_of_popular_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of movies rated at least 100 times, with each movie's rating count."""
    return support.with_group_size(
        Dataset(spark, data_dir).ratings, "item_id", at_least=100
    )


def validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation set of the holdout split."""
    return splits.holdout_split(Dataset(spark, data_dir).usable_ratings).validation


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each valid rating by subtracting the global mean."""
    ratings = Dataset(spark, data_dir).usable_ratings
    mu = ratings.agg(F.avg("rating")).first()[0]
    return ratings.selectExpr(
        "rating_id", "rating", f"rating - {double(mu)} AS centred"
    )


def fitted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all valid ratings and return each with its four unregularized effects and `pred`."""
    data = Dataset(spark, data_dir)
    model = fit_full_model(data.usable_ratings, data.movies)
    predictions = model.predict(data.usable_ratings, data.movies)
    return predictions.select("rating_id", "rating", "b_i", "b_u", "b_t", "b_g", "pred")


def stored_and_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical ratings and feed events without deduplicating."""
    data = Dataset(spark, data_dir)
    feed_ratings = data.rating_feed.drop("event_id", "received_at")
    return data.ratings.drop("rating_id").unionByName(feed_ratings)


def events_with_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events whose user and movie both appear in the historical ratings."""
    data = Dataset(spark, data_dir)
    join_keys = "item_id", "user_id"
    known_ids = {
        key: materialize(data.ratings.select(key).distinct()) for key in join_keys
    }
    return joins.lookup_each(data.rating_feed.drop("received_at"), known_ids, "semi")


def ratings_not_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical ratings that match no feed event on all shared columns."""
    data = Dataset(spark, data_dir)
    feed_ratings = materialize(
        data.rating_feed.drop("event_id", "received_at").distinct()
    )
    return joins.lookup(data.ratings, feed_ratings, tuple(feed_ratings.columns), "anti")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `dev`, `validation` and total row counts, along with the column count."""
    ratings = Dataset(spark, data_dir).usable_ratings
    return (
        splits.holdout_split(ratings)
        .labelled()
        .selectExpr(
            "count_if(split = 'dev') AS n_dev",
            "count_if(split = 'validation') AS n_validation",
            "count(*) AS n_rows",
            f"{len(ratings.columns)} AS n_columns",
        )
    )


def zero_and_three_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings of exactly zero stars and exactly three stars."""
    ratings = Dataset(spark, data_dir).ratings
    return ratings.selectExpr(
        "count_if(rating = 0) AS n_zero", "count_if(rating = 3) AS n_three"
    )


def distinct_films_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of rated movies and users."""
    return Dataset(spark, data_dir).ratings.selectExpr(
        "count(DISTINCT item_id) AS n_items", "count(DISTINCT user_id) AS n_users"
    )


def earliest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest rating year and the earliest release year among rated movies."""
    data = Dataset(spark, data_dir)
    first_rating_times = data.ratings.groupBy("item_id").agg(F.min("ts").alias("ts"))
    min_years = first_rating_times.join(data.movies, "item_id", "left").agg(
        F.min(release_year()).alias("first_release"),
        F.min(utc_year()).alias("first_rating"),
    )
    return min_years.unpivot([], None, "name", "year")


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all valid ratings."""
    return Dataset(spark, data_dir).usable_ratings.selectExpr(
        "avg(rating) AS mean_rating"
    )


def spread_around_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of ratings against the global, per-movie and per-user means."""
    ratings = Dataset(spark, data_dir).usable_ratings
    groupings = {"global mean": [], "film mean": ["item_id"], "user mean": ["user_id"]}
    rmse_dfs = [
        ratings.groupBy(*keys)
        .agg(*exprs("count(*) AS n", "var_pop(rating) AS variance"))
        .selectExpr(
            f"'{method}' AS method",
            "sqrt(try_divide(sum(n * variance), sum(n))) AS rmse",
        )
        for method, keys in groupings.items()
    ]
    return joins.union_all(rmse_dfs)


def rating_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each valid rating value."""
    counts = support.group_sizes(Dataset(spark, data_dir).usable_ratings, "rating")
    return ranking.with_share(counts, "n")


def yearly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-star and half-star ratings per year."""
    keys = utc_year().alias("rating_year"), rating_type().alias("rating_type")
    return Dataset(spark, data_dir).ratings.groupBy(*keys).agg(F.count("*").alias("n"))


def ratings_with_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's year and the total rating count for that year."""
    years = Dataset(spark, data_dir).ratings.select(
        "rating_id", utc_year().alias("rating_year")
    )
    return support.with_group_size(years, "rating_year")


def item_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean valid rating per movie."""
    ratings = Dataset(spark, data_dir).usable_ratings
    return ratings.groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def item_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating standard deviation and standard error (null if rated once)."""
    grouped_ratings = Dataset(spark, data_dir).usable_ratings.groupBy("item_id")
    item_stats = grouped_ratings.agg(
        *exprs("count(*) AS n", "stddev_samp(rating) AS sd")
    )
    return item_stats.selectExpr("*", "sd / sqrt(n) AS se")


def lowest_rated_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the lowest mean rating, breaking ties by lowest ID."""
    return item_mean_ratings(spark, data_dir).orderBy("mean_rating", "item_id").limit(1)


def item_residual_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's residual sum and count, which determine its effect for any penalty."""
    fit = fit_items(Dataset(spark, data_dir).usable_ratings)
    residual_sum = f"item_sum - item_n * {double(fit.mu)} AS residual_sum"
    return fit.items.selectExpr("item_id", residual_sum, "item_n AS n")


def titled_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's regularized effect, rating count, title and genres."""
    data = Dataset(spark, data_dir)
    effects = fit_items(data.usable_ratings).item_effects(REGULARIZED.item)
    return joins.lookup(effects.withColumnRenamed("estimate", "b_i"), data.movies)


def user_shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's unregularized and regularized effects."""
    fit = fit_items_and_users(
        Dataset(spark, data_dir).usable_ratings, UNREGULARIZED, REGULARIZED
    )
    return fit.users.selectExpr(
        "user_id",
        f"{fit.user_effect(UNREGULARIZED)} AS original",
        f"{fit.user_effect(REGULARIZED)} AS regularized",
        "user_n AS n",
    )


def item_activity_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count with the square-root and log transforms used in charts."""
    counts = support.group_sizes(Dataset(spark, data_dir).ratings, "item_id")
    return counts.selectExpr("*", "sqrt(n) AS sqrt_n", "log10(n) AS log10_n")


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and title of each distinct rated movie."""
    data = Dataset(spark, data_dir)
    return popularity.item_counts(data.ratings, data.movies).select("item_id", "title")


def top_items_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating count per release year, including ties."""
    data = Dataset(spark, data_dir)
    counts = popularity.item_counts(data.ratings, data.movies)
    counts = counts.select("release_year", "item_id", "title", "n")
    order_by = [F.desc("n")]
    return ranking.get_top_k_per_group(
        counts, ["release_year"], order_by, 10, "n_rank", keep_ties=True
    )


def first_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first user to rate each movie, by `rating_id`."""
    ratings = Dataset(spark, data_dir).ratings
    return ratings.groupBy("item_id").agg(
        F.min_by("user_id", "rating_id").alias("user_id")
    )


def first_rating_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first rating, by `rating_id`."""
    ratings = Dataset(spark, data_dir).ratings
    return ranking.get_top_k_per_group(ratings, ["user_id"], ["rating_id"], 1).drop(
        "position"
    )


def users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort all users by descending rating count."""
    counts = support.group_sizes(Dataset(spark, data_dir).ratings, "user_id")
    return ranking.with_position(counts, [F.desc("n"), "user_id"]).orderBy("position")


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most ratings."""
    counts = support.group_sizes(Dataset(spark, data_dir).ratings, "user_id")
    return ranking.get_top_k(counts, [F.desc("n"), "user_id"], 10)


def common_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre combinations with at least 1,000 ratings."""
    data = Dataset(spark, data_dir)
    combinations = popularity.item_counts(data.ratings, data.movies).groupBy("genres")
    return combinations.agg(F.sum("n").alias("n")).filter("n >= 1000")


def combinations_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations by mean rating count per movie."""
    data = Dataset(spark, data_dir)
    return ranking.rank_categories_by_mean(
        popularity.item_counts(data.ratings, data.movies), "genres", "n"
    )


def film_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from the title of each movie in the catalogue."""
    movies = Dataset(spark, data_dir).movies
    return movies.select("item_id", "title", release_year().alias("release_year"))


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue into one row per movie and genre."""
    movies = Dataset(spark, data_dir).movies
    return movies.select("item_id", F.explode_outer(genre_pieces()).alias("genre"))


def drama_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies in the catalogue whose `genres` string contains Drama."""
    return Dataset(spark, data_dir).movies.filter(F.col("genres").rlike("Drama"))


def rating_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each rating as a timestamp."""
    return Dataset(spark, data_dir).ratings.select(
        "rating_id", instant().alias("rated_at")
    )


def rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC year of each rating."""
    return Dataset(spark, data_dir).ratings.select(
        "rating_id", utc_year().alias("rating_year")
    )


def rating_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each rating's timestamp to the nearest Sunday."""
    return Dataset(spark, data_dir).ratings.select(
        "rating_id", nearest_week().alias("week")
    )


def rating_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rating as whole-star or half-star."""
    return Dataset(spark, data_dir).ratings.select(
        "rating_id", rating_type().alias("rating_type")
    )


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw rating lines to TSV for tools that require a single-character delimiter."""
    tsv_line = F.regexp_replace("raw_line", raw.DELIMITER, "\t")
    return Dataset(spark, data_dir).rating_lines.select(
        "line_no", tsv_line.alias("line")
    )


def catalogue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw catalogue line into three string fields to help diagnose malformed IDs."""
    fields = zip(("id_text", "title", "genres"), raw.split_fields(3), strict=True)
    return (
        Dataset(spark, data_dir).movie_lines.withColumns(dict(fields)).drop("raw_line")
    )


def partially_parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parseable numeric fields from each raw rating line, including malformed lines."""
    return raw.parse_ratings_permissive(Dataset(spark, data_dir).rating_lines)
