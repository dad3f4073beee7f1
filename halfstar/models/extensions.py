"""Extensions to the four-effect model: individual genre effects and movie age effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.genres import item_tags
from halfstar.functions.columns import double, exprs
from halfstar.functions.films import genre_tags, release_year
from halfstar.functions.metrics import rmse
from halfstar.functions.time import utc_year
from halfstar.models.bias import effect_lookups
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    Penalties,
    fit_four_effects,
    fit_items,
    fit_users_and_cells,
    fit_week_and_genres,
    residual_cells,
)
from halfstar.operators.joins import lookup, lookup_each
from halfstar.sources.scratch import materialize

# Regularization penalty that shrinks a user's genre affinity toward zero.
AFFINITY_PENALTY = 5.0


def single_genre_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each tag's mean residual `b_tag` after unregularized item, user and week effects."""
    fit, context = fit_four_effects(ratings, movies)
    item_counts = fit.items.groupBy("genres").agg(F.count("*").alias("n_items"))
    # A tag's effect is the weighted mean effect of the genre combinations that contain it.
    b_tag = "sum(n * estimate) / sum(n) AS b_tag"
    return (
        context["genres"]
        .unionByName(item_counts, allowMissingColumns=True)
        .withColumn("genre", F.explode(genre_tags()))
        .groupBy("genre")
        .agg(*exprs("sum(n) AS n", "sum(n_items) AS n_items", b_tag))
    )


def age_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the four-effect model's mean residual `b_age` by years from release to rating."""
    item_fit = fit_items(ratings, _movie_details(movies))
    _, cells = residual_cells(_with_year(ratings), item_fit, [UNREGULARIZED], _age())
    effects = effect_lookups(fit_week_and_genres(ratings, item_fit, *cells))
    by_week, by_genres = cells
    residuals = lookup(by_week, effects["week"]).selectExpr(
        "age", "n", "total - n * b_t AS total"
    )
    genre_offsets = lookup(by_genres, effects["genres"]).selectExpr(
        "age", "0L AS n", "-n * b_g AS total"
    )
    return (
        residuals.unionByName(genre_offsets)
        .groupBy("age")
        .agg(*exprs("sum(n) AS n", "sum(total) / sum(n) AS b_age"))
    )


def genre_affinity(
    ratings: DataFrame,
    movies: DataFrame,
    penalties: Penalties = REGULARIZED,
    affinity_penalty: float = AFFINITY_PENALTY,
) -> DataFrame:
    """Return the regularized mean residual per user and genre tag, after item and user effects."""
    fit = fit_items(ratings, item_tags(movies))
    affinity = f"sum(residual) / (count(*) + {double(affinity_penalty)}) AS affinity"
    return (
        fit.own_residuals(ratings.filter("user_id IS NOT NULL"), penalties)
        .select("user_id", F.explode("tags").alias("genre"), "residual")
        .groupBy("user_id", "genre")
        .agg(*exprs("count(*) AS n", affinity))
    )


def compare_extensions(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalties: Penalties = REGULARIZED,
) -> DataFrame:
    """Return the test RMSE of the regularized model (`base`) and of variants with one extra effect.

    The variants add `release_year`, `age`, `genres`, or the average effect of the item's `tags`.
    """
    item_fit = fit_items(train, _movie_details(movies))
    fit, (by_year, by_age, by_genres) = fit_users_and_cells(
        _with_year(train), item_fit, [penalties], ["release_year"], [_age()], ["genres"]
    )
    effects = {
        "release_year": materialize(_mean_residual(by_year, "release_year")),
        "age": materialize(_mean_residual(by_age, "age")),
        "genres": _combination_and_tag_effects(by_genres),
    }
    scored = lookup_each(_with_age(fit.residuals(_with_year(test), penalties)), effects)
    errors = {"base": "residual"} | {
        name: f"residual - coalesce(b_{name}, 0)" for name in (*effects, "tags")
    }
    scores = [
        f"struct('{variant}' AS variant, count(*) AS n, {rmse(error)} AS rmse)"
        for variant, error in errors.items()
    ]
    return scored.selectExpr(f"array({', '.join(scores)}) AS scores").select(
        F.inline("scores")
    )


def _movie_details(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", "genres", release_year().alias("release_year"))


def _with_year(ratings: DataFrame) -> DataFrame:
    """Add `rating_year` before any shuffle, as it compresses much better than the timestamp."""
    return ratings.withColumn("rating_year", utc_year())


def _age() -> Column:
    return (F.col("rating_year") - F.col("release_year")).alias("age")


def _with_age(df: DataFrame) -> DataFrame:
    return df.select("*", _age())


def _mean_residual(cells: DataFrame, key: str) -> DataFrame:
    return cells.groupBy(key).agg(F.expr(f"sum(total) / sum(n) AS b_{key}"))


def _combination_and_tag_effects(cells: DataFrame) -> DataFrame:
    """Return each genre combination's effect `b_genres` and its average tag effect `b_tags`."""
    combinations = cells.groupBy("genres").agg(
        *exprs("sum(n) AS n", "sum(total) AS total")
    )
    exploded = materialize(
        combinations.withColumn("tag", F.explode_outer(genre_tags()))
    )
    return materialize(
        lookup(
            exploded, _mean_residual(exploded.filter("tag IS NOT NULL"), "tag"), "tag"
        )
        .groupBy("genres")
        .agg(*exprs("first(total / n) AS b_genres", "avg(b_tag) AS b_tags"))
    )
