"""Model fitting, refresh and scoring queries over the valid ratings or a `rows` subset of them."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics, extensions, joint, regression
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    fit_full_model,
    fit_items,
    fit_items_and_users,
)
from halfstar.models.ladder import UNTUNED_ITEM_PENALTY
from halfstar.plans import training
from halfstar.plans.splits import ALL, Rows
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def model_global_mean(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the baseline model: the global mean `mu` and the rating count `n`."""
    return rows.of(spark, data_dir).usable_ratings.selectExpr(
        "avg(rating) AS mu", "count(*) AS n"
    )


def effect_item(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Estimate item effects: each movie's mean deviation from the global mean."""
    fit = fit_items(rows.of(spark, data_dir).usable_ratings)
    return fit.item_effects(UNREGULARIZED.item).withColumnRenamed("estimate", "b_i")


def effect_user(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Estimate user effects: each user's mean residual after the global mean and item effects."""
    fit = fit_items_and_users(rows.of(spark, data_dir).usable_ratings, UNREGULARIZED)
    return fit.user_effects(UNREGULARIZED).withColumnRenamed("estimate", "b_u")


def effect_week(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Estimate week effects: each week's mean residual after item and user effects."""
    dataset = rows.of(spark, data_dir)
    model = fit_full_model(dataset.usable_ratings, dataset.movies)
    return model.effects["week"].withColumnRenamed("estimate", "b_t")


def effect_genres(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Estimate genre combination effects from the residuals after item, user and week effects."""
    dataset = rows.of(spark, data_dir)
    model = fit_full_model(dataset.usable_ratings, dataset.movies)
    return model.effects["genres"].withColumnRenamed("estimate", "b_g")


def effect_item_regularized(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Estimate regularized item effects, which shrink toward zero for movies with few ratings."""
    fit = fit_items(rows.of(spark, data_dir).usable_ratings)
    return fit.item_effects(REGULARIZED.item).withColumnRenamed("estimate", "b_i")


def effect_user_regularized(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Estimate regularized user effects from the residuals after regularized item effects."""
    fit = fit_items_and_users(rows.of(spark, data_dir).usable_ratings, REGULARIZED)
    return fit.user_effects(REGULARIZED).withColumnRenamed("estimate", "b_u")


def fit_bias_model(
    spark: SparkSession, data_dir: str, output: str | None = None, rows: Rows = ALL
) -> DataFrame:
    """Fit and save the global mean with unregularized item, user, week and genres effects."""
    dataset = rows.of(spark, data_dir)
    path = f"{output or new_scratch_path(spark)}/model"
    return training.train_full_model(dataset.usable_ratings, dataset.movies, path)


def fit_regularized_model(
    spark: SparkSession, data_dir: str, output: str | None = None, rows: Rows = ALL
) -> DataFrame:
    """Fit and save the global mean with regularized item and user effects."""
    path = f"{output or new_scratch_path(spark)}/model"
    return training.train_shrunk_model(rows.of(spark, data_dir).usable_ratings, path)


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the regularized model, update it from the feed, and return old and new estimates."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    training.train_shrunk_model(dataset.usable_ratings, f"{output}/base_model")
    return training.refresh_model(
        f"{output}/base_model",
        dataset.usable_ratings,
        dataset.rating_feed,
        f"{output}/model",
    )


def score_request_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the partly regularized full model, then write a prediction per request."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    training.train_full_model(
        dataset.usable_ratings, dataset.movies, f"{output}/model", REGULARIZED
    )
    return training.score_requests(
        f"{output}/model", dataset.score_requests, dataset.movies, output
    )


def extreme_item_effects(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the top and bottom ten movies by unregularized effect. Most have few ratings."""
    dataset = rows.of(spark, data_dir)
    return diagnostics.extreme_item_effects(dataset.usable_ratings, dataset.movies)


def top_effects_with_support(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the ten highest unregularized item effects with their rating counts."""
    return (
        extreme_item_effects(spark, data_dir, rows).filter("side = 'top'").drop("side")
    )


def extreme_regularized_effects(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return the top and bottom ten movies by regularized effect."""
    dataset = rows.of(spark, data_dir)
    return diagnostics.extreme_item_effects(
        dataset.usable_ratings, dataset.movies, UNTUNED_ITEM_PENALTY
    )


def shrinkage_comparison(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Return each movie's unregularized effect, regularized effect and rating count."""
    return diagnostics.shrinkage_comparison(rows.of(spark, data_dir).usable_ratings)


def shrinkage_path(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Summarize the regularization path of the item effects over the penalty grid."""
    return diagnostics.shrinkage_path(rows.of(spark, data_dir).usable_ratings)


def effect_single_genre(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Estimate an effect per individual genre rather than per genre combination."""
    dataset = rows.of(spark, data_dir)
    return extensions.single_genre_effects(dataset.usable_ratings, dataset.movies)


def effect_item_age(spark: SparkSession, data_dir: str, rows: Rows = ALL) -> DataFrame:
    """Estimate the effect of movie age, in years between release and rating."""
    dataset = rows.of(spark, data_dir)
    return extensions.age_effects(dataset.usable_ratings, dataset.movies)


def user_genre_affinity(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Estimate user-genre affinities from the residuals after item and user effects."""
    dataset = rows.of(spark, data_dir)
    return extensions.genre_affinity(dataset.usable_ratings, dataset.movies)


def backfit_bias_model(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Estimate item, user, week and genres effects with five backfitting iterations."""
    dataset = rows.of(spark, data_dir)
    return joint.backfit(dataset.usable_ratings, dataset.movies).estimates()


def converged_item_user_effects(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Jointly fit regularized item and user effects until convergence."""
    estimates = joint.fit_jointly(rows.of(spark, data_dir).usable_ratings).estimates()
    return estimates.selectExpr(
        "effect", "bigint(effect_key) AS entity_id", "n", "estimate"
    )


def genre_tag_regression(
    spark: SparkSession, data_dir: str, rows: Rows = ALL
) -> DataFrame:
    """Jointly fit per-genre regression weights to predict ratings of cold-start movies."""
    dataset = rows.of(spark, data_dir)
    return regression.genre_tag_weights(dataset.usable_ratings, dataset.movies)
