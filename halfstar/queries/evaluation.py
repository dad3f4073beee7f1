"""Queries for held-out predictions, error metrics and regularization tuning.

`splits` is the output directory of `train_test_split`. If omitted, the same split is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import (
    diagnostics,
    extensions,
    factors,
    ladder,
    neighbours,
    regression,
    replay,
)
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    fit_full_model,
    fit_regularized_model,
)
from halfstar.models.sweeps import PenaltySweep
from halfstar.operators.splits import NestedSplit
from halfstar.plans import effects, study, training
from halfstar.plans.splits import store_nested_split, get_or_create_split
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path

_PREDICTION_COLUMNS = ("rating_id", "rating", "mu", "b_i", "b_u", "b_t", "b_g", "pred")


def full_study_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study from raw files; return ten test RMSEs and the final validation RMSE."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("rating_lines"), dataset.path("movie_lines")
    return study.run_study(
        spark, *input_paths, output or new_scratch_path(spark), file_format="parquet"
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the test RMSE of each of the ten models, flagging the best one."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    return ladder.fit_ladder(split.train, dataset.movies).leaderboard(split.held_out)


def fit_from_stored_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    splits: str | None = None,
) -> DataFrame:
    """Fit effects on a stored split, save them, and return the test RMSE of each estimate."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    if not splits:
        store_nested_split(dataset.usable_ratings, output)
    effects.fit_effects(splits or output, dataset.movies, output)
    return effects.score_estimates(splits or output, dataset.movies, output)


def best_model(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the model with the lowest test RMSE."""
    leaderboard_df = model_leaderboard(spark, data_dir, splits)
    return leaderboard_df.filter("is_best").select("step", "method", "rmse")


def item_user_rmse(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the test RMSE of the global mean plus unregularized item and user effects."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return ladder.score(
        fit_regularized_model(split.train, UNREGULARIZED).predict(split.test)
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Predict each test rating with the unregularized and mixed four-effect models."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    predictions_df = ladder.fit_ladder(split.train, dataset.movies).predict(
        split.held_out
    )
    return predictions_df.selectExpr(
        "rating_id",
        "rating",
        f"pred_{ladder.UNREGULARIZED_STEP} AS pred_plain",
        f"pred_{ladder.MIXED_STEP} AS pred_mixed",
    )


def predict_mixed(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the mixed model's test predictions with their regularized and unregularized terms."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    model = fit_full_model(split.train, dataset.movies, REGULARIZED)
    return model.predict(split.test, dataset.movies).select(*_PREDICTION_COLUMNS)


def predict_final(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the final model's validation predictions with the contribution of each effect."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    model = ladder.fit_final_model(split, dataset.movies)
    return model.predict(split.validation, dataset.movies).select(*_PREDICTION_COLUMNS)


def final_validation_rmse(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """The headline result: the final model's error on the untouched validation set."""
    return ladder.score(predict_final(spark, data_dir, splits))


def sweep_item_lambda(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the item model's test RMSE for each of 41 penalties."""
    return _build_penalty_sweep(spark, data_dir, splits).item_penalties()


def best_lambda(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the item penalty with the lowest test RMSE."""
    return sweep_item_lambda(spark, data_dir, splits).filter("is_best").drop("is_best")


def sweep_shared_lambda(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the test RMSE for each of 11 penalties shared by the item and user effects."""
    return _build_penalty_sweep(spark, data_dir, splits).shared_penalties()


def sweep_lambda_grid(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the test RMSE for each of 1,681 pairs of item and user penalties."""
    return _build_penalty_sweep(spark, data_dir, splits).penalty_pairs()


def tune_and_validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    splits: str | None = None,
) -> DataFrame:
    """Tune both penalties, save the final model and evaluate it on the validation set."""
    dataset = Dataset(spark, data_dir)
    model_path = f"{output or new_scratch_path(spark)}/model"
    return training.tune_and_validate(
        get_or_create_split(dataset, splits), dataset.movies, model_path
    )


def largest_residuals(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the 40 test ratings with the largest absolute residuals under the item model."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return diagnostics.largest_residuals(
        split.train, split.test, Dataset(spark, data_dir).movies
    )


def rmse_by_support(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return unregularized and regularized test RMSE, bucketed by item and user rating counts."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return diagnostics.rmse_by_support(split.train, split.held_out)


def prediction_calibration(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Compare the regularized model's mean prediction with the mean rating per prediction bin."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return diagnostics.calibration(split.train, split.held_out)


def rmse_bootstrap_interval(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Bootstrap 95% confidence intervals for test RMSE to distinguish model gains from noise."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return diagnostics.bootstrap_intervals(split.train, split.held_out)


def extended_model_leaderboard(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Evaluate the regularized model plus a release year, age, genre combination or genre effect."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    return extensions.compare_extensions(split.train, split.held_out, dataset.movies)


def learned_effect_weights(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Fit weights for the four effects on the test set and evaluate them on the validation set."""
    dataset = Dataset(spark, data_dir)
    split = get_or_create_split(dataset, splits)
    model = fit_full_model(split.train, dataset.movies, REGULARIZED)
    return regression.learn_effect_weights(
        model, split.test, split.validation, dataset.movies
    )


def cross_validated_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's RMSE for each of five cross-validation folds."""
    return replay.cross_validate(Dataset(spark, data_dir).usable_ratings)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's RMSE for a model fitted on all earlier years."""
    return replay.yearly_backtest(Dataset(spark, data_dir).usable_ratings)


def neighbour_predictions(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Predict test ratings from the user's ratings of similar items; include the nearest item."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return neighbours.predict_by_neighbours(split.train, split.held_out)


def latent_factor_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    splits: str | None = None,
) -> DataFrame:
    """Train and save a latent factor model; return its test predictions alongside the baseline."""
    split = _get_split_without_timestamps(spark, data_dir, splits)
    model = training.train_factor_model(
        split.train, f"{output or new_scratch_path(spark)}/model"
    )
    return model.predict(split.test).select("rating_id", "rating", "baseline", "pred")


def latent_factor_tuning(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return test RMSE by number of factors and penalty, plus the best model's validation RMSE."""
    return factors.tune_factors(_get_split_without_timestamps(spark, data_dir, splits))


def _get_split_without_timestamps(
    spark: SparkSession, data_dir: str, splits: str | None
) -> NestedSplit:
    """Return the split without `ts`, which models with no week effect do not need."""
    return get_or_create_split(Dataset(spark, data_dir), splits, "ts")


def _build_penalty_sweep(
    spark: SparkSession, data_dir: str, splits: str | None
) -> PenaltySweep:
    split = _get_split_without_timestamps(spark, data_dir, splits)
    return PenaltySweep(split.train, split.test)
