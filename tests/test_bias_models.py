"""Test additive bias models on eight ratings, against results derived with exact fractions."""

from itertools import product

import pytest

from halfstar.models import sweeps
from halfstar.models.bias import BiasModel
from halfstar.models.fitting import (
    Penalties,
    fit_full_model,
    fit_items,
    fit_regularized_model,
)
from halfstar.models.ladder import fit_ladder, refit_on_dev, score
from halfstar.models.replay import yearly_backtest
from halfstar.sources import schemas
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows, collect_rows
from tests.datasets import make_ratings_df

WEEK_A, WEEK_B = 1_616_284_800, 1_616_889_600
WEDNESDAY_NOON = 1_616_587_200


@pytest.fixture(scope="module")
def movies(spark):
    genres_by_item = {1: "Comedy|Drama", 2: "Drama", 3: "Comedy|Drama", 4: "Drama"}
    return local_table(
        spark,
        [(item_id, "", genres) for item_id, genres in genres_by_item.items()],
        schemas.MOVIES_SCHEMA,
    )


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (1, 1, 5.0, WEEK_A),
        (1, 2, 3.0, WEDNESDAY_NOON - 1),
        (2, 1, 4.0, WEDNESDAY_NOON),
        (2, 2, 2.0, WEEK_A),
        (3, 1, 3.0, WEEK_B),
        (3, 3, 4.0, WEEK_B - 1),
    ]
    return make_ratings_df(spark, rows)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_ratings_df(spark, [(1, 3, 4.5, WEEK_B), (3, 2, 2.5, WEEK_A)])


@pytest.fixture(scope="module")
def model(train, movies):
    return fit_full_model(train, movies)


def estimates(model: BiasModel, effect: str) -> list[float]:
    return [row[1] for row in sorted(collect_rows(model.effects[effect]))]


def test_unregularized_effects_are_fitted_sequentially_on_residuals(model):
    assert model.mu == 7 / 2
    assert estimates(model, "item") == pytest.approx([1 / 2, -1, 1 / 2])
    assert estimates(model, "user") == pytest.approx([3 / 4, -1 / 4, -1 / 2])
    assert estimates(model, "week") == pytest.approx([-1 / 12, 1 / 12])
    assert estimates(model, "genres") == pytest.approx([1 / 12, -1 / 6])


def test_regularized_user_effects_are_fitted_after_item_effects(train):
    regularized_model = fit_regularized_model(train)
    assert estimates(regularized_model, "item") == pytest.approx(
        [3 / 11, -4 / 9, 1 / 7]
    )
    assert estimates(regularized_model, "user") == pytest.approx(
        [116 / 693, -82 / 693, -32 / 539]
    )


def test_leaderboard_reports_rmse_for_all_ten_models(train, held_out, movies):
    leaderboard = (
        fit_ladder(train, movies).leaderboard(held_out).orderBy("step").collect()
    )
    unregularized_rmse = [1.0, 0.353553, 0.395285, 0.475073, 0.606676]
    regularized_rmse = [0.821730, 0.722266, 0.600817, 0.518746, 0.408796]
    assert [row.rmse for row in leaderboard] == pytest.approx(
        unregularized_rmse + regularized_rmse, abs=1e-6
    )
    assert [row.step for row in leaderboard if row.is_best] == [2]


def test_rmse_is_null_when_any_prediction_is_missing(spark, model, movies):
    ratings_df = make_ratings_df(spark, [(1, 1, 5.0, WEEK_A), (1, 1, 5.0, 0)])
    assert_same_rows(score(model.predict(ratings_df, movies)), [(2, 1, None, 0.25)])


def test_reloaded_model_uses_zero_effect_for_unknown_keys(
    spark, model, movies, tmp_path
):
    model.save(str(tmp_path))
    cold_start_df = make_ratings_df(spark, [(None, 4, None, WEEK_B)])
    predictions_df = BiasModel.load(spark, str(tmp_path)).predict(
        cold_start_df, movies, "zero"
    )
    assert_same_rows(
        predictions_df.select("pred", "n_unknown"), [(7 / 2 + 1 / 12 - 1 / 6, 2)]
    )


def test_final_refit_preserves_training_mean(spark, train):
    dev_df = train.union(make_ratings_df(spark, [(9, 9, 0.5, WEEK_A)]))
    refitted_model = refit_on_dev(dev_df, fit_items(train))
    assert refitted_model.mu == 7 / 2
    assert estimates(refitted_model, "item")[-1] == pytest.approx(
        (0.5 - 7 / 2) / (1 + 2.5)
    )


def test_multi_pass_sweep_matches_individual_fits(train, held_out, monkeypatch):
    monkeypatch.setattr(sweeps, "ITEM_PENALTIES_PER_PASS", 1)
    grids = (0.0, 3.0), (0.5, 7.0)
    expected = [
        (
            *pair,
            score(fit_regularized_model(train, Penalties(*pair)).predict(held_out))
            .first()
            .rmse,
        )
        for pair in product(*grids)
    ]
    result_df = sweeps.PenaltySweep(train, held_out).penalty_pairs(*grids)
    assert_same_rows(result_df.drop("is_best"), expected)


def test_penalty_grid_includes_endpoint():
    assert sweeps.penalty_grid(0, 0.3, 0.1) == pytest.approx((0, 0.1, 0.2, 0.3))


def test_yearly_backtest_has_no_lookahead_bias(spark):
    seconds_per_year = 31_557_600
    rows = [
        (i % 3, i % 4, 1.0 + i % 5, (2 + i // 3) * seconds_per_year + 10**6)
        for i in range(66)
    ]
    full_backtest_df = yearly_backtest(make_ratings_df(spark, rows))
    early_backtest_df = yearly_backtest(make_ratings_df(spark, rows[:15]))
    assert full_backtest_df.count() == 21
    assert_same_rows(full_backtest_df.filter("rating_year <= 1976"), early_backtest_df)
