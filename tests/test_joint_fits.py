"""Tests that jointly fitted models satisfy their defining equations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models import regression
from halfstar.models.fitting import REGULARIZED, fit_full_model
from halfstar.operators.splits import nested_split
from halfstar.queries import evaluation, modelling
from halfstar.sources import schemas
from halfstar.sources.dataset import Dataset
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.datasets import make_ratings_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(spark, request) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def test_item_and_user_effects_converge_to_fixed_point(data):
    fitted = modelling.converged_item_user_effects(data.spark, data.folder).toPandas()
    effects = {
        entity: group.set_index("entity_id")
        for entity, group in fitted.groupby("effect")
    }
    ratings = data.usable_ratings.toPandas()
    centred = ratings.rating - ratings.rating.mean()
    for entity, other_entity, penalty in (("item", "user", 2.5), ("user", "item", 5)):
        residuals = centred - ratings[f"{other_entity}_id"].map(
            effects[other_entity].estimate
        )
        groups = residuals.groupby(ratings[f"{entity}_id"])
        assert effects[entity].n.to_dict() == groups.size().to_dict()
        assert (
            effects[entity].estimate - groups.sum() / (groups.size() + penalty)
        ).abs().max() < 1e-3


def brute_force_ridge(ratings, movies) -> list[tuple]:
    rows = ratings.join(movies, "item_id", "left").collect()
    tag_sets = [set((row.genres or "").split("|")) - {""} for row in rows]
    tags = sorted(set().union(*tag_sets))
    features = np.array(
        [[1, *(tag in row_tags for tag in tags)] for row_tags in tag_sets]
    )
    normal_matrix = features.T @ features + np.diag([0] + [5] * len(tags))
    weights = np.linalg.solve(normal_matrix, features.T @ [row.rating for row in rows])
    return list(
        zip([None, *tags], features.sum(axis=0).tolist(), weights.tolist(), strict=True)
    )


def test_tag_weights_match_dense_ridge_regression(data):
    actual = modelling.genre_tag_regression(data.spark, data.folder)
    assert_same_rows(actual, brute_force_ridge(data.usable_ratings, data.movies))


def test_tag_weights_match_dense_ridge_regression_with_over_500_tags(spark):
    genres = [f"common {i % 4}|rare {i}|rare {i * 7 % 520}" for i in range(520)] + [
        None
    ]
    movies = local_table(
        spark, [(i, "", text) for i, text in enumerate(genres)], schemas.MOVIES_SCHEMA
    )
    ratings = make_ratings_df(
        spark, [(1, i % 523, 1.0 + i * i % 7 / 2) for i in range(700)]
    )
    actual = regression.genre_tag_weights(ratings, movies)
    assert_same_rows(actual, brute_force_ridge(ratings, movies), tolerance=1e-7)


def brute_force_weights(model, test, validation, movies) -> tuple:
    def build_features_and_target(df) -> tuple[np.ndarray, pd.Series]:
        terms = model.with_terms(df, movies).toPandas()
        effects = terms[["b_i", "b_u", "b_t", "b_g"]].astype(float).fillna(0)
        return np.column_stack([np.ones(len(terms)), effects]), terms.rating - terms.mu

    weights = np.linalg.lstsq(*build_features_and_target(test), rcond=1e-9)[0]
    features, target = build_features_and_target(validation)
    rmses = [
        np.sqrt(np.mean((target - features @ w) ** 2))
        for w in ([0, 1, 1, 1, 1], weights)
    ]
    return *weights.tolist(), len(target), *map(float, rmses)


def test_learned_effect_weights_match_dense_least_squares(data):
    split = nested_split(data.usable_ratings)
    model = fit_full_model(split.train, data.movies, REGULARIZED)
    expected = brute_force_weights(model, split.test, split.validation, data.movies)
    assert_same_rows(
        evaluation.learned_effect_weights(data.spark, data.folder), [expected]
    )


def test_underdetermined_effect_weights_use_minimum_norm_solution(spark):
    movies = local_table(spark, [], schemas.MOVIES_SCHEMA)
    train = make_ratings_df(
        spark, [(i % 3, i % 4, 0.5 + i % 7 / 2, 0) for i in range(24)]
    )
    model = fit_full_model(train, movies, REGULARIZED)
    test = train.where("rating_id <= 2")
    actual = regression.learn_effect_weights(model, test, train, movies)
    assert_same_rows(
        actual, [brute_force_weights(model, test, train, movies)], tolerance=1e-7
    )
