"""Test models and metrics against hand-computed values for two synthetic users and movies.

The global mean is 3. The unregularized effects are 1 and -1 for items, 1/2 and -1/2 for users,
and then 1/2 and -1/6 for weeks. Setting both penalties to 2 halves the item and user effects,
giving predictions of 3.75, 2.75, 3.25 and 2.25 and residuals of 1.25, -0.75, -0.25 and -0.25.
"""

import hashlib
from itertools import count
from math import log2, sqrt

import pytest

from halfstar.functions.time import WEEK
from halfstar.models import diagnostics, extensions, joint, replay
from halfstar.models.fitting import UNREGULARIZED, Penalties
from halfstar.sources import schemas
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.datasets import make_ratings_df

HALVING_PENALTIES = Penalties(2.0, 2.0)
TS_2001 = 992_131_200
TS_2002 = TS_2001 + 52 * WEEK
TRAIN = [
    (1, 10, 5.0, TS_2001),
    (1, 20, 2.0, TS_2002),
    (2, 10, 3.0, TS_2002),
    (2, 20, 2.0, TS_2002),
]
TEST = [(1, 10, 4.0, TS_2002), (2, 10, 4.0, TS_2002), (2, 20, 1.0, TS_2002)]


@pytest.fixture
def train(spark):
    return make_ratings_df(spark, TRAIN)


@pytest.fixture
def held_out(spark):
    return make_ratings_df(spark, TEST)


@pytest.fixture
def movies(spark):
    rows = [(10, "Dawn (2000)", "Drama|War"), (20, "Dusk (1999)", "Drama")]
    return local_table(spark, rows, schemas.MOVIES_SCHEMA)


def test_single_genre_effects_average_residuals_after_item_user_and_week(train, movies):
    # The residuals after the item, user and week effects are 0, -1/3, -1/3 and 2/3.
    expected = [("Drama", 4, 2, 0.0), ("War", 2, 1, -1 / 6)]
    assert_same_rows(extensions.single_genre_effects(train, movies), expected)


def test_age_effects_average_full_model_residuals(train, movies):
    # The residuals after all four effects are 1/6, -1/2, -1/6 and 1/2, at item ages 1, 3, 2 and 3.
    expected = [(1, 1, 1 / 6), (2, 1, -1 / 6), (3, 2, 0.0)]
    assert_same_rows(extensions.age_effects(train, movies), expected)


def test_genre_affinities_are_regularized_mean_residuals(train, movies):
    user1_rows = [(1, "Drama", 2, 0.5 / 7), (1, "War", 1, 1.25 / 6)]
    user2_rows = [(2, "Drama", 2, -0.5 / 7), (2, "War", 1, -0.25 / 6)]
    assert_same_rows(
        extensions.genre_affinity(train, movies, penalties=HALVING_PENALTIES),
        user1_rows + user2_rows,
    )


def test_second_backfit_cycle_updates_user_week_and_genre_effects(train, movies):
    expected = [
        *[("item", "10", 1.0, 2), ("item", "20", -1.0, 2)],
        *[("user", "1", 1 / 3, 2), ("user", "2", -1 / 3, 2)],
        *[("week", str(TS_2001), 5 / 6, 1), ("week", str(TS_2002), -5 / 18, 3)],
        *[("genres", "Drama|War", -5 / 18, 2), ("genres", "Drama", 5 / 18, 2)],
    ]
    assert_same_rows(
        joint.backfit(train, movies, 2, UNREGULARIZED).estimates(), expected
    )


def test_extensions_are_scored_on_top_of_base_model(train, held_out, movies):
    # Sum of squared errors per variant, in units of 1/16.
    sse = {"base": 1 + 9 + 25, "release_year": 1 + 1 + 9, "genres": 1 + 1 + 9}
    sse |= {"age": 4 + 16 + 9, "tags": 0 + 4 + 25}
    expected = [(variant, 3, sqrt(total / 48)) for variant, total in sse.items()]
    assert_same_rows(
        extensions.compare_extensions(train, held_out, movies, HALVING_PENALTIES),
        expected,
    )


def test_calibration_rounds_quarter_stars_up(train, held_out):
    expected = [
        (8, 1, 3.75, 4.0, 0.25),
        (7, 1, 3.25, 4.0, 0.75),
        (5, 1, 2.25, 1.0, 1.25),
    ]
    assert_same_rows(
        diagnostics.calibration(train, held_out, HALVING_PENALTIES), expected
    )


def test_rmse_by_support(train, held_out):
    expected = [(1, 1, 3, 0.5, sqrt(35 / 48))]
    assert_same_rows(
        diagnostics.rmse_by_support(train, held_out, HALVING_PENALTIES), expected
    )


def test_cross_validation_uses_out_of_fold_predictions(spark):
    def generate_fold_ids(fold: int):
        digests = (
            (i, hashlib.md5(f"1:fold:{i}".encode()).hexdigest()) for i in count()
        )
        return (i for i, digest in digests if int(digest[:8], 16) % 5 == fold)

    rows = [
        (i, *row)
        for row, i in [
            *zip(TRAIN, generate_fold_ids(0)),
            *zip(TEST[:1], generate_fold_ids(1)),
        ]
    ]
    actual = replay.cross_validate(
        local_table(spark, rows, schemas.RATINGS_SCHEMA), penalties=HALVING_PENALTIES
    )
    assert_same_rows(actual, [(0, 4, 3, sqrt((1 + 4 + 1 + 4) / 4)), (1, 1, 0, 0.25)])
