"""Unit tests for column expressions."""

import math
from datetime import datetime

import pytest

from halfstar.functions.columns import double
from halfstar.functions.films import genre_pieces, genre_tags, release_year
from halfstar.functions.ratings import on_scale, rating_type, unusable
from halfstar.functions.time import (
    instant,
    nearest_week,
    utc_year,
    week_number,
    week_from_number,
)
from halfstar.sources.local import local_table
from tests.comparison import collect_rows

SUNDAY = 1_616_284_800
WEDNESDAY_NOON = 1_616_587_200
NEXT_SUNDAY = 1_616_889_600


@pytest.fixture
def check(spark):
    def _check(column_fn, data_type: str, expected: dict):
        df = local_table(spark, [(value,) for value in expected], f"x {data_type}")
        assert [row[0] for row in collect_rows(df.select(column_fn("x")))] == list(
            expected.values()
        )

    return _check


def test_nearest_week_rounds_to_sunday(check):
    expected = {
        SUNDAY: SUNDAY,
        WEDNESDAY_NOON - 1: SUNDAY,
        WEDNESDAY_NOON: NEXT_SUNDAY,
        0: 259_200,
        -43_201: -345_600,
        None: None,
    }
    check(nearest_week, "bigint", expected)


def test_year_boundary_is_utc_midnight(check):
    check(
        utc_year,
        "bigint",
        {946_684_799: 1999, 946_684_800: 2000, 0: 1970, -1: 1969, None: None},
    )


def test_out_of_range_timestamps_return_null(check):
    check(utc_year, "bigint", {2**63 - 1: None, -(2**63): None})
    check(instant, "bigint", {2**63 - 1: None, SUNDAY: datetime(2021, 3, 21)})


def test_release_year_requires_four_ascii_digits_before_last_character(check):
    expected = {
        "Name (1995)": 1995,
        "1995)": 1995,
        "Span (1994-1997)": 1997,
        "Emoji (2001🎞": 2001,
        "1995": None,
        "Padded (1995) ": None,
        "Signed (+199)": None,
        "Wide (１９９５)": None,
        "": None,
        None: None,
    }
    check(release_year, "string", expected)


def test_empty_and_duplicate_genres_are_dropped_only_from_tags(check):
    check(
        genre_pieces,
        "string",
        {"A||A| b|": ["A", "", "A", " b", ""], "": [""], None: None},
    )
    check(genre_tags, "string", {"A||A| b|": ["A", " b"], "": [], None: None})


def test_rating_type_classifies_whole_and_half_ratings(check):
    half_cases = dict.fromkeys([0.0, 2.5, 6.0, math.nan], "half_rating")
    check(
        rating_type,
        "double",
        {1.0: "whole_rating", 5.0: "whole_rating", None: None, **half_cases},
    )


def test_unusable_is_the_complement_of_on_scale(check):
    check(
        on_scale,
        "double",
        {0.5: True, 5.0: True, 0.49: False, math.nan: False, None: None},
    )
    check(
        unusable,
        "double",
        {0.5: False, 5.0: False, 0.49: True, math.nan: True, None: True},
    )


def test_double_literals_round_trip_through_sql(spark):
    values = [0.1 + 0.2, -1e-300, 2.5, 1e22, None]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values


def test_week_number_round_trips_including_extreme_timestamps(spark):
    offset = "id * 3600"
    timestamps = f"array({offset}, -{offset}, {2**63 - 1}L - {offset}, {-(2**63)}L + {offset}, NULL)"
    df = spark.range(400).selectExpr(f"explode({timestamps}) AS ts")
    weeks = df.select(week_from_number(week_number()), nearest_week()).collect()
    assert [actual for actual, _ in weeks] == [expected for _, expected in weeks]
