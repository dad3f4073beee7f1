"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from halfstar.models.ladder import fit_ladder
from halfstar.operators.splits import nested_split
from halfstar.queries import evaluation, exploration, exploration_sql
from halfstar.sources.dataset import Dataset
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_audience_counts_within_tolerance(spark, data_dir):
    _, rows = run_sql(exploration_sql.EXACT_AUDIENCE_COUNTS, data_dir)
    exact_counts = {row[:3]: row[3:] for row in rows}
    actual = collect_rows(exploration.approx_audience_counts(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], exact_counts)
    for row in actual:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_approx_activity_quantiles_within_tolerance(spark, data_dir):
    ratings = Dataset(spark, data_dir).usable_ratings.toPandas()
    actual = collect_rows(exploration.approx_activity_quantiles(spark, data_dir))
    assert (
        len({row[:2] for row in actual}) == len(actual) == (24 if len(ratings) else 0)
    )
    for measure, percentile, n, estimate in actual:
        entity, statistic = measure.split("_")
        values = ratings.groupby(f"{entity}_id").rating.agg(statistic).to_numpy()
        assert n == len(values)
        assert abs(values - estimate).min() < 1e-9
        assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5
        assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5


def test_approx_most_rated_items_within_tolerance(spark, data_dir):
    counts = Counter(row.item_id for row in Dataset(spark, data_dir).ratings.collect())
    max_error = math.ceil(counts.total() / 100_000)
    actual = sorted(collect_rows(exploration.approx_most_rated_items(spark, data_dir)))
    assert [row[0] for row in actual] == list(range(1, min(100, len(counts)) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[3], row[1]))
    excluded_counts = [
        n for item, n in counts.items() if item not in {row[1] for row in actual}
    ]
    for _, item, _, estimate in actual:
        assert abs(estimate - counts[item]) <= max_error
        assert max(excluded_counts, default=0) <= counts[item] + 2 * max_error


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, sample_dir
):
    data = Dataset(spark, sample_dir)
    split = nested_split(data.usable_ratings)
    predictions = fit_ladder(split.train, data.movies).predict(split.test).toPandas()
    actual = collect_rows(evaluation.rmse_bootstrap_interval(spark, sample_dir))
    assert sorted(row[0] for row in actual) == [1, 2, 3, 7, 8]
    for step, n, rmse, lower, upper in actual:
        squared_errors = (predictions.rating - predictions[f"pred_{step}"]) ** 2
        assert (n, rmse) == pytest.approx(
            (len(squared_errors), math.sqrt(squared_errors.mean()))
        )
        se = squared_errors.std() / (2 * rmse * math.sqrt(n))
        assert (lower, upper) == pytest.approx(
            (rmse - 1.96 * se, rmse + 1.96 * se), abs=se
        )
    assert_same_rows(evaluation.rmse_bootstrap_interval(spark, sample_dir), actual)


def test_bootstrap_intervals_are_null_for_empty_test_set(spark, empty_dir):
    expected = [(step, 0, None, None, None) for step in (1, 2, 3, 7, 8)]
    assert_same_rows(evaluation.rmse_bootstrap_interval(spark, empty_dir), expected)
