"""Test histograms, box plots and LOESS smoothing against hand-computed or NumPy results."""

import math

import numpy as np
import pytest

from halfstar.functions.time import WEEK
from halfstar.operators import smoothing
from halfstar.operators.boxplot import boxplot, outliers
from halfstar.operators.histogram import histogram
from halfstar.queries import charts, exploration
from halfstar.sources.local import local_table
from tests import datasets
from tests.comparison import assert_same_rows, collect_rows


def values(spark, *numbers):
    return local_table(spark, zip(numbers), "value double")


def test_histogram_assigns_boundary_value_to_lower_bin(spark):
    bins_df = histogram(values(spark, 0.5, 1.0, 1.5, 2.0, 2.5), "value", width=0.2)
    assert_same_rows(
        bins_df.select("bin", "n"), [(i, int(i in (0, 2, 4, 7, 9))) for i in range(10)]
    )


def test_histogram_uses_one_bin_for_equal_values_and_ignores_non_finite(spark):
    non_finite = (None, math.nan, math.inf)
    assert_same_rows(
        histogram(values(spark, 2.0, 2.0, *non_finite), "value"), [(0, 2.0, 2.0, 2)]
    )
    assert histogram(values(spark, *non_finite), "value").isEmpty()


def test_boxplot_statistics_and_outliers(spark):
    groups = {None: [1, 2, 3, 4, 5, 100], 1: [2, 3, 4, 5, 8], 2: [1, 50, 50, 50, 50]}
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    df = local_table(spark, rows, "year int, size bigint")
    expected = [
        (None, 6, 1, 2.25, 3.5, 4.75, 5, 1),
        (1, 5, 2, 3.0, 4.0, 5.0, 8, 0),
        (2, 5, 50, 50.0, 50.0, 50.0, 50, 1),
    ]
    assert_same_rows(boxplot(df, "size", "year"), expected)
    assert_same_rows(outliers(df, "size", "year"), [(None, 100, "high"), (2, 1, "low")])


def brute_force_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    def compute_coefficients(x0: float) -> np.ndarray:
        bandwidth = np.sort(abs(x - x0))[math.floor(0.75 * len(x)) - 1]
        u = (x - x0) / bandwidth
        sqrt_weights = np.sqrt(np.clip(1 - abs(u) ** 3, 0, None) ** 3)
        return (
            np.linalg.pinv(np.vander(u, 3, True) * sqrt_weights[:, None])[0]
            * sqrt_weights
        )

    rmse = np.sqrt(
        np.mean(
            [
                (compute_coefficients(xi) @ y - yi) ** 2
                for xi, yi in zip(x, y, strict=True)
            ]
        )
    )
    grid = np.linspace(x.min(), x.max(), 80)
    smoother_matrix = np.array([compute_coefficients(x0) for x0 in grid])
    fit = smoother_matrix @ y
    margin = 1.96 * rmse * np.linalg.norm(smoother_matrix, axis=1)
    return np.column_stack([np.arange(80), grid, fit, fit - margin, fit + margin])


def compute_loess_curve(spark, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    series_df = local_table(
        spark, zip(x.tolist(), y.tolist(), strict=True), "t double, v double"
    )
    return np.array(sorted(collect_rows(smoothing.loess(series_df, "t", "v"))))


def assert_trend_equals_brute_force(spark, data_dir: str) -> None:
    weekly_df = exploration.weekly_mean_rating(spark, data_dir).filter(
        "week >= 365 * 86400"
    )
    x, _, y = np.array(collect_rows(weekly_df)).T
    actual = sorted(collect_rows(charts.weekly_trend_smooth(spark, data_dir)))
    np.testing.assert_allclose(actual, brute_force_curve(x, y), rtol=1e-7)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_weekly_trend_matches_brute_force(spark, request, data):
    assert_trend_equals_brute_force(spark, request.getfixturevalue(data))


def test_loess_fits_parabola_at_min_length_and_is_empty_for_shorter_series(spark):
    x = np.arange(8.0)
    _, grid, *fit_and_band = compute_loess_curve(spark, x, 2 * x * x - x).T
    np.testing.assert_allclose(fit_and_band, [2 * grid * grid - grid] * 3, atol=1e-9)
    assert len(compute_loess_curve(spark, x[:7], x[:7])) == 0


def test_long_series_with_outlier_timestamp_matches_brute_force(spark, tmp_path):
    timestamps = [datasets.NEW_YEAR_2009 - WEEK * i for i in range(1025)] + [
        9_999_999_999
    ]
    rating_values = np.random.default_rng(2).integers(1, 11, len(timestamps)) / 2
    ratings = [(i, 1, 1, rating_values[i], ts) for i, ts in enumerate(timestamps)]
    assert_trend_equals_brute_force(spark, datasets.write(tmp_path, ratings=ratings))
