"""Queries return the same rows from a stored split as from a recomputed split."""

import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.plans.splits import Rows
from halfstar.queries import charts, evaluation, modelling, splitting
from halfstar.queries.charts_sql import RATING_TYPE_HISTOGRAM
from halfstar.queries.evaluation_sql import MODEL_LEADERBOARD
from halfstar.queries.exploration_sql import WEEKLY_MEAN_RATING
from halfstar.queries.modelling_sql import SHRINKAGE_COMPARISON
from halfstar.sources.tables import Table
from tests import datasets
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def splits(spark, awkward_dir, tmp_path_factory) -> str:
    splits_dir = str(tmp_path_factory.mktemp("splits"))
    splitting.train_test_split(spark, awkward_dir, splits_dir)
    return splits_dir


def make_dataset_from_splits(
    spark, splits_dir: str, output_dir, *split_names: str
) -> str:
    """Write a dataset containing the ratings from the given splits and return its path."""
    df = (
        Table(spark, f"{splits_dir}/splits")
        .read()
        .filter(F.col("split").isin(*split_names))
        .drop("split")
    )
    return datasets.write(
        output_dir,
        ratings=collect_rows(df),
        movies=datasets.make_edge_case_tables()["movies"],
    )


def test_leaderboard_requires_only_stored_split_and_movies(
    spark, awkward_dir, splits, tmp_path
):
    movies_only_dir = datasets.write(
        tmp_path, movies=datasets.make_edge_case_tables()["movies"]
    )
    leaderboard = evaluation.model_leaderboard(spark, movies_only_dir, splits)
    assert_matches_sql(leaderboard, MODEL_LEADERBOARD, awkward_dir)


def test_query_can_be_restricted_to_train_split(spark, awkward_dir, splits, tmp_path):
    train_dir = make_dataset_from_splits(spark, splits, tmp_path, "train")
    actual = modelling.shrinkage_comparison(spark, awkward_dir, Rows("train", splits))
    assert_matches_sql(actual, SHRINKAGE_COMPARISON, train_dir)


def test_per_estimate_errors_aggregate_to_leaderboard_rmse(
    spark, awkward_dir, splits, tmp_path
):
    actual = evaluation.fit_from_stored_split(spark, awkward_dir, str(tmp_path), splits)
    n_train = BiasModel.load(spark, f"{tmp_path}/plain_model").n
    effect_by_step = {1: "mu", 2: "item", 3: "user", 4: "week", 5: "genres"}
    effect_by_step |= {7: "item_shrunk", 8: "user_shrunk"}
    scores_sql = f"SELECT step, n - n_missing, rmse_scored FROM ({MODEL_LEADERBOARD})"
    leaderboard = [
        row for row in run_sql(scores_sql, awkward_dir)[1] if row[0] in effect_by_step
    ]
    agg_exprs = (
        "sum(n_train)",
        "sum(n_test)",
        "sqrt(sum(n_test * rmse * rmse) / sum(n_test))",
    )
    assert_same_rows(
        actual.groupBy("effect").agg(*map(F.expr, agg_exprs)),
        [(effect_by_step[step], n_train, n, rmse) for step, n, rmse in leaderboard],
    )


def test_each_report_chart_uses_expected_split(spark, awkward_dir, splits, tmp_path):
    report = charts.study_chart_report(
        spark, awkward_dir, f"{tmp_path}/out", splits
    ).collect()
    report_values = {(row.chart, row.label, row.measure): row.value for row in report}
    assert len(report_values) == len(report)

    dev_dir = make_dataset_from_splits(
        spark, splits, tmp_path / "dev", "train", "test", "dropped"
    )
    train_dir = make_dataset_from_splits(spark, splits, tmp_path / "train", "train")
    for name, sql, data_dir in (
        ("weekly_mean_rating", WEEKLY_MEAN_RATING, dev_dir),
        ("shrinkage_comparison", SHRINKAGE_COMPARISON, train_dir),
    ):
        stored = Table(spark, f"{tmp_path}/out/charts/{name}").read()
        assert_matches_sql(stored, sql, data_dir)
        for key, *values in collect_rows(stored):
            label = None if key is None else str(key)
            assert [
                report_values[name, label, measure] for measure in stored.columns[1:]
            ] == values
    for bin_number, rating_type, _, _, n in run_sql(RATING_TYPE_HISTOGRAM, dev_dir)[1]:
        assert (
            report_values["hist_rating_type", f"{bin_number}:{rating_type}", "n"] == n
        )
    assert {key[2] for key in report_values if key[0] == "weekly_trend_smooth"} == {
        "x",
        "fit",
    }
