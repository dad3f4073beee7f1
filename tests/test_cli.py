"""Tests for the command-line interface."""

import pytest

from halfstar import cli
from halfstar.queries import exploration_sql, modelling_sql
from halfstar.sources.tables import Table
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_command_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.available_queries().keys()
    assert "validation set" in descriptions["final_validation_rmse"]


def test_query_command_saves_result_as_parquet(spark, sample_dir, tmp_path):
    cli.main(["query", "weekly_mean_rating", sample_dir, "--save", f"{tmp_path}/weeks"])
    saved_df = spark.read.parquet(f"{tmp_path}/weeks")
    assert_matches_sql(saved_df, exploration_sql.WEEKLY_MEAN_RATING, sample_dir)


def test_score_command_loads_model_saved_by_query(spark, sample_dir, tmp_path):
    cli.main(
        ["query", "score_request_batch", sample_dir, "--output", f"{tmp_path}/first"]
    )
    cli.main(["score", f"{tmp_path}/first/model", sample_dir, f"{tmp_path}/second"])
    predictions = Table(spark, f"{tmp_path}/second/predictions").read()
    assert_matches_sql(predictions, modelling_sql.REQUEST_PREDICTIONS, sample_dir)


@pytest.mark.parametrize("command", [["ingest", "ratings"], ["watch"]])
def test_ingests_raw_files(spark, tmp_path, command):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.txt").write_text("1::2::3::4\n")
    cli.main([*command, f"{tmp_path}/raw", f"{tmp_path}/out"])
    assert_same_rows(Table(spark, f"{tmp_path}/out/ratings").read(), [(1, 2, 3.0, 4)])


@pytest.mark.parametrize(
    "arguments",
    [
        ["nonsense", "in"],
        ["head_rows", "in", "--output", "out"],
        ["fit_bias_model", "in"],
        ["model_leaderboard", "in", "--set", "train"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        cli.main(["query", *arguments])
