"""Tests for batch job idempotency and failure recovery."""

from itertools import permutations

import pytest

from halfstar.plans import merge, study
from halfstar.queries import evaluation_sql, ingestion, ingestion_sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import make_ratings_df
from tests.failures import Stopped, stopping_before_commit


def test_study_resumes_from_text_files_and_detects_changed_input(
    spark, sample_dir, tmp_path
):
    data = Dataset(spark, sample_dir)
    for name in ("rating_lines", "movie_lines"):
        lines = [line for _, line in sorted(collect_rows(data.table(name)))]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")

    def run_job():
        input_paths = f"{tmp_path}/rating_lines", f"{tmp_path}/movie_lines"
        return study.run_study(spark, *input_paths, f"{tmp_path}/out")

    facts, model = (
        Table(spark, f"{tmp_path}/out/{name}") for name in ("facts", "model")
    )
    with stopping_before_commit("model"), pytest.raises(Stopped):
        run_job()
    committed_folders = facts.live_folders()
    assert committed_folders
    assert not model.exists()

    assert_matches_sql(run_job(), evaluation_sql.STUDY_ERRORS, sample_dir)
    assert facts.live_folders() == committed_folders
    assert len(model.retired_folders()) == 1

    (tmp_path / "rating_lines").write_text("1::1::4::5\n")
    assert {row.n for row in run_job().collect()} == {0}
    assert facts.read().count() == 1


def test_study_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        study.run_study(spark, f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/out")


def test_upsert_handles_interrupted_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_PENDING_BATCHES", 3)
    data = Dataset(spark, awkward_dir)
    batches = [
        data.rating_feed.filter(f"pmod(event_id, 4) = {bucket}") for bucket in range(4)
    ]
    target = merge.CurrentRatings(spark, f"{tmp_path}/current")
    target.start(data.ratings)
    initial_rows = collect_rows(target.read())
    with stopping_before_commit("current"), pytest.raises(Stopped):
        target.upsert(batches[0])
    assert_same_rows(target.read(), initial_rows)

    for index in (3, 1, 0, 1, 2):
        target.start(data.ratings)
        target.upsert(batches[index])
    assert_matches_sql(target.read(), ingestion_sql.CURRENT_RATINGS, awkward_dir)


def test_upsert_prefers_latest_timestamp_then_feed_then_highest_id(spark, tmp_path):
    history = [(1, 1, 1.0, 9), (2, 1, 1.0, 5), (3, 1, 1.0, 0), (4, 1, 1.0, 5)]
    feed = [
        (1, 1, 2.0, 8),
        (2, 1, 3.0, 5),
        (2, 1, 2.0, 5),
        (3, 1, 2.0, None),
        (4, 1, 9.0, 6),
    ]
    events = make_ratings_df(spark, feed).withColumnRenamed("rating_id", "event_id")
    for run_id, batch_filters in enumerate(
        permutations(["event_id <= 2", "event_id > 2"])
    ):
        target = merge.CurrentRatings(spark, f"{tmp_path}/{run_id}")
        target.start(make_ratings_df(spark, history))
        for batch_filter in batch_filters:
            target.upsert(events.filter(batch_filter))
        expected = [
            (1, 1.0, "ratings"),
            (2, 2.0, "feed"),
            (3, 1.0, "ratings"),
            (4, 1.0, "ratings"),
        ]
        assert_same_rows(target.read().select("user_id", "rating", "origin"), expected)


def test_catalogue_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        ingestion.merge_catalogue(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))
    assert {row.outcome for row in second.collect()} == {"unchanged", "kept"}


def test_audit_flags_duplicates_except_first_occurrence(spark, awkward_dir, tmp_path):
    ingestion.rating_quality_audit(spark, awkward_dir, str(tmp_path))
    predicate = "user_id = 1 AND item_id = 1 AND rating = 4 AND ts IS NULL"
    flagged = (
        Table(spark, f"{tmp_path}/flagged")
        .read()
        .filter(f"rule = 'repeated_row' AND {predicate}")
    )
    duplicates = sorted(
        collect_rows(Dataset(spark, awkward_dir).ratings.filter(predicate))
    )
    assert_same_rows(flagged.drop("rule"), duplicates[1:])
