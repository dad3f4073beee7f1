"""Streaming jobs match batch results across micro-batches, redeliveries, crashes and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.functions.ratings import unusable
from halfstar.queries import ingestion_sql, streams, streams_sql
from halfstar.sources import raw
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Table
from halfstar.streaming import job, totals
from halfstar.streaming.ingest import RatingFactIngest, RatingFileIngest
from halfstar.streaming.trends import WeeklyMeans
from tests import datasets
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import stopping_after_commit, stopping_before_commit

JOBS = {
    streams.stream_rating_facts: ("facts", streams_sql.FEED_FACTS),
    streams.stream_weekly_mean_rating: ("weekly_means", streams_sql.WEEKLY_MEANS),
    streams.stream_weekly_top_items: ("weekly_chart", streams_sql.WEEKLY_CHART),
    streams.stream_item_effects: ("item_totals", streams_sql.CURRENT_ITEM_EFFECTS),
    streams.stream_model_error: ("daily_errors", streams_sql.DAILY_MODEL_ERROR),
    streams.stream_request_outcomes: ("outcomes", streams_sql.REQUEST_OUTCOMES),
}


@pytest.mark.parametrize("query", JOBS)
def test_stream_matches_batch_after_each_new_file_and_crash(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(totals, "MAX_PARTS", 2)
    table_name, sql = JOBS[query]
    tables = datasets.make_edge_case_tables()
    data_dir = datasets.write(
        tmp_path / "in", ratings=tables["ratings"], movies=tables["movies"]
    )

    def write_input_files(part: int) -> None:
        for name in ("rating_feed", "score_requests"):
            rows = random.Random(1).sample(tables[name], len(tables[name]))[part::3]
            datasets.write_parquet(
                tmp_path / f"in/{name}.parquet/new-{part}.parquet", name, rows
            )

    def run_query():
        return query(spark, data_dir, f"{tmp_path}/out")

    write_input_files(0)
    assert_matches_sql(run_query(), sql, data_dir)
    for part, inject_crash in enumerate(
        (stopping_after_commit, stopping_before_commit), 1
    ):
        write_input_files(part)
        with inject_crash(table_name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_query()
        assert_matches_sql(run_query(), sql, data_dir)


def test_invalid_events_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    ingest = RatingFactIngest(
        dataset.stream("rating_feed"), dataset.movies, str(tmp_path)
    )
    ingest.catch_up()
    assert_same_rows(
        ingest.quarantine.read(), dataset.rating_feed.filter(unusable()).distinct()
    )


def test_ingest_is_exactly_once_after_crash_between_table_commits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ingest = RatingFileIngest(
        raw.stream_lines(spark, str(landing_dir)), f"{tmp_path}/out"
    )
    assert ingest.catch_up().isEmpty()

    # Both files contain the same synthetic lines, one malformed. The second file has an old mtime.
    (landing_dir / "a.txt").write_text("1::2::3::4\nbroken\n")
    ingest.catch_up()
    (landing_dir / "b.txt").write_text("1::2::3::4\nbroken\n")
    os.utime(landing_dir / "b.txt", (10**9, 10**9))
    with stopping_before_commit("ratings"), pytest.raises(StreamingQueryException):
        ingest.catch_up()
    for _ in range(2):
        assert_same_rows(ingest.catch_up(), [(1, 2, 3.0, 4)] * 2)
        assert_same_rows(ingest.quarantine.read(), [("broken",)] * 2)


def test_ingest_query_resumes_in_same_output_dir(spark, awkward_dir, tmp_path):
    with stopping_after_commit("ratings"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        streams.stream_ingest_ratings(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        stored = streams.stream_ingest_ratings(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(stored, ingestion_sql.INGESTED_RATINGS, awkward_dir)


def test_append_once_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    job.append_once(table, spark.range(1), batch_id=3)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.append_once(table, spark.range(1), batch_id=0)


def test_job_uses_rocksdb_state_store_without_leaking_session_config(
    spark, sample_dir, tmp_path
):
    means_job = WeeklyMeans(
        Dataset(spark, sample_dir).stream("rating_feed"), str(tmp_path)
    )
    query = means_job.start(every="1 second")
    try:
        query.processAllAvailable()
        metrics = query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        query.stop()
    assert any(name.startswith("rocksdb") for name in metrics)
    assert all(spark.conf.get(key, None) is None for key in job.STATE_SETTINGS)
    assert_matches_sql(means_job.result(), streams_sql.WEEKLY_MEANS, sample_dir)
