"""Tests for raw text ingestion, stored tables and scratch storage."""

import os
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from halfstar.plans.ingest import ingest_catalogue, ingest_ratings, read_numbered_lines
from halfstar.sources import tables
from halfstar.sources.files import Location
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)
from halfstar.sources.tables import Table
from tests.comparison import assert_same_rows


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_every_rating_line_is_either_stored_or_quarantined(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    malformed = [
        "",
        "a::b::c::d",
        "1::2::3",
        "1::2::3::4::5",
        "1::2:::3::4",
        '"1"::2::3::4',
        "",
    ]
    parseable = ["1::2::3.5::4", "1::2::3.5::4", " 007 :: 8 :: -1 :: NA ", "9::9::::"]
    path = write_lines(tmp_path / "ratings.txt", malformed + parseable)
    stored = ingest_ratings(spark, path, f"{tmp_path}/out")
    assert_same_rows(
        stored, [(1, 2, 3.5, 4)] * 2 + [(7, 8, -1.0, None), (9, 9, None, None)]
    )
    assert_same_rows(Table(spark, f"{tmp_path}/out/quarantine").read(), zip(malformed))


def test_rerun_overwrites_ratings_and_quarantine(spark, tmp_path):
    for lines in (["1::1::1::1", "bad"], ["2::2::2::2"]):
        ingest_ratings(
            spark, write_lines(tmp_path / "ratings.txt", lines), f"{tmp_path}/out"
        )
    assert_same_rows(Table(spark, f"{tmp_path}/out/ratings").read(), [(2, 2, 2.0, 2)])
    assert Table(spark, f"{tmp_path}/out/quarantine").read().isEmpty()


def test_ingest_catalogue_preserves_quotes_spaces_and_extra_delimiters(spark, tmp_path):
    # Synthetic input; some lines are deliberately malformed.
    expected = {
        '2::"Quoted" Tale (1999)::Crime': (2, '"Quoted" Tale (1999)', "Crime"),
        "3::Odd::Name (2001)::Drama": (3, "Odd", "Name (2001)::Drama"),
        " 4 :: Café ": (4, " Café ", ""),
        "x::::": (None, "", ""),
        "": (None, "", ""),
    }
    path = write_lines(tmp_path / "catalogue.txt", list(expected))
    assert_same_rows(
        ingest_catalogue(spark, path, f"{tmp_path}/out"), expected.values()
    )


def test_lines_are_numbered_in_file_order_across_partitions_and_files(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 901)]
    write_lines(tmp_path / "raw" / "b.txt", lines[100:])
    write_lines(tmp_path / "raw" / "a.txt", lines[:100])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_lines = read_numbered_lines(spark, f"{tmp_path}/raw")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(numbered_lines, enumerate(lines, 1))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3), notes={"state": "good"})
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(9).filter("assert_true(id < 8, 'broken') IS NULL"))
    with pytest.raises(ValueError, match="rejected"):
        table.replace(spark.range(9), check=Mock(side_effect=ValueError("rejected")))
    assert (table.read().count(), table.notes()) == (3, {"state": "good"})


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    initial_snapshot = table.read()
    initial_folders = table.live_folders()
    table.replace(spark.range(10, 11))
    table.append(spark.range(20, 21))
    assert_same_rows(table.read(), [(10,), (20,)])
    assert_same_rows(spark.read.parquet(*table.live_folders()), [(10,), (20,)])
    assert_same_rows(initial_snapshot, [(0,)])
    assert table.retired_folders() == initial_folders


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_FOLDERS", 2)
    table = Table(spark, str(tmp_path))
    for n in range(1, 8):
        table.append(spark.range(n, n + 1, numPartitions=1), {"last": n})
        assert (len(table.live_folders()), table.notes()) == (
            n.bit_count(),
            {"last": n},
        )
    assert_same_rows(table.read(), zip(range(1, 8)))


def test_remove_retired_only_deletes_folders_from_current_run(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    other_run_folder = tmp_path / "00000001-0ther0ne"
    table.replace(spark.range(1))
    replaced_folders = table.live_folders()
    table.replace(spark.range(2))
    other_run_folder.mkdir()
    assert table.remove_retired() == replaced_folders
    assert (table.retired_folders(), table.read().count()) == (
        [str(other_run_folder)],
        2,
    )


def test_fingerprint_detects_same_size_edit_to_nested_file(spark, tmp_path):
    path = write_lines(tmp_path / "day" / "a.txt", ["1::2::3::4"])
    os.utime(path, (10**9, 10**9))
    before = Location(spark, str(tmp_path)).fingerprint()
    assert Location(spark, str(tmp_path)).fingerprint() == before
    write_lines(Path(path), ["1::2::5::4"])
    assert Location(spark, str(tmp_path)).fingerprint() != before


def test_reading_missing_table_raises_without_fallback_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "a int").read().dtypes == [("a", "int")]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file://") in file for file in files
    )


def test_metrics_cover_all_materialized_rows(spark):
    stored, metrics = materialize_with_metrics(
        spark.range(5), n="count(*)", top="max(id)"
    )
    assert (stored.count(), metrics) == (5, {"n": 5, "top": 4})


def test_drop_materialized_only_deletes_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(1))
    table_df = Table(spark, str(tmp_path)).replace(spark.range(1))
    files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
    assert all(file.exists() for file in files)
    drop_materialized(scratch_df, table_df, None)
    assert not any(file.exists() for file in files)
    assert table_df.count() == 1


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
