"""Intermediate tables materialized to the cluster's shared storage.

Writing a result and reading it back truncates its lineage, tolerates executor loss, preserves
column pruning downstream and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.session import is_local
from halfstar.sources.files import Location
from halfstar.sources.sizes import record_size, variable_width_sql

# These tables hold mostly IDs and sums, for which delta encoding is smaller and faster than
# dictionary encoding. Dictionaries only help low-cardinality columns.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#rating": "true",
    "parquet.enable.dictionary#genres": "true",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_writers: dict[SparkSession, tuple[int, str]] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, deleted when Spark exits."""
    checkpoint_dir = get_checkpoint_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _run_folders:
            run_dir = f"{checkpoint_dir}/halfstar-{uuid.uuid4().hex}"
            Location(spark, run_dir).create_temporary_folder()
            _run_folders[key] = run_dir
    return f"{_run_folders[key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads them back."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the named SQL aggregates in the same pass."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    widths = variable_width_sql(rows)
    size_exprs = {
        f"_bytes_{i}": f"coalesce(sum({width}), 0)"
        for i, width in enumerate(widths.values())
    }
    metric_exprs = {**aggregates, **size_exprs, "_rows": "count(*)"}
    observation = Observation()
    observed_df = rows.observe(
        observation, *[F.expr(f"{v} AS {k}") for k, v in metric_exprs.items()]
    )
    with _shuffle_cleanup_enabled(spark):
        observed_df.write.options(**_PARQUET_OPTIONS).parquet(path)
    metrics = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    record_size(
        path,
        metrics["_rows"],
        dict(zip(widths, map(metrics.get, size_exprs), strict=True)),
    )
    return materialized_df, {name: metrics[name] for name in aggregates}


def drop_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Ignore other inputs."""
    for df in dfs:
        if df in _table_paths:
            Location(df.sparkSession, _table_paths.pop(df)).remove()


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk within the context. Spark recomputes lost partitions.

    Unlike `materialize`, this preserves partitioning, so joins on the partition key do not
    shuffle `rows`.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only uses the partitioning once the cache is populated.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are unused after materialization."""
    with _lock:
        writer_count, original_setting = _writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _writers[spark] = writer_count + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            writer_count, original_setting = _writers.pop(spark)
            if writer_count > 1:
                _writers[spark] = writer_count - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)
