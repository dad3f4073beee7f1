"""Streaming job base class, state store configuration and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.session import is_local
from halfstar.sources.tables import Table

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# State store defaults for a job's query. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Minimum number of state partitions on a cluster, since it may scale out after the first run.
MIN_CLUSTER_PARTITIONS = 200


class StreamingJob(ABC):
    """A streaming query that keeps its checkpoint and tables under one `output` folder.

    Restarting with the same folder resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(_state_partitions(self.spark))
        }
        with _session_defaults(self.spark, STATE_SETTINGS | shuffle_settings):
            return (
                self.changes()
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .foreachBatch(self._process)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def table(self, name: str, schema: str) -> Table:
        """Return the named output table, which reads as empty before the first batch."""
        return Table(self.spark, f"{self.output}/{name}", schema)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its state, so materialize it even if nothing is written.
        batch_df.persist().count()
        try:
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently by committing its rows and batch ID atomically."""
    last_batch_id = table.notes().get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its checkpoint, which may have been lost"
        )
    if last_batch_id < batch_id:
        table.append(df, {"batch_id": batch_id})


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core, subject to a minimum on clusters.

    Each partition adds a commit to every batch, and the count is fixed after the first run.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
