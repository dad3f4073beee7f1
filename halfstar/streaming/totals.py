"""Persistent running totals per key, updated incrementally by each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.tables import Table
from halfstar.streaming.job import append_once

# Number of batches between compactions of the partial sums.
MAX_PARTS = 16


class RunningTotals:
    """Per-key totals stored as partial sums, so append cost is independent of total key count."""

    def __init__(self, table: Table, key: str):
        self._table = table
        self._key = key

    def start_from(self, initial_totals: DataFrame) -> None:
        """Initialize the totals unless the table already exists."""
        if not self._table.exists():
            self._table.replace(initial_totals)

    def add(self, partial_sums: DataFrame, batch_id: int) -> None:
        """Append a batch's per-key sums idempotently, compacting periodically."""
        append_once(self._table, partial_sums, batch_id)
        if (batch_id + 1) % MAX_PARTS == 0:
            self._table.replace(self.read(), notes=self._table.notes())

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        partials = self._table.read()
        sums = [
            F.sum(column).alias(column)
            for column in partials.columns
            if column != self._key
        ]
        return partials.groupBy(self._key).agg(*sums)
