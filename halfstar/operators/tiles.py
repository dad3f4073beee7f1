"""Partition list computations into tiles of bounded size and run them in batches (waves).

Lists are replicated to every tile that needs them, so the tiles in total are far larger than the
input. Each batch is materialized and its shuffle files are freed before the next batch starts.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.operators.joins import union_all
from halfstar.operators.ranking import with_running_total
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

WAVE_TILES_PER_CORE = 32

# Each batch rescans the lists, so cap the number of batches and increase their size instead.
MAX_WAVES = 16


class TileBatch(NamedTuple):
    """The tiles with an index in [`start`, `stop`). A tile's index is `block + shard`."""

    start: int
    stop: int

    def share(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows whose `block` has at least one shard in this batch."""
        return rows.filter(f"block < {self.stop} AND block + shards > {self.start}")

    def tiles(self, rows: DataFrame) -> GroupedData:
        """Group this batch's rows by `block` and `shard`, using as many partitions as tiles."""
        batch_df = rows.filter(
            f"block + shard BETWEEN {self.start} AND {self.stop - 1}"
        )
        return batch_df.repartition(self.stop - self.start, "block", "shard").groupBy(
            "block", "shard"
        )


class Blocks(NamedTuple):
    """Each key's `block` and number of `shards` (in `placed`), and the total number of `tiles`."""

    placed: DataFrame
    tiles: int

    @classmethod
    def of(cls, keys: DataFrame, key: str, min_work: int, max_work: int) -> "Blocks":
        """Pack `keys` into blocks by their `work`, sizing the blocks to keep all cores busy.

        Keys with the same `anchor` (the longest list they need) are co-located to share its copy.
        """
        keys, metrics = materialize_with_metrics(keys, work="coalesce(sum(work), 0)")
        target_size = metrics["work"] // (
            2 * keys.sparkSession.sparkContext.defaultParallelism
        )
        size = min(max(target_size, min_work), max_work)
        # This sort order gives each key with more work than `size` its own block.
        order = [F.col("work") <= size, "anchor", key]
        packed = with_running_total(keys, order, "work", "through")
        block_exprs = (
            f"(through - work) div {size} AS block",
            f"ceil(work / {size}) AS shards",
        )
        assigned = materialize(
            packed.selectExpr("* EXCEPT (work, anchor, through)", *block_exprs)
        )
        drop_materialized(keys)
        return cls(assigned, metrics["work"] // size + 1)

    def in_waves(self, compute: Callable[[TileBatch], DataFrame]) -> DataFrame:
        """Compute and materialize the batches sequentially, then union the results."""
        cores = self.placed.sparkSession.sparkContext.defaultParallelism
        step = max(WAVE_TILES_PER_CORE * cores, math.ceil(self.tiles / MAX_WAVES))
        batches = (
            TileBatch(start, min(start + step, self.tiles))
            for start in range(0, self.tiles, step)
        )
        return union_all([materialize(compute(batch)) for batch in batches])
