"""Repartition by a key once and reuse the partitioning across operations on that key."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.skew import HotKeys, find_hot_keys, estimate_num_partitions
from halfstar.sources.scratch import materialize, pinned

# Tasks only stream these rows, and larger partitions produce fewer partial aggregates.
MAX_PINNED_ROWS = 2**24


class Clustered(NamedTuple):
    """Rows partitioned by `key`, with the `hot` keys salted across partitions."""

    rows: DataFrame
    key: str
    hot: HotKeys

    def lookup(self, table: DataFrame) -> DataFrame:
        """Left join to `table`, which has one row per key in `rows`. Only `table` is shuffled."""
        replicated = table.withColumn("_salt", self.hot.every_salt()).hint(
            "shuffle_hash"
        )
        return self.rows.join(replicated, [self.key, "_salt"], "left").drop("_salt")


@contextmanager
def clustered(rows: DataFrame, key: str, n: int) -> Iterator[Clustered]:
    """Repartition the `n` rows by `key` and retain that partitioning for repeated lookups."""
    n_partitions = estimate_num_partitions(rows, n, MAX_PINNED_ROWS)
    hot_keys = find_hot_keys(rows, [key], n_partitions)
    with pinned(
        rows.withColumn("_salt", hot_keys.salt(rows)).repartition(
            n_partitions, key, "_salt"
        )
    ) as partitioned:
        yield Clustered(partitioned, key, hot_keys)


def with_totals(
    rows: DataFrame, key: str, hot_keys: HotKeys, n_partitions: int, **aggregates: str
) -> DataFrame:
    """Add the named per-key SQL aggregates as columns, shuffling `rows` only once.

    The few hot keys are salted across partitions, so they are aggregated in a separate pass.
    """
    partition_cols = [key, "_salt"] if hot_keys.salts else [key]
    partitioned = rows.withColumn("_salt", hot_keys.salt(rows)).repartition(
        n_partitions, *partition_cols
    )
    window_aggs = {
        name: F.expr(sql).over(Window.partitionBy(*partition_cols))
        for name, sql in aggregates.items()
    }
    windowed = partitioned.withColumns(window_aggs).drop("_salt")
    if not hot_keys.salts:
        return windowed
    agg_struct = F.struct(
        *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
    )
    hot_totals = materialize(
        rows.filter(hot_keys.is_hot()).groupBy(key).agg(agg_struct.alias("_whole"))
    )
    merged_aggs = {name: F.coalesce(f"_whole.{name}", name) for name in aggregates}
    return lookup(windowed, hot_totals, key).withColumns(merged_aggs).drop("_whole")
