"""Hot key detection and salting to mitigate data skew in shuffles."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its rows exceed this fraction of an average task. This keeps the number of hot
# keys below `1 / TASK_SHARE` per shuffle partition, regardless of data size.
TASK_SHARE = 0.5
SAMPLE_SHARE = 0.05

# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLED_ROWS = 8

# Row limits for tasks that buffer rows in memory. Within them, tasks are sized to use all cores.
MIN_TASK_ROWS = 2**16
MAX_TASK_ROWS = 2**21

# Maximum keys per aggregation-only task, which holds one entry per key in memory.
MAX_AGGREGATION_KEYS = 2**23

# Iterative fits join the same DataFrame repeatedly, so detect its hot keys only once.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys"]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class HotKeys:
    """SQL for the key hash, and the salt count of each hot hash. Never affects query results."""

    key_hash: str
    salts: Mapping[int, int]

    def salt(self, rows: DataFrame) -> Column:
        """Return a salt for rows with a hot key, and 0 for all other rows.

        Hashing the partition id spreads even exact duplicates. Unlike a random number, it is
        stable across task retries, so rows cannot be duplicated or lost.
        """
        id_cols = [
            column for column in ("user_id", "item_id") if column in rows.columns
        ]
        row_hash = f"hash({', '.join(['spark_partition_id()', *id_cols])})"
        return F.expr(f"pmod({row_hash}, {self._count()})")

    def every_salt(self) -> Column:
        """Replicate the row once for each possible salt of its key."""
        return F.expr(f"explode(sequence(0, {self._count()} - 1))")

    def is_hot(self) -> Column:
        """Return whether the row's key has more than one salt."""
        return F.expr(f"{self._count()} > 1")

    def _count(self) -> str:
        count_sql = "1"
        for num_salts in sorted(set(self.salts.values())):
            hashes = ", ".join(
                f"{value}L" for value, n in self.salts.items() if n == num_salts
            )
            count_sql = f"if({self.key_hash} IN ({hashes}), {num_salts}, {count_sql})"
        return count_sql


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> HotKeys:
    """Sample the key columns for values that would skew a shuffle into `num_tasks` partitions."""
    cache = _hot_keys_cache.setdefault(rows, {})
    cache_key = (tuple(keys), num_tasks or get_shuffle_partitions(rows))
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(rows, *cache_key)
    return cache[cache_key]


def cluster_by(
    rows: DataFrame, key: str, hot_keys: HotKeys, num_tasks: int | None = None
) -> DataFrame:
    """Repartition by `key`, salting hot keys to spread them across partitions."""
    cols = [key, "_salt"] if hot_keys.salts else [key]
    salted = rows.withColumn("_salt", hot_keys.salt(rows))
    partitioned = (
        salted.repartition(num_tasks, *cols) if num_tasks else salted.repartition(*cols)
    )
    return partitioned.drop("_salt")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    rows: DataFrame, n: int, max_rows: int | None = None
) -> int:
    """Return a partition count that scales with `n` rows, regardless of the shuffle setting."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n / (cores * (max_rows or MAX_TASK_ROWS)))
    return max(1, min(cores * tasks_per_core, n // MIN_TASK_ROWS))


def coalesce_for_aggregation(
    rows: DataFrame, n: int, keys_per_row: int = 1
) -> DataFrame:
    """Coalesce the `n` rows into a few large partitions, without a shuffle.

    Each task emits one partial aggregate per distinct key. When key cardinality grows with the
    data, small tasks end up emitting one for nearly every row.
    """
    return rows.coalesce(
        estimate_num_partitions(rows, n, MAX_AGGREGATION_KEYS // keys_per_row)
    )


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str], num_tasks: int) -> HotKeys:
    # Both sides of a join must hash a key as the same type to agree on whether it is hot.
    typed_keys = [
        f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    sample = (
        rows.select(*keys)
        .sample(SAMPLE_SHARE, seed=0)
        .selectExpr(f"{key_hash} AS hash")
    )
    num_buckets = math.ceil(num_tasks / TASK_SHARE)
    # The rollup's grand total row sorts first.
    counts = sample.rollup("hash").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    counts = counts.orderBy(F.desc("count"), F.asc_nulls_first("hash")).take(
        num_buckets + 1
    )
    min_salts = {value: num_buckets * n / counts[0]["count"] for value, n in counts[1:]}
    # Round up to powers of two to keep the expression short even with many hot keys.
    salts = {
        value: 2 ** math.ceil(math.log2(n)) for value, n in min_salts.items() if n > 1
    }
    return HotKeys(key_hash, salts)
