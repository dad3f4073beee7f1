"""Skew-resistant many-to-one joins against lookup tables.

A table whose measured size is small enough is broadcast. Larger tables use a shuffle join in which
hot keys are salted across partitions and only their lookup rows are replicated. If a large table
provides key frequencies, its most frequent keys are still broadcast to avoid shuffling their rows.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from halfstar.sources.sizes import (
    FIELD_BYTES,
    HASH_ENTRY_BYTES,
    row_size_sql,
    estimate_size_in_bytes,
)

Keys = str | tuple[str, ...]

# Nulls in these ID columns never match. All other join keys use null-safe equality.
IDENTIFIERS = frozenset({"user_id", "item_id", "rating_id"})

# `spark.sql.autoBroadcastJoinThreshold` applies to compressed file sizes, so it is scaled by this
# factor before being compared with in-memory sizes.
MEMORY_TO_FILE_RATIO = 16

# Maximum table size per partition for a shuffled hash join, which avoids sorting the rows.
MAX_HASH_BYTES = 64 * 2**20

# Fraction of rows the most frequent keys must cover to justify the extra scan to broadcast them.
MIN_POPULAR_SHARE = 0.25

# The Bloom filter is split into pages of 64-bit words. Each page is one row of `_PAGE_BYTES` bytes.
_PAGE_WORDS = 16
_PAGE_BYTES = HASH_ENTRY_BYTES + FIELD_BYTES * (_PAGE_WORDS + 4)

# Bloom filter size relative to the table in memory. Gives about 30 bits per key, which is enough.
_PAGES_SHARE = 1 / 8


def lookup(
    rows: DataFrame, table: DataFrame, on: Keys | None = None, how: str = "left"
) -> DataFrame:
    """Join `rows` to `table`, which must have at most one row per join key.

    `on` defaults to all shared columns. `how` is `left`, `inner`, `semi` or `anti`. Unless `table`
    is a scratch table, it is evaluated an extra time to estimate its size.
    """
    on = on or tuple(column for column in rows.columns if column in table.columns)
    return lookup_each(rows, {on: table}, how)


def lookup_each(
    rows: DataFrame,
    tables: Mapping[Keys, DataFrame],
    how: str = "left",
    broadcast: bool = True,
    counts: Mapping[Keys, str] | None = None,
) -> DataFrame:
    """Join several lookup tables in order. A join key may come from an earlier table.

    If `broadcast` is false, every table is shuffled regardless of size. For left and inner joins,
    `counts` may name a table's key frequency column to enable a partial broadcast. This never
    changes the result, but `rows` may then be scanned twice.
    """
    joined = rows
    for on, table in tables.items():
        keys = [on] if isinstance(on, str) else list(on)
        if broadcast and fits_broadcast(table):
            joined = _join(joined, F.broadcast(table), keys, how)
            continue
        # Detect hot keys on the original input where possible, to avoid recomputing earlier joins.
        hot_keys = find_hot_keys(
            rows if set(keys) <= set(rows.columns) else joined, keys
        )
        use_counts = broadcast and how in ("left", "inner") and on in (counts or {})
        if use_counts and (
            popular_predicate := _popular_keys_predicate(table, keys, counts[on])
        ):
            joined = _partial_broadcast_join(
                joined, table, keys, how, hot_keys, popular_predicate
            )
        else:
            joined = _salted_join(joined, table, keys, how, hot_keys)
    return joined


def sparse_lookup_each(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join lookup tables that match only a small fraction of `rows`, on columns of `rows`.

    If a table is too large to broadcast, a single-hash Bloom filter of its keys is broadcast
    instead. Only rows that pass it are shuffled for the exact join, and `rows` is scanned twice.
    """
    large_tables = {
        key: table for key, table in tables.items() if not fits_broadcast(table)
    }
    if not large_tables or _broadcast_limit(rows) < _PAGE_BYTES:
        return lookup_each(rows, tables)
    flagged = rows.withColumn("_may_match", F.lit(False))
    for key, table in large_tables.items():
        flagged = _flag_possible_matches(flagged, table, key)
    joined = lookup_each(flagged.filter("_may_match").drop("_may_match"), large_tables)
    unmatched = flagged.filter("NOT _may_match").drop("_may_match")
    small_tables = {
        key: table for key, table in tables.items() if key not in large_tables
    }
    lookup_cols = [
        name for key, table in tables.items() for name in table.columns if name != key
    ]
    result = lookup_each(
        joined.unionByName(unmatched, allowMissingColumns=True), small_tables
    )
    return result.select(*rows.columns, *lookup_cols)


def shuffled_lookup(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join a lookup table that scales with `rows` and is therefore never broadcast."""
    return _salted_join(rows, table, [on], "left", find_hot_keys(rows, [on]))


def lookup_small_left(small_df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join a small, precomputed DataFrame, such as a top ten, without shuffling `table`."""
    matched = table.join(F.broadcast(small_df.select(on)), on, "semi")
    return small_df.join(F.broadcast(matched), on, "left")


def many_to_many_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with salting on both sides, since either may have duplicate and hot keys."""
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    left = left.select(
        "*", hot_left.salt(left).alias("_l"), hot_right.every_salt().alias("_r")
    )
    right = right.select(
        "*", hot_right.salt(right).alias("_r"), hot_left.every_salt().alias("_l")
    )
    return left.join(right.hint("merge"), [*keys, "_l", "_r"]).drop("_l", "_r")


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with different columns into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the in-memory size of `table` is within the session's broadcast limit."""
    limit = _broadcast_limit(table)
    return limit > 0 and estimate_size_in_bytes(table) <= limit


def with_shuffle_hint(table: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffled hash join if the in-memory size allows it, otherwise a sort-merge join."""
    # Either hint also prevents Spark from auto-broadcasting the table based on its file size.
    fits_hash_join = size_bytes <= MAX_HASH_BYTES * get_shuffle_partitions(table)
    return table.hint("shuffle_hash" if fits_hash_join else "merge")


def _broadcast_limit(table: DataFrame) -> int:
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    return conf.autoBroadcastJoinThreshold() * MEMORY_TO_FILE_RATIO


def _popular_keys_predicate(
    table: DataFrame, keys: list[str], count_col: str
) -> str | None:
    """Build a SQL predicate for the most frequent keys that fit within the broadcast limit.

    Return None if broadcasting is disabled or those keys cover too few rows to be worthwhile.
    """
    remaining_bytes = _broadcast_limit(table)
    if remaining_bytes <= 0:
        return None
    # Four log-scale buckets per doubling of the count gives at most 253 buckets.
    count_sql = f"greatest({count_col}, 0)"
    bucket_sql = f"int(4 * log2({count_sql} + 1D))"
    size_sql = f"{row_size_sql(table)} + {row_size_sql(table.select(*keys))}"
    buckets = (
        table.groupBy(F.expr(bucket_sql))
        .agg(F.expr(f"sum({count_sql})"), F.expr(f"sum({size_sql})"))
        .collect()
    )
    min_bucket, covered_rows = None, 0
    for bucket, n_rows, n_bytes in sorted(buckets, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes >= 0:
            min_bucket = bucket
            covered_rows = covered_rows + n_rows
    total_rows = sum(n_rows for _, n_rows, _ in buckets)
    return (
        f"{bucket_sql} >= {min_bucket}"
        if covered_rows > MIN_POPULAR_SHARE * total_rows
        else None
    )


def _partial_broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys,
    popular_predicate: str,
) -> DataFrame:
    broadcast_table = table.filter(popular_predicate)
    shuffle_table = table.filter(f"NOT ({popular_predicate})")
    matched = _join(rows, F.broadcast(broadcast_table), keys, "inner")
    unmatched = _join(rows, F.broadcast(broadcast_table.select(*keys)), keys, "anti")
    return matched.unionByName(
        _salted_join(unmatched, shuffle_table, keys, how, hot_keys)
    )


def _flag_possible_matches(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Set `_may_match` using a Bloom filter of the keys in `table`. False positives can occur."""
    target_pages = math.ceil(_PAGES_SHARE * estimate_size_in_bytes(table) / _PAGE_BYTES)
    n_pages = min(target_pages, _broadcast_limit(table) // _PAGE_BYTES)
    key_hash = (
        f"xxhash64(try_cast({key} AS {rows.schema[key].dataType.simpleString()}))"
    )
    bit_index = f"pmod({key_hash}, {n_pages * _PAGE_WORDS * 64}L)"
    page_index = f"{bit_index} div {_PAGE_WORDS * 64}"
    word_index = f"int({bit_index} div 64 % {_PAGE_WORDS})"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    words_sql = ", ".join(
        f"bit_or(if(word = {i}, bit, 0L))" for i in range(_PAGE_WORDS)
    )
    bloom_filter = (
        table.selectExpr(
            f"{page_index} AS _page", f"{word_index} AS word", f"{bit_mask} AS bit"
        )
        .groupBy("_page")
        .agg(F.expr(f"array({words_sql}) AS _words"))
    )
    may_match = F.expr(
        f"_may_match OR coalesce(_words[{word_index}] & {bit_mask}, 0L) <> 0"
    )
    joined = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{page_index} = _page"), "left"
    )
    return joined.withColumn("_may_match", may_match).drop("_page", "_words")


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    salted = rows.withColumn("_salt", hot_keys.salt(rows))
    replicated = with_shuffle_hint(
        table.withColumn("_salt", hot_keys.every_salt()), estimate_size_in_bytes(table)
    )
    return _join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _join(rows: DataFrame, table: DataFrame, keys: list[str], how: str) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'=' if key in IDENTIFIERS else '<=>'} {alias}"
        for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
