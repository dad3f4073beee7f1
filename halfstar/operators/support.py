"""Rating counts (support) per user and item, and minimum-support filters.

A window partitioned by key would send all rows of a hot item to one task. These operators
aggregate first and join the counts back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup, lookup_each
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# K-core pruning rematerializes the remaining rows once they shrink to this fraction of the source.
REWRITE_SHARE = 0.5


def group_sizes(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Count the rows for each value of `key`."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def with_group_size(
    df: DataFrame, key: str, name: str = "n", at_least: int = 1
) -> DataFrame:
    """Add the group size to each row and drop groups with fewer than `at_least` rows."""
    sizes = group_sizes(df, key, name).filter(F.col(name) >= at_least)
    return lookup(df, materialize(sizes), key, "inner")


def with_support(
    ratings: DataFrame, min_user_n: int = 1, min_item_n: int = 1
) -> DataFrame:
    """Add `user_n` and `item_n`, counted before filtering, and keep rows meeting both minimums."""
    return _filter_by_support(
        ratings, materialize(_count_support(ratings)), min_user_n, min_item_n
    )


def filter_k_core(ratings: DataFrame, min_n: int = 10) -> DataFrame:
    """Return the largest subset in which every user and item has at least `min_n` rows.

    Adds `user_n` and `item_n`. Removing a user can push an item below the threshold and vice versa,
    so low-support keys are pruned until none remain. Each iteration materializes only the counts.
    A pruned key never returns, so the latest counts alone determine the remaining rows, and the
    query plan does not grow across iterations.
    """
    columns = ratings.columns
    source = remaining = ratings.select(*columns)
    source_n = support = None
    while True:
        previous_support = support
        support, metrics = materialize_with_metrics(
            _count_support(remaining),
            n_thin=f"count_if(n < {min_n})",
            n_rows="sum(if(user_id IS NULL, n, 0))",
        )
        drop_materialized(previous_support)
        remaining = _filter_by_support(source, support, min_n, min_n)
        if not metrics["n_thin"]:
            return remaining
        source_n = source_n or metrics["n_rows"]
        if metrics["n_rows"] <= REWRITE_SHARE * source_n:
            remaining = materialize(remaining.select(*columns))
            drop_materialized(source)
            source, source_n = remaining, None


def _count_support(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per item in one scan. In each row, the other id is null."""
    per_key = ratings.groupingSets([["user_id"], ["item_id"]], "user_id", "item_id")
    return per_key.agg(F.count("*").alias("n"))


def _filter_by_support(
    ratings: DataFrame, support: DataFrame, min_user_n: int, min_item_n: int
) -> DataFrame:
    users = support.filter(f"user_id IS NOT NULL AND n >= {min_user_n}")
    items = support.filter(f"item_id IS NOT NULL AND n >= {min_item_n}")
    counts = {
        "user_id": users.selectExpr("user_id", "n AS user_n"),
        "item_id": items.selectExpr("item_id", "n AS item_n"),
    }
    return lookup_each(ratings, counts, "inner")
