"""Top-k unseen items per user, taken from a single global ranking.

No user-item cross join is needed: a user who has seen d items has k unseen ones in the top d + k.
For nearly all users, a short head of the ranking is enough. The few who have seen most of that
head fall back to the full ranking, at a cost linear in the size of their history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.ranking import (
    Order,
    get_top_k_per_group,
    get_top_k,
    with_position,
)
from halfstar.operators.skew import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with_metrics

HEAD_LENGTH = 512

# The fallback generates candidate ranks in pages so they can be distributed across tasks.
PAGE_LENGTH = 4096


def get_top_unseen_items(
    users: DataFrame, seen: DataFrame, items: DataFrame, order: Order, k: int = 10
) -> DataFrame:
    """For each row of `users`, return the top `k` `items` not in `seen`. `order` must be unique.

    `seen` has `user_id` and `item_id` columns. The result has the columns of `users` and `items`,
    plus `position`. `items` should be materialized.
    """
    head_length = max(HEAD_LENGTH, 2 * k)
    head = get_top_k(items, order, head_length).withColumnRenamed("position", "place")
    seen_ranks = (
        seen.join(F.broadcast(head.select("item_id", "place")), "item_id")
        .groupBy("user_id")
        .agg(F.collect_set("place").alias("taken"))
    )
    candidates = f"sequence(1, least(size(taken) + {k}, {head_length}))"
    unseen = f"if(taken IS NULL, sequence(1, {k}), slice(array_except({candidates}, taken), 1, {k}))"
    unseen_ranks, metrics = materialize_with_metrics(
        users.join(seen_ranks, "user_id", "left").selectExpr(
            "* EXCEPT (taken)", f"{unseen} AS free"
        ),
        n_short=f"count_if(size(free) < {k})",
    )
    columns = [*users.columns, "position", *items.columns]
    top_items = (
        unseen_ranks.filter(f"size(free) = {k}")
        .selectExpr("*", "posexplode(free) AS (index, place)")
        .withColumn("position", F.expr("index + 1"))
        .join(F.broadcast(head), "place")
        .select(*columns)
    )
    if not metrics["n_short"]:
        return top_items
    fallback_users = unseen_ranks.filter(f"size(free) < {k}").drop("free")
    return top_items.unionByName(
        _get_unseen_from_tail(fallback_users, seen, items, order, k).select(*columns)
    )


def _get_unseen_from_tail(
    users: DataFrame, seen: DataFrame, items: DataFrame, order: Order, k: int
) -> DataFrame:
    ranked = materialize(with_position(items, order, "place"))
    history = lookup(
        seen.select("user_id", "item_id"), users.select("user_id"), "user_id", "semi"
    )
    seen_ranks = materialize(
        lookup(
            history.distinct(), ranked.select("item_id", "place"), "item_id", "inner"
        )
    )
    page_starts = f"explode(sequence(1L, depth, {PAGE_LENGTH}L)) AS first"
    page_ranks = (
        f"explode(sequence(first, least(first + {PAGE_LENGTH - 1}, depth))) AS place"
    )
    unseen_ranks = (
        seen_ranks.groupBy("user_id")
        .agg(F.expr(f"count(*) + {k} AS depth"))
        .selectExpr("user_id", "depth", page_starts)
        .repartition(get_shuffle_partitions(users), "user_id", "first")
        .selectExpr("user_id", page_ranks)
        .join(seen_ranks, ["user_id", "place"], "anti")
    )
    top_ranks = materialize(
        get_top_k_per_group(unseen_ranks, ["user_id"], ["place"], k)
    )
    return lookup(top_ranks, ranked, "place", "inner").join(users, "user_id")
