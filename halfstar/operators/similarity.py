"""Exact item-item Pearson similarity, computed as a row-wise sparse matrix product.

A self-join on ratings would shuffle one row per item pair per user. Instead, each user's items are
shuffled as arrays, and tasks emit only the item pairs with enough users in common.

1. Items with too few raters cannot qualify and are filtered out. The rest are keyed by popularity
   rank until the final step, as the rank is more compact than an id and gives the list order.
2. Items are packed into blocks of bounded work. A task pairs each item in its block with the more
   popular items, and receives only that suffix of each rater's list. Hot items are sharded.
3. An item's few heaviest raters are excluded from its product if they would dominate its cost. Its
   threshold is lowered by their count, and their ratings are added back to the candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.columns import exprs
from halfstar.functions.metrics import rounded_sort_key
from halfstar.operators import kernels
from halfstar.operators.joins import lookup, lookup_each
from halfstar.operators.lists import PagedLists, list_lengths
from halfstar.operators.ranking import get_top_k_per_group, with_position
from halfstar.operators.support import group_sizes
from halfstar.operators.tiles import Blocks, TileBatch
from halfstar.sources.scratch import drop_materialized, materialize

# Bounds on the rating products per block. Within them, blocks are sized to keep all cores busy.
MIN_BLOCK_WORK = 2**18
MAX_BLOCK_WORK = 2**22

# Approximate cost of one rating lookup, measured in rating products.
LOOKUP_COST = 32


def similar_items(ratings: DataFrame, k: int = 10, min_common: int = 50) -> DataFrame:
    """Return the `k` most similar items for each item, by Pearson correlation."""
    pairs = symmetrize_pairs(item_correlations(ratings, min_common))
    order = [rounded_sort_key("similarity").desc(), "other_item_id"]
    return get_top_k_per_group(pairs, ["item_id"], order, k).select(
        "item_id", "position", "other_item_id", "n_common", "similarity"
    )


def item_correlations(ratings: DataFrame, min_common: int = 50) -> DataFrame:
    """Correlate each unordered item pair that has at least `min_common` raters in common.

    Pairs with zero variance on either side are dropped. Only the latest rating per user and item
    is used.
    """
    latest = get_latest_ratings(ratings)
    popular = materialize(group_sizes(latest, "item_id").where(f"n >= {min_common}"))
    ranks = with_position(popular, ["n", "item_id"]).selectExpr(
        "item_id", "int(position) AS rank"
    )
    ranks = materialize(ranks)
    ranked = lookup(latest, ranks, "item_id", "inner")
    ranked = ranked.selectExpr("user_id", "rank AS item_id", "rating")
    lengths = list_lengths(ranked, "user_id")
    eligible = materialize(
        lookup(ranked, lengths.where("length > 1"), "user_id", "inner")
    )
    lists = PagedLists.of(eligible.drop("length"), "user_id", lengths)
    drop_materialized(latest, popular, lengths)
    blocks = _assign_item_blocks(eligible, min_common)
    segments = _build_user_segments(eligible, blocks.placed, min_common)

    def compute_co_moments(batch: TileBatch) -> DataFrame:
        tiles = batch.tiles(_tiles(batch.share(segments), lists))
        return tiles.applyInArrow(
            kernels.co_moments, from_arrow_schema(kernels.CO_MOMENTS)
        )

    partials = blocks.in_waves(compute_co_moments)
    drop_materialized(segments, lists.pages)
    partials = partials.unionByName(
        _heavy_user_partials(partials, blocks.placed, eligible)
    )
    pairs = _merge_partial_correlations(partials, min_common).toDF(
        "rank", "other_rank", "n_common", "similarity"
    )
    ids = {"rank": ranks, "other_rank": ranks.toDF("other_item_id", "other_rank")}
    return lookup_each(pairs, ids).select(
        "item_id", "other_item_id", "n_common", "similarity"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and item, keeping the highest `rating_id`, and materialize the result."""
    last_rating = F.max_by("rating", "rating_id").alias("rating")
    return materialize(ratings.groupBy("user_id", "item_id").agg(last_rating))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair from `item_correlations` in both directions."""
    return pairs.selectExpr(
        "stack(2, item_id, other_item_id, other_item_id, item_id) AS (item_id, other_item_id)",
        "n_common",
        "similarity",
    )


def _assign_item_blocks(ratings: DataFrame, min_common: int) -> Blocks:
    """Compute each item's excluded `heavy` raters, its `block` and the block's number of `shards`.

    Up to `min_common - 1` raters can be excluded, as a qualifying pair still shares another user.
    """
    top_raters = get_top_k_per_group(
        ratings, ["item_id"], [F.desc("length"), "user_id"], min_common - 1
    )
    rater_struct = "(user_id, rating, length) AS rater"
    raters = top_raters.selectExpr("item_id", rater_struct, "-length AS length")
    items = (
        raters.unionByName(
            ratings.select("item_id", "length"), allowMissingColumns=True
        )
        .groupBy("item_id")
        .agg(*exprs("sum(length) AS light", "collect_list(rater) AS busiest"))
        .withColumn("bar", F.col("light") * LOOKUP_COST)
        .selectExpr(
            "item_id",
            "filter(busiest, rater -> rater.length > bar) AS heavy",
            "aggregate(busiest.length, light, (work, n) -> work + if(n > bar, 0, n)) AS work",
            "array_max(transform(busiest, rater -> (rater.length, rater.user_id))) AS anchor",
        )
    )
    return Blocks.of(items, "item_id", MIN_BLOCK_WORK, MAX_BLOCK_WORK)


def _build_user_segments(
    ratings: DataFrame, items: DataFrame, min_common: int
) -> DataFrame:
    """Collect each user's ratings per block into the `left` array and materialize the result."""
    rating_struct = (
        f"(item_id, rating, if(shards = 1, {min_common} - size(heavy), 1) AS needed)"
    )
    return materialize(
        lookup(ratings, items, "item_id")
        .where("NOT array_contains(heavy.user_id, user_id)")
        .groupBy("user_id", "length", "block", "shards")
        .agg(F.expr(f"collect_list({rating_struct}) AS left"))
    )


def _tiles(segments: DataFrame, lists: PagedLists) -> DataFrame:
    """Join each segment to its user's list pages, sliced from the segment's least popular item."""
    start = F.expr("int(greatest(array_position(ids, array_min(left.item_id)), 1))")
    paged = lists.attach(segments).withColumn("start", start)
    return paged.selectExpr(
        "block",
        "pmod(xxhash64(user_id, page), shards) AS shard",
        "left",
        "slice(ids, start, size(ids)) AS right",
        "slice(weights, start, size(ids)) AS ratings",
    )


def _heavy_user_partials(
    partials: DataFrame, items: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return a partial aggregate per pair in `partials` and excluded heavy rater of both items."""
    pairs = partials.select("item_id", "other_item_id").distinct()
    heavy = items.where("size(heavy) > 0").select("item_id", "heavy")
    probes = lookup(pairs, heavy, "item_id", "inner").select(
        *pairs.columns, F.inline("heavy")
    )
    other_ratings = ratings.selectExpr(
        "user_id", "item_id AS other_item_id", "rating AS mean_y"
    )
    return lookup(
        probes, other_ratings, ("user_id", "other_item_id"), "inner"
    ).selectExpr(
        *pairs.columns,
        "1L AS n",
        "rating AS mean_x",
        "mean_y",
        "0D AS xx",
        "0D AS yy",
        "0D AS xy",
    )


def _merge_partial_correlations(partials: DataFrame, min_common: int) -> DataFrame:
    """Compute each pair's correlation by summing the co-moments within and between its partials."""
    window = Window.partitionBy("item_id", "other_item_id")
    offsets = {
        f"d{a}": F.col(f"mean_{a}") - F.min(f"mean_{a}").over(window) for a in "xy"
    }
    moments = [
        f"sum({a}{b} + n * d{a} * d{b}) - sum(n * d{a}) * sum(n * d{b}) / sum(n) AS {a}{b}"
        for a, b in ("xx", "yy", "xy")
    ]
    return (
        partials.withColumns(offsets)
        .groupBy("item_id", "other_item_id")
        .agg(*exprs("sum(n) AS n_common", *moments))
        .where(f"n_common >= {min_common} AND xx > 0 AND yy > 0")
        .selectExpr(
            "item_id", "other_item_id", "n_common", "xy / sqrt(xx * yy) AS similarity"
        )
    )
