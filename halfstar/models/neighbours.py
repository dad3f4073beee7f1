"""Item-based k-nearest-neighbour corrections to the regularized bias model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.columns import exprs
from halfstar.functions.metrics import COMPARED_DECIMALS, rounded_sort_key
from halfstar.models.fitting import REGULARIZED, Penalties, fit_items_and_users
from halfstar.operators import kernels
from halfstar.operators.joins import lookup, lookup_each
from halfstar.operators.lists import PagedLists
from halfstar.operators.similarity import (
    symmetrize_pairs,
    item_correlations,
    get_latest_ratings,
)
from halfstar.operators.tiles import Blocks, TileBatch
from halfstar.sources.scratch import drop_materialized, materialize

_PAIR_KEYS = ("user_id", "item_id")

# Bounds on list entry lookups per block. Within them, use the largest size that keeps all cores busy.
MIN_BLOCK_WORK = 2**18
MAX_BLOCK_WORK = 2**21


def predict_by_neighbours(
    train: DataFrame,
    test: DataFrame,
    k: int = 20,
    min_common: int = 50,
    penalties: Penalties = REGULARIZED,
) -> DataFrame:
    """Return baseline and neighbour-corrected predictions for test rows with a known user and item.

    The neighbours are the `k` most similar positively correlated items that the user rated in
    `train`. `pred` adds their similarity-weighted mean residual to `baseline`, regularized as if
    there were one extra neighbour with similarity 1 and residual 0.
    """
    fit = fit_items_and_users(train, penalties)
    correlations = symmetrize_pairs(item_correlations(train, min_common)).drop(
        "n_common"
    )
    similarities = materialize(correlations.where(rounded_sort_key("similarity") > 0))
    item_ids = materialize(similarities.select("item_id").distinct())
    latest_ratings = get_latest_ratings(lookup(train, item_ids, "item_id", "semi"))
    residuals = fit.residuals(latest_ratings, penalties).withColumnRenamed(
        "item_id", "other_item_id"
    )
    residuals = materialize(residuals.select("user_id", "other_item_id", "residual"))

    by_user = PagedLists.of(residuals, "user_id")
    by_item = PagedLists.of(similarities, "item_id")
    drop_materialized(similarities, item_ids, latest_ratings, residuals)
    corrections = _neighbour_corrections(test, by_user, by_item, k)
    drop_materialized(by_user.lengths, by_user.pages, by_item.lengths, by_item.pages)
    return lookup(fit.attach(test), corrections, _PAIR_KEYS).selectExpr(
        "rating_id",
        "rating",
        f"{fit.prediction(penalties)} AS baseline",
        "coalesce(n_neighbours, 0) AS n_neighbours",
        "nearest_item_id",
        f"{fit.prediction(penalties)} + coalesce(correction, 0) AS pred",
    )


def _neighbour_corrections(
    test: DataFrame, by_user: PagedLists, by_item: PagedLists, k: int
) -> DataFrame:
    """Intersect each pair's rated and similar item lists, using the shorter as the probe side."""
    lengths = {
        "user_id": by_user.lengths.withColumnRenamed("length", "n_rated"),
        "item_id": by_item.lengths.withColumnRenamed("length", "n_similar"),
    }
    pairs = lookup_each(test.select(*_PAIR_KEYS), lengths, "inner").distinct()
    length_cols = "n_rated", "n_similar"
    pairs = materialize(
        pairs.withColumns(
            {"length": F.least(*length_cols), "longer": F.greatest(*length_cols)}
        )
    )
    item_corrections = _blockwise_corrections(
        pairs.where("n_rated <= n_similar"), by_user, by_item, k
    )
    user_corrections = _blockwise_corrections(
        pairs.where("n_rated > n_similar"), by_item, by_user, k
    )
    drop_materialized(pairs)
    return item_corrections.unionByName(user_corrections)


def _blockwise_corrections(
    pairs: DataFrame, probe_side: PagedLists, build_side: PagedLists, k: int
) -> DataFrame:
    """Shuffle each probe list once per matching build-side block. Tasks emit only one row per pair."""
    workload_aggs = exprs(
        "sum(length) + max(longer) AS work",
        f"max(struct(length, {probe_side.key})) AS anchor",
        "max(longer) AS longer",
    )
    workload = pairs.groupBy(build_side.key).agg(*workload_aggs)
    blocks = Blocks.of(workload, build_side.key, MIN_BLOCK_WORK, MAX_BLOCK_WORK)
    probe_assignments = materialize(
        lookup(pairs, blocks.placed.drop("longer"), build_side.key)
        .groupBy(probe_side.key, "length", "block", "shards")
        .agg(F.collect_list(build_side.key).alias("hosts"))
    )

    def process_batch(batch: TileBatch) -> DataFrame:
        hash_shard = f"pmod(xxhash64({probe_side.key}), shards) AS shard"
        explode_shards = "explode(sequence(0L, shards - 1)) AS shard"
        probe_df = probe_side.attach(batch.share(probe_assignments))
        probe_df = probe_df.selectExpr(
            "block", hash_shard, probe_side.key, "hosts", "ids", "weights"
        )
        build_df = build_side.attach(
            batch.share(blocks.placed).withColumnRenamed("longer", "length")
        )
        build_df = build_df.selectExpr(
            "block", explode_shards, build_side.key, "ids", "weights"
        )
        tiles = batch.tiles(probe_df).cogroup(batch.tiles(build_df))
        return tiles.applyInArrow(
            lambda left, right: kernels.neighbour_corrections(
                left, right, k, COMPARED_DECIMALS
            ),
            from_arrow_schema(kernels.CORRECTIONS),
        )

    corrections = blocks.in_waves(process_batch)
    drop_materialized(probe_assignments, blocks.placed)
    return corrections
