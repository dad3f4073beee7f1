"""Fit effects jointly, iterating toward a solution that does not depend on the fitting order.

Each step materializes one effect table and reads only the ratings and the latest tables, so the
query plan does not grow across cycles. The ratings are shuffled once by item and once by user.
After that, only effects and partial sums are exchanged.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.functions.time import nearest_week
from halfstar.models.bias import TERMS, BiasModel, effect_lookups
from halfstar.models.fitting import REGULARIZED, ItemFit, Penalties, fit_items
from halfstar.operators.clustering import Clustered, clustered
from halfstar.operators.joins import lookup_each
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def backfit(
    ratings: DataFrame,
    movies: DataFrame,
    cycles: int = 5,
    penalties: Penalties = REGULARIZED,
) -> BiasModel:
    """Initialize the four effects to zero and refit each in turn on the residuals of the others."""
    if cycles < 1:
        raise ValueError("backfitting takes at least one cycle")
    item_fit = fit_items(ratings, movies.select("item_id", "genres"))
    df = ratings.select("item_id", "user_id", nearest_week().alias("week"), "rating")
    # Genres are an item attribute, so both steps need only per-item totals net of user and week effects.
    total = f"item_sum - item_n * {double(item_fit.mu)} AS total"
    item_residuals, effects = (
        item_fit.items.selectExpr("item_id", "genres", "item_n AS n", total),
        {},
    )

    def get_latest_effect(name: str) -> dict[str, DataFrame]:
        return {name: effects[name]} if effects else {}

    with (
        clustered(df, "item_id", item_fit.n) as by_item,
        clustered(df, "user_id", item_fit.n) as by_user,
    ):
        for _ in range(cycles):
            prev_tables, b_g = [item_residuals, *effects.values()], (
                "b_g" if effects else "0"
            )
            b_i = f"(total - n * {b_g}) / (n + {double(penalties.item)})"
            items = materialize(
                lookup_each(
                    item_residuals, effect_lookups(get_latest_effect("genres"))
                ).selectExpr(
                    "item_id",
                    f"{b_i} AS estimate",
                    "n",
                    "genres",
                    f"{b_i} + {b_g} AS with_genres",
                )
            )
            net_of_items = _subtract_effect(by_item, item_fit.mu, items, "with_genres")
            users = materialize(
                _refit_effect(
                    net_of_items, get_latest_effect("week"), "user", penalties.user
                )
            )
            net_of_users = _subtract_effect(by_user, item_fit.mu, users)
            user_offsets = net_of_users.selectExpr(
                "week", "0L AS n", "-effect AS total"
            )
            week_residuals = user_offsets.unionByName(
                net_of_items.select(user_offsets.columns)
            )
            weeks = materialize(_refit_effect(week_residuals, {}, "week", 0))
            item_residuals = _aggregate_residuals(
                net_of_users, {"week": weeks}, "item_id"
            )
            item_estimates = items.select("item_id", "genres", "estimate")
            item_residuals = materialize(
                item_residuals.join(item_estimates, "item_id", "left")
            )
            genre_residuals = item_residuals.withColumn(
                "total", F.expr("total - n * estimate")
            )
            genres = materialize(_refit_effect(genre_residuals, {}, "genres", 0))
            effects = {"item": items, "user": users, "week": weeks, "genres": genres}
            drop_materialized(*prev_tables)
    drop_materialized(item_residuals)
    effects["item"] = effects["item"].select("item_id", "estimate", "n")
    return BiasModel(item_fit.mu, item_fit.n, effects)


def fit_jointly(
    ratings: DataFrame, penalties: Penalties = REGULARIZED, tolerance: float = 5e-4
) -> BiasModel:
    """Fit a ridge regression on item and user effects by alternating least squares.

    Stops once refitting would change no estimate by more than `tolerance`. Adding a constant to all
    item effects and subtracting it from all user effects changes no prediction, so that offset
    converges slowly. At the optimum, `penalty * sum(effects)` is equal for items and users;
    recentering to meet that condition after each cycle halves the number of cycles.
    """
    if min(penalties) <= 0 or tolerance <= 0:
        raise ValueError(
            "a joint fit needs positive penalties and a positive tolerance"
        )
    item_fit = fit_items(ratings)
    df = ratings.select("item_id", "user_id", "rating")
    with (
        clustered(df, "item_id", item_fit.n) as by_item,
        clustered(df, "user_id", item_fit.n) as by_user,
    ):
        return _fit_alternating(item_fit, by_item, by_user, penalties, tolerance)


def _fit_alternating(
    item_fit: ItemFit,
    by_item: Clustered,
    by_user: Clustered,
    penalties: Penalties,
    tolerance: float,
) -> BiasModel:
    # Shrinkage factor: the change in a regularized effect per unit shift in its residuals.
    item_shrinkage, user_shrinkage = (
        f"n / (n + {double(penalty)})" for penalty in penalties
    )
    items = item_fit.item_effects(penalties.item)
    prev_delta = math.inf
    recenter = True
    while True:
        users, user_metrics = materialize_with_metrics(
            _refit_effect(
                _subtract_effect(by_item, item_fit.mu, items),
                {},
                "user",
                penalties.user,
            ),
            total="sum(estimate)",
            uptake=f"sum({user_shrinkage})",
        )
        refitted = _refit_effect(
            _subtract_effect(by_user, item_fit.mu, users), {}, "item", penalties.item
        )
        refitted, item_metrics = materialize_with_metrics(
            refitted.join(items.selectExpr("item_id", "estimate AS before"), "item_id"),
            move="coalesce(max(abs(estimate - before)), 0)",
            total="sum(estimate)",
            uptake=f"sum({item_shrinkage})",
        )
        if item_metrics["move"] <= tolerance:
            return BiasModel(item_fit.mu, item_fit.n, {"item": items, "user": users})
        drop_materialized(users)
        # Fall back to plain alternation, which always converges, if recentering stops helping.
        recenter = recenter and item_metrics["move"] < prev_delta
        prev_delta = item_metrics["move"]
        imbalance = (
            penalties.user * user_metrics["total"]
            - penalties.item * item_metrics["total"]
        )
        sensitivity = (
            penalties.user * user_metrics["uptake"]
            + penalties.item * item_metrics["uptake"]
        )
        shift = (
            f"{double(imbalance / sensitivity if recenter else 0)} * {item_shrinkage}"
        )
        items = refitted.selectExpr("item_id", f"estimate + {shift} AS estimate", "n")


def _subtract_effect(
    ratings: Clustered, mu: float | None, effects: DataFrame, column: str = "estimate"
) -> DataFrame:
    """Return each rating as a single-row group with its `effect`, count `n` and residual `total`."""
    joined = ratings.lookup(effects.selectExpr(ratings.key, f"{column} AS effect"))
    return joined.selectExpr("*", "1L AS n", f"rating - {double(mu)} - effect AS total")


def _aggregate_residuals(
    groups: DataFrame, effects: Mapping[str, DataFrame], *keys: str
) -> DataFrame:
    """Aggregate the count `n` and residual sum `total` by `keys`, after subtracting `effects`."""
    effect_sum = " + ".join(TERMS[name].column for name in effects) or "0"
    regrouped = lookup_each(groups, effect_lookups(effects)).groupBy(*keys)
    return regrouped.agg(
        *exprs("sum(n) AS n", f"sum(total - n * ({effect_sum})) AS total")
    )


def _refit_effect(
    groups: DataFrame, other_effects: Mapping[str, DataFrame], name: str, penalty: float
) -> DataFrame:
    """Fit the effect `name` on the residuals after subtracting `other_effects`."""
    key = TERMS[name].key
    estimate = f"total / (n + {double(penalty)}) AS estimate"
    return _aggregate_residuals(groups, other_effects, key).selectExpr(
        key, estimate, "n"
    )
