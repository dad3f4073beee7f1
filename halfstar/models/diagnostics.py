"""Model diagnostics: residual analysis, shrinkage, calibration and RMSE confidence intervals."""

import math
from collections.abc import Sequence
from itertools import accumulate, count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.functions.metrics import rounded_sort_key, rmse
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    Penalties,
    fit_items,
    fit_items_and_users,
)
from halfstar.models.ladder import UNTUNED_ITEM_PENALTY, ladder_steps
from halfstar.models.sweeps import FINE_GRID
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import lookup_small_left
from halfstar.operators.ranking import get_top_k
from halfstar.sources.local import local_table

# Ladder steps for which a bootstrap confidence interval is computed.
BOOTSTRAPPED_STEPS = (1, 2, 3, 7, 8)


def largest_residuals(
    train: DataFrame, test: DataFrame, movies: DataFrame, k: int = 40
) -> DataFrame:
    """Return signed residuals for the `k` test ratings furthest from their item's training mean."""
    residual = "rating - item_sum / item_n AS residual"
    residuals = (
        fit_items(train).attach(test).selectExpr("rating_id", "item_id", residual)
    )
    top_residuals = get_top_k(
        residuals, [rounded_sort_key(F.abs("residual")).desc(), "rating_id"], k
    )
    with_titles = lookup_small_left(top_residuals, movies, "item_id")
    return with_titles.select("position", "rating_id", "item_id", "title", "residual")


def extreme_item_effects(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = UNREGULARIZED.item,
    k: int = 10,
) -> DataFrame:
    """Return the `k` highest and `k` lowest item effects, labeled `top` or `bottom` in `side`."""
    effects = (
        fit_items(ratings).item_effects(penalty).withColumnRenamed("estimate", "b_i")
    )
    top = get_top_k(effects, [rounded_sort_key("b_i").desc(), "item_id"], k)
    bottom = get_top_k(effects, [rounded_sort_key("b_i"), "item_id"], k)
    extremes = top.withColumn("side", F.lit("top")).union(
        bottom.withColumn("side", F.lit("bottom"))
    )
    with_titles = lookup_small_left(extremes, movies, "item_id")
    return with_titles.select("side", "position", "item_id", "title", "b_i", "n")


def item_effect_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Return a histogram of the unregularized item effects."""
    fit = fit_items(ratings)
    # Divide first so that items with equal means get exactly equal effects.
    return histogram(fit.items, F.expr(f"item_sum / item_n - {double(fit.mu)}"), bins)


def shrinkage_path(ratings: DataFrame, grid: Sequence[float] = FINE_GRID) -> DataFrame:
    """Return the mean and maximum absolute item effect for each penalty `lam`."""
    fit = fit_items(ratings)
    abs_effect = f"abs({fit.item_effect(UNREGULARIZED.item)})"
    by_count = fit.items.groupBy("item_n").agg(
        *exprs(
            "count(*) AS films",
            f"sum({abs_effect}) AS total",
            f"max({abs_effect}) AS largest",
        )
    )
    shrinkage = "item_n / (item_n + lam)"
    aggs = (
        f"sum(total * {shrinkage}) / sum(films) AS mean_size",
        f"max(largest * {shrinkage}) AS max_size",
    )
    explode_grid = f"explode(array({', '.join(map(double, grid))})) AS lam"
    return by_count.selectExpr("*", explode_grid).groupBy("lam").agg(*exprs(*aggs))


def shrinkage_comparison(
    ratings: DataFrame, penalty: float = UNTUNED_ITEM_PENALTY
) -> DataFrame:
    """Return each item's unregularized effect, regularized effect and rating count."""
    fit = fit_items(ratings)
    return fit.items.selectExpr(
        "item_id",
        f"{fit.item_effect(UNREGULARIZED.item)} AS original",
        f"{fit.item_effect(penalty)} AS regularized",
        "item_n AS n",
        "sqrt(item_n) AS sqrt_n",
    )


def rmse_by_support(
    train: DataFrame, test: DataFrame, penalties: Penalties = REGULARIZED
) -> DataFrame:
    """Return unregularized and regularized test RMSE by log10 band of item and user training counts."""
    fit = fit_items_and_users(train, UNREGULARIZED, penalties)
    bands = [
        f"CAST(pow(10, length(CAST({key}_n AS string)) - 1) AS bigint) AS {key}_band"
        for key in ("item", "user")
    ]
    rmse_aggs = [
        f"{rmse(f'rating - {fit.prediction(UNREGULARIZED)}')} AS rmse_plain",
        f"{rmse(f'rating - {fit.prediction(penalties)}')} AS rmse_shrunk",
    ]
    return (
        fit.attach(test)
        .groupBy(*exprs(*bands))
        .agg(*exprs("count(*) AS n", *rmse_aggs))
    )


def calibration(
    train: DataFrame, test: DataFrame, penalties: Penalties = REGULARIZED
) -> DataFrame:
    """Return the mean prediction, mean rating and RMSE for each half-star prediction bucket."""
    fit = fit_items_and_users(train, penalties)
    predictions = fit.attach(test).selectExpr(
        "rating", f"{fit.prediction(penalties)} AS pred"
    )
    bucket = F.expr("CAST(floor(2 * pred + 0.5D + 1e-9) AS int) AS half_stars")
    return predictions.groupBy(bucket).agg(
        *exprs(
            "count(*) AS n",
            "avg(pred) AS mean_pred",
            "avg(rating) AS mean_rating",
            f"{rmse('rating - pred')} AS rmse",
        )
    )


def bootstrap_intervals(
    train: DataFrame,
    test: DataFrame,
    steps: Sequence[int] = BOOTSTRAPPED_STEPS,
    resamples: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return test RMSE with 95% bootstrap intervals for ladder steps without week or genre effects.

    The Poisson bootstrap draws each row's resample weight independently, here from a hash of its
    ID. All resamples are aggregated in one pass, and only their totals are shuffled.
    """
    fit = fit_items_and_users(train, UNREGULARIZED, REGULARIZED)
    ladder = ladder_steps(fit)
    squared_errors = fit.attach(test).selectExpr(
        f"xxhash64({seed}, rating_id) AS row_seed",
        *[
            f"pow(rating - {ladder[step].prediction}, 2) AS square_{step}"
            for step in steps
        ],
    )
    # Resample 0 is the original test set.
    weighted = (
        squared_errors.selectExpr("*", f"explode(sequence(0, {resamples})) AS resample")
        .selectExpr(
            "*", "shiftrightunsigned(xxhash64(row_seed, resample), 1) AS ticket"
        )
        .selectExpr(
            "*", f"if(resample = 0, 1, {_poisson_draw('ticket', 2**63)}) AS copies"
        )
    )
    scores = [
        f"struct({step} AS step, sum(copies) AS n,"
        f" sqrt(try_divide(sum(copies * square_{step}), sum(copies))) AS rmse)"
        for step in steps
    ]
    resample_scores = (
        weighted.groupBy("resample")
        .agg(F.expr(f"array({', '.join(scores)}) AS scores"))
        .select("resample", F.inline("scores"))
    )
    steps_df = local_table(test.sparkSession, [(step,) for step in steps], "step int")
    return (
        resample_scores.unionByName(steps_df, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            *exprs(
                "sum(if(resample = 0, n, 0)) AS n",
                "max(if(resample = 0, rmse, NULL)) AS rmse",
                "percentile(if(resample > 0, rmse, NULL), 0.025) AS lo",
                "percentile(if(resample > 0, rmse, NULL), 0.975) AS hi",
            )
        )
    )


def _poisson_draw(uniform_col: str, bound: int) -> str:
    """Return SQL that maps a uniform integer in `[0, bound)` to a Poisson(1) sample."""
    scaled_pmf = (bound * math.exp(-1) / math.factorial(k) for k in count(1))
    # Sum from the smallest representable probability upward to avoid losing precision.
    tail_sums = accumulate(
        reversed(list(takewhile(lambda mass: mass >= 0.5, scaled_pmf)))
    )
    return " + ".join(
        f"CAST({uniform_col} >= {bound - math.ceil(n)}L AS int)" for n in tail_sums
    )
