"""Series smoothing by locally weighted quadratic regression (LOESS; Cleveland and Devlin, 1988)."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_position
from halfstar.sources.local import local_table
from halfstar.sources.scratch import materialize, materialize_with_metrics

CURVE_SCHEMA = "point int, x double, fit double, lo double, hi double"

# Half-width of a 95% confidence band, in standard errors.
CONFIDENCE_Z_SCORE = 1.96

# With fewer neighbours, ties at the boundary could leave too few points for a quadratic fit.
MIN_NEIGHBOURS = 6


def loess(
    series: DataFrame, x: str, y: str, span: float = 0.75, n_points: int = 80
) -> DataFrame:
    """Return the LOESS `fit` and its 95% confidence band at `n_points` evenly spaced points.

    `series` is an aggregate with one row per `x`, such as weekly means. If it is too short, the
    result is empty. At each evaluation point, the nearest `span` fraction of rows get tricube
    distance weights. The band needs each row's residual from a local fit at that row, so the cost
    is quadratic in the length of the series.
    """
    if not 0 < span <= 1:
        raise ValueError(f"span must be above 0 and at most 1, not {span}")
    pairs = series.selectExpr(
        f"CAST({x} AS double) AS x", f"CAST({y} AS double) AS y"
    ).dropna()
    pairs, metrics = materialize_with_metrics(
        with_position(pairs, ["x"]), m="count(*)", low="min(x)", high="max(x)"
    )
    n_neighbours = math.floor(span * metrics["m"])
    if n_neighbours < MIN_NEIGHBOURS:
        return local_table(series.sparkSession, [], CURVE_SCHEMA)

    grid = enumerate(np.linspace(metrics["low"], metrics["high"], n_points).tolist())
    observed = pairs.selectExpr("x", "y", f"int({n_points} + position - 1) AS point")
    eval_points = local_table(series.sparkSession, grid, "point int, place double")
    eval_points = eval_points.union(observed.select("point", "x"))
    point_ids = f"explode(sequence(0, {n_points + metrics['m'] - 1})) AS point"
    candidates = lookup(pairs.selectExpr("x", "y", point_ids), eval_points, "point")
    local_fits = materialize(_fit_local_quadratics(candidates, n_neighbours))

    residual = f"y - {_quadratic_at('x')}"
    rmse = lookup(observed, local_fits, "point").selectExpr(
        f"sqrt(avg(pow({residual}, 2)))"
    )
    margin = f"{double(CONFIDENCE_Z_SCORE)} * {double(rmse.first()[0])} * unit_error"
    return (
        local_fits.filter(f"point < {n_points}")
        .withColumn("fit", F.expr(_quadratic_at("place")))
        .selectExpr(
            "point",
            "place AS x",
            "fit",
            f"fit - {margin} AS lo",
            f"fit + {margin} AS hi",
        )
    )


def _orthogonal_basis(x: str) -> list[str]:
    """Return SQL for constant, linear and quadratic terms, orthogonal under the local weights."""
    z = f"({x} - place - centre)"
    return ["1", z, f"({z} * ({z} - lean) - variance)"]


def _quadratic_at(x: str) -> str:
    return f"(level + {' + '.join(f'b{k} * {term}' for k, term in enumerate(_orthogonal_basis(x)))})"


def _fit_local_quadratics(candidates: DataFrame, n_neighbours: int) -> DataFrame:
    """Compute each point's basis, coefficients `b0` to `b2`, and standard error for unit noise.

    In an orthogonal basis each coefficient is a ratio of two sums. Solving the normal equations
    instead would be numerically unstable near an isolated point.
    """
    row_basis = _orthogonal_basis("x")
    eval_basis = _orthogonal_basis("place")
    term_pairs = list(combinations_with_replacement(range(3), 2))
    keys = ["point", "place", "level", "centre", "variance", "lean"]
    sums = exprs(
        *[f"sum(w * {term} * {term}) AS norm{k}" for k, term in enumerate(row_basis)],
        *[
            f"sum(w * {term} * (y - level)) AS along{k}"
            for k, term in enumerate(row_basis)
        ],
        *[
            f"sum(w * w * {row_basis[i]} * {row_basis[j]}) AS noise{i}{j}"
            for i, j in term_pairs
        ],
    )
    gains = [f"try_divide({term}, norm{k})" for k, term in enumerate(eval_basis)]
    fit_variance = " + ".join(
        f"{1 if i == j else 2} * {gains[i]} * {gains[j]} * noise{i}{j}"
        for i, j in term_pairs
    )
    return (
        _neighbourhoods(candidates, n_neighbours)
        .groupBy(*keys)
        .agg(*sums)
        .selectExpr(
            *keys,
            *[f"try_divide(along{k}, norm{k}) AS b{k}" for k in range(3)],
            f"sqrt({fit_variance}) AS unit_error",
        )
    )


def _neighbourhoods(candidates: DataFrame, n_neighbours: int) -> DataFrame:
    """Return each point's nearest neighbours, their weights `w`, and the moments for its basis."""
    by_distance = (
        Window.partitionBy("point")
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def mean(term: str) -> Column:
        return F.expr(f"sum(w * ({term}))").over(by_distance) / F.sum("w").over(
            by_distance
        )

    return (
        candidates.withColumn("distance", F.expr("abs(x - place)"))
        .withColumn("reach", F.nth_value("distance", n_neighbours).over(by_distance))
        .filter("distance < reach")
        .withColumn("w", F.expr("pow(1 - pow(distance / reach, 3), 3)"))
        .withColumns({"level": mean("y"), "centre": mean("x - place")})
        .withColumn("z", F.expr("x - place - centre"))
        .withColumns(
            {"variance": mean("z * z"), "lean": mean("z * z * z") / mean("z * z")}
        )
    )
