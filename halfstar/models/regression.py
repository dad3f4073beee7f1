"""Least-squares regression: Spark aggregates the normal equations and NumPy solves them."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.functions.films import genre_tags
from halfstar.models.bias import TERMS, BiasModel
from halfstar.models.fitting import item_totals
from halfstar.operators.joins import lookup
from halfstar.sources.local import local_table
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

TAG_PENALTY = 5.0

# Number of most frequent tags whose equations are solved exactly in the preconditioner. This only
# affects the iteration count: the solver converges in one iteration if there are no other tags.
HEAD_TAGS = 256

# The solver stops once every weight is guaranteed to be within this distance of the exact solution.
WEIGHT_TOLERANCE = 1e-7

# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-12


def genre_tag_weights(
    ratings: DataFrame, movies: DataFrame, penalty: float = TAG_PENALTY
) -> DataFrame:
    """Fit a ridge regression of ratings on genre tags and return `genre`, `n` and `weight`.

    The row with a null genre is the unpenalised intercept. Ratings with the same genre combination
    have the same features, so the fit runs on one weighted row per combination.
    """
    if penalty <= 0:
        raise ValueError("the tag penalty must be positive for the fit to be unique")
    combination_totals, metrics = materialize_with_metrics(
        item_totals(ratings)
        .join(movies, "item_id", "left")
        .groupBy("genres")
        .agg(*exprs("sum(item_n) AS n", "sum(item_sum) AS total")),
        n="coalesce(sum(n), 0)",
        mu="try_divide(sum(total), sum(n))",
    )
    exploded_tags = combination_totals.withColumn("genre", F.explode(genre_tags()))
    # Centring the ratings and the features eliminates the intercept from the equations.
    tag_totals = materialize(
        exploded_tags.groupBy("genre").agg(
            *exprs("sum(n) AS n", f"sum(total - n * {double(metrics['mu'])}) AS target")
        )
    )
    weights = _solve_conjugate_gradient(
        exploded_tags.drop("total"), tag_totals, max(metrics["n"], 1), penalty
    )
    drop_materialized(combination_totals, tag_totals)
    intercept = weights.selectExpr(
        "CAST(NULL AS string) AS genre",
        f"{metrics['n']}L AS n",
        f"{double(metrics['mu'])} - coalesce(try_divide(sum(n * weight), {metrics['n']}), 0)"
        " AS weight",
    )
    return weights.unionByName(intercept)


def _solve_conjugate_gradient(
    exploded_tags: DataFrame, tag_totals: DataFrame, n: int, penalty: float
) -> DataFrame:
    """Run preconditioned conjugate gradient, storing each vector as a column of one DataFrame."""
    head = tag_totals.orderBy(F.desc("n"), "genre").take(HEAD_TAGS)
    head_tags = F.lit([row.genre for row in head]).cast("array<string>")
    head_matrix = _head_normal_equations(
        exploded_tags, head_tags, [row.n for row in head], n, penalty
    )
    jacobi_sql = f"residual / (n * (1 - n / {double(n)}) + {double(penalty)})"
    state = tag_totals.withColumn(
        "slot", F.array_position(head_tags, F.col("genre"))
    ).selectExpr(
        "genre", "slot", "n", "0D AS weight", "target AS residual", "0D AS direction"
    )
    prev_rho = product_df = None
    while True:
        state, metrics = materialize_with_metrics(
            state,
            squares="coalesce(sum(residual * residual), 0)",
            tail=f"sum(if(slot = 0, residual * {jacobi_sql}, 0))",
        )
        drop_materialized(product_df)
        if metrics["squares"] <= (penalty * WEIGHT_TOLERANCE) ** 2:
            return state.select("genre", "n", "weight")
        head_rows = sorted(
            state.filter("slot > 0").select("slot", "residual").collect()
        )
        head_residuals = np.array([row.residual for row in head_rows])
        head_solution = np.linalg.solve(head_matrix, head_residuals)
        rho = metrics["tail"] + float(head_residuals @ head_solution)
        preconditioned = F.coalesce(
            F.get(F.lit(head_solution), F.expr("int(slot) - 1")), F.expr(jacobi_sql)
        )
        direction = preconditioned + (rho / prev_rho if prev_rho else 0) * F.col(
            "direction"
        )
        product_df, curvature = _matrix_vector_product(
            exploded_tags, state.withColumn("direction", direction), n, penalty
        )
        drop_materialized(state)
        prev_rho, step_size = rho, rho / curvature
        updates = {
            "weight": F.col("weight") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("image"),
        }
        state = product_df.withColumns(updates).drop("image")


def _head_normal_equations(
    exploded_tags: DataFrame,
    head_tags: Column,
    counts: list[int],
    n: int,
    penalty: float,
) -> np.ndarray:
    """Build the centred normal-equation matrix restricted to `head_tags`."""
    matrix = penalty * np.eye(len(counts)) - np.outer(counts, np.divide(counts, n))
    row_index, col_index = (
        F.array_position(head_tags, F.col(name)).alias(name)
        for name in ("genre", "other")
    )
    head_df = exploded_tags.filter(F.array_contains(head_tags, F.col("genre")))
    tag_pairs = head_df.withColumn(
        "other", F.explode(F.array_intersect(genre_tags(), head_tags))
    )
    for i, j, pair_count in (
        tag_pairs.groupBy(row_index, col_index).agg(F.sum("n")).collect()
    ):
        matrix[i - 1, j - 1] += pair_count
    return matrix


def _matrix_vector_product(
    exploded_tags: DataFrame, state: DataFrame, n: int, penalty: float
) -> tuple[DataFrame, float]:
    """Multiply the normal-equation matrix by `direction` and add the result as `image`.

    Return the materialized state and the dot product of `direction` and `image`.
    """
    predictions, prediction_metrics = materialize_with_metrics(
        lookup(exploded_tags, state.select("genre", "direction"), "genre")
        .groupBy("genres")
        .agg(*exprs("sum(direction) AS pred", "sum(n * direction) AS weighted")),
        mean=f"sum(weighted) / {double(n)}",
    )
    tag_sums = (
        lookup(exploded_tags, predictions, "genres")
        .groupBy("genre")
        .agg(F.expr(f"sum(n * (pred - {double(prediction_metrics['mean'])})) AS image"))
    )
    product_col = F.expr(f"image + {double(penalty)} * direction")
    product_df, product_metrics = materialize_with_metrics(
        state.join(tag_sums, "genre").withColumn("image", product_col),
        curvature="sum(direction * image)",
    )
    drop_materialized(predictions)
    return product_df, product_metrics["curvature"]


def learn_effect_weights(
    model: BiasModel, test: DataFrame, validation: DataFrame, movies: DataFrame
) -> DataFrame:
    """Regress the `test` ratings on the model's four effects and evaluate on `validation`.

    Return one row with `intercept`, a weight per effect, and the validation RMSE for unit and
    learned weights. Missing effects count as 0. If the solution is not unique, the minimum-norm
    one is used.

    Both sets are joined to the model in one pass, so its tables are shuffled or broadcast once.
    They are aggregated separately: the Gram matrix of `test` gives the weights, and that of
    `validation` gives the RMSE for any weights.
    """
    features = ["1D", *(f"coalesce({term.column}, 0)" for term in TERMS.values())]
    combined = test.withColumn("_is_test", F.lit(True)).unionByName(
        validation.withColumn("_is_test", F.lit(False)), allowMissingColumns=True
    )
    grams = _gram_matrices(
        model.with_terms(combined, movies), "_is_test", [*features, "(rating - mu)"]
    )
    weights = _least_squares(grams[True])
    validation_gram = grams[False]
    rmses = [
        _rmse_from_gram(validation_gram, candidate)
        for candidate in ([0.0] + [1.0] * len(TERMS), weights)
    ]
    weight_fields = ", ".join(f"w_{name} double" for name in TERMS)
    schema = f"intercept double, {weight_fields}, n bigint, rmse_unit double, rmse_learned double"
    return local_table(
        test.sparkSession, [(*weights, int(validation_gram[0, 0]), *rmses)], schema
    )


def _gram_matrices(
    df: DataFrame, flag_col: str, columns: list[str]
) -> dict[bool, np.ndarray]:
    """Compute the Gram matrix of `columns` for each value of the boolean `flag_col`."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    agg_exprs = exprs(
        *[f"coalesce(sum({columns[i]} * {columns[j]}), 0)" for i, j in index_pairs]
    )
    grams = {flag: np.zeros((len(columns), len(columns))) for flag in (True, False)}
    for flag, *totals in df.groupBy(flag_col).agg(*agg_exprs).collect():
        for (i, j), total in zip(index_pairs, totals, strict=True):
            grams[flag][i, j] = grams[flag][j, i] = total
    return grams


def _least_squares(gram: np.ndarray) -> list[float]:
    """Solve for the least-squares weights, given a Gram matrix whose last column is the target."""
    return np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=_RANK_TOLERANCE)[
        0
    ].tolist()


def _rmse_from_gram(gram: np.ndarray, weights: list[float]) -> float | None:
    """Compute the RMSE of `weights` from a Gram matrix whose first feature is the constant 1."""
    n = gram[0, 0]
    residual_coefs = np.array([*weights, -1.0])
    return (
        float(np.sqrt(max(residual_coefs @ gram @ residual_coefs, 0.0) / n))
        if n
        else None
    )
