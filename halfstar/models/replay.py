"""Cross-validation and backtesting of the regularized item and user bias model.

Both split the ratings into folds and score each fold with a model trained on some of the others.
All of these models are trained and scored together, in two passes over the ratings. User effects
are never joined back to the ratings: the squared errors are derived from per-user aggregates.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.functions.time import EPOCH_YEAR, utc_year
from halfstar.models.fitting import REGULARIZED, Penalties
from halfstar.operators.joins import lookup, union_all
from halfstar.operators.sampling import digest
from halfstar.sources.local import local_table
from halfstar.sources.scratch import materialize

# Each fold adds a column to every rating, so folds are scored in batches of this size.
PARTS_PER_PASS = 20

_SCORES_SCHEMA = "part int, n_train bigint, n bigint, n_cold bigint, rmse double"
_SCORED_SUMS = ("n", "n_new_item", "errors", "squares")


class _Fold(NamedTuple):
    """A held-out fold, the SQL predicate for its training rows, and their count and mean rating."""

    part: int
    fits: str
    n_train: int
    mu: float | None


def cross_validate(
    ratings: DataFrame,
    n_folds: int = 5,
    penalties: Penalties = REGULARIZED,
    seed: int = 1,
) -> DataFrame:
    """Return each fold's RMSE for a model trained on the other folds. Unseen keys have effect 0."""
    fold_sql = (
        f"CAST(conv(left({digest(f'{seed}:fold:')}, 8), 16, 10) AS bigint) % {n_folds}"
    )
    df = ratings.selectExpr(
        "user_id", "item_id", "rating", f"CAST({fold_sql} AS int) AS part"
    )
    item_totals, fold_totals = _totals(df)
    n_all = sum(n for _, n, _ in fold_totals)
    sum_all = sum(total for _, _, total in fold_totals)
    folds = [
        _Fold(
            fold_id, f"part != {fold_id}", n_all - n, _mean(sum_all - total, n_all - n)
        )
        for fold_id, n, total in fold_totals
    ]
    scores = _score_folds(df, item_totals, folds, penalties)
    return scores.withColumnRenamed("part", "fold").drop("n_train")


def yearly_backtest(
    ratings: DataFrame, penalties: Penalties = REGULARIZED
) -> DataFrame:
    """Return the RMSE for each year after the first, training on all earlier years."""
    df = ratings.select("user_id", "item_id", "rating", utc_year().alias("part"))
    df = df.filter(f"part > {EPOCH_YEAR}")
    item_totals, year_totals = _totals(df)
    folds, n_train, train_sum = [], 0, 0.0
    for year, n, total in year_totals:
        folds.append(_Fold(year, f"part < {year}", n_train, _mean(train_sum, n_train)))
        n_train = n_train + n
        train_sum = train_sum + total
    return _score_folds(df, item_totals, folds[1:], penalties).withColumnRenamed(
        "part", "rating_year"
    )


def _mean(total: float, n: int) -> float | None:
    return total / n if n else None


def _totals(df: DataFrame) -> tuple[DataFrame, list]:
    """Return rating counts and sums per item and fold, and a sorted list of per-fold totals."""
    item_totals = materialize(
        df.groupBy("item_id", "part").agg(
            *exprs("count(*) AS n", "sum(rating) AS total")
        )
    )
    return item_totals, sorted(
        item_totals.groupBy("part").agg(F.sum("n"), F.sum("total")).collect()
    )


def _score_folds(
    df: DataFrame, item_totals: DataFrame, folds: Sequence[_Fold], penalties: Penalties
) -> DataFrame:
    batch_scores = [
        _score_fold_batch(df, item_totals, batch, penalties)
        for batch in batched(folds, PARTS_PER_PASS)
    ]
    return (
        union_all(batch_scores)
        if batch_scores
        else local_table(df.sparkSession, [], _SCORES_SCHEMA)
    )


def _score_fold_batch(
    df: DataFrame, item_totals: DataFrame, folds: Sequence[_Fold], penalties: Penalties
) -> DataFrame:
    effect_exprs = [
        f"sum(if({fold.fits}, total - n * {double(fold.mu)}, NULL))"
        f" / (sum(if({fold.fits}, n, NULL)) + {double(penalties.item)}) AS b_{fold.part}"
        for fold in folds
    ]
    item_effects = materialize(
        item_totals.groupBy("item_id").agg(*exprs(*effect_exprs))
    )
    per_user = _user_residual_sums(lookup(df, item_effects, "item_id"), folds)
    user_effect_sql = (
        f"coalesce(try_divide(user_sum, user_n + {double(penalties.user)}), 0)"
    )
    n_train_cases = " ".join(f"WHEN {fold.part} THEN {fold.n_train}L" for fold in folds)
    return (
        per_user.withColumn("b_u", F.expr(user_effect_sql))
        .groupBy(*exprs("trial AS part", f"CASE trial {n_train_cases} END AS n_train"))
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(if(user_n = 0, n, n_new_item)) AS n_cold",
                "sqrt(abs(sum(squares - 2 * b_u * errors + n * b_u * b_u)) / sum(n)) AS rmse",
            )
        )
    )


def _user_residual_sums(df: DataFrame, folds: Sequence[_Fold]) -> DataFrame:
    """Sum the training and test residuals, before the user effect, per fold and test user."""
    residuals = {
        fold.part: f"rating - {double(fold.mu)} - coalesce(b_{fold.part}, 0)"
        for fold in folds
    }
    residual_cases = " ".join(
        f"WHEN {fold_id} THEN {residual}" for fold_id, residual in residuals.items()
    )
    effect_cases = " ".join(f"WHEN {fold_id} THEN b_{fold_id}" for fold_id in residuals)
    per_user_fold = df.groupBy("user_id", "part").agg(
        *exprs(
            "count(*) AS n",
            f"count_if(CASE part {effect_cases} END IS NULL) AS n_new_item",
            f"sum(pow(CASE part {residual_cases} END, 2)) AS squares",
            *[
                f"sum({residual}) AS errors_{fold_id}"
                for fold_id, residual in residuals.items()
            ],
        )
    )
    # A fold's sums are needed by the models trained on it and by the one tested on it. Replicate
    # them only after the shuffle, when even the most active user has just one row per fold.
    fold_structs = [
        f"struct({fold.part} AS trial, {fold.fits} AS fits, errors_{fold.part} AS errors)"
        for fold in folds
    ]
    return (
        per_user_fold.repartition("user_id")
        .selectExpr("*", f"inline(array({', '.join(fold_structs)}))")
        .filter("fits OR part = trial")
        .groupBy("user_id", "trial")
        .agg(
            *exprs(
                "sum(if(fits, n, 0)) AS user_n",
                "sum(if(fits, errors, 0)) AS user_sum",
                *[f"sum(if(fits, NULL, {name})) AS {name}" for name in _SCORED_SUMS],
            )
        )
        .filter("n > 0")
    )
