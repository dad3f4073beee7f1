"""Compare a ladder of ten incremental models on the test set; the last is refit as the final model."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double
from halfstar.functions.metrics import error_summary
from halfstar.functions.time import week_number, week_from_number
from halfstar.models.bias import BiasModel, effect_lookups
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    ItemFit,
    ItemUserFit,
    Penalties,
    fit_context_effects,
    fit_four_effects,
    fit_items,
    fit_users,
)
from halfstar.models.selection import mark_best
from halfstar.operators.concurrency import concurrently
from halfstar.operators.joins import lookup_each
from halfstar.operators.splits import NestedSplit

# Baseline item penalty, used before tuning.
UNTUNED_ITEM_PENALTY = 5.0

UNREGULARIZED_STEP = 5
MIXED_STEP = 10


class Step(NamedTuple):
    """One model in the ladder: its description and SQL prediction expression."""

    method: str
    prediction: str


def ladder_steps(
    fit: ItemUserFit, penalties: Penalties = REGULARIZED
) -> dict[int, Step]:
    """Return the ten models by step number. Their SQL needs `fit` attached, plus `b_t` and `b_g`."""
    unregularized = fit.prediction(UNREGULARIZED)
    regularized = fit.prediction(penalties)
    steps = [
        Step("mean", double(fit.mu)),
        Step("mean + film", fit.item_prediction(UNREGULARIZED.item)),
        Step("mean + film + user", unregularized),
        Step("mean + film + user + week", f"({unregularized} + b_t)"),
        Step("mean + film + user + week + genres", f"({unregularized} + b_t + b_g)"),
        Step("mean + shrunk film, untuned", fit.item_prediction(UNTUNED_ITEM_PENALTY)),
        Step("mean + shrunk film", fit.item_prediction(penalties.item)),
        Step("mean + shrunk film + shrunk user", regularized),
        Step("mean + shrunk film + shrunk user + week", f"({regularized} + b_t)"),
        Step(
            "mean + shrunk film + shrunk user + week + genres",
            f"({regularized} + b_t + b_g)",
        ),
    ]
    return dict(enumerate(steps, 1))


class Ladder(NamedTuple):
    """Fitted state shared by the ten models, computed in three passes over the training set."""

    fit: ItemUserFit
    context: dict[str, DataFrame]
    penalties: Penalties

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `pred_<step>` column for each step, dropping rows with an unknown item or user."""
        matched = self.fit.attach(df.withColumn("week", week_number()))
        with_week = matched.withColumn("week", week_from_number("week"))
        steps = ladder_steps(self.fit, self.penalties)
        return lookup_each(with_week, effect_lookups(self.context)).selectExpr(
            *df.columns,
            *[f"{step.prediction} AS pred_{i}" for i, step in steps.items()],
        )

    def leaderboard(self, test: DataFrame) -> DataFrame:
        """Evaluate every step on `test` in one pass and flag the best one."""
        scores = [
            f"struct({i} AS step, '{step.method}' AS method, {error_summary(f'rating - pred_{i}')})"
            for i, step in ladder_steps(self.fit, self.penalties).items()
        ]
        scores_df = self.predict(test).selectExpr(
            f"array({', '.join(scores)}) AS scores"
        )
        return mark_best(scores_df.select(F.inline("scores")), "step")


def fit_ladder(
    train: DataFrame, movies: DataFrame, penalties: Penalties = REGULARIZED
) -> Ladder:
    """Fit all ten models."""
    return Ladder(*fit_four_effects(train, movies, penalties), penalties)


def refit_on_dev(
    dev: DataFrame, train_fit: ItemFit, penalties: Penalties = REGULARIZED
) -> BiasModel:
    """Refit regularized item and user effects on all of `dev`, keeping the mean of `train_fit`."""
    item_fit = replace(fit_items(dev), mu=train_fit.mu, n=train_fit.n)
    return fit_users(dev, item_fit, [penalties.item]).model(penalties)


def fit_final_model(
    split: NestedSplit, movies: DataFrame, penalties: Penalties = REGULARIZED
) -> BiasModel:
    """Fit the last ladder step with item and user effects refitted, using no validation data.

    The mean and the week and genre effects are deliberately fitted on the training set only.
    """
    train = split.train
    train_fit = fit_items(train, movies.select("item_id", "genres"))
    (_, context), refitted = concurrently(
        movies.sparkSession,
        lambda: fit_context_effects(train, train_fit),
        lambda: refit_on_dev(split.dev, train_fit, penalties),
    )
    return refitted.with_effects(**context)


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with `n`, `n_missing`, `rmse` and `rmse_scored` for `pred` against `rating`."""
    return predictions.selectExpr(
        f"struct({error_summary('rating - pred')}) AS s"
    ).select("s.*")
