"""Fit effects sequentially, each on the residuals of the previous ones.

Every effect is `sum(residual) / (count + penalty)` per key. A penalty of 0 gives the mean, and a
positive penalty shrinks keys with few ratings toward zero. A fit therefore stores sums and counts,
so effects can be computed for many penalties without another pass over the ratings.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column, double, exprs
from halfstar.functions.time import nearest_week, week_number, week_from_number
from halfstar.models.bias import BiasModel
from halfstar.operators.clustering import with_totals
from halfstar.operators.coding import Codebook
from halfstar.operators.joins import lookup, lookup_each, with_shuffle_hint
from halfstar.operators.skew import (
    coalesce_for_aggregation,
    find_hot_keys,
    estimate_num_partitions,
)
from halfstar.sources.scratch import materialize, materialize_with_metrics
from halfstar.sources.sizes import estimate_size_in_bytes


class Penalties(NamedTuple):
    """Regularization penalties, as pseudo-counts of average ratings per item and per user."""

    item: float
    user: float


# No regularization, and the default item and user penalties.
UNREGULARIZED = Penalties(0.0, 0.0)
REGULARIZED = Penalties(2.5, 5.0)

_ITEM_COUNT_COLUMNS = {"item_id": "item_n"}


@dataclass(frozen=True)
class _EncodedItemTotals:
    """Per-item `totals` for joining to ratings, with extra columns dictionary-encoded as one code."""

    totals: DataFrame

    @cached_property
    def coded(self) -> DataFrame:
        return self._codebook.encode(self.totals) if self._codebook else self.totals

    def decode(self, rows: DataFrame) -> DataFrame:
        return self._codebook.decode(rows) if self._codebook else rows

    @cached_property
    def _codebook(self) -> Codebook | None:
        details = self.totals.drop("item_id", "item_n", "item_sum")
        return Codebook.of(details) if details.columns else None


@dataclass(frozen=True)
class ItemFit:
    """The global mean `mu` of `n` ratings, with each item's count `item_n` and sum `item_sum`."""

    mu: float | None
    n: int
    items: DataFrame
    _films: _EncodedItemTotals = field(kw_only=True)

    @classmethod
    def of_totals(cls, totals: DataFrame) -> "ItemFit":
        """Materialize per-item totals and compute the global mean in the same pass."""
        items, metrics = materialize_with_metrics(
            totals, n="sum(item_n)", total="sum(item_sum)"
        )
        n = metrics["n"] or 0
        return cls(
            metrics["total"] / n if n else None,
            n,
            items,
            _films=_EncodedItemTotals(items),
        )

    def item_effect(self, penalty: float) -> str:
        """Return SQL for the item effect. It references the columns of `items`."""
        return (
            f"((item_sum - item_n * {double(self.mu)}) / (item_n + {double(penalty)}))"
        )

    def item_prediction(self, penalty: float) -> str:
        """Return SQL for `mu` plus the item effect."""
        return f"({double(self.mu)} + {self.item_effect(penalty)})"

    def item_effects(self, penalty: float) -> DataFrame:
        """Return the item effects with columns `item_id`, `estimate` and `n`."""
        return self.items.selectExpr(
            "item_id", f"{self.item_effect(penalty)} AS estimate", "item_n AS n"
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner-join `rows` to the fitted totals, adding the columns the fit's SQL references."""
        return lookup_each(
            rows, {"item_id": self.items}, "inner", counts=_ITEM_COUNT_COLUMNS
        )

    def own_residuals(self, ratings: DataFrame, penalties: Penalties) -> DataFrame:
        """Return the training ratings with their `residual` after the mean, item and user effects.

        User effects are fitted in the same pass, so the ratings are joined to the items and
        shuffled by user only once. The residual is null where `user_id` is null.
        """
        num_partitions = estimate_num_partitions(ratings, self.n)
        item_pred = self.item_prediction(penalties.item)
        rows = with_totals(
            lookup_each(
                ratings,
                {"item_id": self._films.coded},
                "inner",
                counts=_ITEM_COUNT_COLUMNS,
            ),
            "user_id",
            find_hot_keys(ratings, ["user_id"], num_partitions),
            num_partitions,
            user_n="count(*)",
            user_sum=f"sum(rating - {item_pred})",
        )
        b_u = f"user_sum / (user_n + {double(penalties.user)})"
        residual = F.expr(f"if(user_id IS NULL, NULL, rating - ({item_pred} + {b_u}))")
        return self._films.decode(
            rows.withColumn("residual", residual).drop("user_n", "user_sum")
        )

    def user_totals(self, item_penalties: Iterable[float]) -> list[str]:
        """Return the per-user SQL aggregates that build the input table for `with_users`."""
        sums = [
            f"sum(rating - {self.item_prediction(penalty)}) AS user_sum_{index}"
            for index, penalty in enumerate(item_penalties)
        ]
        return ["count(*) AS user_n", *sums]

    def with_users(
        self, users: DataFrame, item_penalties: tuple[float, ...]
    ) -> "ItemUserFit":
        """Combine this fit with the materialized `user_totals`."""
        return ItemUserFit(
            self.mu, self.n, self.items, users, item_penalties, _films=self._films
        )


@dataclass(frozen=True)
class ItemUserFit(ItemFit):
    """An `ItemFit` plus each user's count `user_n` and one residual sum per item penalty."""

    users: DataFrame
    item_penalties: tuple[float, ...]

    def user_effect(self, penalties: Penalties) -> str:
        """Return SQL for the user effect. It references the columns of `users`."""
        index = self.item_penalties.index(penalties.item)
        return f"(user_sum_{index} / (user_n + {double(penalties.user)}))"

    def prediction(self, penalties: Penalties) -> str:
        """Return SQL for `mu` plus the item and user effects."""
        return (
            f"({self.item_prediction(penalties.item)} + {self.user_effect(penalties)})"
        )

    def user_effects(self, penalties: Penalties) -> DataFrame:
        """Return the user effects with columns `user_id`, `estimate` and `n`."""
        return self.users.selectExpr(
            "user_id", f"{self.user_effect(penalties)} AS estimate", "user_n AS n"
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        tables = {"item_id": self._films.coded, "user_id": self.users}
        return self._films.decode(
            lookup_each(rows, tables, "inner", counts=_ITEM_COUNT_COLUMNS)
        )

    def residuals(self, ratings: DataFrame, penalties: Penalties) -> DataFrame:
        """Add `residual`: the rating minus the mean and the item and user effects."""
        return self.attach(ratings).withColumn(
            "residual", F.expr(f"rating - {self.prediction(penalties)}")
        )

    def model(self, penalties: Penalties) -> BiasModel:
        """Build the item and user bias model for the given penalties."""
        effects = {
            "item": self.item_effects(penalties.item),
            "user": self.user_effects(penalties),
        }
        return BiasModel(self.mu, self.n, effects)


def item_totals(ratings: DataFrame) -> DataFrame:
    """Compute `item_n` and `item_sum` per item. Totals are additive across disjoint rating sets."""
    return ratings.groupBy("item_id").agg(
        *exprs("count(*) AS item_n", "sum(rating) AS item_sum")
    )


def merge_item_totals(totals: DataFrame) -> DataFrame:
    """Sum a union of `item_totals` results into one row per item."""
    return totals.groupBy("item_id").agg(
        *exprs("sum(item_n) AS item_n", "sum(item_sum) AS item_sum")
    )


def fit_items(ratings: DataFrame, details: DataFrame | None = None) -> ItemFit:
    """Fit the global mean and item effects from per-item sums of in-range ratings.

    `details` has one row per item. Its columns are added wherever the fit is attached, which
    avoids an extra join on the ratings.
    """
    totals = item_totals(coalesce_for_aggregation(ratings, ratings.count()))
    return ItemFit.of_totals(
        totals if details is None else totals.join(details, "item_id", "left")
    )


def fit_users(
    ratings: DataFrame, fit: ItemFit, item_penalties: Iterable[float]
) -> ItemUserFit:
    """Fit user effects for each item penalty in one pass."""
    penalties = tuple(dict.fromkeys(item_penalties))
    users = (
        fit.attach(ratings).groupBy("user_id").agg(*exprs(*fit.user_totals(penalties)))
    )
    return fit.with_users(materialize(users), penalties)


def fit_items_and_users(
    ratings: DataFrame, *settings: Penalties, details: DataFrame | None = None
) -> ItemUserFit:
    """Fit item effects, then user effects, for all penalty settings at once."""
    return fit_users(
        ratings, fit_items(ratings, details), (setting.item for setting in settings)
    )


def fit_users_and_cells(
    ratings: DataFrame,
    fit: ItemFit,
    settings: Sequence[Penalties],
    *groupings: Sequence[ColumnOrName],
) -> tuple[ItemUserFit, list[DataFrame]]:
    """Fit user effects for all `settings` and aggregate the first setting's residuals in one pass.

    Each grouping produces a table of cells: one row per key combination, with the residual count
    `n` and sum `total`.
    """
    penalties = tuple(dict.fromkeys(setting.item for setting in settings))
    residuals = fit.own_residuals(ratings, settings[0])
    grouping_sets = [residuals.select(*grouping).columns for grouping in groupings]
    keys = dict(
        zip(chain(*grouping_sets), map(as_column, chain(*groupings)), strict=True)
    )
    flags = {f"by_{key}": F.grouping(key) == 0 for key in ("user_id", *keys)}
    aggs = *fit.user_totals(penalties), "count(residual) AS n", "sum(residual) AS total"
    aggregated = materialize(
        residuals.withColumns(keys)
        .groupingSets([["user_id"], *grouping_sets], "user_id", *keys)
        .agg(*(flag.alias(name) for name, flag in flags.items()), *exprs(*aggs))
    )

    def select_cells(columns: list[str]) -> DataFrame:
        predicate = " AND ".join(f"by_{key} = {key in columns}" for key in keys)
        return aggregated.filter(f"{predicate} AND n > 0").select(
            *columns, "n", "total"
        )

    users = aggregated.filter("by_user_id").drop(*flags, *keys, "n", "total")
    return fit.with_users(users, penalties), [
        select_cells(columns) for columns in grouping_sets
    ]


def residual_cells(
    ratings: DataFrame, fit: ItemFit, settings: Sequence[Penalties], *keys: ColumnOrName
) -> tuple[ItemUserFit, list[DataFrame]]:
    """Run `fit_users_and_cells` grouped by week and by genres, each with any additional `keys`.

    The groupings are separate because partial aggregation on both would barely reduce the rows.
    """
    with_week = ratings.withColumn("_week", week_number())
    week = week_from_number("_week").alias("week")
    return fit_users_and_cells(
        with_week, fit, settings, [week, *keys], ["genres", *keys]
    )


def fit_week_and_genres(
    ratings: DataFrame, fit: ItemFit, by_week: DataFrame, by_genres: DataFrame
) -> dict[str, DataFrame]:
    """Fit unregularized week effects, then genre effects, on the `residual_cells` of `ratings`.

    The week effects to subtract from each genre combination are aggregated by item first, so the
    ratings are scanned again but not shuffled.
    """
    aggs = exprs("sum(total) / sum(n) AS estimate", "sum(n) AS n")
    week_effects = materialize(by_week.groupBy("week").agg(*aggs))
    valid_ratings = ratings.dropna(subset=["user_id", "rating"]).withColumn(
        "week", nearest_week()
    )
    item_weeks = coalesce_for_aggregation(
        valid_ratings.select("item_id", "week"), fit.n
    )
    item_genres = fit.items.select("item_id", "genres")
    week_offsets = (
        lookup(item_weeks, week_effects.selectExpr("week", "estimate AS b_t"), "week")
        .groupBy("item_id")
        .agg(F.expr("-sum(b_t) AS total"))
        .join(
            with_shuffle_hint(item_genres, estimate_size_in_bytes(item_genres)),
            "item_id",
        )
        .selectExpr("genres", "0L AS n", "total")
    )
    residuals = by_genres.select(week_offsets.columns).union(week_offsets)
    return {
        "week": week_effects,
        "genres": materialize(residuals.groupBy("genres").agg(*aggs)),
    }


def fit_regularized_model(
    ratings: DataFrame, penalties: Penalties = REGULARIZED
) -> BiasModel:
    """Fit the mean plus item and user effects, shrinking those with few ratings toward zero."""
    return fit_items_and_users(ratings, penalties).model(penalties)


def fit_four_effects(
    ratings: DataFrame, movies: DataFrame, *settings: Penalties
) -> tuple[ItemUserFit, dict[str, DataFrame]]:
    """Fit item and user effects (unregularized and for `settings`), then week and genre effects.

    Week and genre effects always use the residuals of the unregularized item and user effects.
    """
    return fit_context_effects(
        ratings, fit_items(ratings, movies.select("item_id", "genres")), *settings
    )


def fit_context_effects(
    ratings: DataFrame, item_fit: ItemFit, *settings: Penalties
) -> tuple[ItemUserFit, dict[str, DataFrame]]:
    """Compute the result of `fit_four_effects` from an existing `item_fit` that includes genres."""
    fit, cells = residual_cells(ratings, item_fit, [UNREGULARIZED, *settings])
    return fit, fit_week_and_genres(ratings, fit, *cells)


def fit_full_model(
    ratings: DataFrame, movies: DataFrame, penalties: Penalties = UNREGULARIZED
) -> BiasModel:
    """Fit the four-effect model. Penalties apply only to the item and user effects."""
    fit, context = fit_four_effects(ratings, movies, penalties)
    return fit.model(penalties).with_effects(**context)
