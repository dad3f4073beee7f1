"""Grid search over regularization penalties at roughly the cost of a single fit.

For the test rows of one key, with residuals e before that key's effect b is added,

    sum((e - b)^2) = sum(e^2) - 2 * b * sum(e) + count * b^2,  where  b = s / (n + penalty).

Keys with the same training count n share the denominator, so it is enough to sum `s * sum(e)`
(`overlap`) and `count * s^2` (`size`) per distinct n. N ratings have fewer than sqrt(2N) distinct
counts. The penalty grid is then joined to that small aggregate instead of the ratings.
"""

from collections.abc import Sequence
from itertools import batched, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.models.fitting import REGULARIZED, ItemFit, Penalties
from halfstar.models.selection import best_of, mark_best
from halfstar.operators.joins import lookup, union_all
from halfstar.operators.skew import cluster_by, find_hot_keys
from halfstar.sources.local import local_table

# Each item penalty needs two aggregates, and Spark disables whole-stage codegen above 100 columns.
ITEM_PENALTIES_PER_PASS = 44

# With more item penalties than this, shuffling raw ratings is far cheaper than shuffling their
# partial aggregates, so the ratings are repartitioned by user before aggregation.
NARROW_PASS = 12


def penalty_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced values from `start` to `stop` inclusive."""
    return tuple(
        float(start + i * step) for i in range(int((stop - start) / step + 1e-9) + 1)
    )


FINE_GRID = penalty_grid(0, 10, 0.25)
COARSE_GRID = penalty_grid(0, 10, 1)


class PenaltySweep:
    """Evaluates the test RMSE of item and user bias models fitted on `train`.

    Every user and item in `test` must also appear in `train`, which the splits guarantee.
    """

    def __init__(self, train: DataFrame, test: DataFrame):
        self._rows = train.selectExpr(
            "user_id", "item_id", "rating", "true AS fits"
        ).unionByName(test.selectExpr("user_id", "item_id", "rating", "false AS fits"))
        item_totals = self._rows.groupBy("item_id").agg(
            *exprs(
                "count_if(fits) AS item_n",
                "sum(if(fits, rating, 0)) AS item_sum",
                "count_if(NOT fits) AS test_n",
                "sum(if(fits, 0, rating)) AS test_sum",
                "sum(if(fits, 0, rating * rating)) AS test_squares",
            )
        )
        self._fit = ItemFit.of_totals(item_totals)

    def item_penalties(self, grid: Sequence[float] = FINE_GRID) -> DataFrame:
        """Return `lam`, `rmse` and `is_best` for the global mean plus item effect model."""
        return mark_best(self._rmse([(lam,) for lam in grid], ["lam"]), "lam")

    def shared_penalties(self, grid: Sequence[float] = COARSE_GRID) -> DataFrame:
        """Return `lam`, `rmse` and `is_best` for the item and user model with a shared penalty."""
        scores = self._rmse([(lam, lam) for lam in grid], ["lam", "user_lam"])
        return mark_best(scores.drop("user_lam"), "lam")

    def penalty_pairs(
        self,
        item_grid: Sequence[float] = FINE_GRID,
        user_grid: Sequence[float] = FINE_GRID,
    ) -> DataFrame:
        """Return `item_lam`, `user_lam`, `rmse` and `is_best` for every pair of penalties."""
        scores = self._rmse(list(product(item_grid, user_grid)), ["lam", "user_lam"])
        return mark_best(
            scores.withColumnRenamed("lam", "item_lam"), "item_lam", "user_lam"
        )

    def tuned_penalties(self) -> Penalties:
        """Return the best item penalty, with the best shared penalty as the user penalty.

        Fall back to the defaults if the test set is empty.
        """
        best_item = best_of(self.item_penalties())
        best_shared = best_of(self.shared_penalties())
        return (
            Penalties(best_item.lam, best_shared.lam)
            if best_item and best_shared
            else REGULARIZED
        )

    def _rmse(
        self, candidates: Sequence[tuple[float, ...]], columns: list[str]
    ) -> DataFrame:
        """Compute the RMSE of each candidate: an item penalty `lam` and an optional `user_lam`."""
        candidates = sorted({tuple(map(float, candidate)) for candidate in candidates})
        schema = ", ".join(f"{column} double" for column in columns)
        grid = local_table(self._rows.sparkSession, candidates, schema)
        item_penalties = sorted({candidate[0] for candidate in candidates})
        sse_terms = [
            grid.selectExpr(*columns, "0L AS n", "0D AS squares"),
            self._item_errors(item_penalties).join(F.broadcast(grid), "lam"),
        ]
        if "user_lam" in columns:
            sse_terms += [
                self._user_terms(batch)
                .join(F.broadcast(grid), "lam")
                .selectExpr(
                    *columns,
                    "0L AS n",
                    f"{_sse_delta_sql('user_n', 'user_lam')} AS squares",
                )
                for batch in batched(item_penalties, ITEM_PENALTIES_PER_PASS)
            ]
        rmse_sql = "sqrt(try_divide(greatest(sum(squares), 0), sum(n))) AS rmse"
        return union_all(sse_terms).groupBy(*columns).agg(F.expr(rmse_sql))

    def _item_errors(self, penalties: Sequence[float]) -> DataFrame:
        """Return the test row count and SSE per item penalty, before applying user effects."""
        mu = double(self._fit.mu)
        residual_sum = f"(item_sum - item_n * {mu})"
        per_count = self._fit.items.groupBy("item_n").agg(
            *exprs(
                "sum(test_n) AS n",
                f"sum(test_squares - 2 * {mu} * test_sum + test_n * {mu} * {mu}) AS squares",
                f"sum({residual_sum} * (test_sum - test_n * {mu})) AS overlap",
                f"sum(test_n * {residual_sum} * {residual_sum}) AS size",
            )
        )
        return (
            per_count.selectExpr(
                "*", f"explode(array({', '.join(map(double, penalties))})) AS lam"
            )
            .groupBy("lam")
            .agg(
                *exprs(
                    "sum(n) AS n",
                    f"sum(squares + {_sse_delta_sql('item_n', 'lam')}) AS squares",
                )
            )
        )

    def _user_terms(self, penalties: Sequence[float]) -> DataFrame:
        """Compute the user effects' `overlap` and `size` terms per item penalty and `user_n`."""
        mu = double(self._fit.mu)
        items = self._fit.items.selectExpr(
            "item_id", "item_n", f"item_sum - item_n * {mu} AS s"
        )
        df = lookup(self._rows, items, "item_id", "inner")
        if len(penalties) > NARROW_PASS:
            df = cluster_by(df, "user_id", find_hot_keys(self._rows, ["user_id"]))
        # Projecting all residuals first would generate a method too large for the JVM to compile.
        residuals = [
            f"rating - {mu} - s / (item_n + {double(lam)})" for lam in penalties
        ]
        per_user = df.groupBy("user_id").agg(
            *exprs(
                "count_if(fits) AS user_n",
                "count_if(NOT fits) AS test_n",
                *[
                    f"sum(if(fits, {residual}, 0)) AS s{i}"
                    for i, residual in enumerate(residuals)
                ],
                *[
                    f"sum(if(fits, 0, {residual})) AS t{i}"
                    for i, residual in enumerate(residuals)
                ],
            )
        )
        indices = range(len(penalties))
        per_count = per_user.groupBy("user_n").agg(
            *exprs(
                *[f"sum(s{i} * t{i}) AS overlap{i}" for i in indices],
                *[f"sum(test_n * s{i} * s{i}) AS size{i}" for i in indices],
            )
        )
        term_structs = [
            f"struct({double(lam)} AS lam, overlap{i} AS overlap, size{i} AS size)"
            for i, lam in enumerate(penalties)
        ]
        return per_count.selectExpr(
            "user_n", f"inline(array({', '.join(term_structs)}))"
        )


def _sse_delta_sql(count: str, penalty: str) -> str:
    """Build SQL for the change in the test sum of squared errors (SSE) from adding an effect."""
    return f"(size / ({count} + {penalty}) - 2 * overlap) / ({count} + {penalty})"
