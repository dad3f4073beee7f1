"""Additive bias model: a rating is the global mean plus item, user, week and genres effects."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import double
from halfstar.functions.time import week_number, week_from_number
from halfstar.operators.coding import Codebook
from halfstar.operators.joins import lookup_each, union_all
from halfstar.sources.local import local_table
from halfstar.sources.tables import Table


class Term(NamedTuple):
    """An effect's join key, key type and output column."""

    key: str
    key_type: str
    column: str


# Effects in fitting order. `genres` is keyed by a movie's full genre combination.
TERMS = {
    "item": Term("item_id", "bigint", "b_i"),
    "user": Term("user_id", "bigint", "b_u"),
    "week": Term("week", "bigint", "b_t"),
    "genres": Term("genres", "string", "b_g"),
}

ESTIMATES_SCHEMA = "effect string, effect_key string, estimate double, n bigint"


def effect_lookups(effects: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Map join keys to effect tables for `lookup_each`, aliasing each estimate to its term column."""
    return {
        term.key: effects[name].selectExpr(term.key, f"estimate AS {term.column}")
        for name, term in TERMS.items()
        if name in effects
    }


@dataclass(frozen=True)
class BiasModel:
    """The global mean `mu` of `n` ratings, plus a (key, estimate, n) table per effect in `TERMS`.

    The effect tables stay distributed and may come from different fits.
    """

    mu: float | None
    n: int
    effects: Mapping[str, DataFrame]

    def with_effects(self, **effects: DataFrame) -> "BiasModel":
        """Return a copy of the model with the given effects added or replaced."""
        return replace(self, effects={**self.effects, **effects})

    def with_terms(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add `mu` and one column per effect, with nulls for keys missing from the model.

        The week effect requires a `ts` column. The genres effect requires either a `genres` column
        or the `movies` table.
        """
        if "week" in self.effects:
            df = df.withColumn("week", week_number())
        lookups = effect_lookups(self.effects)
        if movies is not None:
            # Add encoded genres to the item lookup so the input is joined on `item_id` only once.
            genres = movies.select("item_id", "genres")
            codebook = Codebook.of(genres)
            item_effects = self.effects["item"].selectExpr(
                "item_id", "estimate AS b_i", "n AS _n"
            )
            lookups["item_id"] = codebook.encode(
                item_effects.join(genres, "item_id", "full")
            )
            id_lookups = {
                key: lookups.pop(key)
                for key in ("item_id", "user_id")
                if key in lookups
            }
            df = codebook.decode(
                lookup_each(df, id_lookups, counts={"item_id": "_n"}).drop("_n")
            )
        if "week" in self.effects:
            df = df.withColumn("week", week_from_number("week"))
        return lookup_each(df, lookups).withColumn("mu", F.expr(double(self.mu)))

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        missing: Literal["null", "zero"] = "null",
    ) -> DataFrame:
        """Add the term columns, their unclipped sum `pred`, and the missing effect count `n_unknown`.

        A missing effect makes `pred` null, or is treated as zero if `missing="zero"`.
        """
        if missing not in ("null", "zero"):
            raise ValueError(f"missing must be 'null' or 'zero', not {missing!r}")
        columns = [term.column for name, term in TERMS.items() if name in self.effects]
        terms = [
            f"coalesce({column}, 0)" if missing == "zero" else column
            for column in columns
        ]
        null_flags = [f"CAST({column} IS NULL AS int)" for column in columns]
        return self.with_terms(df, movies).selectExpr(
            "*",
            f"{' + '.join(['mu', *terms])} AS pred",
            f"{' + '.join(['0', *null_flags])} AS n_unknown",
        )

    def estimates(self) -> DataFrame:
        """Union all effect tables into one DataFrame with `ESTIMATES_SCHEMA`."""
        return union_all(
            [
                table.selectExpr(
                    f"'{name}' AS effect",
                    f"CAST({TERMS[name].key} AS string) AS effect_key",
                    "estimate",
                    "n",
                )
                for name, table in self.effects.items()
            ]
        )

    def save(self, path: str, **notes: Any) -> DataFrame:
        """Save `mu` and all effects in one atomic write, and return the stored estimates."""
        effects_df = self.estimates()
        spark = effects_df.sparkSession
        mean_df = local_table(spark, [("mu", "all", self.mu, self.n)], ESTIMATES_SCHEMA)
        notes = {**notes, "mu": self.mu, "n": self.n, "effects": list(self.effects)}
        return Table(spark, path).replace(
            mean_df.unionByName(effects_df), ["effect"], notes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Load a saved model. Each effect scans only its own partition."""
        estimates_df, notes = Table(spark, path).read_with_notes()
        effects = {
            name: estimates_df.filter(f"effect = '{name}'").selectExpr(
                f"CAST(effect_key AS {TERMS[name].key_type}) AS {TERMS[name].key}",
                "estimate",
                "n",
            )
            for name in notes["effects"]
        }
        return cls(notes["mu"], notes["n"], effects)
