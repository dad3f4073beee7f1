"""Stratified holdout splits in which every held-out user and item also appears in training."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import fits_broadcast, sparse_lookup_each, union_all
from halfstar.operators.sampling import mark_stratified_sample, ticket
from halfstar.operators.skew import coalesce_for_aggregation
from halfstar.sources.scratch import materialize

# Fraction of all ratings held out for final validation, and of the remainder held out for testing.
VALIDATION_SHARE = Fraction(1, 10)
TEST_SHARE = Fraction(1, 5)
SEED = 1


@dataclass(frozen=True)
class HoldoutSplit:
    """A development set, and a validation set reserved for evaluating the final model."""

    dev: DataFrame
    validation: DataFrame

    def labelled(self) -> DataFrame:
        """Return all rows, with their split name in the `split` column."""
        return _union_splits(dev=self.dev, validation=self.validation)


@dataclass(frozen=True)
class NestedSplit:
    """A split of `dev` into `train`, `test` and `dropped`, plus the unchanged `validation` set."""

    validation: DataFrame
    _drawn_dev: DataFrame
    _stored_held: DataFrame | None = None

    @classmethod
    def of_labelled(cls, df: DataFrame) -> "NestedSplit":
        """Rebuild the split from the output of `labelled`. Each set is just a filter on `split`."""

        def select_splits(names: str, *flags: str) -> DataFrame:
            selected = df.filter(F.col("split").isin(names.split()))
            return selected.selectExpr("*", *flags).drop("split")

        return cls(
            select_splits("validation"),
            select_splits("train test dropped", "split <> 'train' AS held"),
            select_splits("test dropped", "split = 'test' AS known"),
        )

    @property
    def dev(self) -> DataFrame:
        """All rows not in `validation`."""
        return self._drawn_dev.drop("held")

    @property
    def train(self) -> DataFrame:
        """The rows of `dev` used for training."""
        return self._drawn_dev.filter("NOT held").drop("held")

    @property
    def held_out(self) -> DataFrame:
        """The union of `test` and `dropped`, computed without a shuffle.

        Joining these rows to item and user effects fitted on `train` keeps exactly the `test` rows.
        """
        return self._drawn_dev.filter("held").drop("held")

    @property
    def test(self) -> DataFrame:
        """The rows of `dev` used for model comparison."""
        return self._held.filter("known").drop("known")

    @property
    def dropped(self) -> DataFrame:
        """Cold-start rows: sampled for `test`, but their user or item is missing from `train`."""
        return self._held.filter("NOT known").drop("known")

    def labelled(self) -> DataFrame:
        """Return all rows, with their split name in the `split` column."""
        return _union_splits(
            train=self.train,
            test=self.test,
            dropped=self.dropped,
            validation=self.validation,
        )

    @cached_property
    def _held(self) -> DataFrame:
        return (
            _get_holdout_rows(self._drawn_dev)
            if self._stored_held is None
            else self._stored_held
        )


def mark_validation_sample(
    ratings: DataFrame, share: Fraction = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Flag the candidate validation rows using `mark_stratified_sample`."""
    return mark_stratified_sample(ratings, share, _salt(seed, "outer"))


def holdout_split(
    ratings: DataFrame, share: Fraction = VALIDATION_SHARE, seed: int = SEED
) -> HoldoutSplit:
    """Hold out `share` of the ratings, which must be in range. Cold-start rows return to `dev`."""
    return _reassign_cold_start_rows(
        mark_validation_sample(ratings, share, seed).drop("stratum")
    )


def nested_split(
    ratings: DataFrame,
    validation_share: Fraction = VALIDATION_SHARE,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> NestedSplit:
    """Hold out validation rows, then sample test rows from the rest. Pass only required columns.

    The ratings are materialized once, with the hash prefixes for both samples. The large splits are
    cheap filters on that table, no matter how often a model reads them.
    """
    outer = _salt(seed, "outer")
    inner = _salt(seed, "inner")
    hashed = materialize(
        ratings.selectExpr(
            "*", f"{ticket(outer)} AS _outer", f"{ticket(inner)} AS _inner"
        )
    )
    marked = mark_stratified_sample(hashed, validation_share, outer, "_outer").drop(
        "stratum", "_outer"
    )
    holdout = _reassign_cold_start_rows(marked)
    marked = mark_stratified_sample(holdout.dev, test_share, inner, "_inner").drop(
        "stratum", "_inner"
    )
    return NestedSplit(holdout.validation.drop("_inner"), marked)


def _salt(seed: int, stage: str) -> str:
    """Build a per-stage salt. A shared salt would always resample the rows returned to `dev`."""
    return f"{seed}:{stage}:"


def _reassign_cold_start_rows(marked: DataFrame) -> HoldoutSplit:
    held_out = _get_holdout_rows(marked)
    cold_start = held_out.filter("NOT known").drop("known")
    return HoldoutSplit(
        dev=marked.filter("NOT held").drop("held").unionByName(cold_start),
        validation=held_out.filter("known").drop("known"),
    )


def _get_holdout_rows(marked: DataFrame) -> DataFrame:
    """Return the held-out rows, flagged `known` if both user and item have a row not held out."""
    unseen = materialize(
        coalesce_for_aggregation(marked, marked.count(), keys_per_row=2)
        .groupingSets([["user_id"], ["item_id"]], "user_id", "item_id")
        .agg(F.bool_and("held").alias("unseen"))
        .filter("unseen")
    )
    flags = {
        key: unseen.filter(f"{key} IS NOT NULL").selectExpr(
            key, f"unseen AS unseen_{key}"
        )
        for key in ("user_id", "item_id")
    }
    if not all(map(fits_broadcast, flags.values())):
        # Materialize each table to get separate size estimates; the smaller may still be broadcast.
        flags = {key: materialize(table) for key, table in flags.items()}
    return materialize(
        sparse_lookup_each(marked.filter("held"), flags).selectExpr(
            "* EXCEPT (held, unseen_user_id, unseen_item_id)",
            "unseen_user_id IS NULL AND unseen_item_id IS NULL AS known",
        )
    )


def _union_splits(**splits: DataFrame) -> DataFrame:
    return union_all(
        [df.withColumn("split", F.lit(name)) for name, df in splits.items()]
    )
