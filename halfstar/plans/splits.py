"""Write data splits, one partition per set. A split that fails its check is never committed."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.splits import NestedSplit, holdout_split, nested_split
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Table


class SplitError(RuntimeError):
    """Raised when a written split fails an integrity check."""


@dataclass(frozen=True)
class Rows:
    """The ratings a query reads: all, or one set of the nested split stored at `splits`."""

    name: Literal["all", "dev", "train"] = "all"
    splits: str | None = None

    def of(self, spark: SparkSession, data_dir: str) -> Dataset:
        """Return the dataset with its ratings restricted to this subset."""
        data = Dataset(spark, data_dir)
        if self.name == "all":
            return data
        split = get_or_create_split(data, self.splits)
        return Dataset(
            spark, data_dir, {"dev": split.dev, "train": split.train}[self.name]
        )


ALL = Rows()


def get_or_create_split(
    data: Dataset, splits: str | None = None, *drop_columns: str
) -> NestedSplit:
    """Load the nested split from the `splits` directory if given, or recompute the same split."""
    if splits:
        return load_nested_split(data.spark, splits)
    return nested_split(data.usable_ratings.drop(*drop_columns))


def load_nested_split(spark: SparkSession, output: str) -> NestedSplit:
    """Load the split `store_nested_split` wrote to `output`. Each set scans only its partitions."""
    return NestedSplit.of_labelled(Table(spark, f"{output}/splits").read())


def store_holdout_split(ratings: DataFrame, output: str) -> DataFrame:
    """Write valid ratings to `holdout`, partitioned into `dev` and `validation`."""
    table = Table(ratings.sparkSession, f"{output}/holdout")
    labelled = holdout_split(ratings).labelled()
    return table.replace(
        labelled, ["split"], check=lambda written_df: check_sizes(written_df, ratings)
    )


def store_nested_split(ratings: DataFrame, output: str) -> DataFrame:
    """Write valid ratings to `splits` as `train`, `test`, `dropped` and `validation` partitions."""
    table = Table(ratings.sparkSession, f"{output}/splits")
    return table.replace(
        nested_split(ratings).labelled(), ["split"], check=check_test_is_known
    )


def check_sizes(labelled: DataFrame, ratings: DataFrame) -> None:
    """Raise `SplitError` if the total row count across sets differs from the input row count."""
    actual_count = labelled.count()
    expected_count = ratings.count()
    if actual_count != expected_count:
        raise SplitError(
            f"the sets hold {actual_count} rows, but {expected_count} were to be split"
        )


def check_test_is_known(labelled: DataFrame) -> None:
    """Raise `SplitError` if any user or movie in `test` is missing from `train`."""
    n_unseen = (
        labelled.filter("split IN ('train', 'test')")
        .groupingSets([["user_id"], ["item_id"]], "user_id", "item_id")
        .agg(F.expr("bool_and(split = 'test') AS unseen"))
        .filter("unseen")
        .count()
    )
    if n_unseen:
        raise SplitError(
            f"{n_unseen} users or films of the test set do not occur in training"
        )
