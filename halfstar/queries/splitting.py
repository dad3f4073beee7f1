"""Samples, splits and subsets of the valid ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.sampling import bernoulli_sample
from halfstar.operators.splits import mark_validation_sample
from halfstar.operators.support import filter_k_core
from halfstar.plans.splits import store_holdout_split, store_nested_split
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a quartile stratum and flag an exact 10% holdout per stratum."""
    flagged = mark_validation_sample(Dataset(spark, data_dir).usable_ratings)
    return flagged.select("rating_id", "stratum", "held")


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `dev` and `validation` splits, with every validation key also present in `dev`."""
    ratings = Dataset(spark, data_dir).usable_ratings
    return store_holdout_split(ratings, output or new_scratch_path(spark))


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `train`, `test`, `dropped` and `validation` splits and return each rating's label."""
    ratings = Dataset(spark, data_dir).usable_ratings
    return store_nested_split(ratings, output or new_scratch_path(spark)).select(
        "rating_id", "split"
    )


def approx_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of about 10% per rating value in a single scan."""
    return bernoulli_sample(Dataset(spark, data_dir).usable_ratings)


def k_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest subset in which every user and movie has at least ten ratings."""
    ratings = Dataset(spark, data_dir).usable_ratings
    return filter_k_core(ratings.select("rating_id", "user_id", "item_id"))
