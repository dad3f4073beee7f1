"""Build and write exploration and data quality reports for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.quality import RULES, flag_invalid_ratings
from halfstar.analysis.report import exploration_report
from halfstar.operators.splits import holdout_split
from halfstar.sources.local import local_table
from halfstar.sources.tables import Table


def store_exploration(ratings: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Write the `exploration` report for the `dev` set of valid ratings, partitioned by section.

    Validation rows are excluded to prevent data leakage from biasing the final score.
    """
    report = exploration_report(holdout_split(ratings).dev, movies)
    return Table(ratings.sparkSession, f"{output}/exploration").replace(
        report, ["section"]
    )


def audit_ratings(ratings: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Write failing rows to `flagged`, partitioned by rule, and return failure counts per rule."""
    spark = ratings.sparkSession
    flagged = Table(spark, f"{output}/flagged").replace(
        flag_invalid_ratings(ratings, movies), ["rule"]
    )
    zero_counts = local_table(
        spark, [(rule, 0) for rule in RULES], "rule string, failed bigint"
    )
    failures = flagged.selectExpr("rule", "1L AS failed").unionByName(zero_counts)
    return failures.groupBy("rule").agg(F.sum("failed").alias("n_failed"))
