"""Per-group box-plot statistics for a count column, such as the number of ratings per item.

Counts that sum to N have fewer than sqrt(2N) distinct values. The input is first aggregated into
a frequency table of those values, so exact quartiles stay cheap regardless of group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double, exprs
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

# Maximum whisker length, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5


def boxplot(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Compute each group's size `n`, quartiles, whisker ends `lo` and `hi`, and `n_outliers`."""
    frequencies = materialize(_frequencies(df, value_col, by))
    inlier_sql = f"if(side IS NULL, {value_col}, NULL)"
    return (
        _with_outlier_side(frequencies, frequencies, value_col, by)
        .groupBy(by)
        .agg(
            *exprs(
                "sum(frequency) AS n",
                f"min({inlier_sql}) AS lo",
                "first(q1) AS q1",
                "first(median) AS median",
                "first(q3) AS q3",
                f"max({inlier_sql}) AS hi",
                "sum(if(side IS NULL, 0, frequency)) AS n_outliers",
            )
        )
    )


def outliers(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Return rows outside their group's whiskers, with `side` set to `low` or `high`.

    Scans `df` twice.
    """
    flagged = _with_outlier_side(df, _frequencies(df, value_col, by), value_col, by)
    return flagged.filter("side IS NOT NULL").select(*df.columns, "side")


def _frequencies(df: DataFrame, value_col: str, by: str) -> DataFrame:
    return df.groupBy(by, value_col).agg(F.count("*").alias("frequency"))


def _with_outlier_side(
    df: DataFrame, frequencies: DataFrame, value_col: str, by: str
) -> DataFrame:
    quartiles = materialize(
        frequencies.groupBy(by)
        .agg(F.percentile(value_col, [0.25, 0.5, 0.75], F.col("frequency")).alias("q"))
        .selectExpr(by, "q[0] AS q1", "q[1] AS median", "q[2] AS q3")
    )
    whisker_length = f"{double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_low, is_high = exprs(
        f"{value_col} < q1 - {whisker_length}", f"{value_col} > q3 + {whisker_length}"
    )
    return lookup(df, quartiles, by).withColumn(
        "side", F.when(is_low, "low").when(is_high, "high")
    )
