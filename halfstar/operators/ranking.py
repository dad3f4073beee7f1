"""Row numbers, ranks and top-k queries that avoid single-partition windows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from halfstar.functions.columns import ColumnOrName, as_column
from halfstar.functions.metrics import rounded_sort_key
from halfstar.operators.joins import lookup
from halfstar.sources.local import local_table
from halfstar.sources.scratch import materialize, materialize_with_metrics

Order = Sequence[ColumnOrName]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def with_running_total(
    df: DataFrame, order: Order, weight: ColumnOrName, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer `weight`. `order` must be unique.

    Rows are range-partitioned by `order`, and each partition is offset by the total of the
    preceding ones. Only one value per partition is collected to the driver.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # Range boundaries are sampled, so materialize to keep them the same across both reads.
    ranged = materialize(ranged)
    offset = _range_offset(ranged, weight)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged.withColumn(name, offset + F.sum(weight).over(window)).drop("_range")


def with_position(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a consecutive global row number starting at 1. `order` must be unique."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_pos = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    ranged = materialize(
        ordered.withColumns({name: local_pos, "_range": F.spark_partition_id()})
    )
    return ranged.withColumn(name, _range_offset(ranged, F.lit(1)) + F.col(name)).drop(
        "_range"
    )


def with_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the global rank by descending `value`, with gaps after ties. Scans `df` twice."""
    counts = df.groupBy(value).agg(F.count("*").alias("_tied"))
    counts = with_running_total(counts, [F.desc(value)], "_tied", "_through")
    return lookup(
        df, counts.selectExpr(value, f"_through - _tied + 1 AS {name}"), value
    )


def get_top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Collect the top `k` rows by a unique `order` into a local DataFrame with a `position`."""
    top = df.orderBy(*order).limit(k).collect()
    schema = StructType([StructField("position", IntegerType()), *df.schema])
    return local_table(
        df.sparkSession, [(i, *row) for i, row in enumerate(top, 1)], schema
    )


def get_top_k_with_ties(df: DataFrame, value: str, k: int, name: str) -> DataFrame:
    """Return rows whose non-null `value` ranks in the top `k`, with that rank. Scans `df` twice."""
    values = df.select(value).filter(F.isnotnull(value))
    top_values = [row[0] for row in values.orderBy(F.desc(value)).limit(k).collect()]
    rank = F.array_position(F.lit(top_values), F.col(value)).cast("int")
    return df.filter(F.col(value).isin(top_values)).withColumn(
        name, rank if top_values else F.lit(1)
    )


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    k: int,
    name: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows per group by row number, or by rank if `keep_ties` is set.

    Spark applies the limit in every task before the shuffle, so skewed groups are truncated early.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *[as_column(column) for column in order]
    )
    rank_expr = F.rank() if keep_ties else F.row_number()
    return df.withColumn(name, rank_expr.over(window)).filter(F.col(name) <= k)


def rank_by_frequency(counts: DataFrame, label: str) -> DataFrame:
    """Number the categories of a frequency table by `n` descending, then by label, nulls last."""
    numbered = with_position(counts, [F.desc("n"), F.asc_nulls_last(label)])
    return numbered.withColumn("position", F.col("position").cast("int"))


def rank_categories_by_mean(df: DataFrame, label: str, value: str) -> DataFrame:
    """Return the `mean` per label, numbered in ascending order, e.g. to sort a chart axis."""
    means = df.groupBy(label).agg(F.avg(value).alias("mean"))
    return with_position(means, [rounded_sort_key("mean"), F.asc_nulls_last(label)])


def with_share(counts: DataFrame, count: str) -> DataFrame:
    """Materialize `counts`, then add the `total` of `count` and each row's `share` of it."""
    counts, metrics = materialize_with_metrics(
        counts, total=f"coalesce(sum({count}), 0)"
    )
    total = f"{metrics['total']}L"
    return counts.selectExpr(
        "*", f"{total} AS total", f"try_divide({count}, {total}) AS share"
    )


def _range_offset(ranged: DataFrame, weight: ColumnOrName) -> Column:
    """Return the total `weight` of all range partitions preceding the current row's."""
    totals = dict(ranged.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{total}L' for total in offsets)})[_range]")
