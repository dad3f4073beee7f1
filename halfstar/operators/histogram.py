"""Histograms as DataFrames, following the binning conventions of statistical plotting tools."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column, double
from halfstar.sources.local import local_table
from halfstar.sources.scratch import materialize_with_metrics

# A value within rounding error of a bin edge is assigned to the lower bin.
EDGE_TOLERANCE = 1e-8


def histogram(
    df: DataFrame,
    value_col: ColumnOrName,
    bins: int = 30,
    width: float | None = None,
    weight: ColumnOrName | None = None,
    by: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Count the finite values per bin and return `bin`, `lo`, `hi` and `n`, including empty bins.

    Bins are right-closed and centred on multiples of their width. If `width` is omitted, it is
    chosen so that `bins` centres span the values; constant input then gives one zero-width bin.
    If `weight` is set, weights are summed instead of counting rows. If `by` names a string column,
    each bin has a row for each of its `categories`.
    """
    if (bins < 2) if width is None else (width <= 0):
        raise ValueError("a histogram needs at least two bins, or a positive width")
    group_cols = [by] if by else []
    counts, bounds = materialize_with_metrics(
        df.groupBy(as_column(value_col).cast("double").alias("x"), *group_cols)
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("n"))
        .filter("abs(x) < double('inf')"),
        low="min(x)",
        high="max(x)",
    )
    origin, width, n_bins = _bin_layout(bounds["low"], bounds["high"], bins, width)
    position = f"(x - {double(origin)}) / {double(width)} - {double(EDGE_TOLERANCE)}"
    bin_index = f"greatest(0, ceil({position}) - 1)" if width else "0"
    empty_bins = local_table(
        df.sparkSession,
        product(range(n_bins), *[categories for _ in group_cols], [0]),
        ", ".join(["bin int", *[f"{name} string" for name in group_cols], "n bigint"]),
    )
    lower_edge = f"{double(origin)} + bin * {double(width)}"
    return (
        counts.selectExpr(f"CAST({bin_index} AS int) AS bin", *group_cols, "n")
        .unionByName(empty_bins)
        .groupBy("bin", *group_cols)
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "bin",
            *group_cols,
            f"{lower_edge} AS lo",
            f"{lower_edge} + {double(width)} AS hi",
            "n",
        )
    )


def _bin_layout(
    low: float | None, high: float | None, bins: int, width: float | None
) -> tuple[float, float, int]:
    """Return the lower edge of the first bin, the bin width and the number of bins."""
    if low is None:
        return 0.0, 0.0, 0
    if width is None:
        if low == high:
            return low, 0.0, 1
        width = (high - low) / (bins - 1)
    origin = (math.floor(low / width - 0.5 + EDGE_TOLERANCE) + 0.5) * width
    return origin, width, max(1, math.ceil((high - origin) / width - EDGE_TOLERANCE))
