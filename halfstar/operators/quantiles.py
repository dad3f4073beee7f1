"""Exact quantiles over an entire DataFrame in bounded memory.

Spark's `percentile` collects every distinct value in one task. This module instead splits the value
range into a fixed number of buckets and subdivides only those that contain a target rank. Star
ratings resolve in the first pass; continuous values take a few more.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import double

CELLS_PER_SPLIT = 2048


class Quantile(NamedTuple):
    """A linearly interpolated quantile and the number of rows at or below it."""

    value: float
    n_at_or_below: int


class _Cell(NamedTuple):
    low: float
    high: float
    n: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], low: float, high: float
) -> list[Quantile]:
    """Return quantiles of the values in [`low`, `high`], or an empty list if there are none."""
    buckets = _split_cells(df, column, [_Cell(low, high, 0)])
    n = sum(bucket.n for bucket in buckets)
    if n == 0:
        return []
    positions = [probability * (n - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    while True:
        cumulative_counts = list(accumulate(bucket.n for bucket in buckets))
        bucket_by_rank = {
            rank: buckets[bisect_right(cumulative_counts, rank)] for rank in ranks
        }
        unresolved = {
            bucket for bucket in bucket_by_rank.values() if bucket.low < bucket.high
        }
        if not unresolved:
            break
        buckets = sorted(
            (set(buckets) - unresolved).union(
                _split_cells(df, column, sorted(unresolved))
            )
        )

    quantiles = []
    for position in positions:
        lower = bucket_by_rank[math.floor(position)].low
        upper = bucket_by_rank[math.ceil(position)].low
        value = lower + (upper - lower) * (position % 1)
        quantiles.append(
            Quantile(value, sum(bucket.n for bucket in buckets if bucket.high <= value))
        )
    return quantiles


def _split_cells(df: DataFrame, column: str, buckets: Sequence[_Cell]) -> list[_Cell]:
    """Subdivide the buckets in a single pass and return the non-empty sub-buckets."""
    bucket_cases = " ".join(
        f"WHEN {column} BETWEEN {double(low)} AND {double(high)} THEN {i * (CELLS_PER_SPLIT + 1)}"
        f" + floor(({column} - {double(low)}) / {double(high - low)} * {CELLS_PER_SPLIT})"
        for i, (low, high, _) in enumerate(buckets)
    )
    sub_buckets = (
        df.groupBy(F.expr(f"CASE {bucket_cases} END AS cell"))
        .agg(F.min(column), F.max(column), F.count("*"))
        .collect()
    )
    return sorted(
        _Cell(*stats) for bucket_id, *stats in sub_buckets if bucket_id is not None
    )
