"""Approximate aggregations with known error, where exact results need a large shuffle or sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.genres import explode_by_tag
from halfstar.functions.columns import exprs
from halfstar.functions.time import utc_year
from halfstar.operators.joins import lookup_small_left, union_all
from halfstar.operators.ranking import get_top_k
from halfstar.operators.support import group_sizes

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

PERCENTS = (1, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the exact count `n` and approximate distinct `n_users` and `n_items` per tag and year.

    Each tag also has a total row with a null year, merged from the yearly sketches. Ratings
    without a timestamp are counted only in that row.
    """
    sketches = (
        explode_by_tag(ratings.withColumn("rating_year", utc_year()), movies)
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
            F.hll_sketch_agg("item_id", HLL_PRECISION).alias("items"),
        )
    )
    rollup_year = F.expr("explode(array_distinct(array(rating_year, NULL)))")
    return (
        sketches.withColumn("rating_year", rollup_year)
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Return approximate quantiles of the rating count and mean rating per movie and per user."""
    fractions_sql = (
        f"array({', '.join(f'{percentile}D / 100' for percentile in percentiles)})"
    )
    summaries = []
    for entity in ("item", "user"):
        grouped = ratings.groupBy(f"{entity}_id")
        stats = grouped.agg(*exprs("count(*) AS count", "avg(rating) AS mean"))
        measures = ", ".join(
            f"struct('{entity}_{metric}' AS measure, count(*) AS n,"
            f" approx_percentile(double({metric}), {fractions_sql}, {QUANTILE_ACCURACY}) AS estimate)"
            for metric in ("count", "mean")
        )
        summaries.append(
            stats.selectExpr(f"array({measures}) AS all").select(F.inline("all"))
        )
    return (
        union_all(summaries)
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("measure", "n", "inline(arrays_zip(pct, estimate))")
        .select("measure", "pct", "n", "estimate")
    )


def heavy_hitters(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most rated movies with `n_estimate`, which is actually an exact count.

    A sketch accurate to one rating in 100,000 needs several hundred thousand counters per task,
    all merged by a single task. Exact partial counts cost no more and merge in parallel.
    """
    counts = group_sizes(ratings, "item_id", "n_estimate")
    top_items = get_top_k(counts, [F.desc("n_estimate"), "item_id"], k)
    with_titles = lookup_small_left(top_items, movies, "item_id")
    return with_titles.select("position", "item_id", "title", "n_estimate")
