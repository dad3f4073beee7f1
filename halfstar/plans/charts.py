"""Build the data tables for all of the study's charts from one persisted split."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from halfstar.analysis import genres, overview, popularity, timeline, users
from halfstar.models import diagnostics
from halfstar.operators.concurrency import concurrently
from halfstar.operators.joins import union_all
from halfstar.plans.splits import load_nested_split
from halfstar.sources.tables import Table

# Key columns per chart. Charts not listed here are keyed by their first column.
_KEYS = {"hist_rating_type": ["bin", "rating_type"]}

# The confidence band is a plotting approximation, so it is written only to the chart's own table.
_STORAGE_ONLY_COLUMNS = {"weekly_trend_smooth": ["lo", "hi"]}


def store_charts(splits: str, movies: DataFrame, output: str) -> DataFrame:
    """Write each chart table to `charts/<name>` and return their numeric values in long format.

    Exploratory charts use `dev` and model charts use `train`, so none includes validation data.
    The result has columns `chart`, `label` (row key), `measure` (source column name) and `value`.
    """
    spark = movies.sparkSession
    split = load_nested_split(spark, splits)
    dev, train = split.dev, split.train
    chart_builders = {
        "hist_rating_type": lambda: overview.rating_type_histogram(dev),
        "hist_rating_year": lambda: timeline.rating_year_histogram(dev),
        "hist_release_year": lambda: timeline.release_year_histogram(dev, movies),
        "hist_item_activity": lambda: overview.activity_histogram(dev, "item_id"),
        "hist_user_activity": lambda: overview.activity_histogram(dev, "user_id"),
        "boxplot_by_release_year": lambda: popularity.counts_boxplot(dev, movies),
        "boxplot_outlier_items": lambda: popularity.count_outliers(dev, movies),
        "top_items_by_rate": lambda: popularity.top_items_by_rate(dev, movies),
        "user_mean_ratings": lambda: users.user_and_global_means(dev),
        "genre_share": lambda: genres.genre_share(dev, movies),
        "genre_combo_intervals": lambda: genres.genre_combo_intervals(dev, movies),
        "weekly_mean_rating": lambda: timeline.weekly_mean_rating(dev),
        "weekly_trend_smooth": lambda: timeline.weekly_trend(dev),
        "hist_item_effect": lambda: diagnostics.item_effect_histogram(train),
        "hist_active_user_mean": lambda: users.active_user_histogram(train),
        "shrinkage_comparison": lambda: diagnostics.shrinkage_comparison(train),
    }

    def write_chart(name: str) -> DataFrame:
        return _unpivot_chart(
            name,
            Table(spark, f"{output}/charts/{name}").replace(chart_builders[name]()),
        )

    return union_all(
        concurrently(spark, *[partial(write_chart, name) for name in chart_builders])
    )


def _unpivot_chart(name: str, chart_df: DataFrame) -> DataFrame:
    keys = _KEYS.get(name, chart_df.columns[:1])
    label = F.expr(" || ':' || ".join(f"string({key})" for key in keys))
    value_schema = chart_df.drop(*keys, *_STORAGE_ONLY_COLUMNS.get(name, [])).schema
    measures = [
        F.col(f.name).cast("double")
        for f in value_schema
        if isinstance(f.dataType, NumericType)
    ]
    wide_df = chart_df.select(
        F.lit(name).alias("chart"), label.alias("label"), *measures
    )
    return wide_df.unpivot(["chart", "label"], None, "measure", "value")
