"""Streaming weekly rating aggregates that include late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.ratings import on_scale
from halfstar.functions.time import DAY, nearest_week
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.streaming.events import deduplicate_events
from halfstar.streaming.job import StreamingJob

# An event is late if it arrives more than this many seconds after its event time.
LATENESS_THRESHOLD = DAY


class WeeklyMeans(StreamingJob):
    """Maintains `weekly_means`: the rating count, mean rating and late event count per week."""

    output_mode = "complete"

    def __init__(self, feed: DataFrame, output: str):
        super().__init__(feed.sparkSession, output)
        self._feed = feed
        schema = "week bigint, n bigint, mean_rating double, n_late bigint"
        self._means = self.table("weekly_means", schema)

    def changes(self) -> DataFrame:
        events = self._feed.filter(on_scale()).select(
            "event_id", "rating", "ts", "received_at"
        )
        n_late = (
            f"count_if(unix_seconds(received_at) - {LATENESS_THRESHOLD} > ts) AS n_late"
        )
        by_week = deduplicate_events(events).groupBy(nearest_week().alias("week"))
        return by_week.agg(
            *exprs("count(*) AS n", "avg(rating) AS mean_rating", n_late)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.replace(batch_df.coalesce(1))

    def result(self) -> DataFrame:
        return self._means.read()


class WeeklyChart(StreamingJob):
    """Maintains `weekly_chart`: the top `k` movies per week by rating count.

    Counts only increase, so a movie can enter the top k only in a batch that rates it. The ranking
    is therefore computed from the previous top k and the updated counts, and replay is idempotent.
    """

    output_mode = "update"

    def __init__(self, feed: DataFrame, movies: DataFrame, output: str, k: int = 10):
        super().__init__(feed.sparkSession, output)
        self._feed = feed
        self._titles = movies.select("item_id", "title")
        self._k = k
        self._chart = self.table(
            "weekly_chart",
            "week bigint, position int, item_id bigint, title string, n bigint, mean_rating double",
        )

    def changes(self) -> DataFrame:
        valid_events = self._feed.filter(on_scale()).filter("ts IS NOT NULL")
        events = deduplicate_events(
            valid_events.select("event_id", "item_id", "rating", "ts")
        )
        by_week_and_item = events.groupBy(nearest_week().alias("week"), "item_id")
        return by_week_and_item.agg(
            *exprs("count(*) AS n", "avg(rating) AS mean_rating")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_top_k = self._chart.read()
        candidates = (
            previous_top_k.select(*batch_df.columns)
            .unionByName(batch_df)
            .groupBy("week", "item_id")
            .agg(*exprs("max(n) AS n", "max_by(mean_rating, n) AS mean_rating"))
        )
        top_k = get_top_k_per_group(
            candidates, ["week"], [F.desc("n"), "item_id"], self._k
        )
        self._chart.replace(
            lookup(top_k, self._titles, "item_id").select(*previous_top_k.columns)
        )

    def result(self) -> DataFrame:
        return self._chart.read()
