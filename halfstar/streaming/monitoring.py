"""Streaming model monitoring: item effects, model drift and scoring request outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.columns import double, exprs
from halfstar.functions.ratings import on_scale
from halfstar.functions.time import WEEK, utc_date
from halfstar.models.bias import BiasModel
from halfstar.models.fitting import REGULARIZED, ItemFit, item_totals
from halfstar.operators.joins import many_to_many_join, lookup, union_all
from halfstar.plans.training import train_shrunk_model
from halfstar.sources.tables import Table
from halfstar.streaming.events import deduplicate_events
from halfstar.streaming.job import StreamingJob, append_once
from halfstar.streaming.totals import RunningTotals

_PAIR_COLUMNS = ("user_id", "item_id")
_PAIR_SCHEMA = "user_id bigint, item_id bigint"


def load_or_fit_model(history: DataFrame, path: str) -> BiasModel:
    """Load the regularized model, fitting it on valid ratings on first use.

    Reusing the saved model keeps predictions consistent across restarts.
    """
    if not Table(history.sparkSession, path).exists():
        train_shrunk_model(history, path)
    return BiasModel.load(history.sparkSession, path)


class ItemEffects(StreamingJob):
    """Maintains regularized item effects over a history of valid ratings plus the feed.

    Every effect depends on the global mean, so the job stores each item's rating count and sum
    in `item_totals`, and `result` derives the effects on read.
    """

    def __init__(
        self,
        feed: DataFrame,
        history: DataFrame,
        output: str,
        penalty: float = REGULARIZED.item,
    ):
        super().__init__(feed.sparkSession, output)
        self._feed = feed
        self._history = history
        self._penalty = penalty
        table = self.table(
            "item_totals", "item_id bigint, item_n bigint, item_sum double"
        )
        self._totals = RunningTotals(table, "item_id")

    def start(self, every: str | None = None) -> StreamingQuery:
        self._totals.start_from(item_totals(self._history))
        return super().start(every)

    def changes(self) -> DataFrame:
        return deduplicate_events(
            self._feed.filter(on_scale()).select("event_id", "item_id", "rating")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.add(item_totals(batch_df), batch_id)

    def result(self) -> DataFrame:
        fit = ItemFit.of_totals(self._totals.read())
        effects = fit.item_effects(self._penalty)
        return effects.selectExpr(
            "item_id", "n", f"{double(fit.mu)} AS mu", "estimate AS b_i"
        )


class ModelErrorMonitor(StreamingJob):
    """Scores incoming ratings with a fixed model and tracks its error by UTC arrival date."""

    def __init__(self, feed: DataFrame, model: BiasModel, output: str):
        super().__init__(feed.sparkSession, output)
        self._feed = feed
        self._model = model
        schema = (
            "received_day date, n bigint, n_cold bigint, errors double, squares double"
        )
        self._totals = RunningTotals(self.table("daily_errors", schema), "received_day")

    def changes(self) -> DataFrame:
        return deduplicate_events(self._feed.filter(on_scale()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        by_day = self._model.predict(batch_df, missing="zero").groupBy(
            utc_date(F.unix_seconds("received_at")).alias("received_day")
        )
        agg_exprs = exprs(
            "count(*) AS n",
            "count_if(n_unknown > 0) AS n_cold",
            "sum(rating - pred) AS errors",
            "sum(pow(rating - pred, 2)) AS squares",
        )
        self._totals.add(by_day.agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "received_day",
            "n",
            "n_cold",
            "errors / n AS mean_error",
            "sqrt(squares / n) AS rmse",
        )


class RequestOutcomes(StreamingJob):
    """Joins each request's prediction to the ratings that follow within `max_wait` seconds.

    Matches are appended to `outcomes`. Each request and rating is stored once, in `requests` and
    `events`, and a batch is joined only to stored rows in its time range. The join key includes a
    time bucket of width `max_wait`, and user-item keys still skewed within a bucket are salted.
    """

    def __init__(
        self,
        requests: DataFrame,
        feed: DataFrame,
        model: BiasModel,
        output: str,
        max_wait: int = WEEK,
    ):
        super().__init__(feed.sparkSession, output)
        self._requests = requests
        self._feed = feed
        self._model = model
        self._max_wait = max_wait
        self._outcomes = self.table(
            "outcomes",
            "request_id bigint, event_id bigint, wait_seconds bigint, rating double, pred double",
        )
        self._asked = self.table(
            "requests", f"request_id bigint, {_PAIR_SCHEMA}, asked bigint"
        )
        self._rated = self.table(
            "events", f"event_id bigint, {_PAIR_SCHEMA}, rating double, ts bigint"
        )

    def changes(self) -> DataFrame:
        requests = self._requests.dropna(subset=["user_id", "ts"]).withColumnRenamed(
            "ts", "asked"
        )
        valid_events = (
            self._feed.filter(on_scale()).filter("ts IS NOT NULL").drop("received_at")
        )
        return requests.unionByName(
            deduplicate_events(valid_events), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_requests = self._asked.read()
        stored_events = self._rated.read()
        new_requests = batch_df.filter("asked IS NOT NULL").select(
            stored_requests.columns
        )
        new_events = batch_df.filter("asked IS NULL").select(stored_events.columns)
        candidate_requests = self._near(stored_requests, "asked", new_events, "ts")
        candidate_events = self._near(stored_events, "ts", new_requests, "asked")
        matches = [
            self._matches(new_requests, candidate_events.unionByName(new_events)),
            self._matches(candidate_requests, new_events),
        ]
        outcomes = self._model.predict(union_all(matches), missing="zero")
        # Commit outcomes first, so a retry never writes matches against its own stored batch.
        append_once(self._outcomes, outcomes.select(self.result().columns), batch_id)
        append_once(self._asked, new_requests.sortWithinPartitions("asked"), batch_id)
        append_once(self._rated, new_events.sortWithinPartitions("ts"), batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _near(
        self, stored: DataFrame, stored_col: str, new: DataFrame, new_col: str
    ) -> DataFrame:
        """Return stored rows that could match a new row. The time filter enables data skipping."""
        min_ts, max_ts = new.agg(F.min(new_col), F.max(new_col)).first()
        if min_ts is None or not stored.inputFiles():
            return stored.limit(0)
        start = max(min_ts - self._max_wait, -(2**63))
        end = min(max_ts + self._max_wait, 2**63 - 1)
        in_range = stored.filter(F.col(stored_col).between(start, end))
        return lookup(
            in_range, new.select(*_PAIR_COLUMNS).distinct(), _PAIR_COLUMNS, "semi"
        )

    def _matches(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        bucket = f"asked div {self._max_wait}"
        requests = requests.withColumn(
            "period", F.expr(f"explode(array({bucket}, {bucket} + 1))")
        )
        events = events.withColumn("period", F.expr(f"ts div {self._max_wait}"))
        return (
            many_to_many_join(requests, events, [*_PAIR_COLUMNS, "period"])
            .withColumn("wait_seconds", F.expr("ts - asked"))
            .filter(f"wait_seconds BETWEEN 0 AND {self._max_wait}")
        )
