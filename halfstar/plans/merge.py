"""Upsert new ratings and catalogue updates into persisted tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import on_scale
from halfstar.operators.joins import with_shuffle_hint
from halfstar.sources import raw
from halfstar.sources.sizes import estimate_size_in_bytes
from halfstar.sources.tables import Table

_MERGE_KEYS = ("user_id", "item_id")
_PRECEDENCE_STRUCT = "struct(ts, from_feed, source_id, rating)"

# Number of pending batches that triggers compaction.
MAX_PENDING_BATCHES = 16


class CurrentRatings:
    """A merge-on-read table holding the current rating for each user and movie.

    Precedence is latest `ts`, then feed over history, then highest ID. Conflicts are resolved by
    taking a maximum, so upserts are idempotent and independent of batch order. An upsert only
    appends its deduplicated batch as pending rows, which are merged on read or during compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table from the rating history if it does not already exist."""
        if not self._table.exists():
            self._table.replace(
                _deduplicate_candidates(
                    _to_merge_candidates(ratings, "rating_id", False), pending=False
                )
            )

    def upsert(self, events: DataFrame) -> None:
        """Atomically upsert one batch of feed events."""
        self._table.append(
            _deduplicate_candidates(
                _to_merge_candidates(events, "event_id", True), pending=True
            )
        )
        if len(self._table.live_folders()) > MAX_PENDING_BATCHES:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per user and movie."""
        if len(self._table.live_folders()) > 1:
            self._table.replace(self._settled())

    def read(self) -> DataFrame:
        """Return the current `rating`, `ts` and `origin` for each `user_id` and `item_id`."""
        origin_expr = "if(from_feed, 'feed', 'ratings') AS origin"
        return self._settled().selectExpr(*_MERGE_KEYS, "rating", "ts", origin_expr)

    def _settled(self) -> DataFrame:
        """Return the table with pending rows merged in, reading and shuffling base rows once."""
        df = self._table.read()
        if len(self._table.live_folders()) == 1:
            return df
        pending_df = df.filter("pending")
        base_df = df.filter("NOT pending").selectExpr(
            *_MERGE_KEYS, f"{_PRECEDENCE_STRUCT} AS old"
        )
        updates_df = _deduplicate_candidates(pending_df, False).selectExpr(
            *_MERGE_KEYS, f"{_PRECEDENCE_STRUCT} AS new"
        )
        joined_df = base_df.join(
            with_shuffle_hint(updates_df, estimate_size_in_bytes(pending_df)),
            list(_MERGE_KEYS),
            "full",
        )
        merged_df = joined_df.selectExpr(*_MERGE_KEYS, "greatest(old, new) AS best")
        return merged_df.selectExpr(*_MERGE_KEYS, "best.*", "false AS pending")


def merge_rating_feed(
    ratings: DataFrame, feed: DataFrame, output: str, n_batches: int = 3
) -> DataFrame:
    """Initialize `current_ratings` from the history, then upsert the feed in arrival order."""
    current_ratings = CurrentRatings(ratings.sparkSession, f"{output}/current_ratings")
    current_ratings.start(ratings)
    for batch in split_by_arrival_time(feed, n_batches):
        current_ratings.upsert(batch)
    current_ratings.compact()
    return current_ratings.read()


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into batches covering equal-length `received_at` intervals."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = feed.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * i // n_batches
        for i in range(n_batches + 1)
    ]
    return [
        feed.filter(
            f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end - 1})"
        )
        for start, end in pairwise(boundaries)
    ]


def merge_catalogue(
    movies: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert raw lines into `catalogue`, using `movies` as the base if the table does not exist.

    Each movie's `outcome` is `inserted`, `updated`, `unchanged`, or `kept` if it is absent from
    `movie_lines`.
    """
    table = Table(movies.sparkSession, f"{output}/catalogue")
    existing_df = table.read() if table.exists() else movies
    base_df = existing_df.selectExpr("item_id", "struct(title, genres) AS old")
    updates_df = raw.parse_latest_catalogue(movie_lines).selectExpr(
        "item_id", "struct(title, genres) AS new"
    )
    outcome_expr = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'"
        " WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome"
    )
    joined_df = base_df.join(updates_df, "item_id", "full")
    merged_df = joined_df.selectExpr(
        "item_id", "coalesce(new, old) AS film", outcome_expr
    )
    return table.replace(merged_df.select("item_id", "film.*", "outcome"))


def _to_merge_candidates(rows: DataFrame, id_column: str, from_feed: bool) -> DataFrame:
    return rows.filter(on_scale()).selectExpr(
        *_MERGE_KEYS,
        "ts",
        f"{from_feed} AS from_feed",
        f"{id_column} AS source_id",
        "rating",
    )


def _deduplicate_candidates(candidates: DataFrame, pending: bool) -> DataFrame:
    latest_record = F.expr(f"max({_PRECEDENCE_STRUCT}) AS best")
    deduplicated_df = candidates.groupBy(*_MERGE_KEYS).agg(latest_record)
    return deduplicated_df.selectExpr(*_MERGE_KEYS, "best.*", f"{pending} AS pending")
