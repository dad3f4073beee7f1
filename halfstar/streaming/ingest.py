"""Streaming ingestion of ratings into append-only tables."""

from pyspark.sql import DataFrame

from halfstar.analysis.facts import with_movie_metadata
from halfstar.functions.ratings import on_scale, rating_type, unusable
from halfstar.functions.time import nearest_week
from halfstar.sources import raw, schemas
from halfstar.streaming.events import deduplicate_events
from halfstar.streaming.job import StreamingJob, append_once

_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
_FACT_SCHEMA = f"event_id bigint, {_RATING_SCHEMA}, title string, genres string, week bigint, rating_type string"


class RatingFileIngest(StreamingJob):
    """Parses incoming raw files into `ratings` and appends malformed lines to `quarantine`."""

    def __init__(self, lines: DataFrame, output: str):
        super().__init__(lines.sparkSession, output)
        self._lines = lines
        self.ratings = self.table("ratings", _RATING_SCHEMA)
        self.quarantine = self.table("quarantine", schemas.LINES_SCHEMA)

    def changes(self) -> DataFrame:
        return self._lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.quarantine, raw.get_malformed_ratings(batch_df), batch_id)
        append_once(self.ratings, raw.parse_ratings(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


class RatingFactIngest(StreamingJob):
    """Appends valid ratings, enriched with movie metadata, to `facts` and quarantines the rest."""

    def __init__(self, feed: DataFrame, movies: DataFrame, output: str):
        super().__init__(feed.sparkSession, output)
        self._feed = feed
        self._movies = movies
        self.facts = self.table("facts", _FACT_SCHEMA)
        self.quarantine = self.table("quarantine", schemas.RATING_FEED_SCHEMA)

    def changes(self) -> DataFrame:
        return deduplicate_events(self._feed)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.quarantine, batch_df.filter(unusable()), batch_id)
        facts = with_movie_metadata(
            batch_df.filter(on_scale()).drop("received_at"), self._movies
        )
        derived_columns = {"week": nearest_week(), "rating_type": rating_type()}
        append_once(self.facts, facts.withColumns(derived_columns), batch_id)

    def result(self) -> DataFrame:
        return self.facts.read()
