"""Access to one rating site's data, stored as a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import on_scale
from halfstar.sources import schemas

# Cap the micro-batch size when processing a backlog. Raise maxFileAge because the default silently
# skips files more than a week older than the newest one, such as a restored archive.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(8 * 2**30), "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Dataset:
    """The tables in `schemas.TABLE_SCHEMAS`, each a file or directory named `<table>.parquet`.

    If set, `chosen_ratings` (e.g. a training set) overrides the stored ratings table.
    """

    spark: SparkSession
    folder: str
    chosen_ratings: DataFrame | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream: existing files first, then new files as they arrive."""
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).options(
            **FILE_STREAM_OPTIONS
        )
        # The file stream source rejects a literal path to a single file, but accepts a glob.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @property
    def ratings(self) -> DataFrame:
        """All ratings, without validation."""
        return (
            self.table("ratings")
            if self.chosen_ratings is None
            else self.chosen_ratings
        )

    @property
    def usable_ratings(self) -> DataFrame:
        """Ratings with a valid star value, used to compute means and fit models."""
        return self.ratings.filter(on_scale())

    @property
    def movies(self) -> DataFrame:
        """The catalogue, one row per movie."""
        return self.table("movies")

    @property
    def rating_lines(self) -> DataFrame:
        """The numbered lines of a raw rating file."""
        return self.table("rating_lines")

    @property
    def movie_lines(self) -> DataFrame:
        """The numbered lines of a raw catalogue file."""
        return self.table("movie_lines")

    @property
    def rating_feed(self) -> DataFrame:
        """Rating events as received, including duplicate deliveries."""
        return self.table("rating_feed")

    @property
    def score_requests(self) -> DataFrame:
        """Requests for a predicted rating."""
        return self.table("score_requests")
