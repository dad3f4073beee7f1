"""Queries for raw file ingestion, rating quality checks and upserts into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.facts import find_new_ratings
from halfstar.plans import ingest, merge, reports
from halfstar.sources import raw
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines of the raw rating file into typed rows without writing them."""
    return raw.parse_ratings_with_ids(Dataset(spark, data_dir).rating_lines)


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lines of the raw catalogue file into typed rows without writing them."""
    return raw.parse_catalogue(Dataset(spark, data_dir).movie_lines)


def ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw rating text file into a typed table and quarantine malformed lines."""
    files = raw.restore_text_files(Dataset(spark, data_dir).rating_lines)
    return ingest.ingest_ratings(spark, files, output or new_scratch_path(spark))


def ingest_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw catalogue text file into a typed table, preserving titles verbatim."""
    files = raw.restore_text_files(Dataset(spark, data_dir).movie_lines)
    return ingest.ingest_catalogue(spark, files, output or new_scratch_path(spark))


def build_rating_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw ratings enriched with movie metadata and derived time and rating type columns."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark)
    return ingest.build_rating_facts(dataset.rating_lines, dataset.movie_lines, output)


def rating_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the ratings that fail each data quality rule, and write the failing rows."""
    dataset = Dataset(spark, data_dir)
    return reports.audit_ratings(
        dataset.ratings, dataset.movies, output or new_scratch_path(spark)
    )


def unmatched_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed ratings that have no match in the stored ratings table."""
    dataset = Dataset(spark, data_dir)
    return find_new_ratings(dataset.rating_feed.drop("received_at"), dataset.ratings)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the rating history and return the latest rating per user and movie."""
    dataset = Dataset(spark, data_dir)
    return merge.merge_rating_feed(
        dataset.ratings, dataset.rating_feed, output or new_scratch_path(spark)
    )


def merge_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw updates into the catalogue and return each movie with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    return merge.merge_catalogue(
        dataset.movies, dataset.movie_lines, output or new_scratch_path(spark)
    )
