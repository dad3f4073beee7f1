"""Ingest raw text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.facts import rating_facts
from halfstar.functions.columns import exprs
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_running_total
from halfstar.sources import raw
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Table


def ingest_ratings(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Parse the lines at `path` into `ratings`, writing malformed lines as is to `quarantine`."""
    lines = raw.read_lines(spark, path)
    Table(spark, f"{output}/quarantine").replace(raw.get_malformed_ratings(lines))
    return Table(spark, f"{output}/ratings").replace(raw.parse_ratings(lines))


def ingest_catalogue(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Parse every catalogue line at `path` and write the typed rows to `catalogue`."""
    lines = raw.read_lines(spark, path)
    return Table(spark, f"{output}/catalogue").replace(raw.parse_catalogue(lines))


def build_rating_facts(
    rating_lines: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Write `facts` from numbered raw lines, routing malformed rating lines to `quarantine`."""
    spark = rating_lines.sparkSession
    Table(spark, f"{output}/quarantine").replace(
        raw.get_malformed_ratings(rating_lines)
    )
    movies = materialize(raw.parse_latest_catalogue(movie_lines))
    facts = rating_facts(raw.parse_ratings_with_ids(rating_lines), movies)
    return Table(spark, f"{output}/facts").replace(facts)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and assign a 1-based `line_no` that runs across files in name order.

    This avoids sorting the lines. Each file block is read sequentially by one task, so a line's
    number is its position within the block plus the line counts of all preceding blocks.
    """
    block_keys = ("file", "start")
    lines = materialize(
        raw.read_lines(spark, path).selectExpr(
            "raw_line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS counter",
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        *exprs("count(*) AS n", "max(counter) AS last")
    )
    offsets = with_running_total(block_stats, block_keys, "n", "through").selectExpr(
        *block_keys, "through - last AS shift"
    )
    return lookup(lines, offsets, block_keys).selectExpr(
        "counter + shift AS line_no", "raw_line"
    )
