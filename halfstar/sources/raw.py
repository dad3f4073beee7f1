"""Readers and parsers for the raw `::`-delimited text files.

Lines are read as text and split with column expressions. The CSV reader would treat a leading
quote in a title as quoting, drop anything after an extra `::`, and skip blank lines.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import schemas
from halfstar.sources.dataset import FILE_STREAM_OPTIONS
from halfstar.sources.files import Location
from halfstar.sources.scratch import new_scratch_path

DELIMITER = "::"

# Field patterns. An 18-digit ID always fits a bigint; the 10-digit `ts` limit rejects milliseconds.
_ID = "[0-9]{1,18}"
_RATING_FIELDS = {
    "user_id": (_ID, "bigint"),
    "item_id": (_ID, "bigint"),
    "rating": (r"(?:NA|-?[0-9]++(?:\.[0-9]++)?)?", "double"),
    "ts": ("(?:NA|[0-9]{1,10})?", "bigint"),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the UTF-8 text files at `path` into a `raw_line` column."""
    return spark.read.schema(schemas.LINES_SCHEMA).text(path)


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from text files as they arrive in `input_dir`."""
    return (
        spark.readStream.schema(schemas.LINES_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
        .text(input_dir)
    )


def restore_text_files(lines: DataFrame) -> str:
    """Write archived lines unchanged to text files in a scratch directory and return its path."""
    output_dir = new_scratch_path(lines.sparkSession)
    lines.select("raw_line").write.text(output_dir)
    return output_dir


def restore_text_files_once(lines: DataFrame, output_dir: str) -> str:
    """Like `restore_text_files`, but idempotent: reruns reuse the completed copy in `output_dir`."""
    success_marker = Location(lines.sparkSession, f"{output_dir}/_finished")
    if not success_marker.exists():
        attempt_id = uuid.uuid4().hex
        lines.select("raw_line").write.text(f"{output_dir}/{attempt_id}")
        success_marker.create_text(attempt_id)
    return f"{output_dir}/{success_marker.read_text()}"


def is_well_formed_rating() -> Column:
    """Check whether `raw_line` is a well-formed `user_id::item_id::rating::ts` record."""
    patterns = [pattern for pattern, _ in _RATING_FIELDS.values()]
    return F.col("raw_line").rlike(_line_pattern(*patterns))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed columns, dropping malformed lines. Empty and `NA` become null."""
    fields = F.split(F.replace("raw_line", F.lit(" ")), DELIMITER, -1)
    cast_exprs = [
        f"try_cast(get(fields, {index}) AS {data_type}) AS {name}"
        for index, (name, (_, data_type)) in enumerate(_RATING_FIELDS.items())
    ]
    valid_lines = lines.filter(is_well_formed_rating()).withColumn("fields", fields)
    return valid_lines.selectExpr("* EXCEPT (raw_line, fields)", *cast_exprs)


def parse_ratings_with_ids(numbered_lines: DataFrame) -> DataFrame:
    """Parse rating lines, using the line number as `rating_id`."""
    return parse_ratings(numbered_lines).withColumnRenamed("line_no", "rating_id")


def parse_ratings_permissive(lines: DataFrame) -> DataFrame:
    """Parse the first four fields of every line independently. Invalid fields become null."""
    fields = F.split("raw_line", DELIMITER, -1)
    columns = {
        name: _cast_if_matches(F.get(fields, index), pattern, data_type)
        for index, (name, (pattern, data_type)) in enumerate(_RATING_FIELDS.items())
    }
    return lines.withColumns(columns).drop("raw_line")


def get_malformed_ratings(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_ratings` rejects, unchanged."""
    return lines.filter(~is_well_formed_rating())


def split_fields(n: int) -> list[Column]:
    """Split `raw_line` into `n` fields. The last holds the remainder; missing fields are empty."""
    fields = F.split("raw_line", DELIMITER, n)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n)]


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse every `raw_line` into `item_id`, `title` and `genres`. Invalid IDs become null."""
    item_id, title, genres = split_fields(3)
    columns = {
        "item_id": _cast_if_matches(item_id, _ID, "bigint"),
        "title": title,
        "genres": genres,
    }
    return lines.withColumns(columns).drop("raw_line")


def parse_latest_catalogue(numbered_lines: DataFrame) -> DataFrame:
    """Parse and deduplicate the catalogue, keeping the last line for each valid `item_id`."""
    return (
        parse_catalogue(numbered_lines)
        .filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.expr("max_by(struct(title, genres), line_no) AS latest"))
        .select("item_id", "latest.*")
    )


def _line_pattern(*field_patterns: str) -> str:
    """Build a linear-time regex that matches exactly these fields, allowing surrounding spaces."""
    return (
        r"\A" + DELIMITER.join(f" *+{pattern} *+" for pattern in field_patterns) + r"\z"
    )


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        field.rlike(_line_pattern(pattern)), F.trim(field).try_cast(data_type)
    )
