"""DataFrame helpers shared by the text operators.

Processing is keyed by content digest, never by the caller's ids, so duplicate texts are processed
once and null or duplicate ids cannot cause two texts to collide.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

# Matches words delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Arrow batches are converted to Python objects in slices of about this size.
SLICE_BYTES = 2**19


def utf8(column: str = "text") -> Column:
    """Cast a text column to bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def unicode_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def distinct_texts(docs: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize each distinct `text` as bytes with `digest`, `copies` and a compact `text_id`."""
    text_counts = docs.groupBy(utf8().alias("text")).agg(
        F.count("*").alias("copies"), *aggregates
    )
    id_cols = {
        "digest": digest(F.col("text")),
        "text_id": F.monotonically_increasing_id(),
    }
    return materialize(text_counts.withColumns(id_cols))


def attach(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    join: Callable = lookup,
    **outputs: Column
) -> DataFrame:
    """Left join `rows` to `results` on `key` = `digest`, and add the `outputs` columns.

    The input columns are nested in a `row` struct during the join to avoid name collisions.
    """
    packed = rows.select(F.struct("*").alias("row"), key.alias("digest"))
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in outputs
    ]
    output_cols = [value.alias(name) for name, value in outputs.items()]
    return join(packed, results, "digest").select(*input_cols, *output_cols)


def with_struct_fields(
    rows: DataFrame, struct_col: Column, names: list[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct only once."""
    temp_name = names[0]
    return rows.withColumn(temp_name, struct_col).withColumns(
        {n: F.col(temp_name)[n] for n in names}
    )


def batched_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on size-bounded batches, with one list per argument."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), step):
                args = [
                    field.to_pylist() for field in batch.slice(start, step).flatten()
                ]
                yield pa.array(func(*args), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def per_text_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Like `batched_udf`, but call `func` once per text. Use when call overhead is negligible."""
    return batched_udf(lambda *args: list(map(func, *args)), return_type)
