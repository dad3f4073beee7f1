"""Shared test helpers: synthetic text tables and brute-force reference implementations."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "conversations", "pages")

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "spans",
    "size",
    "copies",
    "start",
    "_salt",
    "component",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *output_cols: str
) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with index `n`, plus conflicting and output columns."""
    indexed = [(n, *row) for n, row in enumerate(rows)]
    return with_conflicting_columns(
        local_table(spark, indexed, "n int, doc_id long, text string"), *output_cols
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    ).coalesce(2)


def in_order(df: DataFrame) -> list[dict]:
    """Collect rows sorted by `n`, asserting `n` is unique and conflicting columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["n"])
    assert len({row["n"] for row in rows}) == len(rows)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(rng: random.Random, n: int) -> str:
    """Generate `n` random words, varied enough to avoid accidental duplicate passages."""
    return " ".join(
        "".join(rng.choices("bcdfghjklé", k=rng.randint(3, 6))) for _ in range(n)
    )


def brute_force_components(
    n: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each of `n` nodes by checking every pair."""
    components = [{i} for i in range(n)]
    for a, b in combinations(range(n), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        assert_same_rows(df, relation.fetchall())
