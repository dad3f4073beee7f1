"""Predefined queries. Each takes a SparkSession and a `Dataset` directory and returns a DataFrame.

Queries that write results accept an optional `output` directory, which defaults to temporary
storage that lasts until Spark exits. Where supported, `splits` is the path to a persisted split
and `rows` selects one of its sets.

Each module has a matching `*_sql` module with row-level, unoptimized DuckDB SQL for the same
results, which the tests use as a reference implementation.
"""
