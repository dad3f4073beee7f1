"""Helpers for reading a text corpus stored as a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings`, `conversations` or `pages` by name."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Return the multilingual rank file's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
