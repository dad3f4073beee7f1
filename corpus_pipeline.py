"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER --master 'local[*]'

The corpus folder contains the `documents`, `labels` and `benchmark` tables. Each stage reads the
full output of the previous stage, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.corpus import rank_file, read_table
from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.jaccard import drop_near_duplicates
from halfstar.llm.queries import MIN_QUALITY, quality_model
from halfstar.llm.secret_scan import redact_secrets
from halfstar.session import build_session
from halfstar.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null or empty text scores the mean label."""
    return docs.filter(quality_model(spark, sf_dir).scorer(spark) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest id). Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and the token count `n_tokens`. Null or empty text yields no tokens."""
    encoded = BytePairCodec.load(spark, rank_file()).encode(docs)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result to Parquet for the next stage to read.

    Results are written to new folders under `output`, or to scratch space kept until Spark exits.
    """
    output_dir = output or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus")
    parser.add_argument("output")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args()
    tokens = run(build_session(options.master), options.corpus, options.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
