"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.corpus import rank_file
from tests.llm.helpers import random_text

CONFLICTING_COLUMNS = ["score", "digest", "row", "contaminated", "secrets"]


def write_corpus(corpus_dir, docs=(), labels=(), items=()) -> str:
    def write_table(name: str, rows, **column_types) -> None:
        records = [dict(zip(column_types, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            corpus_dir / f"{name}.parquet",
        )

    extra_columns = dict.fromkeys(["lang", "source", *CONFLICTING_COLUMNS], "string")
    rows = [
        (i, text, None if text is None else len(text), *[None] * len(extra_columns))
        for i, text in docs
    ]
    write_table(
        "documents",
        rows,
        doc_id="int64",
        text="string",
        n_chars="int64",
        **extra_columns,
    )
    write_table("labels", labels, doc_id="int64", quality="int32")
    write_table("benchmark", items, item_id="int64", text="string")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    high_quality = [(i, random_text(rng, 120)) for i in range(60)]
    low_quality = [
        (i, random_text(rng, 120).upper().replace(" ", "!! ")) for i in range(60, 74)
    ]
    question = random_text(rng, 20)
    suffix = random_text(rng, 100)
    duplicates = [
        (80, high_quality[0][1]),
        (81, high_quality[1][1] + " bcd"),
        high_quality[2],
    ]
    contaminated = [(82, f"{random_text(rng, 100)} {question}")]
    edge_cases = [
        (83, f"password=made-up {suffix}"),
        (84, None),
        (85, ""),
        (None, random_text(rng, 50_000)),
    ]
    labels = [*((i, 1) for i, _ in high_quality), *((i, 0) for i, _ in low_quality)]
    corpus_dir = write_corpus(
        tmp_path,
        high_quality + low_quality + duplicates + contaminated + edge_cases,
        labels,
        [(1, question)],
    )

    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    redacted = [(83, f"password=[REDACTED] {suffix}"), *edge_cases[1:]]
    expected_by_stage = [
        high_quality + duplicates + contaminated + edge_cases,
        high_quality + contaminated + edge_cases,
        high_quality + edge_cases,
        high_quality + redacted,
    ]
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert (
            stage_df.schema
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
        )
        actual = [(row.doc_id, row.text) for row in stage_df.collect()]
        assert sorted(actual, key=repr) == sorted(expected, key=repr), stage_name
    rows = BytePairCodec.load(spark, rank_file()).decode(tokens_df).collect()
    assert len(rows) == len(expected_by_stage[-1])
    for row in rows:
        assert row.decoded.decode() == (row.text or "")
        assert (row.n_tokens, row.n_chars or 0) == (
            len(row.token_ids),
            len(row.text or ""),
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
