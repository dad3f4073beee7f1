"""Test byte and phrase deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from halfstar.llm import phrase_dedup, queries, queries_sql
from halfstar.llm.byte_dedup import remove_repeated_bytes
from halfstar.llm.phrase_dedup import remove_repeated_phrases
from halfstar.llm.repeats import PIECE_WINDOWS, ShardingConfig
from halfstar.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    make_documents_df,
    in_order,
    random_text,
)

TINY_SHARDS = ShardingConfig(shard_bytes=2000, max_runs=3)


def brute_force_repeat_masks(sequences: list, window_size: int) -> list[list[bool]]:
    counts = Counter(
        s[i : i + window_size]
        for s in sequences
        for i in range(len(s) - window_size + 1)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks, strict=True):
        for i in range(len(sequence) - window_size + 1):
            if counts[sequence[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def drop_masked(sequence, mask: list[bool]) -> list:
    return [
        element
        for element, is_masked in zip(sequence, mask, strict=True)
        if not is_masked
    ]


def make_edge_case_rows(passage_words: int, long_words: int) -> list[tuple]:
    rng = random.Random(4)
    common, rare, intra_doc, split_text, duplicate_text = (
        random_text(rng, passage_words) for _ in range(5)
    )
    midpoint = len(split_text) // 2
    texts = [
        *[
            None,
            "",
            " \t\n",
            "short",
            "short",
            "\0" * 150,
            "ab " * 200,
            "ab " * 90 + "c",
        ],
        *[
            f"{random_text(rng, i % 9)} {common} {random_text(rng, i % 5)}"
            for i in range(25)
        ],
        *[f"{common[i * 7 :]}\n{random_text(rng, 30)}" for i in range(1, 12)],
        f"{random_text(rng, 40)} {rare}",
        rare.replace(" ", " \r\n", 9),
        rare.upper(),
        f"{intra_doc} {random_text(rng, 50)} {intra_doc}",
        *[split_text, split_text[:midpoint], split_text[midpoint:]],
        f"{random_text(rng, long_words)} {rare}\x0b{random_text(rng, 20)}",
        " ".join(rng.choices(["x", "y"], weights=[9, 1], k=600)),
    ]
    id_edge_cases = [
        (None, random_text(rng, 60)),
        (7, random_text(rng, 60)),
        (900, duplicate_text),
        (900, duplicate_text),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), TINY_SHARDS], ids=["default", "crowded"]
)
def test_repeated_bytes_match_brute_force(spark, sharding):
    rows = make_edge_case_rows(passage_words=24, long_words=PIECE_WINDOWS // 5)
    texts = [(text or "").encode() for _, text in rows]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows, "kept", "removed"), 80, sharding
    )
    for row, text, mask in zip(
        in_order(result_df), texts, brute_force_repeat_masks(texts, 80), strict=True
    ):
        assert (row["removed"], row["kept"]) == (
            mask_to_spans(mask),
            bytes(drop_masked(text, mask)),
        )


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), TINY_SHARDS], ids=["default", "crowded"]
)
def test_repeated_phrases_match_brute_force(spark, sharding):
    rows = make_edge_case_rows(passage_words=20, long_words=PIECE_WINDOWS)
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    result_df = remove_repeated_phrases(
        make_documents_df(spark, rows, "kept", "removed"), 12, sharding
    )
    for row, words, mask in zip(
        in_order(result_df),
        tokenized_docs,
        brute_force_repeat_masks(tokenized_docs, 12),
        strict=True,
    ):
        assert row["removed"] == mask_to_spans(mask)
        assert row["kept"].encode().split() == drop_masked(words, mask)
        assert any(mask) or row["kept"] == (row["text"] or "")


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_table_returns_no_rows(spark, operator):
    assert in_order(operator(make_documents_df(spark, []))) == []


def test_byte_report_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = [(text or "").encode() for text in docs["text"]]
    expected = [
        (
            doc_id,
            len(text),
            sum(mask),
            len(mask_to_spans(mask)),
            hashlib.sha256(bytes(drop_masked(text, mask))).hexdigest(),
        )
        for doc_id, text, mask in zip(
            docs["doc_id"], texts, brute_force_repeat_masks(texts, 400), strict=True
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_phrase_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.repeated_phrases(spark, sample_dir)
    assert_matches_corpus_sql(report_df, queries_sql.REPEATED_PHRASES, sample_dir)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32), st.integers(0, 1500), st.integers(1, 30), st.integers(1, 3)
)
def test_suffix_array_and_plcp_match_brute_force(seed, length, alphabet_size, n_copies):
    text = (
        bytes(random.Random(seed).choices(range(1, alphabet_size + 1), k=length))
        * n_copies
        + b"\0"
    )
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    suffix_order = suffix_array(symbols)
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    predecessors, plcp = permuted_common_prefixes(symbols, suffix_order)
    for i in range(0, len(text) - 1, 37):
        assert plcp[i] == len(os.path.commonprefix([text[i:], text[predecessors[i] :]]))


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_window_hashes = phrase_dedup.window_hashes
    calls = []

    def collide_on_first_call(values, width):
        calls.append(width)
        return original_window_hashes(values, width) % (2 if len(calls) == 1 else 2**63)

    monkeypatch.setattr(phrase_dedup, "window_hashes", collide_on_first_call)
    assert phrase_dedup._find_phrase_starts(
        [b"a b c d e f", b"x b c d y"], 3
    ).tolist() == [1, 8]
    assert len(calls) == 2


def test_unbounded_shared_anchors_are_never_broadcast(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    anchor_joins = []

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plan = physical_plan(writer._df).splitlines()
        anchor_joins.extend(
            line for line in plan if "Join" in line and "anchor" in line
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    passage = random_text(random.Random(1), 40)
    docs_df = make_documents_df(spark, [(i, f"{i} {passage}") for i in range(9)])
    deduplicated_texts = [
        row["kept"] for row in in_order(remove_repeated_phrases(docs_df))
    ]
    assert deduplicated_texts == [f"{i} " for i in range(9)]
    assert anchor_joins
    assert not any("Broadcast" in join for join in anchor_joins)
