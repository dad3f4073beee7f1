"""Tests that BPE encoding matches unchunked tiktoken and decoding restores the original bytes."""

import base64
import hashlib
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.bpe import PRETOKENIZE_PATTERN, BytePairCodec
from halfstar.llm.corpus import rank_file
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.llm.helpers import make_documents_df, in_order

FRAGMENTS = [*"aB1 \n\t'.,<é中。😀\xa0\x1c\x85_²", "'s", "'ll", "  ", "word", "é"]


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def in_tiny_chunks(spark) -> BytePairCodec:
    return BytePairCodec.load(spark, rank_file(), chunk_chars=2)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_chunking_preserves_token_ids(plain, in_tiny_chunks, text):
    assert in_tiny_chunks.vocabulary.encode(text).tolist() == plain.encode_ordinary(
        text
    )


def test_round_trips_edge_case_rows(spark, plain):
    texts = [
        None,
        "",
        "<|endoftext|>\0",
        "twice",
        "twice",
        "It's 12 wörds.\n\n " * 20_000,
    ]
    codec = BytePairCodec.load(spark, rank_file())
    docs = make_documents_df(
        spark, [(None, text) for text in texts], "token_ids", "decoded"
    )
    for row, text in zip(
        in_order(codec.decode(codec.encode(docs))), texts, strict=True
    ):
        assert row["token_ids"] == plain.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()
    assert in_order(codec.round_trip(make_documents_df(spark, [], "packed_ids"))) == []


def test_round_trips_very_long_pretoken(in_tiny_chunks):
    text = " " * 1_200_000 + "x"
    vocabulary = in_tiny_chunks.vocabulary
    assert vocabulary.decode(vocabulary.encode(text).tolist()) == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, plain, in_tiny_chunks):
    lead_byte_id = plain.encode_single_token(b"\xc3")
    rows = enumerate([[lead_byte_id], None, [], [10**6], [-1], [lead_byte_id, None]])
    decoded = in_tiny_chunks.decode(
        local_table(spark, rows, "n int, token_ids array<int>")
    )
    assert_same_rows(
        decoded.drop("token_ids"), enumerate([b"\xc3", b"", b"", None, None, None])
    )


def test_round_trip_report_matches_tiktoken(spark, sample_dir, plain):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = plain.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
