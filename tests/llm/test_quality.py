"""Tests for the quality classifier: held-out accuracy, k-NN voting and synthetic edge cases."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm import queries
from halfstar.llm.quality import N_TERMS, QualityModel, term_weights
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.costs import recorded_stages
from tests.llm.helpers import make_documents_df, in_order, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def random_low_quality_text(rng: random.Random, n_words: int) -> str:
    return random_text(rng, n_words).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.001") + "sf0.01"
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    rows = queries.quality_scores(spark, data_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.loc[is_held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(
        *(queries.quality_scores(spark, str(path)) for path in (tmp_path, sample_dir))
    )


def test_knn_scores_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        (i, random_text(rng, 80) if i % 2 else random_low_quality_text(rng, 80))
        for i in range(60)
    ]
    rows += [(60, None), (61, " "), (None, random_text(rng, 50)), rows[1]]
    rows.append(
        (62, f"{random_text(rng, 300)} {random_low_quality_text(rng, 100_000)}")
    )
    labels = [
        *((i, i % 2) for i in range(62)),
        (1, 1),
        (2, None),
        (None, 1),
        (777, 0),
        (62, 5),
    ]
    docs_df = make_documents_df(spark, rows, "score", "quality", "terms")
    model = QualityModel.fit(
        docs_df, local_table(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    assert 38 <= len(model.labels) <= 40

    scores = [row["score"] for row in in_order(model.score(docs_df, neighbours=25))]
    for (_, text), score in zip(rows, scores, strict=True):
        latent = term_weights((text or "").encode()) @ model.projection
        neighbours = sorted(zip(model.vectors @ latent, model.labels, strict=True))[
            -25:
        ]
        weights, votes = np.array(neighbours).T
        expected = (
            np.average(votes, weights=weights.clip(0))
            if latent.any()
            else model.labels.mean()
        )
        assert score == pytest.approx(expected, abs=1e-8)
    assert scores[-1] < 0.3 and scores[-3] > 0.7


def test_fits_latent_space_without_collecting_term_matrix(spark):
    rng, n_docs = random.Random(4), 4000
    rows = [
        (i, random_text(rng, 30) if i % 2 else random_low_quality_text(rng, 30))
        for i in range(n_docs)
    ]
    docs_df = local_table(spark, rows, "doc_id long, text string")
    labels_df = local_table(spark, [(i, i % 2) for i in range(n_docs)], LABELS_SCHEMA)
    with recorded_stages(spark) as stages:
        model = QualityModel.fit(docs_df, labels_df)
    term_matrix = np.stack([term_weights(text.encode()) for _, text in rows])
    assert max(stage.bytes_returned for stage in stages) < term_matrix.nbytes / 4

    idf = 1 + np.log((1 + n_docs) / (1 + np.count_nonzero(term_matrix, axis=0)))
    tfidf = term_matrix * idf / np.linalg.norm(term_matrix * idf, axis=1, keepdims=True)
    gram = tfidf.T @ tfidf
    basis = np.random.default_rng(0).standard_normal((N_TERMS, 48))
    for _ in range(12):
        basis = np.linalg.qr(gram @ basis).Q
    np.testing.assert_allclose(model.projection, idf[:, None] * basis, atol=1e-9)
    assert model.vectors.shape == (n_docs, 48) and model.labels.sum() == n_docs / 2


def test_vote_includes_all_tied_neighbours():
    projection = term_weights(b"some text")[:, None].astype(float)
    model = QualityModel(projection, np.ones((4, 1)), np.array([1.0, 0.0, 0.0, 0.0]))
    assert model.votes([b"some text"], neighbours=1).tolist() == [0.25]


def test_empty_labels_and_documents(spark):
    empty_df = make_documents_df(spark, [])
    model = QualityModel.fit(empty_df, local_table(spark, [], LABELS_SCHEMA))
    assert in_order(model.score(empty_df)) == []
    assert (
        model.score(make_documents_df(spark, [(1, "some text")])).first().score == 0.5
    )
