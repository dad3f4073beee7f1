"""Test text and vector deduplication against all-pairs comparison. All rows are synthetic."""

import math
import random

import numpy as np
import pytest

from halfstar.llm import jaccard, queries, queries_sql
from halfstar.llm.components import connected_components
from halfstar.llm.embedding_dedup import IvfConfig, find_near_duplicate_vectors
from halfstar.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    make_documents_df,
    brute_force_components,
    in_order,
    random_text,
    min_non_null,
    with_conflicting_columns,
)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_texts() -> list[tuple]:
    rng = random.Random(10)
    base = random_text(rng, 150)
    prefix = random_text(rng, 25)
    long_text = random_text(rng, 30_000)
    chain_words = random_text(rng, 200).split()
    boundary_words = random_text(rng, 30).split()
    texts = [
        *[None, None, "", " \n", "One two", "one\tTWO ", "one two three", "É a", "é a"],
        *[apply_random_edits(rng, base, i % 7) for i in range(90)],
        *[" ".join(chain_words[i : i + 60]) for i in range(0, 100, 5)],
        *[f"{prefix} {random_text(rng, i)}" for i in range(12)],
        *[
            " ".join(boundary_words[:14]),
            " ".join(boundary_words[:12]),
            " ".join(boundary_words[15:28]),
            " ".join(boundary_words[15:26]),
        ],
        *[
            long_text,
            apply_random_edits(rng, long_text, 200),
            long_text[:50_000] + random_text(rng, 20_000),
            "z " * 9,
            "z " * 99,
        ],
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    unique_text = random_text(rng, 40)
    duplicate_text = random_text(rng, 40)
    id_edge_cases = [
        (None, base),
        (None, unique_text),
        (ids[9], random_text(rng, 40)),
        (900, duplicate_text),
        (900, duplicate_text),
    ]
    return [*zip(ids, texts, strict=True), *id_edge_cases]


def brute_force_text_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> tuple[list[set], list[set[int]]]:
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        starts = range(max(1, len(words) - similarity.words + 1)) if words else ()
        shingle_sets.append({words[i : i + similarity.words] for i in starts})

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            100 * overlap
            >= similarity.percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            > 0
        )

    return shingle_sets, brute_force_components(len(rows), is_similar)


def assert_text_groups(spark, rows: list[tuple], similarity: SimilarityConfig) -> None:
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows, "component_id"), similarity
    )
    actual = [
        (r["n_shingles"], r["component_id"], r["component_size"])
        for r in in_order(result_df)
    ]
    assert actual == [
        (len(shingles), min_non_null(rows[i][0] for i in group), len(group))
        for shingles, group in zip(
            *brute_force_text_groups(rows, similarity), strict=True
        )
    ]


def test_text_groups_match_brute_force(spark):
    assert_text_groups(spark, make_edge_case_texts(), SimilarityConfig())


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 16)
    rows = make_edge_case_texts()
    shingle_sets, groups = brute_force_text_groups(rows, SimilarityConfig())
    expected = [
        sum(5 * len(a & b) >= 4 * len(a | b) > 0 for b in shingle_sets if b is not a)
        for a in shingle_sets
    ]
    actual = in_order(
        near_duplicate_groups(
            make_documents_df(spark, rows, "n_links"), count_links=True
        )
    )
    assert [row["n_links"] for row in actual] == expected
    assert [row["component_size"] for row in actual] == list(map(len, groups))
    assert any(0 < row["n_links"] < row["component_size"] - 1 for row in actual)


def test_large_buckets_of_dissimilar_texts_miss_no_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 16)
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(5, 9))))
        for i in range(400)
    ]
    assert_text_groups(spark, rows, SimilarityConfig(words=1, percent=75))


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_links = jaccard._links
    candidate_counts = []

    def spy_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    rng = random.Random(5)
    base = random_text(rng, 200)
    docs_df = make_documents_df(
        spark, [(i, apply_random_edits(rng, base, 1)) for i in range(1000)]
    )
    assert {
        row["component_id"] for row in in_order(near_duplicate_groups(docs_df))
    } == {0}
    assert sum(candidate_counts) < 5 * 1000


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_texts()
    groups = {
        frozenset(group)
        for group in brute_force_text_groups(rows, SimilarityConfig())[1]
    }
    docs_df = make_documents_df(spark, rows, "copy")
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    retained_indices = {row["n"] for row in in_order(result_df)}
    for group in groups:
        assert [rows[n][0] for n in group & retained_indices] == [
            min_non_null(rows[n][0] for n in group)
        ]


def test_deduplicates_rows_with_duplicate_and_null_ids_without_broadcast(
    spark, large_scale
):
    singletons = [(9, "alone"), (7, None), (7, None), (8, " ")]
    duplicates = [(2, "twice"), (2, "twice"), (3, "TWICE"), (None, "twice")]
    null_id_rows = [(None, "no id")] * 2
    docs_df = local_table(
        spark, singletons + duplicates + null_id_rows, "doc_id long, text string"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [*singletons, duplicates[0], null_id_rows[0]]
    )


def make_vectors_df(spark, rows: list[tuple]):
    schema = "n int, vec_id long, embedding array<double>, label int"
    df = local_table(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    return with_conflicting_columns(df, "kept", "n_links")


def make_clustered_vectors(
    n_clusters: int, cluster_size: int, dimensions: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(n_clusters)
    centroids = rng.standard_normal((n_clusters, dimensions)).repeat(
        cluster_size, axis=0
    )
    return centroids + noise * rng.standard_normal(centroids.shape)


def test_vector_groups_match_brute_force(spark):
    vectors = [
        *make_clustered_vectors(40, 4, 6, 0.12).tolist(),
        *make_clustered_vectors(1, 120, 6, 0.1).tolist(),
    ]
    first = vectors[0]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [None, *first[1:]],
        [math.nan, *first[1:]],
    ]
    edge_cases += [
        [math.inf] * 6,
        [math.inf] * 6,
        first[:3],
        [2 * x for x in first[:3]],
        [*first, 0.0],
    ]
    rows = [
        (1000 - i, vector, int(i % 7 == 3))
        for i, vector in enumerate([*vectors, *edge_cases])
    ]
    rows += [
        (1, first, None),
        (2, first, None),
        (None, first, 0),
        rows[5],
        (990, [1.0] * 6, 9),
    ]

    def is_similar(a: int, b: int) -> bool:
        (_, x, label), (_, y, other_label) = rows[a], rows[b]
        if (
            a == b
            or label is None
            or label != other_label
            or not x
            or not y
            or len(x) != len(y)
        ):
            return False
        x, y = np.array(x, float), np.array(y, float)
        norm_product = math.hypot(*x) * math.hypot(*y)
        return bool(0 < norm_product < math.inf and x @ y / norm_product >= 0.98)

    ivf_config = IvfConfig(count=12, margin=math.inf, block=16)
    actual = in_order(
        find_near_duplicate_vectors(make_vectors_df(spark, rows), cells=ivf_config)
    )
    for n, (row, group) in enumerate(
        zip(actual, brute_force_components(len(rows), is_similar), strict=True)
    ):
        component_id = min_non_null(rows[i][0] for i in group)
        assert row["n_links"] == sum(is_similar(n, other) for other in group)
        assert (row["component_id"], row["kept"]) == (
            component_id,
            component_id == row["vec_id"],
        )


def test_default_ivf_config_has_high_recall_near_threshold(spark):
    vectors = make_clustered_vectors(600, 5, 64, 0.14)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    vectors_df = make_vectors_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    actual = np.array(
        [row["n_links"] for row in in_order(find_near_duplicate_vectors(vectors_df))]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.995 * expected.sum() > 2000


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(1).sample(range(10, 40), 30)
    edges = [
        *zip(path, path[1:]),
        *((99, i) for i in range(50, 90)),
        (5, 5),
        (3, None),
        (99, 50),
    ]
    result_df = connected_components(
        local_table(spark, edges, "x long, y long").coalesce(2)
    )
    expected = [
        *((i, 10) for i in range(11, 40)),
        *((i, 50) for i in (*range(51, 90), 99)),
    ]
    assert_same_rows(result_df, expected)


def test_empty_tables_return_no_rows(spark):
    assert in_order(near_duplicate_groups(make_documents_df(spark, []))) == []
    assert in_order(find_near_duplicate_vectors(make_vectors_df(spark, []))) == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_report_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_corpus_sql(query(spark, sample_dir), sql, sample_dir)
