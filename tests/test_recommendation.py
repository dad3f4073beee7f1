"""Tests that optimized recommendation and item similarity operators match brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.models.fitting import fit_regularized_model
from halfstar.models.neighbours import predict_by_neighbours
from halfstar.operators import lists, similarity, tiles, unseen
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows
from tests.costs import recorded_stages
from tests.datasets import make_ratings_df

PAIRS_SCHEMA = "user_id bigint, item_id bigint"


def test_falls_back_to_lower_ranked_items_when_top_items_are_seen(spark, monkeypatch):
    monkeypatch.setattr(unseen, "HEAD_LENGTH", 8)
    monkeypatch.setattr(unseen, "PAGE_LENGTH", 7)
    histories = {
        1: [],
        2: [0, 0, 2, 99],
        3: range(6),
        4: range(1, 30),
        5: range(38),
        6: range(40),
    }
    seen = [(user, item) for user, history in histories.items() for item in history]
    expected = [
        (user, position, item)
        for user, history in histories.items()
        for position, item in enumerate(
            [i for i in range(40) if i not in history][:3], 1
        )
    ]
    users = local_table(spark, zip(histories), "user_id bigint")
    items = spark.range(40).toDF("item_id")
    actual = unseen.get_top_unseen_items(
        users, local_table(spark, seen, PAIRS_SCHEMA), items, ["item_id"], k=3
    )
    assert_same_rows(actual, expected)


def make_skewed_ratings() -> list[tuple]:
    """Generate ratings with two hot items, three heavy users, duplicates and constant-rated items."""
    rng = random.Random(5)

    def generate_rating(user: int, item: int) -> float:
        # All of item 3's variance comes from one heavy user, who rates every item.
        return 3.3 if item == 2 or (item == 3 and user > 0) else rng.randint(1, 10) / 2

    return [
        (user, item, generate_rating(user, item))
        for _ in range(2)
        for user in range(150)
        for item in range(30)
        if user < 3 or rng.random() < (0.9 if item < 2 else 0.13)
    ]


def brute_force_correlations(rows: list[tuple], min_common: int) -> list[tuple]:
    latest = defaultdict(dict)
    for user, item, rating in rows:
        latest[item][user] = rating
    expected = []
    for a, b in combinations(sorted(latest), 2):
        co_ratings = np.array(
            [(x, latest[b][user]) for user, x in latest[a].items() if user in latest[b]]
        )
        if len(co_ratings) >= min_common and np.ptp(co_ratings, axis=0).all():
            expected.append(
                (a, b, len(co_ratings), float(np.corrcoef(co_ratings.T)[0, 1]))
            )
    return expected


def assert_correlations(spark, rows: list[tuple], min_common: int) -> None:
    expected = brute_force_correlations(rows, min_common)
    actual = similarity.item_correlations(make_ratings_df(spark, rows), min_common)
    pair_cols = "item_id", "other_item_id"
    assert 100 < len(expected) < 400
    assert_same_rows(
        actual.select(F.least(*pair_cols), F.greatest(*pair_cols), *actual.columns[2:]),
        expected,
    )


def test_heavy_users_are_excluded_from_matrix_product(spark, monkeypatch):
    original_tiles = similarity._tiles
    product_counts = []

    def spy_on_tiles(*args):
        product_counts.append(
            original_tiles(*args).selectExpr("sum(size(left) * size(right))").first()[0]
        )
        return original_tiles(*args)

    monkeypatch.setattr(similarity, "_tiles", spy_on_tiles)
    rng = random.Random(8)
    pairs = [(user, item) for user in range(49) for item in range(120)]
    pairs += [(100 + item // 3, item) for item in range(120)]
    assert_correlations(
        spark, [(*pair, rng.randint(1, 10) / 2) for pair in pairs], min_common=50
    )
    assert product_counts == [120 * 3]


def test_neighbour_predictions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lists, "PAGE_ROWS", 8)
    train = make_ratings_df(spark, make_skewed_ratings())
    test = make_ratings_df(
        spark, [(user, item, 3.0) for user in range(40) for item in range(30)]
    )
    baseline_rows = fit_regularized_model(train).predict(test).collect()
    baselines = {(row.user_id, row.item_id): row.pred for row in baseline_rows}
    latest = {(user, item): rating for user, item, rating in make_skewed_ratings()}
    similar_items = defaultdict(list)
    for a, b, _, correlation in brute_force_correlations(make_skewed_ratings(), 12):
        if round(correlation, 9) > 0:
            similar_items[a].append((-round(correlation, 9), b, correlation))
            similar_items[b].append((-round(correlation, 9), a, correlation))
    expected = []
    for row in baseline_rows:
        user, candidates = row.user_id, sorted(similar_items[row.item_id])
        neighbours = [(item, w) for _, item, w in candidates if (user, item) in latest][
            :3
        ]
        weighted_sum = sum(
            w * (latest[user, item] - baselines[user, item]) for item, w in neighbours
        )
        pred = row.pred + weighted_sum / (1 + sum(w for _, w in neighbours))
        nearest_item = neighbours[0][0] if neighbours else None
        expected.append(
            (row.rating_id, 3.0, row.pred, len(neighbours), nearest_item, pred)
        )
    assert_same_rows(predict_by_neighbours(train, test, k=3, min_common=12), expected)


def make_clustered_ratings(
    n_clusters: int, users_per_cluster: int, items_per_cluster: int
) -> list[tuple]:
    """Generate a rating for every user-item pair within each cluster, with interleaved item IDs."""
    rng = random.Random(9)
    return [
        (user, item, rng.randint(1, 10) / 2)
        for user in range(n_clusters * users_per_cluster)
        for item in range(user % n_clusters, n_clusters * items_per_cluster, n_clusters)
    ]


def test_each_shuffle_writes_less_than_one_byte_per_product(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BLOCK_WORK", 200_000)
    monkeypatch.setattr(tiles, "WAVE_TILES_PER_CORE", 0)
    monkeypatch.setattr(tiles, "MAX_WAVES", 3)
    rows = [
        row
        for i, row in enumerate(make_clustered_ratings(20, 12, 199))
        if i % 199 < 2 or i % 7
    ]
    with recorded_stages(spark) as stages:
        actual = similarity.item_correlations(
            make_ratings_df(spark, rows), min_common=10
        )
    assert max(stage.bytes_written for stage in stages) < 20 * 12 * 170**2
    first_cluster_rows = [row for row in rows if row[0] % 20 == 0 and row[1] < 400]
    pair_cols = "item_id", "other_item_id"
    actual = actual.select(
        F.least(*pair_cols), F.greatest(*pair_cols).alias("last"), *actual.columns[2:]
    )
    expected = brute_force_correlations(first_cluster_rows, 10)
    assert_same_rows(actual.filter("last % 20 = 0 AND last < 400"), expected)


def test_neighbour_selection_avoids_shuffling_one_row_per_neighbour(spark):
    rows = make_clustered_ratings(1, 60, 80)
    ratings = make_ratings_df(spark, rows)
    with recorded_stages(spark) as stages:
        predictions = predict_by_neighbours(ratings, ratings).collect()
    assert [row.n_neighbours for row in predictions] == [20] * len(rows)
    assert max(stage.rows_written for stage in stages) <= 2 * len(rows)
