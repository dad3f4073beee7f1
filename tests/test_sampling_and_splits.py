"""Tests for quantiles, sampling, splits and k-core filtering against brute-force references."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators import sampling
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.splits import nested_split
from halfstar.operators.support import filter_k_core
from halfstar.plans import splits as stored_splits
from halfstar.queries import splitting
from halfstar.sources.dataset import Dataset
from halfstar.sources.local import local_table
from halfstar.sources.tables import Table
from tests.comparison import assert_same_rows, collect_rows
from tests.datasets import make_ratings_df

SALT = "it's:"
TENTH = Fraction(1, 10)


def lottery(rating_id: int) -> str:
    return hashlib.md5(f"{SALT}{rating_id}".encode()).hexdigest()


def brute_force_stratified_sample(
    ratings: dict[int, float], fraction: Fraction
) -> list[tuple]:
    quantiles = np.quantile(list(ratings.values()), [0, 0.25, 0.5, 0.75]).tolist()
    strata = defaultdict(list)
    for rating_id, rating in ratings.items():
        strata[sum(rating > quantiles[k] > quantiles[k - 1] for k in (1, 2, 3))].append(
            rating_id
        )
    return [
        (rating_id, stratum, rank < math.ceil(fraction * len(ids)))
        for stratum, ids in strata.items()
        for rank, rating_id in enumerate(sorted(ids, key=lottery))
    ]


def assert_stratified_sample(
    spark, ratings: dict[int, float], fraction: Fraction, hash_column=None
) -> None:
    df = local_table(spark, ratings.items(), "rating_id bigint, rating double")
    df = df.selectExpr("*", f"{sampling.ticket(SALT)} AS ticket")
    actual = sampling.mark_stratified_sample(df, fraction, SALT, hash_column)
    assert_same_rows(
        actual.select("rating_id", "stratum", "held"),
        brute_force_stratified_sample(ratings, fraction),
    )


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.uniform(0, 5, 500), 3 + rng.uniform(0, 1e-9, 2000)])
    df = local_table(spark, zip(values.tolist()), "x double")
    probabilities = [0, 0.01, 0.25, 0.5, 1]
    actual = exact_quantiles(df, "x", probabilities, 0, 5)
    np.testing.assert_allclose(
        [q.value for q in actual], np.quantile(values, probabilities), 1e-15
    )
    assert [q.n_at_or_below for q in actual] == [
        (values <= q.value).sum() for q in actual
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    ratings=st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.sampled_from([0.5, 3.0, 4.0, 5.0])
        | st.integers(50, 500).map(lambda x: x / 100),
        min_size=1,
        max_size=60,
    ),
    share=st.sampled_from([TENTH, Fraction(2, 3), Fraction(1)]),
    ticket_column=st.sampled_from([None, "ticket"]),
)
def test_stratified_sample_selects_lowest_hashes_per_stratum(
    spark, ratings, share, ticket_column
):
    assert_stratified_sample(spark, ratings, share, ticket_column)


def test_equal_ratings_form_one_stratum_and_sample_size_rounds_up(spark):
    actual = sampling.mark_stratified_sample(
        make_ratings_df(spark, [(1, 1, 3.0)] * 11), TENTH, SALT
    )
    assert Counter(collect_rows(actual.select("stratum", "held"))) == {
        (0, True): 2,
        (0, False): 9,
    }


@pytest.mark.parametrize("first_digit", ["0", "f"])
@pytest.mark.parametrize("ticket_column", [None, "ticket"])
def test_stratified_sample_is_exact_with_skewed_hashes(
    spark, monkeypatch, first_digit, ticket_column
):
    monkeypatch.setattr(sampling, "MAX_PREFIXES", 64)
    ids = [i for i in range(20_000) if lottery(i).startswith(first_digit)]
    assert_stratified_sample(
        spark, dict.fromkeys(ids, 3.0), Fraction(1, 2), ticket_column
    )


def test_cold_start_rows_are_reassigned_from_validation_but_dropped_from_test(spark):
    one_rating_per_item = make_ratings_df(spark, [(1, item, 3.0) for item in range(50)])
    split_sizes = nested_split(one_rating_per_item).labelled().groupBy("split").count()
    assert_same_rows(split_sizes, [("train", 40), ("dropped", 10)])


def test_stored_splits_are_independent_of_partitioning_and_readable_separately(
    spark, sample_dir, tmp_path
):
    ratings = Dataset(spark, sample_dir).usable_ratings
    stored_splits.store_nested_split(ratings, str(tmp_path))
    (folder,) = Table(spark, f"{tmp_path}/splits").live_folders()
    repartitioned = nested_split(ratings.repartition(5, "ts"))
    for name in ("train", "test", "validation"):
        assert_same_rows(
            spark.read.parquet(f"{folder}/split={name}"), getattr(repartitioned, name)
        )


def test_checks_reject_invalid_splits(spark):
    rows = [(1, 1, "train"), (1, 2, "test")]
    labelled_df = local_table(
        spark, rows, "user_id bigint, item_id bigint, split string"
    )
    with pytest.raises(stored_splits.SplitError):
        stored_splits.check_test_is_known(labelled_df)
    with pytest.raises(stored_splits.SplitError):
        stored_splits.check_sizes(labelled_df, spark.range(3))


def test_approx_sample_is_deterministic_and_keeps_about_ten_percent_per_rating(
    spark, sample_dir
):
    ratings = Dataset(spark, sample_dir).usable_ratings
    sample = splitting.approx_stratified_sample(spark, sample_dir)
    assert_same_rows(sample, sampling.bernoulli_sample(ratings.repartition(3)))
    assert sample.exceptAll(ratings).isEmpty()
    sample_counts = Counter(row.rating for row in sample.collect())
    for rating, n in ratings.groupBy("rating").count().collect():
        assert abs(sample_counts[rating] - n / 10) <= 1.5 * math.sqrt(n) + 1


def brute_force_k_core(rows: list[tuple], min_ratings: int) -> list[tuple]:
    while True:
        user_counts, item_counts = Counter(row[1] for row in rows), Counter(
            row[2] for row in rows
        )
        filtered = [
            row
            for row in rows
            if min(user_counts[row[1]], item_counts[row[2]]) >= min_ratings
        ]
        if filtered == rows:
            return [(*row, user_counts[row[1]], item_counts[row[2]]) for row in rows]
        rows = filtered


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_k_core_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [row[:3] for row in collect_rows(Dataset(spark, data_dir).usable_ratings)]
    assert_same_rows(
        splitting.k_core_ratings(spark, data_dir), brute_force_k_core(rows, 10)
    )


def test_k_core_prunes_chains_iteratively(spark):
    core = [(user, item) for user in (1, 2) for item in (1, 2)]
    chain = [(10, 1)] + [
        (item + offset, item) for item in range(10, 14) for offset in (0, 1)
    ]
    isolated_pairs = [
        (key, key) for key in random.Random(1).sample(range(100, 999), 40)
    ]
    ratings = make_ratings_df(
        spark, [(*pair, 3.0) for pair in core + chain + isolated_pairs]
    )
    assert_same_rows(filter_k_core(ratings, 2).select("user_id", "item_id"), core)
