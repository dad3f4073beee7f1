"""Tests that lookups and rankings match plain joins and windows while using scalable plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfstar.operators import joins, ranking
from halfstar.operators.skew import find_hot_keys
from halfstar.sources.local import local_table
from halfstar.sources.scratch import materialize
from tests.comparison import assert_same_rows, assert_scalable_plan, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(0, 24_000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture(scope="module")
def table(spark):
    rows = [(key, f"value {key}") for key in [None, *range(1, 600, 2)]]
    return local_table(spark, rows, "key int, value string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_null_safe_join(large_scale, skewed, table, how):
    actual = joins.lookup(skewed, table, "key", how)
    right_df = table.withColumnRenamed("key", "other")
    assert "Broadcast" not in physical_plan(actual)
    assert_same_rows(
        actual, skewed.join(right_df, F.expr("key <=> other"), how).drop("other")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("key", ["key", "item_id"])
@pytest.mark.parametrize("nulls", ["9000", "NULL"], ids=["popular", "uncounted"])
def test_broadcasting_only_hot_keys_preserves_results(
    spark, skewed, table, how, key, nulls
):
    count_expr = (
        f"CASE WHEN key IS NULL THEN {nulls} WHEN key < 400 THEN 9000 DIV key END AS n"
    )
    df = skewed.toDF(key)
    lookup_df = table.selectExpr("*", count_expr).withColumnRenamed("key", key)
    expected = joins.lookup(df, lookup_df, key, how)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    try:
        actual = joins.lookup_each(df, {key: lookup_df}, how, counts={key: "n"})
        assert "BroadcastHashJoin" in physical_plan(actual)
        assert "ShuffledHashJoin" in physical_plan(actual)
        assert_same_rows(actual, expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_is_spread_across_partitions(large_scale, skewed, table):
    joined_df = joins.lookup(skewed, table).withColumn("task", F.spark_partition_id())
    partition_counts = (
        materialize(joined_df).filter("key = 7").groupBy("task").count().collect()
    )
    assert len(partition_counts) >= 4


def test_lookup_does_not_match_null_ids(spark):
    df = local_table(spark, [(None,), (1,)], "user_id bigint")
    assert_same_rows(
        joins.lookup(df, df.selectExpr("*", "5 AS x")), [(None, None), (1, 5)]
    )


def test_fits_broadcast_respects_size_threshold(spark):
    def make_text_df(n_rows: int, length: int):
        return spark.range(n_rows).selectExpr(
            "id", f"array(repeat('x', {length})) AS texts"
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        assert joins.fits_broadcast(make_text_df(10, 5))
        assert joins.fits_broadcast(make_text_df(1000, 5))
        assert not joins.fits_broadcast(make_text_df(1000, 500))
        assert not joins.fits_broadcast(make_text_df(10_000, 5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    ids = materialize(spark.range(50_000_000).toDF("user_id"))
    assert not joins.fits_broadcast(ids)
    assert not joins.fits_broadcast(
        ids.filter("user_id > 5").selectExpr("user_id", "true AS known")
    )
    assert "Broadcast" not in physical_plan(
        joins.lookup(spark.range(9).toDF("user_id"), ids)
    )


def test_unique_ids_have_no_hot_keys(spark):
    assert find_hot_keys(spark.range(200_000), ["id"]).salts == {}


@pytest.mark.parametrize(("partitions", "salts"), [(8, [8]), (2000, [2, 2048])])
def test_hot_keys_and_salt_counts_scale_with_shuffle_partitions(
    spark, partitions, salts
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 2400 = 1 THEN 1 ELSE id END AS key"
    )
    df = session.range(0, 2_400_000, numPartitions=4).selectExpr(key_expr)
    assert sorted(find_hot_keys(df, ["key"]).salts.values()) == salts


def test_join_with_skew_on_both_sides_matches_plain_join(spark, large_scale):
    left = spark.range(900).selectExpr("id AS a", "if(id % 3 = 0, 1, id) AS key")
    right = spark.range(900).selectExpr(
        "id AS b", "if(id % 3 = 2, id, 1 + id % 3) AS key"
    )
    assert_same_rows(
        joins.many_to_many_join(left, right, ["key"]), left.join(right, "key")
    )


def test_row_numbers_and_ranks_match_global_window(spark, large_scale):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 1, id * 7 % 101) AS n")
    order_by = [F.desc("n"), "id"]
    expected = df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(ranking.with_position(df, order_by), expected)
    with pytest.raises(AssertionError):
        assert_scalable_plan(expected.select("*"))
    expected = df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))))
    assert_same_rows(ranking.with_rank(df, "n", "rank"), expected)


def test_top_k_includes_ties_only_when_requested(spark):
    df = local_table(spark, enumerate([5, 4, 4, 3, None]), "id int, n int")
    assert_same_rows(
        ranking.get_top_k(df, [F.desc("n"), "id"], 2), [(1, 0, 5), (2, 1, 4)]
    )
    assert_same_rows(
        ranking.get_top_k_with_ties(df, "n", 2, "rank"),
        [(0, 5, 1), (1, 4, 2), (2, 4, 2)],
    )
