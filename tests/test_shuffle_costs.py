"""Fits and merges shuffle the ratings only a few times, even when no table can be broadcast."""

from collections.abc import Iterator
from fractions import Fraction

import pytest

from halfstar.analysis.genres import genre_year_trends
from halfstar.models import extensions, fitting, joint, regression
from halfstar.operators import joins, skew, splits
from halfstar.plans import merge
from halfstar.queries import evaluation, modelling
from halfstar.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.costs import StageMetrics, recorded_stages

N_RATINGS = 40_000

# Shuffle budget per query: total shuffled rows as a multiple of N_RATINGS.
QUERY_SHUFFLES = {
    modelling.effect_genres: 2.5,
    modelling.effect_week: 2.5,
    modelling.effect_single_genre: 2.5,
    modelling.score_request_batch: 2.5,
    modelling.fit_bias_model: 2.5,
    evaluation.fit_from_stored_split: 2.9,
    modelling.effect_item_age: 2.5,
    evaluation.learned_effect_weights: 2.7,
    evaluation.predict_ratings: 2.5,
    evaluation.best_model: 2.5,
    evaluation.model_leaderboard: 2.5,
    evaluation.predict_mixed: 2.5,
}

# Shuffle budgets when there are few movies and (week, genres) is nearly unique per rating.
SCATTERED_SHUFFLES = {
    modelling.effect_week: 1.3,
    modelling.effect_single_genre: 1.3,
    modelling.score_request_batch: 1.3,
    modelling.fit_bias_model: 1.3,
    modelling.effect_item_age: 1.5,
    evaluation.learned_effect_weights: 1.2,
    evaluation.predict_ratings: 1.2,
    evaluation.best_model: 1.2,
    evaluation.model_leaderboard: 1.2,
    evaluation.predict_mixed: 1.2,
}

# Shuffle budgets when there are too many movies to broadcast, but a few have most of the ratings.
LONG_TAIL_SHUFFLES = {
    modelling.effect_single_genre: 1.6,
    modelling.score_request_batch: 1.9,
    modelling.fit_bias_model: 1.6,
    evaluation.learned_effect_weights: 1.7,
    evaluation.predict_ratings: 1.3,
    evaluation.best_model: 1.3,
    evaluation.model_leaderboard: 1.3,
    evaluation.predict_mixed: 1.5,
}


@pytest.fixture(scope="module")
def ratings(spark):
    """Return skewed ratings in which one movie accounts for 10% of the rows."""
    return materialize(
        spark.range(0, N_RATINGS, numPartitions=4).selectExpr(
            "id AS rating_id",
            "pmod(xxhash64(id, 1), 200) AS user_id",
            "if(id % 10 = 0, 0, pmod(xxhash64(id, 2), 200)) AS item_id",
            "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
            "1000000000 + id * 20 AS ts",
        )
    )


@pytest.fixture(scope="module")
def movies(spark):
    genres_expr = "if(id % 3 = 0, 'Drama', 'Comedy|Drama') AS genres"
    return spark.range(200).selectExpr(
        "id AS item_id", "'Film (1999)' AS title", genres_expr
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, ratings, movies) -> str:
    base_dir = tmp_path_factory.mktemp("tables")
    requests = ratings.filter("rating_id < 99").withColumnRenamed(
        "rating_id", "request_id"
    )
    for name, df in {
        "ratings": ratings,
        "movies": movies,
        "score_requests": requests,
    }.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory, ratings, movies) -> str:
    """Write a dataset spanning 400 weeks, with a unique genres value per movie."""
    base_dir = tmp_path_factory.mktemp("scattered")
    ratings_df = ratings.selectExpr(
        "* EXCEPT (ts)", "pmod(xxhash64(ts), 400) * 604800 AS ts"
    )
    movies_df = movies.selectExpr(
        "* EXCEPT (genres)", "genres || '|' || item_id AS genres"
    )
    requests = ratings_df.filter("rating_id < 99").withColumnRenamed(
        "rating_id", "request_id"
    )
    for name, df in {
        "ratings": ratings_df,
        "movies": movies_df,
        "score_requests": requests,
    }.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory, ratings) -> str:
    """Write a dataset where 50 of 500 movies have 90% of the ratings, with a request per rating."""
    base_dir = tmp_path_factory.mktemp("long_tail")
    item_id_expr = (
        "pmod(xxhash64(rating_id, 4), if(rating_id % 9 = 0, 500, 50)) AS item_id"
    )
    ratings_df = ratings.selectExpr("* EXCEPT (item_id)", item_id_expr)
    movies_df = spark.range(500).selectExpr(
        "id AS item_id", "'Film' AS title", "'Drama' AS genres"
    )
    requests = ratings_df.withColumnRenamed("rating_id", "request_id")
    for name, df in {
        "ratings": ratings_df,
        "movies": movies_df,
        "score_requests": requests,
    }.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


@pytest.fixture
def small_files_dir(spark, tmp_path, ratings) -> Iterator[str]:
    """Write ratings for 500 movies to 40 small files, which Spark would read in one task each."""
    ratings_df = ratings.selectExpr(
        "* EXCEPT (item_id)", "pmod(xxhash64(rating_id, 4), 500) AS item_id"
    )
    movies_df = spark.range(500).selectExpr(
        "id AS item_id", "'Film' AS title", "'Drama' AS genres"
    )
    for name, df in {
        "ratings": ratings_df.repartition(40),
        "movies": movies_df,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(autouse=True)
def many_users_and_films(spark, monkeypatch):
    """Limit broadcast joins to tiny tables, such as the week and genre lookups."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", N_RATINGS // 4)
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", N_RATINGS // 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_ratio(stages: list[StageMetrics]) -> float:
    return sum(stage.rows_written for stage in stages) / N_RATINGS


def test_backfit_shuffles_ratings_twice_across_all_cycles(spark, ratings, movies):
    with recorded_stages(spark) as stages:
        joint.backfit(ratings, movies, cycles=2)
    assert shuffle_ratio(stages) < 2.5


@pytest.mark.parametrize("query", QUERY_SHUFFLES)
def test_query_stays_within_shuffle_budget(spark, data_dir, query):
    with recorded_stages(spark) as stages:
        assert query(spark, data_dir).collect()
    assert shuffle_ratio(stages) < QUERY_SHUFFLES[query]


@pytest.mark.parametrize("query", SCATTERED_SHUFFLES)
def test_high_week_and_genre_cardinality_adds_no_ratings_shuffle(
    spark, scattered_dir, query
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    with recorded_stages(spark) as stages:
        assert query(spark, scattered_dir).collect()
    assert shuffle_ratio(stages) < SCATTERED_SHUFFLES[query]


@pytest.mark.parametrize("query", LONG_TAIL_SHUFFLES)
def test_popular_item_rows_are_not_shuffled_by_item(spark, long_tail_dir, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    with recorded_stages(spark) as stages:
        assert query(spark, long_tail_dir).collect()
    assert shuffle_ratio(stages) < LONG_TAIL_SHUFFLES[query]


def test_holdout_with_many_unseen_users_is_not_shuffled_by_item(spark, ratings):
    df = ratings.withColumn("user_id", ratings.rating_id)
    with recorded_stages(spark) as stages:
        assert splits.holdout_split(df, Fraction(1, 2)).dev.count() == N_RATINGS
    assert shuffle_ratio(stages) < 2.3


def test_full_model_fit_shuffles_once_by_item_and_once_by_user(spark, ratings, movies):
    with recorded_stages(spark) as stages:
        fitting.fit_full_model(ratings, movies)
    assert shuffle_ratio(stages) < 2.5


def test_residuals_with_hot_user_key_match_separate_fit(ratings, movies):
    user_id_expr = "CASE WHEN rating_id % 2 = 0 THEN 7 WHEN rating_id > 9 THEN user_id END AS user_id"
    df = ratings.selectExpr("* EXCEPT (user_id)", user_id_expr)
    assert skew.find_hot_keys(df, ["user_id"], 4).salts
    fit = fitting.fit_items_and_users(df, fitting.REGULARIZED, details=movies)
    actual = fit.own_residuals(df, fitting.REGULARIZED).filter("residual IS NOT NULL")
    columns = "rating_id", "genres", "residual"
    assert_same_rows(
        actual.select(*columns), fit.residuals(df, fitting.REGULARIZED).select(*columns)
    )


def test_predict_does_not_shuffle_genres_with_each_rating(spark, ratings):
    long_genres_expr = "array_join(transform(sequence(1, 40), i -> md5(string(i * 31 + id % 31))), '|')"
    movies = spark.range(200).selectExpr(
        "id AS item_id", f"{long_genres_expr} AS genres"
    )
    df = ratings.withColumn("user_id", ratings.rating_id)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    model = fitting.fit_full_model(df, movies)
    with recorded_stages(spark) as stages:
        assert (
            model.predict(df, movies).selectExpr("count(pred)").first()[0] == N_RATINGS
        )
    assert sum(stage.bytes_written for stage in stages) < 45 * N_RATINGS


def test_distinct_user_count_scales_tasks_with_row_count(
    spark, ratings, movies, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", N_RATINGS // 20)
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", N_RATINGS // 20)
    df = ratings.withColumn("user_id", ratings.rating_id)
    with recorded_stages(spark) as stages:
        trends = genre_year_trends(df, movies).collect()
    assert max(row.n_users for row in trends) == N_RATINGS
    assert any(stage.tasks == 20 and stage.rows_read == N_RATINGS for stage in stages)
    assert shuffle_ratio(stages) < 2.5


def test_compare_extensions_shuffles_training_rows_twice(spark, ratings, movies):
    with recorded_stages(spark) as stages:
        extensions.compare_extensions(
            ratings, ratings.filter("rating_id < 99"), movies
        ).collect()
    assert shuffle_ratio(stages) < 2.5


def test_genre_affinity_shuffles_ratings_twice(spark, ratings, movies):
    with recorded_stages(spark) as stages:
        assert len(extensions.genre_affinity(ratings, movies).collect()) == 400
    assert shuffle_ratio(stages) < 2.5


def test_compaction_shuffles_current_ratings_once(spark, ratings, tmp_path):
    df = ratings.withColumn("user_id", ratings.rating_id)
    current = merge.CurrentRatings(spark, str(tmp_path))
    current.start(df)
    current.upsert(
        df.filter("rating_id < 500").withColumnRenamed("rating_id", "event_id")
    )
    with recorded_stages(spark) as stages:
        current.compact()
    assert shuffle_ratio(stages) < 1.5
    expected = [("feed", 500), ("ratings", N_RATINGS - 500)]
    assert_same_rows(current.read().groupBy("origin").count(), expected)


def test_joint_fit_shuffles_ratings_twice_regardless_of_iteration_count(spark, ratings):
    with recorded_stages(spark) as stages:
        joint.fit_jointly(ratings, tolerance=1e-6)
    assert shuffle_ratio(stages) < 2.5


def test_small_files_do_not_inflate_per_item_partial_aggregates(spark, small_files_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    with recorded_stages(spark) as stages:
        assert modelling.fit_bias_model(spark, small_files_dir).collect()
    assert shuffle_ratio(stages) < 1.4


def test_learn_effect_weights_shuffles_user_effects_once(spark, ratings, movies):
    df = ratings.withColumn("user_id", ratings.rating_id)
    model = fitting.fit_full_model(df, movies, fitting.REGULARIZED)
    test = ratings.filter("rating_id < 200")
    validation = ratings.filter("rating_id % 200 = 1")
    with recorded_stages(spark) as stages:
        actual = regression.learn_effect_weights(
            model, test, validation, movies
        ).first()
    assert shuffle_ratio(stages) < 1.5
    terms = zip(actual[:5], ("1", "b_i", "b_u", "b_t", "b_g"), strict=True)
    weighted_sum = " + ".join(f"double('{weight}') * {term}" for weight, term in terms)
    rmse_exprs = [
        f"sqrt(avg(pow(rating - ({pred}), 2)))"
        for pred in ("pred", f"mu + {weighted_sum}")
    ]
    expected = (
        model.predict(validation, movies).selectExpr("count(*)", *rmse_exprs).first()
    )
    assert actual[5:] == pytest.approx(tuple(expected), abs=1e-9)


def test_best_model_materializes_little_beyond_ratings(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    with recorded_stages(spark) as stages:
        assert evaluation.best_model(spark, data_dir).collect()
    assert sum(stage.bytes_stored for stage in stages) < 7.5 * N_RATINGS


def test_small_files_do_not_inflate_unseen_key_shuffle(spark, small_files_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    with recorded_stages(spark) as stages:
        assert evaluation.model_leaderboard(spark, small_files_dir).collect()
    assert shuffle_ratio(stages) < 1.25


def test_holdout_rows_of_known_users_are_not_shuffled(spark, ratings):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    user_id_expr = "if(rating_id % 10 = 1, 1000 + rating_id, user_id) AS user_id"
    df = ratings.selectExpr("* EXCEPT (user_id)", user_id_expr)
    split = splits.nested_split(df, test_share=Fraction(1, 2))
    with recorded_stages(spark) as stages:
        test = split.test
    assert shuffle_ratio(stages) < 0.4
    expected = split.held_out.join(split.train, "user_id", "semi").join(
        split.train, "item_id", "semi"
    )
    assert_same_rows(test.select("rating_id"), expected.select("rating_id"))


def test_sparse_lookup_matches_regular_lookup(spark, ratings):
    df = ratings.filter("rating_id < 2000").selectExpr(
        "nullif(user_id, 3) AS user_id", "item_id"
    )
    lookups = {
        "user_id": spark.range(-90, 200, 3).selectExpr(
            "int(id) AS user_id", "id AS of_user"
        ),
        "item_id": spark.range(0, 900, 7).selectExpr("id AS item_id", "id AS of_film"),
    }
    assert not any(map(joins.fits_broadcast, lookups.values()))
    assert_same_rows(
        joins.sparse_lookup_each(df, lookups), joins.lookup_each(df, lookups)
    )
