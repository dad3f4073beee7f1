"""DuckDB SQL equivalents of the `exploration` queries."""

from halfstar.queries.common_sql import (
    FACTS,
    HOLDOUT,
    ITEM_COUNTS,
    ON_SCALE,
    EXPLODED_GENRES,
    TAGS,
    VALID_RATINGS,
)


def _rank_by_frequency(column: str) -> str:
    return f"""
WITH {FACTS}
SELECT {column}, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST) AS position
FROM facts GROUP BY {column}"""


_SECTION_LABELS = {
    "all": "'all'",
    "item": "item_id",
    "user": "user_id",
    "rating_type": "rating_type",
    "rating_year": "rating_year",
    "release_year": "release_year",
    "week": "week",
    "genres": "genres",
    "genre": EXPLODED_GENRES,
}

_SECTIONS = " UNION ALL ".join(
    f"SELECT '{section}' AS section, CAST({label_expr} AS VARCHAR) AS label, rating FROM dev"
    for section, label_expr in _SECTION_LABELS.items()
)

EXPLORATION_REPORT = f"""
WITH {VALID_RATINGS}, {HOLDOUT}
SELECT section, label, count(*) AS n, avg(rating) AS mean_rating FROM ({_SECTIONS}) GROUP BY ALL"""

DATASET_OVERVIEW = f"""
WITH {FACTS}
SELECT count(*) AS n_rows, count(*) FILTER (rating = 0) AS n_zero,
    count(*) FILTER (rating = 3) AS n_three, count(DISTINCT item_id) AS n_items,
    count(DISTINCT user_id) AS n_users, avg(rating) FILTER ({ON_SCALE}) AS mean_rating,
    min(rating_year) AS first_rating_year, min(release_year) AS first_release_year
FROM facts"""

HEAD_ROWS = (
    "SELECT * FROM ratings LEFT JOIN movies USING (item_id) ORDER BY rating_id LIMIT 6"
)

RATING_DISTRIBUTION = _rank_by_frequency("rating")

RATINGS_BY_RELEASE_YEAR = _rank_by_frequency("release_year")

RATINGS_BY_RATING_YEAR = _rank_by_frequency("rating_year")

MOST_RATED_ITEMS = f"""
WITH {ITEM_COUNTS}
SELECT item_id, title, n, row_number() OVER (ORDER BY n DESC, item_id) AS position
FROM item_counts"""

FIRST_RATING_PER_ITEM = f"""
WITH {FACTS}
SELECT item_id, title, genres, rating_id, rating FROM facts WHERE release_year = 1915
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rating_id) = 1"""

TOP_ITEMS_OF_YEAR = f"""
WITH {ITEM_COUNTS}
SELECT item_id, title, n, rank() OVER (ORDER BY n DESC) AS n_rank
FROM item_counts WHERE release_year = 1995"""

ITEM_RATING_RATE = f"""
WITH {VALID_RATINGS}
SELECT item_id, title, count(*) AS n, 2018 - release_year AS years, avg(rating) AS mean_rating,
    count(*) / nullif(2018 - release_year, 0) AS rate
FROM used WHERE release_year >= 1993 GROUP BY item_id, title, release_year"""

TOP_ITEMS_BY_RATE = f"""
SELECT *, rank() OVER (ORDER BY rate DESC) AS rate_rank FROM ({ITEM_RATING_RATE})
WHERE rate IS NOT NULL QUALIFY rate_rank <= 25"""

WEEKLY_MEAN_RATING = f"""
WITH {VALID_RATINGS} SELECT week, count(*) AS n, avg(rating) AS mean_rating FROM used GROUP BY week"""

GENRE_MATCH_COUNTS = f"""
WITH {FACTS}
SELECT pattern, (SELECT count(*) FROM facts WHERE contains(genres, pattern)) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) AS patterns(pattern)"""

GENRE_COUNTS = f"""
WITH {FACTS} SELECT genre, count(*) AS n FROM (SELECT {EXPLODED_GENRES} AS genre FROM facts) GROUP BY ALL"""

TOP_GENRES = f"""
SELECT *, rank() OVER (ORDER BY n DESC) AS n_rank FROM ({GENRE_COUNTS}) QUALIFY n_rank <= 10"""

GENRE_SHARE = f"""
SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total, n / sum(n) OVER () AS share,
    rank() OVER (ORDER BY n DESC) AS n_rank
FROM ({GENRE_COUNTS})"""

GENRE_COMBO_INTERVALS = f"""
WITH {VALID_RATINGS}
SELECT *, mean_rating - 2 * se AS lo, mean_rating + 2 * se AS hi,
    row_number() OVER (ORDER BY round(mean_rating, 9), genres NULLS LAST) AS position
FROM (
    SELECT genres, count(*) AS n, avg(rating) AS mean_rating,
        stddev_samp(rating) / sqrt(count(*)) AS se
    FROM used GROUP BY genres HAVING count(*) >= 1000)"""

TOP_ITEMS_PER_GENRE = f"""
WITH {ITEM_COUNTS}, {TAGS}
SELECT genre, item_id, title, n, rank() OVER (PARTITION BY genre ORDER BY n DESC) AS n_rank
FROM item_counts JOIN tags USING (item_id) QUALIFY n_rank <= 10"""

GENRE_YEAR_TRENDS = f"""
WITH {VALID_RATINGS}, {TAGS}
SELECT genre, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, count(*) / sum(count(*)) OVER (PARTITION BY rating_year) AS share
FROM used JOIN tags USING (item_id) WHERE ts IS NOT NULL GROUP BY genre, rating_year"""

USER_MEAN_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating,
    (SELECT avg(rating) FROM used) AS global_mean
FROM used GROUP BY user_id"""

ACTIVE_USER_MEANS = (
    f"SELECT user_id, n, mean_rating FROM ({USER_MEAN_RATINGS}) WHERE n >= 100"
)

ACTIVE_USER_RATINGS = """
SELECT rating_id, user_id, item_id, rating, count(*) OVER (PARTITION BY user_id) AS user_n,
    count(*) OVER (PARTITION BY item_id) AS item_n
FROM ratings QUALIFY user_n >= 100"""

EXACT_AUDIENCE_COUNTS = f"""
WITH {FACTS}, {TAGS}
SELECT genre, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items
FROM facts JOIN tags USING (item_id) GROUP BY GROUPING SETS ((genre, rating_year), (genre))
HAVING rating_year IS NOT NULL OR grouping(rating_year) = 1"""
