"""DuckDB SQL reference implementations of the queries in `basics`."""

from halfstar.queries.common_sql import (
    FACTS,
    HOLDOUT,
    ITEM_COUNTS,
    EXPLODED_GENRES,
    RATING_TYPE,
    RELEASE_YEAR,
    VALID_RATINGS,
    WEEK,
    YEAR,
    plain_model,
    shrunk_model,
    with_four_effects,
)

_RATING_COLUMNS = "rating_id, user_id, item_id, rating, ts"

RATING_TRIPLES = "SELECT user_id, item_id, rating AS stars FROM ratings"

RATINGS_WITH_FILMS = "SELECT * FROM ratings LEFT JOIN movies USING (item_id)"

ENRICHED_RATINGS = f"""
WITH {FACTS}
SELECT {_RATING_COLUMNS}, title, genres, make_timestamp(ts * 1000000) AS rated_at, rating_year, week,
    release_year, rating_type, rating_year - release_year AS age
FROM facts"""

RATINGS_OF_RECENT_FILMS = (
    f"WITH {FACTS} SELECT {_RATING_COLUMNS} FROM facts WHERE release_year > 1970"
)

RATINGS_OF_POPULAR_FILMS = """
SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM ratings QUALIFY n >= 100"""

VALIDATION_RATINGS = (
    f"WITH {VALID_RATINGS}, {HOLDOUT} SELECT {_RATING_COLUMNS} FROM validation"
)

CENTRED_RATINGS = f"""
WITH {VALID_RATINGS} SELECT rating_id, rating, rating - avg(rating) OVER () AS centred FROM used"""

FITTED_RATINGS = f"""
WITH {VALID_RATINGS}, {plain_model("used")}
SELECT rating_id, rating, b_i, b_u, b_t, b_g, pred FROM {with_four_effects("used", "plain")}"""

STORED_AND_DELIVERED_RATINGS = """
SELECT user_id, item_id, rating, ts FROM ratings
UNION ALL SELECT user_id, item_id, rating, ts FROM rating_feed"""

EVENTS_WITH_KNOWN_KEYS = """
SELECT * EXCLUDE (received_at) FROM rating_feed
WHERE item_id IN (SELECT item_id FROM ratings) AND user_id IN (SELECT user_id FROM ratings)"""

RATINGS_NOT_IN_FEED = """
SELECT * FROM ratings AS r
WHERE NOT EXISTS (
    SELECT 1 FROM rating_feed AS f WHERE r.user_id = f.user_id AND r.item_id = f.item_id
        AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts)"""

SPLIT_SIZES = f"""
WITH {VALID_RATINGS}, {HOLDOUT}
SELECT (SELECT count(*) FROM dev) AS n_dev, (SELECT count(*) FROM validation) AS n_validation,
    (SELECT count(*) FROM used) AS n_rows, 5 AS n_columns"""

ZERO_AND_THREE_STAR_COUNTS = """
SELECT count(*) FILTER (rating = 0) AS n_zero, count(*) FILTER (rating = 3) AS n_three
FROM ratings"""

DISTINCT_FILMS_AND_USERS = """
SELECT count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users FROM ratings"""

EARLIEST_YEARS = f"""
WITH {FACTS}
SELECT 'first_release' AS name, min(release_year) AS year FROM facts
UNION ALL SELECT 'first_rating', min(rating_year) FROM facts"""

MEAN_RATING = f"WITH {VALID_RATINGS} SELECT avg(rating) AS mean_rating FROM used"

SPREAD_AROUND_MEANS = f"""
WITH {VALID_RATINGS}, means AS (
    SELECT rating, avg(rating) OVER () AS overall, avg(rating) OVER (PARTITION BY item_id) AS film,
        avg(rating) OVER (PARTITION BY user_id) AS person
    FROM used)
SELECT 'global mean' AS method, sqrt(avg((rating - overall) ** 2)) AS rmse FROM means
UNION ALL SELECT 'film mean', sqrt(avg((rating - film) ** 2)) FROM means
UNION ALL SELECT 'user mean', sqrt(avg((rating - person) ** 2)) FROM means"""

RATING_VALUE_SHARES = f"""
WITH {VALID_RATINGS}
SELECT rating, count(*) AS n, (SELECT count(*) FROM used) AS total,
    count(*) / (SELECT count(*) FROM used) AS share
FROM used GROUP BY rating"""

YEARLY_TYPE_COUNTS = f"""
WITH {FACTS} SELECT rating_year, rating_type, count(*) AS n FROM facts GROUP BY ALL"""

RATINGS_WITH_YEAR_COUNT = f"""
WITH {FACTS}
SELECT rating_id, rating_year, count(*) OVER (PARTITION BY rating_year) AS n FROM facts"""

ITEM_MEAN_RATINGS = f"""
WITH {VALID_RATINGS} SELECT item_id, avg(rating) AS mean_rating FROM used GROUP BY item_id"""

ITEM_STANDARD_ERRORS = f"""
WITH {VALID_RATINGS}
SELECT item_id, count(*) AS n, stddev_samp(rating) AS sd, sqrt(var_samp(rating) / count(*)) AS se
FROM used GROUP BY item_id"""

LOWEST_RATED_ITEM = f"{ITEM_MEAN_RATINGS} ORDER BY mean_rating, item_id LIMIT 1"

ITEM_RESIDUAL_SUMS = f"""
WITH {VALID_RATINGS}
SELECT item_id, sum(rating - (SELECT avg(rating) FROM used)) AS residual_sum, count(*) AS n
FROM used GROUP BY item_id"""

TITLED_ITEM_EFFECTS = f"""
WITH {VALID_RATINGS}, {shrunk_model("used")}
SELECT item_id, b_i, item_n AS n, title, genres
FROM shrunk_items LEFT JOIN movies USING (item_id)"""

USER_SHRINKAGE_COMPARISON = f"""
WITH {VALID_RATINGS}, {plain_model("used")}, {shrunk_model("used")}
SELECT user_id, p.b_u AS original, s.b_u AS regularized, p.user_n AS n
FROM plain_users AS p JOIN shrunk_users AS s USING (user_id)"""

ITEM_ACTIVITY_SCALES = """
SELECT item_id, count(*) AS n, sqrt(count(*)) AS sqrt_n, log10(count(*)) AS log10_n
FROM ratings GROUP BY item_id"""

RATED_TITLES = f"WITH {FACTS} SELECT DISTINCT item_id, title FROM facts"

TOP_ITEMS_PER_RELEASE_YEAR = f"""
WITH {ITEM_COUNTS}
SELECT release_year, item_id, title, n,
    rank() OVER (PARTITION BY release_year ORDER BY n DESC) AS n_rank
FROM item_counts QUALIFY n_rank <= 10"""

FIRST_RATERS = """
SELECT item_id, user_id FROM ratings
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rating_id) = 1"""

FIRST_RATING_PER_USER = """
SELECT * FROM ratings WHERE rating_id IN (SELECT min(rating_id) FROM ratings GROUP BY user_id)"""

USERS_BY_ACTIVITY = """
SELECT user_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, user_id) AS position
FROM ratings GROUP BY user_id"""

MOST_ACTIVE_USERS = (
    f"SELECT position, user_id, n FROM ({USERS_BY_ACTIVITY}) WHERE position <= 10"
)

COMMON_GENRE_COMBINATIONS = f"""
WITH {FACTS} SELECT genres, count(*) AS n FROM facts GROUP BY genres HAVING count(*) >= 1000"""

COMBINATIONS_BY_POPULARITY = f"""
WITH {ITEM_COUNTS}
SELECT genres, avg(n) AS mean,
    row_number() OVER (ORDER BY round(avg(n), 9), genres NULLS LAST) AS position
FROM item_counts GROUP BY genres"""

FILM_RELEASE_YEARS = (
    f"SELECT item_id, title, {RELEASE_YEAR} AS release_year FROM movies"
)

FILM_GENRES = f"SELECT item_id, {EXPLODED_GENRES} AS genre FROM movies"

DRAMA_FILMS = "SELECT * FROM movies WHERE contains(genres, 'Drama')"

RATING_TIMESTAMPS = (
    "SELECT rating_id, make_timestamp(ts * 1000000) AS rated_at FROM ratings"
)

RATING_YEARS = f"SELECT rating_id, {YEAR} AS rating_year FROM ratings"

RATING_WEEKS = f"SELECT rating_id, {WEEK} AS week FROM ratings"

RATING_TYPES = f"SELECT rating_id, {RATING_TYPE} AS rating_type FROM ratings"

TAB_SEPARATED_LINES = (
    "SELECT line_no, replace(raw_line, '::', chr(9)) AS line FROM rating_lines"
)

CATALOGUE_FIELDS = """
SELECT line_no, f[1] AS id_text, coalesce(f[2], '') AS title,
    coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_no, string_split(raw_line, '::') AS f FROM movie_lines)"""

PARTIALLY_PARSED_RATINGS = r"""
SELECT line_no, try_cast(regexp_extract(f[1], '^[0-9]{1,18}$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(f[2], '^[0-9]{1,18}$') AS BIGINT) AS item_id,
    try_cast(regexp_extract(f[3], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rating,
    try_cast(regexp_extract(f[4], '^[0-9]{1,10}$') AS BIGINT) AS ts
FROM (
    SELECT line_no, [trim(x, ' ') FOR x IN string_split(raw_line, '::')] AS f FROM rating_lines)"""
