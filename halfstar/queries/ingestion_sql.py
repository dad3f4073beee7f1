"""DuckDB SQL equivalents of the `ingestion` queries."""

from halfstar.queries.common_sql import (
    FACTS,
    ON_SCALE,
    RATING_TYPE,
    RELEASE_YEAR,
    WEEK,
    YEAR,
)

SCANNED_RATINGS = r"""
SELECT line_no AS rating_id, try_cast(f[1] AS BIGINT) AS user_id,
    try_cast(f[2] AS BIGINT) AS item_id, try_cast(f[3] AS DOUBLE) AS rating,
    try_cast(f[4] AS BIGINT) AS ts
FROM (SELECT line_no, [trim(x, ' ') FOR x IN string_split(raw_line, '::')] AS f FROM rating_lines)
WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{1,18}')
    AND regexp_full_match(f[2], '[0-9]{1,18}')
    AND (f[3] IN ('', 'NA') OR regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'))
    AND (f[4] IN ('', 'NA') OR regexp_full_match(f[4], '[0-9]{1,10}'))"""

SCANNED_ITEMS = """
SELECT line_no,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
        THEN try_cast(trim(f[1], ' ') AS BIGINT) END AS item_id,
    coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_no, string_split(raw_line, '::') AS f FROM movie_lines)"""

INGESTED_RATINGS = f"SELECT * EXCLUDE (rating_id) FROM ({SCANNED_RATINGS})"

INGESTED_CATALOGUE = f"SELECT * EXCLUDE (line_no) FROM ({SCANNED_ITEMS})"

_CATALOGUE_UPDATES = f"""
SELECT item_id, title, genres FROM ({SCANNED_ITEMS}) WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1"""

RATING_FACTS = f"""
SELECT parsed.*, title, genres, make_timestamp(ts * 1000000) AS rated_at, {YEAR} AS rating_year,
    {WEEK} AS week, {RELEASE_YEAR} AS release_year, {RATING_TYPE} AS rating_type
FROM ({SCANNED_RATINGS}) AS parsed LEFT JOIN ({_CATALOGUE_UPDATES}) USING (item_id)"""

QUALITY_AUDIT = f"""
WITH {FACTS}, flags AS (
    SELECT rating IS NULL AS null_rating, NOT {ON_SCALE} AS off_scale,
        {ON_SCALE} AND rating * 2 != floor(rating * 2) AS off_grid,
        ts IS NULL OR ts <= 0 AS no_time, NOT listed AS unlisted_item,
        listed AND release_year IS NULL AS no_release_year,
        listed AND coalesce(genres, '') = '' AS no_genres,
        ts > 0 AND rating_year < release_year AS before_release,
        rating_id > min(rating_id) OVER (PARTITION BY user_id, item_id) AS repeated_pair,
        rating_id > min(rating_id) OVER (PARTITION BY user_id, item_id, rating, ts) AS repeated_row
    FROM (SELECT *, item_id IN (SELECT item_id FROM movies) AS listed FROM facts)),
counts AS (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE n_failed)"""

UNMATCHED_FEED_RATINGS = """
SELECT event_id, user_id, item_id, rating, ts FROM rating_feed AS f
WHERE NOT EXISTS (
    SELECT 1 FROM ratings AS r WHERE r.user_id = f.user_id AND r.item_id = f.item_id
        AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts)"""

CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, ts, origin FROM (
    SELECT user_id, item_id, rating, ts, 'ratings' AS origin, rating_id AS id FROM ratings
    UNION ALL SELECT user_id, item_id, rating, ts, 'feed', event_id FROM rating_feed)
WHERE {ON_SCALE}
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, origin = 'feed' DESC, id DESC) = 1"""

MERGED_CATALOGUE = f"""
SELECT coalesce(e.item_id, m.item_id) AS item_id, coalesce(e.title, m.title) AS title,
    coalesce(e.genres, m.genres) AS genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted' WHEN e.item_id IS NULL THEN 'kept'
        WHEN e.title = m.title AND e.genres = m.genres THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM movies AS m FULL JOIN ({_CATALOGUE_UPDATES}) AS e ON m.item_id = e.item_id"""
