"""DuckDB SQL for the results of the `streams` queries once all available data is processed."""

from halfstar.queries.common_sql import (
    COLD_START_PREDICTION,
    EVENTS,
    COLD_START_COUNT,
    RATING_TYPE,
    RMSE,
    VALID_RATINGS,
    WEEK,
    shrunk_model,
    with_effects,
)

FEED_FACTS = f"""
WITH {EVENTS}
SELECT event_id, user_id, item_id, rating, ts, title, genres, {WEEK} AS week,
    {RATING_TYPE} AS rating_type
FROM events LEFT JOIN movies USING (item_id)"""

WEEKLY_MEANS = f"""
WITH {EVENTS}
SELECT {WEEK} AS week, count(*) AS n, avg(rating) AS mean_rating,
    count(*) FILTER (floor(epoch_us(received_at) / 1000000) - ts > 86400) AS n_late
FROM events GROUP BY ALL"""

WEEKLY_CHART = f"""
WITH {EVENTS}, counts AS (
    SELECT {WEEK} AS week, item_id, count(*) AS n, avg(rating) AS mean_rating
    FROM events WHERE ts IS NOT NULL GROUP BY ALL)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY n DESC, item_id) AS position, item_id,
    title, n, mean_rating
FROM counts LEFT JOIN movies USING (item_id) QUALIFY position <= 10"""

CURRENT_ITEM_EFFECTS = f"""
WITH {VALID_RATINGS}, {EVENTS},
counted AS (SELECT item_id, rating FROM used UNION ALL SELECT item_id, rating FROM events)
SELECT item_id, count(*) AS n, mu, sum(rating - mu) / (count(*) + 2.5) AS b_i
FROM counted, (SELECT avg(rating) AS mu FROM counted) GROUP BY item_id, mu"""

DAILY_MODEL_ERROR = f"""
WITH {VALID_RATINGS}, {EVENTS}, {shrunk_model("used")}
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS n,
    {COLD_START_COUNT} AS n_cold, avg(rating - pred) AS mean_error, {RMSE} AS rmse
FROM (SELECT *, {COLD_START_PREDICTION} AS pred FROM {with_effects("events", "shrunk")}) GROUP BY ALL"""

REQUEST_OUTCOMES = f"""
WITH {VALID_RATINGS}, {EVENTS}, {shrunk_model("used")}
SELECT request_id, event_id, e.ts - r.ts AS wait_seconds, rating, {COLD_START_PREDICTION} AS pred
FROM score_requests AS r JOIN {with_effects("events", "shrunk")} AS e USING (user_id, item_id)
WHERE e.ts - r.ts BETWEEN 0 AND 604800"""
