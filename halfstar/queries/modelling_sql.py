"""DuckDB SQL equivalents of the `modelling` queries."""

from halfstar.queries.common_sql import (
    COLD_START_PREDICTION,
    EVENTS,
    TAGS,
    VALID_RATINGS,
    WEEK,
    estimates,
    item_user_model,
    plain_model,
    shrunk_model,
    with_effects,
    with_four_effects,
)

_PLAIN = f"{VALID_RATINGS}, {plain_model('used')}"
_SHRUNK = f"{VALID_RATINGS}, {shrunk_model('used')}"


def _extreme_effects(penalty: float) -> str:
    return f"""
WITH {VALID_RATINGS}, {item_user_model("fitted", "used", penalty, 0)}
SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY sign * round(b_i, 9), item_id) AS position,
    item_id, title, b_i, item_n AS n
FROM fitted_items LEFT JOIN movies USING (item_id),
    (VALUES ('top', -1), ('bottom', 1)) AS sides(side, sign)
QUALIFY position <= 10"""


def _backfit(iterations: int) -> str:
    """Build the backfitting query. Each step updates one effect using a window over its key."""
    terms = {
        "item": ("item_id", "b_i", 2.5),
        "user": ("user_id", "b_u", 5),
        "week": ("week", "b_t", 0),
        "genres": ("genres", "b_g", 0),
    }
    steps = [
        f"""step_{i + 1} AS MATERIALIZED (
    SELECT * REPLACE (
        sum(y - b_i - b_u - b_t - b_g + {effect}) OVER same / (count(*) OVER same + {penalty})
        AS {effect})
    FROM step_{i} WINDOW same AS (PARTITION BY {key}))"""
        for i, (key, effect, penalty) in enumerate(list(terms.values()) * iterations)
    ]
    effect_queries = [
        f"""SELECT '{name}' AS effect, CAST({key} AS VARCHAR) AS effect_key,
    min({effect}) AS estimate, count(*) AS n FROM step_{len(steps)} GROUP BY {key}"""
        for name, (key, effect, _) in terms.items()
    ]
    return f"""
WITH {VALID_RATINGS}, step_0 AS (
    SELECT item_id, user_id, week, genres, rating - avg(rating) OVER () AS y,
        0 AS b_i, 0 AS b_u, 0 AS b_t, 0 AS b_g
    FROM used),
{", ".join(steps)}
{" UNION ALL ".join(effect_queries)}"""


GLOBAL_MEAN_MODEL = (
    f"WITH {VALID_RATINGS} SELECT avg(rating) AS mu, count(*) AS n FROM used"
)

ITEM_EFFECTS = f"WITH {_PLAIN} SELECT item_id, b_i, item_n AS n FROM plain_items"

USER_EFFECTS = f"WITH {_PLAIN} SELECT user_id, b_u, user_n AS n FROM plain_users"

WEEK_EFFECTS = f"WITH {_PLAIN} SELECT week_key AS week, b_t, week_n AS n FROM weeks"

GENRES_EFFECTS = (
    f"WITH {_PLAIN} SELECT genres_key AS genres, b_g, genres_n AS n FROM combinations"
)

SHRUNK_ITEM_EFFECTS = (
    f"WITH {_SHRUNK} SELECT item_id, b_i, item_n AS n FROM shrunk_items"
)

SHRUNK_USER_EFFECTS = (
    f"WITH {_SHRUNK} SELECT user_id, b_u, user_n AS n FROM shrunk_users"
)

BIAS_MODEL = f"""
WITH {_PLAIN} {estimates("plain")}
UNION ALL SELECT 'week', CAST(week_key AS VARCHAR), b_t, week_n FROM weeks
UNION ALL SELECT 'genres', genres_key, b_g, genres_n FROM combinations"""

REGULARIZED_MODEL = f"WITH {_SHRUNK} {estimates('shrunk')}"

REFRESHED_MODEL = f"""
WITH {_SHRUNK}, {EVENTS}, together AS (
    SELECT user_id, item_id, rating FROM used
    UNION ALL SELECT user_id, item_id, rating FROM events),
{item_user_model("refreshed", "together", 2.5, 5)}
SELECT effect, effect_key, earlier.estimate AS old_estimate, later.estimate, later.n
FROM ({estimates("refreshed")}) AS later
LEFT JOIN ({estimates("shrunk")}) AS earlier USING (effect, effect_key)"""

REQUEST_PREDICTIONS = f"""
WITH {_PLAIN}, {shrunk_model("used")}, requests AS (
    SELECT *, {WEEK} AS week FROM score_requests LEFT JOIN movies USING (item_id))
SELECT request_id, {COLD_START_PREDICTION} + coalesce(b_t, 0) + coalesce(b_g, 0) AS pred,
    4 - list_count([b_i, b_u, b_t, b_g]) AS n_unknown
FROM {with_four_effects("requests", "shrunk")}"""

EXTREME_ITEM_EFFECTS = _extreme_effects(0)

TOP_EFFECTS_WITH_SUPPORT = (
    f"SELECT * EXCLUDE (side) FROM ({_extreme_effects(0)}) WHERE side = 'top'"
)

EXTREME_REGULARIZED_EFFECTS = _extreme_effects(5)

SHRINKAGE_COMPARISON = f"""
WITH {VALID_RATINGS}
SELECT item_id, avg(y) AS original, sum(y) / (count(*) + 5) AS regularized, count(*) AS n,
    sqrt(count(*)) AS sqrt_n
FROM (SELECT item_id, rating - avg(rating) OVER () AS y FROM used) GROUP BY item_id"""

SHRINKAGE_PATH = f"""
SELECT lam, avg(abs(original) * n / (n + lam)) AS mean_size,
    max(abs(original) * n / (n + lam)) AS max_size
FROM ({SHRINKAGE_COMPARISON}), (SELECT range / 4 AS lam FROM range(41)) GROUP BY lam"""

SINGLE_GENRE_EFFECTS = f"""
WITH {_PLAIN}, {TAGS}
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items,
    avg(rating - mu - b_i - b_u - b_t) AS b_tag
FROM {with_four_effects("used", "plain")} JOIN tags USING (item_id) GROUP BY genre"""

AGE_EFFECTS = f"""
WITH {_PLAIN}
SELECT rating_year - release_year AS age, count(*) AS n, avg(rating - pred) AS b_age
FROM {with_four_effects("used", "plain")} GROUP BY ALL"""

USER_GENRE_AFFINITY = f"""
WITH {_SHRUNK}, {TAGS}
SELECT user_id, genre, count(*) AS n, sum(rating - mu - b_i - b_u) / (count(*) + 5) AS affinity
FROM {with_effects("used", "shrunk")} JOIN tags USING (item_id) GROUP BY user_id, genre"""

BACKFITTED_MODEL = _backfit(5)
