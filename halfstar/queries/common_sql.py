"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries."""

ON_SCALE = "rating BETWEEN 0.5 AND 5"
YEAR = "year(make_timestamp(ts * 1000000))"
RATING_TYPE = """CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole_rating'
    WHEN rating IS NOT NULL THEN 'half_rating' END"""
RELEASE_YEAR = r"try_cast(regexp_extract(title, '(?s)([0-9]{4}).\z', 1) AS INTEGER)"

# Round to the nearest Sunday; the 259200-second offset is Sunday, 1970-01-04.
WEEK = "CAST(259200 + 604800 * floor((ts - 259200) / 604800 + 0.5) AS BIGINT)"

FACTS = f"""facts AS MATERIALIZED (
    SELECT ratings.*, title, genres, {YEAR} AS rating_year, {WEEK} AS week,
        {RELEASE_YEAR} AS release_year, {RATING_TYPE} AS rating_type
    FROM ratings LEFT JOIN movies USING (item_id))"""

VALID_RATINGS = f"{FACTS}, used AS MATERIALIZED (SELECT * FROM facts WHERE {ON_SCALE})"

ITEM_COUNTS = f"""{FACTS}, item_counts AS (
    SELECT item_id, title, genres, release_year, count(*) AS n FROM facts GROUP BY ALL)"""

TAGS = """tags AS (
    SELECT DISTINCT * FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre != '')"""

EXPLODED_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"

EVENTS = f"events AS (SELECT DISTINCT * FROM rating_feed WHERE {ON_SCALE})"

RMSE = "sqrt(avg((rating - pred) ** 2))"

ERROR_SUMMARY = f"""count(*) AS n, count(*) - count(pred) AS n_missing,
    CASE WHEN count(*) = count(pred) THEN {RMSE} END AS rmse, {RMSE} AS rmse_scored"""


def stratified_sample_cte(
    name: str, source: str, sample_denominator: int, salt: str
) -> str:
    """Build the CTE `name`, which adds `stratum`, `held` and `known` columns to `source`."""
    return f"""{name}_strata AS (
    SELECT {source}.*,
        CAST(rating > q[2] AND q[2] > q[1] AS INTEGER)
        + CAST(rating > q[3] AND q[3] > q[2] AS INTEGER)
        + CAST(rating > q[4] AND q[4] > q[3] AS INTEGER) AS stratum
    FROM {source}, (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM {source})),
{name}_held AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY stratum ORDER BY md5('{salt}' || rating_id), rating_id)
        <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_denominator}) AS held
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *, held
        AND user_id IN (SELECT user_id FROM {name}_held WHERE NOT held)
        AND item_id IN (SELECT item_id FROM {name}_held WHERE NOT held) AS known
    FROM {name}_held)"""


# HOLDOUT and NESTED require a preceding CTE named `used`.
HOLDOUT = f"""{stratified_sample_cte("first_draw", "used", 10, "1:outer:")},
validation AS (SELECT * EXCLUDE (stratum, held, known) FROM first_draw WHERE known),
dev AS MATERIALIZED (SELECT * EXCLUDE (stratum, held, known) FROM first_draw WHERE NOT known)"""

NESTED = f"""{HOLDOUT}, {stratified_sample_cte("second_draw", "dev", 5, "1:inner:")},
train AS MATERIALIZED (SELECT * EXCLUDE (stratum, held, known) FROM second_draw WHERE NOT held),
test AS MATERIALIZED (SELECT * EXCLUDE (stratum, held, known) FROM second_draw WHERE known)"""

SPLIT = f"{VALID_RATINGS}, {NESTED}"


def item_user_model(
    name: str,
    source: str,
    item_lam: float | str,
    user_lam: float | str,
    mean_of: str | None = None,
) -> str:
    """Build CTEs `<name>_mu`, `<name>_items` (`b_i`) and `<name>_users` (`b_u`) from `source`."""
    return f"""{name}_mu AS (SELECT avg(rating) AS mu, count(*) AS mu_n FROM {mean_of or source}),
{name}_items AS MATERIALIZED (
    SELECT item_id, sum(rating - mu) / (count(*) + {item_lam}) AS b_i, count(*) AS item_n
    FROM {source}, {name}_mu GROUP BY item_id),
{name}_users AS MATERIALIZED (
    SELECT user_id, sum(rating - mu - b_i) / (count(*) + {user_lam}) AS b_u, count(*) AS user_n
    FROM {source} JOIN {name}_items USING (item_id), {name}_mu GROUP BY user_id)"""


def shrunk_model(source: str) -> str:
    """Build the CTEs for the regularized model `shrunk`, using the default penalties."""
    return item_user_model("shrunk", source, 2.5, 5)


def with_effects(rows: str, model: str) -> str:
    """Build a subquery that joins `mu`, `b_i` and `b_u` from `model` onto `rows`."""
    return f"""(SELECT * FROM {rows} LEFT JOIN {model}_items USING (item_id)
        LEFT JOIN {model}_users USING (user_id), {model}_mu)"""


def plain_model(source: str) -> str:
    """Build CTEs for the unregularized model `plain`, `weeks` (`b_t`) and `combinations` (`b_g`)."""
    return f"""{item_user_model("plain", source, 0, 0)},
weeks AS MATERIALIZED (
    SELECT week AS week_key, avg(rating - mu - b_i - b_u) AS b_t, count(*) AS week_n
    FROM {with_effects(source, "plain")} GROUP BY week),
combinations AS MATERIALIZED (
    SELECT genres AS genres_key, avg(rating - mu - b_i - b_u - b_t) AS b_g, count(*) AS genres_n
    FROM {with_effects(source, "plain")} JOIN weeks ON week IS NOT DISTINCT FROM week_key
    GROUP BY genres)"""


def with_four_effects(rows: str, model: str) -> str:
    """Extend `with_effects` with unregularized `b_t` and `b_g`, and sum all terms into `pred`."""
    return f"""(SELECT *, mu + b_i + b_u + b_t + b_g AS pred FROM {with_effects(rows, model)}
        LEFT JOIN weeks ON week IS NOT DISTINCT FROM week_key
        LEFT JOIN combinations ON genres IS NOT DISTINCT FROM genres_key)"""


def estimates(model: str) -> str:
    """Build a query that unions the global mean, item effects and user effects of `model`."""
    return f"""SELECT 'mu' AS effect, 'all' AS effect_key, mu AS estimate, mu_n AS n FROM {model}_mu
    UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), b_i, item_n FROM {model}_items
    UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b_u, user_n FROM {model}_users"""


def is_best(tie_breaker: str) -> str:
    """Build the `is_best` flag for the lowest `rmse`, ordering ties by `tie_breaker`."""
    order_by = f"round(rmse, 12) NULLS LAST, {tie_breaker}"
    return (
        f"rmse IS NOT NULL AND row_number() OVER (ORDER BY {order_by}) = 1 AS is_best"
    )


# Prediction over `with_effects` rows; the effect of an unseen item or user defaults to zero.
COLD_START_PREDICTION = "mu + coalesce(b_i, 0) + coalesce(b_u, 0)"
COLD_START_COUNT = "count(*) FILTER (b_i IS NULL OR b_u IS NULL)"
