"""DuckDB SQL equivalents of the `evaluation` queries."""

from halfstar.queries.common_sql import (
    COLD_START_PREDICTION,
    ERROR_SUMMARY,
    COLD_START_COUNT,
    NESTED,
    ON_SCALE,
    RMSE,
    SPLIT,
    TAGS,
    VALID_RATINGS,
    is_best,
    item_user_model,
    plain_model,
    shrunk_model,
    with_effects,
    with_four_effects,
)
from halfstar.queries.ingestion_sql import RATING_FACTS

_MODELS = f"""{plain_model("train")}, {shrunk_model("train")},
{item_user_model("untuned", "train", 5, 5)}"""

# One (description, item/user model name, prediction expression) tuple per leaderboard step.
_STEPS = (
    ("mean", "plain", "mu"),
    ("mean + film", "plain", "mu + b_i"),
    ("mean + film + user", "plain", "mu + b_i + b_u"),
    ("mean + film + user + week", "plain", "mu + b_i + b_u + b_t"),
    ("mean + film + user + week + genres", "plain", "pred"),
    ("mean + shrunk film, untuned", "untuned", "mu + b_i"),
    ("mean + shrunk film", "shrunk", "mu + b_i"),
    ("mean + shrunk film + shrunk user", "shrunk", "mu + b_i + b_u"),
    ("mean + shrunk film + shrunk user + week", "shrunk", "mu + b_i + b_u + b_t"),
    ("mean + shrunk film + shrunk user + week + genres", "shrunk", "pred"),
)

_STEP_ERRORS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{method}' AS method, {ERROR_SUMMARY}
    FROM (SELECT rating, {prediction_expr} AS pred FROM {with_four_effects("test", model)})"""
    for step, (method, model, prediction_expr) in enumerate(_STEPS, 1)
)

_FINAL = item_user_model("final", "dev", 2.5, 5, mean_of="train")
_VALIDATION_PREDICTIONS = with_four_effects("validation", "final")
_PREDICTION_COLUMNS = "rating_id, rating, mu, b_i, b_u, b_t, b_g, pred"

_ITEM_SWEEP = """centred AS (SELECT avg(rating) AS mu FROM train),
fine AS (SELECT range / 4 AS lam FROM range(41)),
swept_items AS MATERIALIZED (
    SELECT lam, item_id, mu + sum(rating - mu) / (count(*) + lam) AS item_pred
    FROM train, centred, fine GROUP BY lam, item_id, mu),
item_sweep AS (
    SELECT lam, sqrt(avg((rating - item_pred) ** 2)) AS rmse
    FROM fine LEFT JOIN (SELECT * FROM test JOIN swept_items USING (item_id)) USING (lam)
    GROUP BY lam)"""


def _pair_sweep(pairs_sql: str) -> str:
    """Build the CTE `pair_sweep` with the test RMSE for each (`lam`, `user_lam`) in `pairs_sql`."""
    return f"""{_ITEM_SWEEP}, pairs AS ({pairs_sql}),
swept_users AS MATERIALIZED (
    SELECT lam, user_id, sum(rating - item_pred) AS total, count(*) AS n
    FROM train JOIN swept_items USING (item_id) WHERE lam IN (SELECT lam FROM pairs) GROUP BY ALL),
pair_sweep AS (
    SELECT lam, user_lam, sqrt(avg((rating - item_pred - total / (n + user_lam)) ** 2)) AS rmse
    FROM pairs LEFT JOIN (
        SELECT * FROM test JOIN swept_items USING (item_id) JOIN swept_users USING (lam, user_id))
    USING (lam) GROUP BY ALL)"""


def _out_of_sample_errors(ratings_sql: str, comparison_op: str) -> str:
    """Build the CTE `replayed` with the out-of-sample RMSE for each `part` in `ratings_sql`.

    Each model is trained on the rows where `part <comparison_op> <evaluated part>` is true.
    """
    return f"""parted AS MATERIALIZED ({ratings_sql}),
fitted AS MATERIALIZED (
    SELECT trial AS part, user_id, item_id, rating, avg(rating) OVER (PARTITION BY trial) AS mu
    FROM parted JOIN (SELECT DISTINCT part AS trial FROM parted) ON part {comparison_op} trial),
means AS (SELECT part, min(mu) AS mu, count(*) AS n_train FROM fitted GROUP BY part),
items AS (
    SELECT part, item_id, sum(rating - mu) / (count(*) + 2.5) AS b_i FROM fitted GROUP BY ALL),
users AS (
    SELECT part, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM fitted JOIN items USING (part, item_id) GROUP BY ALL),
replayed AS (
    SELECT part, n_train, count(*) AS n, {COLD_START_COUNT} AS n_cold, {RMSE} AS rmse
    FROM (
        SELECT *, {COLD_START_PREDICTION} AS pred FROM parted LEFT JOIN means USING (part)
        LEFT JOIN items USING (part, item_id) LEFT JOIN users USING (part, user_id))
    GROUP BY ALL)"""


_SHARED_SWEEP = _pair_sweep(
    "SELECT range / 1 AS lam, range / 1 AS user_lam FROM range(11)"
)

MODEL_LEADERBOARD = (
    f"WITH {SPLIT}, {_MODELS} SELECT *, {is_best('step')} FROM ({_STEP_ERRORS})"
)

BEST_MODEL = f"SELECT step, method, rmse FROM ({MODEL_LEADERBOARD}) WHERE is_best"

ITEM_USER_RMSE = (
    f"SELECT n, n_missing, rmse, rmse_scored FROM ({MODEL_LEADERBOARD}) WHERE step = 3"
)

STUDY_ERRORS = f"""
WITH used AS MATERIALIZED (SELECT * FROM ({RATING_FACTS}) WHERE {ON_SCALE}),
{NESTED}, {_MODELS}, {_FINAL}
SELECT step, 'test' AS scored_on, n, n_missing, rmse, rmse_scored FROM ({_STEP_ERRORS})
UNION ALL SELECT 11, 'validation', {ERROR_SUMMARY} FROM {_VALIDATION_PREDICTIONS}"""

TEST_PREDICTIONS = f"""
WITH {SPLIT}, {_MODELS}
SELECT rating_id, plain.rating, plain.pred AS pred_plain, mixed.pred AS pred_mixed
FROM {with_four_effects("test", "plain")} AS plain
JOIN {with_four_effects("test", "shrunk")} AS mixed USING (rating_id)"""

MIXED_PREDICTIONS = f"""
WITH {SPLIT}, {_MODELS} SELECT {_PREDICTION_COLUMNS} FROM {with_four_effects("test", "shrunk")}"""

FINAL_PREDICTIONS = f"WITH {SPLIT}, {_MODELS}, {_FINAL} SELECT {_PREDICTION_COLUMNS} FROM {_VALIDATION_PREDICTIONS}"

FINAL_VALIDATION_RMSE = f"SELECT {ERROR_SUMMARY} FROM ({FINAL_PREDICTIONS})"

ITEM_PENALTY_SWEEP = (
    f"WITH {SPLIT}, {_ITEM_SWEEP} SELECT *, {is_best('lam')} FROM item_sweep"
)

BEST_ITEM_PENALTY = f"SELECT lam, rmse FROM ({ITEM_PENALTY_SWEEP}) WHERE is_best"

SHARED_PENALTY_SWEEP = f"""
WITH {SPLIT}, {_SHARED_SWEEP} SELECT lam, rmse, {is_best("lam")} FROM pair_sweep"""

PENALTY_PAIR_SWEEP = f"""
WITH {SPLIT}, {_pair_sweep("SELECT a.lam, b.lam AS user_lam FROM fine AS a, fine AS b")}
SELECT lam AS item_lam, user_lam, rmse, {is_best("lam, user_lam")} FROM pair_sweep"""

_TUNED_FINAL = item_user_model(
    "final",
    "dev",
    "(SELECT item_lam FROM tuned)",
    "(SELECT user_lam FROM tuned)",
    mean_of="train",
)

TUNED_VALIDATION_RMSE = f"""
WITH {SPLIT}, {plain_model("train")}, {_SHARED_SWEEP},
best_item AS (SELECT lam, {is_best("lam")} FROM item_sweep QUALIFY is_best),
best_user AS (SELECT lam, {is_best("lam")} FROM pair_sweep QUALIFY is_best),
tuned AS MATERIALIZED (
    SELECT coalesce((SELECT lam FROM best_item), 2.5) AS item_lam,
        coalesce((SELECT lam FROM best_user), 5) AS user_lam),
{_TUNED_FINAL}
SELECT * FROM tuned, (SELECT {ERROR_SUMMARY} FROM {_VALIDATION_PREDICTIONS})"""

LARGEST_RESIDUALS = f"""
WITH {SPLIT}
SELECT row_number() OVER (ORDER BY round(abs(rating - mean), 9) DESC, rating_id) AS position,
    rating_id, item_id, title, rating - mean AS residual
FROM test JOIN (SELECT item_id, avg(rating) AS mean FROM train GROUP BY item_id) USING (item_id)
QUALIFY position <= 40"""

RMSE_BY_SUPPORT = f"""
WITH {SPLIT}, {_MODELS}
SELECT CAST(10 ** floor(log10(p.item_n + 0.5)) AS BIGINT) AS item_band,
    CAST(10 ** floor(log10(p.user_n + 0.5)) AS BIGINT) AS user_band, count(*) AS n,
    sqrt(avg((p.rating - p.mu - p.b_i - p.b_u) ** 2)) AS rmse_plain,
    sqrt(avg((s.rating - s.mu - s.b_i - s.b_u) ** 2)) AS rmse_shrunk
FROM {with_effects("test", "plain")} AS p
JOIN {with_effects("test", "shrunk")} AS s USING (rating_id) GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {SPLIT}, {shrunk_model("train")}
SELECT CAST(floor(2 * pred + 0.5 + 1e-9) AS INTEGER) AS half_stars, count(*) AS n,
    avg(pred) AS mean_pred, avg(rating) AS mean_rating, {RMSE} AS rmse
FROM (SELECT rating, mu + b_i + b_u AS pred FROM {with_effects("test", "shrunk")}) GROUP BY ALL"""

_EXTENSIONS = " UNION ALL ".join(
    f"""SELECT '{group_key}', count(*), sqrt(avg((residual - coalesce(effect, 0)) ** 2))
    FROM tested LEFT JOIN (SELECT {group_key} AS key, avg(residual) AS effect FROM trained GROUP BY ALL)
    ON {group_key} IS NOT DISTINCT FROM key"""
    for group_key in ("release_year", "age", "genres")
)

_RESIDUAL_AND_AGE = (
    "*, rating - mu - b_i - b_u AS residual, rating_year - release_year AS age"
)

EXTENDED_LEADERBOARD = f"""
WITH {SPLIT}, {shrunk_model("train")}, {TAGS},
trained AS MATERIALIZED (SELECT {_RESIDUAL_AND_AGE} FROM {with_effects("train", "shrunk")}),
tested AS MATERIALIZED (SELECT {_RESIDUAL_AND_AGE} FROM {with_effects("test", "shrunk")}),
per_tag AS (SELECT genre, avg(residual) AS b FROM trained JOIN tags USING (item_id) GROUP BY ALL),
per_item AS (
    SELECT item_id, avg(coalesce(b, 0)) AS effect
    FROM tags LEFT JOIN per_tag USING (genre) GROUP BY ALL)
SELECT 'base' AS variant, count(*) AS n, sqrt(avg(residual ** 2)) AS rmse FROM tested
UNION ALL {_EXTENSIONS}
UNION ALL SELECT 'tags', count(*), sqrt(avg((residual - coalesce(effect, 0)) ** 2))
FROM tested LEFT JOIN per_item USING (item_id)"""

_FOLDS = "SELECT *, CAST('0x' || md5('1:fold:' || rating_id)[:8] AS BIGINT) % 5 AS part FROM used"

CROSS_VALIDATED_RMSE = f"""
WITH {VALID_RATINGS}, {_out_of_sample_errors(_FOLDS, "!=")} SELECT part AS fold, n, n_cold, rmse FROM replayed"""

YEARLY_BACKTEST = f"""
WITH {VALID_RATINGS}, {_out_of_sample_errors("SELECT *, rating_year AS part FROM used WHERE rating_year > 1970", "<")}
SELECT part AS rating_year, n_train, n, n_cold, rmse FROM replayed WHERE n_train > 0"""
