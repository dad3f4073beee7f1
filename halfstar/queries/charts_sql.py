"""DuckDB SQL equivalents of the `charts` queries."""

from halfstar.queries.common_sql import ITEM_COUNTS, VALID_RATINGS


def _binned(values_sql: str, width_expr: str) -> str:
    """Build the CTEs `binned` (input rows with the bin index of `x`) and `bins` (all bin edges)."""
    return f"""{VALID_RATINGS}, xs AS ({values_sql}),
layout AS (
    SELECT width, if(width = 0, low, (floor(low / width - 0.5 + 1e-8) + 0.5) * width) AS origin
    FROM (SELECT min(x) AS low, CAST({width_expr} AS DOUBLE) AS width FROM xs)),
binned AS (
    SELECT xs.*, if(width = 0, 0, greatest(0, ceil((x - origin) / width - 1e-8) - 1)) AS number
    FROM xs, layout),
bins AS (
    SELECT bin, origin + bin * width AS lo, origin + bin * width + width AS hi
    FROM (SELECT unnest(range(CAST(max(number) AS BIGINT) + 1)) AS bin FROM binned), layout)"""


def _histogram(values_sql: str, num_bins: int) -> str:
    return f"""
WITH {_binned(values_sql, f"(max(x) - min(x)) / {num_bins - 1}")}
SELECT bin, lo, hi, count(x) AS n FROM bins LEFT JOIN binned ON number = bin GROUP BY ALL"""


RATING_TYPE_HISTOGRAM = f"""
WITH {_binned("SELECT rating AS x, rating_type AS kind FROM used", "0.2")}
SELECT bin, rating_type, lo, hi, count(x) AS n
FROM (SELECT *, unnest(['whole_rating', 'half_rating']) AS rating_type FROM bins)
LEFT JOIN binned ON number = bin AND kind = rating_type GROUP BY ALL"""

RELEASE_YEAR_HISTOGRAM = _histogram(
    "SELECT release_year AS x FROM facts WHERE x > 1970", 30
)

RATING_YEAR_HISTOGRAM = _histogram(
    "SELECT rating_year AS x FROM facts WHERE x > 1970", 30
)

ITEM_ACTIVITY_HISTOGRAM = _histogram(
    "SELECT log10(count(*)) AS x FROM facts GROUP BY item_id", 10
)

USER_ACTIVITY_HISTOGRAM = _histogram(
    "SELECT log10(count(*)) AS x FROM facts GROUP BY user_id", 10
)

ITEM_EFFECT_HISTOGRAM = _histogram(
    "SELECT avg(rating) - (SELECT avg(rating) FROM used) AS x FROM used GROUP BY item_id",
    10,
)

ACTIVE_USER_MEAN_HISTOGRAM = _histogram(
    "SELECT avg(rating) AS x FROM used GROUP BY user_id HAVING count(*) >= 100", 30
)

_BOXPLOT_CTES = f"""{ITEM_COUNTS}, boxed AS (
    SELECT *, CASE WHEN q[1] - n > 1.5 * (q[3] - q[1]) THEN 'low'
        WHEN n - q[3] > 1.5 * (q[3] - q[1]) THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont(n, [0.25, 0.5, 0.75]) OVER (PARTITION BY release_year) AS q
        FROM item_counts))"""

BOXPLOT_BY_RELEASE_YEAR = f"""
WITH {_BOXPLOT_CTES}
SELECT release_year, count(*) AS n_items, min(n) FILTER (side IS NULL) AS lo, q[1] AS q1,
    q[2] AS median, q[3] AS q3, max(n) FILTER (side IS NULL) AS hi, count(side) AS n_outliers
FROM boxed GROUP BY release_year, q"""

BOXPLOT_OUTLIER_ITEMS = f"""
WITH {_BOXPLOT_CTES} SELECT item_id, title, release_year, n, side FROM boxed WHERE side IS NOT NULL"""
