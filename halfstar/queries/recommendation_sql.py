"""DuckDB SQL equivalents of the `recommendation` queries."""

from halfstar.queries.common_sql import SPLIT, VALID_RATINGS, shrunk_model

# For a user with n ratings, the top n + 10 candidates are enough to find ten unrated movies.
TOP_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {shrunk_model("used")},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS place FROM shrunk_items),
tried AS (SELECT *, unnest(range(1, user_n + 11)) AS place FROM shrunk_users, shrunk_mu)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS position, item_id,
    mu + b_i + b_u AS pred
FROM tried JOIN ranked USING (place) ANTI JOIN used USING (user_id, item_id)
QUALIFY position <= 10"""

RANKING_QUALITY = f"""
WITH {SPLIT},
rankers(ranker, lam) AS (VALUES ('popularity', NULL), ('plain', 0), ('shrunk', 2.5)),
scores AS (
    SELECT ranker, item_id, coalesce(sum(rating - mu) / (count(*) + lam), count(*)) AS score
    FROM train, (SELECT avg(rating) AS mu FROM train), rankers GROUP BY ranker, lam, item_id),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY ranker ORDER BY round(score, 9) DESC, item_id) AS place
    FROM scores),
liked AS (
    SELECT user_id, item_id FROM test WHERE rating >= 4 EXCEPT SELECT user_id, item_id FROM train),
tried AS (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM train GROUP BY user_id),
lists AS (
    SELECT ranker, user_id, item_id,
        row_number() OVER (PARTITION BY ranker, user_id ORDER BY place) AS position
    FROM tried JOIN ranked USING (place) ANTI JOIN train USING (user_id, item_id)
    QUALIFY position <= 10),
per_user AS (
    SELECT ranker, user_id, count(*) AS n_liked, count(position) AS hits,
        coalesce(sum(1 / log2(position + 1)), 0) AS gain
    FROM (SELECT * FROM liked, rankers) LEFT JOIN lists USING (ranker, user_id, item_id)
    GROUP BY ALL)
SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10,
    avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(10, n_liked))])) AS ndcg_at_10
FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker"""

SIMILAR_ITEMS = f"""
WITH {VALID_RATINGS},
latest AS (SELECT user_id, item_id, arg_max(rating, rating_id) AS rating FROM used GROUP BY ALL),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
        corr(a.rating, b.rating) AS similarity
    FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY ALL
    HAVING n_common >= 50 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))
SELECT item_id,
    row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_item_id) AS position,
    other_item_id, n_common, similarity
FROM pairs QUALIFY position <= 10"""
