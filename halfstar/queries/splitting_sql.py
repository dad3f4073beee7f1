"""DuckDB SQL equivalents of the `splitting` queries."""

from halfstar.queries.common_sql import HOLDOUT, SPLIT, VALID_RATINGS

STRATIFIED_SPLIT = (
    f"WITH {VALID_RATINGS}, {HOLDOUT} SELECT rating_id, stratum, held FROM first_draw"
)

HOLDOUT_SPLIT = f"""
WITH {VALID_RATINGS}, {HOLDOUT}
SELECT rating_id, user_id, item_id, rating, ts, if(known, 'validation', 'dev') AS split
FROM first_draw"""

TRAIN_TEST_SPLIT = f"""
WITH {SPLIT}
SELECT rating_id, CASE WHEN known THEN 'test' WHEN held THEN 'dropped' ELSE 'train' END AS split
FROM second_draw
UNION ALL SELECT rating_id, 'validation' FROM validation"""
