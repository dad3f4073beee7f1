"""Input table schemas. An item is a movie, and every `ts` is in epoch seconds."""

RATINGS_SCHEMA = (
    "rating_id bigint, user_id bigint, item_id bigint, rating double, ts bigint"
)
MOVIES_SCHEMA = "item_id bigint, title string, genres string"
LINES_SCHEMA = "raw_line string"
NUMBERED_LINES_SCHEMA = "line_no bigint, raw_line string"
RATING_FEED_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, "
    "received_at timestamp"
)
SCORE_REQUESTS_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, ts bigint"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": NUMBERED_LINES_SCHEMA,
    "movie_lines": NUMBERED_LINES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

# The payload columns of a rating, excluding its `rating_id` or `event_id`.
RATING_FIELDS = ("user_id", "item_id", "rating", "ts")
