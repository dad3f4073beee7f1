"""Data quality rules that flag ratings violating the assumptions of the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.films import release_year
from halfstar.functions.ratings import on_scale
from halfstar.functions.time import utc_year
from halfstar.operators.joins import lookup, union_all
from halfstar.sources.schemas import RATING_FIELDS
from halfstar.sources.scratch import materialize

RULES = (
    "null_rating",
    "off_scale",
    "off_grid",
    "no_time",
    "unlisted_item",
    "no_release_year",
    "no_genres",
    "before_release",
    "repeated_pair",
    "repeated_row",
)


def flag_invalid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and violated rule in `RULES`, with the rule name in `rule`."""
    movie_metadata = movies.select(
        "item_id",
        release_year().alias("release_year"),
        F.expr("coalesce(genres, '') != '' AS has_genres"),
    )
    failed_rules = F.array(
        *[F.when(fails, rule) for rule, fails in _row_level_rules().items()]
    )
    enriched = lookup(ratings, movie_metadata, "item_id")
    row_violations = enriched.select(
        *ratings.columns, F.explode(failed_rules).alias("rule")
    )

    # Exact duplicates can only occur among the few rows with a duplicate (user_id, item_id) key.
    duplicate_pairs = materialize(_find_duplicates(ratings, ("user_id", "item_id")))
    duplicate_rows = _find_duplicates(duplicate_pairs.drop("first_id"), RATING_FIELDS)
    duplicate_violations = [
        df.filter("rating_id > first_id").select(
            *ratings.columns, F.lit(rule).alias("rule")
        )
        for rule, df in (
            ("repeated_pair", duplicate_pairs),
            ("repeated_row", duplicate_rows),
        )
    ]
    return union_all([row_violations.filter("rule IS NOT NULL"), *duplicate_violations])


def _row_level_rules() -> dict[str, Column]:
    in_catalogue = F.isnotnull("has_genres")
    return {
        "null_rating": F.isnull("rating"),
        "off_scale": ~on_scale(),
        "off_grid": on_scale() & F.expr("rating * 2 != rint(rating * 2)"),
        "no_time": F.expr("ts IS NULL OR ts <= 0"),
        "unlisted_item": ~in_catalogue,
        "no_release_year": in_catalogue & F.isnull("release_year"),
        "no_genres": F.expr("NOT has_genres"),
        "before_release": F.expr("ts > 0") & (utc_year() < F.col("release_year")),
    }


def _find_duplicates(ratings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return all rows with duplicate `keys`, adding the lowest id per key as `first_id`."""
    groups = ratings.groupBy(*keys).agg(
        *exprs("min(rating_id) AS first_id", "count(*) AS n")
    )
    return lookup(ratings, materialize(groups.filter("n > 1").drop("n")), keys, "inner")
