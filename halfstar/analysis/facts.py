"""Ratings enriched with movie metadata and derived columns."""

from pyspark.sql import DataFrame

from halfstar.functions.films import release_year
from halfstar.functions.ratings import rating_type
from halfstar.functions.time import instant, nearest_week, utc_year
from halfstar.operators.joins import lookup
from halfstar.sources.schemas import RATING_FIELDS
from halfstar.sources.scratch import materialize


def with_movie_metadata(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ratings to the catalogue; its columns are null for unmatched movies."""
    return lookup(ratings, movies, "item_id")


def rating_facts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich each rating with movie metadata, calendar columns, release year and rating type."""
    return with_movie_metadata(ratings, movies).withColumns(
        {
            "rated_at": instant(),
            "rating_year": utc_year(),
            "week": nearest_week(),
            "release_year": release_year(),
            "rating_type": rating_type(),
        }
    )


def find_new_ratings(incoming: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return incoming rows with no match in `ratings`, using null-safe equality on rating fields.

    The stored table is much larger, so it is first reduced by a semi join on the incoming keys.
    """
    join_keys = materialize(incoming.select(*RATING_FIELDS).distinct())
    existing = lookup(
        ratings.select(*RATING_FIELDS), join_keys, RATING_FIELDS, "semi"
    ).distinct()
    return lookup(incoming, materialize(existing), RATING_FIELDS, "anti")
