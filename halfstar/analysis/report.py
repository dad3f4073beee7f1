"""Rating counts and means for every exploratory dimension, computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.films import genre_pieces, release_year
from halfstar.functions.ratings import rating_type
from halfstar.functions.time import nearest_week, utc_year
from halfstar.operators.joins import union_all
from halfstar.sources.scratch import materialize


def exploration_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `n` and `mean_rating` per `section` and `label`; null labels form their own group.

    The sections are `all`, `item`, `user`, `rating_type`, `rating_year`, `week`, `release_year`,
    `genres` and `genre`. Ratings are aggregated over three grouping sets (movie, user, and time
    with rating type), and every other section is rolled up from those aggregates.
    """
    dims = {
        "rating_type": rating_type(),
        "rating_year": utc_year(),
        "week": nearest_week(),
    }
    totals = materialize(
        ratings.withColumns(dims)
        .groupingSets(
            [["item_id"], ["user_id"], list(dims)], "item_id", "user_id", *dims
        )
        .agg(*exprs("count(*) AS n", "sum(rating) AS total"))
    )
    per_entity = totals.filter("item_id IS NOT NULL OR user_id IS NOT NULL").selectExpr(
        "if(item_id IS NULL, 'user', 'item') AS section",
        "CAST(coalesce(item_id, user_id) AS string) AS label",
        "n",
        "total / n AS mean_rating",
    )
    per_time = totals.filter("item_id IS NULL AND user_id IS NULL")
    per_item = totals.filter("item_id IS NOT NULL").join(movies, "item_id", "left")
    per_genre = per_item.withColumn("genre", F.explode_outer(genre_pieces()))
    section_totals = union_all(
        [
            _explode_sections(
                per_time,
                all=F.lit("all"),
                **{section: F.col(section) for section in dims}
            ),
            _explode_sections(
                per_item, release_year=release_year(), genres=F.col("genres")
            ),
            _explode_sections(per_genre, genre=F.col("genre")),
        ]
    )
    aggregates = exprs("sum(n) AS n", "sum(total) / sum(n) AS mean_rating")
    return per_entity.unionByName(
        section_totals.groupBy("section", "label").agg(*aggregates)
    )


def _explode_sections(totals: DataFrame, **sections: Column) -> DataFrame:
    """Unpivot each row of `totals` into one row per section, with the corresponding label."""
    labels = [
        label.cast("string").alias(section) for section, label in sections.items()
    ]
    return totals.select("n", "total", *labels).unpivot(
        ["n", "total"], None, "section", "label"
    )
