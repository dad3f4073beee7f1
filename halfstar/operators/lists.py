"""Per-key lists, split into pages so that no key has to fit in a single row or task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

PAGE_ROWS = 2048


class PagedLists(NamedTuple):
    """The list `length` for each `key`, and its `pages` of about `PAGE_ROWS` entries each.

    A page holds two parallel arrays, ascending `ids` and their `weights`, which are far more
    compact than one array of structs.
    """

    key: str
    lengths: DataFrame
    pages: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, lengths: DataFrame | None = None
    ) -> "PagedLists":
        """Build and materialize the pages for each key.

        `rows` must have two columns besides `key`: an ID that is unique per key, then its weight.
        """
        lengths = list_lengths(rows, key) if lengths is None else lengths
        id_col, weight_col = rows.drop(key).columns
        entry = F.struct(F.col(id_col).alias("ids"), F.col(weight_col).alias("weights"))
        page = F.pmod(F.xxhash64(entry), F.ceil(F.col("length") / PAGE_ROWS)).alias(
            "page"
        )
        pages = lookup(rows, lengths, key).groupBy(key, page)
        pages = pages.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        pages = pages.select(key, "page", "entries.ids", "entries.weights")
        return cls(key, lengths, materialize(pages))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each row to every page of its key. `rows` must have the key and `length` columns."""
        page_indices = F.expr(f"explode(sequence(0L, ceil(length / {PAGE_ROWS}) - 1))")
        return lookup(
            rows.withColumn("page", page_indices),
            self.pages,
            (self.key, "page"),
            "inner",
        )


def list_lengths(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the row count per key as `length`."""
    return materialize(rows.groupBy(key).agg(F.count("*").alias("length")))
