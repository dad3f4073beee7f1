"""Dictionary encoding of item attributes, to keep rating rows small during shuffles."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize


class Codebook(NamedTuple):
    """Maps each distinct combination of item attributes to a surrogate key, `_code`."""

    entries: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> "Codebook":
        """Assign a code to each distinct combination of all columns except `item_id`."""
        distinct_df = items.drop("item_id").distinct()
        return cls(
            materialize(
                distinct_df.withColumn("_code", F.monotonically_increasing_id())
            )
        )

    def encode(self, items: DataFrame) -> DataFrame:
        """Replace the attribute columns with `_code` and materialize the result."""
        attribute_cols = tuple(self.entries.drop("_code").columns)
        return materialize(
            lookup(items, self.entries, attribute_cols).drop(*attribute_cols)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace `_code` with the attribute columns, which are null for rows without a code."""
        return lookup(df, self.entries, "_code").drop("_code")
