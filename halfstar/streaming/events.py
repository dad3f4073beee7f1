"""Deduplication of an event stream with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` has no map-side aggregation, so a burst of redeliveries would all be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["event_id"]
    )
