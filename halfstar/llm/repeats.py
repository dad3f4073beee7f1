"""Partition a corpus into small shards so that identical text windows land in the same shard.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings. Identical
windows have the same anchor, and adjacent windows usually do too, so a text reduces to a short list
of *runs* of consecutive windows with one anchor each. Runs are counted by anchor across the corpus:

- An anchor with one run cannot contain a duplicate, so the run is dropped.
- An anchor with a few runs routes them all to one *owner*, a partition key derived from a position
  in one of their texts. Texts that share a passage get the same owner for it, so their runs merge
  into long segments.
- A hot anchor, such as one from licence boilerplate, would skew a shard. Its runs are processed
  recursively: identical runs are deduplicated, and the rest are split using longer substrings.

Hashes are only used for routing. A collision co-locates extra text but never causes a false match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import digest, distinct_texts, per_text_udf
from halfstar.llm.hashing import sliding_minimum, window_hashes, word_hashes
from halfstar.operators.joins import lookup, lookup_each, union_all
from halfstar.operators.skew import get_shuffle_partitions
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Size of an owner's text block, in window lengths. An owner receives at most `max_runs` runs for
# each anchor in its block.
OWNER_WINDOWS = 16

# Factor by which the runs of hot anchors are shortened at each recursion level.
REFINEMENT = 16

# Number of windows hashed per chunk. Bounds memory usage on very long texts.
PIECE_WINDOWS = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)

_RUNS_SCHEMA = "array<struct<anchor: long, start: int, end: int>>"
_SEGMENTS_SCHEMA = "array<struct<owner: long, start: int, end: int, text: binary>>"


@dataclass(frozen=True)
class WindowUnits:
    """A window's unit, defined by functions to split bytes into units, join them and encode them."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    values: Callable[[Sequence], np.ndarray]


BYTES = WindowUnits(bytes, bytes, partial(np.frombuffer, dtype=np.uint8))
WORDS = WindowUnits(bytes.split, b" ".join, word_hashes)


@dataclass(frozen=True)
class ShardingConfig:
    """Per-task workload limits. These affect performance only, not results."""

    shard_bytes: int = 2**20
    max_runs: int = 256


@dataclass(frozen=True)
class RepeatSearch:
    """A search for windows of `window` units that occur more than once.

    `locate` takes one shard's segments and the window size. It returns the sorted start offsets of
    enough duplicate windows to cover all duplicates. Offsets are in units, as if the segments were
    concatenated with a one-unit separator.
    """

    window: int
    units: WindowUnits
    locate: Callable[[list[bytes], int], np.ndarray]
    sharding: ShardingConfig

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the `digest` and sorted, maximal duplicate `spans` of each `text` that has any."""
        if not 0 < self.window <= _POSITION_MASK - PIECE_WINDOWS:
            raise ValueError(f"a window of {self.window} units is out of range")
        return self._spans(docs, reach=max(1, 2 * self.window // 3))

    def _spans(self, docs: DataFrame, reach: int) -> DataFrame:
        """Find duplicate spans, recursing on the segments of hot anchors.

        `reach` is the number of substrings per window, or 0 once each text is a single window.
        """
        texts = distinct_texts(docs)
        span_dfs = [self._whole_copies(texts)]
        temp_dfs = [texts]
        if reach:
            segments, byte_counts = self._stretches(texts, reach)
            span_dfs.append(
                self._search_shards(
                    segments.filter("owner IS NOT NULL"), byte_counts["owned"]
                )
            )
            temp_dfs.append(segments)
            if byte_counts["crowded"]:
                hot_segments = segments.filter("owner IS NULL")
                hot_spans = self._spans(
                    hot_segments, max(1, reach // REFINEMENT) if reach > 1 else 0
                )
                span_dfs.append(_to_text_offsets(hot_segments, hot_spans))
                temp_dfs.append(hot_spans)
        merged = materialize(_merge_spans(union_all(span_dfs)))
        drop_materialized(*temp_dfs)
        return merged

    def _whole_copies(self, texts: DataFrame) -> DataFrame:
        split = self.units.split
        length = per_text_udf(lambda text: len(split(text)), "int")("text")
        duplicates = texts.filter("copies > 1")
        spans = duplicates.select(
            "digest", F.lit(0).alias("start"), length.alias("end")
        )
        return spans.filter(F.col("end") >= self.window)

    def _stretches(
        self, texts: DataFrame, reach: int
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return candidate segments and their `owned` and `crowded` (hot anchor) byte totals."""
        runs_udf = per_text_udf(
            partial(_anchor_runs, self.units, self.window, reach), _RUNS_SCHEMA
        )
        runs = materialize(texts.select("text_id", F.inline(runs_udf("text"))))
        block_key = F.xxhash64(
            "text_id", F.floor(F.col("start") / (OWNER_WINDOWS * self.window))
        )
        anchors = runs.groupBy("anchor").agg(
            F.count("*").alias("n"), F.min(block_key).alias("owner")
        )
        owner = F.when(F.col("n") <= self.sharding.max_runs, F.col("owner"))
        shared_anchors = materialize(
            anchors.filter("n > 1").select("anchor", owner.alias("owner"))
        )

        grouped = lookup_each(
            runs, {"anchor": shared_anchors}, "inner", broadcast=False
        ).groupBy("text_id")
        text_runs = grouped.agg(
            F.expr("sort_array(collect_list(struct(start, end, owner))) AS runs")
        )
        extract_udf = per_text_udf(
            partial(_extract_segments, self.units), _SEGMENTS_SCHEMA
        )
        segments = texts.join(text_runs, "text_id").select(
            "digest", F.inline(extract_udf("text", "runs"))
        )
        segments_with_metrics = materialize_with_metrics(
            segments,
            owned="coalesce(sum(if(owner IS NULL, 0, length(text))), 0)",
            crowded="coalesce(sum(if(owner IS NULL, length(text), 0)), 0)",
        )
        drop_materialized(runs, shared_anchors)
        return segments_with_metrics

    def _search_shards(self, segments: DataFrame, n_bytes: int) -> DataFrame:
        search = partial(_search, self.locate, self.window, self.sharding.shard_bytes)
        # Set the partition count explicitly: Spark would size partitions by bytes, but this stage
        # costs far more per byte than usual.
        n_partitions = min(
            get_shuffle_partitions(segments), n_bytes // self.sharding.shard_bytes + 1
        )
        partitioned = segments.repartition(n_partitions, "owner").sortWithinPartitions(
            "owner"
        )
        return partitioned.mapInArrow(search, "digest binary, start int, end int")


def _to_text_offsets(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Map spans in deduplicated segments back to offsets in each of their source texts."""
    segment_offsets = segments.select(
        F.col("digest").alias("whole"),
        F.col("start").alias("shift"),
        digest(F.col("text")).alias("digest"),
    )
    joined = lookup(segment_offsets, spans, "digest", "inner").select(
        "whole", "shift", F.inline("spans")
    )
    return joined.selectExpr(
        "whole AS digest", "shift + start AS start", "shift + end AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each digest.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the previous end.
    """
    bounds = spans.groupBy("digest").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged = bounds.selectExpr(
        "digest",
        "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS start",
        "filter(ends, (end, i) -> i + 1 = size(ends) OR end < starts[i + 1]) AS end",
    )
    return merged.select("digest", F.arrays_zip("start", "end").alias("spans"))


def _anchor_runs(
    units: WindowUnits, window: int, reach: int, text: bytes
) -> list[tuple[int, int, int]]:
    """Return (anchor, start, end) for each run. Runs that may repeat internally are emitted twice."""
    tokens, runs = units.split(text), []
    for offset in range(0, len(tokens) - window + 1, PIECE_WINDOWS):
        values = units.values(tokens[offset : offset + PIECE_WINDOWS + window - 1])
        hashes = window_hashes(values, window - reach + 1)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_minimum(indexed_hashes, reach)
        changes = np.flatnonzero(_run_start_mask(minimizers))
        anchors = hashes[minimizers[changes] & _POSITION_MASK].view(np.int64)
        # In periodic text the same anchor recurs every few units. Keep those occurrences in one run.
        run_starts = np.flatnonzero(
            _run_start_mask(anchors) | _run_start_mask(changes // reach)
        )
        bounds = offset + np.append(changes[run_starts], len(minimizers))
        emit_counts = np.minimum(
            np.append(run_starts[1:], len(changes)) - run_starts, 2
        )
        columns = anchors[run_starts], bounds[:-1], bounds[1:] + window - 1
        runs += zip(
            *(column.repeat(emit_counts).tolist() for column in columns), strict=True
        )
    return runs


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def _extract_segments(
    units: WindowUnits, text: bytes, runs: list[dict]
) -> list[tuple[int | None, int, int, bytes]]:
    """Extract runs as text segments, merging overlapping runs with the same owner.

    Each window belongs to at most one segment.
    """
    segments = []
    for run in runs:
        owner, start, end = segments[-1] if segments else (None, -1, -1)
        if owner is not None and run["owner"] == owner and run["start"] < end:
            segments[-1] = owner, start, run["end"]
        elif run["start"] != start:
            segments.append((run["owner"], run["start"], run["end"]))
    tokens = units.split(text)
    return [
        (owner, start, end, units.join(tokens[start:end]))
        for owner, start, end in segments
    ]


def _search(
    locate: Callable, window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _pack_shards(batches, shard_bytes):
        hits = locate([segment["text"] for segment in shard], window)
        if not len(hits):
            continue
        gaps = np.diff(hits) > window
        starts, ends = hits[np.append(True, gaps)], hits[np.append(gaps, True)] + window
        offsets = np.cumsum(
            [0, *(segment["end"] - segment["start"] + 1 for segment in shard)]
        )
        segment_indices = np.searchsorted(offsets, starts, side="right") - 1
        shifts = (
            np.array([shard[i]["start"] for i in segment_indices])
            - offsets[segment_indices]
        )
        digests = pa.array([shard[i]["digest"] for i in segment_indices], pa.binary())
        bounds = [pa.array(bound + shifts, pa.int32()) for bound in (starts, ends)]
        yield pa.record_batch([digests, *bounds], names=["digest", "start", "end"])


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Pack segments into shards without splitting an owner. Input must be sorted by owner."""
    shard, size = [], 0
    for batch in batches:
        for segment in batch.to_pylist():
            if size >= shard_bytes and segment["owner"] != shard[-1]["owner"]:
                yield shard
                shard, size = [], 0
            shard.append(segment)
            size += len(segment["text"])
    if shard:
        yield shard
