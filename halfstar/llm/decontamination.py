"""Detection of benchmark questions in documents, even with changed numbers, names or units.

Documents and benchmark items are converted to templates, and their token windows are joined on
hash. Windows that align a document with an item at the same offset form a match. A match is a leak
if its slots are consistent: equal values in the item map to equal values in the document, and
distinct values map to distinct values.

Items that differ only in their slot values form a template family, whose windows are indexed once.
A match with a family is then verified against each member's values.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import attach, digest, batched_udf, unicode_text, utf8
from halfstar.llm.hashing import span_hashes, window_hashes
from halfstar.llm.templates import (
    KIND_BITS,
    LITERAL,
    WITH_NAMES,
    Spans,
    Template,
    Tokenizer,
)
from halfstar.operators.joins import many_to_many_join, fits_broadcast
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

# Document windows are prefiltered with a bitmap of benchmark hashes before being emitted as rows.
# It uses about this many bits per window, up to 64 MB. A denser bitmap only passes more false
# positives to the join.
BITS_PER_WINDOW = 4096
MAX_BITMAP_BITS = 2**29

# A whole-item match is only attempted where a prefix of up to this many tokens hits the bitmap.
_PREFIX_TOKENS = 6

_ROWS_PER_BATCH = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. A leak is `window` tokens of an item's template with consistent slots.

    Shorter items must match in full, and those under `min_tokens` must also match their literal
    values. The latter are skipped if they have fewer than `min_characters` letters and digits, as
    they are too common to distinguish from ordinary text. Consistency is 1 when slot values map
    one-to-one, and decreases as mappings conflict.

    A window of mostly slots only matches on its literal values, or as part of a longer span: one
    containing half a window of words, or the whole item. A template with no words must match its
    values, and a whole item of mostly capitalised words must have at least one unchanged value.
    """

    window: int = 10
    min_tokens: int = 6
    min_consistency: float = 0.8
    min_characters: int = 12


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `leaks` and `contaminated` by matching all of `text` to `benchmark` (`item_id`, `text`).

    Each leak has the `item_id`, the document token offsets `start` and exclusive `end`, the number
    of `changed` slot values (0 for a verbatim copy) and their `consistency`. Items are evaluated
    independently: a verbatim copy of one is also a modified copy of the others in its family.

    Null or empty text on either side never matches. Items with a null id still match. Duplicate
    rows are preserved and get the same result. If the benchmark is empty, every document is clean.
    Logs a warning with the number of items skipped for being empty or too short.
    """
    members, item_metrics = materialize_with_metrics(
        _build_family_members(benchmark, matching), skipped="count_if(family IS NULL)"
    )
    if item_metrics["skipped"]:
        logger.warning(
            "%d benchmark items are empty or too short to look for",
            item_metrics["skipped"],
        )
    index, index_metrics = materialize_with_metrics(
        members.dropDuplicates(["family"]).select("family", F.inline("windows")),
        n="count(*)",
        shapes="collect_set(shape)",
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(index, index_metrics["n"])
    )
    candidates = materialize(
        docs.select(digest(utf8()), unicode_text()).mapInArrow(
            partial(
                _probe_bitmap,
                bitmap,
                matching.window,
                sorted(map(tuple, index_metrics["shapes"])),
            ),
            "digest binary, hash long, start long, tokens array<long>",
        )
    )
    alignments = materialize(_alignments(_join_benchmark(candidates, index, "hash")))
    matches = _join_benchmark(alignments, members.drop("windows"), "family")
    leaks = materialize(_consistent_matches(matches, matching))
    drop_materialized(members, index, candidates, alignments)
    return attach(
        docs,
        digest(utf8()),
        leaks,
        leaks=F.coalesce("leaks", F.array()),
        contaminated=F.col("leaks").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving the input columns."""
    flagged_docs = find_leaks(
        docs.select("text", F.struct("*").alias("doc")), benchmark, matching
    )
    clean_docs = flagged_docs.filter("NOT contaminated")
    return clean_docs.select(
        [c if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def _build_family_members(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per item and template variant, with its `tokens`, `family` and `windows`.

    A whole-item window also has an `opening` (prefix hash) and a `shape` (variant and length). A
    `generic` template only matches if at least one value is unchanged. An item with no windows
    produces a single row with a null family.
    """
    return_type = """array<struct<
        family: binary, tokens: array<long>, generic: boolean, windows: array<struct<
            hash: long, at: long, slots: array<long>, opening: long, shape: array<int>
        >>
    >>"""
    families = batched_udf(partial(_item_families, matching), return_type)(
        unicode_text()
    )
    return benchmark.select(
        "item_id", digest(utf8()).alias("item"), F.inline_outer(families)
    )


def _item_families(matching: MatchConfig, texts: list[str]) -> list[list[tuple]]:
    tokenize = Tokenizer()

    def iter_families(text: str) -> Iterator[tuple]:
        tokens = tokenize(text)
        template = Template(tokens, matching.window)
        n_tokens = len(tokens)
        windows = defaultdict(list)
        for variant, spans in template.windows():
            for window_hash, start, end in _spans_to_tuples(spans):
                windows[variant].append(
                    (window_hash, start, template.slots(start, end), None, None)
                )
        if n_tokens >= matching.min_tokens:
            whole_item_variants = template.whole_readings()
        else:
            n_characters = sum(map(str.isalnum, text))
            whole_item_variants = (
                [LITERAL]
                if n_tokens and n_characters >= matching.min_characters
                else []
            )
        for variant in whole_item_variants:
            window_hash, prefix_hash = (
                int(window_hashes(template.readings[variant], width).view(np.int64)[0])
                for width in (n_tokens, min(n_tokens, _PREFIX_TOKENS))
            )
            windows[variant].append(
                (
                    window_hash,
                    0,
                    template.slots(0, n_tokens),
                    prefix_hash,
                    [variant, n_tokens],
                )
            )
        for variant, variant_windows in windows.items():
            is_generic = variant == WITH_NAMES and template.is_mostly_names()
            yield template.family(variant), tokens.view(
                np.int64
            ), is_generic, variant_windows

    return [list(iter_families(text)) for text in texts]


def _spans_to_tuples(spans: Spans) -> Iterator[tuple[int, int, int]]:
    starts, ends, hashes = spans
    return zip(
        hashes.view(np.int64).tolist(), starts.tolist(), ends.tolist(), strict=True
    )


def _build_bitmap(index: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(MAX_BITMAP_BITS, BITS_PER_WINDOW << n_windows.bit_length())
    hashes = index.selectExpr("explode(array(hash, opening)) AS hash").dropna()
    hashes_by_word = hashes.groupBy(F.expr(f"pmod(hash, {n_bits}) div 64 AS word"))
    nonzero_words = hashes_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(pmod(hash, 64)))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.uint64)
    bitmap[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bitmap


def _probe_bitmap(
    bitmap: Broadcast,
    width: int,
    shapes: list[tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the document windows that pass the bitmap filter, with their tokens."""
    tokenize = Tokenizer()
    bitmap_words = bitmap.value
    rows = []
    for batch in batches:
        for doc_digest, text in zip(*batch.columns, strict=True):
            tokens = tokenize(text.as_py())
            for window_hash, start, end in _candidate_windows(
                Template(tokens, width), shapes, bitmap_words
            ):
                window_tokens = tokens[start:end].view(np.int64).tolist()
                rows.append(
                    {
                        "digest": doc_digest.as_py(),
                        "hash": window_hash,
                        "start": start,
                        "tokens": window_tokens,
                    }
                )
                if len(rows) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _candidate_windows(
    template: Template, shapes: list[tuple], bitmap: np.ndarray
) -> set[tuple]:
    candidates = set()
    windows = (spans for _, spans in template.windows())
    for starts, ends, hashes in chain(
        windows, _whole_item_spans(template, shapes, bitmap)
    ):
        if len(hits := _bitmap_hits(hashes, bitmap)):
            candidates.update(
                _spans_to_tuples((starts[hits], ends[hits], hashes[hits]))
            )
    return candidates


def _whole_item_spans(
    template: Template, shapes: list[tuple], bitmap: np.ndarray
) -> Iterator[Spans]:
    """Yield spans whose prefix hits the bitmap, for each (variant, length) in sorted `shapes`."""
    for (variant, prefix_length), group in groupby(
        shapes, lambda s: (s[0], min(s[1], _PREFIX_TOKENS))
    ):
        values = template.readings[variant]
        if len(
            prefix_hits := _bitmap_hits(window_hashes(values, prefix_length), bitmap)
        ):
            for _, length in group:
                starts = prefix_hits[prefix_hits + length <= len(values)]
                yield starts, starts + length, span_hashes(
                    values, starts, starts + length
                )


def _bitmap_hits(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    words = bitmap.take((hashes >> 6 & len(bitmap) - 1).view(np.int64))
    return (words >> (hashes & 63) & 1).nonzero()[0]


def _join_benchmark(
    df: DataFrame, benchmark_table: DataFrame, join_key: str
) -> DataFrame:
    """Inner join with a benchmark table that may have duplicate keys, broadcasting if it fits."""
    if fits_broadcast(benchmark_table):
        return df.join(F.broadcast(benchmark_table), join_key)
    return many_to_many_join(df, benchmark_table, [join_key])


def _alignments(hits: DataFrame) -> DataFrame:
    """Group hits by text, family and offset, collecting the text's slot tokens into `seen`."""
    slots = hits.withColumn("slot", F.explode_outer("slots"))
    return slots.groupBy("digest", "family", F.expr("start - at AS shift")).agg(
        F.min("start").alias("start"),
        F.expr("max(start + size(tokens)) AS end"),
        F.expr(
            "collect_set(nvl2(slot, (at + slot AS at, tokens[int(slot)] AS token), NULL)) seen"
        ),
    )


def _consistent_matches(alignments: DataFrame, matching: MatchConfig) -> DataFrame:
    """Collect each text's item matches whose slot consistency is at least `min_consistency`."""
    substitutions = f"""transform(seen, s -> (
        shiftright(tokens[int(s.at)], {KIND_BITS}) AS old, shiftright(s.token, {KIND_BITS}) AS new
    ))"""
    distinct_pairs = "array_distinct(flatten(collect_list(pairs))) pairs"
    matches = (
        alignments.withColumn("pairs", F.expr(substitutions))
        .filter("NOT generic OR exists(pairs, pair -> pair.old = pair.new)")
        .groupBy("digest", "item_id", "item", "shift")
        .agg(*map(F.expr, ["min(start) start", "max(end) end", distinct_pairs]))
    )
    n_distinct = (
        "least(size(array_distinct(pairs.old)), size(array_distinct(pairs.new)))"
    )
    leak = F.struct(
        "item_id",
        "start",
        "end",
        F.expr("size(filter(pairs, pair -> pair.old <> pair.new))").alias("changed"),
        F.expr(f"coalesce(try_divide({n_distinct}, size(pairs)), 1.0D)").alias(
            "consistency"
        ),
    )
    leaks = matches.select("digest", leak.alias("leak"))
    consistent = leaks.filter(F.col("leak.consistency") >= matching.min_consistency)
    return consistent.groupBy("digest").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
