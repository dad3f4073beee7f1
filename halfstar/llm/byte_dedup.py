"""Byte-level exact substring deduplication, using one suffix array per shard."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import attach, digest, per_text_udf, utf8
from halfstar.llm.repeats import BYTES, RepeatSearch, ShardingConfig
from halfstar.llm.suffix_array import permuted_common_prefixes, suffix_array
from halfstar.operators.joins import shuffled_lookup


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of `text` of at least `length` bytes that repeats in the corpus.

    Adds `removed` (maximal duplicate spans, as byte offsets `start` and exclusive `end`) and `kept`
    (the remaining bytes). A span may end mid-character, so `kept` may not be valid UTF-8.

    All occurrences are removed, including the first. They are detected on the original input and
    may overlap or be in the same document, but never cross document boundaries. Null text is
    treated as empty, text shorter than `length` is unchanged, and identical rows count as
    duplicates of each other. Only `text` is read, with no length limit. Empty input returns no
    rows.
    """
    spans = RepeatSearch(length, BYTES, _find_repeat_starts, sharding).spans(docs)
    text = utf8("row.text")
    deduped_text = per_text_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), text), "spans"
    )
    removed_spans = F.coalesce("spans", F.array())
    kept_bytes = F.coalesce(deduped_text, text)
    return attach(
        docs,
        digest(utf8()),
        spans,
        shuffled_lookup,
        removed=removed_spans,
        kept=kept_bytes,
    )


def _find_repeat_starts(stretches: list[bytes], length: int) -> np.ndarray:
    """Return the start offsets of repeated `length`-byte substrings in the concatenated input.

    A substring repeats if and only if it is a common prefix of adjacent suffix array entries.
    """
    sizes = np.array([len(segment) + 1 for segment in stretches])
    ends = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"\0".join([*stretches, b""]), np.uint8) + np.int16(2)
    symbols[ends], symbols[-1] = 1, 0
    predecessors, plcp = permuted_common_prefixes(symbols, suffix_array(symbols))
    is_repeated = (
        np.minimum(plcp, ends.repeat(sizes) - np.arange(len(symbols))) >= length
    )
    is_repeated[predecessors[is_repeated]] = True
    return np.flatnonzero(is_repeated)


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if spans is None:
        return None
    starts = [0, *(s["end"] for s in spans)]
    ends = [*(s["start"] for s in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
