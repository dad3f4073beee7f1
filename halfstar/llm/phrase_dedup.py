"""Remove repeated word sequences using one Aho-Corasick automaton per shard.

The set of repeated phrases grows with the corpus, so it cannot fit in a single task, and scanning
every text with every automaton would be quadratic. Instead, each document segment is routed to the
one shard whose automaton can contain its phrases.
"""

from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import attach, digest, per_text_udf, utf8
from halfstar.llm.hashing import mix64, window_hashes
from halfstar.llm.repeats import WORDS, RepeatSearch, ShardingConfig
from halfstar.operators.joins import shuffled_lookup


def remove_repeated_phrases(
    docs: DataFrame, words: int = 35, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every word of `text` that is part of a repeated n-gram of length `words`.

    Texts are split on ASCII whitespace, and words are compared without normalization. Adds
    `removed`, the maximal spans as word offsets (`start` inclusive, `end` exclusive), and `kept`,
    the text without those words and their trailing whitespace. All other whitespace is preserved.

    All occurrences are removed, including the first. They are matched against the original input
    and may overlap or fall within the same document, but never span documents. Null texts are
    treated as empty, texts shorter than `words` words are unchanged, and duplicate rows count as
    repeats of each other. Only `text` is read, with no length limit. Empty input returns no rows.
    """
    spans = RepeatSearch(words, WORDS, _find_phrase_starts, sharding).spans(docs)
    text = utf8("row.text")
    cleaned = per_text_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), text), "spans"
    )
    removed = F.coalesce("spans", F.array())
    kept = F.coalesce(cleaned, text).cast("string")
    return attach(
        docs, digest(utf8()), spans, shuffled_lookup, removed=removed, kept=kept
    )


def _find_phrase_starts(stretches: list[bytes], words: int) -> np.ndarray:
    """Build an automaton of the shard's repeated phrases and return each match's word offset."""
    # Separate segments with a newline token, which cannot occur inside a word.
    joined = b" " + b" \n ".join(stretches) + b" "
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    text = joined.decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    # Cover each passage with fixed-length phrases so that at most one match ends at any word.
    for first, last in _find_repeated_passages(joined, space_offsets, words):
        for start in (*range(first, last, words), last):
            automaton.add_word(
                text[space_offsets[start] : space_offsets[start + words] + 1]
            )
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    return (
        np.searchsorted(space_offsets, [end for end, _ in automaton.iter(text)]) - words
    )


def _find_repeated_passages(
    text: bytes, space_offsets: np.ndarray, words: int
) -> list[tuple[int, int]]:
    """Return the first and last window index of each passage that repeats an earlier one.

    Candidates are found by hash and verified by comparing bytes. A mismatch indicates a hash
    collision, in which case the search is retried with a new seed.
    """
    word_ids = (
        pa.array(text[1:-1].split(b" "))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )
    segment_ids = np.append(
        0, np.cumsum(np.frombuffer(text, np.uint8)[space_offsets[:-1] + 1] == ord("\n"))
    )
    windows = np.flatnonzero(segment_ids[words:] == segment_ids[:-words])

    def get_passage(first: int, n_windows: int) -> bytes:
        return text[space_offsets[first] : space_offsets[first + n_windows + words - 1]]

    for seed in count(1):
        hashes = window_hashes(mix64(word_ids + (seed << 32)), words)[windows]
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        sources = windows[first_indices[inverse]]
        repeats = windows[sources < windows]
        sources = sources[sources < windows]
        continues_run = (np.diff(repeats, prepend=-2) == 1) & (
            np.diff(sources, prepend=-2) == 1
        )
        run_starts = np.flatnonzero(~continues_run)
        run_lengths = np.diff(run_starts, append=len(repeats))
        candidates = np.column_stack(
            [repeats[run_starts], sources[run_starts], run_lengths]
        ).tolist()
        if all(
            get_passage(first, n) == get_passage(source, n)
            for first, source, n in candidates
        ):
            return [(first, first + n - 1) for first, _, n in candidates]


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if spans is None:
        return None
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    starts = [0, *(offsets[span["end"]] for span in spans)]
    ends = [*(offsets[span["start"]] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
