"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", both 2009.

`symbols` must be a signed integer array ending in a unique sentinel 0, its smallest value.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PENDING = -1

# Below this many slots, a scalar loop is faster than vectorised operations.
_MIN_SWEEP = 96


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return np.argsort(symbols)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # The first induced sort orders the leftmost S-type (LMS) substrings. Their ranks form a reduced
    # string of at most half the length, whose suffix array orders the seeds for the second sort.
    order = _induced_sort(symbols, is_s_type, counts, lms_positions)
    sorted_lms = order[is_lms[order]]
    lms_indices = np.cumsum(is_lms)[sorted_lms] - 1
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs = (
        _common_prefixes(symbols, sorted_lms[1:], sorted_lms[:-1], limits) < lengths[1:]
    )
    reduced = np.zeros(len(lms_positions), np.int32)
    reduced[lms_indices[1:]] = np.cumsum(differs)
    return _induced_sort(
        symbols, is_s_type, counts, lms_positions[suffix_array(reduced)]
    )


def permuted_common_prefixes(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's predecessor in `order` and their LCP length, indexed by text position."""
    n = len(symbols)
    previous = np.zeros(n, np.int32)
    previous[order[1:]] = order[:-1]
    # If both suffixes are preceded by the same symbol, the LCP is reducible: PLCP[i - 1] - 1.
    irreducible = np.flatnonzero(
        np.append(True, symbols[:-1] != symbols[previous[1:] - 1])
    )
    ends = irreducible + _common_prefixes(
        symbols, irreducible, previous[irreducible], n - 1 - irreducible
    )
    return previous, ends.repeat(np.diff(irreducible, append=n)) - np.arange(n)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next), based on the first symbol change."""
    deltas = np.diff(symbols)
    changes = np.flatnonzero(deltas)
    return np.append((deltas[changes] > 0).repeat(np.diff(changes, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds, then induce L-type suffixes left to right and S-type right to left."""
    n, ends = len(symbols), np.cumsum(counts)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(counts))
    s_type_slots = np.arange(n) >= (ends - counts + l_type_counts).repeat(counts)
    # Suffix 0 induces nothing, so it is a safe placeholder for slots the first scan leaves empty.
    order = np.where(s_type_slots, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(order, ends - counts + l_type_counts, symbols[seeds], seeds)
    _scan(order, ends - counts, _predecessor_buckets(symbols, ~is_s_type))
    order[s_type_slots] = _PENDING
    order[0] = n - 1
    reversed_order = order[::-1].copy()
    _scan(reversed_order, n - ends, _predecessor_buckets(symbols, is_s_type))
    return reversed_order[::-1]


def _predecessor_buckets(symbols: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the symbol preceding each suffix, or -1 unless `mask` selects that symbol's position."""
    return np.append(np.int32(-1), np.where(mask[:-1], symbols[:-1], -1))


def _scan(order: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan the slots in order, appending each suffix's predecessor to its bucket.

    Writes only target pending slots, so all slots before the next pending one can be batched.
    """
    order_view = memoryview(order)
    heads_view = memoryview(heads)
    buckets_view = memoryview(prev_buckets)
    offset, batch_size = 0, _MIN_SWEEP
    while offset < len(order):
        lookahead = order[offset : offset + 4 * batch_size]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if batch_size >= _MIN_SWEEP:
            buckets = prev_buckets.take(lookahead[:batch_size])
            valid_indices = (buckets >= 0).nonzero()[0]
            _append_to_buckets(
                order, heads, buckets[valid_indices], lookahead[valid_indices] - 1
            )
        else:
            batch_size = _MIN_SWEEP
            for suffix in order_view[offset : offset + batch_size]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    order_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        offset += batch_size


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write suffixes at their bucket heads in stable order, and advance the heads."""
    ranks = np.arange(len(buckets))
    keys = buckets.astype(np.int64) << 32 | ranks
    keys.sort()
    buckets = keys >> 32
    group_starts = ranks.copy()
    group_starts[1:] *= buckets[1:] != buckets[:-1]
    targets = heads[buckets] + ranks - np.maximum.accumulate(group_starts)
    order[targets] = suffixes[keys & 0xFFFFFFFF]
    heads[buckets] = targets + 1


def _common_prefixes(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, stopping after the block that reaches its limit."""
    padded = np.pad(symbols, (0, len(symbols) + 4))
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    offset = 0
    width = 4
    while len(active):
        windows = sliding_window_view(padded[offset:], width)
        differs = windows[left[active]] != windows[right[active]]
        first_mismatch = differs.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~differs[:, 0]
        lengths[active] = offset + np.where(all_equal, width, first_mismatch)
        offset, width = offset + width, 2 * width
        active = active[all_equal & (limits[active] > offset)]
    return lengths
