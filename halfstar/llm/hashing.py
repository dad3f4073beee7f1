"""64-bit hashes of words and sliding windows, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

Positions = np.ndarray | slice

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_POWER_CACHE_SIZE = 2**15
_power_cache: dict[int, np.ndarray] = {}


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` unsigned values, in time independent of `width`."""
    return span_hashes(
        values, slice(max(0, len(values) - width + 1)), slice(width, None)
    )


def span_hashes(values: np.ndarray, starts: Positions, ends: Positions) -> np.ndarray:
    """Compute a polynomial rolling hash for each span of unsigned values, using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    (values * _powers(_BASE, len(values))).cumsum(out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_BASE_INVERSE, len(values))[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _powers(base: int, n: int) -> np.ndarray:
    if n > _POWER_CACHE_SIZE:
        return np.full(n, base, np.uint64).cumprod()
    if base not in _power_cache:
        _power_cache[base] = np.full(_POWER_CACHE_SIZE, base, np.uint64).cumprod()
    return _power_cache[base][:n]
