"""Shared NumPy utilities. Ragged arrays are stored as one flat array plus segment offsets."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants: the increment and the two finaliser multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_GOLDEN_GAMMA_INVERSE = pow(_GOLDEN_GAMMA, -1, 1 << 64)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

MAX_WINDOW = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes, dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated values, including their first occurrences."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one half-open interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted table, returning an index for each key and a mask of the keys found."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    byte_offsets = 8 * concat_ranges(1, counts)
    tail_words = (
        words[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(tail_words + byte_offsets.astype(np.uint64) * _GOLDEN_GAMMA),
        sizes_to_offsets(counts),
        np.uint64,
    )
    return mix64(hashes)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash over windows of ``width`` values, in O(1) per window."""
    n_windows = len(values) - width + 1
    if n_windows <= 0 or not width:
        return np.zeros(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.full(len(values), _GOLDEN_GAMMA, np.uint64).cumprod() * values,
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[width:] - prefix_sums[:n_windows])
        * np.full(n_windows, _GOLDEN_GAMMA_INVERSE, np.uint64).cumprod()
    )


def window_minima(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of the upper 56 bits, and its rightmost position, for each window of ``width`` hashes.

    The low byte decreases with distance from the window start, so a single minimum both compares values and breaks ties.
    The window size doubles on each iteration until it reaches ``width``.
    """
    if not 1 <= width <= MAX_WINDOW:
        raise ValueError(f"a window holds 1 to {MAX_WINDOW} hashes, not {width}")
    minima, current_width = hashes | 0xFF, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:] - step)
        current_width += step
    return minima >> 8, np.arange(0xFF, 0xFF + len(minima)) - minima.astype(np.uint8)
