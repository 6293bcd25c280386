"""Suffix array and longest common prefix (LCP) array construction for one shard of bytes.

Sorting uses SA-IS (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction", 2011). The LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array", 2009.
"""

import numpy as np

from tillwise.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets

_EMPTY = -1
_MIN_LOOKAHEAD = 512


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of the bytes, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding one in ``order``.

    If both suffixes follow the same byte, the value is one less than at the previous position. Only
    the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    prev_byte = np.insert(data.astype(np.int16), 0, -1)
    pending = positions[prev_byte[:-1] != prev_byte[predecessor]]

    words = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    match_ends = np.zeros(size, np.int32)
    left = pending
    right = predecessor[pending]
    while len(pending):
        diff_bits = words[left] ^ words[right]
        remaining = size - np.maximum(left, right)
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        match_ends[pending] = left + np.minimum(equal_bytes, remaining)
        can_extend = (equal_bytes == 8) & (remaining > 8)
        pending = pending[can_extend]
        left = left[can_extend] + 8
        right = right[can_extend] + 8
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols terminated by a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _is_s_type(symbols)
    is_lms = np.insert(is_s_type[1:] & ~is_s_type[:-1], 0, False)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)

    order = buckets.induce(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    lms_order = np.cumsum(is_lms, dtype=np.int32)[order[is_lms[order]]] - 1
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if (is_tied := np.bincount(names)[names] > 1).any():
        lms_order[is_tied[lms_order]] = _sort_tied_suffixes(names, is_tied)
    return buckets.induce(lms_positions[lms_order])


def _sort_tied_suffixes(names: np.ndarray, is_tied: np.ndarray) -> np.ndarray:
    """Recursively sort the suffixes of ``names`` that start with a non-unique name.

    A comparison always ends at a unique name, so only the first of each run of those is kept.
    """
    retained = np.flatnonzero(np.append((is_tied | np.roll(is_tied, 1))[:-1], True))
    dense_ranks = np.cumsum(np.bincount(names[retained]) > 0, dtype=np.int32) - 1
    order = retained[_sort_suffixes(dense_ranks[names[retained]])]
    return order[is_tied[order]]


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those smaller than the next suffix at the first differing symbol."""
    runs = run_offsets(symbols)
    run_symbols = symbols[runs[:-1]]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(runs))


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its rank. Equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    matches_prev = np.insert(lengths[1:] == lengths[:-1], 0, False)
    candidates = np.flatnonzero(matches_prev)
    sizes = lengths[candidates]
    is_equal = (
        symbols[concat_ranges(starts[candidates], sizes)]
        == symbols[concat_ranges(starts[candidates - 1], sizes)]
    )
    matches_prev[candidates] = np.logical_and.reduceat(
        is_equal, lengths_to_offsets(sizes)[:-1]
    )
    names = np.empty(len(lms_positions), np.int32)
    names[lms_order] = np.cumsum(~matches_prev) - 1
    return names


class _Buckets:
    """One bucket per first symbol: L-type suffixes fill it from the head, S-type from the tail."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(symbols)
        l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(sizes))
        self._bounds = lengths_to_offsets(sizes)
        sub_bucket_sizes = np.column_stack(
            [l_type_counts, sizes - l_type_counts]
        ).ravel()
        self._for_smaller = np.repeat(
            np.tile([False, True], len(sizes)), sub_bucket_sizes
        )
        self._larger_before = np.insert(np.where(is_s_type, _EMPTY, symbols), 0, _EMPTY)
        self._smaller_before = np.insert(
            np.where(is_s_type, symbols, _EMPTY), 0, _EMPTY
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Position 0 has no predecessor, so it doubles as a placeholder for slots the scan skips.
        order = np.where(self._for_smaller, np.int32(0), np.int32(_EMPTY))
        bucket = self._smaller_before[sorted_lms + 1]
        tails = self._bounds[1:]
        shift = tails - np.bincount(bucket, minlength=len(tails)).cumsum()
        order[np.arange(len(sorted_lms)) + shift[bucket]] = sorted_lms
        _induce_sort(order, self._bounds[:-1].copy(), self._larger_before)
        order[1:][self._for_smaller[1:]] = _EMPTY
        _induce_sort(order[::-1], len(order) - tails, self._smaller_before)
        return order


def _induce_sort(
    order: np.ndarray, next_slot: np.ndarray, predecessor_bucket: np.ndarray
) -> None:
    """Scan ``order`` left to right, appending each suffix's predecessor to its bucket in place.

    All entries before the first empty slot are final, so they are processed in one vectorised step.
    """
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(order):
        block = order[cursor : cursor + lookahead]
        min_index = block.argmin()
        block = block[:min_index] if block[min_index] == _EMPTY else block
        cursor = cursor + len(block)
        lookahead = max(_MIN_LOOKAHEAD, 2 * len(block))
        bucket = predecessor_bucket.take(block)
        inducing = (bucket != _EMPTY).nonzero()[0]
        inducing = inducing[bucket[inducing].argsort(kind="stable")]
        bucket = bucket[inducing].astype(np.int64)
        slots = next_slot[bucket] + np.arange(len(bucket)) - bucket.searchsorted(bucket)
        order[slots] = block[inducing] - 1
        next_slot[bucket] = slots + 1
