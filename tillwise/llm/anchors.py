"""Anchors (minimizers): keys shared by all identical byte windows and most adjacent ones.

The anchor of a window is its seed (a fixed-length substring) with the minimum hash, the leftmost
on a tie. It depends only on the window's content, so partitioning by anchor co-locates all
duplicate windows, using one key per run of windows rather than one per byte.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillwise.llm.hashing import GOLDEN_MULTIPLIER, mix_bits
from tillwise.llm.ragged import Ragged, run_offsets

_BLOCK_BITS = 16


class AnchorRuns(NamedTuple):
    """Runs of windows in text ``row`` that begin in ``[start, stop)`` and share an ``anchor``.

    ``lead`` is the byte offset of the anchor's seed within the run's first window.
    """

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray


def seed_length(window: int) -> int:
    """Return a seed length long enough to make chance matches rare, short enough for long runs."""
    return max(1, window * 3 // 10)


def anchor_runs(texts: Ragged, window: int) -> Iterator[AnchorRuns]:
    """Yield runs covering every window that lies within one text, in cache-sized blocks."""
    seed_len = seed_length(window)
    block_size = 1 << _BLOCK_BITS
    index_bits = np.uint64((block_size + window).bit_length())
    for offset in range(0, len(texts.values) - window + 1, block_size):
        data = texts.values[offset : offset + block_size + window - 1]
        hashes = _rolling_reduce(
            (data + np.uint64(1)) * GOLDEN_MULTIPLIER, seed_len, _combine_hashes
        )
        sort_keys = hashes >> index_bits << index_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _rolling_reduce(sort_keys, window - seed_len + 1, np.minimum)
        runs = run_offsets(min_keys)
        seed_pos = (min_keys[runs[:-1]] % (np.uint64(1) << index_bits)).astype(np.int64)

        row = texts.row_of(offset + seed_pos)
        base = texts.offsets[row]
        start = np.maximum(offset + runs[:-1], base)
        stop = np.minimum(offset + runs[1:], texts.offsets[row + 1] - window + 1)
        columns = (
            hashes[seed_pos].view(np.int64),
            row,
            start - base,
            stop - base,
            offset + seed_pos - start,
        )
        yield AnchorRuns(*(column[start < stop] for column in columns))


def _rolling_reduce(values: np.ndarray, window: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``window`` values, doubling the span at each step."""
    span = 1
    while span < window:
        step = min(span, window - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = mix_bits(left)
    mixed += right
    return mixed
