"""Elias-Fano coding: ``n`` ascending integers below ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are packed contiguously. Value ``i`` also sets bit ``i + high part`` in
a bit vector, so finding the ``i``-th set bit (select) recovers the high part. The position of
every ``SELECT_STEP``-th set bit is stored, so a select can start scanning near its target.
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256

# Header fields: value count, low bits per value, and number of 64-bit words in the bit vector.
_HEADER = struct.Struct("<III")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned integers with random access."""

    count: int
    low_width: int
    high: np.ndarray
    samples: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing array of unsigned integers."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low_bits = values[:, None] >> np.arange(low_width, dtype=np.uint64) & _ONE
        positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros((positions.max(initial=0) // 64 + 1) * 64, bool)
        high_bits[positions] = True
        high = np.packbits(high_bits, bitorder="little").view("<u8")
        low = np.packbits(low_bits.astype(bool), bitorder="little")
        return cls(count, low_width, high, positions[::SELECT_STEP].astype("<u4"), low)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` as a zero-copy view."""
        count, low_width, num_words = _HEADER.unpack_from(data)
        high = np.frombuffer(data, "<u8", num_words, _HEADER.size)
        samples = np.frombuffer(
            data, "<u4", -(-count // SELECT_STEP), _HEADER.size + high.nbytes
        )
        low = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + high.nbytes + samples.nbytes
        )
        return cls(count, low_width, high, samples, low)

    def to_bytes(self) -> bytes:
        """Serialise the header, bit vector, select samples and low bits, in that order."""
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        shifts = np.arange(self.low_width)
        bit_offsets = indexes[:, None] * self.low_width + shifts
        low = ((self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << shifts).sum(
            axis=1
        )
        high = (self._select(indexes) - indexes).astype(np.uint64)
        return high << np.uint64(self.low_width) | low.astype(np.uint64)

    def _select(self, indexes: np.ndarray) -> np.ndarray:
        sample_pos = self.samples[indexes // SELECT_STEP]
        to_skip = indexes % SELECT_STEP
        word_idx = (sample_pos // 64).astype(np.int64)
        shift = (sample_pos % 64).astype(np.uint64)
        words = self.high[word_idx] >> shift << shift
        while (needs_next_word := np.bitwise_count(words) <= to_skip).any():
            to_skip[needs_next_word] -= np.bitwise_count(words[needs_next_word])
            word_idx[needs_next_word] += 1
            words[needs_next_word] = self.high[word_idx[needs_next_word]]
        for skipped in range(to_skip.max(initial=0)):
            words &= words - (to_skip > skipped)
        return word_idx * 64 + np.bitwise_count(~words & words - _ONE)
