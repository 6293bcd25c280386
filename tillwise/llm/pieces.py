r"""Pre-tokenization: split texts into pieces whose boundaries no byte-level token crosses.

Byte-level tokenizers first split a text with this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on neighbouring characters, so a few vectorised comparisons find all
boundaries in a chunk. Most pieces are common words, so their results are cached per task.
"""

import re
from array import array
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.ragged import Ragged, concat_ranges

LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

CACHE_BYTES = 64 << 20
_ENTRY_OVERHEAD = 120


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Pre-tokenization result for a chunk of texts.

    Text ``i`` consists of the pieces from ``first_pieces[i]`` up to ``first_pieces[i + 1]``.
    ``kinds`` holds the class of each piece's last character. ``unsettled`` holds the byte offsets
    at which truncating a text would change how its last two pieces are split.
    """

    pieces: Ragged
    first_pieces: np.ndarray
    kinds: np.ndarray
    unsettled: np.ndarray


def pre_tokenize(
    texts: Ragged, special_tokens: Collection[bytes] = ()
) -> PreTokenizedTexts:
    """Split UTF-8 texts into pieces. Every occurrence of a special token is its own piece."""
    data, size = texts.values, len(texts.values)
    special_starts, special_stops = _find_special_tokens(texts, special_tokens)
    hard_boundaries = np.zeros(size + 1, bool)
    hard_boundaries[np.concatenate([texts.offsets, special_starts, special_stops])] = (
        True
    )

    char_classes = _classify_bytes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:size] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    # Split off the last character of a whitespace run when more text follows.
    is_space = char_classes == SPACE
    run_stops = (
        np.flatnonzero(
            is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~hard_boundaries[2:size]
        )
        + 2
    )
    last_char_starts = run_stops - 1
    for _ in range(2):
        last_char_starts -= is_continuation_byte(data[last_char_starts])
    boundaries[last_char_starts] = True

    inside_specials = concat_ranges(
        special_starts + 1, special_stops - special_starts - 1
    )
    unstable_offsets = [run_stops, inside_specials]
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:size])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
        unstable_offsets += [matches + 2] * (len(suffix) - 1)
    boundaries[inside_specials] = False

    offsets = np.flatnonzero(boundaries)
    first_pieces = offsets.searchsorted(texts.offsets)
    last_char_classes = char_classes[offsets[1:] - 1]
    return PreTokenizedTexts(
        Ragged(data, offsets),
        first_pieces,
        last_char_classes,
        np.concatenate(unstable_offsets),
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


class PieceCache:
    """Memoises a function from pieces to lists of numbers, caching up to ``CACHE_BYTES``."""

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[list]], typecode: str = "i"
    ):
        self._compute, self._typecode = compute, typecode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, pieces: Ragged) -> Ragged:
        results, inverse_indices = self.distinct(pieces)
        return results.take(inverse_indices)

    def distinct(self, pieces: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the results for the distinct pieces, and each input piece's index into them."""
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cached = self._known
        dict_encoded = pieces.to_binary().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        misses = [piece for piece in distinct_pieces if piece not in cached]
        results = [
            array(self._typecode, result).tobytes() for result in self._compute(misses)
        ]
        cached.update(zip(misses, results, strict=True))
        self._bytes += sum(map(len, misses + results)) + _ENTRY_OVERHEAD * len(misses)
        packed = Ragged.of_bytes([cached[piece] for piece in distinct_pieces])
        values = packed.values.view(self._typecode)
        return (
            Ragged(values, packed.offsets // values.itemsize),
            dict_encoded.indices.to_numpy(),
        )


def _find_special_tokens(
    texts: Ragged, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, stop in pairwise(texts.offsets.tolist()):
            spans += [
                match.span()
                for match in pattern.finditer(texts.values.data, start, stop)
            ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.array(
        [_classify_code_point(byte) for byte in range(256)], np.uint8
    )[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse_indices = np.unique(code_points, return_inverse=True)
    non_ascii_classes = np.array(
        [_classify_code_point(code_point) for code_point in distinct.tolist()], np.uint8
    )[inverse_indices]
    char_classes[non_ascii] = non_ascii_classes[
        np.cumsum(~is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return SPACE
