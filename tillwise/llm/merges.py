"""Byte-pair encoding (BPE) by dynamic programming over prefixes, without replaying the merges.

Dropping the last token of an encoding gives the encoding of a shorter prefix. Each prefix therefore
has a unique last token: the only suffix token that is compatible with the last token of the
preceding prefix (see ``MergeTable.stay_apart``). A single pass finds this token for every prefix.
"""

import json
import math
from collections import deque
from functools import lru_cache

MAX_CACHE_ENTRIES = 1 << 17

# Vocabulary files map printable bytes to themselves and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}
_BYTE_TO_CODE_POINT |= {byte: byte for byte in _PRINTABLE_BYTES}


def bytes_to_unicode(piece: bytes) -> str:
    """Convert bytes to the Unicode representation used in vocabulary files."""
    return piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def parse_tokenizer(content: bytes) -> dict:
    """Parse a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    option_keys = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, option_keys),
    ]
    for token in config["added_tokens"]:
        options += [token["lstrip"], token["rstrip"], token["single_word"]]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if "merges" not in model or not is_byte_level or any(options):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normalisation or affixes"
        )
    return config


def special_token_ids(config: dict) -> dict[bytes, int]:
    """Map special tokens to their ids. Each is encoded as a single token wherever it occurs."""
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


class SuffixMatcher:
    """Aho-Corasick automaton that finds the tokens matching a suffix of the input after each byte.

    The first match is ``longest[state]``; follow ``shorter`` for the rest, down to a single byte.
    """

    def __init__(self, tokens: dict[int, bytes]):
        children, self.longest = [{}], [None]
        for token, token_bytes in tokens.items():
            state = 0
            for byte in token_bytes:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
                    self.longest.append(None)
            self.longest[state] = token
        self._edges = {
            state << 8 | byte: child
            for state, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._fallback = [0] * len(children)
        self.shorter = [None] * (max(tokens) + 1)
        queue = deque(children[0].values())
        while queue:
            state = queue.popleft()
            for byte, child in children[state].items():
                fallback = self._fallback[child] = self.step(
                    self._fallback[state] << 8 | byte
                )
                if self.longest[child] is None:
                    self.longest[child] = self.longest[fallback]
                else:
                    self.shorter[self.longest[child]] = self.longest[fallback]
                queue.append(child)

    def step(self, edge: int) -> int:
        """Return the next state for ``state << 8 | byte``. One exists, as every byte is a token."""
        while edge not in self._edges:
            edge = self._fallback[edge >> 8] << 8 | edge & 0xFF
        return self._edges[edge]


class MergeTable:
    """Byte-level BPE vocabulary, indexed for encoding pieces incrementally by prefix."""

    def __init__(self, content: bytes):
        config = parse_tokenizer(content)
        vocab = config["model"]["vocab"]
        self.specials = special_token_ids(config)
        bytes_by_token = {
            token: token_bytes for token_bytes, token in self.specials.items()
        }
        for token_str, token in vocab.items():
            if token not in bytes_by_token:
                bytes_by_token[token] = token_str.translate(_CODE_POINT_TO_BYTE).encode(
                    "latin-1"
                )
        self.spellings = [
            bytes_by_token.get(token, b"") for token in range(max(bytes_by_token) + 1)
        ]
        self._lengths = [len(token_bytes) for token_bytes in self.spellings]

        # Rank of the merge that creates each token; -1 for single bytes, which precede all merges.
        self._born = {
            token: -1 for token_str, token in vocab.items() if len(token_str) == 1
        }
        if len(self._born) != 256:
            raise ValueError("the tokenizer must have a token for every byte")
        self._ranks, self._parts = {}, {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if all(part in self._born for part in pair) and self.stay_apart(*pair):
                self._born[token], self._parts[token], self._ranks[pair] = (
                    rank,
                    pair,
                    rank,
                )

        self._matcher = SuffixMatcher(
            {token: self.spellings[token] for token in self._born}
        )
        self._step = lru_cache(MAX_CACHE_ENTRIES)(self._matcher.step)
        self._stay_apart = lru_cache(MAX_CACHE_ENTRIES)(self.stay_apart)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: their joined bytes encode to the same pair.

        Undoes their merges in reverse rank order, checking at each step that the pair at the
        boundary has no merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._parts[left][1]
            elif self._born[right] >= 0:
                rank_limit = self._born[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes) -> list[int | None]:
        """Return the last token in the encoding of each prefix of ``piece``, from length 0."""
        step = self._step
        is_compatible = self._stay_apart
        lengths = self._lengths
        longest = self._matcher.longest
        shorter = self._matcher.shorter
        last_ids, state = [None], 0
        for byte in piece:
            state = step(state << 8 | byte)
            token = longest[state]
            while (prev := last_ids[-lengths[token]]) is not None and not is_compatible(
                prev, token
            ):
                token = shorter[token]
            last_ids.append(token)
        return last_ids

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece as token ids by backtracking through the last tokens of its prefixes."""
        if piece in self.specials:
            return [self.specials[piece]]
        last_ids = self.last_tokens(piece)
        stop = len(piece)
        ids = []
        while stop:
            ids.append(last_ids[stop])
            stop -= self._lengths[last_ids[stop]]
        return ids[::-1]

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Return the token count of each prefix of ``piece``, from length 1."""
        if piece in self.specials:
            return [1] * len(piece)
        counts, lengths = [0], self._lengths
        for token in self.last_tokens(piece)[1:]:
            counts.append(counts[-lengths[token]] + 1)
        return counts[1:]


@lru_cache(maxsize=1)
def merge_table(content: bytes) -> MergeTable:
    """Return the merge table for a tokenizer file, cached per Python worker."""
    return MergeTable(content)
