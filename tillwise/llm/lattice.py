"""Word segmentation lattices over a token vocabulary, and the forward-backward algorithm."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from tillwise.llm.ragged import Ragged, run_offsets


@dataclass(frozen=True)
class Lattice:
    """A graph with a vertex per byte boundary and an edge per token occurrence in a word.

    Every segmentation splits at a boundary that no token crosses, so a word divides into *parts*
    that are summed independently. A part's segmentations are the paths from vertex ``first`` to
    ``last``. Edge weights have one column per model and are log probabilities to avoid underflow.
    """

    first_parts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    part: np.ndarray
    source: np.ndarray
    target: np.ndarray
    token: np.ndarray

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return np.add.reduceat(self._forward(weights)[self.last], self.first_parts)

    def edge_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is in its word's segmentation."""
        forward = self._forward(weights)
        backward_depth = self.last[self.part] - self.source
        backward = self._sum_paths(self.target, self.source, backward_depth, weights)
        log_joint = forward[self.source] + weights + backward[self.target]
        return np.exp(log_joint - forward[self.last[self.part]])

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        depth = self.target - self.first[self.part]
        return self._sum_paths(self.source, self.target, depth, weights)

    def _sum_paths(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, vectorised across all parts, one byte of depth at a time."""
        log_sums = np.zeros((self.last[-1] + 1, weights.shape[1]))
        order = np.argsort(depth << 32 | target)
        source = source[order]
        target = target[order]
        weights = weights.take(order, axis=0)
        edge_offsets = run_offsets(target)
        vertices = target[edge_offsets[:-1]]
        levels = run_offsets(depth[order[edge_offsets[:-1]]])
        group_starts = edge_offsets[:-1] - np.repeat(
            edge_offsets[levels[:-1]], np.diff(levels)
        )
        for (lo, start), (hi, stop) in pairwise(
            zip(levels.tolist(), edge_offsets[levels].tolist())
        ):
            path_scores = log_sums.take(source[start:stop], 0) + weights[start:stop]
            log_sums[vertices[lo:hi]] = np.logaddexp.reduceat(
                path_scores, group_starts[lo:hi]
            )
        return log_sums


class TokenTrie:
    """A vocabulary trie with vectorised matching from every position in a batch of words."""

    def __init__(self, tokens: list[bytes]):
        nodes = {b"": 0}
        for token in tokens:
            for length in range(1, len(token) + 1):
                nodes.setdefault(token[:length], len(nodes))
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._token_at = np.full(len(nodes), -1)
        self._token_at[[nodes[token] for token in tokens]] = np.arange(len(tokens))

    def lattice(self, words: Ragged) -> Lattice:
        """Build the lattice of all token occurrences in ``words``. No word may be empty."""
        word_idx = np.repeat(np.arange(len(words)), words.lengths)
        word_stop = words.offsets[1:][word_idx]
        start = np.arange(len(word_idx))
        node = np.zeros(len(word_idx), np.int64)
        matches, length = [], 0
        while len(start):
            node = self._edges.get_indexer(node << 8 | words.values[start + length]) + 1
            length += 1
            token = self._token_at[node]
            match_start = start[token >= 0]
            matches.append((match_start, match_start + length, token[token >= 0]))
            can_extend = (node > 0) & (start + length < word_stop[start])
            start, node = start[can_extend], node[can_extend]
        start, stop, token = map(np.concatenate, zip(*matches))
        size = len(word_idx) + 1
        crossings = np.cumsum(
            np.bincount(start + 1, None, size) - np.bincount(stop, None, size)
        )
        splits = np.flatnonzero(crossings == 0)
        part = (np.cumsum(crossings == 0) - 1)[start]
        part_ids = np.arange(len(splits) - 1)
        bounds = (
            splits.searchsorted(words.offsets[:-1]),
            splits[:-1] + part_ids,
            splits[1:] + part_ids,
        )
        return Lattice(*bounds, word_idx[start], part, start + part, stop + part, token)
