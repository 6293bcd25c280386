"""Exact token counts for every prefix of every document.

A prefix's token count is one more than the count before its last token, so a single pass fills the
whole table. Finding a truncation point or the token count of a prefix is then a lookup.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)

from tillwise.llm.bpe import broadcast_tokenizer
from tillwise.llm.documents import doc_id, whole_text
from tillwise.llm.merges import MergeTable, merge_table
from tillwise.llm.pieces import (
    PieceCache,
    PreTokenizedTexts,
    is_continuation_byte,
    pre_tokenize,
)
from tillwise.llm.ragged import Ragged, lengths_to_offsets
from tillwise.llm.tasks import Batches, Columns, map_tasks


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars`` per row, without a shuffle.

    ``fitting_chars[i]`` is the length, in code points, of the longest prefix that encodes to at
    most ``budgets[i]`` tokens. With ``keep_table``, ``prefix_tokens[k]`` is the token count of the
    first ``k`` code points encoded on their own; save it for later lookups with
    ``tokens_in_prefix`` and ``longest_prefix``. All counts are zero for a null or empty text.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("budgets must not be negative")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_partition_tokens(chunks: Batches) -> Iterator[Columns]:
        counter = PrefixCounter(merge_table(tokenizer_bc.value))
        for chunk in chunks:
            texts = Ragged.of_bytes(chunk["text"])
            table = counter.table(texts)
            totals = table.values[table.offsets[1:] - 1]
            columns = [
                chunk["doc_id"],
                texts.lengths,
                totals,
                _fitting_prefix_lengths(table, budgets).to_lists(),
            ]
            yield [*columns, table.to_lists()] if keep_table else columns

    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars array<long>"
    schema += ", prefix_tokens array<int>" if keep_table else ""
    return map_tasks(
        docs.select(doc_id(), whole_text()), count_partition_tokens, schema
    )


def tokens_in_prefix(prefix_tokens: Column, chars: Column | int) -> Column:
    """Return the token count of the first ``chars`` code points, or of the whole text if shorter."""
    return get(prefix_tokens, least(lit(chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix that fits in ``budget`` tokens.

    Completing a word can lower the count, so the table is searched from the end.
    """
    within_budget = transform(reverse(prefix_tokens), lambda count: count <= budget)
    return size(prefix_tokens) - nullif(array_position(within_budget, True), lit(0))


class PrefixCounter:
    """Combines the prefix token counts of pre-tokenized pieces into counts for whole texts."""

    def __init__(self, merges: MergeTable):
        self._specials = merges.specials
        self._counts_of = PieceCache(lambda pieces: map(merges.prefix_counts, pieces))

    def table(self, texts: Ragged) -> Ragged:
        """Return the token counts of the first 0, 1, 2, ... code points of each text."""
        pre_tokenized, cumulative = self._running_counts(texts)

        # Recount the last two pieces of prefixes that pre-tokenize differently from the full text.
        stops = pre_tokenized.unsettled
        first_pieces = pre_tokenized.first_pieces[texts.row_of(stops - 1)]
        starts = pre_tokenized.pieces.offsets[
            np.maximum(pre_tokenized.pieces.row_of(stops - 1) - 1, first_pieces)
        ]
        tails = Ragged.cut(texts.values, starts, stops - starts)
        cumulative[stops] = cumulative[starts] + np.diff(
            self._running_counts(tails)[1][tails.offsets]
        )

        char_boundaries = np.flatnonzero(
            np.append(~is_continuation_byte(texts.values), True)
        )
        char_offsets = char_boundaries.searchsorted(texts.offsets)
        table = Ragged.cut(
            cumulative[char_boundaries], char_offsets[:-1], np.diff(char_offsets) + 1
        )
        counts = table.values - np.repeat(cumulative[texts.offsets[:-1]], table.lengths)
        return Ragged(counts, table.offsets)

    def _running_counts(self, texts: Ragged) -> tuple[PreTokenizedTexts, np.ndarray]:
        """Pre-tokenize and count the tokens before each byte offset, cumulatively across texts."""
        pre_tokenized = pre_tokenize(texts, self._specials)
        piece_counts = self._counts_of(pre_tokenized.pieces)
        token_offsets = lengths_to_offsets(
            piece_counts.values[piece_counts.offsets[1:] - 1]
        ).astype(np.int32)
        return pre_tokenized, np.insert(
            piece_counts.values + np.repeat(token_offsets[:-1], piece_counts.lengths),
            0,
            0,
        )


def _fitting_prefix_lengths(table: Ragged, budgets: Sequence[int]) -> Ragged:
    lengths = np.empty((len(table), len(budgets)), np.int64)
    for index, budget in enumerate(budgets):
        within_budget = np.flatnonzero(table.values <= budget)
        lengths[:, index] = (
            within_budget[within_budget.searchsorted(table.offsets[1:]) - 1]
            - table.offsets[:-1]
        )
    return Ragged(lengths.ravel(), np.arange(len(table) + 1) * len(budgets))
