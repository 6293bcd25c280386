"""Test token encoding, decoding and counting against the tokenizers library."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import bpe, pieces, queries
from tillwise.llm.ragged import Ragged
from tillwise.llm.token_counts import count_tokens, longest_prefix, tokens_in_prefix

FRAGMENTS = [
    *"aaeeilmrstdvAS019'''!.<|>=-",
    *[" "] * 6,
    *"\n\n\t\r\x1c\x85\u00a0\u2003\u3000\u200b\x00éß日本🙂٣½\u0301",
    *[
        "'re",
        "'ll",
        "'ve",
        "the",
        "tion",
        "<|endoftext|>",
        "<|endof",
        "aaaaaaaa",
        "=====",
    ],
]


def make_edge_case_texts(count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows with frequent whitespace, contractions and special tokens."""
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 24)))) for n in range(count)
    ]


def test_encode_matches_library_on_edge_case_texts(spark, library_ids):
    rows = make_edge_case_texts(4000)
    actual = dict(
        bpe.encode(make_documents_df(spark, rows)).select("doc_id", "ids").collect()
    )
    assert actual == {doc_id: library_ids(text) for doc_id, text in rows}


def test_encode_matches_library_on_token_pairs_across_vocabulary(
    spark, library, library_ids
):
    rng = random.Random(2)
    vocab_size = library.get_vocab_size()
    texts = [
        library.decode([token_id, rng.randrange(vocab_size)])
        for token_id in range(vocab_size)
    ]
    rows = [(n, "\n".join(texts[n::50])) for n in range(50)]
    actual = dict(
        bpe.encode(make_documents_df(spark, rows)).select("doc_id", "ids").collect()
    )
    assert actual == {doc_id: library_ids(text) for doc_id, text in rows}


def test_round_trip_query(spark, corpus_dir, library, library_ids):
    expected = Counter()
    for doc_id, text, *_ in read_document_rows(corpus_dir):
        token_ids = library_ids(text)
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        digests = (
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        expected[doc_id, len(token_ids), *digests] += 1
    assert row_multiset(queries.bpe_round_trip(spark, corpus_dir)) == expected


@pytest.mark.parametrize("packed", [False, True])
def test_decode_restores_original_text(spark, packed):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, make_edge_case_rows()), packed=packed)
    )
    assert row_multiset(decoded_df) == Counter(
        (row[0], row[1] or "") for row in make_edge_case_rows()
    )


def test_decode_matches_library_on_arbitrary_ids(spark, library):
    rng = random.Random(3)
    sequences = [rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(300)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, 64, -5])]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    expected = dict(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    )
    assert dict(decoded_df.collect()) == expected | {-1: "", -2: "a"}


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_piece_cache_resets_when_full(monkeypatch):
    cache_misses = []
    cache = pieces.PieceCache(
        lambda missing: cache_misses.extend(missing) or map(list, missing)
    )
    words = Ragged.of_bytes([b"ab", b"c", b"ab"])
    assert cache(words).to_lists() == cache(words).to_lists()
    assert cache_misses == [b"ab", b"c"]
    monkeypatch.setattr(pieces, "CACHE_BYTES", 0)
    assert cache(words).to_lists().to_pylist() == [[97, 98], [99], [97, 98]]
    assert cache_misses == [b"ab", b"c"] * 2


def test_prefix_token_counts_match_encoding_each_prefix(spark, library_ids):
    rows = make_edge_case_texts(1500)
    budgets = [0, 5, 1000]
    prefix_tokens_col = col("prefix_tokens")
    counts_df = count_tokens(
        make_documents_df(spark, rows), budgets=budgets, keep_table=True
    ).withColumns(
        {
            "in_seven": tokens_in_prefix(prefix_tokens_col, 7),
            "within_five": longest_prefix(prefix_tokens_col, 5),
        }
    )
    for row, (_, text) in zip(sorted(counts_df.collect()), rows, strict=True):
        expected_counts = [
            len(library_ids(text[:stop])) for stop in range(len(text) + 1)
        ]
        max_prefix_lengths = [
            max(k for k, count in enumerate(expected_counts) if count <= budget)
            for budget in budgets
        ]
        assert (row.prefix_tokens, row.fitting_chars) == (
            expected_counts,
            max_prefix_lengths,
        ), text
        assert (row.in_seven, row.within_five) == (
            len(library_ids(text[:7])),
            max_prefix_lengths[1],
        )


def test_token_count_query(spark, corpus_dir, library_ids):
    expected = Counter()
    for doc_id, text, *_ in read_document_rows(corpus_dir):
        n_tokens = len(library_ids(text))
        expected[doc_id, len((text or "").encode()), n_tokens, n_tokens > 512] += 1
    result_df = queries.token_counts(spark, corpus_dir)
    assert (
        row_multiset(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
