"""Test suffix arrays against a naive sort and repeat removal against brute-force window counts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import bytes_outside_spans, repeated_spans
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import queries
from tillwise.llm.repeats import find_repeats, remove_repeats
from tillwise.llm.suffix_array import permuted_lcp, suffix_array


def assert_spans_match(spark, texts: list[str], window: int, **options) -> None:
    actual = sorted(
        find_repeats(
            make_documents_df(spark, enumerate(texts)), window, **options
        ).collect()
    )
    expected_spans = repeated_spans(texts, window)
    assert [list(map(tuple, row.spans)) for row in actual] == expected_spans
    expected_bytes = [
        b"".join(bytes_outside_spans(text, spans))
        for text, spans in zip(texts, expected_spans)
    ]
    assert [bytes(row.kept) for row in actual] == expected_bytes
    assert any(expected_spans) and any(expected_bytes)


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\x00ab\xff"), max_size=300).map(bytes)
)
@example(b"ab" * 700)
@example(b"\x00" * 1000)
@example((generate_text(1, 200) * 3).encode())
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data)
    assert suffix_offsets.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_offsets)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp(data, suffix_offsets)[suffix_offsets].tolist() == expected_lcp


def test_dedup_query(spark, corpus_dir):
    rows = read_document_rows(corpus_dir)
    expected = Counter()
    for (doc_id, text, *_), spans in zip(
        rows, repeated_spans([row[1] for row in rows], 200)
    ):
        n_bytes = len((text or "").encode())
        retained_bytes = b"".join(bytes_outside_spans(text, spans))
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        ] += 1
    assert row_multiset(queries.suffix_array_dedup(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("window", "crowded"), [(12, 4096), (14, 2), (25, 1)])
def test_finds_repeats_in_random_texts_with_small_alphabet(spark, window, crowded):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aaaé", k=rng.randint(0, 150))) for _ in range(80)]
    assert_spans_match(spark, texts, window, crowded_anchor=crowded)


def test_finds_passage_repeated_across_many_documents(spark):
    passage = generate_text(0, 45)
    texts = [
        generate_text(n, n % 50) + passage + generate_text(1000 + n, n % 37)
        for n in range(1, 300)
    ]
    assert_spans_match(spark, texts + [passage] * 100, 200, crowded_anchor=8)


def test_match_requires_full_window_within_one_document(spark):
    base_text = "".join(random.Random(8).choices("abcdefgh", k=700))
    too_short = base_text[:199]
    exact_length = base_text[200:400]
    split_passage = base_text[400:]
    texts = [
        f"1{too_short}2",
        f"3{too_short}4",
        f"5{exact_length}6",
        exact_length,
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    assert repeated_spans(texts, 200) == [[], [], [(1, 201)], [(0, 200)], [], [], []]
    assert_spans_match(spark, texts, 200)


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(0, 60)
    rows = [*make_edge_case_rows(), (20, f"xé{passage}éy"), (21, f"zũ{passage}èw")]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = Counter()
    for (doc_id, text, *_), spans in zip(
        rows, repeated_spans([row[1] for row in rows], 200)
    ):
        retained_text = "".join(
            segment.decode(errors="ignore")
            for segment in bytes_outside_spans(text, spans)
        )
        expected[doc_id, None if text is None else retained_text, "extra"] += 1
    assert row_multiset(cleaned_df, "doc_id", "text", "row") == expected
    assert expected[20, "xy", "extra"] == 1
