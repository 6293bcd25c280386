"""Tests for the licence scan against a brute-force comparison of all blocks and templates."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.brute_force import license_words
from tests.llm.corpus import (
    write_documents,
    make_documents_df,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import queries
from tillwise.llm.license_templates import PHRASES, LicenseTemplate
from tillwise.llm.licenses import LicenseScan

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
NOTICES = {
    "Released under the MIT License.": "mit",
    "under\nthe--MIT license, twice under the mit license; CC BY-NC": "cc-by-nc,mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "Under version 3 of the GNU Lesser General Public License": "lgpl-3",
    "Licensed under CC BY-SA 4.0.\nAll Rights Reserved": "all-rights-reserved,cc-by-sa",
    "under the MİT license, under the mit licenses": "",
    "The general public has rights under the license": "",
}


def expected_base_rows(rows: list[tuple]) -> Counter:
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = license_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected[doc_id, len(words), len(matches), *start_bounds, ",".join(labels)] += 1
    return expected


def test_phrase_positions_match_brute_force(spark, corpus_dir):
    assert row_multiset(
        queries.license_scan(spark, corpus_dir), *BASE_COLUMNS
    ) == expected_base_rows(read_document_rows(corpus_dir))


def test_assigns_expected_labels_to_notices(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 30)}\n{notice}\n{generate_text(-n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    result_df = queries.license_scan(spark, write_documents(tmp_path, rows))
    assert row_multiset(result_df, *BASE_COLUMNS) == expected_base_rows(rows)
    expected = [(labels, float(bool(labels))) for labels in NOTICES.values()]
    assert [(row.labels, row.score) for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(25)]

    def generate_line(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(1, max_words))
        )

    templates = [LicenseTemplate(f"t{n}", "any", generate_line(14)) for n in range(12)]
    rows = [(n, "\n".join(generate_line(40) for _ in range(4))) for n in range(60)]
    expected = Counter()
    for doc_id, text in rows:
        for block_index, block_text in enumerate(text.split("\n")):
            for label, _, template_text in templates:
                template_words = set(template_text.split())
                containment = Fraction(
                    len(template_words & set(block_text.split())), len(template_words)
                )
                expected[
                    doc_id, block_index, label, float(containment)
                ] += containment >= Fraction(threshold)
    scan = LicenseScan(
        make_documents_df(spark, rows), templates, threshold=float(threshold)
    )
    assert row_multiset(scan.matches()) == +expected
    assert 0 < len(+expected) < len(expected)
