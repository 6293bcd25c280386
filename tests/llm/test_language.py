"""Tests for language identification: lattice sums against brute force, and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    write_documents,
    make_documents_df,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import queries
from tillwise.llm.language import LanguageModel
from tillwise.llm.lattice import TokenTrie
from tillwise.llm.ragged import Ragged

TOKENS = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabc"]
# Two synthetic languages that share half their syllables, and one in another script.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ren".split(),
    "bb": "ka lo tus vel".split(),
    "cc": list("日本語の文"),
}


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [(n, token) for n, token in enumerate(TOKENS) if word.startswith(token)]
    return [
        [n, *rest]
        for n, token in prefixes
        for rest in segmentations(word[len(token) :])
    ]


def make_labelled_rows(n_rows: int, n_words: int) -> list[tuple]:
    labels = enumerate(list(LANGUAGE_SYLLABLES) * (n_rows // 3))
    return [
        (n, generate_text(n + n_words, n_words, LANGUAGE_SYLLABLES[lang]), lang, "web")
        for n, lang in labels
    ]


def test_lattice_sums_over_all_segmentations():
    words = [b"abcabc", b"a", b"aaaaab", b"cabcbc"]
    token_probs = np.random.default_rng(0).dirichlet(np.ones(len(TOKENS)), 2).T
    lattice = TokenTrie(TOKENS).lattice(Ragged.of_bytes(words))
    weights = np.log(token_probs)[lattice.token]
    log_likelihoods = lattice.log_likelihoods(weights)
    edge_probs = lattice.edge_probabilities(weights)
    for index, word in enumerate(words):
        paths = [(path, token_probs[path].prod(axis=0)) for path in segmentations(word)]
        likelihood = sum(prob for _, prob in paths)
        np.testing.assert_allclose(log_likelihoods[index], np.log(likelihood))
        for token in range(len(TOKENS)):
            expected = (
                sum(path.count(token) * prob for path, prob in paths) / likelihood
            )
            edge_mask = (lattice.word == index) & (lattice.token == token)
            np.testing.assert_allclose(edge_probs[edge_mask].sum(axis=0), expected)


def test_long_word_does_not_underflow():
    lattice = TokenTrie(TOKENS).lattice(Ragged.of_bytes([b"b" * 5000]))
    log_likelihoods = lattice.log_likelihoods(
        np.full((len(lattice.token), 1), math.log(0.01))
    )
    assert log_likelihoods[0, 0] == pytest.approx(5000 * math.log(0.01))


def test_held_out_accuracy(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_document_rows(sample_dir)}
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97


def test_every_row_has_valid_prediction_and_score(spark, corpus_dir):
    rows = read_document_rows(corpus_dir)
    result = queries.language_id(spark, corpus_dir).collect()
    expected_undetermined = Counter(
        (row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in result)
        == expected_undetermined
    )
    for row in result:
        assert row.lang_pred in {"und"} | {lang for _, _, lang, _ in rows}
        assert row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1


def test_predictions_ignore_sources_and_held_out_labels(spark, tmp_path_factory):
    rows = make_labelled_rows(60, 3)
    changed_rows = [
        (n, t, lang if zlib.crc32(b"%d" % n) % 5 else "zz", "x")
        for n, t, lang, _ in rows
    ]
    original_dir, changed_dir = (
        write_documents(tmp_path_factory.mktemp("docs"), dataset)
        for dataset in (rows, changed_rows)
    )
    assert row_multiset(queries.language_id(spark, original_dir)) == row_multiset(
        queries.language_id(spark, changed_dir)
    )


def test_model_fitted_on_sample_predicts_after_save_and_load(spark, tmp_path):
    model = LanguageModel.fit(
        make_documents_df(spark, make_labelled_rows(300, 40)), documents_per_language=20
    )
    model.save(spark, str(tmp_path / "model"))
    unseen_rows = make_labelled_rows(30, 12)
    predictions_df = LanguageModel.load(spark, str(tmp_path / "model")).predict(
        make_documents_df(spark, unseen_rows)
    )
    assert row_multiset(predictions_df, "doc_id", "lang_pred") == Counter(
        (r[0], r[2]) for r in unseen_rows
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, [(1, "some words", None, "web")])
    assert row_multiset(LanguageModel.fit(docs).predict(docs)) == {(1, "und", 0.0): 1}


def test_breaks_ties_alphabetically_by_language(spark):
    docs = make_documents_df(
        spark, [(1, "same", "yy"), (2, "same", "xx"), (3, "7", "zz")]
    )
    predictions_df = LanguageModel.fit(docs).predict(docs)
    assert row_multiset(predictions_df, "lang_pred") == {("xx",): 2, ("und",): 1}
