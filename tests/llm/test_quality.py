"""Tests for quality measures, rule ordering and short-circuit evaluation."""

import random
from collections import Counter

from pyspark.sql.functions import length, raise_error, repeat, sha2, when

from tests.llm.brute_force import quality_measures
from tests.llm.corpus import (
    write_documents,
    make_documents_df,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import quality, queries
from tillwise.llm.quality import Rule


def assert_measures_match(spark, input_dir: str) -> None:
    expected = Counter()
    for doc_id, text, *_ in read_document_rows(input_dir):
        measures = quality_measures(text)
        expected[
            doc_id, *measures, measures[0] < 20 or 100 * measures[4] > 30 * measures[0]
        ] += 1
    result = queries.quality_rules(spark, input_dir).collect()
    assert Counter(tuple(row)[:-1] for row in result) == expected
    assert not any(row.kept and row.base_failed for row in result)


def test_measures_match_brute_force(spark, corpus_dir):
    assert_measures_match(spark, corpus_dir)


def test_measures_match_brute_force_on_repetitive_text(spark, tmp_path):
    rng, fragments = random.Random(5), ["a ", "a ", "a\n", "b#\t", "\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n // 3))) for n in range(300)]
    assert_measures_match(spark, write_documents(tmp_path, rows))


def test_each_rule_rejects_matching_low_quality_text(spark):
    # One clean text, plus a synthetic text designed to fail each rule.
    clean_text = generate_text(1, 120)
    rng = random.Random(6)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(2, 19),
        "repetitive": " ".join(generate_text(3, 15).split() * 4),
        "symbols": clean_text.replace(" ", " | "),
        "duplicate_lines": " ".join(clean_text.split()) + "\nmenu" * 5,
        "word_length": " ".join(rng.choices("abcdefghij", k=60)),
        "shouting": clean_text.upper(),
    }
    docs = make_documents_df(spark, enumerate(texts_by_rule.values()))
    assert [
        row.rejected_by for row in sorted(quality.evaluate_rules(docs).collect())
    ] == list(texts_by_rule)
    assert (
        quality.filter_by_rules(docs).collect() == docs.filter("doc_id = 0").collect()
    )


def test_orders_rules_by_rejection_rate_per_unit_cost(spark):
    def expensive_predicate(m):
        return length(sha2(repeat(m["text"], 3000), 512)) > 0

    rules = [
        Rule("rejects_none", lambda m: expensive_predicate(m) & (m["n_words"] < 0)),
        Rule("slow", lambda m: expensive_predicate(m) & (m["n_words"] < 80)),
        Rule("cheap", lambda m: m["n_words"] < 60),
    ]
    docs = make_documents_df(
        spark, [(n, generate_text(n, 20 + n % 80)) for n in range(160)]
    )
    estimates = quality.estimate_rules(docs, rules)
    actual = [(estimate.rule.name, estimate.rejection_rate) for estimate in estimates]
    assert actual == [("cheap", 0.5), ("slow", 0.5), ("rejects_none", 0.0)]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    raising_rule = Rule(
        "trap", lambda m: when(m["n_words"] < 20, raise_error("reached")).isNotNull()
    )
    estimates = [
        quality.RuleEstimate(rule, 1.0, 0.0)
        for rule in (quality.TOO_SHORT, raising_rule)
    ]
    monkeypatch.setattr(quality, "estimate_rules", lambda docs, rules: estimates)
    docs = make_documents_df(spark, [(1, "short"), (2, generate_text(2, 50))])
    assert row_multiset(quality.filter_by_rules(docs), "doc_id") == {(2,): 1}
