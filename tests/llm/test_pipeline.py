"""End-to-end tests for the corpus pipeline."""

from hashlib import sha256

import numpy as np

import corpus_pipeline
from tests.llm.corpus import write_documents, generate_text, read_document_rows
from tillwise.llm.documents import read_documents
from tillwise.sources.workspace import materialise_to_parquet


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids):
    passage = generate_text(100, 80)
    long_text = generate_text(101, 5000)
    clean = [(n, generate_text(n, 60), "en", f"s{n % 3}") for n in range(30)]
    # Synthetic low-quality documents, exact and near duplicates, and a shared passage.
    low_quality = [
        (40, "too short"),
        (41, generate_text(41, 60).replace(" ", "### ")),
        (42, None),
    ]
    duplicates = [(50, long_text), (51, long_text), (52, f"{long_text} more")]
    overlapping = [
        (60, f"{generate_text(60, 90)}1{passage}"),
        (61, f"{passage}2{generate_text(61, 90)}"),
    ]
    input_dir = write_documents(
        tmp_path, clean + low_quality + duplicates + overlapping
    )

    docs = read_documents(spark, input_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, input_dir).dtypes
        docs = materialise_to_parquet(stage(spark, docs, input_dir))
        results.append(docs.collect())
    filtered, near_deduped, substring_deduped, mixed, encoded = results

    assert {row.doc_id for row in filtered} == {*range(30), 50, 51, 52, 60, 61}
    assert {row.doc_id for row in near_deduped} == {*range(30), 50, 60, 61}
    expected_texts = {row[0]: row[1] for row in clean + duplicates[:1]}
    expected_texts |= {60: f"{generate_text(60, 90)}1", 61: f"2{generate_text(61, 90)}"}
    assert {row.doc_id: row.text for row in substring_deduped} == expected_texts
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert len(mixed) > len(substring_deduped) and set(mixed) <= set(substring_deduped)
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    for row in encoded:
        assert np.frombuffer(row.ids, "<u4").tolist() == library_ids(
            expected_texts[row.doc_id]
        )
        assert (
            row.decoded_sha256
            == sha256(expected_texts[row.doc_id].encode()).hexdigest()
        )


def test_pipeline_runs_on_all_test_corpora(spark, corpus_dir):
    rows = read_document_rows(corpus_dir)
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert bool(encoded) == bool(rows)
    assert {row.doc_id for row in encoded} <= {row[0] for row in rows}
    assert all(row.n_tokens > 0 for row in encoded)
