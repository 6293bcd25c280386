"""Test that Elias-Fano encoding and the token store round-trip exactly."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import queries
from tillwise.llm.elias_fano import EliasFano
from tillwise.llm.token_store import TokenShard, read_token_store, write_token_store


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=700))
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(sorted(values), np.uint64)).to_bytes()
    )
    assert encoded.at(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_size_is_near_optimal():
    offsets = (
        np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.int64).cumsum()
    )
    encoded = EliasFano.encode(offsets)
    assert (encoded.at(np.arange(len(offsets))) == offsets).all()
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.at([len(offsets)])
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


def test_token_file_query(spark, corpus_dir, library_ids):
    rows = sorted(
        read_document_rows(corpus_dir),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""),
    )
    expected, offset = Counter(), 0
    for doc_id, text, *_ in rows:
        token_ids = [*library_ids(text), 0]
        expected[
            doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))
        ] += 1
        offset += len(token_ids)
    assert row_multiset(queries.token_id_files(spark, corpus_dir)) == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_shards_form_contiguous_token_stream(spark, tmp_path, library_ids, end_id):
    rows = [(3 * n - 50, generate_text(n, n % 40)) for n in range(200)]
    store_path = tmp_path / "a store"
    expected = [[*library_ids(text), end_id] for _, text in rows]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        make_documents_df(session, rows),
        str(store_path),
        end_id=end_id,
        shard_tokens=500,
    )

    stored_rows = read_token_store(spark, str(store_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == list(
        zip(dict(rows), expected)
    )
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]

    ids_per_document = []
    for path in sorted(store_path.glob("*.bin")):
        with pa.memory_map(str(path)) as file:
            shard = TokenShard(file)
            ids_per_document += [
                shard.documents(n, n + 1).values for n in range(shard.n_documents)
            ]
    assert [ids.tolist() for ids in ids_per_document] == expected
    assert len(list(store_path.glob("*.bin"))) > 15
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, rows), str(store_path))


@pytest.mark.parametrize("distinct_texts", [1, 600])
def test_skewed_doc_id_is_split_across_tasks(
    spark, tmp_path, library_ids, distinct_texts
):
    rows = [(None, f"{generate_text(0, 40)} {n % distinct_texts}") for n in range(600)]
    session = spark.newSession()
    store_path = str(tmp_path / "store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(make_documents_df(session, rows, partitions=6), store_path)
    assert max(
        row_multiset(spark.read.parquet(f"{store_path}/manifest"), "n_documents")
    ) <= (250,)

    stored_rows = read_token_store(spark, store_path).orderBy("start").collect()
    assert sorted(row.ids for row in stored_rows) == sorted(
        [*library_ids(text), 0] for _, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]
