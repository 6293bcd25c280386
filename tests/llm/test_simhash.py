"""Test SimHash clusters and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
    row_multiset,
)
from tillwise.llm import queries
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import find_near_duplicate_edges, drop_near_duplicates


def test_clusters_match_brute_force(spark, corpus_dir):
    fingerprints = [
        (row[0], brute_force.simhash(row[1])) for row in read_document_rows(corpus_dir)
    ]
    roots = brute_force.near_duplicate_components(
        fingerprint for _, fingerprint in fingerprints
    )
    expected = Counter()
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if roots[other] == roots[fingerprint] and other_id is not None
        ]
        expected[doc_id, f"{fingerprint:016x}", min(member_ids, default=None)] += 1
    assert row_multiset(queries.simhash_near_dedup(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("distance", "crowded"), [(3, 2048), (3, 2), (1, 5), (6, 20)])
def test_connects_all_pairs_within_hamming_distance(spark, distance, crowded):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    while len(fingerprints) < 600:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, distance, crowded)
    )
    expected = brute_force.near_duplicate_components(fingerprints, distance)
    actual = {node + 2**63: root + 2**63 for node, root in components_df.collect()}
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7, 7),
    ]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    assert row_multiset(connected_components(edges_df), "root") == {
        (0,): 299,
        (1000,): 1000,
    }


def test_dedup_keeps_one_row_per_cluster(spark):
    text = generate_text(20, 4000)
    near_duplicates = [
        (100 + n, f"{text.upper() if n == 1 else text} end{n % 7}") for n in range(60)
    ]
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), *near_duplicates])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    roots = brute_force.near_duplicate_components(
        brute_force.simhash(row.text) for row in docs_df.collect()
    )
    deduped_rows = deduped_df.collect()
    assert sorted(
        roots[brute_force.simhash(row.text)] for row in deduped_rows
    ) == sorted({*roots.values()})
    assert {1, 100} <= {row.doc_id for row in deduped_rows}
    assert not {2, 3, 102, 107} & {row.doc_id for row in deduped_rows}
