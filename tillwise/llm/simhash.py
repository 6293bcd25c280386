"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index therefore keys fingerprints by byte position and value, and counts the posting lists that each
pair shares. Only pairs that reach this threshold have their Hamming distance computed.

A single index over the corpus would have only 2,048 posting lists, making the counting quadratic.
Instead it is built within cells (buckets) that already match on a few bytes: one half of the
fingerprint holds at least half of the matching bytes, so every near-duplicate pair shares a cell.
Skewed cells are split on additional bytes. Fingerprints are deduplicated first, and tasks return
spanning trees rather than all near-duplicate pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tillwise.llm.components import connected_components, salted_left_join, merge_roots
from tillwise.llm.documents import (
    ROW_KEY,
    doc_id,
    deduplicate_by_row_key,
    row_key_columns,
    whole_text,
)
from tillwise.llm.ragged import batch_slices, concat_ranges, run_offsets
from tillwise.llm.tasks import (
    Batches,
    Columns,
    map_chunks,
    map_tasks,
    align_chunks_to_groups,
)
from tillwise.sources.workspace import materialise_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_SKEW_THRESHOLD = 2048

_BYTE_POSITIONS = range(8)
_SHINGLE_BATCH_SIZE = 1 << 15
_MATCH_COUNT_BATCH_SIZE = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over edges with a Hamming distance of at
    most ``max_distance``, or null if all ids in the component are null. Texts without words,
    including nulls, have fingerprint 0 and are matched like any other.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representative_keys = (
        _find_representatives(fingerprints, max_distance)
        .select("leader.*")
        .select(ROW_KEY)
        .distinct()
    )
    return (
        deduplicate_by_row_key(docs)
        .join(representative_keys, ROW_KEY, "semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit integer.

    Only A-Z are lower-cased. A text with too few words for a full shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = CELL_SKEW_THRESHOLD,
) -> DataFrame:
    """Return edges (``node`` > ``root``) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError(
            "max_distance must be 0 to 7, so that close fingerprints share a byte"
        )

    def find_edges(chunks: Batches) -> Iterator[Columns]:
        return (
            _find_edges_in_cells(chunk, max_distance)
            for chunk in align_chunks_to_groups(chunks, "mask", "cell")
        )

    cells = _assign_cells(
        fingerprints.select("fingerprint"),
        len(_BYTE_POSITIONS) - max_distance,
        skew_threshold,
    )
    partitioned_df = cells.repartition("mask", "cell").distinct()
    sorted_df = partitioned_df.sortWithinPartitions("mask", "cell", "fingerprint")
    return map_tasks(sorted_df, find_edges, "node long, root long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        fingerprints = [
            simhash(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        return [*chunk.columns[:-1], fingerprints]

    texts = docs.select(
        doc_id(), *row_key_columns(), whole_text().cast("binary").alias("text")
    )
    schema = "doc_id long, row_id long, row_tag long, fingerprint long"
    return materialise_to_parquet(map_chunks(texts, fingerprint_chunk, schema))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return salted_left_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance),
        "fingerprint",
        *ROW_KEY,
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's ``leader``, the row with the smallest id."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    first_rows = materialise_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(find_near_duplicate_edges(first_rows, max_distance))
    components = first_rows.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialise_to_parquet(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_left_join(components, representatives, "root", "fingerprint").select(
        "fingerprint", "leader"
    )


def _byte_mask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask that selects the bytes at the given positions."""
    selected = set(positions)
    return int.from_bytes(
        [0xFF * (pos in selected) for pos in _BYTE_POSITIONS], "little", signed=True
    )


def _assign_cells(
    fingerprints: DataFrame, min_matches: int, skew_threshold: int
) -> DataFrame:
    """Return one row per fingerprint and cell: ``mask`` selects bytes, ``cell`` holds their values."""
    refined_masks = {}
    for half in (_BYTE_POSITIONS[:4], _BYTE_POSITIONS[4:]):
        for fixed in combinations(half, (min_matches + 1) // 2):
            extensions = combinations(
                set(_BYTE_POSITIONS).difference(fixed), min_matches - len(fixed)
            )
            refined_masks[_byte_mask(fixed)] = [
                _byte_mask(fixed + extension) for extension in extensions
            ]

    cell = col("fingerprint").bitwiseAND(col("mask"))
    masks = lit(list(refined_masks)).cast("array<long>")
    cells = fingerprints.withColumn("mask", explode(masks)).withColumn("cell", cell)
    cell_sizes = cells.groupBy("mask", "cell").count()
    skewed = materialise_to_parquet(cell_sizes.filter(col("count") > skew_threshold))
    split_map = map_from_arrays(
        masks, lit(list(refined_masks.values())).cast("array<array<long>>")
    )
    final_masks = when(isnull("count"), array("mask")).otherwise(split_map[col("mask")])
    joined_df = cells.join(skewed, ["mask", "cell"], "left")
    return joined_df.select(
        "fingerprint", explode(final_masks).alias("mask")
    ).withColumn("cell", cell)


def _find_edges_in_cells(chunk: pa.RecordBatch, max_distance: int) -> Columns:
    """Find and verify candidate pairs within complete cells, and reduce them to spanning trees."""
    fingerprints, masks = (
        chunk[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    cell_sizes = np.diff(run_offsets(masks, chunk["cell"].to_numpy()))
    cell_ids = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    n_rows = len(chunk)

    # Bytes shared by a whole cell count as matches without a posting list. If they alone reach the
    # threshold, one stays indexed so that the cell's pairs are still generated.
    min_matches = len(_BYTE_POSITIONS) - max_distance
    is_shared = masks.view(np.uint8).reshape(n_rows, -1) > 0
    is_shared &= is_shared.cumsum(axis=1) < min_matches
    matches_needed = min_matches - is_shared.sum(axis=1)

    postings, ranks, successor_counts = [], [], []
    for byte, is_skipped in zip(
        fingerprints.view(np.uint8).reshape(n_rows, -1).T, is_shared.T
    ):
        order = np.argsort(cell_ids << 8 | byte, kind="stable")
        list_offsets, rank = run_offsets(cell_ids[order], byte[order]), np.argsort(
            order
        )
        postings.append(order)
        ranks.append(rank)
        successor_counts.append(
            (np.repeat(list_offsets[1:], np.diff(list_offsets))[rank] - rank - 1)
            * ~is_skipped
        )

    roots = np.arange(n_rows)
    for batch in batch_slices(sum(successor_counts), _MATCH_COUNT_BATCH_SIZE):
        probes = np.arange(batch.start, batch.stop)
        candidate_pairs = [
            np.repeat(probes, counts[batch]) * n_rows
            + order[concat_ranges(rank[batch] + 1, counts[batch])]
            for order, rank, counts in zip(postings, ranks, successor_counts)
        ]
        pairs, match_counts = np.unique(
            np.concatenate(candidate_pairs), return_counts=True
        )
        left, right = np.divmod(
            pairs[match_counts >= matches_needed[pairs // n_rows]], n_rows
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        merge_roots(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(n_rows)
    return fingerprints[has_parent].view(np.int64), fingerprints[
        roots[has_parent]
    ].view(np.int64)
