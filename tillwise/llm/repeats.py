"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

A *window* is ``min_bytes`` consecutive bytes of one text. A byte is removed if any window covering
it also occurs elsewhere. A single suffix array of the corpus would not fit in memory, so windows
are partitioned into shards by content, and each shard is processed independently:

1. Count runs of windows by anchor (see ``anchors``). A run whose anchor occurs once is unique and
   needs no shard. This step shuffles only hashes and offsets.
2. Extract the remaining runs as fragments. Identical fragments are deduplicated with a copy count,
   so a passage shared by a third of the corpus costs no more than any other.
3. Split any anchor that still has too many fragments, using increasingly long parts of its windows.
4. Build a suffix array by induced sorting for each shard of whole anchors. Adjacent suffixes with a
   common prefix of a window's length are duplicate windows; windows with no duplicate are reported.
   An anchor whose fragments all have duplicates has no unique windows and is skipped.
5. Remove everything that steps 1 and 4 did not find to be unique.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.functions.frames import union_by_name
from tillwise.llm.anchors import anchor_runs, seed_length
from tillwise.llm.documents import ROW_KEY, doc_id, bind_once, row_key_columns
from tillwise.llm.ragged import Ragged, batch_slices, concat_ranges
from tillwise.llm.suffix_array import permuted_lcp, suffix_array
from tillwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_tasks,
    align_chunks_to_groups,
)
from tillwise.sources.workspace import materialise_to_parquet

MIN_BYTES = 200
MAX_FRAGMENTS_PER_ANCHOR = 1024

_RUNS_SCHEMA = "row_id long, row_tag long, start int, stop int"
_MAX_TEXT_OFFSET = 2**31 - 1


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_anchor: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes of every row.

    ``spans`` lists the maximal removed ranges of UTF-8 bytes, as ``start`` and ``stop``. All
    occurrences are removed, including overlapping ones and those within one text; matches never
    cross texts. Nothing is removed from a null text or one shorter than ``min_bytes``. Duplicate
    rows count as repeats. ``crowded_anchor`` caps the number of fragments per anchor and does not
    affect the result.
    """
    spans_df = _with_spans(docs.select(doc_id(), "text"), min_bytes, crowded_anchor)
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    kept_bytes = bind_once(
        col("data"), lambda data: _remove_spans(data, col("spans"))
    ).cast("binary")
    return spans_df.select("row.doc_id", n_bytes, "spans", kept_bytes.alias("kept"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping all rows and columns.

    A character that is only partly covered by a span is removed entirely. A null text stays null.
    """
    cleaned = bind_once(
        col("data"),
        lambda data: _remove_spans(data, _align_to_char_boundaries(data, col("spans"))),
    )
    text = when(isnotnull("row.text"), cleaned)
    spans_df = _with_spans(docs, min_bytes, MAX_FRAGMENTS_PER_ANCHOR)
    return spans_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, window: int, crowded_anchor: int) -> DataFrame:
    """Return each ``row`` with its text as binary ``data`` and the ``spans`` to remove."""
    if window < 2:
        raise ValueError("min_bytes must be at least 2")
    rows = docs.select(*row_key_columns(), struct("*").alias("row"))
    data = coalesce(col("row.text").cast("binary"), lit(b"")).alias("data")
    texts = rows.select(*ROW_KEY, data)

    candidates = _materialise(_find_candidate_runs(texts, window))
    fragments = _materialise(
        _extract_fragments(texts.join(candidates, ROW_KEY, "left"), window)
    )
    verified_unique = _find_unique_runs(
        _split_skewed_anchors(fragments, window, crowded_anchor), window
    )
    # Spark only splits a skewed key when the join has its own stage, so join the texts just once.
    runs_df = _materialise(candidates.join(verified_unique, ROW_KEY, "full"))

    unique = concat(
        _complement_runs(_candidate_runs_or_all()), coalesce("cleared", array())
    )
    repeated = _complement_runs(sort_array(unique), F.length("data") - window + 1)
    byte_ranges = transform(
        repeated, lambda run: _run_struct(run["start"], run["stop"] + window - 1)
    )
    joined_df = rows.join(runs_df, ROW_KEY, "left").select("*", data)
    return joined_df.select(
        "row", "data", bind_once(byte_ranges, _merge_runs).alias("spans")
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's candidate runs as ``suspect``: the windows without a unique anchor.

    Texts with no unique anchor are omitted.
    """

    def compute_runs(chunks: Batches) -> Iterator[Columns]:
        for chunk in chunks:
            for runs in anchor_runs(Ragged.of_bytes(chunk["data"]), window):
                yield *_keys(chunk, runs.row), runs.start, runs.stop, runs.anchor

    runs = map_tasks(texts, compute_runs, f"{_RUNS_SCHEMA}, anchor long")
    # For an anchor with a single run, the minimum of each column recovers that run.
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "stop")]
    unique_runs = (
        runs.groupBy("anchor")
        .agg(count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )
    return unique_runs.groupBy(ROW_KEY).agg(
        _complement_runs(_collect_sorted_runs()).alias("suspect")
    )


def _extract_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Extract the distinct byte strings covered by the candidate runs."""

    def emit_fragments(chunks: Batches) -> Iterator[Columns]:
        for chunk in chunks:
            segments = Ragged.of_bytes(chunk["data"])
            base_offsets = chunk["start"].to_numpy()
            for runs in anchor_runs(segments, window):
                starts = segments.offsets[runs.row] + runs.start
                lengths = runs.stop - runs.start + window - 1
                for batch in batch_slices(lengths, CHUNK_BYTES):
                    fragments = Ragged.cut(
                        segments.values, starts[batch], lengths[batch]
                    )
                    encoded = fragments.to_binary().dictionary_encode()
                    _, first, copies = np.unique(
                        encoded.indices, True, return_counts=True
                    )
                    anchor, row, start, _, lead = (
                        column[batch][first] for column in runs
                    )
                    location = *_keys(chunk, row), base_offsets[row] + start
                    yield *location, lead, anchor, encoded.dictionary, copies

    def extract_candidate_segments(data: Column) -> Column:
        def extract_segment(run: Column) -> Column:
            length = least(run["stop"], F.length(data)) - run["start"] + window - 1
            segment = substring(data, run["start"] + 1, length)
            return struct(run["start"].alias("start"), segment.alias("data"))

        in_bounds = F.filter(
            _candidate_runs_or_all(),
            lambda run: run["start"] <= F.length(data) - window,
        )
        return transform(in_bounds, extract_segment)

    segments_df = texts.select(
        *ROW_KEY, inline(bind_once(col("data"), extract_candidate_segments))
    )
    schema = "row_id long, row_tag long, start int, lead int, anchor long, data binary, copies long"
    return _deduplicate_fragments(map_tasks(segments_df, emit_fragments, schema))


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Merge identical fragments into one row. Its location is valid only if ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "lead")]
    return fragments.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_skewed_anchors(
    fragments: DataFrame, window: int, crowded_anchor: int
) -> DataFrame:
    """Regroup the same windows so that no anchor has more than ``crowded_anchor`` fragments."""
    unskewed_dfs = []
    n_seed_positions = window - seed_length(window) + 1
    for part_size in (math.isqrt(n_seed_positions), 1):
        anchor_counts = fragments.groupBy("anchor").count()
        skewed = materialise_to_parquet(
            anchor_counts.filter(col("count") > crowded_anchor).select("anchor")
        )
        if skewed.isEmpty():
            break
        unskewed_dfs.append(fragments.join(skewed, "anchor", "anti"))
        fragments = _materialise(
            _refine_anchors(fragments.join(skewed, "anchor", "semi"), window, part_size)
        )
    return union_by_name([*unskewed_dfs, fragments])


def _refine_anchors(fragments: DataFrame, window: int, part_size: int) -> DataFrame:
    """Split fragments into parts of up to ``part_size`` windows, anchored by their shared bytes.

    Equal windows have their seed at the same offset, and the offset determines the part, so they
    stay together. With a ``part_size`` of 1 the anchor is the whole window and has one fragment.
    """
    lead = col("lead")
    n_windows = F.length("data") - window + 1
    parts = sequence(floor((lead - n_windows + 1) / part_size), floor(lead / part_size))
    shared_start = (lead - col("part") * part_size).cast("int")
    first = greatest(shared_start - part_size + 1, lit(0))
    last = least(shared_start, n_windows - 1)
    refined_df = fragments.withColumn("part", explode(parts)).withColumns(
        {
            "anchor": xxhash64(
                "part", substring("data", shared_start + 1, window - part_size + 1)
            ),
            "data": substring("data", first + 1, last - first + window),
            "start": col("start") + first,
            "lead": lead - first,
        }
    )
    return _deduplicate_fragments(refined_df)


def _find_unique_runs(fragments: DataFrame, window: int) -> DataFrame:
    """Return each text's ``cleared`` runs: the windows that occur only once in their shard."""

    def process_shards(chunks: Batches) -> Iterator[Columns]:
        return (
            _find_unique_runs_in_shard(shard, window)
            for shard in align_chunks_to_groups(chunks, "anchor")
        )

    # Only a fragment that occurs once can contain a unique window, so skip anchors without one.
    min_copies = F.min("copies").over(Window.partitionBy("anchor"))
    partitioned_df = (
        fragments.drop("lead").repartition("anchor").withColumn("fewest", min_copies)
    )
    shards = (
        partitioned_df.filter("fewest = 1")
        .drop("fewest")
        .sortWithinPartitions("anchor")
    )
    return (
        map_tasks(shards, process_shards, _RUNS_SCHEMA)
        .groupBy(ROW_KEY)
        .agg(_collect_sorted_runs().alias("cleared"))
    )


def _find_unique_runs_in_shard(shard: pa.RecordBatch, window: int) -> Columns:
    fragments = Ragged.of_bytes(shard["data"])
    order = suffix_array(fragments.values)
    plcp = permuted_lcp(fragments.values, order)
    group_ids = np.cumsum((plcp < window)[order], dtype=np.int32)

    # A suffix whose window would cross into the next fragment does not count as an occurrence.
    n_windows = fragments.lengths - window + 1
    copies = np.minimum(shard["copies"].to_numpy(), 2)
    occurrences = np.zeros(len(order), np.int8)
    occurrences[concat_ranges(fragments.offsets[:-1], n_windows)] = np.repeat(
        copies, n_windows
    )
    occurrences = occurrences[order]
    is_singleton = np.bincount(group_ids, occurrences) == 1
    is_unique = np.zeros(len(order), bool)
    is_unique[order[is_singleton[group_ids] & (occurrences == 1)]] = True

    starts, stops = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row = fragments.row_of(starts)
    shift = shard["start"].to_numpy()[row] - fragments.offsets[row]
    return *_keys(shard, row), starts + shift, stops + shift


def _materialise(df: DataFrame) -> DataFrame:
    return materialise_to_parquet(df, free_shuffles=True)


def _keys(chunk: pa.RecordBatch, row_indices: np.ndarray) -> list[pa.Array]:
    return [chunk[name].take(row_indices) for name in ROW_KEY]


def _run_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _collect_sorted_runs() -> Column:
    """Collect a text's runs into one sorted array, whose size is bounded by the text length."""
    return sort_array(collect_list(struct("start", "stop")))


def _candidate_runs_or_all() -> Column:
    return coalesce("suspect", array(_run_struct(lit(0), lit(_MAX_TEXT_OFFSET))))


def _complement_runs(runs: Column, end: Column | int = _MAX_TEXT_OFFSET) -> Column:
    """Return the ranges from 0 up to ``end`` that the given sorted runs do not cover."""

    def find_gaps(sorted_runs: Column) -> Column:
        starts = concat(array(lit(0)), sorted_runs["stop"])
        stops = concat(sorted_runs["start"], array(lit(end)))
        return F.filter(
            zip_with(starts, stops, _run_struct), lambda run: run["start"] < run["stop"]
        )

    return bind_once(runs, find_gaps)


def _merge_runs(runs: Column) -> Column:
    """Merge sorted runs that overlap or are adjacent."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (get(runs, i - 1)["stop"] < run["start"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i + 1 == size(runs))
        | (run["stop"] < get(runs, i + 1)["start"]),
    )
    return zip_with(first_runs["start"], last_runs["stop"], _run_struct)


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand the spans to the nearest UTF-8 character boundaries."""

    def is_boundary(offset: Column) -> Column:
        return ~substring(data, offset + 1, 1).between(b"\x80", b"\xbf")

    def align(offset: Column, direction: int) -> Column:
        candidates = array(*(offset + direction * distance for distance in range(4)))
        return greatest(
            coalesce(get(F.filter(candidates, is_boundary), 0), offset), lit(0)
        )

    return transform(
        spans,
        lambda span: _run_struct(align(span["start"], -1), align(span["stop"], 1)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Spark's binary/string casts don't validate UTF-8."""
    segments = transform(
        _complement_runs(spans, F.length(data)),
        lambda run: substring(data, run["start"] + 1, run["stop"] - run["start"]).cast(
            "string"
        ),
    )
    return concat_ws("", segments)
