"""Mix sources to target weights using full epochs and weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
in order of an exponential sampling key divided by document quality, which samples documents in
proportion to their quality (Efraimidis and Spirakis, "Weighted Random Sampling", 2006).

To avoid sorting a source in a single task, keys are range-bucketed, bucket totals are aggregated
first, and documents are sorted only within their bucket. Duplicate rows are counted and numbered,
so each gets its own sampling key and they do not skew the buckets.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    doc_id,
    deduplicate_by_row_key,
    row_key_columns,
    whole_text,
)
from tillwise.operators.ordering import add_row_number
from tillwise.sources.workspace import materialise_to_parquet

LEAST_QUALITY, MOST_QUALITY = 1e-6, 1e6
REPEAT_BLOCK_SIZE = 4096


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lit(list(weights))[((col("position") - 1) % len(weights)).cast("int")]


def letter_ratio() -> Column:
    """Return the fraction of characters that are letters or spaces, as a cheap quality weight."""
    other_char_count = regexp_count(whole_text(), lit(r"[^\p{L} ]"))
    return 1 - try_divide(other_char_count, length("text"))


class SourceMix:
    """Sampling plan that determines how many copies of each document to include.

    A document's ``size`` is its word count; null and empty texts have size 0 and are never sampled.
    A null source is treated as its own source. The total budget, ``volume`` times the corpus size,
    is allocated in proportion to ``weight``, an expression over ``source``, ``source_size`` and
    ``position``. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others.

    ``quality`` is an expression over a document's columns; null, NaN and non-positive values are
    clamped to the minimum. Documents are never split, so each source ends up within half a document
    of its target. Sampling keys are hashes of ``seed``, id and text, making them deterministic
    across reruns and task retries. Rows with the same id and text are sampled independently.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        *,
        volume: float = 1.0,
        max_epochs: int = 2,
        quality: Column | None = None,
        seed: int = 0,
    ):
        self._docs = docs
        doc_stats = docs.select(
            doc_id(),
            *row_key_columns(),
            _source_join_key(),
            regexp_count(whole_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
            _clamp_quality(lit(1.0) if quality is None else quality).alias("quality"),
        )
        row_counts = materialise_to_parquet(
            doc_stats.groupBy(doc_stats.columns).agg(count("*").alias("times"))
        )
        keyed_docs = materialise_to_parquet(
            _replicate_rows(row_counts).withColumn("key", _sampling_key(seed))
        )
        self._plan = _assign_copies(
            keyed_docs, _compute_source_targets(keyed_docs, weight, volume, max_epochs)
        )

    def plan(self) -> DataFrame:
        """Return each row's size, source size and target, and sampled word and copy counts."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy."""
        join_keys = [*ROW_KEY, "origin"]
        copy_counts = (
            self._plan.filter("copies > 0")
            .groupBy(join_keys)
            .agg(F.sum("copies").alias("times"))
        )
        sampled_docs = deduplicate_by_row_key(self._docs, _source_join_key()).join(
            materialise_to_parquet(copy_counts), join_keys
        )
        return _replicate_rows(sampled_docs).select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _clamp_quality(quality: Column) -> Column:
    lower_bounded = greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(LEAST_QUALITY)
    )
    return least(lower_bounded, lit(MOST_QUALITY))


def _sampling_key(seed: int) -> Column:
    row_hash = xxhash64(*ROW_KEY, "repeat", lit(seed))
    return -log((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52) / col("quality")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Explode each row into ``times`` copies, numbered from 0 in ``repeat``.

    The first ``REPEAT_BLOCK_SIZE`` copies stay in the row's partition; further blocks are
    repartitioned across tasks.
    """
    last_index = col("times") - 1
    block_size = lit(REPEAT_BLOCK_SIZE)
    skewed_rows = df.filter(last_index >= block_size)
    extra_blocks = skewed_rows.withColumn(
        "first", explode(sequence(block_size, last_index, block_size))
    )
    # Blocks are tiny until exploded, so Spark would coalesce partitions without an explicit count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = df.withColumn("first", lit(0)).union(
        extra_blocks.repartition(num_partitions, *ROW_KEY, "first")
    )
    copy_indices = sequence("first", least(col("first") + block_size - 1, last_index))
    return blocks.withColumn("repeat", explode(copy_indices)).drop("times", "first")


def _compute_source_targets(
    docs: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target as its weight times a common scale factor, up to its cap.

    The factor is raised until the excess from capped sources is redistributed (water-filling).
    Only aggregates are collected to the driver.
    """
    source_sizes = docs.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    sources = add_row_number(source_sizes, [asc_nulls_last("source")])
    sources = materialise_to_parquet(
        sources.withColumn("weight", greatest(weight, lit(0.0)))
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    prev_capped_count = -1
    while True:
        is_capped = cap <= col("weight") * scale
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        prev_capped_count = capped_count
        scale = (budget - (capped_total or 0)) / uncapped_weight
    target = least(cap, col("weight") * scale)
    return sources.select(_source_join_key(), "source_size", target.alias("target"))


def _assign_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies``: one per full epoch, plus one while the running total is within budget."""
    # Buckets per source and rows per bucket both scale with the square root of the row count.
    resolution = max(1.0, math.sqrt(docs.count()) / 8)
    bucketed_docs = docs.withColumn("bucket", floor(log("key") * resolution))
    bucket_totals = bucketed_docs.groupBy("origin", "bucket").agg(
        F.sum("size").alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - col("total")
    buckets = bucket_totals.withColumn("earlier", bucket_offset).join(targets, "origin")

    bucket_window = Window.partitionBy("origin", "bucket").orderBy("key", *ROW_KEY)
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = col("earlier") + running_total - col("size") / 2
    epochs = floor(try_divide("target", "source_size"))
    has_extra_copy = midpoint < col("target") - epochs * col("source_size")
    copies = when(col("size") > 0, epochs + has_extra_copy.cast("long")).otherwise(0)
    return bucketed_docs.join(buckets, ["origin", "bucket"]).withColumn(
        "copies", copies
    )
