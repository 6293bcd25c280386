"""Document readers and column expressions shared across operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["row_id", "row_tag"]

# Size limit for broadcast vocabularies. The largest public ones are about half this size.
MAX_VOCABULARY_BYTES = 64 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file on the driver, defaulting to ``default_name`` in TOKENIZER_DIR."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} is too large to broadcast: over {MAX_VOCABULARY_BYTES} bytes"
        )
    return file.read_bytes()


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def whole_text(name: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which join results back to rows even without a usable id.

    Rows with the same id and text share a key. Null ids fall back to a hash of the text to avoid
    skew. The tag is 64 bits, since 32 would likely collide at about 100,000 texts under one id.
    """
    row_id = coalesce(doc_id(), xxhash64("text"))
    return [row_id.alias("row_id"), xxhash64(lit("tag"), "text").alias("row_tag")]


def deduplicate_by_row_key(docs_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Keep one row per ``ROW_KEY`` and ``extra_keys``, with its columns in the struct ``row``.

    Among duplicates, keep the row whose columns other than ``text`` sort first as a string.
    """
    keyed_df = docs_df.select(*row_key_columns(), *extra_keys, struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    return keyed_df.groupBy(keyed_df.columns[:-1]).agg(
        min_by("row", tiebreaker).alias("row")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than at every reference."""
    return transform(array(value), lambda bound: func(bound))[0]
