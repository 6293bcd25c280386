"""Builders for small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tus vel dor an is que pra sho é ün".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "words ids score kept size row row_id row_tag fingerprint copies target key n_words"
)


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame via ``make_documents_table``, with extra columns to test name conflicts."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS.split():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def write_documents(folder: Path, rows: Iterable[tuple]) -> str:
    """Write the rows to ``documents.parquet`` under ``folder`` and return the directory path."""
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def read_document_rows(folder: str) -> list[tuple]:
    """Read the documents in ``folder`` as ``(doc_id, text, lang, source)`` tuples."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=SCHEMA.names[:4])
    return list(zip(*table.to_pydict().values()))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and very long texts, and duplicate rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c ", None, None),
        (4, generate_text(4, 90), None, "web"),
        (5, generate_text(5, 80), "de", None),
        (6, generate_text(6, 70), "en", "books"),
        (6, generate_text(6, 70), "en", "books"),
        (7, generate_text(7, 60), "en", "books"),
        (7, generate_text(8, 60), "de", "Zines"),
        (None, generate_text(9, 60), "en", "web"),
        (None, generate_text(10, 60), "en", "éditions"),
        (None, None, None, None),
        (
            -(2**63),
            "It's <|endoftext|>  we'll\u00a0\u2003 İ\u212a 日本語 🙂\x00 ٣½\n\n\nx",
            "de",
        ),
        (2**63 - 1, "12345 !!! ...", "en", "web"),
        (10, generate_text(11, 30_000), "en", "web"),
        (11, "a" * 20_000, "en", "books"),
    ]
