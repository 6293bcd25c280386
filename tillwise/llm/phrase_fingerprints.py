"""Lempel-Ziv phrase fingerprints that approximate the compression distance between texts.

Lempel-Ziv parsing splits a text into phrases, each the shortest one not seen before. Texts that
compress well together produce similar dictionaries, so the Jaccard similarity of their phrase sets
is a proxy for compression distance. A signature is a bottom-k sketch of the phrase hashes, which
estimates that similarity in constant time (Raff and Nicholas, "An Alternative to NCD", 2017).
"""

from collections.abc import Iterable, KeysView, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    lit,
    sort_array,
    try_divide,
)

from tillwise.llm.documents import doc_id, whole_text
from tillwise.llm.hashing import GOLDEN_MULTIPLIER, mix_bits
from tillwise.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tillwise.llm.tasks import Columns, map_chunks

SIGNATURE_SIZE = 256


def fingerprint(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``signature`` per row. Null or empty texts get an empty signature."""
    return compute_signatures(
        docs.select(doc_id(), "text"), {"text": "signature"}, size
    )


def compute_signatures(
    df: DataFrame, column_mapping: Mapping[str, str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Replace text columns with signature columns, named according to ``column_mapping``.

    A signature holds the ``size`` smallest phrase hashes in ascending order. Other columns pass
    through unless a signature column overwrites them. Texts in the same chunk with a common prefix,
    such as versions of one document, reuse the parse of that prefix. No shuffle is required.
    """
    passthrough_df = df.drop(*column_mapping, *column_mapping.values())
    empty_signature = array().cast("array<int>")
    schema = passthrough_df.withColumns(
        dict.fromkeys(column_mapping.values(), empty_signature)
    ).schema.toDDL()

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays(
            [chunk[name] for name in column_mapping]
        ).dictionary_encode()
        signature_lookup = _compute_text_signatures(texts.dictionary.to_pylist(), size)
        signatures = pa.array(signature_lookup, pa.list_(pa.int32())).take(
            texts.indices
        )
        columns = [
            signatures.slice(start, len(chunk))
            for start in range(0, len(signatures), len(chunk))
        ]
        return [*chunk.drop_columns(list(column_mapping)).columns, *columns]

    return map_chunks(
        df.select(*passthrough_df.columns, *map(whole_text, column_mapping)),
        fingerprint_chunk,
        schema,
    )


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity of two phrase sets, from 0 to 1; 1 if both are empty.

    The smallest hashes of the union are a uniform sample of it, and all appear in the signatures.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(sample, array_intersect(left, right))
    return coalesce(try_divide(F.size(intersection), F.size(sample)), lit(1.0))


def signature_to_string(signature: Column) -> Column:
    """Format a signature as a dot-separated string of hashes."""
    return array_join(signature.cast("array<string>"), ".")


def extract_lz_phrases(text: str, initial_phrases: Iterable[str] = ()) -> KeysView[str]:
    """Return the ordered Lempel-Ziv dictionary of ``text``, seeded with ``initial_phrases``."""
    seen, phrase = dict.fromkeys(initial_phrases), ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return seen.keys()


def _compute_text_signatures(texts: list[str], size: int) -> list[np.ndarray]:
    """Compute a signature per text, parsing in sorted order to reuse phrases of common prefixes."""
    signatures = {}
    phrases = ()
    prev_code_points = np.empty(0, np.uint32)
    offsets = np.zeros(1, np.int64)
    hashes = np.empty(0, np.int32)
    for index in sorted(range(len(texts)), key=texts.__getitem__):
        code_points = np.frombuffer(texts[index].encode("utf-32-le"), "<u4")
        prefix_length = np.append(
            code_points[: len(prev_code_points)]
            == prev_code_points[: len(code_points)],
            False,
        ).argmin()
        reused_count = offsets.searchsorted(prefix_length, "right") - 1
        start = offsets[reused_count]
        prev_code_points = code_points
        phrases = extract_lz_phrases(
            texts[index][start:], islice(phrases, reused_count)
        )
        lengths = np.fromiter(
            map(len, islice(phrases, reused_count, None)),
            np.int64,
            len(phrases) - reused_count,
        )
        new_phrases = Ragged(
            code_points[start : start + lengths.sum()], lengths_to_offsets(lengths)
        )
        offsets = np.concatenate([offsets[:reused_count], start + new_phrases.offsets])
        hashes = np.concatenate([hashes[:reused_count], _hash_phrases(new_phrases)])
        sorted_hashes = np.sort(hashes)
        signatures[index] = sorted_hashes[run_offsets(sorted_hashes)[:-1][:size]]
    return [signatures[index] for index in range(len(texts))]


def _hash_phrases(phrases: Ragged) -> np.ndarray:
    """Compute a polynomial hash of each phrase's code points, mixed and truncated to 31 bits."""
    lengths = phrases.lengths
    powers = np.full(lengths.max(initial=0), GOLDEN_MULTIPLIER).cumprod()
    terms = powers.take(concat_ranges(0, lengths)) * (phrases.values + 1)
    return (mix_bits(np.add.reduceat(terms, phrases.offsets[:-1])) >> 33).astype(
        np.int32
    )
