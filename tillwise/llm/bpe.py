"""Encode documents to byte-level BPE token ids and decode them back to text.

The ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding; a special token that appears in the text is encoded as its own id. Encoding uses the
linear-time dynamic programming over prefixes in ``merges`` and requires no shuffle.

Ids are an ``array<int>``, or with ``packed`` a binary value of little-endian unsigned 32-bit
integers, which is much cheaper to transfer and is the format training data loaders memory-map.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from tillwise.llm.documents import doc_id, read_vocabulary, whole_text
from tillwise.llm.merges import MergeTable, merge_table, parse_tokenizer
from tillwise.llm.pieces import PieceCache, pre_tokenize
from tillwise.llm.ragged import Ragged
from tillwise.llm.tasks import Batches, Columns, map_tasks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate a tokenizer file and broadcast its content, so executors need no local copy."""
    content = read_vocabulary(path, DEFAULT_TOKENIZER)
    parse_tokenizer(content)
    return spark.sparkContext.broadcast(content)


def ids_type(packed: bool) -> str:
    """Return the SQL type of an ``ids`` column."""
    return "binary" if packed else "array<int>"


def ids_column(ids: Ragged, packed: bool) -> pa.Array:
    """Convert token ids to an Arrow array matching ``ids_type(packed)``."""
    ids = Ragged(ids.values.astype("<i4", copy=False), ids.offsets)
    return ids.to_binary() if packed else ids.to_lists()


def encode(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``. Null or empty text has no ids.

    With ``decoded``, an extra column of that name holds the decoded text, so a round trip can be
    validated without a second pass.
    """
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        table = merge_table(tokenizer_bc.value)
        encoder = PieceCache(lambda pieces: map(table.encode, pieces))
        decoder = _make_decoder(table)
        for batch in batches:
            pre_tokenized = pre_tokenize(Ragged.of_bytes(batch["text"]), table.specials)
            ids = encoder(pre_tokenized.pieces).joined(pre_tokenized.first_pieces)
            columns = [batch["doc_id"], ids.lengths, ids_column(ids, packed)]
            yield [*columns, decoder(ids)] if decoded else columns

    schema = f"doc_id long, n_tokens long, ids {ids_type(packed)}"
    schema += ", decoded string" if decoded else ""
    return map_tasks(docs_df.select(doc_id(), whole_text()), encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's packed or unpacked ``ids``, returning ``doc_id`` and ``text``.

    Special tokens are kept in the text, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. A row without ids decodes to an empty string.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer)
    packed = dict(encoded_df.dtypes)["ids"] == "binary"

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        decoder = _make_decoder(merge_table(tokenizer_bc.value))
        for batch in batches:
            ids = _unpack_ids(batch["ids"]) if packed else Ragged.of_lists(batch["ids"])
            yield batch["doc_id"], decoder(ids)

    ids_col = col("ids") if packed else array_compact("ids").alias("ids")
    return map_tasks(
        encoded_df.select(doc_id(), ids_col), decode_batches, "doc_id long, text string"
    )


def _unpack_ids(column: pa.Array) -> Ragged:
    packed = Ragged.of_bytes(column)
    if (packed.offsets % 4).any():
        raise ValueError("packed ids must take four bytes each")
    return Ragged(packed.values.view("<i4"), packed.offsets // 4)


def _make_decoder(table: MergeTable) -> Callable[[Ragged], list[str]]:
    token_bytes = Ragged.of_bytes([*table.spellings, b""])
    unknown_id = len(table.spellings)

    def decode_ids(ids: Ragged) -> list[str]:
        safe_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        texts = token_bytes.take(safe_ids).joined(ids.offsets).to_binary().to_pylist()
        return [text.decode(errors="replace") for text in texts]

    return decode_ids
