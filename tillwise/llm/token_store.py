"""Store a corpus as flat binary files of token ids, with Elias-Fano encoded document boundaries.

A store is a directory of shards whose names sort in document order, plus a Parquet ``manifest``
with each shard's start offset in the global token stream. A shard contains, in little-endian order:

1. the 40-byte ``HEADER``;
2. its documents' concatenated token ids, as 16-bit integers if the vocabulary allows, else 32-bit;
3. the start offset of each document and the end offset of the last, Elias-Fano encoded;
4. its document ids relative to the first, Elias-Fano encoded.

Tasks write and read shards through Arrow, so a store can be on a mounted disk, HDFS, S3 or GCS.
"""

import math
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tillwise.llm.bpe import broadcast_tokenizer, ids_column, ids_type
from tillwise.llm.documents import doc_id, whole_text
from tillwise.llm.elias_fano import EliasFano
from tillwise.llm.merges import parse_tokenizer, special_token_ids, bytes_to_unicode
from tillwise.llm.pieces import PieceCache, pre_tokenize
from tillwise.llm.ragged import Ragged, lengths_to_offsets, batch_slices
from tillwise.llm.tasks import CHUNK_BYTES, Batches, Columns, map_tasks
from tillwise.sources.files import Location
from tillwise.sources.workspace import materialise_to_parquet

MAGIC = b"TWT1"
# Magic, bytes per token id, document count, null doc_id count, token count, first doc_id, and
# size of the encoded offsets in bytes.
HEADER = struct.Struct("<4sIIIQqQ")

SHARD_TOKENS = 16 << 20
SHARDS_PER_TASK = 4
TIE_BREAKING_CHARS = 128


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    *,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every row with the ``tokenizers`` library and write a store at a new ``path``.

    Documents are stored in ascending ``doc_id`` order, nulls first, each followed by ``end_id``; a
    null or empty text encodes to just that id. Ties are broken by the first ``TIE_BREAKING_CHARS``
    characters of the text and then by a hash of the full text. A shard is closed once it reaches
    ``shard_tokens`` tokens. It is renamed into place only when complete and a retried task writes
    the same bytes, so the write tolerates executor loss. The manifest is written last.
    """
    spark = docs.sparkSession
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} already exists")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    uri = _qualify_uri(spark, path)

    def write_partition(chunks: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode(chunks, tokenizer_bc.value, end_id)
        for shard_index, (doc_ids, token_ids) in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            name = f"shard-{partition_id:07d}-{shard_index:05d}.bin"
            _write_shard(uri, name, doc_ids, token_ids)
            yield [partition_id], [name], [len(token_ids)], [len(token_ids.values)]

    sorted_df = _sort_for_store(docs.select(doc_id(), whole_text()))
    shards = map_tasks(
        sorted_df,
        write_partition,
        "task int, file string, n_documents long, n_tokens long",
    )
    _with_start_offsets(materialise_to_parquet(shards)).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` of every document."""
    uri = _qualify_uri(spark, path)
    manifest = spark.read.parquet(f"{path}/manifest")

    def read_shards(chunks: Batches) -> Iterator[Columns]:
        fs, directory = FileSystem.from_uri(uri)
        for entry in (entry for chunk in chunks for entry in chunk.to_pylist()):
            with fs.open_input_file(f"{directory}/{entry['file']}") as file:
                shard = TokenShard(file)
                offsets, doc_ids = shard.offsets(0, shard.n_documents), shard.doc_ids()
                for row_slice in batch_slices(np.diff(offsets), CHUNK_BYTES):
                    token_ids = shard.documents(row_slice.start, row_slice.stop)
                    starts = entry["start"] + offsets[row_slice]
                    yield doc_ids[row_slice], starts, token_ids.lengths, ids_column(
                        token_ids, packed
                    )

    n_tasks = math.ceil(manifest.count() / SHARDS_PER_TASK)
    partitioned_df = manifest.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    return map_tasks(partitioned_df, read_shards, schema)


class TokenShard:
    """Random-access reader for one open shard. Only its encoded indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        (
            magic,
            id_width,
            self.n_documents,
            self._unnamed,
            n_tokens,
            self._first_id,
            offset_bytes,
        ) = HEADER.unpack(file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("the file is not a token shard")
        self._file = file
        self._id_type = np.dtype(f"<u{id_width}")
        index_start = HEADER.size + n_tokens * id_width
        indexes = file.read_at(file.size() - index_start, index_start)
        self._offsets = EliasFano.from_bytes(indexes[:offset_bytes])
        self._id_gaps = EliasFano.from_bytes(indexes[offset_bytes:])

    def offsets(self, first: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``first`` to ``stop - 1``, plus the end offset."""
        return self._offsets.at(np.arange(first, stop + 1)).astype(np.int64)

    def documents(self, first: int, stop: int) -> Ragged:
        """Fetch the token ids of documents ``first`` to ``stop - 1`` in a single read."""
        offsets = self.offsets(first, stop)
        start, end = (HEADER.size + offsets[[0, -1]] * self._id_type.itemsize).tolist()
        token_ids = np.frombuffer(self._file.read_at(end - start, start), self._id_type)
        return Ragged(token_ids, offsets - offsets[0])

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null_ids = (
            self._id_gaps.at(np.arange(self._id_gaps.count)).astype(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def _sort_for_store(df: DataFrame) -> DataFrame:
    """Sort on short keys that spread a skewed id, or even duplicate rows, across partitions."""
    sort_keys = ["doc_id", left("text", lit(TIE_BREAKING_CHARS)), "tag", "reader"]
    keyed_df = df.withColumns({"tag": xxhash64("text"), "reader": spark_partition_id()})
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(df.columns)
    )


def _qualify_uri(spark: SparkSession, path: str) -> str:
    qualified = Location(spark, path).qualified().replace("s3a://", "s3://", 1)
    return quote(qualified, safe=":/@")


@lru_cache(maxsize=1)
def _load_tokenizer(content: bytes) -> tuple[Tokenizer, dict[bytes, int]]:
    return Tokenizer.from_buffer(content), special_token_ids(parse_tokenizer(content))


def _encode(
    chunks: Batches, content: bytes, end_id: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield document ids and token ids. Tokens never span pieces, so results are cached by piece."""
    tokenizer, special_tokens = _load_tokenizer(content)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    model = tokenizer.model

    def encode_piece(piece: bytes) -> list[int]:
        if piece in special_tokens:
            return [special_tokens[piece]]
        return [token.id for token in model.tokenize(bytes_to_unicode(piece))]

    encode_cached = PieceCache(lambda pieces: map(encode_piece, pieces))
    for chunk in chunks:
        pre_tokenized = pre_tokenize(Ragged.of_bytes(chunk["text"]), special_tokens)
        token_ids = encode_cached(pre_tokenized.pieces).joined(
            pre_tokenized.first_pieces
        )
        terminated_ids = np.insert(
            token_ids.values.astype(id_type), token_ids.offsets[1:], end_id
        )
        # Copy the doc ids so the input batch can be freed; they share a buffer with its texts.
        yield pa.concat_arrays([chunk["doc_id"]]), Ragged(
            terminated_ids, lengths_to_offsets(token_ids.lengths + 1)
        )


def _group_into_shards(
    encoded: Iterator[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Regroup encoded documents into shards."""

    def build_shard() -> tuple[pa.Array, Ragged]:
        offsets = lengths_to_offsets(
            np.concatenate([token_ids.lengths for _, token_ids in buffer])
        )
        values = np.concatenate([token_ids.values for _, token_ids in buffer])
        return pa.concat_arrays([doc_ids for doc_ids, _ in buffer]), Ragged(
            values, offsets
        )

    buffer, remaining_tokens = [], shard_tokens
    for doc_ids, token_ids in encoded:
        while len(token_ids):
            n_docs = int(
                np.clip(
                    token_ids.offsets.searchsorted(remaining_tokens), 1, len(token_ids)
                )
            )
            buffer.append((doc_ids[:n_docs], token_ids[0:n_docs]))
            remaining_tokens -= token_ids.offsets[n_docs]
            doc_ids, token_ids = doc_ids[n_docs:], token_ids[n_docs : len(token_ids)]
            if remaining_tokens <= 0:
                yield build_shard()
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield build_shard()


def _write_shard(uri: str, name: str, doc_ids: pa.Array, token_ids: Ragged) -> None:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    offsets = EliasFano.encode(token_ids.offsets).to_bytes()
    id_gaps = EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
    sizes = (
        token_ids.values.itemsize,
        len(token_ids),
        doc_ids.null_count,
        len(token_ids.values),
    )
    header = HEADER.pack(MAGIC, *sizes, first_id, len(offsets))
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        for section in (header, token_ids.values, offsets, id_gaps):
            stream.write(section)
    fs.move(temp_path, f"{directory}/{name}")


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's starting token offset. The only unpartitioned window has one row per task."""
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("file")
    ) - col("n_tokens")
    return shards.join(
        totals.select("task", task_offset.alias("before_task")), "task"
    ).select(
        "file",
        (col("before_task") + local_offset).alias("start"),
        "n_documents",
        "n_tokens",
    )
