"""Queries that run each operator with production settings on a directory's ``documents`` table.

Each returns an audit table with one row per document, using checksums in place of large outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from tillwise.llm import bpe, mixing, quality, token_store
from tillwise.llm.documents import read_documents
from tillwise.llm.language import LanguageModel
from tillwise.llm.licenses import LicenseScan
from tillwise.llm.phrase_fingerprints import fingerprint
from tillwise.llm.repeats import find_repeats
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.token_counts import count_tokens
from tillwise.sources.workspace import new_scratch_path

CONTEXT_TOKENS = 512
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. The 20% flagged ``held_out`` are excluded from training."""
    docs = read_documents(spark, input_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase signature."""
    return fingerprint(read_documents(spark, input_dir))


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of their key phrases."""
    return LicenseScan(read_documents(spark, input_dir)).summary()


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, context overflow flag and length that fits."""
    counts = count_tokens(read_documents(spark, input_dir), budgets=[CONTEXT_TOKENS])
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate substring statistics per document and a checksum of the remaining text."""
    return find_repeats(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(read_documents(spark, input_dir)).plan()


def token_id_files(
    spark: SparkSession, input_dir: str, store: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarise each document."""
    store = store or new_scratch_path(spark)
    token_store.write_token_store(read_documents(spark, input_dir), store)
    stored_docs = token_store.read_token_store(spark, store, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return metrics and ``kept`` per document. ``base_failed`` means too short or repetitive."""
    results = quality.evaluate_rules(
        read_documents(spark, input_dir), report=REPORTED_MEASURES
    )
    base_failed = quality.TOO_SHORT.rejects(results) | quality.REPETITIVE.rejects(
        results
    )
    return results.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, input_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text."""
    return encode_with_checksums(read_documents(spark, input_dir)).drop("ids")


def standard_mix(docs: DataFrame) -> mixing.SourceMix:
    """Build a mix of 1.5x the corpus size with cyclic weights 5, 2, 1 and at most two epochs."""
    weight = mixing.cyclic_weights(5, 2, 1)
    return mixing.SourceMix(
        docs, weight, volume=1.5, max_epochs=2, quality=mixing.letter_ratio()
    )


def encode_with_checksums(docs: DataFrame) -> DataFrame:
    """Encode documents as packed token ids, with SHA-256 checksums of the ids and decoded text."""
    return bpe.encode(docs, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
