"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own probabilities for the tokens of one public byte-level vocabulary. The
probability of a word is the sum over all its segmentations into those tokens, and that of a text
is the product over its words. Numbers and punctuation are language-neutral and are not scored.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from tillwise.errors import DataError
from tillwise.llm.documents import doc_id, read_vocabulary, row_key_columns, whole_text
from tillwise.llm.lattice import TokenTrie
from tillwise.llm.pieces import LETTER, PieceCache, pre_tokenize
from tillwise.llm.ragged import Ragged, batch_slices
from tillwise.llm.tasks import Batches, Columns, map_chunks, map_tasks
from tillwise.sources.workspace import materialise_to_parquet, ship_package

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# The model is collected and broadcast, so it is capped at this many float32 values (128 MB).
MAX_PROBABILITIES = 32 << 20
# Probability mass distributed uniformly over tokens, so that no text has zero probability.
SMOOTHING = 1e-3

# Size limit for one lattice, measured as word bytes times languages.
_MAX_LATTICE_CELLS = 1 << 18
# Fixed-point unit for expected counts, so that their sums do not depend on task order.
_COUNT_UNIT = 2.0**-16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over ``tokens``, as ``log_probabilities[token, language]``."""

    languages: list[str]
    tokens: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        vocabulary: str | None = None,
        *,
        documents_per_language: int | None = 2000,
        passes: int = 3,
    ) -> "LanguageModel":
        """Train on ``text`` and non-null ``lang`` using expectation-maximisation.

        ``vocabulary`` is a tiktoken rank file. A language with more than ``documents_per_language``
        rows is downsampled by hash to about that many; None disables sampling. Word counts are
        computed once, and each pass runs forward-backward over the distinct words.
        """
        spark = docs_df.sparkSession
        tokens = _read_tokens(vocabulary)
        labelled_df = docs_df.filter(col("lang").isNotNull())
        max_languages = MAX_PROBABILITIES // len(tokens)
        doc_counts = dict(
            labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(doc_counts) > max_languages:
            raise DataError(
                f"this vocabulary allows a model of at most {max_languages} languages"
            )
        languages = sorted(doc_counts)
        log_probs = _smoothed_log_probs(np.ones((len(tokens), len(languages))))
        if not languages:
            return cls(languages, tokens, log_probs)

        language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
        if documents_per_language is not None:
            doc_count = lit([doc_counts[name] for name in languages])[language_idx]
            hash_bucket = pmod(xxhash64(*row_key_columns()), doc_count)
            labelled_df = labelled_df.filter(hash_bucket < documents_per_language)
        words_df = _count_words(
            labelled_df.select(language_idx.alias("language"), whole_text())
        )
        trie_bc = spark.sparkContext.broadcast(TokenTrie(tokens))
        for _ in range(passes):
            log_probs = _smoothed_log_probs(
                _expected_counts(words_df, trie_bc, log_probs)
            )
        return cls(languages, tokens, log_probs)

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Classify each row by its text, returning ``doc_id``, ``lang_pred`` and ``score``.

        ``score`` is the posterior probability under a uniform prior; ties go to the first language
        name. Text that is null or has no letters gets ``und`` and 0, as does every text if the
        model has no languages. Requires no shuffle.
        """
        if not self.languages:
            undetermined = lit(UNDETERMINED).alias("lang_pred")
            return docs_df.select(doc_id(), undetermined, lit(0.0).alias("score"))
        ship_package(docs_df.sparkSession)
        sc = docs_df.sparkSession.sparkContext
        labels = np.array([*self.languages, UNDETERMINED])
        model_bc = sc.broadcast((TokenTrie(self.tokens), self.log_probabilities))

        def predict_batches(batches: Batches) -> Iterator[Columns]:
            score_cache = PieceCache(
                lambda words: _score_words(words, *model_bc.value), "f"
            )
            for batch in batches:
                words, rows = _extract_words(batch["text"])
                scores, inverse = score_cache.distinct(words)
                lang_scores = scores.values.reshape(-1, len(labels) - 1).T
                totals = np.array(
                    [np.bincount(rows, s[inverse], len(batch)) for s in lang_scores]
                )
                posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
                has_letter = np.bincount(rows, minlength=len(batch)) > 0
                best_idx = np.where(has_letter, totals.argmax(axis=0), -1)
                yield batch["doc_id"], labels[best_idx], posterior * has_letter

        schema = "doc_id long, lang_pred string, score double"
        return map_tasks(
            docs_df.select(doc_id(), whole_text()), predict_batches, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row. ``path`` must not already exist."""
        probs = self.log_probabilities.ravel()
        row = {
            "languages": [self.languages],
            "tokens": [self.tokens],
            "log_probabilities": [probs],
        }
        schema = "languages array<string>, tokens array<binary>, log_probabilities array<float>"
        spark.createDataFrame(pa.table(row), schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, tokens, flat_log_probs = spark.read.parquet(path).first()
        log_probs = np.array(flat_log_probs, np.float32).reshape(
            len(tokens), len(languages)
        )
        return cls(languages, list(map(bytes, tokens)), log_probs)


def _read_tokens(path: str | None) -> list[bytes]:
    """Read the tokens of a rank file, adding any missing single-byte tokens."""
    lines = read_vocabulary(path, DEFAULT_VOCABULARY).splitlines()
    tokens = {base64.b64decode(line.partition(b" ")[0]) for line in lines}
    return sorted(tokens.union(bytes([byte]) for byte in range(256)) - {b""})


def _extract_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the words (runs of letters with any leading space) and their row indexes."""
    pre_tokenized = pre_tokenize(Ragged.of_bytes(texts))
    rows = np.repeat(np.arange(len(texts)), np.diff(pre_tokenized.first_pieces))
    is_word = pre_tokenized.kinds == LETTER
    return (
        Ragged.of_bytes(pre_tokenized.pieces.to_binary().filter(is_word)),
        rows[is_word],
    )


def _count_words(labelled_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, rows = _extract_words(batch["text"])
        table = pa.table(
            {"language": batch["language"].take(rows), "word": words.to_binary()}
        )
        counts = table.group_by(table.column_names, False).aggregate(
            [([], "count_all")]
        )
        return [
            counts[name].combine_chunks() for name in ("language", "word", "count_all")
        ]

    partial_df = map_chunks(
        labelled_df, count_batch, "language int, word binary, times long"
    )
    return materialise_to_parquet(
        partial_df.groupBy("language", "word").agg(F.sum("times").alias("times"))
    )


def _expected_counts(
    words_df: DataFrame, trie_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected token counts per language under ``log_probs`` (the E-step)."""
    model_bc = words_df.sparkSession.sparkContext.broadcast(log_probs)
    num_languages = log_probs.shape[1]

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            word_bytes = Ragged.of_bytes(batch["word"])
            language_idx = batch["language"].to_numpy()
            word_counts = batch["times"].to_numpy()
            for rows in batch_slices(word_bytes.lengths, _MAX_LATTICE_CELLS):
                lattice = trie_bc.value.lattice(word_bytes[rows])
                cells = lattice.token * num_languages + language_idx[rows][lattice.word]
                edge_probs = lattice.edge_probabilities(
                    model_bc.value.ravel()[cells, None]
                )[:, 0]
                scaled_counts = (
                    np.rint(edge_probs / _COUNT_UNIT) * word_counts[rows][lattice.word]
                )
                unique_cells, inverse = np.unique(cells, return_inverse=True)
                yield unique_cells, np.bincount(inverse, scaled_counts).astype(np.int64)

    partial_df = map_tasks(words_df, compute_partial_counts, "cell long, units long")
    totals = partial_df.groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
    model_bc.destroy()
    counts = np.zeros(log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["units"].to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - SMOOTHING) * probs + SMOOTHING / len(counts)).astype(np.float32)


def _score_words(
    words: list[bytes], trie: TokenTrie, model: np.ndarray
) -> Iterator[list[float]]:
    word_bytes = Ragged.of_bytes(words)
    for rows in batch_slices(word_bytes.lengths, _MAX_LATTICE_CELLS // model.shape[1]):
        lattice = trie.lattice(word_bytes[rows])
        yield from lattice.log_likelihoods(model.take(lattice.token, axis=0)).tolist()
