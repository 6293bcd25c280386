"""Filter, deduplicate, mix and tokenise raw documents into a training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage's output is written as Parquet to the shared directory and read back by the next stage,
so losing an executor recomputes at most part of one stage. All stages except the last preserve the
documents schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise import get_spark
from tillwise.llm.documents import read_documents
from tillwise.llm.quality import filter_by_rules
from tillwise.llm.queries import encode_with_checksums, standard_mix
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.workspace import materialise_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated substrings. Documents left empty are dropped by the mixing stage."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields identical rows."""
    return standard_mix(docs).documents()


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with checksums of the ids and the decoded text."""
    return encode_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("mix_sources", mix_sources),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(get_spark(), arguments.input_dir).write.parquet(arguments.output_dir)
