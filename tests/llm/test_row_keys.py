"""Test that rows with the same ID, or the same ID and text, are handled as distinct rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from tests.llm.corpus import make_documents_df, generate_text, row_multiset
from tillwise.llm.mixing import SourceMix, cyclic_weights
from tillwise.llm.simhash import drop_near_duplicates


def test_texts_with_same_id_remain_distinct_on_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    docs_df = make_documents_df(
        spark,
        [(7, text) for text in hash_groups_df.filter("a < b").select("a", "b").first()],
    )
    assert row_multiset(drop_near_duplicates(docs_df)) == row_multiset(docs_df)
    assert row_multiset(
        SourceMix(docs_df, cyclic_weights(1)).documents()
    ) == row_multiset(docs_df)


@pytest.mark.parametrize("languages", [("de", "en"), ("en", "de")])
def test_dedup_is_independent_of_input_order(spark, languages):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 30), language, "web") for language in languages], 1
    )
    assert row_multiset(drop_near_duplicates(docs_df), "lang") == Counter([("de",)])
