"""Tests for queries with SQL equivalents, their physical plans, and the CLI."""

import re

import pytest

from tests.comparison import assert_matches_sql
from tillwise.llm import queries, queries_sql
from tillwise.llm.__main__ import main


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_scan, queries_sql.LICENSE_SCAN),
        (queries.quality_rules, queries_sql.QUALITY_RULES),
    ],
    ids=["licenses", "quality"],
)
def test_native_query_matches_sql_without_python_udfs(
    spark, corpus_dir, query, statement
):
    result_df = query(spark, corpus_dir)
    assert_matches_sql(result_df, statement, corpus_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_cli_writes_parquet_output(spark, small_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "signed"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "signed")).count() == 200
