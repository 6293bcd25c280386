"""Tests for input tables, CSV round trips, releases and the shared checkpoint directory."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.builders import (
    frame,
    collect_sorted_rows,
    make_sale,
    make_master_tables,
    write_tables,
)
from tillwise import DataError, RetailTables
from tillwise.plans.loading import STAGING_TABLES, staging_load
from tillwise.sources import schemas
from tillwise.sources.formats import read_files, write_files
from tillwise.sources.releases import Dataset
from tillwise.sources.tables import RAW_TABLES, SINGLE_LINE_CSV
from tillwise.sources.workspace import materialise_to_parquet, get_shared_folder


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate strings from tokens that CSV dialects treat specially.
    tokens = [
        "",
        " ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "null",
        "\\N",
    ]
    tokens += ["\ufeff", "\x00", "\x85", "\u2028", "é", "\U0001f35e", "x" * 5000]
    rng = random.Random(5)
    texts = [None, *tokens, *("".join(rng.choices(tokens, k=3)) for _ in range(1500))]
    rows = [(text, rng.choice(texts), text) for text in texts]
    original_df = frame(spark, "a string, b string, c string", rows)
    write_files(original_df, str(tmp_path / "out"), "csv")
    restored_df = read_files(spark, [str(tmp_path / "out")], "csv", original_df.schema)
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(original_df)


def test_staging_load_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    source = RetailTables(spark, awkward_dir)
    for table in RAW_TABLES:
        write_files(
            source.read(table), str(tmp_path / "delivery" / f"{table}.csv"), "csv"
        )
    for _ in range(2):
        staging_load(spark, str(tmp_path / "delivery"), str(tmp_path))
    release = Dataset(spark, tmp_path / "staging_load").latest()
    for name, table in STAGING_TABLES.items():
        assert release.read(name).dtypes == source.read(table).dtypes
        assert collect_sorted_rows(release.read(name)) == collect_sorted_rows(
            source.read(table)
        )


@pytest.mark.parametrize(
    ("inventory", "problem"), [({}, "is missing"), ({"inventory": []}, "no rows")]
)
def test_staging_writes_nothing_when_input_is_missing_or_empty(
    spark, tmp_path, inventory, problem
):
    input_dir = write_tables(
        tmp_path / "in", pos_sales=[make_sale("T")], **make_master_tables(), **inventory
    )
    with pytest.raises(DataError, match=problem):
        staging_load(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "date,transaction_id,note," + ",".join(schemas.TILL_SALES.names[2:])
    line = "2026-03-31,T,extra,S1,C1,P1,1,10.0,6,0.0,10.00,6.00,4.00,0"
    (tmp_path / "sales.csv").write_bytes(f"\ufeff{header}\r\n{line}\r\n".encode())
    assert [row.asDict() for row in RetailTables(spark, tmp_path).sales.collect()] == [
        make_sale("T", posted_at=None)
    ]


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    lines = [
        ",".join(schemas.STORES.names),
        *(f'S{n},"Shop, {n}",North' for n in range(3000)),
    ]
    (tmp_path / "stores.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    unsplit_df = RetailTables(session, tmp_path).stores
    session.conf.set(SINGLE_LINE_CSV, True)
    split_df = RetailTables(session, tmp_path).stores
    partition_counts = [
        df.select(spark_partition_id()).distinct().count()
        for df in (unsplit_df, split_df)
    ]
    assert partition_counts == [1, 4] and collect_sorted_rows(
        split_df
    ) == collect_sorted_rows(unsplit_df)


def test_missing_column_or_malformed_value_raises(spark, tmp_path):
    frame(spark, "store_id string", [("S1",)]).write.parquet(
        str(tmp_path / "stores.parquet")
    )
    (tmp_path / "inventory.csv").write_text(
        ",".join(schemas.INVENTORY.names) + "\nS1,P1,2026-01-01,x,1\n"
    )
    tables = RetailTables(spark, tmp_path)
    with pytest.raises(DataError, match="store_name, region"):
        tables.require("stores")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tables.inventory.collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_release_round_trip_preserves_rows(spark, tmp_path, file_format):
    row = (
        date(2026, 1, 2),
        datetime(2026, 1, 2, 3, 4, 5, 678901),
        Decimal("1.10"),
        0.1 + 0.2,
        "",
    )
    df = frame(
        spark, "a date, b timestamp_ntz, c decimal(24,2), d double, e string", [row]
    )
    with Dataset(spark, tmp_path).publish() as draft:
        draft.write("full", df, file_format)
        draft.write("empty", df.limit(0), file_format)
    release = Dataset(spark, tmp_path).latest()
    assert (
        collect_sorted_rows(release.read("full")),
        collect_sorted_rows(release.read("empty")),
    ) == ([row], [])


def test_uncommitted_release_is_not_visible_to_readers(spark, tmp_path):
    dataset = Dataset(spark, tmp_path / "a folder with spaces")
    assert dataset.latest() is None
    with dataset.publish(note="first") as draft:
        draft.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(InterruptedError), dataset.publish() as draft:
        draft.write("a", spark.range(2))
        raise InterruptedError
    assert (dataset.latest().notes, dataset.latest().read("a").count()) == (
        {"note": "first"},
        1,
    )

    with dataset.publish() as draft:
        draft.write("a", spark.range(3))
    assert dataset.latest().read("a").count() == 3
    with pytest.raises(DataError, match="no saved table b"):
        dataset.latest().read("b")
    with pytest.raises(DataError, match="lacks required columns"):
        dataset.latest().read_as("a", schemas.STORES)


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    with pytest.raises(FileExistsError), dataset.publish(writer="slow"):
        with dataset.publish(writer="quick"):
            pass
    assert json.loads((tmp_path / "00000001.json").read_text())["notes"] == {
        "writer": "quick"
    }


def test_incremental_release_appends_to_and_overwrites_partitions(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    partition_expr = col("id") % 10
    for ids, overwrite_partitions in [([1, 2, 3], ()), ([11], ()), ([12], {"2", "3"})]:
        with dataset.publish(incremental=True) as draft:
            draft.write_partitions(
                "t",
                frame(spark, "id int", zip(ids)),
                partition_expr,
                overwrite_partitions,
            )
    assert collect_sorted_rows(dataset.latest().read("t")) == [(1,), (11,), (12,)]
    assert collect_sorted_rows(dataset.latest().read("t", {"2", "7"})) == [(12,)]


def test_multi_task_write_produces_one_file_per_small_partition(spark, tmp_path):
    with Dataset(spark, tmp_path).publish() as draft:
        written_df = draft.write_partitions(
            "t", spark.range(600, numPartitions=6), col("id") % 5
        )
    assert len(written_df.inputFiles()) == 5


def test_partition_is_compacted_after_many_small_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.sources.releases.MAX_PIECES", 3)
    dataset = Dataset(spark, tmp_path)
    for row_id in range(4):
        with dataset.publish(incremental=True) as draft:
            appended_df = draft.write_partitions(
                "t", frame(spark, "id int", [(row_id,)]), lit(0)
            )
    assert collect_sorted_rows(appended_df) == [(3,)]
    assert collect_sorted_rows(dataset.latest().read("t")) == [(0,), (1,), (2,), (3,)]
    assert len(dataset.latest().paths("t")) == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialise_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
