"""Test table publishing and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimloom.session import run_concurrently
from claimloom.sources.buckets import BucketedTable
from claimloom.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "id string, value int")


def test_changes_are_visible_to_other_readers_only_after_commit(spark, tmp_path, rows):
    writer = TableStore(spark, tmp_path)
    writer.replace("a/one", rows(("x", 1)))
    writer.commit()
    snapshot_df = TableStore(spark, tmp_path).read("a/one")

    writer.replace("a/one", rows(("x", 2)))
    writer.replace("a/two", rows())
    assert TableStore(spark, tmp_path).names() == ["a/one"]
    assert TableStore(spark, tmp_path).read("a/one").collect() == [("x", 1)]

    writer.commit()
    assert TableStore(spark, tmp_path).names() == ["a/one", "a/two"]
    assert TableStore(spark, tmp_path).read("a/one").collect() == [("x", 2)]
    assert snapshot_df.collect() == [("x", 1)]


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upserts_and_deletes_apply_in_order_and_read_as_single_scan(
    spark, tmp_path, rows, capsys
):
    store = TableStore(spark, tmp_path)
    store.replace("a/t", rows((None, 1), ("", 1), ("x", 1), ("y", 1)))
    table = BucketedTable(store, "a/t", F.col("id"))
    table.upsert(rows((None, 2), ("z", 2)), ["id"])
    table.upsert(rows(), ["id"], stale=rows(("x", 0), ("z", 0)))
    table.append(rows(("x", 3)))
    store.commit()
    actual_df = BucketedTable(TableStore(spark, tmp_path), "a/t", F.col("id")).read()
    assert sorted(actual_df.collect(), key=str) == [
        ("", 1),
        ("x", 3),
        ("y", 1),
        (None, 2),
    ]
    actual_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_only_specified_partitions_are_replaced(spark, tmp_path):
    january = date(2009, 1, 1)
    february = date(2009, 2, 1)
    schema = "value int, month date"
    store = TableStore(spark, tmp_path)
    initial_df = create_local_dataframe(
        spark, [(1, january), (2, february), (3, None)], schema
    )
    store.replace("a/t", initial_df, partition_by=["month"])
    unchanged_dirs = [
        folder for folder in store.folders("a/t") if folder.endswith("2009-01-01")
    ]

    updates_df = create_local_dataframe(spark, [(8, january), (9, None)], schema)
    with pytest.raises(ValueError, match="other partitions"):
        store.replace_partitions("a/t", updates_df, [(february,), (None,)])
    store.replace_partitions(
        "a/t", updates_df.filter("value = 9"), [(february,), (None,)]
    )
    assert sorted(store.read("a/t").collect()) == [(1, january), (9, None)]
    assert store.folders("a/t")[:-1] == unchanged_dirs


def test_scratch_tables_are_written_to_checkpoint_dir(spark, rows):
    files = materialize(rows(("x", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark, rows):
    outer_df = materialize(rows(("x", 1)))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
    assert materialize(outer_df).collect() == [("x", 1)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
