"""Tests for table store commits, merges and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orderloom.scaling import scratch
from orderloom.sources.store import TableStore
from tests.comparing import assert_same_rows, make_df, collect_rows


def test_commit_preserves_reader_snapshots_and_old_files(spark, tmp_path):
    (tmp_path / "1-notes").mkdir()
    store = TableStore(spark, str(tmp_path))
    with store.commit() as first_commit:
        first_commit.replace("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    with store.commit() as second_commit:
        second_commit.replace("numbers", spark.range(5))
        assert (
            second_commit.read("numbers").count(),
            store.read("numbers").count(),
        ) == (5, 3)
    assert (
        snapshot_df.count(),
        TableStore(spark, str(tmp_path)).read("numbers").count(),
    ) == (3, 5)
    assert store.unused_folders() == [f"{tmp_path}/{first_commit.name}"]


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    with writer.commit() as commit:
        commit.declare("first", spark.range(0).schema)
    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.declare("second", spark.range(0).schema)
    assert TableStore(spark, str(tmp_path)).names == ["first"]


def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store.FOLD_EVERY", 2)
    schema = "key bigint, value string"
    expected = {1: "a", 2: "b", None: "c", 9: "untouched"}
    store = TableStore(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace("pairs", make_df(spark, list(expected.items()), schema))
    lookup_values_df = make_df(spark, [("b",), ("e",), ("g",)], "value string")
    lookup_keys_df = make_df(spark, [(1,), (3,), (9,)], "key bigint")
    batches = [
        {1: None, 3: "d"},
        {None: "e", 3: None},
        {2: "f"},
        {3: "g", None: None},
        {3: "h"},
    ]
    for changes in batches:
        with store.commit() as commit:
            changes_df = make_df(spark, list(changes.items()), schema)
            commit.merge("pairs", changes_df, ["key"], removed=F.isnull("value"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        for df, predicate in (
            (store.read("pairs"), lambda key, value: True),
            (
                store.lookup("pairs", lookup_values_df),
                lambda key, value: value in ("b", "e", "g"),
            ),
            (
                store.lookup("pairs", lookup_keys_df),
                lambda key, value: key in (1, 3, 9),
            ),
        ):
            assert_same_rows(
                collect_rows(df), [row for row in expected.items() if predicate(*row)]
            )

    with store.commit() as commit:
        commit.compact("pairs")
    assert dict(collect_rows(spark.read.parquet(*store.paths("pairs")))) == expected


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = Path(scratch.create_scratch_folder(spark))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark))
    assert str(unscoped_dir.parent) == spark.conf.get("spark.checkpoint.dir")
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_local_scratch_dir_is_rejected_on_cluster():
    cluster_session = Mock()
    cluster_session.conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf["spark.sql.warehouse.dir"] = "hdfs:///warehouse"
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///warehouse"
