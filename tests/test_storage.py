"""Tests for keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cinetally.sources.keyed_table import KeyedTable
from cinetally.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchTables,
    materialize,
    get_checkpoint_folder,
)
from tests.support import assert_rows, list_data_files, make_df, get_physical_plan

SCHEMA = "key bigint, value string"


@pytest.mark.parametrize("max_patches", [0, 2, 24])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, max_patches):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_patches)
    table.create()
    assert table.read().isEmpty()
    expected = []
    for batch in (
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (3, "f")],
        [(None, "g"), (None, "g"), (3, "h")],
        [],
        [(1, "i")],
    ):
        table.upsert(make_df(spark, batch, SCHEMA))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows(table.read(), expected)
    assert table.version() == 5
    live_folders = {Path(uri).parent.name for uri in table.read().inputFiles()}
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        live_folders
        == {path.parent.name for path in list_data_files(tmp_path)} - superseded
    )


@pytest.mark.parametrize("max_patches", [1, 24])
def test_upsert_keeps_highest_precedence_row_regardless_of_arrival_order(
    spark, tmp_path, max_patches
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_patches, precedence=["value"]
    )
    table.create(
        make_df(spark, [(1, "m"), (2, "a"), (2, "b"), (3, "a"), (3, "a")], SCHEMA)
    )
    for batch in ([(1, "c"), (2, "x")], [(2, "d"), (None, "y")], [(None, "e")]):
        table.upsert(make_df(spark, batch, SCHEMA))
    assert_rows(table.read(), [(1, "m"), (2, "x"), (3, "a"), (3, "a"), (None, "y")])


def test_small_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(spark.range(50_000).selectExpr("id AS key", "'old' AS value"))
    table.upsert(spark.range(0, 50_000, 2).selectExpr("id AS key", "'new' AS value"))
    matched_df = table.rows_for(make_df(spark, [(7, "x"), (8, "x")], SCHEMA))

    # In the printed plan, the first operators to consume a scan appear directly above it.
    *above_scans, _ = get_physical_plan(matched_df).split("FileScan")
    for nodes in above_scans:
        _, join, below_join = nodes.rpartition("BroadcastHashJoin")
        assert join and "LeftSemi" in below_join and "Exchange" not in below_join
    assert get_physical_plan(matched_df).count("GreaterThanOrEqual(key,7)") == len(
        above_scans
    )
    assert_rows(matched_df, [(7, "old"), (8, "new")])


def test_snapshot_is_range_partitioned_and_splits_hot_key_across_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_patches=0)
    key_expr = "if(id % 2 = 0, 500, id % 1000) AS key"
    skewed_df = spark.range(8_000).selectExpr(key_expr, "string(id) AS value")
    for write in (table.create, table.upsert):
        write(skewed_df)
        paths = (urlparse(uri).path for uri in table.read().inputFiles())
        keys_per_file = sorted(pq.read_table(path)["key"].to_pylist() for path in paths)
        keys = [key for file_keys in keys_per_file for key in file_keys]
        assert len(keys) == 8_000 and keys == sorted(keys)
        assert max(map(len, keys_per_file)) < 2_000


def test_patch_does_not_affect_existing_files_or_earlier_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(make_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    original_df = table.read()
    original_files = list_data_files(tmp_path)
    table.upsert(make_df(spark, [(2, "c")], SCHEMA))
    new_files = [
        str(path) for path in list_data_files(tmp_path) if path not in original_files
    ]
    assert_rows(spark.read.parquet(*new_files), [(2, "c", 1)])
    assert_rows(original_df, [(1, "a"), (2, "b")])


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, stop_at_commit
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(make_df(spark, [(1, "a")], SCHEMA))
    with stop_at_commit():
        table.upsert(make_df(spark, [(1, "lost"), (2, "lost")], SCHEMA))
    assert_rows(table.read(), [(1, "a")])
    table.upsert(make_df(spark, [(1, "b")], SCHEMA))
    assert_rows(table.read(), [(1, "b")])
    with pytest.raises(ValueError, match="version"):
        table.upsert(make_df(spark, [], SCHEMA), version=1)


def test_scratch_tables_are_deleted_on_replace_and_context_exit(spark):
    def files_exist(files):
        return [Path(urlparse(uri).path).exists() for uri in files]

    with pytest.raises(OSError), ScratchTables(spark) as scratch:
        first = scratch.table(spark.range(3, numPartitions=1), "first")
        files = first.inputFiles() + materialize(first, "result").inputFiles()
        second = scratch.replace(first.filter("id > 0"), "second")
        assert_rows(second, [(1,), (2,)])
        assert files_exist(files + second.inputFiles()) == [False, True, True]
        raise OSError("stopped by the test")
    assert files_exist(files + second.inputFiles()) == [False, True, False]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_DIR_KEY: str(tmp_path)})
    assert materialize(spark.range(5), "numbers").count() == 5
    assert list_data_files(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
