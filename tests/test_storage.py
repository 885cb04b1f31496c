from pathlib import Path
from unittest.mock import Mock

import pytest

from kerbside.sources.scratch import CHECKPOINT_DIR, ScratchTable, shared_folder
from kerbside.sources.store import TableStore, collect_partition_values
from tests.support import assert_rows_equal, table

SCHEMA = "part string, n int"
ROWS = [("a", 1), ("a", 1), ("b/c: d", 2), (None, 3)]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", table(spark, ROWS, SCHEMA), "part")
    store.commit()
    return store


def reopen_store(store):
    return TableStore(store.spark, store.folder)


def test_read_prunes_partitions(store):
    assert_rows_equal(reopen_store(store).read("t"), ROWS)
    assert_rows_equal(store.read("t", [None, "b/c: d", "absent"]), ROWS[2:])
    assert all("partition=a/" in file for file in store.read("t", ["a"]).inputFiles())
    assert set(collect_partition_values(store.read("t"), "part")) == {
        "a",
        "b/c: d",
        None,
    }


def test_replace_overwrites_or_clears_only_selected_partitions(spark, store):
    unchanged_files = store.read("t", ["b/c: d"]).inputFiles()
    store.replace("t", table(spark, [("a", 9)], SCHEMA), "part", ["a", None])
    assert_rows_equal(store.read("t"), [("a", 9), ("b/c: d", 2)])
    assert store.read("t", ["b/c: d"]).inputFiles() == unchanged_files


def test_multi_table_commit_is_atomic(spark, store):
    store.append("t", table(spark, ROWS, SCHEMA), "part")
    store.append("other", spark.range(2))
    store.notes["mark"] = 1
    old_snapshot = reopen_store(store)
    assert (old_snapshot.has("other"), old_snapshot.notes) == (False, {})
    store.commit()
    assert_rows_equal(old_snapshot.read("t"), ROWS)
    new_snapshot = reopen_store(store)
    assert (new_snapshot.read("t").count(), new_snapshot.read("other").count()) == (
        8,
        2,
    )
    assert new_snapshot.notes == {"mark": 1}


def test_commit_detects_concurrent_writer(store):
    concurrent_writer = reopen_store(store)
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()
    assert reopen_store(store).version == store.version


def test_unused_folders_match_superseded_folders(spark, store):
    superseded = store.locations("t", ["a"])
    store.replace("t", table(spark, [("a", 9)], SCHEMA), "part", ["a"])
    store.split_off("t", None, "unnamed")
    assert store.unused_folders() == superseded
    for name in ("t", "unnamed"):
        store.replace(name, store.read(name), "part")
    unused = store.unused_folders()
    assert len(unused) == 2
    assert not [
        file
        for file in store.read("t").inputFiles()
        for folder in unused
        if folder in file
    ]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_compacts_small_folders_without_rewriting_large_folder(
    spark, tmp_path, partition_by
):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(50_000).selectExpr("*", "1 AS part")
    store.append("log", df, partition_by)
    (large_folder,) = store.locations("log")
    for version in range(1, 19):
        store.append("log", df.limit(1), partition_by)
        store.commit()
        assert (
            len(store.locations("log")) <= 8 and reopen_store(store).version == version
        )
    assert large_folder in store.locations("log")
    assert reopen_store(store).read("log").count() == 50_018


def test_reading_unknown_table_raises(store):
    with pytest.raises(FileNotFoundError, match="nothing"):
        store.read("nothing")


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchTable(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)
