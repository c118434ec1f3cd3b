from __future__ import annotations

import random
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablesync.runtime import scratch
from tablesync.runtime.folders import Location
from tablesync.runtime.frames import literal_rows
from tablesync.sources.warehouse import (
    RANGE_BYTES_SETTING,
    ConcurrentWriteError,
    Warehouse,
)
from tests.support import collect_rows, settings


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_rows(spark, rows, "id int, name string")


def test_failed_transaction_rolls_back(target, frame):
    target.publish({"a": frame((1, "old"))})
    with pytest.raises(ZeroDivisionError), target.transaction() as txn:
        txn.replace("a", frame((1, "new")))
        txn.append("b", frame((2, "new")))
        assert collect_rows(txn.read("a")) == [(1, "new")]
        assert collect_rows(target.read("a")) == [(1, "old")]
        raise ZeroDivisionError
    assert target.tables().names() == ["a"]
    assert collect_rows(target.read("a")) == [(1, "old")]
    assert not txn.folder.exists()


def test_earlier_versions_stay_readable(target, frame):
    target.publish({"a": frame((1, "old"))})
    target.publish({"a": frame((1, "new"))})
    assert [collect_rows(target.tables(version).read("a")) for version in (1, 2)] == [
        [(1, "old")],
        [(1, "new")],
    ]


def test_commit_fails_after_concurrent_write(target, frame):
    with pytest.raises(ConcurrentWriteError), target.transaction() as txn:
        txn.replace("a", frame((1, "slow")))
        target.publish({"a": frame((1, "fast"))})
    assert collect_rows(target.read("a")) == [(1, "fast")]


def test_create_text_does_not_overwrite_when_existence_check_is_stale(
    target, monkeypatch
):
    (target.root / "file").create_text("first")
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        (target.root / "file").create_text("second")
    assert (target.root / "file").read_text() == "first" and target.root.names() == [
        "file"
    ]


def test_latest_version_lookup_uses_few_existence_checks(spark, target):
    (target.root / "versions").make()
    for version in range(1, 1001):
        Path(target.root.path, "versions", f"{version:010d}.json").touch()
    with mock.patch.object(
        Location, "exists", autospec=True, side_effect=Location.exists
    ) as mock_exists:
        assert target.version() == 1000 and mock_exists.call_count < 40
        mock_exists.reset_mock()
        assert target.version() == 1000 and mock_exists.call_count == 1


@pytest.mark.parametrize("key", ["id", "name"])
def test_update_rewrites_only_affected_range_partition(spark, target, frame, key):
    with settings(spark, {RANGE_BYTES_SETTING: "100000"}):
        with target.transaction() as txn:
            txn.append(
                "a",
                spark.range(20_000).selectExpr("int(id)", "md5(string(id)) AS name"),
                ranged_by=key,
            )
        old_folders = set(target.tables().folders())
        with target.transaction() as txn:
            txn.update("a", txn.read("a").filter("id = 7"), [key])
    assert len(old_folders) > 10
    assert (
        len(old_folders - set(target.tables().folders()))
        == len(set(target.tables().folders()) - old_folders)
        == 1
    )
    assert target.read("a").count() == 20_000
    assert [Path(folder).name[:5] for folder in target.unused_folders()].count(
        "part="
    ) == 1


def test_range_partitioned_table_matches_reference_dict_after_upserts_and_deletes(
    spark, target, frame
):
    rng, expected = random.Random(0), {}
    with settings(spark, {RANGE_BYTES_SETTING: "4000"}):
        for low, high, deleted_ids in [
            (0, 900, ()),
            (-500, 50, ()),
            (800, 2000, range(-500, 400)),
            (-900, 2500, ()),
        ]:
            rows = {
                key: rng.randbytes(20).hex()
                for key in [None, *rng.sample(range(low, high), 200)]
            }
            with target.transaction() as txn:
                keys_to_remove = txn.write(
                    "a", frame(*((key, None) for key in [*rows, *deleted_ids]))
                ).select(["id"])
                txn.append("a", frame(*rows.items()), removing=keys_to_remove)
            expected = {
                key: name for key, name in expected.items() if key not in deleted_ids
            } | rows
            assert sorted(collect_rows(target.read("a")), key=str) == sorted(
                expected.items(), key=str
            )
    sample_ids = rng.sample([key for key in expected if key], 3)
    scanned = dict(
        collect_rows(
            target.tables().read(
                "a", near=frame(*((key, None) for key in sample_ids)).select("id")
            )
        )
    )
    assert set(sample_ids) <= scanned.keys() and len(scanned) < len(expected) / 2


def test_append_after_update_with_same_key_keeps_both_rows(target, frame):
    target.publish({"a": frame((1, "old"))})
    with target.transaction() as txn:
        txn.update("a", frame((1, "updated")), ["id"])
        txn.append("a", frame((1, "appended")))
    assert collect_rows(target.read("a")) == [(1, "appended"), (1, "updated")]


def test_small_appends_are_compacted_into_one_folder(target, frame):
    for row_id in range(9):
        with target.transaction() as txn:
            txn.append("a", frame((row_id, "x")))
        assert len(target.tables().folders()) == 1
    assert collect_rows(target.read("a")) == [(row_id, "x") for row_id in range(9)]


def test_unused_folders_excludes_folders_referenced_by_retained_versions(target, frame):
    for name in ("old", "new"):
        target.publish({"a": frame((1, name))})
    with target.transaction() as txn:
        txn.append("b", txn.write("b", frame((1, "labelled")), label=F.col("name")))
    assert target.unused_folders(keep_versions=3) == []
    assert target.unused_folders() == [
        (target.root / folder).path for folder in target.tables(1).folders()
    ]


def test_append_rejects_schema_mismatch(target, frame):
    target.publish({"a": frame((1, "x"))})
    with pytest.raises(
        ValueError, match="has the columns"
    ), target.transaction() as txn:
        txn.append("a", frame((2, "y")).drop("name"))


def test_missing_table_reads_as_empty_only_with_explicit_schema(target):
    assert collect_rows(target.read("a", "id int")) == []
    with pytest.raises(KeyError):
        target.read("a")


def test_copied_warehouse_reads_from_new_location(spark, target, frame, tmp_path):
    target.publish({"a": frame((1, "x"))})
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(target.root.path, tmp_path / "elsewhere"))
    )
    assert collect_rows(copied_warehouse.read("a")) == [(1, "x")]
    assert all(
        "/elsewhere/" in file_path
        for file_path in copied_warehouse.read("a").inputFiles()
    )


def test_scratch_folder_is_created_under_shared_root_and_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        folder = scratch.create_scratch_folder(spark, "test")
        assert folder.exists()
        assert Path(folder.path).parent == Path(scratch.get_shared_root(spark).path)
    assert not folder.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)
