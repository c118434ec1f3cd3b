from __future__ import annotations

import pytest

from tablesync.model.storage_service import AUTH_KEY, CORE
from tablesync.runtime.scratch import create_scratch_folder, scratch_scope
from tablesync.runtime.threads import for_each_table, run_in_dependency_order


def test_tables_finish_in_dependency_order(spark):
    finished = []
    results = run_in_dependency_order(
        spark,
        CORE.tables[::-1],
        lambda table: table.name,
        lambda _, name: finished.append(name),
    )
    assert list(results) == [table.name for table in CORE.tables[::-1]]
    for table in CORE.tables:
        assert all(
            finished.index(key.parent.name) < finished.index(table.name)
            for key in table.foreign_keys
        )


def test_failure_blocks_only_downstream_tables(spark):
    finished = []

    def extract(table) -> None:
        if table is AUTH_KEY:
            raise OSError("unreadable")

    with pytest.raises(OSError, match="unreadable"):
        run_in_dependency_order(
            spark, CORE.tables, extract, lambda table, _: finished.append(table.name)
        )
    assert sorted(finished) == ["content", "pin", "pin_location", "user"]


def test_worker_scratch_folders_are_deleted_when_caller_scope_exits(spark):
    with scratch_scope():
        folders = for_each_table(
            spark, CORE.tables, lambda table: create_scratch_folder(spark, table.name)
        ).values()
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)
