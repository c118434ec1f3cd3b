from __future__ import annotations

import json
import shutil
import uuid
from dataclasses import replace

import pyarrow as pa
import pytest
from tablesync.model.storage_service import BACKUP, CONTENT, CORE, UPLOAD, USER
from tablesync.plans.strict_load import run_strict_load
from tablesync.sources.warehouse import Warehouse
from tests.documents import backup, content, time, upload, user
from tests.support import data_dir, collect_rows, settings

JULY, AUGUST, SEPTEMBER, OCTOBER = (f"2021-{month:02d}-01" for month in (7, 8, 9, 10))
GROUP = replace(CORE, tables=(USER, CONTENT, UPLOAD, BACKUP))
PARENTS = {
    "user_docs": [user(1, JULY), user(2, JULY)],
    "content_docs": [content(1, JULY, "c")],
}


def collect_group_tables(target: Warehouse, group=GROUP) -> dict[str, list[tuple]]:
    return {table.name: collect_rows(target.read(table.name)) for table in group.tables}


@pytest.mark.parametrize(
    ("second_upload", "upload_result", "backup_result"),
    [
        (upload(2, JULY, owner=2), ("loaded", 2), ("loaded", 1)),
        (upload(2, JULY, owner=9), ("failed", 0), ("blocked", 0)),
        (upload(2, JULY), ("failed", 0), ("blocked", 0)),
    ],
    ids=["clean", "orphan", "duplicate"],
)
def test_strict_load_is_atomic_per_table(
    source_of, target, second_upload, upload_result, backup_result
):
    source = source_of(
        **PARENTS,
        upload_docs=[upload(1, JULY), second_upload],
        backup_docs=[backup(1, JULY, 1, "u")],
    )
    report_df = run_strict_load(source, target, GROUP, AUGUST).select(
        "table_name", "status", "target_rows"
    )
    expected = [
        ("backup", *backup_result),
        ("content", "loaded", 1),
        ("upload", *upload_result),
        ("user", "loaded", 2),
    ]
    assert collect_rows(report_df) == expected
    assert target.tables().names() == [
        name for name, status, _ in expected if status == "loaded"
    ]
