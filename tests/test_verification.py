"""Check that uniqueness is verified by hash, comparing full keys only on duplicate hashes. All URLs are synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablesync.functions.times import instant
from tablesync.model.storage_service import BACKUP
from tablesync.operators.constraints import ConstraintError
from tablesync.plans import loading
from tablesync.runtime.frames import literal_rows


def verify_urls(target, *urls: str) -> None:
    backups = [
        (row_id, 1, url, instant("2021-10-01")) for row_id, url in enumerate(urls)
    ]
    with target.transaction() as transaction:
        written = transaction.write(
            BACKUP.name, literal_rows(target.spark, backups, BACKUP.schema)
        )
        transaction.replace(BACKUP.name, written)
        loading.verify_written_rows(transaction, BACKUP, written, {})


def test_distinct_keys_need_only_hash_check(target):
    with mock.patch.object(
        loading, "violations", wraps=loading.violations
    ) as violations_spy:
        verify_urls(target, "a", "b")
    assert [call.kwargs for call in violations_spy.call_args_list] == [
        {"by_hash": True}
    ]


def test_hash_collision_fails_load_only_for_duplicate_keys(target, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    verify_urls(target, "a", "b")
    with pytest.raises(ConstraintError, match=r"break unique url \(1\)$"):
        verify_urls(target, "a", "b", "a")
