from __future__ import annotations

import uuid
from dataclasses import replace
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from tablesync.functions.times import instant
from tablesync.model.storage_service import BACKUP, CONTENT, CORE, UPLOAD
from tablesync.operators.constraints import ConstraintError
from tablesync.runtime.frames import literal_rows
from tablesync.sources import jdbc
from tablesync.sources.jdbc import (
    Database,
    create_embedded_database,
    get_session_database,
)
from tests.support import get_physical_plan, collect_rows, settings

EARLY = instant("2021-07-01T00:00:00.000001")
LATE = instant("2021-08-01")


@pytest.fixture
def database(spark) -> Database:
    database = create_embedded_database(spark, uuid.uuid4().hex)
    for table in (CONTENT, UPLOAD, BACKUP):
        database.create_table(table)
    return database


def contents(spark, *rows):
    return literal_rows(
        spark, [(cid, size, EARLY, EARLY) for cid, size in rows], CONTENT.schema
    )


def uploads(spark, *rows):
    full_rows = [
        (row_id, 1, None, "c", cid, "Blob", name, EARLY, updated_at, None)
        for row_id, cid, name, updated_at in rows
    ]
    return literal_rows(spark, full_rows, UPLOAD.schema)


def backups(spark, *rows):
    return literal_rows(
        spark, [(row_id, 1, url, EARLY) for row_id, url in rows], BACKUP.schema
    )


def list_table_names(database: Database) -> list[str]:
    tables_df = database.spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    return [name for (name,) in collect_rows(tables_df.select("TABLENAME"))]


def test_trailing_spaces_are_significant_in_keys(spark, database):
    assert database.append(CONTENT, contents(spark, ("a", 1), ("a ", None))) == 2
    assert database.merge({CONTENT: contents(spark, ("a ", 2), ("a  ", 3))}) == {
        "content": 2
    }
    assert collect_rows(database.read(CONTENT)) == [
        (*row, EARLY, EARLY) for row in (("a", 1), ("a ", 2), ("a  ", 3))
    ]


def test_append_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch):
    write_staging = Database._land
    monkeypatch.setattr(
        Database, "_land", lambda *args: write_staging(*args) and write_staging(*args)
    )
    assert database.append(CONTENT, contents(spark, ("a", 1), ("a ", 2))) == 2
    with pytest.raises(ConstraintError, match="primary keys"):
        database.append(CONTENT, contents(spark, ("b", 1), ("b", 2)))
    assert database.read(CONTENT).count() == 2


def test_append_rolls_back_on_key_conflict(spark, database):
    database.append(BACKUP, backups(spark, (1, "u")))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(
            BACKUP, backups(spark, *((row_id, "v") for row_id in range(50)))
        )
    assert collect_rows(database.read(BACKUP).select("id", "url")) == [(1, "u")]


def test_merge_applies_per_table_upsert_rules(spark, database):
    database.append(
        UPLOAD, uploads(spark, (1, "a", "old", EARLY), (2, "b", "old", LATE))
    )
    database.append(BACKUP, backups(spark, (1, "u")))
    batches = {
        UPLOAD: uploads(
            spark, (7, "a", None, LATE), (8, "b", "tie", LATE), (9, "c", "", EARLY)
        ),
        BACKUP: backups(spark, (2, "u"), (3, "u ")),
    }
    assert database.merge(batches) == {"upload": 2, "backup": 1}
    assert database.merge(batches) == {"upload": 0, "backup": 0}
    assert collect_rows(database.read(UPLOAD).select("id", "name")) == [
        (1, None),
        (2, "old"),
        (9, ""),
    ]
    assert collect_rows(database.read(BACKUP).select("id", "url")) == [
        (1, "u"),
        (3, "u "),
    ]


def test_failed_merge_rolls_back_all_tables_and_drops_staging_tables(spark, database):
    database.append(BACKUP, backups(spark, (1, "u")))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.merge(
            {CONTENT: contents(spark, ("a", 1)), BACKUP: backups(spark, (1, "other"))}
        )
    assert database.read(CONTENT).count() == 0
    assert list_table_names(database) == ["backup", "content", "upload"]


def test_read_is_partitioned_and_pushes_down_predicates(spark, database):
    database.append(
        BACKUP, backups(spark, *((10**17 + i, f"{'qQ'[i % 2]}m") for i in range(100)))
    )
    legacy_df = database.read(BACKUP).filter(F.col("url").startswith("Qm")).select("id")
    assert "numPartitions=8" in get_physical_plan(
        legacy_df
    ) and "*StringStartsWith(url,Qm)" in get_physical_plan(legacy_df)
    assert collect_rows(legacy_df) == [(10**17 + i,) for i in range(1, 100, 2)]


def test_read_partitions_are_balanced_with_skewed_keys(spark, database):
    ids = [-(2**63), *range(10**17, 10**17 + 78), 2**63 - 1]
    assert (
        database.append(BACKUP, backups(spark, *((row_id, "u") for row_id in ids)))
        == 80
    )
    assert (
        database.append(
            CONTENT, contents(spark, *((f"Qm'?\\{row_id}", 1) for row_id in ids))
        )
        == 80
    )
    for table in (BACKUP, CONTENT):
        partition_counts_df = (
            database.read(table)
            .select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert collect_rows(partition_counts_df) == [
            (partition_id, 10) for partition_id in range(8)
        ]


def test_added_foreign_keys_reject_orphans_and_cascade_deletes(spark, database):
    database.append(UPLOAD, uploads(spark, (1, "a", "name", EARLY)))
    database.append(BACKUP, backups(spark, (1, "u"), (2, "u ")))
    database.add_constraints([BACKUP])
    database.execute('DELETE FROM "upload"')
    assert database.read(BACKUP).isEmpty()
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.append(BACKUP, backups(spark, (3, "v")))


@pytest.mark.parametrize(
    ("url", "retried"),
    [("jdbc:nowhere:db", True), ("jdbc:derby:memory:never-created", False)],
)
def test_retries_only_connection_failures(spark, database, monkeypatch, url, retried):
    monkeypatch.setattr(jdbc, "time", mock.Mock())
    with pytest.raises(Py4JJavaError):
        Database(spark, url).has_table("backup")
    assert jdbc.time.sleep.call_count == len(jdbc.CONNECT_WAITS) * retried


def test_reads_connection_settings_from_session_config(spark):
    jdbc_settings = {
        "url": "jdbc:postgresql://example.org/db",
        "connections": "32",
        "batchRows": "5",
        "property.ssl": "true",
    }
    with settings(
        spark,
        {
            f"spark.tablesync.jdbc.{name}": value
            for name, value in jdbc_settings.items()
        },
    ):
        database = get_session_database(spark)
    assert database == Database(
        spark, jdbc_settings["url"], {"ssl": "true"}, connections=32, batch_rows=5
    )
    assert database._options("t")["stringtype"] == "unspecified"
