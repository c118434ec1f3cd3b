from __future__ import annotations

import uuid

import pytest

from tablesync.cli import main
from tablesync.functions.times import before
from tablesync.model.storage_service import BACKUP, CORE, USER
from tablesync.plans.ledger import build_ledger_spec
from tablesync.sources.jdbc import URL_SETTING, create_embedded_database
from tablesync.sources.warehouse import Warehouse
from tests.documents import backup, content, upload, user
from tests.support import collect_rows, settings

JULY, AUGUST, SEPTEMBER, OCTOBER = (f"2021-{month:02d}-01" for month in (7, 8, 9, 10))


@pytest.fixture
def source(source_of):
    return source_of(
        user_docs=[user(1, JULY), user(2, AUGUST), user(3, SEPTEMBER)],
        content_docs=[content(1, JULY, "c")],
        upload_docs=[upload(1, JULY), upload(2, JULY)],
        backup_docs=[backup(1, JULY, 2, "u")],
    )


def test_migrate_catch_up_and_validate(spark, source, target, capsys):
    def run_cli(*args: str) -> int:
        main([*args, "--source", source.folder, "--target", target.root.path], spark)
        return target.read("user").count()

    assert run_cli("full", "--end", AUGUST) == 1
    assert run_cli("partial", "--start", "1627776000000", "--end", SEPTEMBER) == 2
    assert run_cli("catch-up", "--end", OCTOBER) == 3
    capsys.readouterr()
    run_cli("validate")
    assert "|difference|0|0|1|0|NULL|" in capsys.readouterr().out.replace(" ", "")


def test_dump_ingest_and_repair(spark, source, tmp_path):
    dump_dir = str(tmp_path / "dump")
    target_dir = str(tmp_path / "target")
    main(["dump", "--source", source.folder, "--folder", dump_dir], spark)
    main(["ingest", "--folder", dump_dir, "--target", target_dir], spark)
    main(["normalize-cids", "--target", target_dir], spark)
    main(["rebuild", "--target", target_dir], spark)
    assert collect_rows(
        Warehouse(spark, target_dir).read("backup").select("id", "upload_id")
    ) == [(1, 1)]
    main(["restore", "--target", target_dir], spark)
    assert collect_rows(
        Warehouse(spark, target_dir).read("backup").select("id", "upload_id")
    ) == [(1, 2)]


def test_streaming_between_full_and_partial_loads_keeps_latest_records(
    spark, source, source_of, target, tmp_path
):
    path_args = ["--source", source.folder, "--target", target.root.path]
    main(["full", *path_args, "--end", SEPTEMBER], spark)
    changes = source_of(
        user_docs=[user(1, OCTOBER, name="newest"), user(1, SEPTEMBER, name="late")]
    )
    changes.dataset(USER.collection).write.parquet(
        f"{tmp_path}/landing/user_docs/first"
    )
    main(
        ["mirror", *path_args, "--folder", f"{tmp_path}/landing", "--table", "user"],
        spark,
    )
    assert collect_rows(target.read("user").select("id", "name")) == [
        (1, "newest"),
        (2, "n"),
    ]

    main(["partial", *path_args, "--start", SEPTEMBER], spark)
    assert collect_rows(target.read("user").select("id", "name")) == [
        (1, "newest"),
        (2, "n"),
        (3, "n"),
    ]


def test_push_to_database_then_pull_and_catch_up_with_another_target(
    spark, source, tmp_path, capsys
):
    first_target_args, second_target_args = (
        ["--target", str(tmp_path / name)] for name in ("first", "second")
    )
    database = create_embedded_database(spark, uuid.uuid4().hex)
    with pytest.raises(SystemExit, match=URL_SETTING):
        main(["push", *first_target_args], spark)

    with settings(spark, {URL_SETTING: database.url}):
        main(
            ["full", "--source", source.folder, *first_target_args, "--end", AUGUST],
            spark,
        )
        main(["push", *first_target_args, "--create-tables"], spark)
        main(["pull", *second_target_args], spark)
        main(
            [
                "catch-up",
                "--source",
                source.folder,
                *second_target_args,
                "--end",
                SEPTEMBER,
                "--database",
            ],
            spark,
        )
        capsys.readouterr()
        main(
            ["validate", "--source", source.folder, *first_target_args, "--database"],
            spark,
        )
    assert collect_rows(database.read(USER).select("id")) == [(1,), (2,)]
    assert "|target|2|1|1|0|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_repair_and_catch_up_in_database(spark, source, target, tmp_path):
    database = create_embedded_database(spark, uuid.uuid4().hex)
    dump_dir = str(tmp_path / "dump")
    for table in (*CORE.tables, build_ledger_spec(CORE.ledger)):
        database.create_table(table)
    main(
        ["dump", "--source", source.folder, "--folder", dump_dir, "--end", AUGUST],
        spark,
    )
    with settings(spark, {URL_SETTING: database.url}):
        main(["ingest-database", "--folder", dump_dir], spark)
        main(["normalize-cids", "--target", target.root.path, "--database"], spark)
        main(["rebuild", "--target", target.root.path, "--database"], spark)
        main(
            [
                "take-over",
                "--source",
                source.folder,
                "--target",
                target.root.path,
                "--end",
                SEPTEMBER,
            ],
            spark,
        )
        main(
            [
                "recover",
                "--folder",
                target.root.path,
                "--target",
                str(tmp_path / "recovered"),
                "--database",
            ],
            spark,
        )
    assert collect_rows(database.read(BACKUP).select("id", "upload_id")) == [(1, 1)]
    assert (
        database.count(USER)
        == Warehouse(spark, str(tmp_path / "recovered")).read("user").count()
        == 2
    )


def test_purge_and_resync(spark, source, source_of, target):
    target.publish({"user": source.sound_rows(USER, before(OCTOBER))})
    main(
        [
            "purge",
            "--source",
            source_of(user_docs=[user(1, JULY)]).folder,
            "--target",
            target.root.path,
        ],
        spark,
    )
    assert collect_rows(target.read("user").select("id")) == [(1,)]
    main(
        [
            "resync",
            "--source",
            source.folder,
            "--target",
            target.root.path,
            "--table",
            "user",
            "--width",
            "2",
        ],
        spark,
    )
    assert collect_rows(target.read("user").select("id")) == [(1,), (2,), (3,)]


def test_check_and_reconcile_write_reports(spark, source_of, target, tmp_path):
    source = source_of(
        user_docs=[
            user(1, JULY),
            user(1, AUGUST, name="new"),
            user(2, AUGUST),
            user(3, JULY, email=None),
        ],
        upload_docs=[upload(1, JULY, type="blob")],
    )
    main(["check", "--source", source.folder, "--folder", f"{tmp_path}/faults"], spark)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/faults/malformed_values")) == [
        ("upload", 1, "type", "blob")
    ]
    assert ("user", 3, "email", 1) in collect_rows(
        spark.read.parquet(f"{tmp_path}/faults/missing_values")
    )

    target.publish({"user": source.sound_rows(USER, before(AUGUST))})
    path_args = [
        "--source",
        source.folder,
        "--target",
        target.root.path,
        "--folder",
        f"{tmp_path}/differences",
    ]
    main(["reconcile", *path_args, "--table", "user"], spark)
    diff_df = spark.read.parquet(f"{tmp_path}/differences").select(
        "key.id", "status", "differing_columns"
    )
    assert collect_rows(diff_df) == [
        (1, "different", "name,inserted_at,updated_at"),
        (2, "missing", None),
    ]


def test_retry_requires_previous_run(spark, source, target):
    with pytest.raises(SystemExit, match="records no run"):
        main(["retry", "--source", source.folder, "--target", target.root.path], spark)


def test_lists_and_runs_builtin_queries(spark, source, tmp_path, capsys):
    main(["queries"], spark)
    assert "map_users: The user snapshot" in capsys.readouterr().out
    main(
        [
            "query",
            "--name",
            "map_users",
            "--source",
            source.folder,
            "--output",
            str(tmp_path / "users"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "users")).count() == 3


def test_partial_run_requires_valid_start_time():
    for extra_args in ([], ["--start", "yesterday"]):
        with pytest.raises(SystemExit):
            main(["partial", "--source", "a", "--target", "b", *extra_args])
