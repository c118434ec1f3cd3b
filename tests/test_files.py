"""Test CSV dumps, JSON history, archives and content identifiers (CIDs)."""

from __future__ import annotations

import csv
import hashlib
import io
from dataclasses import replace
from pathlib import Path

import pytest
from tablesync.functions.times import Period, instant
from tablesync.model.storage_service import ALL_TABLES, BACKUP, CONTENT, CORE, USER
from tablesync.plans.dumps import (
    dump_collections,
    ingest_dumps,
    ingest_with_rejects,
    get_rejects_table_name,
)
from tablesync.queries import sql_parts, transfers
from tablesync.sources.documents import Source
from tablesync.sources.json_history import JsonHistory
from tests.awkward_data import base32
from tests.documents import user
from tests.support import collect_rows, settings, fetch_sql_rows

HEADER = "id,upload_id,url,inserted_at\n"
TIME = "2021-07-01T00:00:00Z"


def test_ingest_maps_csv_columns_by_position(target, tmp_path):
    (tmp_path / "backup.csv").write_text(
        f'a,b,c,d\r\n1,2,"say ""hi""",{TIME}\r\n3,4,"",2021-07-01T00:00:00.5Z\r\n'
    )
    ingest_dumps(str(tmp_path), target, [BACKUP])
    assert collect_rows(target.read("backup")) == [
        (1, 2, 'say "hi"', instant(TIME)),
        (3, 4, "", instant("2021-07-01T00:00:00.5")),
    ]


def test_missing_dump_fails_before_loading_any_table(target, tmp_path):
    (tmp_path / "backup.csv").write_text(HEADER)
    with pytest.raises(FileNotFoundError, match="no dump folder"):
        ingest_dumps(str(tmp_path / "nowhere"), target, [BACKUP])
    with pytest.raises(FileNotFoundError, match="no dump of content"):
        ingest_dumps(str(tmp_path), target, [BACKUP, CONTENT])
    assert target.version() == 0


# Synthetic invalid records.
@pytest.mark.parametrize(
    "record",
    [f"x,2,u,{TIME}", "1,2,u", f"1,2,u,{TIME},extra", f"1,2,,{TIME}", "1,2,u,soon"],
)
def test_invalid_record_fails_entire_load(target, tmp_path, record):
    (tmp_path / "backup.csv").write_text(f"{HEADER}7,8,fine,{TIME}\n{record}\n")
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|null in required column"
    ):
        ingest_dumps(str(tmp_path), target, [BACKUP])
    assert target.version() == 0


def test_invalid_records_are_quarantined_with_raw_values(target, tmp_path):
    # Synthetic records; all but the first are invalid.
    records = [f'1,2,"",{TIME}', f"2,-2,,{TIME}", f"3,2,,{TIME}", "4,2,u"]
    (tmp_path / "backup.csv").write_text(HEADER + "\n".join(records))
    ingest_with_rejects(str(tmp_path / "backup.csv"), target, BACKUP)
    assert collect_rows(target.read("backup")) == [(1, 2, "", instant(TIME))]
    assert collect_rows(
        target.read(get_rejects_table_name(BACKUP)).select(
            "id", "raw.upload_id", "outcome", "reason"
        )
    ) == [
        (2, "-2", "bad_value", "malformed: upload_id"),
        (3, "2", "null_value", "missing: url"),
        (4, "2", "bad_record", "record: 4,2,u"),
    ]


def test_dump_quarantines_invalid_rows_and_unknown_collections(
    spark, awkward_dir, tmp_path
):
    source = Source(spark, awkward_dir)
    with pytest.raises(ValueError, match="unknown collections"):
        dump_collections(
            source, ALL_TABLES, "2021-12-01", str(tmp_path), ["PinRequest", "PinLease"]
        )
    assert not list(tmp_path.iterdir())

    report = dump_collections(
        source, ALL_TABLES, "2021-12-01", str(tmp_path), ["PinRequest"]
    ).first()
    rejected_df, unknown_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/{name}")
        for name in ("pin_request", "request_docs")
    )
    assert rejected_df.dropna(subset="reason").count() == report.rejected_rows > 0
    assert collect_rows(unknown_df.select("collection_name", "reason").distinct()) == [
        ("pinrequest", "unknown collection")
    ]


def test_history_overwrites_only_date_partitions_in_period(spark, source_of, tmp_path):
    def build_documents(name: str, *days: int):
        versions = [user(day, f"2021-07-0{day}", name=name) for day in days]
        return source_of(user_docs=versions * 2).dataset(USER.collection)

    history = JsonHistory(spark, str(tmp_path), USER.collection)
    history.write(build_documents("old", 1, 2, 3, 4))
    history.write(build_documents("new", 1, 2, 4), Period("2021-07-02", "2021-07-04"))
    assert collect_rows(history.read().select("id", "data.name")) == [
        (1, "old"),
        (2, "new"),
        (4, "old"),
    ]
    assert len(history.read(Period("2021-07-02", "2021-07-03")).inputFiles()) == 1
    with pytest.raises(ValueError, match="whole days"):
        history.write(build_documents("new", 1), Period("2021-07-01T12:00"))


def test_archived_batch_contains_all_valid_changes(spark, awkward_dir):
    counts_sql = sql_parts.union(
        f"SELECT '{table}' AS name, count(*) AS n FROM {sql_parts.sound(table, sql_parts.DEC, sql_parts.NOV)}"
        for table in sql_parts.CORE_TABLES
    )
    manifest_df = transfers.archive_batch(spark, awkward_dir)
    verified_df = manifest_df.filter(
        "verified AND archive_name = 'migration-1638316800000'"
    )
    assert collect_rows(verified_df.select("table_name", "row_count")) == sorted(
        fetch_sql_rows(awkward_dir, counts_sql)
    )


def _number(tag: int, value: int) -> bytes:
    encoded = [tag]
    while value > 127:
        encoded.append(value & 127 | 128)
        value >>= 7
    return bytes([*encoded, value])


def _encode_bytes_field(tag: int, value: bytes) -> bytes:
    return _number(tag, len(value)) + value


def _build_dag_node(
    children: list[tuple], names: list[str], data: bytes
) -> tuple[bytes, int, int]:
    """Build a DAG-PB node and return (cid, content size, tree size). Each child is a tuple of the same form."""
    links = [
        _encode_bytes_field(10, cid)
        + _encode_bytes_field(18, name.encode())
        + _number(24, tree_size)
        for (cid, _, tree_size), name in zip(children, names)
    ]
    block = b"".join(
        _encode_bytes_field(18, link) for link in links
    ) + _encode_bytes_field(10, data)
    sizes = sum(child[1] for child in children), len(block) + sum(
        child[2] for child in children
    )
    return b"\x01\x70\x12\x20" + hashlib.sha256(block).digest(), *sizes


def _build_file_node(
    content: bytes, chunk_bytes: int, fanout: int
) -> tuple[bytes, int, int]:
    chunks = [
        content[start : start + chunk_bytes]
        for start in range(0, len(content), chunk_bytes)
    ]
    level = [
        (b"\x01\x55\x12\x20" + hashlib.sha256(chunk).digest(), len(chunk), len(chunk))
        for chunk in chunks
    ]
    while len(level) > 1:
        groups, level = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ], []
        for group in groups:
            sizes = [size for _, size, _ in group]
            data = (
                b"\x08\x02"
                + _number(24, sum(sizes))
                + b"".join(_number(32, size) for size in sizes)
            )
            level.append(_build_dag_node(group, [""] * len(group), data))
    return level[0]


def test_reference_dag_builder_matches_known_empty_directory_cid():
    assert (
        base32(_build_dag_node([], [], b"\x08\x01")[0])
        == "bafybeiczsscdsbs7ffqz55asqdf3smv6klcw3gofszvwlyarci47bgf354"
    )


def _build_directory_node(
    path: Path, chunk_bytes: int = 1 << 20, fanout: int = 1024
) -> tuple[bytes, int, int]:
    if path.is_file():
        return _build_file_node(path.read_bytes(), chunk_bytes, fanout)
    entries = sorted(
        entry for entry in path.iterdir() if not entry.name.startswith(".")
    )
    return _build_dag_node(
        [_build_directory_node(entry, chunk_bytes, fanout) for entry in entries],
        [e.name for e in entries],
        b"\x08\x01",
    )


def test_computes_cids_for_empty_dump(spark, empty_dir):
    cids_by_path = dict(
        collect_rows(
            transfers.archive_content_address(spark, empty_dir).select("path", "cid")
        )
    )
    header_only_node = _build_dag_node(
        [_build_file_node(HEADER.encode(), 1 << 20, 1024)],
        ["part-000000.csv"],
        b"\x08\x01",
    )
    assert len(cids_by_path) == 8
    assert cids_by_path["migration-1638316800000/backup.csv"] == base32(
        header_only_node[0]
    )
