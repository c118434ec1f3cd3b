from __future__ import annotations

from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablesync.functions.times import instant
from tablesync.model.storage_service import (
    BACKUP,
    CONTENT,
    CORE,
    COUNTERS,
    PIN_REQUEST,
    UPLOAD,
    USER,
)
from tablesync.plans.quarantine import read_quarantine
from tablesync.runtime.frames import literal_rows
from tablesync.sources.warehouse import RANGE_BYTES_SETTING
from tablesync.streaming import monitors, routing
from tablesync.streaming.feeds import ChangeFeed
from tablesync.streaming.mirrors import BATCH_LEDGER, mirror_table
from tablesync.streaming.runner import StreamJob
from tests.documents import backup, content, time, upload, user
from tests.support import collect_rows, settings

JUNE, JULY, AUGUST, SEPTEMBER, OCTOBER = (
    f"2021-{month:02d}-01" for month in range(6, 11)
)
GROUP = replace(CORE, tables=(USER, CONTENT, UPLOAD, BACKUP))


@pytest.fixture
def feed(spark, tmp_path) -> ChangeFeed:
    return ChangeFeed(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, feed):
    batch_numbers = count()

    def write_batch(table, *versions: dict) -> None:
        df = literal_rows(
            spark, (version.values() for version in versions), table.collection.schema
        )
        df.write.parquet(
            f"{feed.landing.path}/{table.collection.dataset}/{next(batch_numbers)}"
        )

    return write_batch


def run_to_completion(job: StreamJob) -> None:
    job.start().awaitTermination()


def run_and_crash_before_checkpoint(job: StreamJob, monkeypatch) -> None:
    apply_once = StreamJob.apply_once

    def apply_then_fail(*args) -> None:
        apply_once(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "apply_once", apply_then_fail)
        run_to_completion(job)


def test_mirror_ignores_late_stale_versions_and_replayed_batches(
    source_of, target, feed, deliver, monkeypatch
):
    job = mirror_table(
        feed.stream(UPLOAD),
        UPLOAD,
        target,
        source_of(content_docs=[content(1, JULY, "c")]),
    )
    deliver(UPLOAD, upload(2, AUGUST, name="first"), upload(9, AUGUST, type=None))
    run_and_crash_before_checkpoint(job, monkeypatch)
    deliver(
        UPLOAD,
        upload(3, SEPTEMBER, name="older", updated=time(JULY)),
        upload(1, AUGUST, name="tie, lower id"),
    )
    run_to_completion(job)
    assert collect_rows(target.read("upload").select("id", "name")) == [(2, "first")]

    deliver(UPLOAD, upload(4, AUGUST, name=None))
    run_to_completion(job)
    assert collect_rows(target.read("upload").select("id", "name")) == [(2, None)]
    assert collect_rows(target.read(BATCH_LEDGER).select("batch_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_rows(
        read_quarantine(target.tables(), UPLOAD).select("doc_id", "reason")
    ) == [(9, "missing: type")]


def test_documents_are_counted_exactly_once_after_batch_replay(
    spark, target, feed, deliver, monkeypatch
):
    user_counter = COUNTERS[0]
    job = monitors.count_documents({user_counter: feed.stream(USER)}, target)
    deliver(USER, user(1, JULY), user(1, JULY), user(2, JUNE))
    run_and_crash_before_checkpoint(job, monkeypatch)
    deliver(USER, user(1, SEPTEMBER), user(3, AUGUST))
    run_to_completion(job)

    assert collect_rows(
        monitors.read_running_counters(target.tables(), [user_counter])
    ) == [(user_counter.key, 2, instant(SEPTEMBER))]
    assert list(
        Path(target.root.path).rglob("*.changelog")
    ), "the state should be kept in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backup_is_buffered_until_parent_upload_arrives_and_emitted_once(
    target, feed, deliver
):
    (upload_key,) = BACKUP.foreign_keys
    job = routing.release_after_parents(
        feed.stream(BACKUP), feed.stream(UPLOAD), BACKUP, upload_key, target
    )

    def run_and_collect_ids() -> list:
        run_to_completion(job)
        return [
            collect_rows(target.read(get_name(BACKUP)).select("id"))
            for get_name in (routing.log_name, routing.waiting_name)
        ]

    backups = backup(1, JULY, 1, "a"), backup(2, JULY, 2, "b")
    deliver(BACKUP, *backups)
    deliver(UPLOAD, upload(1, JULY))
    assert run_and_collect_ids() == [[(1,)], [(2,)]]
    deliver(BACKUP, *backups)
    assert run_and_collect_ids() == [[(1,)], [(2,)]]
    deliver(UPLOAD, upload(1, AUGUST), upload(2, AUGUST, type="unsound"))
    assert run_and_collect_ids() == [[(1,), (2,)], []]


def test_micro_batch_skips_log_files_outside_its_time_range(
    spark, target, feed, deliver
):
    def make_request(doc_id: int, day: str) -> dict:
        return {
            "id": doc_id,
            "_ts": instant(day),
            "collection_name": "PinRequest",
            "body": None,
        }

    with settings(spark, {RANGE_BYTES_SETTING: "6000"}):
        job = routing.route_documents(feed.stream(PIN_REQUEST), [PIN_REQUEST], target)
        deliver(
            PIN_REQUEST,
            *(
                make_request(doc_id, f"2021-07-{1 + doc_id % 28:02d}")
                for doc_id in range(2_000)
            ),
        )
        run_to_completion(job)
        first_day_dfs = [
            target.read(name).filter("changed_at < '2021-07-02'")
            for name in target.tables().names()
        ]
        files = {
            row[0]
            for df in first_day_dfs
            if df.inputFiles()
            for row in df.select("_metadata.file_path").collect()
        }
        # Corrupt these files deliberately so that the job fails if it opens any of them.
        originals = {
            Path(path.removeprefix("file:")): Path(
                path.removeprefix("file:")
            ).read_bytes()
            for path in files
        }
        for path in originals:
            path.write_text("made-up damage")
        deliver(
            PIN_REQUEST, make_request(27, "2021-07-28"), make_request(5_000, AUGUST)
        )
        run_to_completion(job)
    for path, original in originals.items():
        path.write_bytes(original)
    assert len(originals) == 2 and target.read(routing.DEAD_LETTERS).count() == 2_001
