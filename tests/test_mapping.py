from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablesync.functions.times import ALL_TIME, Period, before, instant, utc_day
from tablesync.model.spec import ColumnSpec
from tablesync.model.storage_service import (
    CONTENT,
    PIN,
    PIN_LOCATION,
    PIN_REQUEST,
    UPLOAD,
    USER,
)
from tablesync.operators import versions
from tablesync.queries import comparisons, extraction
from tablesync.sources.documents import Extraction, Source
from tests.awkward_data import spellings
from tests.documents import content, time, upload, user
from tests.support import (
    data_dir,
    get_optimized_plan,
    get_physical_plan,
    collect_rows,
    settings,
)

JULY = "2021-07-01"
AUGUST = "2021-08-01"
SEPTEMBER = "2021-09-01"


def test_window_includes_start_and_excludes_end(source_of):
    source = source_of(user_docs=[user(1, JULY), user(2, AUGUST), user(3, SEPTEMBER)])
    assert collect_rows(source.flat(USER, Period(AUGUST, SEPTEMBER)).select("id")) == [
        (2,)
    ]


def test_selects_latest_version_even_if_invalid(source_of):
    source = source_of(
        user_docs=[
            user(1, AUGUST, email=None),
            user(1, JULY),
            user(1, AUGUST, email=None),
        ]
    )
    assert collect_rows(source.flat(USER, ALL_TIME).select("sound", "reason")) == [
        (False, "missing: email")
    ]


def test_updated_at_falls_back_when_missing_but_not_when_malformed(source_of):
    updated_values = [None, {"value": ""}, time(AUGUST), {"value": "Invalid Date"}]
    source = source_of(
        user_docs=[
            user(user_id, JULY, updated=value)
            for user_id, value in enumerate(updated_values)
        ]
    )
    assert collect_rows(
        source.flat(USER, ALL_TIME).select("id", "updated_at", "reason")
    ) == [
        (0, instant(JULY), None),
        (1, instant(JULY), None),
        (2, instant(AUGUST), None),
        (3, None, "malformed: updated"),
    ]


def test_content_lookup_uses_full_snapshot_as_of_window_end(source_of):
    legacy_cid, _, base32_cid = spellings(1)
    source = source_of(
        content_docs=[
            content(1, JULY, legacy_cid),
            content(1, SEPTEMBER, "too late"),
            content(2, SEPTEMBER, "too late"),
        ],
        upload_docs=[upload(1, AUGUST), upload(2, AUGUST, content_id=2)],
    )
    uploads_df = source.flat(UPLOAD, Period(AUGUST, SEPTEMBER)).select(
        "id", "source_cid", "content_cid", "sound"
    )
    assert collect_rows(uploads_df) == [
        (1, legacy_cid, base32_cid, True),
        (2, None, None, False),
    ]


def test_collection_without_change_index_is_fully_scanned(source_of):
    source = source_of(
        pin_location_docs=[{"id": 1, "_ts": instant(JULY), "data": None}]
    )
    assert collect_rows(source.sound_rows(PIN_LOCATION, Period(AUGUST, SEPTEMBER))) == [
        (1, "", "", None)
    ]


def test_missing_dag_size_defaults_to_zero(source_of):
    source = source_of(
        content_docs=[content(1, JULY, "c", dagSize=42), content(1, AUGUST, "c")]
    )
    assert collect_rows(source.flat(CONTENT, ALL_TIME).select("dag_size")) == [(0,)]


def test_custom_rule_does_not_modify_default_mapping(source_of):
    source = source_of(user_docs=[user(1, JULY, name="ann")])
    uppercase_spec = USER.with_columns(
        ColumnSpec("name", rule=lambda document: F.upper(document["data"]["name"]))
    )
    assert uppercase_spec.column_names == USER.column_names
    assert [
        source.flat(table, ALL_TIME).first().name for table in (uppercase_spec, USER)
    ] == ["ANN", "ann"]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_rows_match_across_export_formats(spark, awkward_dir, tmp_path, file_format):
    original = Source(spark, awkward_dir)
    writer = original.dataset(USER.collection).write.option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    writer.save(f"{tmp_path}/user_docs.{file_format}", file_format)
    exported = Source(spark, str(tmp_path), file_format)
    assert collect_rows(exported.flat(USER, ALL_TIME)) == collect_rows(
        original.flat(USER, ALL_TIME)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            Source(spark, data_dir("sf0.001"))
            .flat(USER, Period(JULY, AUGUST))
            .select("id", "email")
        )
    assert "GreaterThanOrEqual(_ts" in plan and "LessThan(_ts" in plan
    assert (
        "ReadSchema: struct<id:bigint,_ts:timestamp,data:struct<email:string>>" in plan
    )


def test_cid_udf_runs_once_on_content_side_of_join(spark):
    plan = get_physical_plan(
        Source(spark, data_dir("sf0.001")).sound_rows(PIN, before(SEPTEMBER))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("pin_docs") < plan.index("ArrowEvalPython")


def test_small_window_semi_joins_large_parent_collection_before_shuffle(spark):
    source = Source(spark, data_dir("sf0.01"))
    period = Period("2021-12-01", "2021-12-02")
    expected = collect_rows(source.flat(PIN, period))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        pins_df = source.flat(PIN, period)
        assert get_physical_plan(pins_df).rindex("partial_max_by") < get_physical_plan(
            pins_df
        ).index("LeftSemi")
        assert collect_rows(pins_df) == expected


@pytest.mark.parametrize(
    "period", [before(SEPTEMBER), Period(AUGUST, SEPTEMBER)], ids=["snapshot", "window"]
)
def test_extraction_shares_materialized_content_lookup_across_tables(spark, period):
    source = Source(spark, data_dir("sf0.001"))
    shared_extraction = Extraction(source, [CONTENT, PIN, UPLOAD], period)
    for table in (CONTENT, PIN, UPLOAD):
        plan = get_physical_plan(shared_extraction.flat(table))
        needs_content_scan = table is CONTENT and period.start is not None
        assert (
            plan.count("ArrowEvalPython")
            == plan.count("content_docs")
            == needs_content_scan
        )
        assert collect_rows(shared_extraction.flat(table)) == collect_rows(
            source.flat(table, period)
        )
    assert set(shared_extraction.flat(PIN).inputFiles()) & set(
        shared_extraction.flat(UPLOAD).inputFiles()
    )


def test_incremental_scan_pushes_down_time_filter_for_each_indexed_collection(spark):
    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        mock.patch.object(
            versions, "materialize", wraps=versions.materialize
        ) as materialize_spy,
    ):
        history_plan = get_physical_plan(
            extraction.incremental_scan(spark, data_dir("sf0.001"))
        )
        window_plan = get_physical_plan(*materialize_spy.call_args.args)
    assert (
        window_plan.count("GreaterThanOrEqual(_ts") == 8
        and window_plan.count("Exchange") == 1
    )
    assert (
        history_plan.count("LeftSemi") == 9
        and "data:struct" not in window_plan + history_plan
    )


def test_reads_old_and_new_versions_in_one_scan_per_collection(spark):
    plan = get_physical_plan(comparisons.uncarried_changes(spark, data_dir("sf0.001")))
    assert [
        plan.count(f"{name}_docs") for name in ("user", "content", "pin", "upload")
    ] == [1, 1, 1, 1]
    assert plan.count("ArrowEvalPython") == 2


def test_window_prunes_date_partitions(spark, source_of, tmp_path):
    documents = [
        user(1, "2021-07-31"),
        user(2, AUGUST),
        user(3, "2021-08-31"),
        user(4, SEPTEMBER),
    ]
    source = source_of(user_docs=documents)
    dated_df = source.dataset(USER.collection).withColumn(
        "change_date", utc_day(F.col("_ts"))
    )
    dated_df.write.partitionBy("change_date").parquet(f"{tmp_path}/user_docs.parquet")
    partitioned_source = Source(spark, str(tmp_path))
    assert collect_rows(partitioned_source.flat(USER, ALL_TIME)) == collect_rows(
        source.flat(USER, ALL_TIME)
    )

    # Add synthetic corrupt files outside the window; reading either one would fail the job.
    for day in ("2021-07-31", SEPTEMBER):
        (
            tmp_path / f"user_docs.parquet/change_date={day}/unreadable.parquet"
        ).write_text("made-up damage")
    assert collect_rows(
        partitioned_source.flat(USER, Period(AUGUST, SEPTEMBER)).select("id")
    ) == [(2,), (3,)]


def test_validity_filter_does_not_duplicate_parsing(spark):
    source = Source(spark, data_dir("sf0.001"))
    assert (
        get_optimized_plan(source.sound_rows(PIN_REQUEST, ALL_TIME)).count(
            "regexp_replace"
        )
        == 1
    )
    assert get_optimized_plan(source.sound_rows(USER, ALL_TIME)).count("RLIKE") == len(
        USER.collection.checked_fields
    )


def test_validity_filter_does_not_require_python_udf(spark):
    pins_df = Source(spark, data_dir("sf0.001")).sound_rows(PIN, ALL_TIME)
    assert "ArrowEvalPython" not in get_physical_plan(pins_df.drop("content_cid"))
