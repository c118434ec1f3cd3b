"""Test estimates against exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pytest

from tablesync.functions.times import instant
from tablesync.model.storage_service import USER
from tablesync.operators.key_filters import KeyFilter
from tablesync.operators.sketches import frequent_values
from tablesync.plans import cutover
from tablesync.plans.ledger import LEDGER_SCHEMA
from tablesync.queries import estimates
from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, NOV
from tablesync.runtime.frames import literal_rows
from tests.documents import user
from tests.support import data_dir, collect_rows, fetch_sql_rows


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request) -> str:
    return (
        data_dir("sf0.1")
        if request.param == "realistic"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_distinct_key_counts_are_within_five_percent(spark, folder):
    count_exprs = ", ".join(
        f"count(DISTINCT {key})"
        for key in ("source_cid", "id", "(user_id, source_cid)", "user_id")
    )
    relations = sql.sound("upload", NOV), "stored_upload"
    source_counts, target_counts = (
        fetch_sql_rows(folder, f"SELECT {count_exprs} FROM {relation}")[0]
        for relation in relations
    )
    rows = collect_rows(estimates.approx_distinct_keys(spark, folder))
    key_names = ["cids", "ids", "upload_keys", "users"]
    assert [row[:3] for row in rows] == list(
        zip(key_names, map(close_to, source_counts), map(close_to, target_counts))
    )
    assert all(
        difference == source_count - target_count
        for _, source_count, target_count, difference in rows
    )


def test_window_sizes_are_within_five_percent(spark, folder):
    pins_by_day = dict(
        fetch_sql_rows(
            folder,
            f"SELECT {sql.to_date('_ts')}, list(DISTINCT id) FROM pin_docs GROUP BY 1",
        )
    )

    def count_distinct_pins(day: date, window_days: int) -> int:
        return len(
            {
                pin
                for lag in range(window_days)
                for pin in pins_by_day.get(day - timedelta(days=lag), [])
            }
        )

    expected = [
        (
            day,
            *(
                close_to(count_distinct_pins(day, window_days))
                for window_days in (1, 7, 30)
            ),
        )
        for day in sorted(pins_by_day)
    ]
    assert collect_rows(estimates.approx_window_sizes(spark, folder)) == expected


def test_size_quantile_rank_error_is_within_half_a_percent(spark, folder):
    rows = collect_rows(estimates.approx_size_quantiles(spark, folder))
    assert len(rows) == 12
    for side, relation in (
        ("source", sql.sound("content", NOV)),
        ("target", "stored_content"),
    ):
        sizes = sorted(
            size
            for (size,) in fetch_sql_rows(folder, f"SELECT dag_size FROM {relation}")
            if size is not None
        )
        tolerance = 0.005 * len(sizes) + 1
        for _, percentile, size in (row for row in rows if row[0] == side):
            allowed_sizes = [
                value
                for rank, value in enumerate(sizes, 1)
                if abs(rank - len(sizes) * percentile / 100) <= tolerance
            ]
            assert size in (allowed_sizes or [None])


def test_missing_backup_detection_has_high_recall_and_no_false_positives(spark, folder):
    query = f"SELECT url, min(id) FROM {sql.sound('backup', DEC)} ANTI JOIN stored_backup USING (url) GROUP BY url"
    missing = fetch_sql_rows(folder, query)
    detected = collect_rows(estimates.approx_missing_backups(spark, folder))
    assert Counter(detected) <= Counter(missing)
    assert len(missing) - len(detected) <= max(3, 0.02 * len(missing))


def test_key_filter_has_low_false_positive_rate_at_two_bytes_per_key(spark):
    keys_df = spark.range(200_000).selectExpr("id", "concat('url-', id) AS key")
    key_filter = KeyFilter.build(keys_df.filter("id < 100000").select("key"))
    min_id, absent_count = (
        key_filter.certainly_absent(keys_df, ["key"])
        .selectExpr("min(id)", "count(*)")
        .first()
    )
    assert key_filter.block_count * 64 == 200_000
    assert min_id >= 100_000 and absent_count > 99_800


def test_hot_references_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_hot_references(spark, folder))
    }
    for reference in ("pin.content", "pin.location", "upload.user", "upload.content"):
        table, field = reference.split(".")
        parent_id_expr = sql.parse_id(f"data.{field}.value.id")
        exact_counts = dict(
            fetch_sql_rows(
                folder,
                f"SELECT {parent_id_expr}, count(*) FROM {table}_docs GROUP BY 1",
            )
        )
        exact_counts.pop(None, None)
        total = sum(exact_counts.values())
        for parent_id, count in exact_counts.items():
            if count >= 0.02 * total or (reference, parent_id) in estimated_counts:
                assert (
                    count >= 0.01 * total
                    and abs(estimated_counts.pop((reference, parent_id)) - count)
                    <= 0.005 * total
                )
    assert not estimated_counts


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 50 = 0, -1, if(id % 101 = 0, -2, id)) AS value"
    )
    assert collect_rows(frequent_values(df, ["value"], 0.015)) == [
        ("value", -1, pytest.approx(6_000, abs=1_500))
    ]


def test_sampled_audit_is_within_four_standard_errors(spark, folder):
    diff_condition = " OR ".join(
        f"s.{column} IS DISTINCT FROM t.{column}"
        for column in sql.UPDATE_COLUMNS["upload"]
    )
    status_expr = f"CASE WHEN t.id IS NULL THEN 'missing' WHEN {diff_condition} THEN 'different' ELSE 'equal' END"
    join_sql = f"{sql.sound('upload', NOV)} s LEFT JOIN stored_upload t ON s.id = t.id"
    exact_counts = Counter(
        dict(
            fetch_sql_rows(
                folder, f"SELECT {status_expr}, count(*) FROM {join_sql} GROUP BY 1"
            )
        )
    )

    rows = collect_rows(estimates.sampled_upload_audit(spark, folder))
    population = exact_counts.total()
    sample_size = sum(row[2] for row in rows)
    assert [row[:2] for row in rows] == [
        (status, population) for status in ("different", "equal", "missing")
    ]
    assert abs(sample_size - population / 10) <= 1.5 * math.sqrt(population) + 1
    for status, _, sampled_count, rate in rows:
        assert rate == (sampled_count / sample_size if sample_size else 0)
        if sample_size:
            true_rate = exact_counts[status] / population
            assert (
                abs(rate - true_rate)
                <= 4 * math.sqrt(true_rate * (1 - true_rate) / sample_size)
                + 2 / sample_size
            )


def test_predicted_durations_outperform_mean_baseline(spark, folder):
    change_count_sql = f"(SELECT count(*) FROM {sql.change_log(sql.INDEXED_TABLES)} WHERE {sql.run_covers('r', '_ts')})"
    runs = fetch_sql_rows(
        folder,
        f"""SELECT id, {change_count_sql}, duration, dump_ended_at >= {sql.midnight("2021-10-24")}
            FROM migration_tracker r WHERE dump_started_at < dump_ended_at ORDER BY id""",
    )
    rows = collect_rows(estimates.predict_run_duration(spark, folder))
    assert [row[:3] for row in rows] == [run[:3] for run in runs if run[3]]
    if held_out := [
        (duration, predicted)
        for _, _, duration, predicted in rows
        if duration is not None
    ]:
        train_mean = mean(
            duration
            for _, _, duration, is_held_out in runs
            if not is_held_out and duration is not None
        )
        assert sum(abs(d - predicted) for d, predicted in held_out) < sum(
            abs(d - train_mean) for d, _ in held_out
        )


@pytest.mark.parametrize(
    ("duration", "predicted"), [(None, None), (0, 0.0), (5_000, 5_000.0)]
)
def test_duration_prediction_handles_zero_or_one_training_run(
    spark, source_of, tmp_path, duration, predicted
):
    july, august, september = (instant(f"2021-0{month}-01") for month in (7, 8, 9))
    runs = [
        (1, None, duration, july, august, None),
        (2, None, 9, august, september, None),
    ]
    ledger_df = literal_rows(spark, [(*run, None) for run in runs], LEDGER_SCHEMA)
    predictions_df = cutover.predict_durations(
        ledger_df, source_of().change_log([USER]), september, str(tmp_path)
    )
    assert collect_rows(predictions_df) == [(2, 0, 9, predicted)]


def test_forecast_outperforms_mean_baseline_on_high_volume_collections(spark, folder):
    rows = collect_rows(estimates.forecast_change_volume(spark, folder))
    start_date = date(2021, 12, 1)
    days = [start_date + timedelta(days=offset) for offset in range(14)]
    for table in ("content", "pin", "upload"):
        query = f"SELECT {sql.to_date('_ts')}, count(DISTINCT id) FROM {table}_docs GROUP BY 1"
        volumes = Counter(dict(fetch_sql_rows(folder, query)))
        table_rows = [row[1:] for row in rows if row[0] == table]
        assert [row[:2] for row in table_rows] == [(day, volumes[day]) for day in days]
        assert all(0 <= forecast < math.inf for _, _, forecast in table_rows)
        if sum(volumes[day] for day in days) >= 500:
            train_mean = (
                sum(volume for day, volume in volumes.items() if day < start_date)
                / (start_date - min(volumes)).days
            )
            baseline_error = sum(
                abs(actual - train_mean) for _, actual, _ in table_rows
            )
            assert (
                sum(abs(actual - forecast) for _, actual, forecast in table_rows)
                < baseline_error / 2
            )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
    source_of, tmp_path
):
    days = [date(2021, 7, 5) + timedelta(days=offset) for offset in range(43)]
    volumes = {day: 5 if day.weekday() > 4 else 20 for day in days} | {
        days[37]: 400,
        days[42]: 900,
    }
    source = source_of(
        user_docs=[
            user(n, str(day)) for day, volume in volumes.items() for n in range(volume)
        ]
    )
    forecasts = [
        row[3]
        for row in collect_rows(
            cutover.forecast_volume(source, [USER], days[42], 7, str(tmp_path))
        )
    ]
    assert forecasts == pytest.approx([20] * 5 + [5] * 2, rel=0.1)


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(0)
    start_date = date(2021, 7, 5)
    anomalies = {
        40: ("versions", 3),
        55: ("null_cells", 2),
        70: ("deleted_rows", 4),
        80: ("rejected_rows", 8),
    }
    rows = []
    for offset in (offset for offset in range(100) if offset != 90):
        metric, factor = anomalies.get(offset, (None, 1))
        mean_volume = (
            (3_000 + 20 * offset)
            * (0.6 if offset % 7 > 4 else 1)
            * (factor if metric == "versions" else 1)
        )
        version_count = rng.binomialvariate(int(100 * mean_volume), 0.01)
        rates = {"null_cells": 0.3, "deleted_rows": 0.05, "rejected_rows": 0.01}
        counts = [
            rng.binomialvariate(version_count, rate * (factor if key == metric else 1))
            for key, rate in rates.items()
        ]
        rows.append(
            ("upload", start_date + timedelta(days=offset), version_count, *counts)
        )
    schema = "table_name string, day date, " + ", ".join(
        f"{metric} bigint" for metric in cutover.BATCH_METRICS
    )

    flagged_df = (
        cutover.flag_anomalies(literal_rows(spark, rows, schema))
        .filter("unusual")
        .select("change_date", "reasons")
    )
    expected = {offset: metric for offset, (metric, _) in anomalies.items()} | {
        90: "versions"
    }
    assert {
        (day - start_date).days: reasons for day, reasons in collect_rows(flagged_df)
    } == expected


def test_daily_batches_cover_all_versions_with_low_anomaly_rate(spark, folder):
    batches_df = estimates.flag_unusual_batches(spark, folder)
    rows = collect_rows(
        batches_df.select("table_name", "change_date", "versions", "unusual")
    )
    change_log_sql = sql.change_log(sql.INDEXED_TABLES)
    exact_counts = fetch_sql_rows(
        folder,
        f"SELECT table_name, {sql.to_date('_ts')}, count(*) FROM {change_log_sql} GROUP BY ALL",
    )
    assert [row[:3] for row in rows if row[2]] == sorted(exact_counts)
    assert sum(row[3] for row in rows) <= 0.05 * len(rows)
