"""Test the operators that distribute skewed keys and long sequences against simple reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tablesync.functions.times import instant
from tablesync.model.spec import ColumnSpec
from tablesync.model.storage_service import BACKUP, PIN, PIN_REQUEST
from tablesync.operators.constraints import (
    ConstraintError,
    find_duplicate_keys,
    with_defaults,
)
from tablesync.operators.coverage import Coverage
from tablesync.operators.graph import connected_components
from tablesync.operators.ordering import (
    RANGE_COLUMN,
    TOTAL,
    in_ranges,
    number_rows,
    with_preceding_aggregate,
)
from tablesync.operators.quantiles import exact_percentiles
from tablesync.operators.skew import lookup_join, salt_counts, with_group_values
from tablesync.operators.verification import violations
from tablesync.queries import histories, histories_sql, runs, runs_sql
from tablesync.runtime.frames import literal_rows
from tablesync.sources.documents import Source
from tests.support import assert_matches_sql, get_physical_plan, collect_rows, settings

NOON = instant("2021-10-01T12:00")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs stay spread over all shuffle partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_skewed_df(spark, hot_key: str):
    """Return 60,000 rows in which every other row has the key ``hot_key``."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", f"bigint(if(id % 2 = 0, {hot_key}, id)) AS key"
    )


def get_max_partition_share(df) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("count"), F.max(df.columns[-1])
    )
    sizes = [row["count"] for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, large, how):
    df = literal_rows(
        spark,
        enumerate([1] * 30 + [None] * 20 + [9] * 10 + [2, 3, 4]),
        "id int, key bigint",
    )
    lookup_df = literal_rows(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")],
        "key int, value string",
    )
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_rows(joined_df) == collect_rows(
        df.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("hot", ["0", "null"])
def test_hot_key_is_split_across_partitions(spark, many_tasks, hot):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
        assert (
            get_max_partition_share(
                make_skewed_df(spark, hot).join(lookup_df, "key", "left")
            )
            > 0.5
        )
        assert (
            get_max_partition_share(
                lookup_join(
                    make_skewed_df(spark, hot), lookup_df, ["key"], spread_by=["id"]
                )
            )
            < 0.25
        )
        group_sizes_df = with_group_values(
            make_skewed_df(spark, hot), ["key"], {"size": F.count("*")}
        )
        assert get_max_partition_share(group_sizes_df) < 0.25
        assert collect_rows(group_sizes_df.groupBy("size").count()) == [
            (1, 30_000),
            (30_000, 30_000),
        ]


def test_salt_count_scales_with_key_frequency(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 WHEN id % 100 = 3 THEN -3 ELSE id END AS key"
    df = spark.range(1_000_000).selectExpr(key_expr)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salts = dict(
            collect_rows(
                df.filter("key < 6").distinct().select("key", salt_counts(df, ["key"]))
            )
        )
        assert salt_counts(df.filter("key > 0"), ["key"]) is None
    assert salts[-1] > salts[-2] > salts[-3] == salts[5] == 1


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_carry_across_ranges(spark, many_tasks, backwards):
    sizes = {1: 90, 2: 9}
    values = {
        key: [random.Random(key + i).choice([None, 1, 5]) for i in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, position, value)
        for key in values
        for position, value in enumerate(values[key])
    ]
    partitioned_df = in_ranges(
        literal_rows(spark, rows, "key int, position int, value int"),
        ["key", "position"],
    )
    assert partitioned_df.select(RANGE_COLUMN).distinct().count() > 4
    totals_df = with_preceding_aggregate(
        partitioned_df,
        "total",
        TOTAL,
        F.col("value"),
        key=["key"],
        order=["position"],
        backwards=backwards,
    )
    expected = [
        (k, i, sum(filter(None, values[k][i + 1 :] if backwards else values[k][:i])))
        for k, i, _ in rows
    ]
    assert collect_rows(totals_df.select("key", "position", "total")) == expected


def test_history_and_ledger_reports_match_sql_with_many_range_partitions(
    spark, awkward_dir, large, many_tasks
):
    for query, reference_sql in (
        (histories.pin_status_history, histories_sql.PIN_STATUS_HISTORY),
        (histories.stale_upload_versions, histories_sql.STALE_UPLOAD_VERSIONS),
        (runs.run_history, runs_sql.RUN_HISTORY),
        (runs.ledger_gaps, runs_sql.LEDGER_GAPS),
    ):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, reference_sql)


def test_duplicate_rows_get_unique_row_numbers(spark, many_tasks):
    names = ["same"] * 200 + [f"n{i}" for i in range(100)] + ["Z", "é", ""]
    df = literal_rows(
        spark,
        [(name,) for name in random.Random(0).sample(names, len(names))],
        "name string",
    )
    assert collect_rows(number_rows(df, "id", ["name"], first=10**18)) == list(
        enumerate(sorted(names), start=10**18)
    )


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(0)
    groups = {
        n: sorted(rng.choice([0, rng.randrange(-(10**6), 10**6)]) for _ in range(n))
        for n in (1, 20, 999)
    }
    counts = [
        (size, value, count)
        for size in groups
        for value, count in Counter([None, *groups[size]]).items()
    ]
    histogram_df = literal_rows(spark, counts, "key int, value bigint, count bigint")
    expected = [
        (n, *(values[-(-n * p // 100) - 1] for p in (1, 50, 95, 100)))
        for n, values in groups.items()
    ]
    assert (
        collect_rows(
            exact_percentiles(
                histogram_df, ["key"], {"a": 1, "b": 50, "c": 95, "d": 100}
            )
        )
        == expected
    )


def test_coverage_of_overlapping_nested_empty_and_open_windows(spark):
    def at_hour(offset):
        return None if offset is None else NOON + timedelta(hours=offset)

    spans = [
        (None, 0),
        (0, 12),
        (6, 9),
        (6, 9),
        (20, 20),
        (30, 25),
        (36, 100),
        (100, 101),
        (150, 151),
    ]
    coverage = Coverage(
        literal_rows(
            spark,
            [map(at_hour, span) for span in spans],
            "start timestamp, end timestamp",
        )
    )
    hours = [-(10**5), *range(-30, 180)]
    changes_df = literal_rows(
        spark, [(h, at_hour(h)) for h in hours], "doc_id bigint, changed_at timestamp"
    )
    expected_counts = {
        h: sum((start is None or start <= h) and h < end for start, end in spans)
        for h in hours
    }
    assert (
        dict(collect_rows(coverage.annotate(changes_df).select("doc_id", "windows")))
        == expected_counts
    )
    assert dict(
        collect_rows(coverage.covering(changes_df).groupBy("doc_id").count())
    ) == {h: n for h, n in expected_counts.items() if n}
    assert collect_rows(coverage.gaps()) == [
        (at_hour(12), at_hour(36)),
        (at_hour(101), at_hour(150)),
    ]


def test_outlier_run_does_not_skew_time_buckets(spark):
    end_times_df = spark.range(10_000).selectExpr(
        "timestamp_seconds(if(id = 0, 60, 1633046400 + 60 * id)) AS end"
    )
    segments_df = Coverage(
        end_times_df.selectExpr("end - INTERVAL 1 MINUTE AS start", "end")
    )._pieces
    assert segments_df.groupBy("_slot").count().agg(F.max("count")).first()[0] <= 4


def test_window_bounds_are_pushed_down_to_scan(spark, awkward_dir):
    windows_df = literal_rows(
        spark, [(NOON, NOON + timedelta(days=1))], "start timestamp, end timestamp"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            Coverage(windows_df).covering(
                Source(spark, awkward_dir).change_log([PIN, BACKUP])
            )
        )
    assert plan.count("GreaterThanOrEqual(_ts") == plan.count("LessThan(_ts") == 2


@pytest.mark.parametrize("arranged", [list, sorted])
def test_connected_components_of_long_chains_stars_and_rings(spark, arranged):
    ids = arranged(random.Random(0).sample(range(10**17, 10**17 + 10**6), 500))
    bounds = list(accumulate([300, 150, 48, 2], initial=0))
    chain, star, ring, pair = groups = [
        ids[start:end] for start, end in zip(bounds, bounds[1:])
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        pair,
        pair,
    ]
    labels_df = connected_components(
        literal_rows(spark, edges, "left bigint, right bigint")
    )
    components = [
        row[1]
        for row in collect_rows(
            labels_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
        )
    ]
    assert sorted(components) == sorted(map(sorted, groups))


def test_detects_each_constraint_violation_type(spark):
    rows = [
        (1, "Pinned", "c", 1),
        (1, "Lost", "c", 1),
        (2, None, "c", 2),
        (3, "Pinned", "c", None),
    ]
    pins_df = literal_rows(spark, [(*row, NOON, NOON) for row in rows], PIN.schema)
    violations_df = violations(
        PIN,
        pins_df,
        pins_df,
        {"pin_location_id": literal_rows(spark, [(1,)], "id bigint")},
    )
    rules = [
        "foreign key pin_location_id",
        "label status",
        "not null pin_location_id",
        "not null status",
        "unique id",
    ]
    assert collect_rows(violations_df) == [(rule, 1) for rule in rules]


def test_new_row_with_existing_key_violates_unique_constraint(spark):
    existing_df, written_df = (
        literal_rows(spark, [(row_id, 1, "u", NOON)], BACKUP.schema)
        for row_id in (1, 2)
    )
    assert collect_rows(
        violations(BACKUP, written_df, existing_df.union(written_df), {})
    ) == [("unique url", 1)]


def test_similar_composite_keys_do_not_collide(spark):
    table = PIN.with_merge(key=("status", "content_cid", "inserted_at")).with_columns(
        ColumnSpec("status")
    )
    later = NOON + timedelta(microseconds=1)
    keys = [
        ("a", "bc", NOON),
        ("ab", "c", NOON),
        ("ab", "c", later),
        (None, "c", NOON),
        (None, "c", NOON),
    ]
    pins_df = literal_rows(
        spark,
        [(n, status, cid, 1, time, NOON) for n, (status, cid, time) in enumerate(keys)],
        PIN.schema,
    )
    assert collect_rows(violations(table, pins_df, pins_df, {})) == []


def test_null_keys_are_not_duplicates(spark):
    df = literal_rows(spark, [(None,), (None,), ("a",), ("a",), ("a ",)], "key string")
    assert collect_rows(find_duplicate_keys(df, ["key"])) == [("a", 2)]


def test_defaults_fill_omitted_columns_only(spark):
    partial_df = literal_rows(spark, [(1, "c")], "id bigint, content_cid string")
    explicit_null_df = partial_df.withColumn("attempts", F.lit(None).cast("int"))
    assert collect_rows(with_defaults(partial_df, PIN_REQUEST, NOON)) == [
        (1, "c", 0, NOON, NOON)
    ]
    assert collect_rows(with_defaults(explicit_null_df, PIN_REQUEST, NOON)) == [
        (1, "c", None, NOON, NOON)
    ]
    with pytest.raises(ConstraintError, match="content_cid"):
        with_defaults(partial_df.drop("content_cid"), PIN_REQUEST, NOON)
