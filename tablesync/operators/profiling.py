"""Data profiling to help choose constraints and column sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import json_paths
from tablesync.operators.fields import parse_json_bodies
from tablesync.runtime.frames import literal_rows, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus empty count and max length for strings.

    Each table is scanned once. Grouping by value first lets low-cardinality columns aggregate
    map-side and distributes high-cardinality columns across all tasks.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        as_strings = [
            (F.unix_micros(c) if dtype == "timestamp" else F.col(c)).cast("string")
            for c, dtype in df.dtypes
        ]
        exploded_df = df.select(
            F.posexplode(F.array(*as_strings)).alias("position", "value")
        )
        unpivoted_dfs.append(
            exploded_df.withColumn("position", F.col("position") + len(column_metadata))
        )
        column_metadata += [
            (table_name, name, dtype == "string") for name, dtype in df.dtypes
        ]

    value, count = F.col("value"), F.col("count")
    value_counts_df = union_all(unpivoted_dfs).groupBy("position", "value").count()
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.when(value == "", count)).alias("empty_count"),
        F.max(F.char_length(value)).alias("max_length"),
    )
    metadata_df = literal_rows(
        stats_df.sparkSession,
        [(position, *column) for position, column in enumerate(column_metadata)],
        "position int, table_name string, column_name string, is_text boolean",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    profile_df = metadata_df.join(stats_df, "position", "left").fillna(
        0, [*count_columns, "empty_count"]
    )
    string_stats = [
        F.when(F.col("is_text"), F.col(name)).alias(name)
        for name in ("empty_count", "max_length")
    ]
    return profile_df.select("table_name", "column_name", *count_columns, *string_stats)


def json_field_usage(versions_df: DataFrame) -> DataFrame:
    """Return version counts and first/last seen times per ``collection_name``, top-level ``body`` key and JSON type.

    A body that is not a single complete JSON object is counted under the key '' with the type 'unreadable'.
    """
    parsed_body = F.col("data")
    fields_df = parse_json_bodies(versions_df).withColumn(
        "field", F.explode_outer(json_paths.keys(parsed_body))
    )
    json_type = json_paths.type_of(json_paths.get_member(parsed_body, F.col("field")))
    return (
        fields_df.filter(parsed_body.isNull() | F.col("field").isNotNull())
        .groupBy(
            "collection_name",
            F.coalesce("field", F.lit("")).alias("field"),
            F.when(parsed_body.isNull(), "unreadable")
            .otherwise(json_type)
            .alias("json_type"),
        )
        .agg(
            F.count("*").alias("versions"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
    )
