"""Deduplicate rows by key. Uses aggregations so that partial aggregation reduces duplicates before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.model.spec import MergeRule, SortPreference, highest, lowest
from tablesync.operators.skew import sparse_lookup_join, with_group_values

ID_MAP_SCHEMA = "discarded_id bigint, surviving_id bigint"


def rank(df: DataFrame, preferences: Sequence[SortPreference]) -> Column:
    """Build a sort key that orders the preferred row first. ``highest`` supports integers, dates and timestamps."""
    dtypes = dict(df.dtypes)
    sort_keys = []
    for name, descending in preferences:
        value = (
            F.bitwise_not(_as_integer(F.col(name), dtypes[name]))
            if descending
            else F.col(name)
        )
        sort_keys += [F.col(name).isNull(), value]
    return F.struct(*sort_keys)


def _as_integer(value: Column, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return F.unix_micros(value)
    if sql_type == "timestamp_ntz":
        return F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast(sql_type), value
        )
    return F.unix_date(value) if sql_type == "date" else value


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    preferences: Sequence[SortPreference],
    *aggregates: Column,
) -> DataFrame:
    """Return the preferred row for each key, with any ``aggregates`` computed over all rows of that key.

    If ``preferences`` is empty, a duplicate key fails the job rather than keeping an arbitrary row.
    """
    non_key_columns = [name for name in df.columns if name not in key]
    if preferences:
        selected_row = F.min_by(F.struct(*non_key_columns), rank(df, preferences))
    else:
        message = F.concat(F.lit("repeated key "), F.to_json(F.struct(*key)))
        selected_row = F.when(F.count("*") > 1, F.raise_error(message)).otherwise(
            F.first(F.struct(*non_key_columns))
        )
    aggregated = df.groupBy(*key).agg(selected_row.alias("_chosen"), *aggregates)
    output_columns = [
        name if name in key else F.col("_chosen")[name].alias(name)
        for name in df.columns
    ]
    return aggregated.select(*output_columns, *aggregated.columns[len(key) + 1 :])


def last_write_order(rule: MergeRule, id_column: str) -> list[SortPreference]:
    """Return the ordering that prefers the row whose values would remain after merging a key's rows in id order."""
    return (
        [*map(highest, rule.if_newer), lowest(id_column)]
        if rule.if_newer
        else [highest(id_column)]
    )


def merge_duplicates(
    df: DataFrame, rule: MergeRule, id_column: str = "id"
) -> DataFrame:
    """Merge rows that share a key, as if they had been upserted one at a time in id order.

    The row with the lowest id survives and takes all of the rule's ``update`` columns from the latest
    row, with ties broken by lowest id. ``merged_rows`` is the number of input rows for the key.
    """
    aggregates = [F.count("*").alias("merged_rows")]
    if rule.update:
        latest_values = F.min_by(
            F.struct(*rule.update), rank(df, last_write_order(rule, id_column))
        )
        aggregates.append(latest_values.alias("_newest"))
    deduplicated = deduplicate_by_key(df, rule.key, [lowest(id_column)], *aggregates)
    return deduplicated.withColumns(
        {name: F.col("_newest")[name] for name in rule.update}
    ).drop("_newest")


def build_id_map(df: DataFrame, key: Sequence[str], id_column: str = "id") -> DataFrame:
    """Map each id that ``merge_duplicates`` discards to the surviving id for its key."""
    ids = df.select(*key, F.col(id_column).alias("discarded_id"))
    mapped = with_group_values(ids, key, {"surviving_id": F.min("discarded_id")})
    return mapped.filter(F.col("discarded_id") != F.col("surviving_id")).select(
        "discarded_id", "surviving_id"
    )


def remap_foreign_key(
    child_df: DataFrame,
    foreign_key: str,
    id_map: DataFrame,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Replace discarded ids in ``foreign_key`` with their surviving ids, leaving other values unchanged."""
    id_lookup = id_map.select(F.col("discarded_id").alias(foreign_key), "surviving_id")
    joined = sparse_lookup_join(child_df, {foreign_key: id_lookup}, spread_by=spread_by)
    return joined.withColumn(foreign_key, F.coalesce("surviving_id", foreign_key)).drop(
        "surviving_id"
    )
