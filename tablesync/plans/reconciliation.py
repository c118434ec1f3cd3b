"""Detect drift between a loaded target and its source, and find changes that a merge would not apply."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tablesync.functions.hashing import in_sample
from tablesync.functions.numbers import wide_sum
from tablesync.functions.times import Instant, Period, at, before, utc_day
from tablesync.model.spec import Collection, TableSpec
from tablesync.operators.coverage import Coverage
from tablesync.operators.dedupe import deduplicate_by_key
from tablesync.operators.mapping import (
    flatten,
    flatten_for_linking,
    followed_references,
    linked_columns,
    linked_table,
)
from tablesync.operators.reconcile import (
    DIFFERENT,
    EQUAL,
    MISSING,
    SIDES,
    column_changes,
    compare_rows,
    differs,
    rows_by_side,
    stack_sides,
)
from tablesync.operators.reports import count_by_label
from tablesync.operators.skew import lookup_join
from tablesync.operators.versions import every_row, get_current_and_previous_versions
from tablesync.runtime.frames import union_with_labels
from tablesync.runtime.scratch import materialize, materialize_if_large
from tablesync.runtime.threads import for_each_table
from tablesync.sources.documents import Source

SOURCE_ONLY_REASONS = ("updated_after_cutoff", "unsound", "ledger_gap", "not_loaded")
TARGET_ONLY_REASONS = ("gone_from_source", "outside_counter")


def find_table_differences(
    source: Source, target_rows: DataFrame, table: TableSpec, cutoff: Instant
) -> DataFrame:
    """Find the merge keys where a table differs from the valid, deduplicated rows of the snapshot at ``cutoff``."""
    valid_rows = source.flat(table, before(cutoff)).filter("sound")
    expected = (
        deduplicate_by_key(valid_rows, table.merge.key, table.merge.prefer)
        if table.merge.prefer
        else valid_rows
    )
    merge_key = F.struct(*table.merge.key).alias("key")
    comparison = compare_rows(
        *(
            rows.select(merge_key, *table.column_names)
            for rows in (expected, target_rows)
        ),
        "key",
    )
    return comparison.filter(F.col("status") != EQUAL)


def compute_daily_count_drift(
    table_pairs: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count source and target rows per table and UTC day of ``inserted_at``, with the running difference."""
    combined = union_with_labels(
        {
            name: stack_sides(*(rows.select("inserted_at").dropna() for rows in pair))
            for name, pair in table_pairs.items()
        }
    )
    daily_counts = combined.groupBy(
        "table_name", utc_day(F.col("inserted_at")).alias("created_date")
    ).agg(*rows_by_side())
    difference = F.col("source_rows") - F.col("target_rows")
    running_window = Window.partitionBy("table_name").orderBy("created_date")
    return daily_counts.withColumns(
        {
            "difference": difference,
            "running_difference": F.sum(difference).over(running_window),
        }
    )


def explain_count_gap(
    source_rows: DataFrame, target_rows: DataFrame, coverage: Coverage, period: Period
) -> DataFrame:
    """Break down source count minus target count by ``reason``, with the number of ``ids`` and signed ``effect``.

    The source counts documents created in ``period``; the target counts rows updated before its end.
    """
    source_flags = source_rows.select(
        "doc_id",
        "changed_at",
        "sound",
        period.contains(F.col("inserted_at")).alias("in_source"),
    )
    target_flags = target_rows.select(
        F.col("id").alias("doc_id"),
        (F.col("updated_at") < at(period.end)).alias("in_target"),
    )
    in_source = F.col("in_source").eqNullSafe(True)
    in_target = F.col("in_target").eqNullSafe(True)
    source_only = (
        F.when(F.col("in_target").isNotNull(), "updated_after_cutoff")
        .when(~F.col("sound"), "unsound")
        .when(F.col("windows") == 0, "ledger_gap")
        .otherwise("not_loaded")
    )
    target_only = F.when(F.col("in_source").isNull(), "gone_from_source").otherwise(
        "outside_counter"
    )
    reason = F.when(in_source & ~in_target, source_only).when(
        in_target & ~in_source, target_only
    )
    reasons = (
        coverage.annotate(source_flags)
        .join(target_flags, "doc_id", "full")
        .select(reason.alias("reason"))
    )
    counts = count_by_label(
        reasons, "reason", SOURCE_ONLY_REASONS + TARGET_ONLY_REASONS, "ids"
    )
    sign = F.when(F.col("reason").isin(*TARGET_ONLY_REASONS), -1).otherwise(1)
    return counts.withColumn("effect", F.col("ids") * sign)


def compare_storage_by_user(
    source: tuple[DataFrame, DataFrame], target: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Compare each user's distinct content count and total bytes. Both inputs are normalized (uploads, contents)."""

    def get_user_content_sizes(uploads: DataFrame, contents: DataFrame) -> DataFrame:
        active_uploads = uploads.filter(F.col("deleted_at").isNull()).select(
            "user_id", F.col("content_cid").alias("cid")
        )
        sizes = contents.groupBy("cid").agg(F.max("dag_size").alias("size"))
        return lookup_join(
            materialize(active_uploads.distinct()),
            sizes,
            ["cid"],
            spread_by=["user_id"],
        ).select("user_id", "size")

    size = F.coalesce("size", F.lit(0))
    counts = [
        F.count_if(F.col("side") == side).alias(f"{side}_contents") for side in SIDES
    ]
    sums = [
        wide_sum(F.when(F.col("side") == side, size).otherwise(0)).alias(
            f"{side}_bytes"
        )
        for side in SIDES
    ]
    user_totals = (
        stack_sides(get_user_content_sizes(*source), get_user_content_sizes(*target))
        .groupBy("user_id")
        .agg(*counts, *sums)
    )
    metric_matches = [
        F.col(f"source_{metric}") == F.col(f"target_{metric}")
        for metric in ("contents", "bytes")
    ]
    return user_totals.withColumn("matches", metric_matches[0] & metric_matches[1])


def audit_sample(
    source_rows: DataFrame, target_rows: DataFrame, key: str, fraction: float
) -> DataFrame:
    """Estimate the fractions of source rows that are missing, different and equal in the target.

    Sampling uses a hash of the key, so it is deterministic and selects the same keys on both sides.
    Only the sampled rows are shuffled.
    """
    population = Observation()
    observed = source_rows.observe(population, F.count("*").alias("rows"))
    is_sampled = in_sample(F.col(key), fraction)
    sample = materialize(observed.filter(is_sampled))
    comparison = compare_rows(
        sample, target_rows.filter(is_sampled).select(sample.columns), key, "left"
    )
    counts = count_by_label(
        comparison,
        "status",
        (MISSING, DIFFERENT, EQUAL),
        "sampled_rows",
        F.count("*").alias("size"),
    )
    return counts.select(
        "status",
        F.lit(population.get["rows"]).cast("bigint").alias("population"),
        "sampled_rows",
        F.coalesce(F.try_divide("sampled_rows", "size"), F.lit(0.0)).alias("share"),
    )


def preview_merge(
    source: Source,
    tables: Sequence[TableSpec],
    old_cutoff: Instant,
    new_cutoff: Instant,
) -> DataFrame:
    """Count, per updatable column, the values that a merge from ``old_cutoff`` to ``new_cutoff`` would change."""
    read_pairs = _build_version_pair_reader(source, tables, old_cutoff, new_cutoff)
    return union_with_labels(
        for_each_table(
            source.spark,
            tables,
            lambda t: column_changes(read_pairs(t), t.merge.update),
        )
    )


def find_unmerged_changes(
    source: Source,
    tables: Sequence[TableSpec],
    old_cutoff: Instant,
    new_cutoff: Instant,
) -> DataFrame:
    """Find, per document, the columns that changed between the cutoffs but are never updated by a merge."""
    read_pairs = _build_version_pair_reader(source, tables, old_cutoff, new_cutoff)

    def find_table_changes(table: TableSpec) -> DataFrame:
        insert_only_columns = [
            c.name
            for c in table.columns
            if c.name not in table.merge.update and not c.is_document_id
        ]
        changed_column = F.explode(
            F.array(*(F.when(differs(name), name) for name in insert_only_columns))
        ).alias("column_name")
        return (
            read_pairs(table)
            .select("doc_id", changed_column, "source.changed_at")
            .dropna(subset="column_name")
        )

    return union_with_labels(for_each_table(source.spark, tables, find_table_changes))


def _build_version_pair_reader(
    source: Source,
    tables: Sequence[TableSpec],
    old_cutoff: Instant,
    new_cutoff: Instant,
) -> Callable[[TableSpec], DataFrame]:
    """Build a per-table reader that pairs each document's valid flattened rows: new as ``source``, old as ``target``.

    A single aggregation finds both versions of a document, and lookups of referenced documents are shared by all tables.
    """

    def read_both_versions(collection: Collection) -> DataFrame:
        return get_current_and_previous_versions(
            source.documents(collection, before(new_cutoff)), old_cutoff
        )

    def build_lookup(collection: Collection) -> tuple[DataFrame, TableSpec]:
        versions = (
            read_both_versions(collection)
            .unpivot("id", ["then", "now"], "side", "version")
            .dropna(subset="version")
        )
        parent = linked_table(collection, tables)
        rows = flatten_for_linking(
            versions.select("id", "side", "version.*"),
            parent,
            keep=every_row,
            carry=["side"],
        )
        return materialize(rows.drop("sound", "reason")), parent

    referenced_collections = {
        field.points_to for table in tables for field in followed_references(table)
    }
    lookups = {
        collection: build_lookup(collection) for collection in referenced_collections
    }

    def flatten_side(
        pairs: DataFrame, table: TableSpec, side: str, other_side: str
    ) -> DataFrame:
        lookups_by_field = {}
        for field in followed_references(table):
            parent_rows, parent = lookups[field.points_to]
            lookups_by_field[field.name] = linked_columns(
                parent_rows.filter(F.col("side") == side), parent, table, field
            )
        flattened = flatten(
            pairs.select("id", f"{side}.*", other_side),
            table,
            lookups_by_field,
            keep=every_row,
            carry=[other_side],
        )
        row = F.struct("changed_at", *table.column_names).alias(side)
        return flattened.filter("sound").select(
            F.col("doc_id").alias("id"), row, other_side
        )

    def read_pairs(table: TableSpec) -> DataFrame:
        pairs = read_both_versions(table.collection).dropna(subset="then")
        for side, other_side in (("then", "now"), ("now", "then")):
            pairs = flatten_side(
                materialize_if_large(pairs) if followed_references(table) else pairs,
                table,
                side,
                other_side,
            )
        return pairs.withColumnsRenamed(
            {"id": "doc_id", "now": "source", "then": "target"}
        )

    return read_pairs
