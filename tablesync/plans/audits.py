"""Pre-migration data quality audits that report which source documents will fail to load and why."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import Instant, at, before
from tablesync.model.spec import ColumnSpec, TableSpec
from tablesync.operators.constraints import malformed_fields, find_null_violations
from tablesync.operators.fields import read_field
from tablesync.operators.graph import group_by_shared_token
from tablesync.operators.skew import lookup_join, with_group_values
from tablesync.runtime.frames import literal_rows, union_all, union_with_labels
from tablesync.runtime.scratch import materialize
from tablesync.runtime.threads import for_each_table, run_in_dependency_order
from tablesync.sources.documents import Extraction, Source

REFERENCE_STATES = ("absent", "malformed", "resolved", "early", "dangling")


def missing_values(
    source: Source, tables: Sequence[TableSpec], cutoff: Instant
) -> DataFrame:
    """Return snapshot documents that would have nulls in required columns, with the names of those columns."""
    extraction = Extraction(source, tables, before(cutoff))

    def audit_table(table: TableSpec) -> DataFrame:
        violations_df = find_null_violations(extraction.flat(table), table.required)
        return violations_df.select("doc_id", "null_columns", "null_count")

    return union_with_labels(for_each_table(source.spark, tables, audit_table))


def malformed_values(
    source: Source, tables: Sequence[TableSpec], cutoff: Instant
) -> DataFrame:
    """Return snapshot fields that do not match their type or allowed labels, with their raw values."""

    def audit_table(table: TableSpec) -> DataFrame:
        snapshot_df = source.snapshot(
            table, before(cutoff), malformed_fields(table.collection).alias("findings")
        )
        return snapshot_df.select("doc_id", F.inline("findings")).filter(
            F.col("field").isNotNull()
        )

    return union_with_labels(for_each_table(source.spark, tables, audit_table))


def audit_references(
    source: Source, tables: Sequence[TableSpec], cutoff: Instant
) -> DataFrame:
    """Count the snapshot documents in each of ``REFERENCE_STATES``, per reference field.

    A reference is early if its target only appears after the cutoff, and dangling if it never does.
    References are aggregated by target before the join, so a heavily referenced target is a single row.
    """
    child_tables = [table for table in tables if table.collection.references]
    references_df = union_all(
        _extract_references(source, table, cutoff) for table in child_tables
    )
    counts_df = references_df.groupBy(
        "reference", "collection", "doc_id", "absent"
    ).count()

    parents = {
        field.points_to.name: field.points_to
        for table in child_tables
        for field in table.collection.references
    }
    first_seen_dfs = {
        name: source.documents(collection)
        .groupBy(F.col("id").alias("doc_id"))
        .agg(F.min("_ts").alias("first_seen"))
        for name, collection in parents.items()
    }
    state = (
        F.when(F.col("absent"), "absent")
        .when(F.col("doc_id").isNull(), "malformed")
        .when(F.col("first_seen") < at(cutoff), "resolved")
        .when(F.col("first_seen").isNotNull(), "early")
        .otherwise("dangling")
    )
    joined_df = counts_df.join(
        union_with_labels(first_seen_dfs, "collection"),
        ["collection", "doc_id"],
        "left",
    )
    field_names = [
        (f"{table.name}.{field.name}",)
        for table in child_tables
        for field in table.collection.references
    ]
    states_df = union_all(
        [
            literal_rows(source.spark, field_names, "reference string"),
            joined_df.withColumn("state", state),
        ]
    )
    state_counts = {
        name: F.when(F.col("state") == name, F.col("count")).otherwise(0)
        for name in REFERENCE_STATES
    }
    aggregates = [F.sum(count).alias(name) for name, count in state_counts.items()]
    return states_df.groupBy("reference").agg(*aggregates)


def _extract_references(source: Source, table: TableSpec, cutoff: Instant) -> DataFrame:
    columns, reference_structs = [], []
    for field in table.collection.references:
        parsed_field = read_field(table.collection, field.name)
        columns += [
            parsed_field.value.alias(f"{field.name}_id"),
            parsed_field.absent.alias(f"{field.name}_absent"),
        ]
        reference_structs.append(
            F.struct(
                F.lit(f"{table.name}.{field.name}").alias("reference"),
                F.lit(field.points_to.name).alias("collection"),
                F.col(f"{field.name}_id").alias("doc_id"),
                F.col(f"{field.name}_absent").alias("absent"),
            )
        )
    return source.snapshot(table, before(cutoff), *columns).select(
        F.inline(F.array(*reference_structs))
    )


def find_blocking_documents(
    source: Source, tables: Sequence[TableSpec], cutoff: Instant
) -> DataFrame:
    """Count the direct and transitive dependants of each invalid document.

    References only point from child tables to parents, so one pass in topological order finds every path.
    Each document inherits its parents' invalid ancestors, a set that stays small regardless of fan-out.
    ``depth`` is the maximum shortest-path distance from any dependant.
    """
    ancestor_dfs: dict[str, DataFrame] = {}

    def find_invalid_ancestors(table: TableSpec, df: DataFrame) -> None:
        blocker = F.struct(F.lit(table.name).alias("table_name"), "doc_id").alias(
            "blocker"
        )
        path_dfs = [
            df.filter(~F.col("sound")).select(
                "doc_id", blocker, F.lit(0).alias("steps")
            )
        ]
        for field in table.collection.references:
            join_key = f"{field.name}_link"
            parent_df = ancestor_dfs[field.points_to.name].select(
                F.col("doc_id").alias(join_key), "blocker", "steps"
            )
            inherited_df = lookup_join(
                df.select("doc_id", join_key),
                parent_df,
                [join_key],
                spread_by=["doc_id"],
                how="inner",
            )
            path_dfs.append(
                inherited_df.select(
                    "doc_id", "blocker", (F.col("steps") + 1).alias("steps")
                )
            )
        shortest_paths_df = (
            union_all(path_dfs)
            .groupBy("doc_id", "blocker")
            .agg(F.min("steps").alias("steps"))
        )
        ancestor_dfs[table.collection.name] = materialize(shortest_paths_df)

    run_in_dependency_order(
        source.spark,
        tables,
        lambda table: _extract_links_and_validity(source, table, cutoff),
        find_invalid_ancestors,
    )
    return (
        union_all(ancestor_dfs.values())
        .groupBy("blocker.table_name", "blocker.doc_id")
        .agg(
            F.count_if(F.col("steps") == 1).alias("direct_dependants"),
            F.count_if(F.col("steps") > 0).alias("all_dependants"),
            F.max("steps").alias("depth"),
        )
    )


def _extract_links_and_validity(
    source: Source, table: TableSpec, cutoff: Instant
) -> DataFrame:
    links = [
        ColumnSpec(f"{field.name}_link", "bigint", source=field.name)
        for field in table.collection.references
    ]
    flat_df = source.flat(table.with_columns(*links), before(cutoff))
    return materialize(
        flat_df.select("doc_id", "sound", *(link.name for link in links))
    )


def cluster_by_identifiers(
    df: DataFrame, id_column: str, identifiers: Mapping[str, Column]
) -> DataFrame:
    """Cluster rows that share any of the ``identifiers``, directly or transitively.

    Null and empty identifiers are ignored. Returns the id, ``cluster_id`` (the minimum id) and ``cluster_size``.
    """
    identifiers_df = materialize(
        df.select(id_column, *(expr.alias(name) for name, expr in identifiers.items()))
    )
    edges_df = identifiers_df.unpivot(
        id_column, list(identifiers), "kind", "value"
    ).filter(F.col("value") != "")
    components_df = _with_components(
        identifiers_df.select(id_column),
        group_by_shared_token(edges_df, id_column, ["kind", "value"]),
    )
    aggregates = {"cluster_id": F.min(id_column), "cluster_size": F.count("*")}
    return with_group_values(components_df, ["component"], aggregates).drop("component")


def group_owners_by_shared_items(df: DataFrame, owner: str, item: Column) -> DataFrame:
    """Group owners into connected components so that no ``item`` is shared between groups.

    Returns one row per owner with ``group_id`` (the minimum owner) and the group's ``owners``, ``rows``
    and ``items`` counts.
    """
    edges_df = materialize(
        df.select(owner, item.alias("item")).groupBy(owner, "item").count()
    )
    # Attribute each item to a single owner so that a plain sum gives the group's distinct item count.
    item_owners_df = (
        edges_df.groupBy("item")
        .agg(F.min(owner).alias(owner))
        .select(owner, F.lit(1).alias("credit"))
    )
    owner_counts_df = (
        union_all([edges_df.select(owner, "count"), item_owners_df])
        .groupBy(owner)
        .agg(F.sum("count").alias("own_rows"), F.count("credit").alias("own_items"))
    )
    components_df = _with_components(
        owner_counts_df, group_by_shared_token(edges_df, owner, ["item"])
    )
    aggregates = {
        "group_id": F.min(owner),
        "owners": F.count("*"),
        "rows": F.sum("own_rows"),
        "items": F.sum("own_items"),
    }
    return with_group_values(components_df, ["component"], aggregates).select(
        owner, *aggregates
    )


def _with_components(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each node's connected ``component``. Isolated nodes use their own id."""
    id_column = components_df.columns[0]
    return materialize(
        nodes_df.join(components_df, id_column, "left").withColumn(
            "component", F.coalesce("component", id_column)
        )
    )
