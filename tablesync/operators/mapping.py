"""Flatten nested documents into rows of their target table.

A *flat row* has ``doc_id``, ``changed_at``, the table's columns, and the validity flag ``sound``, which is true
if no required column is null and no field is malformed. For invalid rows, ``reason`` describes the failure.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import join_matching_names
from tablesync.model.spec import (
    Collection,
    ColumnSpec,
    Field,
    RuntimeTimestamp,
    TableSpec,
)
from tablesync.operators.fields import (
    ParsedField,
    prepare_fields,
    parse_fields,
    read_field,
    raw_field_columns,
)
from tablesync.operators.skew import lookup_join
from tablesync.operators.versions import (
    VERSION,
    select_version_columns,
    latest_versions,
)

VersionFilter = Callable[[DataFrame], DataFrame]


def followed_references(table: TableSpec) -> list[Field]:
    """Return the reference fields whose parent documents supply some of the table's columns."""
    return [
        table.collection.field(name)
        for name in dict.fromkeys(c.via for c in table.columns if c.via)
    ]


def linked_table(
    collection: Collection,
    child_tables: Sequence[TableSpec],
    base_table: TableSpec | None = None,
) -> TableSpec:
    """Build a table spec for ``collection`` with every column that ``child_tables`` look up through references.

    If given, the collection's ``base_table`` is extended and its equivalent columns are reused.
    """
    table = base_table or TableSpec(collection.name, collection, ())
    for child_table in child_tables:
        for column in child_table.columns:
            references_collection = (
                column.via
                and child_table.collection.field(column.via).points_to is collection
            )
            if references_collection and not _find_equivalent_column(table, column):
                parent_column = replace(
                    column, source=column.field_name, via=None, required=False
                )
                table = table.with_columns(
                    replace(parent_column, name=f"_linked_{len(table.columns)}")
                )
    return table


def linked_columns(
    parent_df: DataFrame, parent_table: TableSpec, child_table: TableSpec, field: Field
) -> DataFrame:
    """Select the columns that ``child_table`` looks up through ``field`` from the flat rows of a ``linked_table``.

    Values are converted on the parent side, so conversions run once per parent rather than once per child.
    """
    projection = {_link_name(field): F.col("doc_id")}
    for column in child_table.columns:
        if column.via == field.name:
            parent_column = _find_equivalent_column(parent_table, column)
            projection |= {
                column.name: F.col(parent_column.name),
                _presence_column(column): F.col(_presence_column(parent_column)),
            }
    return parent_df.select(*(value.alias(name) for name, value in projection.items()))


def flatten(
    documents: DataFrame,
    table: TableSpec,
    parent_lookups: Mapping[str, DataFrame] | None = None,
    *,
    keep: VersionFilter = latest_versions,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return a flat row for each version selected by ``keep`` (by default, each document's latest).

    ``parent_lookups`` maps the name of each field in ``followed_references`` to its ``linked_columns``. Columns
    listed in ``carry`` pass through unchanged.
    """
    return flatten_for_linking(
        documents, table, parent_lookups, keep=keep, carry=carry
    ).select(*flat_columns(table), *carry)


def flat_columns(table: TableSpec) -> list[str]:
    return [*VERSION, *table.column_names, "sound", "reason"]


def flatten_for_linking(
    documents: DataFrame,
    table: TableSpec,
    parent_lookups: Mapping[str, DataFrame] | None = None,
    *,
    keep: VersionFilter = latest_versions,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like ``flatten``, plus presence flags that ``linked_columns`` uses to detect a value without converting it."""
    collection = table.collection
    references = followed_references(table)
    join_keys = [
        ColumnSpec(_link_name(field), "bigint", source=field.name)
        for field in references
    ]
    direct_columns = [column for column in table.columns if not column.via]
    df, malformed = _read_columns(
        documents, collection, direct_columns + join_keys, keep, carry
    )
    for field, join_key in zip(references, join_keys):
        profile = referenced_ids(documents, collection, field).toDF(join_key.name)
        df = lookup_join(
            df,
            (parent_lookups or {})[field.name],
            [join_key.name],
            spread_by=VERSION,
            profile=profile,
        )

    missing = {
        column.name: F.col(_presence_column(column)).isNull()
        for column in table.columns
        if column.required
    }
    is_malformed, is_incomplete = (
        reduce(or_, conditions.values(), F.lit(False))
        for conditions in (malformed, missing)
    )
    reason = F.when(
        is_malformed, F.concat(F.lit("malformed: "), join_matching_names(malformed))
    )
    reason = reason.when(
        is_incomplete, F.concat(F.lit("missing: "), join_matching_names(missing))
    )
    is_valid = ~(is_malformed | is_incomplete)
    presence_flags = [
        _presence_column(column) for column in direct_columns if column.convert
    ]
    return df.select(
        *VERSION,
        *table.column_names,
        is_valid.alias("sound"),
        reason.alias("reason"),
        *carry,
        *presence_flags,
    )


def referenced_ids(
    documents: DataFrame, collection: Collection, field: Field
) -> DataFrame:
    """Return the ``id`` that each version references in ``field``."""
    return prepare_fields(documents, collection, [field]).select(
        read_field(collection, field.name).value.alias("id")
    )


def _link_name(field: Field) -> str:
    return f"_link_{field.name}"


def _find_equivalent_column(
    table: TableSpec, target_column: ColumnSpec
) -> ColumnSpec | None:
    get_definition = attrgetter("field_name", "sql_type", "fallback", "convert", "rule")
    return next(
        (
            column
            for column in table.columns
            if get_definition(column) == get_definition(target_column)
        ),
        None,
    )


def _read_columns(
    documents: DataFrame,
    collection: Collection,
    columns: Sequence[ColumnSpec],
    keep: VersionFilter,
    carry: Sequence[str],
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``columns`` for the versions selected by ``keep``, and malformed flags keyed by field name.

    Columns that need no parsing are projected individually before ``keep``, so Spark can prune unused ones. Text is
    parsed afterwards, so parsing runs only on the selected versions and is distributed across tasks by the shuffle.
    """
    source_fields = {
        c: collection.field(c.field_name)
        for c in columns
        if not c.rule and not c.is_document_id
    }
    checked_fields = [
        field for field in collection.checked_fields if field in source_fields.values()
    ]
    post_filter_columns = [
        column
        for column in columns
        if column.is_document_id or source_fields.get(column) in checked_fields
    ]
    pre_filter_exprs = [
        _read_before_filter(collection, column)
        for column in columns
        if column not in post_filter_columns
    ]
    filtered_df = keep(
        select_version_columns(
            documents,
            *pre_filter_exprs,
            *raw_field_columns(collection, checked_fields),
            *carry,
        )
    )
    parsed_df, parsed_fields = parse_fields(filtered_df, collection, checked_fields)

    output_columns = {}
    for column in columns:
        value = F.col("doc_id" if column.is_document_id else column.name)
        if parsed_field := parsed_fields.get(source_fields.get(column)):
            value = _with_fallback(parsed_field, column, F.col("changed_at")).cast(
                column.sql_type
            )
        if column.convert:
            output_columns |= {
                column.name: column.convert(value),
                _presence_column(column): F.when(value.isNotNull(), True),
            }
        elif column in post_filter_columns:
            output_columns[column.name] = value
    malformed_flags = {
        f"_malformed_{field.name}": parsed_field.malformed
        for field, parsed_field in parsed_fields.items()
    }
    return parsed_df.withColumns(output_columns | malformed_flags), {
        field.name: F.col(flag) for field, flag in zip(parsed_fields, malformed_flags)
    }


def _presence_column(column: ColumnSpec) -> str:
    """Return the column name to null-check for ``column``, so that validation never triggers an unused conversion."""
    return f"_has_{column.name}" if column.convert else column.name


def _read_before_filter(collection: Collection, column: ColumnSpec) -> Column:
    if column.rule:
        value = column.rule(
            F.struct("id", "_ts", "body" if collection.raw_json else "data")
        )
    else:
        value = _with_fallback(
            read_field(collection, column.field_name), column, F.col("_ts")
        )
    return value.cast(column.sql_type).alias(column.name)


def _with_fallback(
    parsed_field: ParsedField, column: ColumnSpec, change_time: Column
) -> Column:
    if column.fallback is None:
        return parsed_field.value
    fallback = (
        change_time
        if column.fallback is RuntimeTimestamp.CHANGE_TIME
        else column.fallback
    )
    return F.when(parsed_field.absent, fallback).otherwise(parsed_field.value)
