"""Parse declared document fields, distinguishing missing values from malformed ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import json_paths
from tablesync.functions.numbers import parse_id, parse_integer
from tablesync.functions.times import parse_time
from tablesync.model.spec import Collection, Field, FieldKind
from tablesync.runtime.frames import with_expensive_columns


@dataclass(frozen=True)
class ParsedField:
    """Column expressions for one parsed document field.

    Attributes:
        text: the raw value; null for a JSON value that is not a string.
        value: the typed value; null if missing or unparseable. Unknown labels are preserved.
    """

    text: Column
    value: Column
    absent: Column
    labels: tuple[str, ...]

    @property
    def malformed(self) -> Column:
        is_valid = (
            self.value.isin(*self.labels).eqNullSafe(True)
            if self.labels
            else self.value.isNotNull()
        )
        return ~(is_valid | self.absent)


def read_field(collection: Collection, name: str) -> ParsedField:
    """Build the column expressions for one field of documents returned by ``prepare_fields``."""
    field = collection.field(name)
    if collection.raw_json:
        raw_value = F.col(_node_column(field))
        text = json_paths.string_of(raw_value)
        allow_unquoted = field.kind not in (FieldKind.TEXT, FieldKind.TIME)
        value = _parse(
            field.kind, F.coalesce(text, raw_value) if allow_unquoted else text
        )
    else:
        raw_value = text = F.col(
            ".".join(["data", *(f"`{key}`" for key in field.path)])
        )
        value = _parse(field.kind, text) if field.kind.wrappers else raw_value
    is_absent = (
        raw_value.isNull() | text.eqNullSafe("")
        if field.kind.wrappers
        else raw_value.isNull()
    )
    return ParsedField(text, value, is_absent, field.labels)


def raw_field_columns(collection: Collection, fields: Sequence[Field]) -> list[Column]:
    """Return the raw document columns that must be retained to parse ``fields`` later."""
    if not fields:
        return []
    if collection.raw_json:
        return [F.col("body")]
    return [
        F.struct(*(F.col(f"data.`{field.name}`") for field in fields)).alias("data")
    ]


def prepare_fields(
    documents: DataFrame, collection: Collection, fields: Sequence[Field]
) -> DataFrame:
    """Make ``fields`` available to ``read_field``. This is a no-op unless the collection is raw JSON."""
    return (
        parse_json_bodies(documents, fields)
        if collection.raw_json and fields
        else documents
    )


def parse_fields(
    documents: DataFrame, collection: Collection, fields: Sequence[Field]
) -> tuple[DataFrame, dict[Field, ParsedField]]:
    """Parse each field into its own column. The returned ``ParsedField`` objects can be reused without reparsing."""
    parsed_fields = {field: read_field(collection, field.name) for field in fields}
    column_names = {field: f"_value_{field.name}" for field in fields}
    value_columns = {
        column_names[field]: parsed_field.value
        for field, parsed_field in parsed_fields.items()
    }
    parsed_df = with_expensive_columns(
        prepare_fields(documents, collection, fields), value_columns
    )
    return parsed_df, {
        field: replace(parsed_field, value=F.col(column_names[field]))
        for field, parsed_field in parsed_fields.items()
    }


def parse_json_bodies(documents: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Parse each JSON ``body`` once.

    Adds ``data``, the body's members (null unless it is a single complete JSON object), and a column per field.
    """
    parsed_df = with_expensive_columns(
        documents, {"data": json_paths.parse_body(F.col("body"))}
    )
    with_members = parsed_df.withColumn("data", json_paths.members(F.col("data")))
    node_columns = {
        _node_column(field): json_paths.get_node_at_path(F.col("data"), field.path)
        for field in fields
    }
    return with_expensive_columns(with_members, node_columns)


def _node_column(field: Field) -> str:
    return f"_node_{field.name}"


def _parse(kind: FieldKind, text: Column) -> Column:
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.TIME:
        return parse_time(text)
    return parse_id(text) if kind.wrappers else parse_integer(text, kind.sql_type)
