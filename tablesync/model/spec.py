"""Types for declaring a migration."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column


def snake_case(name: str) -> str:
    """Convert camelCase or PascalCase to snake_case, e.g. publicAddress to public_address."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


class FieldKind(Enum):
    """How a value is encoded in a document: its logical SQL type and the keys it is nested under."""

    TEXT = ("string", ())
    INT = ("int", ())
    BIGINT = ("bigint", ())
    TIME = ("timestamp", ("value",))
    REF = ("bigint", ("value", "id"))
    SHORT_REF = ("bigint", ("id",))

    def __init__(self, sql_type: str, wrappers: tuple[str, ...]):
        self.sql_type = sql_type
        self.wrappers = wrappers

    @property
    def stored_type(self) -> str:
        """The DDL type in the export schema, where nested values are unvalidated strings."""
        ddl = "string" if self.wrappers else self.sql_type
        for key in reversed(self.wrappers):
            ddl = f"struct<{key}: {ddl}>"
        return ddl


class RuntimeTimestamp(Enum):
    """A placeholder for a fallback or default timestamp that is resolved at run time."""

    CHANGE_TIME = "when the source last changed the document"
    RUN_TIME = "the time handed to the run"


@dataclass(frozen=True, eq=False)
class Field:
    """A top-level field of a source document."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    labels: tuple[str, ...] = ()
    points_to: Collection | None = None

    @property
    def path(self) -> tuple[str, ...]:
        return (self.name, *self.kind.wrappers)


@dataclass(frozen=True, eq=False)
class Collection:
    """A set of versioned documents, exported as ``dataset``.

    A ``raw_json`` collection shares its dataset with other collections and stores each document as a JSON string.
    A collection that is not ``indexed`` has no change tracking, so every run does a full scan.
    """

    name: str
    dataset: str
    fields: tuple[Field, ...]
    raw_json: bool = False
    indexed: bool = True

    @property
    def schema(self) -> str:
        if self.raw_json:
            return "id bigint, _ts timestamp, collection_name string, body string"
        fields = ", ".join(
            f"`{field.name}`: {field.kind.stored_type}" for field in self.fields
        )
        return f"id bigint, _ts timestamp, data struct<{fields}>"

    @property
    def references(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.points_to)

    @property
    def checked_fields(self) -> tuple[Field, ...]:
        """The fields that need validation. The export schema already enforces the rest."""
        return tuple(
            field
            for field in self.fields
            if self.raw_json or field.kind.wrappers or field.labels
        )

    def field(self, name: str) -> Field:
        """Look up a field by its original or snake_case name."""
        for field in self.fields:
            if name in (field.name, snake_case(field.name)):
                return field
        raise KeyError(f"collection {self.name} has no field {name}")


@dataclass(frozen=True, eq=False)
class ColumnSpec:
    """A target column and its source mapping.

    Attributes:
        source: source field to read; defaults to the one matching the column name. ``id`` is the document id.
        via: reference field to follow; ``source`` is then read from the referenced document.
        fallback: value to use when the source value is missing.
        convert: transforms the value after it is read. Must return null if and only if its input is null.
        rule: derives the value from the whole document (``id``, ``_ts``, ``data`` or ``body``) instead of one field.
        default: value to use when the column is missing from a batch entirely.
        private: marks PII or secrets, which are excluded from archives.
    """

    name: str
    sql_type: str = "string"
    required: bool = False
    source: str | None = None
    via: str | None = None
    fallback: object = None
    convert: Callable[[Column], Column] | None = None
    rule: Callable[[Column], Column] | None = None
    labels: tuple[str, ...] = ()
    default: object = None
    private: bool = False

    @property
    def field_name(self) -> str:
        return self.source or self.name

    @property
    def is_document_id(self) -> bool:
        return self.field_name == "id" and not self.via and not self.rule


class SortPreference(NamedTuple):
    """A sort criterion for deduplicating rows with the same key. Nulls always sort last."""

    column: str
    highest: bool


def highest(column: str) -> SortPreference:
    return SortPreference(column, True)


def lowest(column: str) -> SortPreference:
    return SortPreference(column, False)


@dataclass(frozen=True)
class MergeRule:
    """How incoming rows are upserted into a target table.

    Attributes:
        key: the unique columns that form the merge key.
        update: columns to overwrite on a match, even with nulls. If empty, the merge is insert-only.
        if_newer: update only if these columns, compared in order, are strictly greater in the incoming row.
        prefer: sort order for deduplicating incoming rows with the same key.
    """

    key: tuple[str, ...] = ("id",)
    update: tuple[str, ...] = ()
    if_newer: tuple[str, ...] = ()
    prefer: tuple[SortPreference, ...] = ()


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """``column`` references the primary key of ``parent``; ``cascade`` enables cascading deletes."""

    column: str
    parent: TableSpec
    cascade: bool = False


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A target table. Its first column is the primary key."""

    name: str
    collection: Collection
    columns: tuple[ColumnSpec, ...]
    merge: MergeRule = MergeRule()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.sql_type}" for column in self.columns
        )

    @property
    def primary_key(self) -> str:
        return self.columns[0].name

    @property
    def has_natural_key(self) -> bool:
        """Whether the merge key differs from the primary key."""
        return self.merge.key != (self.primary_key,)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return list(dict.fromkeys([(self.primary_key,), self.merge.key]))

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain to a root table. Sorting by depth puts parents first."""
        return max((fk.parent.depth + 1 for fk in self.foreign_keys), default=0)

    def with_columns(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy in which ``columns`` replace those with the same name; new columns are appended."""
        columns_by_name = {column.name: column for column in (*self.columns, *columns)}
        return replace(self, columns=tuple(columns_by_name.values()))

    def only(self, *names: str) -> TableSpec:
        """Return a copy with only the named columns. Source fields used only by dropped columns are no longer read."""
        return replace(
            self,
            columns=tuple(column for column in self.columns if column.name in names),
            foreign_keys=tuple(fk for fk in self.foreign_keys if fk.column in names),
        )

    def with_merge(self, **changes) -> TableSpec:
        return replace(self, merge=replace(self.merge, **changes))

    def without_foreign_keys(self) -> TableSpec:
        return replace(self, foreign_keys=())


@dataclass(frozen=True)
class Counter:
    """A running count of a table's source documents, based on the timestamp in ``field``.

    Attributes:
        key: the counter's storage key.
        label: its column name in the validation report.
        since: start time to count from when there is no saved state.
        dates_report: whether the report uses this counter's last refresh time as the source timestamp.
    """

    key: str
    label: str
    table: TableSpec
    since: str = "1970-01-01"
    field: str = "created"
    dates_report: bool = False


@dataclass(frozen=True)
class TableGroup:
    """Tables that are migrated together, with their progress ledger and validation counters."""

    name: str
    tables: tuple[TableSpec, ...]
    ledger: str
    counters: tuple[Counter, ...] = ()

    @property
    def own_counters(self) -> tuple[Counter, ...]:
        """The counters for tables currently in the group, which may have been filtered to a subset."""
        table_names = {table.name for table in self.tables}
        return tuple(
            counter for counter in self.counters if counter.table.name in table_names
        )

    def with_suffix(self, suffix: str) -> TableGroup:
        """Return a copy with ``suffix`` appended to the table and ledger names, updating references to match."""
        renamed: dict[str, TableSpec] = {}
        for table in sorted(self.tables, key=lambda table: table.depth):
            fks = tuple(
                replace(fk, parent=renamed.get(fk.parent.name, fk.parent))
                for fk in table.foreign_keys
            )
            renamed[table.name] = replace(
                table, name=table.name + suffix, foreign_keys=fks
            )
        counters = tuple(
            replace(counter, table=renamed[counter.table.name])
            for counter in self.own_counters
        )
        tables = tuple(renamed[table.name] for table in self.tables)
        return replace(
            self, tables=tables, ledger=self.ledger + suffix, counters=counters
        )
