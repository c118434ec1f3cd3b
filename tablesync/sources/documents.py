"""Read the migration source: a directory of exported, versioned documents."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.times import ALL_TIME, Instant, Period, before
from tablesync.model.spec import Collection, TableSpec
from tablesync.operators.fields import prepare_fields
from tablesync.operators.key_filters import JoinPrefilter
from tablesync.operators.mapping import (
    VersionFilter,
    flat_columns,
    flatten,
    flatten_for_linking,
    followed_references,
    linked_columns,
    linked_table,
    referenced_ids,
)
from tablesync.operators.versions import (
    VERSION,
    select_version_columns,
    distinct_versions,
    latest_versions,
)
from tablesync.runtime.frames import union_all, union_with_labels
from tablesync.runtime.scratch import materialize, materialize_if_large
from tablesync.runtime.sizes import reads_little

DATE_PARTITION_COLUMN = "change_date"


def filter_by_collection(df: DataFrame, collection: Collection) -> DataFrame:
    """Return the rows of a dataset that belong to ``collection``."""
    return (
        df.filter(F.col("collection_name") == collection.name)
        if collection.raw_json
        else df
    )


@dataclass(frozen=True)
class Source:
    """Reads ``<folder>/<dataset>.<file_format>`` for each collection, using its declared schema.

    Supports parquet, orc and json. Periods are pushed down to the scan as filters on ``_ts``. If a dataset is
    partitioned by ``change_date=<UTC day of _ts>``, partitions outside the period are pruned.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def dataset(self, collection: Collection, period: Period = ALL_TIME) -> DataFrame:
        """Read a collection's raw dataset, including rows from other collections that share it."""
        reader = self.spark.read.schema(collection.schema).options(
            mode="FAILFAST", timeZone="UTC"
        )
        df = reader.load(
            f"{self.folder}/{collection.dataset}.{self.file_format}", self.file_format
        )
        if DATE_PARTITION_COLUMN in df.columns:
            df = df.filter(period.overlaps_day(F.col(DATE_PARTITION_COLUMN))).drop(
                DATE_PARTITION_COLUMN
            )
        return df if period == ALL_TIME else df.filter(period.contains(F.col("_ts")))

    def documents(self, collection: Collection, period: Period = ALL_TIME) -> DataFrame:
        """Read a collection's document versions with ``_ts`` in ``period``, including duplicates."""
        return filter_by_collection(self.dataset(collection, period), collection)

    def changes(self, table: TableSpec, period: Period) -> DataFrame:
        """Read the versions in ``period``, or all versions before its end if the collection has no change index."""
        return self.documents(
            table.collection, period if table.collection.indexed else before(period.end)
        )

    def versions(
        self, table: TableSpec, period: Period = ALL_TIME, *columns: Column | str
    ) -> DataFrame:
        """Select ``doc_id``, ``changed_at`` and ``columns`` (which may use ``read_field``), without deduplicating."""
        collection = table.collection
        documents = prepare_fields(
            self.documents(collection, period),
            collection,
            collection.fields if columns else (),
        )
        return select_version_columns(documents, *columns)

    def snapshot(
        self, table: TableSpec, period: Period, *columns: Column | str
    ) -> DataFrame:
        """Select ``columns`` from each document's latest version in ``period``. Older raw JSON is not parsed."""
        collection = table.collection
        if not collection.raw_json:
            return latest_versions(self.versions(table, period, *columns))
        latest_df = latest_versions(
            select_version_columns(self.documents(collection, period), "body")
        )
        return prepare_fields(latest_df, collection, collection.fields).select(
            *VERSION, *columns
        )

    def document_ids(self, table: TableSpec) -> DataFrame:
        """Return the distinct document ``id`` values across all versions, regardless of timestamp or content."""
        return self.documents(table.collection).select("id").distinct()

    def change_log(self, tables: Iterable[TableSpec]) -> DataFrame:
        """Union the deduplicated versions of ``tables`` as ``table_name``, ``doc_id`` and ``changed_at``."""
        return union_with_labels(
            {table.name: distinct_versions(self.versions(table)) for table in tables}
        )

    def flat(
        self,
        table: TableSpec,
        period: Period,
        keep: VersionFilter = latest_versions,
        *,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Extract the flattened rows for ``period``, both valid and invalid.

        Includes documents whose latest version as of the period's end falls within the period, or all documents
        if the collection has no change index. References are resolved against the full snapshot at the
        period's end, because a document may reference one that changed much earlier. ``keep`` can
        select versions other than the latest. If it only needs certain documents, pass their IDs as the
        single-column DataFrame ``near`` to filter out most other documents at the scan.
        """
        documents = self.changes(table, period)
        if near is not None:
            documents = JoinPrefilter(near.toDF("id")).passing(documents)
        lookups = self.linked(
            table,
            period.end,
            needed_by=documents if period.start or near is not None else None,
        )
        return flatten(documents, table, lookups, keep=keep)

    def linked(
        self,
        table: TableSpec,
        end: Instant | None = None,
        needed_by: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Build the lookups for ``flatten`` as of ``end``, covering the ``needed_by`` batch or else all documents."""
        lookups = {}
        for field in followed_references(table):
            id_dfs = (
                []
                if needed_by is None
                else [referenced_ids(needed_by, table.collection, field)]
            )
            parent = linked_table(field.points_to, [table])
            lookups[field.name] = linked_columns(
                self.parents(parent, end, id_dfs), parent, table, field
            )
        return lookups

    def parents(
        self, table: TableSpec, end: Instant | None, id_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Read a ``linked_table`` as of ``end``. Large collections are first filtered to the IDs in ``id_dfs``."""
        documents = self.documents(table.collection, before(end))
        if id_dfs and not reads_little(documents):
            ids = materialize_if_large(union_all(id_dfs).distinct())
            candidates = (
                documents
                if reads_little(ids)
                else JoinPrefilter(ids).passing(documents)
            )
            documents = candidates.join(ids, "id", "left_semi")
        return flatten_for_linking(documents, table)

    def sound_rows(self, table: TableSpec, period: Period) -> DataFrame:
        """Return the valid flattened rows for ``period``, with only the table's columns."""
        return self.flat(table, period).filter("sound").select(table.column_names)

    def strays(
        self, tables: Iterable[TableSpec], period: Period
    ) -> dict[str, DataFrame]:
        """Return the versions in ``period`` that match none of the tables' collections, keyed by shared dataset."""
        collections_by_dataset: dict[str, list[Collection]] = {}
        for table in tables:
            if table.collection.raw_json:
                collections_by_dataset.setdefault(table.collection.dataset, []).append(
                    table.collection
                )
        unmatched = {}
        for dataset, known in collections_by_dataset.items():
            df = self.dataset(known[0], period).filter(
                ~F.col("collection_name").isin([c.name for c in known])
            )
            versions = select_version_columns(
                df,
                "collection_name",
                "body",
                F.lit("unknown collection").alias("reason"),
            )
            unmatched[dataset] = distinct_versions(versions, "collection_name")
        return unmatched


class Extraction:
    """Thread-safe equivalent of ``Source.flat`` for multiple tables over the same period.

    Each referenced collection is read, converted and materialized once, then shared across tables. In a snapshot
    load, the same pass also produces that collection's own table.
    """

    def __init__(self, source: Source, tables: Sequence[TableSpec], period: Period):
        self._source = source
        self._tables = tables
        self._period = period
        self._followed = [
            (table, field) for table in tables for field in followed_references(table)
        ]
        self._locks = {field.points_to: threading.Lock() for _, field in self._followed}
        self._own = (
            {}
            if period.start
            else {t.collection: t for t in tables if self._serves_as_parent(t)}
        )
        self._stored: dict[Collection, tuple[DataFrame, TableSpec]] = {}

    def flat(self, table: TableSpec) -> DataFrame:
        if self._own.get(table.collection) is table:
            return self._parents(table.collection)[0].select(flat_columns(table))
        return flatten(
            self._source.changes(table, self._period), table, self.linked(table)
        )

    def linked(self, table: TableSpec) -> dict[str, DataFrame]:
        """Build lookups like ``Source.linked``, reusing the materialized collections."""
        return {
            field.name: linked_columns(*self._parents(field.points_to), table, field)
            for field in followed_references(table)
        }

    def sound_rows(self, table: TableSpec) -> DataFrame:
        return self.flat(table).filter("sound").select(table.column_names)

    def _serves_as_parent(self, table: TableSpec) -> bool:
        """Return whether the table can be reused as its collection's lookup table.

        It must already read every lookup field, since reading an extra field could make a row invalid.
        """
        lookup_fields = {
            column.field_name
            for column in linked_table(table.collection, self._tables).columns
        }
        table_fields = {column.field_name for column in table.columns}
        return (
            bool(lookup_fields)
            and lookup_fields <= table_fields
            and not followed_references(table)
        )

    def _parents(self, collection: Collection) -> tuple[DataFrame, TableSpec]:
        with self._locks[collection]:
            if collection not in self._stored:
                parent = linked_table(
                    collection, self._tables, self._own.get(collection)
                )
                id_dfs = [
                    referenced_ids(
                        self._source.changes(table, self._period),
                        table.collection,
                        field,
                    )
                    for table, field in self._followed
                    if field.points_to is collection and self._period.start
                ]
                self._stored[collection] = (
                    materialize(self._source.parents(parent, self._period.end, id_dfs)),
                    parent,
                )
        return self._stored[collection]
