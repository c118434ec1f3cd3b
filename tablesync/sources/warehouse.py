"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder while reading it loses data. Data folders are
therefore immutable, and a versioned manifest lists the folders that make up each table. A commit creates
the next manifest: readers see all of a run's changes or none of them, and a failed run leaves only
unreferenced folders. Only one writer is supported at a time.

Tables are range-partitioned by key, with one range per folder. A batch rewrites only the affected ranges.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from tablesync.functions.ranges import range_index, compute_split_points
from tablesync.operators.key_filters import JoinPrefilter
from tablesync.runtime.folders import Location, total_size
from tablesync.runtime.frames import literal_rows, union_all
from tablesync.runtime.scratch import COMPRESSION_OPTIONS, scratch_scope
from tablesync.runtime.sizes import reads_little
from tablesync.runtime.threads import run_in_parallel

# A range that exceeds this many bytes is split into ranges of half this size.
RANGE_BYTES = 2**28
RANGE_BYTES_SETTING = "spark.tablesync.rangeBytes"
_FILE_BYTES = 2**24
_MIN_KEY = -(2**63)
# The manifest tracks completed writes, so _SUCCESS markers are redundant.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed during this transaction."""


@dataclass(frozen=True)
class StagedRows:
    """Rows written to storage, with one folder per partition label. Folders are relative to ``root``."""

    root: Location
    folders: Mapping[str, str]
    schema: StructType

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        root: Location,
        location: Location,
        label: Column | None = None,
        *,
        compact: bool = True,
    ) -> StagedRows:
        """Write to a new ``location`` under ``root`` in a single pass, partitioning by ``label`` if given."""
        relative_path = location.path.removeprefix((root / "").path)
        options = _WRITE_OPTIONS | (COMPRESSION_OPTIONS if compact else {})
        if label is None:
            rows.write.options(**options).parquet(location.path)
            return cls(root, {"": relative_path}, rows.schema)
        rows.withColumn("part", label).write.options(**options).partitionBy(
            "part"
        ).parquet(location.path)
        folders = {
            part.removeprefix("part="): f"{relative_path}/{part}"
            for part in location.names("part=*")
        }
        return cls(root, folders, rows.schema)

    def only(self, *labels: str) -> StagedRows:
        return replace(
            self,
            folders={
                label: path for label, path in self.folders.items() if label in labels
            },
        )

    def select(self, columns: Sequence[str]) -> StagedRows:
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def read(self) -> DataFrame:
        return _read_folders(self.root, list(self.folders.values()), self.schema)


class KeyRange(NamedTuple):
    """The folders holding keys from ``start`` up to the next range's start. The first range has no lower bound."""

    start: int
    folders: list[str]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and its range partitions on the ``key`` column. String keys are partitioned by hash."""

    schema: StructType
    key: str
    ranges: list[KeyRange]

    def position(self) -> Column:
        key_type = self.schema[self.key].dataType
        value = F.col(self.key).cast(key_type)
        if isinstance(key_type, TimestampType):
            return F.unix_micros(value)
        return (
            value.cast("bigint")
            if isinstance(key_type, IntegralType)
            else F.xxhash64(value)
        )

    def shares(self, keys: DataFrame) -> dict[int, float]:
        """Map each matching range's index to its fraction of ``keys``. A single-range table needs no Spark job."""
        if len(self.ranges) == 1:
            return {0: 1.0}
        index = range_index(self.position(), [start for start, _ in self.ranges[1:]])
        counts = dict(keys.toDF(self.key).groupBy(index).count().collect())
        total = sum(counts.values())
        return {index: count / total for index, count in counts.items()}

    def folders(self, indexes: Sequence[int] | None = None) -> list[str]:
        selected_ranges = (
            self.ranges
            if indexes is None
            else [self.ranges[index] for index in indexes]
        )
        return [folder for _, folders in selected_ranges for folder in folders]


class WarehouseSnapshot:
    """The tables in one manifest, plus ``marks``: numeric metadata that jobs commit along with them."""

    def __init__(self, root: Location, manifest: dict):
        self.root = root
        self.marks: dict[str, int] = manifest["marks"]
        self._layouts = {
            name: TableLayout(
                StructType.fromJson(entry["schema"]),
                entry["key"],
                [KeyRange(*part) for part in entry["ranges"]],
            )
            for name, entry in manifest["tables"].items()
        }

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def names(self) -> list[str]:
        return sorted(self._layouts)

    def folders(self) -> list[str]:
        """Return every folder referenced by a table."""
        return [
            folder for layout in self._layouts.values() for folder in layout.folders()
        ]

    def has_files(self, name: str) -> bool:
        return name in self._layouts and bool(self._layouts[name].folders())

    def consists_of(self, name: str, rows: StagedRows) -> bool:
        """Return whether the table consists of exactly the folders in ``rows``."""
        return set(self._layouts[name].folders()) == set(rows.folders.values())

    def read(
        self, name: str, schema: str | None = None, *, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ranges that may contain the keys in the single-column DataFrame ``near``.

        If the table does not exist and ``schema`` is given, return an empty DataFrame.
        """
        if name not in self._layouts:
            if schema is None:
                raise KeyError(f"no table {name} in {self.root.path}")
            return literal_rows(self.spark, [], schema)
        layout = self._layouts[name]
        return _read_folders(
            self.root,
            layout.folders(None if near is None else list(layout.shares(near))),
            layout.schema,
        )

    def split(self, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a table into two DataFrames: the ranges that may contain any of ``keys``, and the rest."""
        layout = self._layouts[name]
        matched = layout.shares(keys)
        unmatched = [
            index for index in range(len(layout.ranges)) if index not in matched
        ]
        return tuple(
            _read_folders(self.root, layout.folders(list(indexes)), layout.schema)
            for indexes in (matched, unmatched)
        )


class Transaction(WarehouseSnapshot):
    """Uncommitted changes, visible to this transaction's reads. Threads may modify different tables concurrently."""

    def __init__(self, root: Location, manifest: dict):
        super().__init__(root, manifest)
        self.folder = (root / "data").new_folder("run")

    def write(
        self, name: str, rows: DataFrame, label: Column | None = None
    ) -> StagedRows:
        """Stage rows without adding them to a table. Staged partitions can later become tables without a copy.

        A table's initial write and range split use the session's codec. Later writes use ``COMPRESSION_OPTIONS``.
        """
        location = self.folder / f"{name}-{uuid.uuid4().hex}"
        return StagedRows.write(
            rows, self.root, location, label, compact=self.has_files(name)
        )

    def adopt(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self.replace(
            name,
            StagedRows(
                self.root,
                {"": Location(self.spark, path).uri()},
                StructType.fromDDL(schema),
            ),
        )

    def replace(self, name: str, rows: DataFrame | StagedRows) -> None:
        """Create or replace a table as one range keyed on its first column. The next batch splits it if oversized."""
        staged = self._stored(name, rows)
        full_range = KeyRange(_MIN_KEY, list(staged.folders.values()))
        self._layouts[name] = TableLayout(
            staged.schema, staged.schema.names[0], [full_range]
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_in_parallel(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(
        self,
        name: str,
        rows: DataFrame | StagedRows,
        *,
        removing: StagedRows | None = None,
        ranged_by: str | None = None,
    ) -> None:
        """Delete existing rows that match ``removing`` on all of its columns, then append ``rows``.

        ``removing`` must include the table's key. For a new table, the key is ``ranged_by`` or else the first column.
        """
        staged = self._stored(name, rows)
        layout = self._layouts.setdefault(
            name,
            TableLayout(
                staged.schema, ranged_by or staged.schema.names[0], _empty_ranges()
            ),
        )
        if (expected := _column_types(layout.schema)) != (
            actual := _column_types(staged.schema)
        ):
            raise ValueError(f"table {name} has the columns {expected}, not {actual}")
        deletes_df = (
            removing.read()
            if removing and removing.folders and layout.folders()
            else None
        )
        if staged.folders or deletes_df is not None:
            with scratch_scope():
                self._layouts[name] = replace(
                    layout,
                    ranges=self._rewrite(name, layout, staged, deletes_df)
                    or _empty_ranges(),
                )

    def update(
        self, name: str, rows: DataFrame | StagedRows, key_columns: Sequence[str]
    ) -> None:
        """Upsert ``rows``, replacing any existing rows that match on ``key_columns``."""
        staged = self._stored(name, rows)
        self.append(name, staged, removing=staged.select(key_columns))

    def forget(self, *names: str) -> None:
        """Drop tables from the next version. Their files are retained for readers of earlier versions."""
        for name in names:
            self._layouts.pop(name, None)

    def snapshot(self) -> WarehouseSnapshot:
        """Return a snapshot of the current tables, isolated from later changes."""
        return WarehouseSnapshot(self.root, self.manifest())

    def manifest(self) -> dict:
        tables = {
            name: vars(layout) | {"schema": layout.schema.jsonValue()}
            for name, layout in self._layouts.items()
        }
        return {"tables": tables, "marks": self.marks}

    def _stored(self, name: str, rows: DataFrame | StagedRows) -> StagedRows:
        return rows if isinstance(rows, StagedRows) else self.write(name, rows)

    def _rewrite(
        self,
        name: str,
        layout: TableLayout,
        staged: StagedRows,
        deletes_df: DataFrame | None,
    ) -> list[KeyRange]:
        """Rewrite the affected ranges, splitting any that are oversized, and return all of the table's ranges."""
        max_bytes = int(self.spark.conf.get(RANGE_BYTES_SETTING, str(RANGE_BYTES)))
        staged_bytes = self._size(list(staged.folders.values()))
        if not layout.folders() and staged_bytes <= max_bytes:
            return [KeyRange(_MIN_KEY, list(staged.folders.values()))]

        inserts_df = staged.read()
        affected = layout.shares(
            union_all(
                df.select(layout.key)
                for df in (inserts_df, deletes_df)
                if df is not None
            )
        )
        existing_df = _read_folders(
            self.root, layout.folders(list(affected)), layout.schema
        )
        if deletes_df is not None:
            existing_df = _exclude_rows(existing_df, deletes_df)
        merged_df = existing_df.unionByName(inserts_df)
        position = layout.position()

        starts = [_MIN_KEY, *(start for start, _ in layout.ranges[1:])]
        sizes = {
            index: self._size(layout.folders([index])) + fraction * staged_bytes
            for index, fraction in affected.items()
        }
        bounds = {starts[index] for index in affected}
        if oversized := [index for index, size in sizes.items() if size > max_bytes]:
            num_splits = math.ceil(
                2 * sum(sizes[index] for index in oversized) / max_bytes
            )
            bounds.update(
                compute_split_points(
                    merged_df.filter(range_index(position, starts[1:]).isin(oversized)),
                    position,
                    num_splits,
                )
            )
        bounds = sorted(bounds)

        if bounds[1:]:
            label = range_index(position, bounds[1:])
            written = self.write(name, merged_df.repartition(label), label)
        else:
            written = self.write(
                name, merged_df.coalesce(1 + int(sum(sizes.values()) // _FILE_BYTES))
            )
        unchanged = [
            key_range
            for index, key_range in enumerate(layout.ranges)
            if index not in affected
        ]
        ranges = sorted(
            [
                *unchanged,
                *(
                    KeyRange(bounds[int(n or 0)], [folder])
                    for n, folder in written.folders.items()
                ),
            ]
        )
        return [first._replace(start=_MIN_KEY) for first in ranges[:1]] + ranges[1:]

    def _size(self, folders: Sequence[str]) -> int:
        return total_size(
            self.spark, (_resolve_folder(self.root, folder).path for folder in folders)
        )


class Warehouse:
    """The migration target. Committed folders are never deleted, so earlier versions remain readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._seen = 0

    def version(self) -> int:
        """Return the latest committed version. Manifests are numbered without gaps, allowing an exponential search."""
        version, step = self._seen, 1
        while step:
            found = self._manifest_file(version + step).exists()
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._seen = version
        return version

    def tables(self, version: int | None = None) -> WarehouseSnapshot:
        """Return a consistent snapshot of all tables at ``version``, which defaults to the latest."""
        return WarehouseSnapshot(
            self.root, self._manifest(self.version() if version is None else version)
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.tables().read(name, schema)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the given tables in a single transaction."""
        with self.transaction() as txn:
            txn.replace_all(tables)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data and staging folders not referenced by the last ``keep_versions`` versions, for cleanup.

        Call this only when no job is writing, since a run's folders appear unused until it commits.
        """
        if keep_versions < 1:
            raise ValueError("the latest version is always needed")
        latest = self.version()
        versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced = {
            folder for version in versions for folder in self.tables(version).folders()
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def list_dir(folder: str) -> list[str]:
            return [f"{folder}/{name}" for name in (self.root / folder).names()]

        outputs = [output for run in list_dir("data") for output in list_dir(run)]
        parts = [
            part
            for output in outputs
            for part in (list_dir(output) if output in referenced_parents else [output])
        ]
        return [
            (self.root / folder).path
            for folder in parts + list_dir("staging")
            if folder not in referenced
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or rolls back if it raises."""
        version = self.version()
        txn = Transaction(self.root, self._manifest(version))
        try:
            yield txn
        except Exception:
            txn.folder.remove()
            raise
        try:
            self._manifest_file(version + 1).create_text(json.dumps(txn.manifest()))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.path} moved past version {version}"
            ) from error

    def _manifest_file(self, version: int) -> Location:
        return self.root / "versions" / f"{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self._manifest_file(version).read_text())
            if version
            else {"tables": {}, "marks": {}}
        )


def _exclude_rows(rows: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``deletes_df`` on all of its columns, shuffling only candidate matches."""
    keys = deletes_df.select(F.struct("*").alias("_gone"))
    join_condition = F.struct(*deletes_df.columns) == F.col("_gone")
    if reads_little(deletes_df):
        return rows.join(F.broadcast(keys), join_condition, "anti")
    candidates_df, unmatched_df = JoinPrefilter(deletes_df).split(rows)
    return unmatched_df.union(candidates_df.join(keys, join_condition, "anti"))


def _empty_ranges() -> list[KeyRange]:
    return [KeyRange(_MIN_KEY, [])]


def _read_folders(
    root: Location, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return literal_rows(root.spark, [], schema)
    return root.spark.read.schema(schema).parquet(
        *(_resolve_folder(root, folder).path for folder in folders)
    )


def _resolve_folder(root: Location, folder: str) -> Location:
    """Resolve a folder's location. External folders are stored as URIs; all others are relative to ``root``."""
    return Location(root.spark, folder) if ":/" in folder else root / folder


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
