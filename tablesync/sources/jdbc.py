"""JDBC target: parallel bulk loads, applied with set-based SQL statements.

Spark commits each partition of a JDBC write independently, and a retried task resends its rows. Executors
therefore write only to a per-call staging table, which is deduplicated before it is applied to the target.
If the database stores timestamps without a time zone, run the JVMs in UTC.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync.model.spec import TableSpec
from tablesync.operators.constraints import ConstraintError
from tablesync.runtime.scratch import is_local_mode
from tablesync.runtime.threads import run_in_parallel
from tablesync.sources.dialects import DERBY, Dialect, literal, quote

URL_SETTING = "spark.tablesync.jdbc.url"
CONNECTIONS_SETTING = "spark.tablesync.jdbc.connections"
BATCH_ROWS_SETTING = "spark.tablesync.jdbc.batchRows"
# Prefix for connection properties such as user, password or sslmode.
PROPERTY_SETTINGS = "spark.tablesync.jdbc.property."
CONNECT_WAITS = (0.1, 0.4, 1.6, 6.4, 25.6)
# SQLSTATE class for connection errors.
_UNREACHABLE = "08"
# Key types that support range partitioning, mapped to parsers for the strings the database returns.
_BOUND_TYPES = {"int": int, "bigint": int, "string": str}
_ARRIVAL = '"arrival"'


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` is the number of concurrent tasks or statements per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @property
    def dialect(self) -> Dialect:
        return DERBY if self.url.startswith("jdbc:derby:") else Dialect()

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns its row count. Commit on success, else roll back."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, name: str) -> bool:
        with closing(self._connect()) as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return their row counts."""
        with self.transaction() as execute_sql:
            return [execute_sql(statement) for statement in statements]

    def create_table(self, table: TableSpec, *, check_labels: bool = True) -> None:
        """Create a table with its column types, primary key, defaults, and NOT NULL and enum constraints."""
        self.execute(self.dialect.create_table(table, check_labels=check_labels))

    def copy_tables(self, names: Mapping[TableSpec, str]) -> None:
        """Atomically copy tables, unchanged, to new tables with the given names."""
        steps = [
            (self.dialect.create_like(t, name), self.dialect.insert(t, name, t.name))
            for t, name in names.items()
        ]
        self.execute(*(statement for pair in steps for statement in pair))

    def add_constraints(self, tables: Sequence[TableSpec]) -> None:
        """Atomically add missing unique and foreign keys, skipping foreign keys whose parent table does not exist."""
        self.execute(*self._missing_constraints(tables))

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table in evenly sized key ranges. Filters and projections are pushed down to the database."""
        properties = self._properties() | {"fetchsize": str(self.batch_rows)}
        predicates = self._key_ranges(table, table.name)
        df = self.spark.read.jdbc(
            self.url, quote(table.name), predicates=predicates, properties=properties
        )
        return df.select(table.column_names)

    def count(self, table: TableSpec) -> int:
        return self._number("COUNT(*)", table.name)

    def append(self, table: TableSpec, rows: DataFrame) -> int:
        """Insert all rows exactly once and return the row count. If any row is rejected, none are inserted.

        Key ranges are inserted from staging in parallel and committed only after all of them succeed.
        """
        with self._staged(
            table.with_merge(key=(table.primary_key,)), rows
        ) as staging, ExitStack() as transactions:
            insert_sql = self.dialect.insert(table, table.name, staging)
            insert_tasks = [
                partial(
                    transactions.enter_context(self.transaction()),
                    f"{insert_sql} WHERE {predicate}",
                )
                for predicate in self._key_ranges(table, staging)
            ]
            return sum(run_in_parallel(self.spark, *insert_tasks))

    def merge(
        self,
        batches: Mapping[TableSpec, DataFrame],
        *,
        delete_keys: Mapping[TableSpec, DataFrame] | None = None,
        constrained_tables: Sequence[TableSpec] = (),
    ) -> dict[str, int]:
        """Upsert batches that are unique on their merge keys and return the upserted row count per table.

        The same transaction then deletes rows by the primary keys in ``delete_keys``, child tables first, and adds
        any missing constraints to ``constrained_tables``.
        """
        merges, deletes = {}, []
        with ExitStack() as cleanup:
            for table in sorted(batches, key=lambda table: table.depth):
                staging = cleanup.enter_context(self._staged(table, batches[table]))
                merges[table.name] = self.dialect.merge(table, staging)
            for table in sorted(delete_keys or {}, key=lambda table: -table.depth):
                staged_keys = cleanup.enter_context(
                    self._staged(table.only(table.primary_key), delete_keys[table])
                )
                deletes.append(self.dialect.delete(table, staged_keys))
            constraints = self._missing_constraints(constrained_tables)
            with self.transaction() as execute_sql:
                row_counts = {
                    name: sum(map(execute_sql, statements))
                    for name, statements in merges.items()
                }
                for statement in deletes + constraints:
                    execute_sql(statement)
        return row_counts

    @contextmanager
    def _staged(self, table: TableSpec, rows: DataFrame) -> Iterator[str]:
        """Yield the name of a deduplicated, keyed staging table without foreign keys. Always drop it on exit."""
        staging = f"{table.name}_imported_{uuid.uuid4().hex[:12]}"
        self.execute(self.dialect.create_like(table, staging))
        try:
            row_count = self._land(rows.select(table.column_names), staging)
            if self._number("COUNT(*)", staging) > row_count:
                key = ", ".join(self.dialect.key_terms(table, [table.primary_key]))
                first_per_key_sql = (
                    f"SELECT MIN({_ARRIVAL}) FROM {quote(staging)} GROUP BY {key}"
                )
                self.execute(
                    f"ALTER TABLE {quote(staging)} ADD COLUMN {_ARRIVAL} BIGINT GENERATED ALWAYS AS IDENTITY",
                    f"DELETE FROM {quote(staging)} WHERE {_ARRIVAL} NOT IN ({first_per_key_sql})",
                )
                if (key_count := self._number("COUNT(*)", staging)) != row_count:
                    raise ConstraintError(
                        f"{row_count} rows for {table.name} hold only {key_count} primary keys"
                    )
            self.execute(*self.dialect.staging_keys(table, staging))
            yield staging
        finally:
            self.execute(f"DROP TABLE {quote(staging)}")

    def _land(self, rows: DataFrame, staging: str) -> int:
        """Write rows to staging with at-least-once semantics and return the row count observed by Spark."""
        metrics = Observation()
        # Repartition rather than coalesce, so the connection limit does not reduce upstream parallelism.
        partitioned_df = rows.repartition(self.connections, rows.columns[0]).observe(
            metrics, F.count("*").alias("rows")
        )
        writer = (
            partitioned_df.sortWithinPartitions(rows.columns[0])
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(
            **self._options(quote(staging)), batchsize=self.batch_rows
        ).save()
        return metrics.get["rows"]

    def _key_ranges(self, table: TableSpec, name: str) -> list[str]:
        """Build predicates that partition table ``name`` evenly across connections, regardless of key distribution.

        Bounds are found by keyset pagination, so the key's index is scanned only once. Every row matches
        exactly one predicate, including rows inserted later.
        """
        key = quote(table.primary_key)
        parse_bound = _BOUND_TYPES.get(table.columns[0].sql_type)
        range_size = math.ceil(self._number("COUNT(*)", name) / self.connections)
        predicates, remaining = [], "1 = 1"
        with closing(self._connect()) as connection:
            query = connection.createStatement().executeQuery
            while parse_bound and range_size and len(predicates) + 1 < self.connections:
                (last_key,) = _fetch_column(
                    query(self.dialect.nth_key(table, name, remaining, range_size)), 1
                ) or [None]
                if last_key is None:
                    break
                bound = literal(parse_bound(last_key))
                predicates.append(f"{remaining} AND {key} <= {bound}")
                remaining = f"{key} > {bound}"
        return [*predicates, f"({remaining} OR {key} IS NULL)"]

    def _missing_constraints(self, tables: Sequence[TableSpec]) -> list[str]:
        statements = []
        for table in tables:
            with closing(self._connect()) as connection:
                metadata, table_ref = connection.getMetaData(), (
                    None,
                    connection.getSchema(),
                    table.name,
                )
                indexes = _fetch_column(
                    metadata.getIndexInfo(*table_ref, True, True), "INDEX_NAME"
                )
                fk_columns = _fetch_column(
                    metadata.getImportedKeys(*table_ref), "FKCOLUMN_NAME"
                )
            if (
                table.has_natural_key
                and (index := f"{table.name}_merge_key") not in indexes
            ):
                statements.append(self.dialect.unique_key(table, index))
            statements += [
                self.dialect.foreign_key(table, fk, f"{table.name}_{fk.column}_fkey")
                for fk in table.foreign_keys
                if fk.column not in fk_columns and self.has_table(fk.parent.name)
            ]
        return statements

    def _connect(self):
        """Open a JDBC connection, retrying with exponential backoff if the database is unreachable."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        for delay in (*CONNECT_WAITS, None):
            try:
                return java.sql.DriverManager.getConnection(self.url, properties)
            except Py4JJavaError as error:
                if delay is None or not (
                    error.java_exception.getSQLState() or ""
                ).startswith(_UNREACHABLE):
                    raise
                time.sleep(delay)

    def _number(self, aggregate: str, name: str) -> int:
        """Evaluate an integer aggregate over a table, returning 0 for NULL."""
        with closing(self._connect()) as connection:
            (value,) = _fetch_column(
                connection.createStatement().executeQuery(
                    f"SELECT {aggregate} FROM {quote(name)}"
                ),
                1,
            )
        return int(value or 0)

    def _properties(self) -> dict[str, str]:
        """Return the connection properties. PostgreSQL accepts strings for enum columns only if sent untyped."""
        defaults = (
            {"stringtype": "unspecified"}
            if self.url.startswith("jdbc:postgresql:")
            else {}
        )
        return {**defaults, **self.properties}

    def _options(self, relation: str) -> dict[str, str]:
        return self._properties() | {"url": self.url, "dbtable": relation}


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured under ``spark.tablesync.jdbc``, or a new embedded one if no URL is set."""
    settings = spark.conf.getAll
    property_settings = {
        name: value
        for name, value in settings.items()
        if name.startswith(PROPERTY_SETTINGS)
    }
    return Database(
        spark,
        settings.get(URL_SETTING)
        or create_embedded_database(spark, uuid.uuid4().hex).url,
        {
            name.removeprefix(PROPERTY_SETTINGS): value
            for name, value in property_settings.items()
        },
        int(settings.get(CONNECTIONS_SETTING, Database.connections)),
        int(settings.get(BATCH_ROWS_SETTING, Database.batch_rows)),
    )


def create_embedded_database(spark: SparkSession, name: str) -> Database:
    """Create an in-memory Derby database for a local session. It opens no ports and writes no files."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, f"jdbc:derby:memory:{name};create=true")


def _fetch_column(result_set, column: str | int) -> list[str | None]:
    """Fetch one column of a small JDBC result set as strings."""
    return [result_set.getString(column) for _ in iter(result_set.next, False)]
