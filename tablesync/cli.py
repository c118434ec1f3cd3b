"""Command-line interface: one subcommand per job, each of which prints a short report."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_if_legacy
from tablesync.functions.times import instant, utc_now
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import (
    ALL_TABLES,
    BACKUP,
    CONTENT,
    CORE,
    REQUESTS,
    UPLOAD,
)
from tablesync.plans import audits
from tablesync.plans.catch_up import CatchUp, catch_up_database
from tablesync.plans.database_repair import rebuild_database, rekey_database
from tablesync.plans.database_sync import (
    import_database,
    ingest_into_database,
    load_database,
    update_database,
)
from tablesync.plans.drift import purge_hard_deleted_rows, resync_ranges
from tablesync.plans.dumps import dump_collections, ingest_dumps
from tablesync.plans.ledger import (
    describe_runs,
    build_ledger_spec,
    read_last_run,
    read_ledger,
)
from tablesync.plans.migration import (
    Migration,
    full_migration,
    partial_migration,
    retry_quarantined,
)
from tablesync.plans.reconciliation import find_table_differences
from tablesync.plans.recovery import rebuild_from_archives
from tablesync.plans.repair import rebuild_tables, rekey
from tablesync.plans.safety_copies import SafetyCopy
from tablesync.plans.validation import count_rows, validate_group
from tablesync.queries.catalog import all_queries
from tablesync.runtime.frames import literal_rows
from tablesync.runtime.session import build_session
from tablesync.sources.documents import Source
from tablesync.sources.jdbc import URL_SETTING, Database, get_session_database
from tablesync.sources.warehouse import Warehouse
from tablesync.streaming.feeds import ChangeFeed
from tablesync.streaming.handover import hand_over_to_streaming
from tablesync.streaming.mirrors import mirror_table

Job = Callable[[SparkSession, Namespace], DataFrame | None]

GROUPS = {group.name: group for group in (CORE, REQUESTS)}
TABLES = {table.name: table for table in ALL_TABLES}
FLAGS = {
    "source": {"required": True, "help": "folder of exported collections"},
    "format": {
        "default": "parquet",
        "choices": ["parquet", "orc", "json"],
        "help": "of the exports",
    },
    "target": {"required": True, "help": "folder of the target tables"},
    "group": {"default": CORE.name, "choices": list(GROUPS), "help": "which tables"},
    "table": {"required": True, "choices": list(TABLES)},
    "start": {
        "required": True,
        "type": instant,
        "help": "ISO text or epoch milliseconds",
    },
    "current-until": {
        "type": instant,
        "help": "where the next catch-up begins; by default as the ledger says",
    },
    "end": {"type": instant, "help": "ISO text or epoch milliseconds; now if omitted"},
    "database": {
        "action": "store_true",
        "help": f"include the tables of the database at {URL_SETTING}",
    },
    "create-tables": {
        "action": "store_true",
        "help": "create the database's tables first",
    },
    "staging": {
        "action": "store_true",
        "help": "load the database's staging tables instead of its target tables",
    },
    "width": {
        "default": 10**11,
        "type": int,
        "help": "how many consecutive ids make a range",
    },
    "folder": {"required": True, "help": "folder of files to write or to read"},
    "collections": {"nargs": "+", "help": "all if omitted"},
    "every": {
        "help": "an interval such as '1 minute'; if omitted, stop once all that has arrived is applied"
    },
    "on-collision": {"default": "fail", "choices": ["fail", "merge"]},
    "safety-copy": {"default": "before-rebuild", "help": "name of the safety copy"},
    "keep-versions": {
        "default": 10,
        "type": int,
        "help": "how many of the latest versions must stay readable",
    },
    "name": {
        "required": True,
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one that `queries` lists",
    },
    "output": {
        "help": "new folder for the whole result as Parquet; if omitted, the first rows are shown"
    },
}
_MIGRATION_FLAGS = ("source", "format", "target", "group", "database")
_commands: dict[Job, Sequence[str]] = {}


def command(*flags: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name that accepts the given ``FLAGS``."""

    def register(job: Job) -> Job:
        _commands[job] = flags
        return job

    return register


@command("source", "format", "group", "end", "folder")
def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit the snapshot at --end before a load; write missing or malformed values and dangling references to --folder."""
    source = _source(spark, options)
    tables = GROUPS[options.group].tables
    checks = (audits.missing_values, audits.malformed_values, audits.audit_references)
    findings = {audit.__name__: audit(source, tables, options.end) for audit in checks}
    return count_rows(
        {
            name: _write_and_reload(df, f"{options.folder}/{name}")
            for name, df in findings.items()
        }
    )


@command(*_MIGRATION_FLAGS, "end", "create-tables")
def full(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the snapshot at --end into empty tables."""
    group = GROUPS[options.group]
    database = _get_optional_database(spark, options)
    migration = full_migration(
        _source(spark, options), _get_warehouse(spark, options), group, options.end
    )
    if database:
        load_database(
            migration.tables, group, database, create_tables=options.create_tables
        )
    return migration.summary()


@command(*_MIGRATION_FLAGS, "start", "end")
def partial(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the changes from --start until --end."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    database = _get_optional_database(spark, options)
    return _resume_migration(
        partial_migration(
            source, target, GROUPS[options.group], options.start, options.end
        ),
        database,
    )


@command(*_MIGRATION_FLAGS, "end")
def catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Resume from the ledger: merge, archive, record and validate."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    database = _get_optional_database(spark, options)
    return (
        CatchUp(source, target, GROUPS[options.group], options.end, database=database)
        .run()
        .summary()
    )


@command("source", "format", "target", "group", "end")
def take_over(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Incrementally sync the database based on its own ledger and rows, using --target as the workspace."""
    source = _source(spark, options)
    workspace = _get_warehouse(spark, options)
    migration = catch_up_database(
        source, _get_database(spark), workspace, GROUPS[options.group], options.end
    )
    return migration and migration.summary()


@command(*_MIGRATION_FLAGS)
def retry(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retry quarantined documents as of the ledger's last run."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    database = _get_optional_database(spark, options)
    group = GROUPS[options.group]
    end = read_last_run(target.tables(), group).end
    if end is None:
        raise SystemExit(f"the ledger of {group.name} records no run")
    return _resume_migration(retry_quarantined(source, target, group, end), database)


@command("source", "format", "folder", "target", "table", "every")
def mirror(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one table in sync with the change feed in --folder."""
    table = TABLES[options.table]
    target = _get_warehouse(spark, options)
    stream = ChangeFeed(spark, options.folder).stream(table)
    mirror_table(stream, table, target, _source(spark, options)).start(
        options.every
    ).awaitTermination()
    return _row_counts(target, [table])


@command("source", "format", "folder", "target", "group", "every")
def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Switch a migrated table group to streaming updates from the change feed in --folder."""
    group = GROUPS[options.group]
    target = _get_warehouse(spark, options)
    feed = ChangeFeed(spark, options.folder)
    streams = {table: feed.stream(table) for table in group.tables}
    hand_over_to_streaming(streams, group, target, _source(spark, options)).start(
        options.every
    ).awaitTermination()
    return _row_counts(target, group.tables)


@command("source", "format", "target", "end", "database")
def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare source and target counts at --end."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    database = _get_optional_database(spark, options)
    return validate_group(source, target, CORE, options.end, database)


@command("source", "format", "target", "table", "end", "folder")
def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare a table with the snapshot at --end and write the mismatched rows to --folder."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    table = TABLES[options.table]
    differences = find_table_differences(
        source, target.read(table.name), table, options.end
    )
    return (
        _write_and_reload(differences, options.folder)
        .groupBy("status", "differing_columns")
        .count()
        .orderBy(F.desc("count"))
    )


@command("target", "group")
def runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the ledger's latest runs."""
    return describe_runs(
        read_ledger(_get_warehouse(spark, options).tables(), GROUPS[options.group])
    ).orderBy(F.desc("id"))


@command("source", "format", "folder", "end", "collections")
def dump(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the snapshot at --end as CSV dumps."""
    return dump_collections(
        _source(spark, options),
        ALL_TABLES,
        options.end,
        options.folder,
        options.collections,
    )


@command("folder", "target", "group")
def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a folder of CSV dumps to the target."""
    target = _get_warehouse(spark, options)
    tables = GROUPS[options.group].tables
    ingest_dumps(options.folder, target, tables)
    return _row_counts(target, tables)


@command("folder", "group", "staging")
def ingest_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a folder of CSV dumps to the database."""
    tables = GROUPS[options.group].tables
    return _table_counts_to_df(
        spark,
        ingest_into_database(
            options.folder, _get_database(spark), tables, staging=options.staging
        ),
    )


@command("target", "group", "current-until")
def pull(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the database's tables and its ledger into an empty target."""
    target = _get_warehouse(spark, options)
    group = GROUPS[options.group]
    import_database(_get_database(spark), target, group, options.current_until)
    return _row_counts(target, group.tables)


@command("target", "group", "create-tables")
def push(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the target's tables into empty database tables."""
    target = _get_warehouse(spark, options)
    group = GROUPS[options.group]
    load_database(
        target.tables(),
        group,
        _get_database(spark),
        create_tables=options.create_tables,
    )
    return _row_counts(target, group.tables)


@command("target", "on-collision", "database")
def normalize_cids(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert legacy content keys, and all references to them, to canonical form."""
    rekey_args = (
        _get_warehouse(spark, options),
        CONTENT,
        ALL_TABLES,
        canonical_if_legacy,
        options.on_collision,
    )
    content_df = (
        rekey_database(_get_database(spark), *rekey_args)
        if options.database
        else rekey(*rekey_args)
    )
    return content_df.agg(
        F.count_if(F.col("cid") != F.col("old_key")).alias("rewritten"),
        F.count_if(F.col("merged_rows") > 1).alias("collisions"),
    )


@command("target", "safety-copy", "database")
def rebuild(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take a safety copy, then rebuild uploads and backups, enforcing unique and foreign key constraints."""
    target = _get_warehouse(spark, options)
    tables = [UPLOAD, BACKUP]
    if options.database:
        return count_rows(rebuild_database(_get_database(spark), target, tables))
    return count_rows(rebuild_tables(target, tables, safety_copy=options.safety_copy))


@command("source", "format", "target")
def purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete rows whose source documents were hard-deleted, cascading to dependent rows."""
    target = _get_warehouse(spark, options)
    existing_tables = [
        table for table in ALL_TABLES if table.name in target.tables().names()
    ]
    return _table_counts_to_df(
        spark,
        purge_hard_deleted_rows(
            _source(spark, options), target, existing_tables
        ).removed,
    )


@command("source", "format", "target", "table", "end", "width")
def resync(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reload the id ranges in which a table differs from the snapshot at --end, without checking key constraints."""
    source = _source(spark, options)
    target = _get_warehouse(spark, options)
    return resync_ranges(
        source, target, [TABLES[options.table]], options.end, options.width
    )


@command("folder", "target", "group", "database")
def recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild --target from the archives of the previous target in --folder, using its ledger or the database's."""
    old_target = Warehouse(spark, options.folder)
    target = _get_warehouse(spark, options)
    group = GROUPS[options.group]
    database = _get_optional_database(spark, options)
    ledger = (
        database.read(build_ledger_spec(group.ledger))
        if database
        else read_ledger(old_target.tables(), group)
    )
    rebuild_from_archives(
        ledger, old_target.root / "archives" / group.name, target, group
    )
    return _row_counts(target, group.tables)


@command("target", "safety-copy")
def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore tables from a safety copy."""
    SafetyCopy(_get_warehouse(spark, options), options.safety_copy).restore()


@command("target", "keep-versions")
def unused(spark: SparkSession, options: Namespace) -> None:
    """List target folders that no recent version references. Run only when no writes are in progress."""
    for path in _get_warehouse(spark, options).unused_folders(options.keep_versions):
        print(path)


@command()
def queries(spark: SparkSession, options: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command("name", "source", "output")
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query."""
    result = all_queries()[options.name](spark, options.source)
    return (
        count_rows({"written_rows": _write_and_reload(result, options.output)})
        if options.output
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablesync", description="Migrate document collections to tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, flags in _commands.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, end=utc_now())
        for flag in flags:
            subparser.add_argument(f"--{flag}", **FLAGS[flag])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    report = options.job(spark or build_session(), options)
    if report is not None:
        report.show(truncate=False)


def _resume_migration(migration: Migration, database: Database | None) -> DataFrame:
    if database:
        update_database(migration, database)
    return migration.summary()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _row_counts(target: Warehouse, tables: Sequence[TableSpec]) -> DataFrame:
    target_tables = target.tables()
    return count_rows(
        {table.name: target_tables.read(table.name, table.schema) for table in tables}
    )


def _table_counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return literal_rows(spark, counts.items(), "table_name string, rows bigint")


def _source(spark: SparkSession, options: Namespace) -> Source:
    return Source(spark, options.source, options.format)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.target)


def _get_database(spark: SparkSession) -> Database:
    if not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"set {URL_SETTING} to the JDBC address of the database")
    return get_session_database(spark)


def _get_optional_database(spark: SparkSession, options: Namespace) -> Database | None:
    return _get_database(spark) if options.database else None
