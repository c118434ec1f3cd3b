"""Streaming jobs that route each document version to a single destination, exactly once.

Logs are range-partitioned by change time, so a micro-batch reads and rewrites only the time ranges it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import json_paths
from tablesync.model.spec import ColumnSpec, ForeignKey, TableSpec
from tablesync.operators.mapping import flatten
from tablesync.operators.screening import ACCEPTED, INVALID, ORPHAN, reject_orphans
from tablesync.operators.versions import (
    VERSION,
    select_version_columns,
    distinct_versions,
    every_row,
)
from tablesync.plans.quarantine import quarantine
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import materialize
from tablesync.runtime.threads import run_in_parallel
from tablesync.sources.documents import filter_by_collection
from tablesync.sources.warehouse import Transaction, Warehouse
from tablesync.streaming.runner import StreamJob
from tablesync.streaming.versioning import log_schema, validate_versions

UNKNOWN_COLLECTION = "unknown_collection"
UNREADABLE = "unreadable"
DEAD_LETTER_ROUTES = (UNKNOWN_COLLECTION, UNREADABLE, INVALID)
DEAD_LETTERS = "dead_letters"
DEAD_LETTER_SCHEMA = "collection_name string, doc_id bigint, changed_at timestamp, route string, reason string, body string"
_ROUTED = "routed_versions"
_ROUTED_SCHEMA = "collection_name string, doc_id bigint, changed_at timestamp"


def log_name(table: TableSpec) -> str:
    """Return the name of the log table that stores every valid version of a table's documents."""
    return f"{table.name}_log"


def waiting_name(table: TableSpec) -> str:
    return f"{table.name}_waiting"


def route_documents(
    stream: DataFrame, tables: Sequence[TableSpec], target: Warehouse
) -> StreamJob:
    """Split one stream of raw JSON documents into a typed log per table and a dead-letter table."""
    dedup_key = ["collection_name", "id", "_ts"]

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.dropDuplicates(dedup_key))
        already_routed = txn.read(
            _ROUTED, _ROUTED_SCHEMA, near=incoming.select("_ts")
        ).toDF(*dedup_key)
        new_versions = materialize(
            incoming.join(already_routed, dedup_key, "left_anti")
        )
        routed = txn.write(
            _ROUTED, _with_routes(new_versions, tables), label=F.col("route")
        )
        logs = {
            log_name(table): routed.only(table.name).select(
                [*VERSION, *table.column_names]
            )
            for table in tables
        }
        logs[DEAD_LETTERS] = routed.only(*DEAD_LETTER_ROUTES).select(
            ["collection_name", *VERSION, "route", "reason", "body"]
        )
        logs[_ROUTED] = routed.select(["collection_name", *VERSION])
        run_in_parallel(
            txn.spark,
            *(
                partial(txn.append, *log, ranged_by="changed_at")
                for log in logs.items()
            ),
        )

    return StreamJob("route_documents", stream, target, process_batch)


def _with_routes(documents: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    unmatched = documents.filter(
        ~F.col("collection_name").isin([table.collection.name for table in tables])
    )
    dead_letter_columns = [
        F.lit(UNKNOWN_COLLECTION).alias("route"),
        F.lit("unknown collection").alias("reason"),
    ]
    routed = [
        select_version_columns(
            unmatched, "collection_name", "body", *dead_letter_columns
        )
    ]
    raw_body_spec = ColumnSpec("received", rule=lambda document: document["body"])
    for table in tables:
        flattened = flatten(
            filter_by_collection(documents, table.collection),
            table.with_columns(raw_body_spec),
            keep=every_row,
        )
        # Only the few bodies that fail validation are re-parsed, to distinguish malformed JSON from invalid fields.
        is_malformed = json_paths.members(
            json_paths.parse_body(F.col("received"))
        ).isNull()
        route = (
            F.when(F.col("sound"), table.name)
            .when(is_malformed, UNREADABLE)
            .otherwise(INVALID)
        )
        detail_columns = {
            "collection_name": F.lit(table.collection.name),
            "reason": F.when(
                F.col("route") == UNREADABLE, "not one JSON object"
            ).otherwise(F.col("reason")),
            "body": F.when(~F.col("sound"), F.col("received")),
        }
        routed.append(flattened.withColumn("route", route).withColumns(detail_columns))
    return union_all(routed)


def release_after_parents(
    child_stream: DataFrame,
    parent_stream: DataFrame,
    table: TableSpec,
    foreign_key: ForeignKey,
    target: Warehouse,
) -> StreamJob:
    """Log each valid version of a child table once any version of its parent has arrived.

    Until then it is buffered in a table, with no timeout. Either stream may be ahead of the other.
    """
    arrivals_table = f"{foreign_key.parent.name}_arrivals"
    columns = [*VERSION, *table.column_names]

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        txn.update(
            arrivals_table, batch.select("parent_id").dropna().distinct(), ["parent_id"]
        )

        incoming = validate_versions(
            table,
            filter_by_collection(
                batch.filter(F.col("parent_id").isNull()), table.collection
            ),
        )
        already_logged = txn.read(
            log_name(table), log_schema(table), near=incoming.select("changed_at")
        )
        pending = txn.read(waiting_name(table), log_schema(table))
        unblocked = pending.join(
            batch.select("parent_id"),
            F.col(foreign_key.column) == F.col("parent_id"),
            "left_semi",
        )
        new_versions = incoming.join(already_logged, list(VERSION), "left_anti")
        candidates = materialize(
            distinct_versions(
                union_all(
                    [new_versions, unblocked.withColumn("outcome", F.lit(ACCEPTED))]
                )
            )
        )
        validated = reject_orphans(
            candidates,
            {
                foreign_key.column: txn.read(
                    arrivals_table, near=candidates.select(foreign_key.column)
                )
            },
        )
        staged = txn.write(log_name(table), validated, label=F.col("outcome"))
        orphans, accepted = (
            staged.only(outcome).select(columns) for outcome in (ORPHAN, ACCEPTED)
        )
        run_in_parallel(
            txn.spark,
            lambda: quarantine(txn, table, staged.only(INVALID), INVALID),
            lambda: txn.append(log_name(table), accepted, ranged_by="changed_at"),
            lambda: txn.append(
                waiting_name(table), orphans, removing=staged.select(VERSION)
            ),
        )

    combined_stream = union_all(
        [child_stream, parent_stream.select(F.col("id").alias("parent_id"))]
    )
    return StreamJob(f"release_{table.name}", combined_stream, target, process_batch)
