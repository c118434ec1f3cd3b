"""SQL equivalents of the queries in ``relational``."""

from tablesync.queries import migrations_sql
from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, NOV

RELATIONAL_BULK_APPEND = f"SELECT {sql.column_list('pin')} FROM {sql.sound('pin', DEC)}"

RELATIONAL_TABLE_SCAN = f"""
SELECT id, user_id, content_cid, updated_at, deleted_at FROM stored_upload
WHERE starts_with(content_cid, 'Qm') AND updated_at < {NOV}
"""

RELATIONAL_STAGED_MERGE = f"""
SELECT {sql.column_list("content")}
FROM {sql.merge_batch("content", "stored_content", sql.deduplicate("content", sql.sound("content", DEC, NOV)))}
"""

RELATIONAL_MIGRATION = f"SELECT table_name, row_key, updated_at FROM ({migrations_sql.PARTIAL_MIGRATION_CORE})"


def _rekeyed_table_sql(table: str, column: str) -> str:
    return f"(SELECT * REPLACE (new_cid AS {column}), {column} AS old_cid FROM {sql.with_new_cid(table, column)})"


_REPAIR_CTES = f"""
WITH repaired_user AS (FROM stored_user), repaired_auth_key AS (FROM stored_auth_key),
repaired_pin_location AS (FROM stored_pin_location), repaired_pin AS {_rekeyed_table_sql("stored_pin", "content_cid")},
repaired_content AS MATERIALIZED
    {sql.first_per_key(_rekeyed_table_sql("stored_content", "cid"), "cid", "updated_at DESC, old_cid")},
kept AS MATERIALIZED (
    SELECT *, min(id) OVER (PARTITION BY user_id, source_cid) AS survivor
    FROM {_rekeyed_table_sql("stored_upload", "content_cid")}
    WHERE user_id IN (SELECT id FROM stored_user) AND content_cid IN (SELECT cid FROM repaired_content)
        AND (auth_key_id IS NULL OR auth_key_id IN (SELECT id FROM stored_auth_key))),
repaired_absorbed AS (SELECT id AS absorbed, survivor FROM kept),
repaired_upload AS (
    SELECT k.* REPLACE (n.name AS name, n.updated_at AS updated_at, n.deleted_at AS deleted_at)
    FROM kept k JOIN {sql.first_per_key("kept", "survivor", "updated_at DESC, id")} n ON n.survivor = k.id),
repointed AS (
    SELECT b.* REPLACE (survivor AS upload_id) FROM stored_backup b JOIN repaired_absorbed ON upload_id = absorbed),
repaired_backup AS {sql.first_per_key("repointed", "url", "id")}
"""

RELATIONAL_REPAIR = f"""
{_REPAIR_CTES}
SELECT table_name, row_key, dag_size, user_id, auth_key_id, content_cid, source_cid, name, upload_id, url,
    inserted_at, updated_at, deleted_at
FROM ({sql.union(sql.with_row_key(table, f"repaired_{table}") for table in ("content", "pin", "upload", "backup"))})
"""

_JAN = sql.midnight("2022-01-01")
_RUNS = (
    ("first", DEC, sql.RESUME_FROM, "repaired"),
    ("second", _JAN, f"greatest({sql.RESUME_FROM}, {DEC})", "first"),
)


def _run_report_sql(run_name: str, end: str, start: str, table: str) -> str:
    run_id_offset = (
        f"1 + ({sql.RESUME_FROM} < {DEC})::INT" if run_name == "second" else "1"
    )
    count_exprs = (
        sql.count_where(f"action = '{action}'") + f" AS {action}_rows"
        for action in ("inserted", "updated", "skipped")
    )
    return f"""
        SELECT (SELECT coalesce(max(id), 0) FROM migration_tracker) + {run_id_offset} AS run_id, '{table}' AS table_name,
            {start} AS dump_started_at, {end} AS dump_ended_at, {", ".join(count_exprs)}, count(*) AS target_rows
        FROM {run_name}_{table}"""


RELATIONAL_CATCH_UP = f"""
{_REPAIR_CTES}, {", ".join(sql.build_run_ctes(run_name, sql.CORE_TABLES, *run_args) for run_name, *run_args in _RUNS)}
SELECT * FROM ({sql.union(_run_report_sql(*run[:3], table) for run in _RUNS for table in sql.CORE_TABLES)})
WHERE dump_started_at < dump_ended_at
"""


def _ingested_rows_sql(table: str, target_table: str, *window_bounds: str) -> str:
    valid_rows = sql.sound(table, *window_bounds)
    return sql.with_row_key(
        table,
        sql.deduplicate(table, valid_rows) if table == "content" else valid_rows,
        target_table,
    )


RELATIONAL_CSV_INGEST = f"""
SELECT table_name, row_key, name, picture, email, issuer, github, public_address, secret, user_id, dag_size, peer_id,
    peer_name, region, status, content_cid, pin_location_id, auth_key_id, source_cid, type, upload_id, url, attempts,
    pin_id, inserted_at, updated_at, deleted_at
FROM ({sql.union(_ingested_rows_sql(table, table, NOV) for table in sql.ALL_TABLES)}
    UNION ALL BY NAME {sql.union(_ingested_rows_sql(table, f"{table}_imported", DEC, NOV) for table in sql.ALL_TABLES)})
"""
