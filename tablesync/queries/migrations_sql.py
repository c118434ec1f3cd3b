"""SQL equivalents of the queries in ``migrations``."""

from itertools import pairwise

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import BEGINNING, DEC, NOV

_REQUESTS = ["pin_request", "pin_sync_request"]
_REQUESTS_AND_PARENTS = ["content", "pin_location", "pin", *_REQUESTS]
_REQUEST_COLUMNS = "content_cid, attempts, pin_id, inserted_at, updated_at"


def _outcomes_sql(table: str, select_list: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, f.doc_id, {select_list},
            CASE WHEN NOT f.sound THEN 'invalid'
                WHEN f.doc_id NOT IN (SELECT doc_id FROM load_{table}_fit) THEN 'orphan'
                WHEN t.doc_id IS NULL THEN 'duplicate' ELSE 'loaded' END AS outcome
        FROM load_{table}_flat f LEFT JOIN load_{table} t ON f.doc_id = t.doc_id"""


def _key_and_timestamp_sql(table: str, timestamp_column: str) -> str:
    timestamp_expr = (
        f"t.{timestamp_column}"
        if timestamp_column in sql.COLUMNS[table]
        else "NULL::TIMESTAMPTZ"
    )
    return f"t.{sql.COLUMNS[table][0]}::VARCHAR AS row_key, {timestamp_expr} AS {timestamp_column}"


FULL_MIGRATION_CORE = f"""
WITH {sql.build_run_ctes("load", sql.CORE_TABLES, DEC)}
SELECT table_name, doc_id, outcome, row_key, inserted_at
FROM ({sql.union(_outcomes_sql(table, _key_and_timestamp_sql(table, "inserted_at")) for table in sql.CORE_TABLES)})
"""

FULL_MIGRATION_REQUESTS = f"""
WITH {sql.build_run_ctes("load", _REQUESTS_AND_PARENTS, DEC)}
SELECT table_name, doc_id AS id, outcome, {_REQUEST_COLUMNS}
FROM ({sql.union(_outcomes_sql(table, sql.column_list(table, "t.")) for table in _REQUESTS)})
"""

_NOVEMBER_MERGED = f"WITH {sql.build_run_ctes('load', sql.CORE_TABLES, NOV)}, {sql.build_run_ctes('next', sql.CORE_TABLES, DEC, NOV, 'load')} "
PARTIAL_MIGRATION_CORE = _NOVEMBER_MERGED + sql.union(
    f"SELECT table_name, row_key, action, updated_at FROM ("
    f"SELECT '{table}' AS table_name, action, {_key_and_timestamp_sql(table, 'updated_at')} FROM next_{table} t)"
    for table in sql.CORE_TABLES
)


def _readmitted_rows_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, doc_id, changed_at, action
        FROM {sql.deduplicate(table, f"retry_{table}_fit")} JOIN retry_{table} USING ({sql.MERGE_KEY[table]})
        WHERE action IN ('inserted', 'updated')"""


READMIT_QUARANTINED = f"""
{_NOVEMBER_MERGED}, {sql.build_run_ctes("retry", sql.CORE_TABLES, DEC, after="next", retrying=["load", "next"])}
{sql.union(map(_readmitted_rows_sql, sql.CORE_TABLES))}
"""

_MERGED_REQUESTS = sql.union(
    f"SELECT '{table}' AS table_name, * "
    f"FROM {sql.merge_batch(table, f'load_{table}', f'(SELECT * FROM next_{table} WHERE changed_at >= {NOV})')}"
    for table in _REQUESTS
)
PARTIAL_MIGRATION_REQUESTS = f"""
WITH {sql.build_run_ctes("load", _REQUESTS_AND_PARENTS, NOV)}, {sql.build_run_ctes("next", _REQUESTS_AND_PARENTS, DEC)}
SELECT table_name, id, action, {_REQUEST_COLUMNS} FROM ({_MERGED_REQUESTS})
"""

_CATCH_UP_CTES = f"""
WITH {sql.build_run_ctes("load", sql.CORE_TABLES, sql.RESUME_FROM)}, {sql.build_run_ctes("next", sql.CORE_TABLES, DEC, sql.RESUME_FROM, "load")}
"""
CATCH_UP_MIGRATION = _CATCH_UP_CTES + sql.union(
    f"""SELECT '{table}' AS table_name, (SELECT coalesce(max(id), 0) + 1 FROM migration_tracker) AS run_id,
            {sql.RESUME_FROM} AS dump_started_at, {DEC} AS dump_ended_at,
            'migration-' || epoch_ms({DEC}) AS archive_name,
            (SELECT count(*) FROM next_{table}_flat) AS extracted_docs,
            {sql.count_where("action = 'inserted'")} AS inserted_rows,
            {sql.count_where("action = 'updated'")} AS updated_rows, count(*) AS target_rows
        FROM next_{table}"""
    for table in sql.CORE_TABLES
)

CATCH_UP_RESTART = f"""
{_CATCH_UP_CTES}
SELECT {sql.column_list("upload")}, (SELECT count(*) + 1 FROM migration_tracker) AS ledger_rows, {DEC} AS "checkpoint"
FROM next_upload
"""


def _monthly_run_ctes() -> str:
    month_ends = [sql.midnight(f"2021-{month:02d}-01") for month in range(7, 13)] + [
        sql.midnight("2022-01-01")
    ]
    ctes = [
        "run_0 AS (SELECT *, 0 AS first_run, 0 AS last_run FROM stored_upload WHERE false)"
    ]
    for run_id, (start, end) in enumerate(pairwise([BEGINNING, *month_ends]), start=1):
        audit_columns = f"""coalesce(t.first_run, {run_id}) AS first_run,
            CASE WHEN t.id IS NULL OR b.updated_at > t.updated_at THEN {run_id} ELSE t.last_run END AS last_run"""
        merge_sql = sql.merge_batch(
            "upload",
            f"run_{run_id - 1}",
            sql.deduplicate("upload", sql.sound("upload", end, start)),
            audit_columns,
        )
        ctes.append(
            f"run_{run_id} AS MATERIALIZED (SELECT * EXCLUDE (action) FROM {merge_sql})"
        )
    return ", ".join(ctes)


REPEATED_CATCH_UP = f"WITH {_monthly_run_ctes()} SELECT * FROM run_7"


def _strict_load_status_ctes(table: str) -> str:
    parents = sql.FOREIGN_KEYS.get(table, {}).values()
    blocked_conditions = [
        f"(SELECT status FROM {parent}_verdict) <> 'loaded'" for parent in parents
    ]
    return f"""
        all_{table} AS MATERIALIZED (SELECT * FROM {sql.flat(table, DEC)}),
        {table}_verdict AS MATERIALIZED (
            SELECT '{table}' AS table_name, source_rows, unsound_rows, surplus_rows,
                CASE WHEN {" OR ".join(["false", *blocked_conditions])} THEN 'blocked'
                    WHEN unsound_rows + surplus_rows + orphans > 0 THEN 'failed' ELSE 'loaded' END AS status
            FROM (
                SELECT count(*) AS source_rows, {sql.count_where("NOT sound")} AS unsound_rows,
                    {sql.count_where("sound")} - count(DISTINCT ({sql.MERGE_KEY[table]})) FILTER (WHERE sound)
                        AS surplus_rows,
                    {sql.count_where("NOT has_parents")} AS orphans
                FROM (SELECT *, {sql.has_parents(table, "all")} AS has_parents FROM all_{table})))"""


STRICT_LOAD = f"""
WITH {", ".join(map(_strict_load_status_ctes, sql.CORE_TABLES))}
SELECT *, CASE WHEN status = 'loaded' THEN source_rows ELSE 0 END AS target_rows
FROM ({sql.union(f"SELECT * FROM {table}_verdict" for table in sql.CORE_TABLES)})
"""
