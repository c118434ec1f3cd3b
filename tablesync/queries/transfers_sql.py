"""Reference SQL for the expected results of the ``transfers`` queries."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import BEGINNING, DEC, NOV, OCT


def _null_count_sql(table: str) -> str:
    return " + ".join(f"({column} IS NULL)::INT" for column in sql.COLUMNS[table])


DUMP_ALL_COLLECTIONS = sql.union(
    f"""SELECT '{table}' AS table_name, '{",".join(sql.COLUMNS[table])}' AS header,
            {sql.count_where("sound")} AS written_rows,
            coalesce(sum({_null_count_sql(table)}) FILTER (WHERE sound), 0)::BIGINT AS null_cells,
            {sql.count_where("NOT sound")} AS rejected_rows
        FROM {sql.flat(table, DEC)}""" for table in sql.ALL_TABLES
)

INGEST_CSV_DUMP = "SELECT * FROM stored_upload"

REHEARSAL_SUBSET = """
WITH uploads AS (SELECT * FROM stored_upload WHERE left(sha256(user_id::VARCHAR), 1) IN ('0', '1', '2', '3'))
SELECT 'upload' AS table_name, id::VARCHAR AS row_key, inserted_at FROM uploads
UNION ALL SELECT 'backup', id::VARCHAR, inserted_at FROM stored_backup WHERE upload_id IN (SELECT id FROM uploads)
UNION ALL SELECT 'content', cid, inserted_at FROM stored_content WHERE cid IN (SELECT content_cid FROM uploads)
"""

_ARCHIVE_DEDUP_ORDER = sql.DEDUP_ORDER | {
    "content": "updated_at DESC, dag_size DESC, inserted_at DESC"
}
_ARCHIVES = (
    ("first", OCT, BEGINNING, ""),
    ("second", NOV, OCT, "first"),
    ("third", DEC, NOV, "second"),
)


def _restored_table_sql(table: str) -> str:
    primary_key = sql.COLUMNS[table][0]
    window_end = f"""CASE WHEN action IN ('inserted', 'updated') THEN {DEC}
        WHEN {primary_key} IN (SELECT {primary_key} FROM second_{table} WHERE action IN ('inserted', 'updated')) THEN {NOV}
        ELSE {OCT} END"""
    return sql.with_row_key(
        table,
        f"(SELECT *, 'migration-' || epoch_ms({window_end}) AS archive_name FROM third_{table})",
    )


RESTORE_FROM_ARCHIVES = f"""
WITH {", ".join(sql.build_run_ctes(run, sql.CORE_TABLES, *run_args, winner=_ARCHIVE_DEDUP_ORDER) for run, *run_args in _ARCHIVES)}
SELECT table_name, row_key, archive_name, name, status, dag_size, content_cid, upload_id, inserted_at, updated_at,
    deleted_at
FROM ({sql.union(map(_restored_table_sql, sql.CORE_TABLES))})
"""
