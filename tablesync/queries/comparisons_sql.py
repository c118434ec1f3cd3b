"""Reference SQL for the queries in ``comparisons``."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, JUL, NOV, OCT

_COUNTED_TABLES = {
    "users": "user",
    "cids": "content",
    "uploads": "upload",
    "pins": "pin",
}


def _created_count_sql(table: str, start: str, end: str) -> str:
    creation_times = f"(SELECT {sql.parse_timestamp('data.created.value')} AS created FROM {sql.snapshot(table, end)})"
    return f"(SELECT count(*) FROM {creation_times} WHERE created >= {start} AND created < {end})"


def _target_count_sql(table: str) -> str:
    relation = (
        f"stored_{table}" if table in ("content", "upload") else sql.sound(table, NOV)
    )
    return f"(SELECT count(*) FROM {relation} WHERE updated_at < {NOV})"


VALIDATE_MIGRATION = f"""
WITH created AS (SELECT {", ".join(f"{_created_count_sql(table, JUL, NOV)} AS {name}" for name, table in _COUNTED_TABLES.items())}),
held AS (SELECT {", ".join(f"{_target_count_sql(table)} AS {name}" for name, table in _COUNTED_TABLES.items())})
SELECT 'source' AS name, *, CASE WHEN cids > 0 THEN {NOV} ELSE {JUL} END AS updated FROM created
UNION ALL SELECT 'target', *, (SELECT arg_max(dump_ended_at, id) FROM migration_tracker) FROM held
UNION ALL SELECT 'difference', {", ".join(f"{name} - (SELECT {name} FROM held)" for name in _COUNTED_TABLES)}, NULL
FROM created
"""


def _counter_refreshes_sql(metric_key: str, table: str) -> str:
    ctes = [f"refresh_0 AS (SELECT 0 AS value, {JUL} AS updated)"]
    for i, refresh_time in enumerate(
        [OCT, DEC, sql.midnight("2022-01-01"), sql.midnight("2022-02-01")], start=1
    ):
        delta = _created_count_sql(
            table, f"(SELECT updated FROM refresh_{i - 1})", refresh_time
        )
        ctes.append(
            f"""refresh_{i} AS MATERIALIZED (
                SELECT {refresh_time} AS refreshed_at, '{metric_key}' AS metric_key, delta, saved.value + delta AS value,
                    CASE WHEN delta > 0 THEN {refresh_time} ELSE saved.updated END AS updated
                FROM (SELECT value, updated, {delta} AS delta FROM refresh_{i - 1}) saved)"""
        )
    return f"WITH {', '.join(ctes)} " + sql.union(
        f"SELECT * FROM refresh_{i}" for i in range(1, 5)
    )


UPDATE_METRICS = sql.union(
    _counter_refreshes_sql(metric_key, table)
    for metric_key, table in sql.COUNTERS.items()
)

COLLECTION_RANGE_COUNTS = f"""
SELECT {", ".join(f"{_created_count_sql(table, NOV, DEC)} AS {name}" for name, table in _COUNTED_TABLES.items())}, {DEC} AS updated
"""

TARGET_TOTALS = sql.union(
    f"""SELECT {cutoff} AS cutoff, count(*) AS cids,
            (SELECT count(*) FROM stored_upload WHERE updated_at < {cutoff}) AS uploads,
            sum(dag_size)::DECIMAL(38, 0) AS content_bytes
        FROM stored_content WHERE updated_at < {cutoff}"""
    for cutoff in (sql.midnight("2021-06-01"), sql.midnight("2021-08-01"), OCT, NOV)
)

_STORED_UPLOADS = f"""(
    SELECT * REPLACE (canonical AS content_cid)
    FROM {sql.with_canonical_cid("stored_upload", "content_cid", "canonical")})"""
_STORED_CONTENTS = f"""(
    SELECT * REPLACE (canonical AS cid) FROM {sql.with_canonical_cid("stored_content", "cid", "canonical")})"""
_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END"
    for c in sql.COLUMNS["upload"]
)
RECONCILE_UPLOAD_ROWS = f"""
SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS status,
    CASE WHEN s.id = t.id THEN concat_ws(',', {_DIFFERING_COLUMNS}) END AS differing_columns,
    s.updated_at AS source_updated_at, t.updated_at AS target_updated_at
FROM {sql.sound("upload", NOV)} s FULL JOIN {_STORED_UPLOADS} t ON s.id = t.id WHERE concat_ws(',', {_DIFFERING_COLUMNS}) <> ''
"""

_CREATIONS = sql.union(
    f"SELECT '{table}' AS table_name, '{side}' AS side, {sql.to_date('inserted_at')} AS created_date FROM {relation}"
    for table in ("content", "upload", "backup")
    for side, relation in (
        ("source", sql.flat(table, NOV)),
        ("target", f"stored_{table}"),
    )
)
RECONCILE_DAILY_COUNTS = f"""
SELECT *, source_rows - target_rows AS difference,
    (sum(source_rows - target_rows) OVER (PARTITION BY table_name ORDER BY created_date))::BIGINT AS running_difference
FROM (
    SELECT table_name, created_date, {sql.count_where("side = 'source'")} AS source_rows,
        {sql.count_where("side = 'target'")} AS target_rows
    FROM ({_CREATIONS}) WHERE created_date IS NOT NULL GROUP BY table_name, created_date)
"""

EXPLAIN_UPLOAD_COUNT_GAP = f"""
WITH documents AS MATERIALIZED {sql.flat("upload", NOV)},
created AS (SELECT * FROM documents WHERE inserted_at >= {JUL} AND inserted_at < {NOV}),
held AS (SELECT id FROM stored_upload WHERE updated_at < {NOV}),
causes AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM stored_upload) THEN 'updated_after_cutoff' WHEN NOT sound THEN 'unsound'
        WHEN NOT {sql.is_covered("changed_at")} THEN 'ledger_gap' ELSE 'not_loaded' END AS reason
    FROM created WHERE id NOT IN (SELECT id FROM held)
    UNION ALL
    SELECT id, CASE WHEN id IN (SELECT id FROM documents) THEN 'outside_counter' ELSE 'gone_from_source' END
    FROM held WHERE id NOT IN (SELECT id FROM created))
SELECT reason, count(id) AS uploads, count(id) * direction AS effect
FROM (VALUES ('updated_after_cutoff', 1), ('unsound', 1), ('ledger_gap', 1), ('not_loaded', 1),
    ('gone_from_source', -1), ('outside_counter', -1)) reasons (reason, direction)
LEFT JOIN causes USING (reason) GROUP BY reason, direction
"""

_KNOWN_CIDS = sql.with_canonical_cid(
    "(SELECT data.cid FROM content_docs WHERE data.cid IS NOT NULL)", "cid", "known"
)
DETECT_HARD_DELETES = f"""
SELECT 'content' AS table_name, cid AS row_key, inserted_at,
    (SELECT count(*) FROM stored_upload WHERE content_cid = cid) AS dependants
FROM {sql.with_canonical_cid("stored_content", "cid", "canonical")} WHERE canonical NOT IN (SELECT known FROM {_KNOWN_CIDS})
UNION ALL
SELECT 'upload', id::VARCHAR, inserted_at, (SELECT count(*) FROM stored_backup WHERE upload_id = u.id)
FROM stored_upload u WHERE id NOT IN (SELECT id FROM upload_docs)
UNION ALL
SELECT 'backup', id::VARCHAR, inserted_at, 0 FROM stored_backup WHERE id NOT IN (SELECT id FROM backup_docs)
"""


def _user_storage_sql(uploads: str, contents: str) -> str:
    return f"""(
        SELECT user_id, count(*) AS contents, sum(coalesce(size, 0)) AS bytes
        FROM (SELECT DISTINCT user_id, content_cid FROM {uploads} WHERE deleted_at IS NULL)
        LEFT JOIN (SELECT cid, max(dag_size) AS size FROM {contents} GROUP BY cid) ON cid = content_cid
        GROUP BY user_id)"""


RECONCILE_USER_STORAGE = f"""
SELECT user_id, coalesce(s.contents, 0) AS source_contents, coalesce(t.contents, 0) AS target_contents,
    coalesce(s.bytes, 0)::DECIMAL(38, 0) AS source_bytes, coalesce(t.bytes, 0)::DECIMAL(38, 0) AS target_bytes,
    coalesce(s.contents = t.contents AND s.bytes = t.bytes, false) AS matches
FROM {_user_storage_sql(sql.sound("upload", NOV), sql.sound("content", NOV))} s
FULL JOIN {_user_storage_sql(_STORED_UPLOADS, _STORED_CONTENTS)} t USING (user_id)
"""


def _version_pair_ctes(tables: list[str]) -> str:
    return "WITH " + ", ".join(
        f"""{table}_pairs AS MATERIALIZED (
            SELECT was, now FROM {sql.sound(table, NOV)} was JOIN {sql.sound(table, DEC)} now USING (doc_id))"""
        for table in tables
    )


_MERGED_BY_ID = ["user", "auth_key", "pin", "pin_location"]
MERGE_PREVIEW = _version_pair_ctes(_MERGED_BY_ID) + sql.union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS pairs,
            {sql.count_where(f"was.{column} IS DISTINCT FROM now.{column}")} AS changed,
            {sql.count_where(f"was.{column} IS NOT NULL AND now.{column} IS NULL")} AS erased,
            {sql.count_where(f"was.{column} IS NULL AND now.{column} IS NOT NULL")} AS filled
        FROM {table}_pairs"""
    for table in _MERGED_BY_ID
    for column in sql.UPDATE_COLUMNS[table]
)

UNCARRIED_CHANGES = _version_pair_ctes(sql.INDEXED_TABLES) + sql.union(
    f"""SELECT '{table}' AS table_name, now.doc_id, '{column}' AS column_name, now.changed_at
        FROM {table}_pairs WHERE was.{column} IS DISTINCT FROM now.{column}"""
    for table in sql.INDEXED_TABLES
    for column in sql.COLUMNS[table]
    if column not in sql.UPDATE_COLUMNS[table]
)

LOCATE_DIFFERING_RANGES = f"""
WITH tallied AS (
    SELECT id, {sql.count_where("side = 'source'")} AS in_source, {sql.count_where("side = 'target'")} AS in_target
    FROM (
        SELECT 'source' AS side, {sql.column_list("backup")} FROM {sql.sound("backup", NOV)}
        UNION ALL SELECT 'target', * FROM stored_backup)
    GROUP BY {sql.column_list("backup")})
SELECT level::INT AS level, (id - (id % width + width) % width) // width AS range_id,
    sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows
FROM (SELECT *, pow(10, 17 - level)::BIGINT AS width FROM (SELECT *, unnest(range(1, 7)) AS level FROM tallied))
GROUP BY 1, 2 HAVING bool_or(in_source <> in_target)
"""
