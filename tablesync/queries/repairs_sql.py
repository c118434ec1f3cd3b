"""Reference SQL for the expected results of the ``repairs`` queries."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, NOV, OCT

NORMALIZE_CONTENT_KEYS = f"""
SELECT new_cid AS cid, c.cid AS old_cid, dag_size, inserted_at, updated_at,
    count(*) OVER (PARTITION BY new_cid) AS merged_rows, coalesce(pointing, 0) AS uploads
FROM {sql.with_new_cid("stored_content", "cid")} c
LEFT JOIN (
    SELECT new_cid, count(*) AS pointing FROM {sql.with_new_cid("stored_upload", "content_cid")} GROUP BY new_cid
) USING (new_cid)
QUALIFY row_number() OVER (PARTITION BY new_cid ORDER BY updated_at DESC, c.cid) = 1
"""

REBUILD_WITH_CONSTRAINTS = f"""
WITH kept AS (
    SELECT *, min(id) OVER same_key AS survivor, count(*) OVER same_key AS merged_rows FROM stored_upload
    WHERE user_id IN (SELECT id FROM user_docs) AND content_cid IN (SELECT cid FROM stored_content)
        AND (auth_key_id IS NULL OR auth_key_id IN (SELECT id FROM auth_token_docs))
    WINDOW same_key AS (PARTITION BY user_id, source_cid)),
repointed AS (SELECT b.id, url, survivor FROM stored_backup b JOIN kept ON upload_id = kept.id),
backed_up AS (
    SELECT survivor, count(*) AS copies, min(id) AS first_backup_id
    FROM {sql.first_per_key("repointed", "url", "id")} GROUP BY survivor)
SELECT k.id, k.user_id, k.auth_key_id, k.content_cid, k.source_cid, k.type, n.name, k.inserted_at, n.updated_at,
    n.deleted_at, k.merged_rows, coalesce(copies, 0) AS backups, first_backup_id
FROM kept k JOIN {sql.first_per_key("kept", "survivor", "updated_at DESC, id")} n ON n.survivor = k.id
LEFT JOIN backed_up ON backed_up.survivor = k.id
"""

REMAP_LATE_BACKUPS = f"""
SELECT b.id, url, b.upload_id AS received_upload_id, survivor AS upload_id,
    CASE WHEN survivor IS NULL THEN 'pending' WHEN survivor = u.id THEN 'kept' ELSE 'remapped' END AS outcome
FROM {sql.sound("backup", DEC, NOV)} b
LEFT JOIN (SELECT id, min(id) OVER (PARTITION BY user_id, source_cid) AS survivor FROM stored_upload) u
    ON u.id = b.upload_id
"""

CASCADE_DELETE = f"""
WITH purged AS (SELECT id FROM stored_upload WHERE deleted_at < {OCT})
SELECT 'upload' AS table_name, id, NULL::BIGINT AS upload_id, deleted_at FROM stored_upload
WHERE id NOT IN (SELECT id FROM purged)
UNION ALL SELECT 'backup', id, upload_id, NULL FROM stored_backup WHERE upload_id NOT IN (SELECT id FROM purged)
"""

_MISSED_UPLOADS = f"(SELECT * FROM {sql.sound('upload', NOV)} WHERE NOT {sql.is_covered('changed_at')})"
BACKFILL_MISSED_UPLOADS = f"""
SELECT {sql.column_list("upload")}, missed_at, action
FROM {sql.merge_batch("upload", "stored_upload", _MISSED_UPLOADS, "b.changed_at AS missed_at", key="id")} WHERE action <> 'untouched'
"""


def _purged(table: str) -> str:
    def deleted_keys_sql(parent: str) -> str:
        return f"(SELECT {sql.COLUMNS[parent][0]} FROM {parent}_purged WHERE outcome IN ('gone', 'dependant'))"

    relation = f"stored_{table}"
    is_hard_deleted = f"id NOT IN (SELECT id FROM {sql.DOCUMENT_SOURCES[table]})"
    if table == "content":
        source_cids = sql.with_canonical_cid(
            "(SELECT data.cid FROM content_docs WHERE data.cid IS NOT NULL)",
            "cid",
            "known",
        )
        relation = sql.with_canonical_cid(relation, "cid", "sought")
        is_hard_deleted = f"sought NOT IN (SELECT known FROM {source_cids})"
    foreign_keys = sql.FOREIGN_KEYS.get(table, {})
    cascade_conditions = [
        f"{column} IN {deleted_keys_sql(parent)}"
        for column, parent in foreign_keys.items()
        if column != "auth_key_id"
    ]
    is_detached = (
        f"auth_key_id IN {deleted_keys_sql('auth_key')}"
        if table == "upload"
        else "false"
    )
    return f"""{table}_purged AS MATERIALIZED (
        SELECT *, CASE WHEN {is_hard_deleted} THEN 'gone' WHEN {" OR ".join(["false", *cascade_conditions])} THEN 'dependant'
            WHEN {is_detached} THEN 'detached' ELSE 'kept' END AS outcome
        FROM {relation})"""


PROPAGATE_HARD_DELETES = f"""
WITH {", ".join(map(_purged, sql.CORE_TABLES))}
SELECT table_name, row_key, outcome, outcome IN ('kept', 'detached') AS present,
    CASE WHEN outcome = 'kept' THEN auth_key_id END AS auth_key_id
FROM ({sql.union(sql.with_row_key(table, f"{table}_purged") for table in sql.CORE_TABLES)})
"""


def _resynced_ranges_sql(table: str) -> str:
    target = f"stored_{table}"
    if "content_cid" in sql.COLUMNS[table]:
        normalized = sql.with_canonical_cid(target, "content_cid", "spelling")
        target = f"(SELECT * REPLACE (spelling AS content_cid) FROM {normalized})"
    has_mismatch = " OR ".join(
        f"s.{column} IS DISTINCT FROM t.{column}" for column in sql.COLUMNS[table]
    )
    return f"""
        SELECT '{table}' AS table_name,
            coalesce(s.id, t.id) // 100000000000 - (coalesce(s.id, t.id) % 100000000000 < 0)::INT AS range_id,
            {sql.count_where("t.id IS NULL")} AS missing_rows, {sql.count_where("s.id IS NULL")} AS extra_rows,
            {sql.count_where(f"s.id = t.id AND ({has_mismatch})")} AS different_rows,
            count(s.id) AS target_rows, false AS still_differs
        FROM {sql.sound(table, NOV)} s FULL JOIN {target} t ON s.id = t.id GROUP BY 2 HAVING bool_or({has_mismatch})"""


RESYNC_DIFFERING_RANGES = sql.union(
    _resynced_ranges_sql(table) for table in sql.CORE_TABLES if table != "content"
)
