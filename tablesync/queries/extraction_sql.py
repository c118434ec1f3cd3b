"""SQL equivalents of the queries in ``extraction``."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, NOV

SNAPSHOT_SCAN = f"""
SELECT id, _ts AS changed_at, versions,
    data.status, data.content.value.id AS content_ref, data.location.value.id AS location_ref
FROM {sql.snapshot("pin", NOV)}
JOIN (SELECT id, count(DISTINCT _ts) AS versions FROM pin_docs WHERE _ts < {NOV} GROUP BY id) USING (id)
"""

INCREMENTAL_SCAN = sql.union(f"""SELECT '{table}' AS table_name, id, _ts AS changed_at,
            id NOT IN (SELECT id FROM {sql.DOCUMENT_SOURCES[table]} WHERE _ts < {NOV}) AS is_new
        FROM {sql.snapshot(table, DEC, NOV)}""" for table in sql.ALL_TABLES)

LAND_JSON_CHANGES = f"""
SELECT {sql.to_date("_ts")} AS change_date, count(*) AS versions, count(DISTINCT id) AS documents,
    count(data.name) AS named, coalesce(sum(length(data.name)), 0)::BIGINT AS name_chars, max(_ts) AS last_change
FROM {sql.versions("upload")} GROUP BY 1
"""

MAP_USERS = f"SELECT {sql.column_list('user')}, sound FROM {sql.flat('user', DEC)}"

MAP_PINS = f"SELECT {sql.column_list('pin')}, sound FROM {sql.flat('pin', DEC)}"

MAP_CHANGED_UPLOADS = (
    f"SELECT {sql.column_list('upload')}, sound FROM {sql.flat('upload', DEC, NOV)}"
)

EXTRACT_REQUEST_FIELDS = f"""
SELECT collection_name, id, _ts AS changed_at, object IS NOT NULL AS readable,
    cid, attempts, pin AS pin_id, created, updated
FROM {sql.request_fields("(SELECT DISTINCT * FROM request_docs)")}
"""

NORMALIZE_CIDS = f"""
SELECT *, cid IS DISTINCT FROM canonical_cid AS rewritten
FROM {sql.with_canonical_cid("(SELECT DISTINCT id, _ts AS changed_at, data.cid FROM content_docs)", "cid", "canonical_cid")}
"""

CONVERT_TIMES = f"""
SELECT id, _ts AS changed_at,
    CASE WHEN {sql.is_absent("data.updated.value")} THEN 'absent' WHEN updated IS NULL THEN 'malformed' ELSE 'valid'
    END AS state,
    updated, {sql.to_epoch_millis("updated")} AS epoch_ms,
    strftime(make_timestamp({sql.to_epoch_millis("updated")} * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text,
    {sql.to_epoch_millis("_ts")} - {sql.to_epoch_millis("updated")} AS lag_ms
FROM (SELECT *, {sql.parse_timestamp("data.updated.value")} AS updated FROM {sql.versions("upload")})
"""

CUSTOM_TRANSFORM = rf"""
SELECT id, coalesce(nullif(data.name, ''), 'upload-' || id) AS name,
    nullif(lower(regexp_extract(data.name, '\.([A-Za-z0-9]{{1,5}})\z', 1)), '') AS extension,
    CASE WHEN {sql.is_absent("data.authToken.value.id")} THEN 'session' ELSE 'key' END AS login
FROM {sql.snapshot("upload", DEC)}
"""
