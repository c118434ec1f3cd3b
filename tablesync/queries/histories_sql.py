"""SQL equivalents of the queries in ``histories``."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC

_SIZELESS = f"(SELECT id, data.cid FROM {sql.snapshot('content', DEC)} WHERE coalesce(data.dagSize, 0) = 0)"
RECOVER_LOST_SIZES = f"""
WITH sizes AS (
    SELECT id, data.dagSize AS recovered_size, _ts AS known_at, lead(_ts) OVER (PARTITION BY id ORDER BY _ts) AS lost_at
    FROM {sql.versions("content")} WHERE _ts < {DEC})
SELECT id, canonical AS cid, recovered_size, known_at, lost_at
FROM {sql.with_canonical_cid(_SIZELESS, "cid", "canonical")}
JOIN {sql.first_per_key("(SELECT * FROM sizes WHERE recovered_size > 0)", "id", "known_at DESC")} USING (id)
"""

STALE_UPLOAD_VERSIONS = f"""
SELECT *, CASE WHEN updated_at = blocking_updated_at THEN 'tie' ELSE 'older' END AS kind
FROM (
    SELECT *, max(updated_at) OVER (
        PARTITION BY id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocking_updated_at
    FROM (SELECT id, _ts AS changed_at, {sql.updated_or_change_time()} AS updated_at FROM {sql.versions("upload")}))
WHERE updated_at <= blocking_updated_at
"""

PIN_STATUS_HISTORY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts)
        - row_number() OVER (PARTITION BY id, status ORDER BY _ts) AS stretch
    FROM (SELECT DISTINCT id, _ts, data.status FROM pin_docs))
SELECT id, min(_ts) AS valid_from, lead(min(_ts)) OVER (PARTITION BY id ORDER BY min(_ts)) AS valid_to,
    status, count(*) AS versions
FROM numbered GROUP BY id, status, stretch
"""
