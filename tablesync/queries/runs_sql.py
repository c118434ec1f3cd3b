"""Reference SQL for the expected results of the ``runs`` queries."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import BEGINNING, to_epoch_millis

RUN_HISTORY = f"""
SELECT id, dump_started_at, dump_ended_at, duration,
    {to_epoch_millis("dump_ended_at")} - {to_epoch_millis("dump_started_at")} AS window_ms,
    {to_epoch_millis("inserted_at")} - {to_epoch_millis("dump_ended_at")} AS record_lag_ms,
    {to_epoch_millis("dump_started_at")} - lag({to_epoch_millis("dump_ended_at")}) OVER (ORDER BY id) AS resume_offset_ms,
    id = max(id) OVER () AS is_checkpoint
FROM migration_tracker
"""

_CHANGES_IN_GAP = ", ".join(
    f"(SELECT count(*) FROM {sql.change_log([table])} WHERE _ts >= gap_start AND _ts < gap_end) AS {table}_changes"
    for table in ("user", "content", "upload", "pin")
)
LEDGER_GAPS = f"""
WITH runs AS (SELECT * FROM migration_tracker WHERE coalesce(dump_started_at, {BEGINNING}) < dump_ended_at),
gaps AS (
    SELECT ended.dump_ended_at AS gap_start, min(later.dump_started_at) AS gap_end
    FROM runs ended JOIN runs later ON later.dump_started_at > ended.dump_ended_at
    WHERE NOT {sql.is_covered("ended.dump_ended_at")} GROUP BY 1)
SELECT gap_start, gap_end, {_CHANGES_IN_GAP} FROM gaps
"""

CHANGES_PER_RUN = f"""
WITH carried AS (
    SELECT r.id AS run_id, table_name, v.id AS doc_id, count(*) OVER (PARTITION BY table_name, v.id, _ts) AS runs
    FROM {sql.change_log(sql.INDEXED_TABLES)} v JOIN migration_tracker r ON {sql.run_covers("r", "_ts")})
SELECT run_id, table_name, count(doc_id) AS versions, count(DISTINCT doc_id) AS documents,
    {sql.count_where("runs > 1")} AS shared_versions
FROM (SELECT id AS run_id, unnest({sql.INDEXED_TABLES}) AS table_name FROM migration_tracker)
LEFT JOIN carried USING (run_id, table_name) GROUP BY run_id, table_name
"""

REPLICATION_LAG = f"""
WITH lags AS (
    SELECT {sql.to_date("_ts")} AS change_date, {to_epoch_millis("min(inserted_at)")} - {to_epoch_millis("_ts")} AS waited
    FROM {sql.change_log(["pin"])} v LEFT JOIN migration_tracker r ON {sql.run_covers("r", "_ts")} GROUP BY v.id, _ts),
days AS (
    SELECT change_date, count(*) AS versions, count(waited) AS n, list(waited ORDER BY waited NULLS LAST) AS ordered
    FROM lags GROUP BY change_date)
SELECT change_date, versions, versions - n AS uncovered,
    ordered[ceil(0.5 * n)::BIGINT] AS p50_ms, ordered[ceil(0.95 * n)::BIGINT] AS p95_ms, ordered[n] AS max_ms
FROM days
"""
