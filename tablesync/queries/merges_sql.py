"""SQL equivalents of the queries in ``merges``."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, NOV


def _load_and_merge_sql(
    table: str, start: str = NOV, end: str = DEC, extras: str = ""
) -> str:
    return sql.merge_batch(
        table, sql.sound(table, start), sql.sound(table, end, start), extras
    )


def _overlap_merge_sql(table: str) -> str:
    target = sql.first_per_key(f"stored_{table}", sql.MERGE_KEY[table], "id")
    return sql.merge_batch(
        table,
        target,
        sql.deduplicate(table, sql.sound(table, DEC, sql.midnight("2021-10-15"))),
    )


DISTINCT_UPLOADS = """
SELECT *, count(*) OVER (PARTITION BY user_id, source_cid) AS copies FROM stored_upload
QUALIFY row_number() OVER (PARTITION BY user_id, source_cid ORDER BY updated_at DESC, id DESC) = 1
"""

UPSERT_USERS = f"SELECT * FROM {_load_and_merge_sql('user')}"

UPSERT_PINS = (
    f"SELECT * FROM {_load_and_merge_sql('pin', DEC, sql.midnight('2021-12-02'))}"
)

_LOCATION_CHANGED = " OR ".join(
    f"t.{column} IS DISTINCT FROM b.{column}" for column in sql.COLUMNS["pin_location"]
)
REFRESH_PIN_LOCATIONS = f"SELECT * FROM {_load_and_merge_sql('pin_location', extras=f'({_LOCATION_CHANGED}) AS changed')}"

MERGE_SOFT_DELETES = f"""
SELECT {sql.column_list("auth_key")},
    CASE WHEN action <> 'updated' OR was_deleted = (deleted_at IS NOT NULL) THEN action
        WHEN was_deleted THEN 'restored' ELSE 'deleted' END AS action
FROM {_load_and_merge_sql("auth_key", extras="t.deleted_at IS NOT NULL AS was_deleted")}
"""

_REKEYED = sql.first_per_key(
    sql.with_canonical_cid("stored_content", "cid", "new_cid"),
    "new_cid",
    "updated_at DESC, cid",
)
UPSERT_CONTENT = "SELECT * FROM " + sql.merge_batch(
    "content",
    f"(SELECT * REPLACE (new_cid AS cid) FROM {_REKEYED})",
    sql.deduplicate("content", sql.sound("content", DEC, NOV)),
    "t.dag_size AS previous_size",
)

UPSERT_UPLOADS_IF_NEWER = f"SELECT * FROM {_overlap_merge_sql('upload')}"

INSERT_BACKUPS_IF_ABSENT = f"SELECT * FROM {_overlap_merge_sql('backup')}"
