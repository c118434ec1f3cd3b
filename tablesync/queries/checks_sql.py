"""Reference SQL for the queries in ``checks``."""

from tablesync.queries import sql_parts as sql
from tablesync.queries.sql_parts import DEC, FOREVER

# (child table, reference field, SQL expression for the raw id, parent table)
_REFERENCES = [
    ("auth_key", "user", "data.user.value.id", "user"),
    ("pin", "content", "data.content.value.id", "content"),
    ("pin", "location", "data.location.value.id", "pin_location"),
    ("upload", "user", "data.user.value.id", "user"),
    ("upload", "authToken", "data.authToken.value.id", "auth_key"),
    ("upload", "content", "data.content.value.id", "content"),
    ("backup", "upload", "data.upload.id", "upload"),
    ("pin_sync_request", "pin", "coalesce(pin_text, pin_json)", "pin"),
]
_TIME_FIELDS = {
    "inserted_at": "created",
    "updated_at": "updated",
    "deleted_at": "deleted",
}


def _documents_sql(table: str) -> str:
    documents = sql.snapshot(table, DEC)
    return documents if table in sql.CORE_TABLES else sql.request_fields(documents)


def _null_columns_sql(table: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {column} IS NULL THEN '{column}' END"
        for column in sql.REQUIRED_COLUMNS[table]
    )
    return f"[missing FOR missing IN [{case_exprs}] IF missing IS NOT NULL]"


NOT_NULL_CHECK = sql.union(
    f"""SELECT '{table}' AS table_name, doc_id, array_to_string(names, ',') AS null_columns,
            len(names)::INT AS null_count
        FROM (SELECT doc_id, {_null_columns_sql(table)} AS names FROM {sql.flat(table, DEC)}) WHERE len(names) > 0"""
    for table in sql.ALL_TABLES
)


def _domain_rules():
    """Yield (table, field, raw value expression for nested documents, predicate matching malformed values)."""
    yield "pin", "status", "data.status", f"data.status NOT IN {sql.PIN_STATUSES}"
    yield "upload", "type", "data.type", f"data.type NOT IN {sql.UPLOAD_TYPES}"
    for field in ("cid", "attempts"):
        yield "pin_request", field, None, f"{field} IS NULL AND {field}_json IS NOT NULL"
    for table, field, raw_expr, _ in _REFERENCES:
        yield table, field, raw_expr, f"NOT {sql.is_absent(raw_expr)} AND {sql.parse_id(raw_expr)} IS NULL"
    for table in sql.ALL_TABLES:
        for field in (
            field
            for column, field in _TIME_FIELDS.items()
            if column in sql.COLUMNS[table]
        ):
            raw_expr = (
                f"data.{field}.value"
                if table in sql.CORE_TABLES
                else f"coalesce({field}_text, {field}_json)"
            )
            yield table, field, raw_expr, f"NOT {sql.is_absent(raw_expr)} AND {sql.parse_timestamp(raw_expr)} IS NULL"


DOMAIN_CHECK = sql.union(
    f"""SELECT '{table}' AS table_name, id AS doc_id, '{field}' AS field,
            {raw_expr if table in sql.CORE_TABLES else f"{field}_text"} AS raw_text
        FROM {_documents_sql(table)} WHERE {is_malformed}"""
    for table, field, raw_expr, is_malformed in _domain_rules()
)

UNIQUE_CHECK = """
SELECT rule, key_text, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM (
    SELECT 'upload_user_cid' AS rule, user_id || ':' || source_cid AS key_text, id FROM stored_upload
    UNION ALL SELECT 'backup_url', url, id FROM stored_backup)
GROUP BY rule, key_text HAVING count(*) > 1
"""

FOREIGN_KEY_CHECK = sql.union(
    f"""SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column}::VARCHAR AS missing_key
        FROM stored_{table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys})"""
    for table, column, parent_keys in [
        ("upload", "user_id", "id FROM user_docs"),
        ("upload", "auth_key_id", "id FROM auth_token_docs"),
        ("upload", "content_cid", "cid FROM stored_content"),
        ("backup", "upload_id", "id FROM stored_upload"),
    ]
)

REFERENCE_AUDIT = sql.union(
    f"""SELECT '{table}.{field}' AS reference, {sql.count_where("is_absent")} AS absent,
            {sql.count_where("NOT is_absent AND named IS NULL")} AS malformed,
            {sql.count_where(f"first_seen < {DEC}")} AS resolved, {sql.count_where(f"first_seen >= {DEC}")} AS early,
            {sql.count_where("named IS NOT NULL AND first_seen IS NULL")} AS dangling
        FROM (SELECT {sql.is_absent(raw_expr)} AS is_absent, {sql.parse_id(raw_expr)} AS named FROM {_documents_sql(table)})
        LEFT JOIN (SELECT id, min(_ts) AS first_seen FROM {sql.DOCUMENT_SOURCES[parent]} GROUP BY id) ON id = named"""
    for table, field, raw_expr, parent in _REFERENCES
)

CID_COLLISIONS = f"""
SELECT canonical_cid, string_agg(cid, ',' ORDER BY cid) AS spellings, count(*) AS row_count,
    count(DISTINCT dag_size) FILTER (WHERE dag_size > 0) > 1 AS sizes_conflict,
    sum((SELECT count(*) FROM stored_upload WHERE content_cid = cid))::BIGINT AS uploads
FROM {sql.with_canonical_cid("stored_content", "cid", "canonical_cid")} GROUP BY canonical_cid HAVING count(*) > 1
"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = column == "peer_id" or not (
        column in ("id", "dag_size") or column.endswith(("_id", "_at"))
    )
    empty_count, max_length = (
        (sql.count_where(f"{column} = ''"), f"max(length({column}))")
        if is_text
        else ("NULL", "NULL")
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            ({empty_count})::BIGINT AS empty_count, ({max_length})::INT AS max_length
        FROM flat_{table}"""


COLUMN_PROFILE = f"""
WITH {", ".join(f"flat_{table} AS MATERIALIZED {sql.flat(table, DEC)}" for table in sql.CORE_TABLES)}
{sql.union(_column_profile_sql(table, column) for table in sql.CORE_TABLES for column in sql.COLUMNS[table])}
"""

REQUEST_SCHEMA_DRIFT = f"""
WITH documents AS MATERIALIZED {sql.request_fields("(SELECT DISTINCT * FROM request_docs)")},
fields AS (
    SELECT collection_name, _ts, field, json_type({sql.json_member("object", "field")}) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field FROM documents)
    UNION ALL SELECT collection_name, _ts, '', 'UNREADABLE' FROM documents WHERE object IS NULL)
SELECT collection_name, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(kind), 'null') END AS json_type,
    count(*) AS versions, min(_ts) AS first_seen, max(_ts) AS last_seen,
    (collection_name = 'PinRequest' AND field IN ('cid', 'attempts', 'created', 'updated'))
        OR (collection_name = 'PinSyncRequest' AND field IN ('pin', 'created')) AS mapped
FROM fields GROUP BY 1, 2, 3
"""

_LINKS = sql.union(
    f"""SELECT '{table}' AS child_table, id AS child_id, '{parent}' AS parent_table, {sql.parse_id(raw_expr)} AS parent_id
        FROM {_documents_sql(table)}"""
    for table, _, raw_expr, parent in _REFERENCES
)
_INVALID_DOCUMENTS = sql.union(
    f"SELECT '{t}' AS table_name, doc_id FROM {sql.flat(t, DEC)} WHERE NOT sound"
    for t in sql.ALL_TABLES
)
RANK_BLOCKING_DOCUMENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({_LINKS})),
routes AS (
    SELECT table_name, doc_id, table_name AS at_table, doc_id AS at_id, 0 AS steps FROM ({_INVALID_DOCUMENTS})
    UNION ALL
    SELECT table_name, doc_id, child_table, child_id, steps + 1
    FROM routes JOIN links ON parent_table = at_table AND parent_id = at_id)
SELECT table_name, doc_id, {sql.count_where("steps = 1")} AS direct_dependants, count(*) - 1 AS all_dependants,
    max(steps) AS depth
FROM (SELECT table_name, doc_id, min(steps) AS steps FROM routes GROUP BY table_name, doc_id, at_table, at_id)
GROUP BY table_name, doc_id
"""

# Label propagation over holdings (member, token): label each member with the smallest member id in its component.
_CONNECTED_COMPONENTS_CTES = """
stars AS MATERIALIZED (SELECT member, min(member) OVER (PARTITION BY token) AS centre FROM holdings),
links AS MATERIALIZED (SELECT DISTINCT unnest([member, centre]) AS here, unnest([centre, member]) AS there FROM stars),
labels (member, label) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM holdings
    UNION ALL
    SELECT there, min(offered.label) FROM labels offered JOIN links ON here = offered.member
    JOIN recurring.labels known ON known.member = there WHERE offered.label < known.label GROUP BY there)"""

DUPLICATE_ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT * FROM (
        SELECT id AS member, unnest([
            'id ' || id, 'issuer ' || nullif(data.issuer, ''), 'github ' || nullif(data.github, ''),
            'email ' || nullif(
                translate(trim(data.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        ]) AS token
        FROM {sql.snapshot("user", FOREVER)})
    WHERE token IS NOT NULL),
{_CONNECTED_COMPONENTS_CTES}
SELECT member AS id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
"""

INDEPENDENT_MIGRATION_GROUPS = f"""
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT user_id AS member, token FROM {sql.with_canonical_cid("stored_upload", "content_cid", "token")}),
{_CONNECTED_COMPONENTS_CTES}
SELECT member AS user_id, label AS group_id, group_users, group_uploads, group_contents
FROM labels JOIN (
    SELECT label, count(DISTINCT member) AS group_users, count(*) AS group_uploads,
        count(DISTINCT token) AS group_contents
    FROM holdings JOIN labels USING (member) GROUP BY label) USING (label)
"""
