"""DuckDB SQL fragments that the ``*_sql`` modules use to define each query's expected result.

The mapping is written by hand and shares no code with the Spark implementation, so the two validate each other.
The statements expect one view per input table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def midnight(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


JUL, OCT, NOV, DEC = (
    midnight(f"2021-{month}-01") for month in ("07", "10", "11", "12")
)
BEGINNING = "TIMESTAMPTZ '-infinity'"
FOREVER = "TIMESTAMPTZ 'infinity'"

DOCUMENT_SOURCES = {
    "user": "user_docs",
    "auth_key": "auth_token_docs",
    "content": "content_docs",
    "pin_location": "pin_location_docs",
    "pin": "pin_docs",
    "upload": "upload_docs",
    "backup": "backup_docs",
    "pin_request": "(SELECT * FROM request_docs WHERE collection_name = 'PinRequest')",
    "pin_sync_request": "(SELECT * FROM request_docs WHERE collection_name = 'PinSyncRequest')",
}
ALL_TABLES = list(DOCUMENT_SOURCES)
CORE_TABLES = ALL_TABLES[:7]
INDEXED_TABLES = [table for table in CORE_TABLES if table != "pin_location"]

# Each table's columns in schema order; a trailing ! marks a required (NOT NULL) column.
_COLUMN_DECLARATIONS = {
    "user": "id! name! picture email! issuer! github public_address! inserted_at! updated_at!",
    "auth_key": "id! name! secret! user_id! inserted_at! updated_at! deleted_at",
    "content": "cid! dag_size inserted_at! updated_at!",
    "pin_location": "id! peer_id! peer_name region",
    "pin": "id! status! content_cid! pin_location_id! inserted_at! updated_at!",
    "upload": "id! user_id! auth_key_id content_cid! source_cid! type! name inserted_at! updated_at! deleted_at",
    "backup": "id! upload_id! url! inserted_at!",
    "pin_request": "id! content_cid! attempts inserted_at! updated_at!",
    "pin_sync_request": "id! pin_id! inserted_at!",
}
COLUMNS = {
    table: declaration.replace("!", "").split()
    for table, declaration in _COLUMN_DECLARATIONS.items()
}
REQUIRED_COLUMNS = {
    table: [c[:-1] for c in declaration.split() if c.endswith("!")]
    for table, declaration in _COLUMN_DECLARATIONS.items()
}
COUNTERS = {
    "users_total_v2": "user",
    "content_total": "content",
    "uploads_total_v2": "upload",
    "pins_total_v2": "pin",
}
PIN_STATUSES = "('Queued', 'Pinning', 'Pinned', 'Failed', 'Unpinned')"
UPLOAD_TYPES = "('Archive', 'Blob', 'Multipart')"


def union(statements: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({statement})" for statement in statements)


def column_list(table: str, prefix: str = "") -> str:
    return ", ".join(prefix + column for column in COLUMNS[table])


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def to_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def to_epoch_millis(timestamp: str) -> str:
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


def run_covers(run_alias: str, timestamp: str) -> str:
    return f"(coalesce({run_alias}.dump_started_at, {BEGINNING}) <= {timestamp} AND {timestamp} < {run_alias}.dump_ended_at)"


def is_covered(timestamp: str) -> str:
    return f"EXISTS (SELECT 1 FROM migration_tracker run WHERE {run_covers('run', timestamp)})"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    truncated = rf"regexp_replace({expr}, '(\.\d{{6}})\d+', '\1')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({truncated} AS TIMESTAMPTZ) END"


def parse_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def is_absent(expr: str) -> str:
    return f"(coalesce({expr}, '') = '')"


def updated_or_change_time(expr: str = "data.updated.value") -> str:
    return f"CASE WHEN {is_absent(expr)} THEN _ts ELSE {parse_timestamp(expr)} END"


def with_canonical_cid(relation: str, column: str, alias: str) -> str:
    """Add the canonical form of a CID column to ``relation`` as ``alias``. Base58 is decoded by long multiplication."""
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    varint = "(?:[0-7].|(?:[89a-f].)+(?:0[1-9a-f]|[1-7].))"
    return f"""(
        WITH given AS MATERIALIZED (SELECT * FROM {relation}),
        spellings AS (
            SELECT DISTINCT {column} AS spelled, regexp_replace({column}, '^z', '') AS digits FROM given
            WHERE regexp_full_match({column}, 'Qm[{alphabet}]{{44}}|z[{alphabet[1:]}][{alphabet}]*')),
        multiplied AS (
            SELECT spelled, list_reduce(
                [[strpos('{alphabet}', digit) - 1] FOR digit IN string_split(digits, '')],
                lambda total, digit: [
                    coalesce(total[i], 0) % 256 * 58 + CASE WHEN i = 1 THEN digit[1] ELSE total[i - 1] // 256 * 58 END
                    FOR i IN range(1, len(total) + 2)]) AS places
            FROM spellings),
        carried AS (
            SELECT spelled, list_reduce(
                [[place] FOR place IN places],
                lambda done, place: done[1:len(done) - 1] || [done[-1] % 256, done[-1] // 256 + place[1]]) AS bytes
            FROM multiplied),
        decoded AS (
            SELECT spelled, CASE WHEN spelled LIKE 'Qm%' THEN '0170' ELSE '' END || regexp_replace(
                array_to_string([printf('%02x', byte) FOR byte IN list_reverse(bytes)], ''), '^(00)+', '') AS hex
            FROM carried),
        headed AS (
            SELECT *, regexp_extract(hex, '^01{varint}{{2}}({varint})(.*)$', ['size', 'digest']) AS parts
            FROM decoded WHERE spelled LIKE 'z%' OR hex LIKE '01701220%'),
        respelled AS (
            SELECT spelled, 'b' || array_to_string([
                substr('abcdefghijklmnopqrstuvwxyz234567', 1 + (
                    ('0x' || rpad(substr(hex, 1 + i // 8 * 10, 10), 10, '0'))::BIGINT >> (35 - i % 8 * 5) & 31), 1)
                FOR i IN range((length(hex) * 4 + 4) // 5)], '') AS respelling
            FROM headed
            WHERE parts.size <> '' AND length(parts.digest) / 2 = list_sum([
                ('0x' || substr(parts.size, 1 + 2 * i, 2))::INT % 128 * pow(128, i)
                FOR i IN range(length(parts.size) // 2)]))
        SELECT given.*, coalesce(respelling, given.{column}) AS {alias}
        FROM given LEFT JOIN respelled ON given.{column} = spelled)"""


def first_per_key(relation: str, key: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def versions(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {DOCUMENT_SOURCES[table]})"


def snapshot(table: str, end: str, start: str = BEGINNING) -> str:
    start = BEGINNING if table == "pin_location" else start
    return first_per_key(
        f"(SELECT * FROM {DOCUMENT_SOURCES[table]} WHERE _ts >= {start} AND _ts < {end})",
        "id",
        "_ts DESC",
    )


def change_log(tables: Iterable[str]) -> str:
    return (
        "("
        + union(
            f"SELECT DISTINCT '{t}' AS table_name, id, _ts FROM {DOCUMENT_SOURCES[t]}"
            for t in tables
        )
        + ")"
    )


def json_member(value: str, key: str) -> str:
    """Extract the last occurrence of ``key`` from ``value``, or NULL if it is not a JSON object with that key."""
    position = f"list_position(list_reverse(json_keys({value})), {key})"
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN list_reverse(json_extract({value}, '$.*'))[{position}] END"


def request_fields(documents: str) -> str:
    """Parse request documents, adding ``object`` and the raw JSON, string and typed value of each path."""
    paths = {
        "cid": None,
        "attempts": None,
        "pin": "id",
        "created": "value",
        "updated": "value",
    }
    outer_columns = ", ".join(
        f"{json_member('object', repr(name))} AS {name}_outer" for name in paths
    )
    inner_columns = ", ".join(
        f"nullif(({json_member(f'{name}_outer', repr(key)) if key else f'{name}_outer'})::VARCHAR, 'null')"
        f" AS {name}_json"
        for name, key in paths.items()
    )
    text_columns = ", ".join(
        f"CASE WHEN json_type({name}_json) = 'VARCHAR' THEN json_extract_string({name}_json, '$') END AS {name}_text"
        for name in paths
    )
    # DuckDB accepts trailing commas, NaN and Infinity as valid JSON, so check for them outside string literals.
    masked_body = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_json = rf"json_valid(body) AND NOT regexp_matches({masked_body}, '(?i),\s*[]}}]|nan|inf')"
    attempts = "coalesce(attempts_text, attempts_json)"
    return rf"""(
        WITH objects AS (
            SELECT *, CASE WHEN {is_json} AND regexp_matches(body, '^\s*\{{') THEN body END AS object FROM {documents}),
        outer_values AS (SELECT *, {outer_columns} FROM objects),
        inner_values AS (SELECT *, {inner_columns} FROM outer_values),
        texts AS (SELECT *, {text_columns} FROM inner_values)
        SELECT *, cid_text AS cid,
            CASE WHEN regexp_full_match({attempts}, '-?[0-9]+') THEN try_cast({attempts} AS INT) END AS attempts,
            {parse_id("coalesce(pin_text, pin_json)")} AS pin,
            {parse_timestamp("created_text")} AS created, {parse_timestamp("updated_text")} AS updated
        FROM texts)"""


def flatten(table: str, documents: str, content_end: str = FOREVER) -> str:
    """Flatten ``documents`` into ``doc_id``, ``changed_at``, the table's columns and the validity flag ``sound``."""
    inserted_at = f"{parse_timestamp('data.created.value')} AS inserted_at"
    deleted_at = f"{parse_timestamp('data.deleted.value')} AS deleted_at"
    timestamps = f"{inserted_at}, {updated_or_change_time()} AS updated_at"
    user_id = f"{parse_id('data.user.value.id')} AS user_id"
    is_deleted_at_valid = (
        f"(deleted_at IS NOT NULL OR {is_absent('data.deleted.value')})"
    )
    content_lookup = with_canonical_cid(
        f"(SELECT id AS content_id, data.cid AS source_cid FROM {snapshot('content', content_end)})",
        "source_cid",
        "content_cid",
    )
    with_content = f"{documents} LEFT JOIN {content_lookup} ON content_id = {parse_id('data.content.value.id')}"
    relation, projection, field_checks = {
        "user": (
            documents,
            "data.name, data.picture, data.email, data.issuer, data.github, "
            f"data.publicAddress AS public_address, {timestamps}",
            "true",
        ),
        "auth_key": (
            documents,
            f"data.name, data.secret, {user_id}, {timestamps}, {deleted_at}",
            is_deleted_at_valid,
        ),
        "content": (
            with_canonical_cid(
                f"(SELECT *, data.cid AS received FROM {documents})", "received", "cid"
            ),
            f"coalesce(data.dagSize, 0) AS dag_size, {timestamps}",
            "true",
        ),
        "pin_location": (
            documents,
            "coalesce(data.peerId, '') AS peer_id, coalesce(data.peerName, '') AS peer_name, data.region",
            "true",
        ),
        "pin": (
            with_content,
            f"data.status, {parse_id('data.location.value.id')} AS pin_location_id, {timestamps}",
            f"status IN {PIN_STATUSES}",
        ),
        "upload": (
            with_content,
            f"{user_id}, {parse_id('data.authToken.value.id')} AS auth_key_id, data.type, data.name, {timestamps}, {deleted_at}",
            f"type IN {UPLOAD_TYPES} AND {is_deleted_at_valid} "
            f"AND (auth_key_id IS NOT NULL OR {is_absent('data.authToken.value.id')})",
        ),
        "backup": (
            documents,
            f"{parse_id('data.upload.id')} AS upload_id, data.url, {inserted_at}",
            "true",
        ),
        "pin_request": (
            with_canonical_cid(request_fields(documents), "cid", "content_cid"),
            f"created AS inserted_at, {updated_or_change_time('coalesce(updated_text, updated_json)')} AS updated_at",
            "(attempts IS NOT NULL OR attempts_json IS NULL)",
        ),
        "pin_sync_request": (
            request_fields(documents),
            "pin AS pin_id, created AS inserted_at",
            "true",
        ),
    }[table]
    not_null_checks = " AND ".join(
        f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS[table]
    )
    return f"""(
        SELECT id AS doc_id, _ts AS changed_at, {column_list(table)}, {not_null_checks} AND {field_checks} AS sound
        FROM (SELECT *, {projection} FROM {relation}))"""


def flat(table: str, end: str, start: str = BEGINNING) -> str:
    return flatten(table, snapshot(table, end, start), end)


def sound(table: str, end: str, start: str = BEGINNING) -> str:
    return f"(SELECT * FROM {flat(table, end, start)} WHERE sound)"


# Per-table upsert rules: the merge key, the columns updated on a match, and the sort order for deduplicating a batch.
MERGE_KEY = dict.fromkeys(ALL_TABLES, "id") | {
    "content": "cid",
    "upload": "user_id, source_cid",
    "backup": "url",
}
UPDATE_COLUMNS = {
    "user": ["name", "picture", "email", "github", "updated_at"],
    "auth_key": ["name", "updated_at", "deleted_at"],
    "content": ["dag_size", "updated_at"],
    "pin_location": ["peer_id", "peer_name", "region"],
    "pin": ["status", "updated_at"],
    "upload": ["name", "updated_at", "deleted_at"],
    "backup": [],
    "pin_request": ["attempts", "updated_at"],
    "pin_sync_request": [],
}
DEDUP_ORDER = dict.fromkeys(ALL_TABLES, "doc_id") | dict.fromkeys(
    ("content", "upload"), "updated_at DESC, doc_id DESC"
)


def deduplicate(table: str, relation: str) -> str:
    return first_per_key(relation, MERGE_KEY[table], DEDUP_ORDER[table])


def merge_batch(
    table: str, target: str, batch: str, extra_columns: str = "", key: str | None = None
) -> str:
    """Select the upsert result with each row's action. ``extra_columns`` may use ``t`` (target) and ``b`` (batch)."""
    primary_key = COLUMNS[table][0]
    update_condition = (
        "b.updated_at > t.updated_at"
        if table == "upload"
        else str(bool(UPDATE_COLUMNS[table]))
    )
    action = f"""CASE WHEN t.{primary_key} IS NULL THEN 'inserted' WHEN b.{primary_key} IS NULL THEN 'untouched'
        WHEN {update_condition} THEN 'updated' ELSE 'skipped' END"""

    def merged_column_sql(column: str) -> str:
        write_actions = (
            "('inserted', 'updated')"
            if column in UPDATE_COLUMNS[table]
            else "('inserted')"
        )
        return f"CASE WHEN {action} IN {write_actions} THEN b.{column} ELSE t.{column} END AS {column}"

    join_condition = " AND ".join(
        f"t.{column} = b.{column}" for column in (key or MERGE_KEY[table]).split(", ")
    )
    return f"""(
        WITH held AS MATERIALIZED (SELECT * FROM {target})
        SELECT {", ".join(map(merged_column_sql, COLUMNS[table]))}, {action} AS action {extra_columns and ","} {extra_columns}
        FROM held t FULL JOIN {batch} b ON {join_condition}
        WHERE t.{primary_key} IS NOT NULL OR b.{primary_key} NOT IN (SELECT {primary_key} FROM held))"""


FOREIGN_KEYS = {
    "auth_key": {"user_id": "user"},
    "pin": {"content_cid": "content", "pin_location_id": "pin_location"},
    "upload": {"user_id": "user", "auth_key_id": "auth_key", "content_cid": "content"},
    "backup": {"upload_id": "upload"},
    "pin_request": {"content_cid": "content"},
    "pin_sync_request": {"pin_id": "pin"},
}
RESUME_FROM = f"(SELECT coalesce(arg_max(dump_ended_at, id), {midnight('1970-01-01')}) FROM migration_tracker)"


def has_parents(table: str, run: str) -> str:
    checks = [
        f"({column} IS NULL OR {column} IN (SELECT {COLUMNS[parent][0]} FROM {run}_{parent}))"
        for column, parent in FOREIGN_KEYS.get(table, {}).items()
    ]
    return " AND ".join(["true", *checks])


def _rejected_versions_sql(table: str, runs: Sequence[str]) -> str:
    select_versions = "SELECT doc_id, changed_at FROM"
    return union(
        f"{select_versions} {run}_{table}_flat EXCEPT {select_versions} {run}_{table}_fit"
        for run in runs
    )


def build_run_ctes(
    run: str,
    tables: list[str],
    end: str,
    start: str = BEGINNING,
    after: str = "",
    retrying: Sequence[str] = (),
    winner: dict[str, str] = DEDUP_ORDER,
) -> str:
    """Build a run's CTEs: ``<run>_<table>_flat``, ``_fit`` (valid rows whose parents exist) and the resulting table."""
    ctes = {}
    for table in tables:
        name = f"{run}_{table}"
        retry_filter = (
            f"SEMI JOIN ({_rejected_versions_sql(table, retrying)}) USING (doc_id, changed_at)"
            if retrying
            else ""
        )
        ctes[f"{name}_flat"] = f"SELECT * FROM {flat(table, end, start)} {retry_filter}"
        relation = f"{name}_flat"
        if table == "backup":
            select_remapped = (
                "SELECT b.* REPLACE (coalesce(survivor, upload_id) AS upload_id)"
            )
            relation = f"({select_remapped} FROM {relation} b LEFT JOIN {run}_absorbed ON upload_id = absorbed)"
        ctes[f"{name}_fit"] = (
            f"SELECT * FROM {relation} WHERE sound AND {has_parents(table, run)}"
        )
        batch = first_per_key(f"{name}_fit", MERGE_KEY[table], winner[table])
        ctes[name] = (
            f"SELECT * FROM {merge_batch(table, f'{after}_{table}', batch) if after else batch}"
        )
        if table == "upload":
            matched_uploads = f"{name}_fit f JOIN {name} t USING (user_id, source_cid)"
            current_id_map = (
                f"SELECT f.id AS absorbed, t.id AS survivor FROM {matched_uploads}"
            )
            previous_id_map = f"SELECT * FROM {after}_absorbed WHERE absorbed NOT IN (SELECT absorbed FROM ({current_id_map}))"
            ctes[f"{run}_absorbed"] = (
                f"{current_id_map} UNION ALL {previous_id_map}"
                if after
                else current_id_map
            )
    return ", ".join(
        f"{name} AS MATERIALIZED ({statement})" for name, statement in ctes.items()
    )


def with_row_key(table: str, relation: str, label: str = "") -> str:
    return f"SELECT '{label or table}' AS table_name, {COLUMNS[table][0]}::VARCHAR AS row_key, * FROM {relation}"


def with_new_cid(table: str, column: str) -> str:
    """Add a ``new_cid`` column that converts legacy CIDs to canonical form and leaves other values unchanged."""
    new_cid = f"CASE WHEN starts_with({column}, 'Qm') THEN canonical ELSE {column} END"
    return f"(SELECT *, {new_cid} AS new_cid FROM {with_canonical_cid(table, column, 'canonical')})"
