"""The nine source collections of a file storage service and their target tables."""

from __future__ import annotations

from tablesync.functions.cid import canonical_cid
from tablesync.model.spec import (
    Collection,
    ColumnSpec,
    Counter,
    Field,
    ForeignKey,
    FieldKind,
    MergeRule,
    RuntimeTimestamp,
    TableGroup,
    TableSpec,
    highest,
    lowest,
)

# Allowed values for pin status and upload type.
PIN_STATUSES = ("Queued", "Pinning", "Pinned", "Failed", "Unpinned")
UPLOAD_TYPES = ("Archive", "Blob", "Multipart")

_CREATED = Field("created", FieldKind.TIME)
_UPDATED = Field("updated", FieldKind.TIME)
_DELETED = Field("deleted", FieldKind.TIME)

_ID = ColumnSpec("id", "bigint", required=True)
_INSERTED_AT = ColumnSpec(
    "inserted_at",
    "timestamp",
    required=True,
    source="created",
    default=RuntimeTimestamp.RUN_TIME,
)
# Fall back to the change time rather than wall-clock time, so replaying a window is idempotent.
_UPDATED_AT = ColumnSpec(
    "updated_at",
    "timestamp",
    required=True,
    source="updated",
    fallback=RuntimeTimestamp.CHANGE_TIME,
    default=RuntimeTimestamp.RUN_TIME,
)
_DELETED_AT = ColumnSpec("deleted_at", "timestamp", source="deleted")
_CONTENT_CID = ColumnSpec(
    "content_cid", required=True, via="content", source="cid", convert=canonical_cid
)
_LATEST_DOCUMENT_ORDER = (highest("updated_at"), highest("doc_id"))

USER = TableSpec(
    "user",
    Collection(
        "User",
        "user_docs",
        (
            Field("name"),
            Field("picture"),
            Field("email"),
            Field("issuer"),
            Field("github"),
            Field("publicAddress"),
            _CREATED,
            _UPDATED,
        ),
    ),
    (
        _ID,
        ColumnSpec("name", required=True),
        ColumnSpec("picture"),
        ColumnSpec("email", required=True, private=True),
        ColumnSpec("issuer", required=True),
        ColumnSpec("github"),
        ColumnSpec("public_address", required=True),
        _INSERTED_AT,
        _UPDATED_AT,
    ),
    MergeRule(update=("name", "picture", "email", "github", "updated_at")),
)

AUTH_KEY = TableSpec(
    "auth_key",
    Collection(
        "AuthToken",
        "auth_token_docs",
        (
            Field("name"),
            Field("secret"),
            Field("user", FieldKind.REF, points_to=USER.collection),
            _CREATED,
            _UPDATED,
            _DELETED,
        ),
    ),
    (
        _ID,
        ColumnSpec("name", required=True),
        ColumnSpec("secret", required=True, private=True),
        ColumnSpec("user_id", "bigint", required=True, source="user"),
        _INSERTED_AT,
        _UPDATED_AT,
        _DELETED_AT,
    ),
    MergeRule(update=("name", "updated_at", "deleted_at")),
    (ForeignKey("user_id", USER),),
)

CONTENT = TableSpec(
    "content",
    Collection(
        "Content",
        "content_docs",
        (Field("cid"), Field("dagSize", FieldKind.BIGINT), _CREATED, _UPDATED),
    ),
    (
        ColumnSpec("cid", required=True, convert=canonical_cid),
        ColumnSpec("dag_size", "bigint", fallback=0),
        _INSERTED_AT,
        _UPDATED_AT,
    ),
    MergeRule(
        key=("cid",), update=("dag_size", "updated_at"), prefer=_LATEST_DOCUMENT_ORDER
    ),
)

PIN_LOCATION = TableSpec(
    "pin_location",
    Collection(
        "PinLocation",
        "pin_location_docs",
        (Field("peerId"), Field("peerName"), Field("region")),
        indexed=False,
    ),
    (
        _ID,
        ColumnSpec("peer_id", required=True, fallback=""),
        ColumnSpec("peer_name", fallback=""),
        ColumnSpec("region"),
    ),
    MergeRule(update=("peer_id", "peer_name", "region")),
)

PIN = TableSpec(
    "pin",
    Collection(
        "Pin",
        "pin_docs",
        (
            Field("status", labels=PIN_STATUSES),
            Field("content", FieldKind.REF, points_to=CONTENT.collection),
            Field("location", FieldKind.REF, points_to=PIN_LOCATION.collection),
            _CREATED,
            _UPDATED,
        ),
    ),
    (
        _ID,
        ColumnSpec("status", required=True, labels=PIN_STATUSES),
        _CONTENT_CID,
        ColumnSpec("pin_location_id", "bigint", required=True, source="location"),
        _INSERTED_AT,
        _UPDATED_AT,
    ),
    MergeRule(update=("status", "updated_at")),
    (ForeignKey("content_cid", CONTENT), ForeignKey("pin_location_id", PIN_LOCATION)),
)

UPLOAD = TableSpec(
    "upload",
    Collection(
        "Upload",
        "upload_docs",
        (
            Field("user", FieldKind.REF, points_to=USER.collection),
            Field("authToken", FieldKind.REF, points_to=AUTH_KEY.collection),
            Field("content", FieldKind.REF, points_to=CONTENT.collection),
            Field("type", labels=UPLOAD_TYPES),
            Field("name"),
            _CREATED,
            _UPDATED,
            _DELETED,
        ),
    ),
    (
        _ID,
        ColumnSpec("user_id", "bigint", required=True, source="user"),
        ColumnSpec("auth_key_id", "bigint", source="authToken"),
        _CONTENT_CID,
        ColumnSpec("source_cid", required=True, via="content", source="cid"),
        ColumnSpec("type", required=True, labels=UPLOAD_TYPES),
        ColumnSpec("name"),
        _INSERTED_AT,
        _UPDATED_AT,
        _DELETED_AT,
    ),
    MergeRule(
        key=("user_id", "source_cid"),
        update=("name", "updated_at", "deleted_at"),
        if_newer=("updated_at",),
        prefer=_LATEST_DOCUMENT_ORDER,
    ),
    (
        ForeignKey("user_id", USER),
        ForeignKey("auth_key_id", AUTH_KEY),
        ForeignKey("content_cid", CONTENT),
    ),
)

BACKUP = TableSpec(
    "backup",
    Collection(
        "Backup",
        "backup_docs",
        (
            Field("upload", FieldKind.SHORT_REF, points_to=UPLOAD.collection),
            Field("url"),
            _CREATED,
        ),
    ),
    (
        _ID,
        ColumnSpec("upload_id", "bigint", required=True, source="upload"),
        ColumnSpec("url", required=True),
        _INSERTED_AT,
    ),
    MergeRule(key=("url",), prefer=(lowest("id"),)),
    (ForeignKey("upload_id", UPLOAD, cascade=True),),
)

PIN_REQUEST = TableSpec(
    "pin_request",
    Collection(
        "PinRequest",
        "request_docs",
        (Field("cid"), Field("attempts", FieldKind.INT), _CREATED, _UPDATED),
        raw_json=True,
    ),
    (
        _ID,
        ColumnSpec("content_cid", required=True, source="cid", convert=canonical_cid),
        ColumnSpec("attempts", "int", default=0),
        _INSERTED_AT,
        _UPDATED_AT,
    ),
    MergeRule(update=("attempts", "updated_at")),
    (ForeignKey("content_cid", CONTENT),),
)

PIN_SYNC_REQUEST = TableSpec(
    "pin_sync_request",
    Collection(
        "PinSyncRequest",
        "request_docs",
        (Field("pin", FieldKind.SHORT_REF, points_to=PIN.collection), _CREATED),
        raw_json=True,
    ),
    (_ID, ColumnSpec("pin_id", "bigint", required=True, source="pin"), _INSERTED_AT),
    foreign_keys=(ForeignKey("pin_id", PIN),),
)

# The source's running counters, and the start time for counters with no saved state.
COUNTING_SINCE = "2021-07-01"
COUNTERS = (
    Counter("users_total_v2", "users", USER, COUNTING_SINCE),
    Counter("content_total", "cids", CONTENT, COUNTING_SINCE, dates_report=True),
    Counter("uploads_total_v2", "uploads", UPLOAD, COUNTING_SINCE),
    Counter("pins_total_v2", "pins", PIN, COUNTING_SINCE),
)

CORE = TableGroup(
    "core",
    (USER, AUTH_KEY, CONTENT, PIN_LOCATION, PIN, UPLOAD, BACKUP),
    "migration_tracker",
    COUNTERS,
)
REQUESTS = TableGroup(
    "requests", (PIN_REQUEST, PIN_SYNC_REQUEST), "request_migration_tracker"
)
ALL_TABLES = CORE.tables + REQUESTS.tables
INDEXED_CORE_TABLES = tuple(table for table in CORE.tables if table.collection.indexed)
