"""Generate a small input dataset with a high proportion of edge cases.

All data is synthetic, including the e-mail addresses, the secrets and the malformed text.
Values are drawn from small pools, so key changes, key collisions and ties between documents are frequent.
"""

from __future__ import annotations

import base64
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.model.storage_service import ALL_TABLES, CORE, PIN_STATUSES, UPLOAD_TYPES
from tablesync.plans.ledger import LEDGER_SCHEMA

FIRST_ID = 309_999_999_999_999_990
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    '"open',
    'x"y"z',
    "back\\slash\\",
    '\\"',
    "NULL",
    "\\N",
    "\\.",
    "#note",
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "\n",
    "\r",
    "end\r\n",
    "tab\t",
    "\x00",
    "nul\x00inside",
    "﻿mark",
    "café",
    "café",
    "İ.TXT",
    "📦.mp4",
    "a.tar.GZ",
    "a.toolong",
    "a.png\n",
    " ",
    "';--",
    "long" * 9_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NaN",
    "2021-02-30T00:00:00Z",
    "2021-10-01T24:00:00Z",
    "2021-10-01T00:00:60Z",
    "2021-10-01T00:00:00",
    "2021-10-01 00:00:00Z",
    "2021-10-01T00:00:00.Z",
    "2021-10-01T00:00:00.1234567890Z",
    "2021-10-01T00:00:00Z\n",
    " 2021-10-01T00:00:00Z",
    "2021-10-01T00:00:00+00:00",
    "٢٠٢١-10-01T00:00:00Z",
    "1969-12-31T23:59:59.9999999Z",
]
EDGE_CASE_IDS = [
    None,
    "",
    "-1",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "3.1e+17",
    "٣",
    str(2**63),
    str(2**63 - 1),
    "007",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '"text"',
    '{"cid": "cut',
    '{"cid":"a"} trailing',
    '{"cid":"a"}{"cid":"b"}',
    '{"cid":"a"},{"end":0}]}',
    "{'cid':'a'}",
    '{"cid":"a",}',
    '{"attempts":NaN}',
    '{"attempts":01}',
    '{"cid":"tab\t"}',
    '{"":1,"Cid":true,"a.b":[1],"x":{"cid":"nested"}}',
    '{"created":"2021-10-01T00:00:00Z","pin":7}',
    '{"created":{"value":20211001},"updated":{"value":["x"]},"pin":{"id":{"id":1}},"cid":{"a":1}}',
]
EDGE_CASE_ATTEMPTS = [
    '"3"',
    '"-3"',
    "-1",
    "2.5",
    "2.0",
    "1e2",
    "true",
    '""',
    '" 1"',
    '"many"',
    "2147483648",
    "null",
    "[1]",
]
BOUNDARY_TIMESTAMPS = [
    datetime(2021, month, 1, tzinfo=UTC) for month in (7, 10, 11, 12)
]


def encode_base58(data: bytes) -> str:
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    number, encoded = int.from_bytes(data), ""
    while number:
        number, digit = divmod(number, 58)
        encoded = alphabet[digit] + encoded
    return "1" * (len(data) - len(data.lstrip(b"\0"))) + encoded


def base32(data: bytes) -> str:
    return "b" + base64.b32encode(data).decode().lower().rstrip("=")


def spellings(seed: int) -> list[str]:
    """Return three encodings of the same CID: CIDv0, base58 CIDv1 and canonical base32 CIDv1."""
    multihash = b"\x12\x20" + hashlib.sha256(str(seed).encode()).digest()
    return [
        encode_base58(multihash),
        "z" + encode_base58(b"\x01\x70" + multihash),
        base32(b"\x01\x70" + multihash),
    ]


EDGE_CASE_CIDS = [
    None,
    "",
    "z",
    "Qm" + "z" * 44,
    "Qm" + "1" * 44,
    spellings(0)[0] + " ",
    spellings(0)[0] + "\n",
    spellings(0)[2] + " ",
    spellings(0)[2].upper(),
    spellings(0)[1][:-1],
    "z1" + spellings(0)[1][1:],
    "z" + spellings(0)[0],
    "z" + encode_base58(b"\x01\x55\x00\x00"),
    "z" + encode_base58(b"\x01\xd5\x00\x00\x01x"),
    "z" + encode_base58(b"\x01\xa9\x02\x00\xc8\x01" + bytes(200)),
]


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int, edge_case_rate: float):
        super().__init__(seed)
        self.odd_share = edge_case_rate

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < self.odd_share else default

    def moment(self) -> datetime:
        if self.random() < 0.15:
            return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
                microseconds=self.choice([-1, 0, 0, 1])
            )
        first_day = self.choice([0, 103, 103, 134])
        hours = self.randrange(24 * first_day, 24 * 175, 12)
        micros = self.choice([0, 0, 999_999, 123_456])
        return datetime(2021, 6, 20, tzinfo=UTC) + timedelta(
            hours=hours, microseconds=micros
        )

    def wrapped(self, value, *keys):
        for key in reversed(keys):
            value = None if value is None and self.random() < 0.5 else {key: value}
        return value

    def time(self, fill_rate: float = 1.0):
        text = self.moment().strftime("%Y-%m-%dT%H:%M:%S.%f") + self.choice(
            ["Z", "999Z"]
        )
        return self.wrapped(
            (
                self.mostly(text, EDGE_CASE_TIMESTAMPS)
                if self.random() < fill_rate
                else None
            ),
            "value",
        )

    def some_id(self, pool_size: int) -> int:
        """Return a skewed random id: about a third reference the first document, and a few reference no document."""
        return make_document_id(
            0 if self.random() < 1 / 3 else self.randrange(pool_size + 1)
        )

    def reference(self, pool_size: int, *keys: str):
        return self.wrapped(
            self.mostly(str(self.some_id(pool_size)), EDGE_CASE_IDS), *keys
        )

    def cid(self):
        return self.mostly(self.choice(spellings(self.randrange(16))), EDGE_CASE_CIDS)

    def text(self):
        return self.mostly(self.choice(EDGE_CASE_TEXTS), [None])

    def url(self) -> str:
        return f"https://example.org/{self.choice([0, self.randrange(60)])}{self.choice(['a', 'a', 'A', 'a '])}"

    def versions(self, num_docs: int, make_fields, **key_fields) -> list[dict]:
        """Generate versions with random field changes and some duplicates. The first document is a hot key."""
        rows = []
        for index in range(num_docs):
            fields = make_fields()
            for timestamp in sorted(
                {
                    self.moment()
                    for _ in range(num_docs if index == 0 else self.randint(1, 4))
                }
            ):
                fields = fields | {
                    name: value
                    for name, value in make_fields().items()
                    if self.random() < 0.4
                }
                payload = (
                    fields
                    if key_fields
                    else {"data": self.mostly(fields, [None, fields, fields])}
                )
                num_copies = self.choice([1] * 12 + [2, 2, 12])
                rows += [
                    {
                        "id": make_document_id(index),
                        "_ts": timestamp,
                        **key_fields,
                        **payload,
                    }
                ] * num_copies
        self.shuffle(rows)
        return rows

    def body(self) -> dict:
        members = [
            ("cid", json.dumps(self.cid())),
            ("attempts", self.choice(["0", "1", "2", "3"] * 6 + EDGE_CASE_ATTEMPTS)),
            (
                "pin",
                json.dumps(
                    self.choice([self.reference(90, "id"), {"id": self.some_id(90)}])
                ),
            ),
            ("created", json.dumps(self.time())),
            ("updated", json.dumps(self.time(0.7))),
            (
                "origin",
                '{"agent": "a \\"b\\" \\u00fc \\\\", "cid": null, "x": 1, "x": 2}',
            ),
        ]
        members += self.sample(
            [("cid", "3"), ("attempts", '"7"'), ("updated", "null")],
            self.choice([0, 0, 0, 1]),
        )
        self.shuffle(members)
        json_body = (
            "{"
            + self.choice([",", " ,\n "]).join(
                f'"{key}": {value}' for key, value in members
            )
            + "} "
        )
        return {
            "body": (
                self.choice(EDGE_CASE_BODIES)
                if self.random() < 3 * self.odd_share
                else json_body
            )
        }


def make_document_id(index: int) -> int:
    """Return an 18-digit id from one of a few distant clusters. Adjacent ids would collide if cast to double."""
    return FIRST_ID + index + index // 7 * 10 ** (11 + index % 5)


def generate_edge_case_tables(
    seed: int = 0, edge_case_rate: float = 0.06
) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed, edge_case_rate)

    def make_document_timestamps() -> dict:
        return {"created": rng.time(), "updated": rng.time(0.7)}

    def make_user() -> dict:
        email_template = rng.choice(
            [
                "{}@example.org",
                " {}@EXAMPLE.org ",
                "\t{}@example.org",
                "É{}@example.org",
            ]
        )
        return make_document_timestamps() | {
            "name": rng.text(),
            "picture": rng.choice([None, "p"]),
            "email": rng.mostly(
                email_template.format(rng.randrange(40)), [None, "", "  "]
            ),
            "issuer": rng.mostly(f"n{rng.randrange(50)}", [None, ""]),
            "github": rng.choice([None, "", f"n{rng.randrange(12)}"]),
            "publicAddress": rng.mostly(rng.choice("ab"), [None]),
        }

    def make_auth_token() -> dict:
        owner = rng.reference(30, "value", "id")
        return make_document_timestamps() | {
            "name": rng.text(),
            "secret": "made-up-" + rng.choice("ab"),
            "user": owner,
            "deleted": rng.time(0.4),
        }

    def make_content() -> dict:
        return make_document_timestamps() | {
            "cid": rng.cid(),
            "dagSize": rng.choice([None, 0, -5, 7, 900, 2**63 - 1]),
        }

    def make_pin_location() -> dict:
        return {
            name: rng.choice([None, "", "x"])
            for name in ("peerId", "peerName", "region")
        }

    def make_pin() -> dict:
        return make_document_timestamps() | {
            "status": rng.mostly(
                rng.choice(PIN_STATUSES[:3]), [None, "", "pinned", "Pinned "]
            ),
            "content": rng.reference(50, "value", "id"),
            "location": rng.reference(8, "value", "id"),
        }

    def make_upload() -> dict:
        return make_document_timestamps() | {
            "user": rng.reference(8, "value", "id"),
            "authToken": rng.choice([None, None, rng.reference(30, "value", "id")]),
            "content": rng.reference(14, "value", "id"),
            "type": rng.mostly(rng.choice(UPLOAD_TYPES), [None, "", "blob"]),
            "name": rng.text(),
            "deleted": rng.time(0.3),
        }

    def make_backup() -> dict:
        return {
            "upload": rng.reference(150, "id"),
            "url": rng.mostly(rng.url(), [None, ""]),
            "created": rng.time(),
        }

    def make_audit_timestamps() -> dict:
        return {"inserted_at": rng.moment(), "updated_at": rng.moment()}

    def make_stored_upload(index: int) -> dict:
        return make_audit_timestamps() | {
            "id": make_document_id(index),
            "user_id": rng.choice([rng.some_id(8), rng.some_id(34)]),
            "auth_key_id": rng.choice([None, rng.some_id(32)]),
            "content_cid": rng.choice(
                [rng.cid() or "", rng.cid() or "", spellings(index)[0]]
            ),
            "source_cid": rng.choice([spellings(0)[0], rng.cid() or ""]),
            "type": rng.choice(UPLOAD_TYPES),
            "name": (
                EDGE_CASE_TEXTS[index // 2]
                if index // 2 < len(EDGE_CASE_TEXTS)
                else rng.text()
            ),
            "deleted_at": rng.choice([None, rng.moment()]),
        }

    def make_ledger_run(index: int) -> dict:
        start = datetime(2021, 10, 1, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(60)
        )
        end = start + timedelta(hours=rng.choice([-12, 0, 1, 12, 12, 24, 60]))
        inserted_at = rng.choice(
            [
                None,
                *(end + timedelta(seconds=seconds) for seconds in (-9e4, 30.0005, 4e3)),
            ]
        )
        duration = rng.choice([None, 10**7, *[20_000 + abs(end - start).seconds] * 8])
        window = {"dump_started_at": start, "dump_ended_at": end}
        return {
            "id": 3 * index,
            "duration": duration,
            **window,
            "inserted_at": inserted_at,
        }

    stored_cids = (
        {rng.cid() or "" for _ in range(60)}
        | set(filter(None, EDGE_CASE_CIDS))
        | set(spellings(0))
    )
    open_runs = [
        {"id": day, "dump_ended_at": datetime(2021, 9, day, tzinfo=UTC)}
        for day in (4, 20)
    ]
    return {
        "user_docs": rng.versions(30, make_user),
        "auth_token_docs": rng.versions(30, make_auth_token),
        "content_docs": rng.versions(50, make_content),
        "pin_location_docs": rng.versions(8, make_pin_location),
        "pin_docs": rng.versions(90, make_pin),
        "upload_docs": rng.versions(150, make_upload),
        "backup_docs": rng.versions(200, make_backup),
        "request_docs": [
            row
            for name, count in (
                ("PinRequest", 90),
                ("PinSyncRequest", 90),
                ("pinrequest", 4),
            )
            for row in rng.versions(count, rng.body, collection_name=name)
        ],
        "stored_content": [
            make_audit_timestamps()
            | {"cid": cid, "dag_size": rng.choice([None, 0, 7, 2**63 - 1])}
            for cid in sorted(stored_cids)
        ],
        "stored_upload": [make_stored_upload(index) for index in range(0, 170, 2)],
        "stored_backup": [
            {
                "id": make_document_id(index),
                "upload_id": rng.some_id(150),
                "url": rng.url(),
                "inserted_at": rng.moment(),
            }
            for index in range(0, 220, 3)
        ],
        "migration_tracker": [make_ledger_run(index) for index in range(1, 40)]
        + open_runs,
        "stored_user": [
            make_audit_timestamps()
            | dict.fromkeys(("name", "email", "issuer", "public_address"), "x")
            | {"id": make_document_id(index)}
            for index in range(34)
            if index % 9 != 4
        ],
        "stored_auth_key": [
            make_audit_timestamps()
            | {
                "id": make_document_id(index),
                "name": "",
                "secret": "made-up",
                "user_id": rng.some_id(34),
            }
            for index in range(33)
            if index % 9 != 4
        ],
        "stored_pin_location": [
            {"id": make_document_id(index), "peer_id": ""}
            for index in (0, 1, 2, 4, 5, 6, 8, 9)
        ],
        "stored_pin": [
            make_audit_timestamps()
            | {
                "id": make_document_id(index),
                "status": rng.choice(PIN_STATUSES),
                "content_cid": rng.cid() or "",
            }
            | {"pin_location_id": rng.some_id(10)}
            for index in range(0, 110, 2)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables as Parquet files; omitted tables are written empty. Requires an active Spark session."""
    schemas = {
        table.collection.dataset: table.collection.schema for table in ALL_TABLES
    }
    schemas |= {f"stored_{table.name}": table.schema for table in CORE.tables}
    schemas["migration_tracker"] = LEDGER_SCHEMA
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
