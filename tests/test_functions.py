from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions import json_paths
from tablesync.functions.cid import canonical_cid, canonical_if_legacy
from tablesync.functions.hashing import fingerprint, row_digest
from tablesync.functions.numbers import floor_div, parse_id, parse_integer
from tablesync.functions.times import (
    Period,
    instant,
    iso_text,
    parse_time,
    utc_day,
    utc_hour,
)
from tablesync.model.spec import snake_case
from tablesync.operators.fields import parse_json_bodies
from tablesync.runtime.frames import literal_rows
from tests import support
from tests.awkward_data import (
    EDGE_CASE_BODIES,
    EDGE_CASE_TIMESTAMPS,
    base32,
    encode_base58,
    spellings,
)
from tests.support import collect_rows

HELLO_CID = "bafybeibm6jg3ux5qumhcn2b3flc3tyu6dmlb4xa7u5bf44yegnrjhc4yeq"
few_examples = settings(max_examples=12, deadline=None, database=None)


def apply(spark, column_func, values, sql_type="string") -> list:
    df = literal_rows(spark, enumerate(values), f"position int, value {sql_type}")
    return [
        row[1]
        for row in collect_rows(
            df.select("position", column_func(F.col("value")).alias("result"))
        )
    ]


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def test_known_cids_are_normalized(spark):
    vectors = {
        "QmdfTbBqBPQ7VNxZEYEj14VmRuZBkqFbiwReogJgS1zR1n": "bafybeihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku",
        "QmRN6wdp1S2A5EtjW9A3M1vKSBuQQGcgvuhoMUoEz4iiT5": HELLO_CID,
        "zdj7WYTMK4sruVkwxCfEt7fDPkt4Q6r7p2poE7L2HBuoWHcd1": HELLO_CID,
        "zb2rhZfjRh2FHHB2RkHVEvL2vJnCTcu7kwRqgVsf9gpkLgteo": HELLO_CID.replace(
            "bafybei", "bafkrei"
        ),
    }
    assert apply(spark, canonical_cid, vectors) == list(vectors.values())


def test_unparseable_cids_pass_through_unchanged(spark):
    legacy_cid, base58_cid, base32_cid = spellings(1)
    # Synthetic malformed CIDs, plus null and base32 values.
    inputs = [
        None,
        "",
        "Qm0OIl",
        "z",
        base32_cid,
        base32_cid.upper(),
        f" {legacy_cid}",
        f"{legacy_cid}\n",
        base58_cid[:-1],
    ]
    inputs += [
        "Qm" + "z" * 44,
        "z" + legacy_cid,
        "z" + encode_base58(b"\x00\x01\x55\x00\x00"),
    ]
    inputs += [
        "z" + encode_base58(b"\x01\xd5\x00\x00\x00"),
        "z" + encode_base58(b"\x02\x55\x00\x00"),
        "z" + encode_base58(b"\x01\x55\x80"),
    ]
    assert apply(spark, canonical_cid, inputs) == inputs
    assert apply(spark, canonical_cid, [None, None]) == [None, None]


def test_only_cid_v0_is_treated_as_legacy(spark):
    legacy_cid, base58_cid, base32_cid = spellings(1)
    assert apply(spark, canonical_if_legacy, [legacy_cid, base58_cid]) == [
        base32_cid,
        base58_cid,
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**40), st.integers(0, 2**20), st.binary(max_size=300)
        ),
        min_size=1,
    )
)
def test_cid_v1_normalization_preserves_bytes_and_is_idempotent(spark, parts):
    binary_cids = [
        b"\x01"
        + encode_varint(codec)
        + encode_varint(hash_code)
        + encode_varint(len(digest))
        + digest
        for codec, hash_code, digest in parts
    ]
    expected = [base32(cid) for cid in binary_cids]
    assert (
        apply(
            spark,
            canonical_cid,
            ["z" + encode_base58(cid) for cid in binary_cids] + expected,
        )
        == expected * 2
    )


def test_timestamps_are_truncated_to_microseconds(spark):
    inputs = [
        "2021-07-01T01:02:03Z",
        "2021-07-01T01:02:03.5Z",
        "2021-07-01T01:02:03.999999999Z",
    ]
    expected = [
        datetime(2021, 7, 1, 1, 2, 3, micros, UTC) for micros in (0, 500_000, 999_999)
    ]
    assert apply(spark, parse_time, inputs) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = EDGE_CASE_TIMESTAMPS[:-1]
    assert apply(spark, parse_time, invalid_timestamps) == [None] * len(
        invalid_timestamps
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    timestamps = [
        instant("2021-11-07T06:30:00.999999"),
        instant("1969-12-31T23:59:59.999999"),
        None,
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert apply(spark, utc_day, timestamps, "timestamp") == [
            date(2021, 11, 7),
            date(1969, 12, 31),
            None,
        ]
        assert apply(spark, utc_hour, timestamps, "timestamp")[:2] == [
            instant("2021-11-07T06"),
            instant("1969-12-31T23"),
        ]
        iso_strings = apply(spark, iso_text, timestamps, "timestamp")
    assert iso_strings == ["2021-11-07T06:30:00.999Z", "1969-12-31T23:59:59.999Z", None]


@pytest.mark.parametrize(
    "value",
    [
        "2021-11-01",
        "2021-11-01T01:00:00+01:00",
        1635724800000,
        "1635724800000",
        date(2021, 11, 1),
    ],
)
def test_instant_accepts_multiple_input_formats(value):
    assert instant(value) == datetime(2021, 11, 1, tzinfo=UTC)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period("2021-11-02", "2021-11-01")


def test_numbers_are_parsed_strictly(spark):
    inputs = [
        "309999999999999999",
        "007",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "٣",
        "",
        str(2**63),
        None,
    ]
    assert apply(spark, parse_id, inputs) == [309999999999999999, 7] + [None] * 9
    assert apply(spark, parse_integer, inputs) == [None, 7, -1] + [None] * 8


def test_floor_division_is_exact(spark):
    numbers = [-(2**63), -11, -10, -1, 0, 9, 309_999_999_999_999_999, 2**63 - 1]
    assert apply(spark, lambda value: floor_div(value, 10), numbers, "bigint") == [
        n // 10 for n in numbers
    ]


def test_snake_case():
    names = ["publicAddress", "PinSyncRequest", "cid", "sourceCID", "CIDIndex"]
    assert list(map(snake_case, names)) == [
        "public_address",
        "pin_sync_request",
        "cid",
        "source_cid",
        "cid_index",
    ]


def _infer_types_with_python(body: str | None) -> list | None:
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    try:
        parsed = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return (
        [[key, type_names.get(type(value), "null")] for key, value in parsed.items()]
        if isinstance(parsed, dict)
        else None
    )


def _infer_types_with_spark(spark, bodies: list) -> list:
    members = F.col("data")
    keys = json_paths.keys(members)
    types = F.transform(
        keys,
        lambda k: F.array(k, json_paths.type_of(json_paths.get_member(members, k))),
    )
    parsed_df = parse_json_bodies(
        literal_rows(spark, enumerate(bodies), "position int, body string")
    )
    return [
        row[1]
        for row in collect_rows(parsed_df.select("position", types.alias("types")))
    ]


def test_json_parsing_matches_python_for_edge_cases(spark):
    bodies = [
        *EDGE_CASE_BODIES,
        '{"a":"3","b":3,"a":null}',
        '{"c\\u0069d":"{}"}',
        "{}] x",
        "{},{}",
        '{"a":"\\x"}',
    ]
    assert _infer_types_with_spark(spark, bodies) == list(
        map(_infer_types_with_python, bodies)
    )


json_text = st.text('as"\\{}[],: \n/é📦', max_size=6)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | json_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(json_text, children, max_size=3),
    max_leaves=6,
)


@few_examples
@given(st.dictionaries(json_text, json_values, min_size=1, max_size=4))
def test_json_parsing_matches_python_for_truncated_or_corrupt_input(spark, document):
    body = json.dumps(document, ensure_ascii=False)
    offsets = range(len(body))
    bodies = [
        body,
        body + body,
        *(body[:i] for i in offsets),
        *(body[:i] + body[i + 1 :] for i in offsets),
    ]
    assert _infer_types_with_spark(spark, bodies) == list(
        map(_infer_types_with_python, bodies)
    )


def test_fingerprint_ignores_row_order_and_detects_data_changes(spark):
    def compute_fingerprint(rows):
        df = literal_rows(spark, rows, "a string, b string, at timestamp")
        digests_df = df.select(row_digest(df, df.columns).alias("digest"))
        return digests_df.agg(fingerprint(F.col("digest"))).first()[0]

    noon = instant("2021-07-01T12:00")
    row = ("ab", None, None)
    other_row = ("c", "d", None)
    variants = [
        [],
        [row],
        [row, row],
        [row] * 3,
        [("ab", "", None)],
        [("a", "b", None)],
        [(None, "ab", None)],
    ]
    variants += [[("ab", None, noon)], [("ab", None, noon.replace(microsecond=1))]]
    assert compute_fingerprint([row, other_row]) == compute_fingerprint(
        [other_row, row]
    )
    assert len(set(map(compute_fingerprint, variants))) == len(variants)
