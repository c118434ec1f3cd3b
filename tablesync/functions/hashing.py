"""Order-independent dataset fingerprints and deterministic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.numbers import wide_sum

_WORD_DIGITS = 15


def serialize_row(columns: Sequence[str], dtypes: Mapping[str, str]) -> Column:
    """Serialize a row to JSON, preserving null versus '', column boundaries and microsecond precision."""
    values = [
        F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in columns
    ]
    return F.to_json(
        F.struct(*values), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of a row's values."""
    return F.sha2(serialize_row(columns, dict(df.dtypes)), 256)


def digest_word(digest: Column, index: int) -> Column:
    """Extract 60 bits of a hex digest as an integer. Sums of these are order-independent but sensitive to duplicates."""
    return F.conv(
        F.substring(digest, 1 + index * _WORD_DIGITS, _WORD_DIGITS), 16, 10
    ).cast("bigint")


def fingerprint(digest: Column) -> Column:
    """Aggregate row digests into a single hash that depends only on the multiset of rows."""
    totals = [
        F.count(digest),
        *(wide_sum(digest_word(digest, index)) for index in range(2)),
    ]
    return F.sha2(F.concat_ws(":", *(total.cast("string") for total in totals)), 256)


def in_sample(key: Column, fraction: float) -> Column:
    """Return whether the key's SHA-256 falls in the lowest ``fraction`` of the hash space."""
    return digest_word(F.sha2(key.cast("string"), 256), 0) < int(
        fraction * 16**_WORD_DIGITS
    )
