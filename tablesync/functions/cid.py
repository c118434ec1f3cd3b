"""Normalize content identifiers (CIDs) to their canonical encoding: CIDv1 in lowercase base32.

Spark supports neither base58 nor base32, so this is the only column function that needs a Python UDF.
Only values that look like base58-encoded CIDs are sent to Python.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Encoding alphabets and the base58btc CID formats: CIDv0, and CIDv1 with the multibase prefix z.
BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE58_CID_PATTERN = rf"\A(Qm[{BASE58}]{{44}}|z[{BASE58}]+)\z"
LEGACY_PREFIX = "Qm"

# Multiformat codes: a 32-byte SHA-256 digest, and CIDv1 with the DAG-PB or raw codec.
SHA256_HEADER = b"\x12\x20"
DAG_PB_HEADER = b"\x01\x70"
RAW_HEADER = b"\x01\x55"

_DIGIT_VALUES = bytes.maketrans(BASE58.encode(), bytes(range(58)))
_BASE32_TABLE = bytes.maketrans(bytes(range(32)), BASE32.encode())
# Number of base58 digits that fit in a 64-bit integer.
_DIGITS_PER_GROUP = 10


def cid_text(binary: bytes) -> str:
    """Encode a binary CID as its canonical string."""
    return _encode_base32_cids([binary])[0]


def _encode_base32_cids(binaries: Sequence[bytes]) -> list[str]:
    """Base32-encode a batch of CIDs. Each is padded to a multiple of five bytes, as five bytes map to eight characters."""
    padded = [binary + bytes(-len(binary) % 5) for binary in binaries]
    bits = np.unpackbits(np.frombuffer(b"".join(padded), np.uint8)).reshape(-1, 5)
    encoded = (
        (bits @ np.uint8([16, 8, 4, 2, 1])).tobytes().translate(_BASE32_TABLE).decode()
    )
    offsets = accumulate((len(binary) // 5 * 8 for binary in padded), initial=0)
    return [
        "b" + encoded[offset : offset + (len(binary) * 8 + 4) // 5]
        for binary, offset in zip(binaries, offsets)
    ]


def _decode_base58(texts: Sequence[str]) -> Iterator[bytes]:
    """Decode base58 strings. NumPy converts each digit group, cutting Python loop iterations tenfold."""
    padded_texts = ["1" * (-len(text) % _DIGITS_PER_GROUP) + text for text in texts]
    digits = np.frombuffer(
        "".join(padded_texts).encode().translate(_DIGIT_VALUES), np.uint8
    ).reshape(-1, _DIGITS_PER_GROUP)
    groups = iter(
        (digits @ 58 ** np.arange(_DIGITS_PER_GROUP, dtype=np.int64)[::-1]).tolist()
    )
    base = 58**_DIGITS_PER_GROUP
    for text, padded_text in zip(texts, padded_texts):
        number = 0
        for group in islice(groups, len(padded_text) // _DIGITS_PER_GROUP):
            number = number * base + group
        leading_zeros = len(text) - len(text.lstrip("1"))
        yield number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)


def _is_cid_v1(binary: bytes) -> bool:
    """Check for four minimally encoded varints (1, codec, hash, length) followed by a digest of that length."""
    header, value, shift = [], 0, 0
    for position, byte in enumerate(binary, start=1):
        value |= (byte & 0x7F) << shift
        if byte & 0x80:
            shift += 7
            continue
        if shift and not byte:
            return False
        header.append(value)
        if len(header) == 4:
            return header[0] == 1 and value == len(binary) - position
        value = shift = 0
    return False


def _to_cid_v1(text: str, binary: bytes) -> bytes:
    """Convert a decoded CID to binary CIDv1, or return empty bytes if it is invalid."""
    if text.startswith(LEGACY_PREFIX):
        return DAG_PB_HEADER + binary if binary.startswith(SHA256_HEADER) else b""
    return binary if _is_cid_v1(binary) else b""


def _canonicalize_batch(spellings: pa.Array) -> pa.Array:
    dict_array = spellings.dictionary_encode()
    texts = dict_array.dictionary.to_pylist()
    binaries = list(
        map(
            _to_cid_v1,
            texts,
            _decode_base58([text.removeprefix("z") for text in texts]),
        )
    )
    canonical_cids = [
        text if binary else None
        for text, binary in zip(_encode_base32_cids(binaries), binaries)
    ]
    return pa.array(canonical_cids, pa.string()).take(dict_array.indices)


def canonical_cid(cid: Column) -> Column:
    """Convert base58 CIDs to canonical form. Other strings and nulls pass through unchanged."""
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in filters.
    canonicalize_udf = F.arrow_udf(
        _canonicalize_batch, StringType()
    ).asNondeterministic()
    return F.coalesce(canonicalize_udf(F.when(cid.rlike(BASE58_CID_PATTERN), cid)), cid)


def canonical_if_legacy(cid: Column) -> Column:
    """Convert only CIDv0 values to canonical form."""
    return F.coalesce(canonical_cid(F.when(cid.startswith(LEGACY_PREFIX), cid)), cid)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
