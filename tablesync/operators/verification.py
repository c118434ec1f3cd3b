"""Validate written rows against all table constraints in a single shuffle.

For each rule, ``claims`` flags the keys to check from written rows, and ``holds`` flags keys that exist in
stored rows. A unique constraint is violated if a checked key exists more than once. Any other constraint is
violated if a checked key has no match, which is always the case for rows that fail a not-null or label check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.hashing import serialize_row
from tablesync.model.spec import TableSpec
from tablesync.runtime.frames import union_all

_ENCODED_KEY_TYPE = "struct<rule: int, number: bigint, text: string>"


def violations(
    table: TableSpec,
    written: DataFrame,
    whole: DataFrame,
    parents: Mapping[str, DataFrame],
    *,
    by_hash: bool = False,
) -> DataFrame:
    """Return ``rule`` and ``count`` for each constraint violated by the newly ``written`` rows.

    ``whole`` contains the written rows plus all existing rows that could share a key with them; pass ``written``
    itself if there are no others. ``parents`` maps each foreign key column to its parent's keys.

    With ``by_hash``, only hashes of the unique keys are shuffled. Collisions may cause false positives,
    but never false negatives.
    """
    unique_keys = {f"unique {' '.join(key)}": key for key in table.unique_keys}
    foreign_keys = {f"foreign key {column}": (column,) for column in parents}
    row_checks = {f"not null {name}": F.col(name).isNull() for name in table.required}
    row_checks |= {
        f"label {c.name}": ~F.col(c.name).isin(*c.labels)
        for c in table.columns
        if c.labels
    }
    rules = [*unique_keys, *foreign_keys, *row_checks]
    dtypes = dict(written.dtypes)
    keys = unique_keys | foreign_keys | dict.fromkeys(row_checks, (table.primary_key,))
    encoded_keys = {
        rule: _encode_key(rules.index(rule), key, dtypes) for rule, key in keys.items()
    }
    if by_hash:
        encoded_keys |= {
            rule: _encode_hashed_key(rules.index(rule), key, dtypes)
            for rule, key in unique_keys.items()
        }
    is_unique_rule = F.col("rule") < len(unique_keys)

    keys_to_check = [
        F.when(
            row_checks[rule] if rule in row_checks else _is_key_not_null(keys[rule]),
            encoded_keys[rule],
        )
        for rule in rules
    ]
    written_keys_df = written.select(F.inline(F.array(*keys_to_check))).filter(
        F.col("rule").isNotNull()
    )
    key_dfs = [
        written_keys_df.withColumns(
            {"claims": F.lit(True), "holds": is_unique_rule & F.lit(whole is written)}
        )
    ]

    reference_dfs = {
        rule: parents[column].toDF(column) for rule, (column,) in foreign_keys.items()
    }
    reference_dfs |= {} if whole is written else dict.fromkeys(unique_keys, whole)
    for rule, reference_df in reference_dfs.items():
        existing_keys_df = reference_df.select(encoded_keys[rule].alias("entry"))
        key_dfs.append(
            existing_keys_df.select(
                "entry.*", F.lit(False).alias("claims"), F.lit(True).alias("holds")
            )
        )

    by_key = union_all(key_dfs).groupBy("rule", "number", "text")
    key_counts_df = by_key.agg(
        F.bool_or("claims").alias("claimed"), F.count_if("holds").alias("holders")
    )
    is_violation = F.col("claimed") & F.when(
        is_unique_rule, F.col("holders") > 1
    ).otherwise(F.col("holders") == 0)
    return (
        key_counts_df.filter(is_violation)
        .groupBy(F.lit(rules)[F.col("rule")].alias("rule"))
        .count()
    )


def _is_key_not_null(key: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in key))


def _encode_hashed_key(
    rule_id: int, key: Sequence[str], dtypes: Mapping[str, str]
) -> Column:
    return F.struct(
        F.lit(rule_id), F.xxhash64(_encode_key(rule_id, key, dtypes)), F.lit(None)
    ).cast(_ENCODED_KEY_TYPE)


def _encode_key(rule_id: int, key: Sequence[str], dtypes: Mapping[str, str]) -> Column:
    """Losslessly encode a key as a bigint and a string so that keys of any type share one schema."""
    bigint_columns = [name for name in key if dtypes[name] == "bigint"][:1]
    text_columns = [name for name in key if name not in bigint_columns]
    if text_columns and [dtypes[name] for name in text_columns] != ["string"]:
        text_columns = [serialize_row(text_columns, dtypes)]
    return F.struct(
        F.lit(rule_id),
        *(bigint_columns or [F.lit(None)]),
        *(text_columns or [F.lit(None)]),
    ).cast(_ENCODED_KEY_TYPE)
