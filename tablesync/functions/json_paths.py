"""Strict, type-aware parsing of schemaless JSON, entirely inside the JVM.

``from_json`` alone cannot distinguish ``"3"`` from ``3`` and ignores text after the first value, while
``parse_json`` rejects documents with duplicate keys. Every JSON string is therefore prefixed with a
one-character marker before parsing. A *node* is then a string whose first character identifies its
JSON type, and an object is a map from prefixed keys to nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MEMBERS_SCHEMA = "map<string,string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_body(body: Column) -> Column:
    """Parse a JSON string. Select the result as a separate column, then call ``members`` on it.

    The body is parsed as the first element of an array that ends with an unprefixed sentinel key. The input
    cannot forge that key, so finding it in the second element proves that the body was exactly one value.
    """
    prefixed = F.regexp_replace(body, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"end":0}]}'))
    return F.from_json(
        wrapped, f"items array<{_MEMBERS_SCHEMA}>, damaged string", _STRICT_JSON_OPTIONS
    )


def members(parsed: Column) -> Column:
    """Return the top-level members of a parsed body, or null unless it is exactly one valid JSON object."""
    items = parsed["items"]
    return F.when(
        parsed["damaged"].isNull() & F.map_contains_key(F.get(items, 1), "end"),
        F.get(items, 0),
    )


def keys(object_members: Column) -> Column:
    """Return an object's distinct keys."""
    return F.transform(F.array_distinct(F.map_keys(object_members)), string_of)


def get_member(object_members: Column, key: Column) -> Column:
    """Return the node for ``key``, using the last occurrence of a duplicate key. JSON null becomes SQL null."""
    reverse_position = F.array_position(
        F.reverse(F.map_keys(object_members)), F.concat(F.lit(_STRING_MARKER), key)
    )
    return F.get(
        F.reverse(F.map_values(object_members)), reverse_position.cast("int") - 1
    )


def get_node_at_path(object_members: Column, path: Sequence[str]) -> Column:
    """Return the node at a path of object keys, or null if the path does not exist."""
    node = get_member(object_members, F.lit(path[0]))
    for key in path[1:]:
        node = F.from_json(node, f"`{_STRING_MARKER}{key}` string")[
            _STRING_MARKER + key
        ]
    return node


def string_of(node: Column) -> Column:
    """Return the value of a JSON string node, or null for any other type."""
    return F.when(node.startswith(_STRING_MARKER), F.substr(node, F.lit(2)))


def type_of(node: Column) -> Column:
    return (
        F.when(node.isNull(), "null")
        .when(node.startswith(_STRING_MARKER), "string")
        .when(node.startswith("{"), "object")
        .when(node.startswith("["), "array")
        .when(node.isin("true", "false"), "boolean")
        .otherwise("number")
    )
