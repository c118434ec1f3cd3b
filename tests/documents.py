"""Builders for individual valid source documents. All names, addresses and secrets are synthetic test data."""

from __future__ import annotations

from tablesync.functions.times import instant


def time(day: str) -> dict:
    return {"value": f"{day}T00:00:00Z"}


def ref(doc_id: int) -> dict:
    return {"value": {"id": str(doc_id)}}


def _version(doc_id: int, day: str, fields: dict) -> dict:
    return {"id": doc_id, "_ts": instant(day), "data": {"created": time(day), **fields}}


def user(doc_id: int, day: str, **fields) -> dict:
    required = {
        "name": "n",
        "email": "who@example.org",
        "issuer": "i",
        "publicAddress": "p",
    }
    return _version(doc_id, day, required | fields)


def auth_token(doc_id: int, day: str, owner: int) -> dict:
    return _version(
        doc_id, day, {"name": "key", "secret": "made-up-secret", "user": ref(owner)}
    )


def content(doc_id: int, day: str, cid: str, **fields) -> dict:
    return _version(doc_id, day, {"cid": cid} | fields)


def upload(
    doc_id: int, day: str, owner: int = 1, content_id: int = 1, **fields
) -> dict:
    return _version(
        doc_id,
        day,
        {"user": ref(owner), "content": ref(content_id), "type": "Blob"} | fields,
    )


def backup(doc_id: int, day: str, upload_id: int, url: str | None) -> dict:
    return _version(doc_id, day, {"upload": {"id": str(upload_id)}, "url": url})
