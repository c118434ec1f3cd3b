"""Write web pages to WARC archives and read them back, tolerating corruption."""

from __future__ import annotations

import io
import string
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.llm.documents import null_to_empty
from tablesync.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    encode_record,
    scan,
    sha1_label,
)
from tablesync.operators.skew import lookup_join
from tablesync.runtime.folders import Location
from tablesync.runtime.scratch import materialize

# Standard WARC profile URI for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
_COLUMN_TO_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "original_id": "warc-refers-to",
}
_BATCH_BYTES = 2**23
_BATCH_ROWS = 10_000
_BUFFER_BYTES = 2**22
_MAX_CONCURRENT_RENAMES = 32


class SalvageResult(NamedTuple):
    records: DataFrame
    gaps: DataFrame


def write_archives(
    df: DataFrame,
    path: str,
    captured_at: str,
    *,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 20_000,
) -> None:
    """Write one record per row of ``df`` (``page_id``, ``url``, ``html``) to a new directory of .warc.gz files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and its duplicates as revisits. Rows tied for that id are all responses, and null ids sort lowest. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are percent-encoded.

    Files go through Spark's output committer, so failed or repeated tasks leave no partial or duplicate output.

    Args:
        captured_at: capture timestamp for all records, such as ``2021-11-01T00:00:00Z``.
    """
    payload = null_to_empty(F.col("html")).cast("binary")
    hashed_df = df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    eligible_df = materialize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    counts_df = eligible_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals_df = materialize(
        counts_df.where("copies > 1").select("digest", "original")
    )
    joined_df = lookup_join(
        hashed_df, originals_df, ["digest"], spread_by=["page_id", "url"]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _to_gzip_line(_page_record(captured_at=captured_at, **page))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines_df = joined_df.mapInArrow(encode_batches, "line binary").select(
        F.col("line").cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    output_dir = Location(df.sparkSession, path)

    def rename_part_file(name: str) -> None:
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, output_dir.names("part-*.txt")))


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended first.
    """
    member = zlib.compress(record, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
    captured_at: str,
) -> bytes:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Profile": IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "WARC-Payload-Digest": sha1_label(digest),
        "Content-Type": "application/http;msgtype=response",
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return encode_record(fields, headers if is_revisit else headers + payload)


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}').urn}>"


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    open_file: Callable[[str], BinaryIO] | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read uncompressed or per-record gzipped archives at ``path``, returning one row per valid record or gap.

    Each row covers the byte range [``start``, ``end``) of ``file``. A gap is an unreadable range and carries only a
    ``problem``: a CRC, length or digest mismatch, a malformed header, or a size over ``max_record_bytes``. Reading
    resumes at the next valid gzip member or version line, so only corrupt records are lost. A file gzipped as a single
    member must fit in ``max_record_bytes``; if it is corrupt, records that still decompress and match their digests
    are recovered. Empty files produce no rows.

    Args:
        open_file: opens a seekable file inside a task, e.g. ``open_with_arrow``. Memory usage then scales with the
            largest record. If omitted, Spark loads each file in full from any storage it supports, which is suitable
            for files up to a few hundred MB.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for index, file in enumerate(batch["path"].to_pylist()):
                with (
                    open_file(file)
                    if open_file
                    else io.BytesIO(batch["content"][index].as_py())
                ) as source:
                    yield from (
                        _entry_row(file, entry)
                        for entry in scan(source, max_record_bytes)
                    )

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", *([] if open_file else ["content"]))
    )
    df = files_df.mapInArrow(
        lambda batches: _to_record_batches(read_entries(batches)),
        from_arrow_schema(ENTRY_SCHEMA),
    )
    return df.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def open_with_arrow(uri: str) -> BinaryIO:
    """Open a file URI listed by Spark. PyArrow must be able to access it with the executor's own credentials."""
    scheme, _, rest = uri.partition(":")
    filesystem, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _entry_row(file: str, entry: Record | Gap) -> dict:
    location = {"file": file, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return location | {"problem": entry.problem}
    header_values = {
        column: entry.fields.get(field) for column, field in _COLUMN_TO_FIELD.items()
    }
    return location | header_values | {"payload": entry.payload}


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, ENTRY_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, ENTRY_SCHEMA)


def salvage(entries_df: DataFrame, path: str) -> SalvageResult:
    """Write ``read_archives`` output to Parquet in one pass, with gaps in the ``quarantined=true`` partition."""
    flagged_df = entries_df.withColumn("quarantined", F.col("problem").isNotNull())
    flagged_df.write.partitionBy("quarantined").parquet(path)
    stored_df = entries_df.sparkSession.read.schema(flagged_df.schema).parquet(path)
    return SalvageResult(
        records=stored_df.where(~F.col("quarantined")).drop("quarantined", "problem"),
        gaps=stored_df.where("quarantined").select("file", "start", "end", "problem"),
    )


def resolve_revisits(
    records_df: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its original response and add that page's id as ``refers_to``.

    These columns are null if the response is missing. Other records keep their values and get a null ``refers_to``.
    """
    original_struct = F.struct("page_id", *inherited_cols)
    responses_by_id = records_df.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals_df = responses_by_id.agg(F.any_value(original_struct).alias("_original"))
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = lookup_join(
        records_df.where(is_revisit),
        originals_df,
        ["original_id"],
        spread_by=["file", "start"],
    )
    updates = {"refers_to": F.col("_original.page_id")} | {
        name: F.col("_original")[name] for name in inherited_cols
    }
    non_revisits_df = records_df.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    return non_revisits_df.unionByName(
        revisits_df.withColumns(updates).drop("_original")
    )
