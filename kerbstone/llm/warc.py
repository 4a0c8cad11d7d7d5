"""Write WARC archives, make them seekable, and read them in parallel.

An archive gzipped as a single stream is not splittable, so one task must read it from the start.
``normalise_archives`` decompresses it once and writes each record as a separate gzip member, with
a sidecar index of offsets. Any task can then fetch any record.

Tasks stream archives through PyArrow's file systems, so the folders must be on storage that both
Spark and PyArrow can access: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)

from kerbstone.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    extract_payload,
    read_block,
    read_header,
)
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.session import checkpoint
from kerbstone.sources.filesystem import FileSystem

INDEX_SUFFIX = ".index.jsonl"
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 * 2**20

# Object stores add latency per request, so coalesce reads up to this size across small gaps.
READ_BYTES = 8 * 2**20
MAX_GAP_BYTES = 2**16

_GZIP_WBITS = 31
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to whole-file gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Null ids sort lowest, and rows tied
    for the largest id are all responses. A null ``html`` becomes an empty payload, a null ``url``
    becomes "about:blank", and other columns are ignored. Pages are never split across records, and
    empty input writes no records. ``folder`` must not already exist.
    """
    payload = coalesce("html", lit(""))
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20")
    payloads_df = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals_df = (
        payloads_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads_df.join(broadcast_if_small(originals_df), "sha1", "left").select(
        _build_warc_record(date)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite the ``*.gz`` archives in ``source`` with one gzip member per record, and index them.

    Headers and blocks are preserved byte for byte, and a task buffers one compressed record at a
    time. Each archive and index is renamed to its final path only when complete, so task failures
    and reruns are safe. Returns one row per archive: its ``source``, the new ``archive``, the number
    of ``records``, and an ``error`` if it was corrupt. Records before the corruption are kept.
    """
    folder = FileSystem(spark, target).create_folder(target)
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifest_rows = [
                _normalise_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)

    schema = "source string, archive string, records long, error string"
    return checkpoint(files_df.select("path").mapInArrow(normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, member ``offset`` and ``length``, and ``INDEXED_FIELDS``."""
    schema = ", ".join(
        ["offset long", "length long", *(f"{name} string" for name in INDEXED_FIELDS)]
    )
    index_df = spark.read.json(
        folder,
        f"archive string, {schema}",
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )
    prefix = lit(f"{FileSystem(spark, folder).qualified(folder)}/")
    return index_df.withColumn("archive", concat(prefix, "archive"))


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the header ``fields`` and ``payload`` for any subset of ``read_index`` rows.

    Consecutive rows that are adjacent in an archive, as in index order, are fetched in one read.
    """
    return index_df.select("archive", "offset", "length").mapInArrow(
        _fetch,
        "archive string, offset long, fields map<string, string>, payload binary",
    )


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Summarise each page written by ``write_archives``, resolving revisits to their responses.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the stored payload,
    ``record_type``, ``refers_to`` (the original page id for a revisit), and ``url``.
    """
    summaries_df = checkpoint(
        records.selectExpr(
            "bigint(fields['warc-page-id']) AS page_id",
            "fields['warc-type'] AS record_type",
            "fields['warc-target-uri'] AS url",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS stored_in",
            "bigint(octet_length(payload)) AS size",
            "sha1(payload) AS sha1",
        )
    )
    responses_df = (
        summaries_df.where("record_type = 'response'")
        .groupBy("stored_in")
        .agg(F.max(struct("page_id", "size", "sha1")).alias("stored"))
    )
    return lookup_join(summaries_df, responses_df, "stored_in").select(
        "page_id",
        col("stored.size").alias("payload_bytes"),
        _hex_to_base32(col("stored.sha1")).alias("payload_digest"),
        "record_type",
        expr("if(record_type = 'revisit', stored.page_id, NULL)").alias("refers_to"),
        "url",
    )


def _build_warc_record(date: str) -> Column:
    original = col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(col("page_id"))
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("uri")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original.page_id, original.uri)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.uri),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(warc_header, http_header, body)


def _record_id(page_id: Column, uri: Column) -> Column:
    """Build a name-based UUID, so task retries and revisits derive the same id without a lookup."""
    digest = md5(concat_ws(" ", page_id.cast("string"), uri, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to RFC 4648 Base32, 40 bits at a time."""
    parts = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    ]
    return translate(
        concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).split(".")[0]
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    manifest_row = {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": 0,
        "error": None,
    }
    filesystem, path = _resolve_filesystem(source)
    with (
        _open_atomic_output(manifest_row["archive"] + INDEX_SUFFIX) as index_file,
        _open_atomic_output(manifest_row["archive"]) as archive_file,
        filesystem.open_input_stream(
            path, compression=None, buffer_size=READ_BYTES
        ) as compressed,
        gzip.open(compressed) as stream,
    ):
        try:
            for fields, member in _compress_members(stream, level):
                entry = {
                    "archive": name,
                    "offset": archive_file.tell(),
                    "length": len(member),
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                manifest_row["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            manifest_row["error"] = str(exc)
    return manifest_row


def _compress_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    for header, fields in iter(partial(read_header, stream), None):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [
            compressor.compress(header),
            *map(compressor.compress, read_block(stream, fields)),
        ]
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for entry, member in _read_members(entries):
        stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
        _, fields = read_header(stream)
        payload = extract_payload(b"".join(read_block(stream, fields)), fields)
        records.append(entry | {"fields": list(fields.items()), "payload": payload})
        buffered_bytes += stream.tell()
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _read_members(entries: Iterable[dict]) -> Iterator[tuple[dict, memoryview]]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_file(path) as file:
            for start, end, range_entries in _coalesce_read_ranges(archive_entries):
                buffer = memoryview(file.read_at(end - start, start))
                for entry in range_entries:
                    yield entry, buffer[entry["offset"] - start :][: entry["length"]]


def _coalesce_read_ranges(
    entries: Iterable[dict],
) -> Iterator[tuple[int, int, list[dict]]]:
    """Yield coalesced byte ranges of one archive, each with the consecutive entries it covers."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        can_coalesce = (
            0 <= entry["offset"] - end <= MAX_GAP_BYTES
            and entry_end - start <= READ_BYTES
        )
        if range_entries and not can_coalesce:
            yield start, end, range_entries
            range_entries = []
        if not range_entries:
            start = entry["offset"]
        end = entry_end
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``location`` on success."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
