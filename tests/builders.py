"""Builders for small test input tables. All names, emails, tokens and hashes are synthetic."""

from __future__ import annotations

import hashlib
import json
import struct
import time
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.model.pages import PAGE_KINDS, PHYSICS, PageField, PageKind
from kerbstone.model.schemas import ENVELOPE, TABLE_DDLS

START = datetime(2025, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
HOUR = 3600
DAY = 24 * HOUR

# IDs that cannot be used as partition directory names.
EDGE_CASE_IDS = ("x" * 300, "/" * 81, "a\0b", "__HIVE_DEFAULT_PARTITION__")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def epoch_ms(seconds: float) -> int:
    return START_MS + round(seconds * 1000)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_DDLS[table]))


class DataFolder:
    """A data directory with one subdirectory per table. Each ``add`` writes one Parquet file."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        for table in TABLE_DDLS:
            Path(self.table(table)).mkdir(parents=True)

    def table(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def add(self, table: str, rows: Iterable[dict]) -> None:
        table_dir = Path(self.table(table))
        # File streams ignore hidden files, so they never read a partially written one.
        temp_path = table_dir / ".writing"
        pq.write_table(
            pa.Table.from_pylist(list(rows), _arrow_schema(table)), temp_path
        )
        # File streams process files in modification time order, so those times must differ.
        time.sleep(0.005)
        temp_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )


def envelope(number: int = 1, seconds: float = 0, **fields: object) -> dict:
    return {
        "event_id": str(number),
        "event_time": epoch_ms(seconds),
        "ingestion_time": epoch_ms(seconds),
        "session_id": "s1",
        "usuario_id": "ann",
        "username": "Ann",
        "source": PHYSICS.source,
    } | fields


def event(record_id: int, seconds: float = 0, **fields: object) -> dict:
    delivery_fields = {
        "topic": PHYSICS.topic,
        "schema_version": 1,
        "received_at": at(seconds),
    }
    return (
        {"record_id": record_id}
        | delivery_fields
        | envelope(record_id, seconds, **fields)
    )


def framed(body: bytes | str | dict, schema_id: int = 1) -> bytes:
    text = json.dumps(body) if isinstance(body, dict) else body
    return struct.pack(">BI", 0, schema_id) + (
        text.encode() if isinstance(text, str) else text
    )


def message(
    offset: int, value: bytes | None, seconds: float = 0, **fields: object
) -> dict:
    return {
        "topic": PHYSICS.topic,
        "partition_no": 0,
        "msg_offset": offset,
        "broker_ts": at(seconds),
        "msg_key": b"ann:1",
        "msg_value": value,
    } | fields


def page_bytes(kind: PageKind, fill_byte: int = 0, **values: object) -> bytes:
    """Serialize field values into a binary page. Text fields also accept raw UTF-16 bytes."""
    page = bytearray([fill_byte]) * kind.size
    for field in kind.fields:
        if field.name in values:
            packed = _pack_field(field, values[field.name])
            page[field.offset : field.offset + len(packed)] = packed
    return bytes(page)


def _pack_field(field: PageField, value: object) -> bytes:
    if not field.is_text:
        return np.array(value, f"<{field.code}4").tobytes()
    encoded = value if isinstance(value, bytes) else f"{value}\0".encode("utf-16-le")
    return encoded[: 2 * field.shape[0]]


def capture(
    capture_id: int,
    seconds: float,
    kind: PageKind = PHYSICS,
    run_id: int = 1,
    **values: object,
) -> dict:
    return {
        "capture_id": capture_id,
        "run_id": run_id,
        "captured_at": at(seconds),
        "page_kind": kind.name,
        "page_bytes": page_bytes(kind, **values),
    }


def user_file_text(active_user_id: str | None, *users: str | dict) -> str:
    common_fields = {"created_at": "2024-06-01T10:00:00Z"}
    entries = [
        (
            {"id": user, "email": f"{user}@example.com", "display_name": user.title()}
            | common_fields
            if isinstance(user, str)
            else user
        )
        for user in users
    ]
    return json.dumps({"users": entries, "active_user_id": active_user_id}, indent=2)


def file_snapshot(
    file_id: int, seconds: float, text: str | None, **fields: object
) -> dict:
    return {
        "file_id": file_id,
        "file_kind": "user_cache",
        "file_name": "users.json",
        "read_at": at(seconds),
        "run_id": 1,
        "machine_uid": "rig-1",
        "file_text": text,
    } | fields


def window_text(records: object, **fields: object) -> str:
    window = {
        "topic": PHYSICS.topic,
        "usuario_id": "ann",
        "session_id": "s1",
        "start": "2025-01-01T00:00:00+00:00",
        "end": "2025-01-01T00:05:00+00:00",
        "records": records,
    }
    return json.dumps(window | fields)


def window_file(file_id: int, name: str, text: str | None) -> dict:
    fields = {
        "file_kind": "failed_window",
        "file_name": name,
        "run_id": None,
        "machine_uid": None,
    }
    return file_snapshot(file_id, 0, text, **fields)


def journal_row(log_id: int, kind: str, seconds: float = 0, **fields: object) -> dict:
    return {
        "log_id": log_id,
        "run_id": 1,
        "logged_at": at(seconds),
        "topic": PHYSICS.topic,
        "event_kind": kind,
        "messages": 1,
    } | fields


def avro_fields(kind: PageKind) -> list[dict]:
    def to_avro_type(field: PageField) -> object:
        schema = {"i": "int", "f": "float", "u": "string"}[field.code]
        for _ in () if field.is_text else field.shape:
            schema = {"type": "array", "items": schema}
        return schema

    return [{"name": field.name, "type": to_avro_type(field)} for field in kind.fields]


def event_schema(payload_fields: list[dict]) -> dict:
    fields = [
        {"name": name, "type": dtype.replace("bigint", "long")}
        for name, dtype in ENVELOPE.items()
    ]
    payload = {"type": "record", "name": "payload", "fields": payload_fields}
    fields.append({"name": "payload", "type": payload})
    return {"type": "record", "name": "event", "fields": fields}


def registration(
    topic: str, schema_id: int, payload_fields: list[dict], version: int = 1
) -> dict:
    return {
        "subject": f"{topic}-value",
        "schema_version": version,
        "schema_id": schema_id,
        "schema_text": json.dumps(event_schema(payload_fields)),
    }


def full_registry(kinds: Iterable[PageKind] = PAGE_KINDS) -> list[dict]:
    """Build registry rows with all fields. Schema IDs are 1 (physics), 2 (graphics), 3 (static)."""
    return [
        registration(k.topic, PAGE_KINDS.index(k) + 1, avro_fields(k)) for k in kinds
    ]


def account(name: str) -> dict:
    return {
        "id": name,
        "email": f"{name}@example.com",
        "display_name": name.title(),
        "password_hash": f"hash-of-{name}",
        "created_at": at(-DAY),
        "updated_at": at(-DAY),
    }


def machine(uid: str, **fields: object) -> dict:
    timestamps = {"created_at": at(-DAY), "last_seen_at": at(-HOUR)}
    return (
        {"id": f"id-{uid}", "machine_uid": uid, "device_name": None}
        | timestamps
        | fields
    )


def login_session(session_id: str, user: str, uid: str, **fields: object) -> dict:
    timestamps = {"created_at": at(-HOUR), "expires_at": at(30 * DAY)}
    return (
        {"id": session_id, "user_id": user, "machine_id": f"id-{uid}"}
        | timestamps
        | fields
    )


def token(text: str, session_id: str, user: str, **fields: object) -> dict:
    return {
        "id": f"id-{text}",
        "session_id": session_id,
        "user_id": user,
        "token_hash": hashlib.sha256(text.encode()).hexdigest(),
        "created_at": at(-HOUR),
        "expires_at": at(7 * DAY),
    } | fields


def request(request_id: int, seconds: float, endpoint: str, **fields: object) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(seconds),
        "endpoint": endpoint,
    } | fields


def login(
    request_id: int, seconds: float, user: str, uid: str, **fields: object
) -> dict:
    credentials = {
        "email": f"{user}@example.com",
        "password_bytes": 10,
        "password_hash": f"hash-of-{user}",
        "machine_uid": uid,
    }
    return request(request_id, seconds, "login", **credentials | fields)
