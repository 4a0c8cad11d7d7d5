"""Test page decoding against a reference decoder that unpacks each field with ``struct``."""

import math
import struct
from random import Random

import pyarrow.parquet as pq
import pytest

from kerbstone.model.pages import GRAPHICS, PAGE_KINDS, PHYSICS, STATIC
from kerbstone.plans.capture import pages
from kerbstone.sources.tables import read_table, table_path
from tests.builders import capture, page_bytes, collect_rows

DECODERS = {
    PHYSICS: pages.physics_page_decode,
    GRAPHICS: pages.graphics_page_decode,
    STATIC: pages.static_page_decode,
}
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_utf16_units(units):
    text, units = "", list(units)
    while units and (unit := units.pop(0)):
        if 0xD800 <= unit < 0xDC00 and units and 0xDC00 <= units[0] < 0xE000:
            text += chr(0x10000 + (unit - 0xD800 << 10) + units.pop(0) - 0xDC00)
        else:
            text += REPLACEMENT_CHAR if 0xD800 <= unit < 0xE000 else chr(unit)
    return text


def read_field(page, field):
    format_char = "H" if field.is_text else field.code
    values = list(
        struct.unpack_from(
            f"<{math.prod(field.shape)}{format_char}", page, field.offset
        )
    )
    if field.is_text:
        return decode_utf16_units(values)
    for length in reversed(field.shape):
        values = [
            values[start : start + length] for start in range(0, len(values), length)
        ]
    return values[0]


def assert_decodes(spark, data_dir, kind):
    expected = [
        (
            row["capture_id"],
            row["run_id"],
            *(read_field(row["page_bytes"], f) for f in kind.fields),
        )
        for row in pq.read_table(table_path(data_dir, "page_captures")).to_pylist()
        if row["page_kind"] == kind.name and len(row["page_bytes"] or b"") == kind.size
    ]
    decoded_df = DECODERS[kind](spark, data_dir)
    assert decoded_df.columns[3:] == [field.name.lower() for field in kind.fields]
    assert expected
    # Compare reprs so that NaN values are treated as equal.
    assert sorted(map(repr, collect_rows(decoded_df.drop("captured_at")))) == sorted(
        map(repr, expected)
    )


@pytest.mark.parametrize("kind", PAGE_KINDS, ids=lambda kind: kind.name)
def test_decodes_sample_pages(spark, sample_dir, kind):
    assert_decodes(spark, sample_dir, kind)


@pytest.mark.parametrize("kind", PAGE_KINDS, ids=lambda kind: kind.name)
def test_decodes_pages_of_arbitrary_bytes(spark, data, kind):
    rng = Random(1)
    code_units = [
        0,
        0xD800,
        0xDBFF,
        0xDC00,
        0x7F80,
        0xFF80,
        0xFFFF,
        0xFEFF,
        *range(65, 80),
    ]
    contents = [
        struct.pack(f"<{kind.size // 2}H", *rng.choices(code_units, k=kind.size // 2))
        for _ in range(60)
    ]
    contents += [
        bytes(kind.size),
        rng.randbytes(kind.size),
        bytes(kind.size + 1),
        b"",
        None,
    ]
    data.add(
        "page_captures",
        [
            capture(i, 0, kind) | {"page_bytes": content}
            for i, content in enumerate(contents)
        ],
    )
    assert_decodes(spark, data.path, kind)


def test_text_ends_at_null_terminator_or_field_boundary(spark, data):
    page = page_bytes(
        STATIC,
        0x41,
        Track="Ring 🏁 ",
        SMVersion="v" * 20,
        CarModel="",
        PlayerName=b"\0\xd8x\0\0\0",
    )
    data.add("page_captures", [capture(1, 0, STATIC) | {"page_bytes": page}])
    captures_df = read_table(spark, data.path, "page_captures")
    field_names = ["SMVersion", "CarModel", "Track", "PlayerName"]
    decoded_df = pages.decode_pages(captures_df, STATIC, field_names)
    assert collect_rows(decoded_df.drop(*pages.CAPTURE_COLUMNS)) == [
        ("v" * 15, "", "Ring 🏁 ", f"{REPLACEMENT_CHAR}x")
    ]


def test_page_layouts_match_event_table_schema(spark, sample_dir):
    event_schema = spark.read.parquet(table_path(sample_dir, "telemetry_events")).schema
    for kind in PAGE_KINDS:
        assert kind.payload_type == event_schema[kind.column].dataType
        end_offsets = [
            f.offset + math.prod(f.shape) * (2 if f.is_text else 4) for f in kind.fields
        ]
        assert all(
            end <= field.offset for end, field in zip(end_offsets, kind.fields[1:])
        )
        assert end_offsets[-1] == kind.size


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, data, target):
    data.add("page_captures", [capture(1, 0), capture(2, 0) | {"page_bytes": b"short"}])
    pages.page_quarantine(spark, data.path, target)
    pages.page_quarantine(spark, data.path, target)
    quarantined_df = pages.PageQuarantine(spark, target).table.read()
    assert collect_rows(quarantined_df, "capture_id", "page_bytes") == [(2, b"short")]
