import base64
import gzip
import hashlib
from collections import Counter

from kerbstone.llm import warc
from kerbstone.llm.queries import archive_round_trip
from kerbstone.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import create_df, add_conflicting_columns

PAGES = "page_id long, html string, url string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:{record_id}>\r\nNote: a\r\n b\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    rows = [
        (1, "<p>é😀</p>", "http://a.example/1"),
        (7, "<p>é😀</p>", "http://a.example/\r\nContent-Length: 0"),
        (None, "<p>é😀</p>"),
        (2, None),
        (3, ""),
        (4, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
        *[(5, "twice")] * 2,
        (6, "long " * 2_000_000),
    ]
    add_conflicting_columns(create_df(spark, rows, PAGES)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    refers_to = {1: 7, None: 7, 2: 3}

    def build_expected_row(page_id, html, *_):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        return page_id, len(payload), digest, record_type, refers_to.get(page_id)

    result_df = archive_round_trip(
        spark, str(tmp_path), f"{tmp_path}/odd name%20"
    ).drop("url")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(spark, enumerate(["ab", "ab", "abc", "abc"]), PAGES)
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    stream = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert (
        stream.count(b"WARC-Type: response"),
        stream.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)) * 9000,
        make_warc_record(9, b"a record in a record"),
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    # Intentionally corrupt archives.
    (source / "cut.warc.gz").write_bytes(gzip.compress(records[0] + records[1][:500]))
    (source / "junk.warc.gz").write_bytes(b"not gzip")

    for _ in range(2):
        manifest = sorted(normalise_archives(spark, str(source), str(target)).collect())
    outcomes = [(row.records, bool(row.error)) for row in manifest]
    assert outcomes == [(1, True), (0, True), (3, False)]

    archive_bytes = next(target.glob("whole-*.warc.gz")).read_bytes()
    index_df = read_index(spark, str(target)).where("archive LIKE '%/whole-%'")
    members = [
        archive_bytes[row.offset : row.offset + row.length]
        for row in index_df.collect()
    ]
    assert [gzip.decompress(member) for member in members] == records
    assert b"".join(members) == archive_bytes

    (last_record,) = read_records(index_df.where("record_id = '<urn:2>'")).collect()
    assert (last_record.payload, last_record.fields["note"]) == (blocks[2], "a b")


def test_invalid_content_length_is_reported_without_failing_job(spark, tmp_path):
    # Intentionally corrupt header.
    corrupt_header = b"WARC/1.0\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n"
    (tmp_path / "absurd.warc.gz").write_bytes(
        gzip.compress(make_warc_record(0, b"sound") + corrupt_header)
    )
    (outcome,) = normalise_archives(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert (outcome.records, outcome.error) == (
        1,
        "a record has no valid Content-Length",
    )


def test_coalesces_nearby_members_into_bounded_reads(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 40)
    monkeypatch.setattr(warc, "MAX_GAP_BYTES", 5)
    members = [
        (3, 10),
        (13, 10),
        (28, 10),
        (38, 10),
        (54, 1),
        (54, 1),
        (55, 99),
        (3, 10),
    ]
    read_ranges = warc._coalesce_read_ranges(
        {"offset": offset, "length": length} for offset, length in members
    )
    assert [
        (start, end, len(range_members)) for start, end, range_members in read_ranges
    ] == [
        (3, 38, 3),
        (38, 48, 1),
        (54, 55, 1),
        (54, 55, 1),
        (55, 154, 1),
        (3, 13, 1),
    ]


def test_reads_records_from_filtered_index_in_any_order(spark, tmp_path):
    stream = b"".join(
        make_warc_record(record_id, b"%d" % record_id) for record_id in range(30)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(stream))
    normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    filtered_index_df = read_index(spark, f"{tmp_path}/out").where(
        "record_id LIKE '%7>'"
    )
    for ascending, payloads in (
        (True, [b"7", b"17", b"27"]),
        (False, [b"27", b"17", b"7"]),
    ):
        records_df = read_records(
            filtered_index_df.sortWithinPartitions("offset", ascending=ascending)
        )
        assert [row.payload for row in records_df.collect()] == payloads


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    create_df(spark, [], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).count() == 0
