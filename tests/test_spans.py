"""Tests that broadcast spans give raw pages the same session and identity as a header join."""

import random

import pytest

from kerbstone.model.pages import PAGE_KINDS
from kerbstone.plans.capture.identity import build_identity_periods
from kerbstone.plans.capture.sessions import attribute_pages
from kerbstone.plans.capture.spans import build_page_spans, with_attributes
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table
from tests import builders as b
from tests.builders import collect_rows
from tests.scans import get_final_plan

COMPARED_COLUMNS = ("capture_id", "packet_id", "session_id", "identity.usuario_id")


def build_attributed_pages(spark, data):
    captures, files = (
        read_table(spark, data.path, n) for n in ("page_captures", "stored_files")
    )
    return captures, checkpoint(
        attribute_pages(captures, build_identity_periods(files))
    )


def make_sign_in_snapshot(file_id, seconds, user, **fields):
    return b.file_snapshot(
        file_id, seconds, b.user_file_text(user, "ann", "bob"), **fields
    )


def test_returning_user_starts_new_span_without_shuffling_pages(spark, data):
    data.add(
        "stored_files",
        [
            make_sign_in_snapshot(1, 0, "ann"),
            make_sign_in_snapshot(2, 1, "bob"),
            make_sign_in_snapshot(3, 2, "ann"),
        ],
    )
    data.add(
        "page_captures", [b.capture(n, n / 100, PacketID=n % 250) for n in range(300)]
    )
    captures, pages = build_attributed_pages(spark, data)

    spans = collect_rows(
        build_page_spans(pages),
        "first.capture_id",
        "last.capture_id",
        "identity.usuario_id",
    )
    assert spans == [
        (0, 99, "ann"),
        (100, 199, "bob"),
        (200, 249, "ann"),
        (250, 299, "ann"),
    ]
    plan = get_final_plan(with_attributes(captures, pages))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "bound",
    [
        None,
        "kerbstone.operators.joins.MAX_BROADCAST_BYTES",
        "kerbstone.plans.capture.spans.MAX_SPANS_PER_HOUR",
    ],
)
def test_page_attributes_match_header_attributes(
    spark, data, tiny_slices, monkeypatch, bound
):
    rng = random.Random(1)
    timestamps = [-1, 0, 1, 2, 3599, 3600, 3601, 9000]

    def make_page(capture_id):
        kind = rng.choice(PAGE_KINDS)
        packet_fields = (
            {} if kind.name == "static" else {"PacketID": rng.randint(-1, 9)}
        )
        return b.capture(
            capture_id,
            rng.choice(timestamps),
            kind,
            run_id=capture_id % 2,
            **packet_fields
        )

    data.add(
        "page_captures",
        [*map(make_page, range(200)), make_page(200) | {"page_bytes": None}],
    )
    users = [rng.choice(["ann", "bob"]) for _ in range(20)]
    snapshots = [
        make_sign_in_snapshot(n, rng.choice(timestamps[1:]), u, run_id=n % 2)
        for n, u in enumerate(users)
    ]
    data.add("stored_files", snapshots)
    captures, pages = build_attributed_pages(spark, data)
    if bound:
        monkeypatch.setattr(bound, 1)

    result_df = with_attributes(captures, pages)
    assert ("Exchange hashpartitioning" in get_final_plan(result_df)) == bool(bound)
    assert collect_rows(result_df, *COMPARED_COLUMNS) == collect_rows(
        pages, *COMPARED_COLUMNS
    )
    assert result_df.count() == 200
