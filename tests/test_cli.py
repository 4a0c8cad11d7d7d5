"""Test the CLI and settings validation."""

from datetime import datetime
from pathlib import Path

import pytest

from kerbstone.cli import main
from kerbstone.model.pages import GRAPHICS
from kerbstone.plans.lake.gold import GoldTables
from kerbstone.queries import QUERIES
from kerbstone.settings import ConsumerSettings, ProducerSettings, SettingsError
from tests import builders as b
from tests.builders import collect_rows


def test_validation_reports_all_invalid_settings_at_once():
    with pytest.raises(SettingsError) as exc_info:
        ConsumerSettings("kafka://no-port", " ", ["a b"], "now", 0, body_format="avro")
    invalid_settings = [
        message.split()[0] for message in str(exc_info.value).split("; ")
    ]
    assert invalid_settings == [
        "broker",
        "target",
        "topics",
        "start",
        "window_seconds",
        "avro",
    ]

    with pytest.raises(
        SettingsError, match="data_dir .*; topic_names .*; body_format "
    ):
        ProducerSettings("", "out", topic_names={"physics": "p"}, body_format="xml")


def test_latest_or_timestamp_start_requires_kafka_broker():
    assert (
        ConsumerSettings("kafka://a:1,b:2", "out", start="latest").window_ms == 300_000
    )
    for start in ("latest", datetime(2025, 1, 1)):
        with pytest.raises(SettingsError, match="start"):
            ConsumerSettings("folder", "out", start=start)


def test_invalid_options_exit_before_writing_output(target, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "consume",
                "--broker",
                "topics",
                "--target",
                target,
                "--window-seconds",
                "0",
            ]
        )
    assert "window_seconds must be positive" in capsys.readouterr().err
    assert not Path(target).exists()


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in lines if description] == list(QUERIES)


def test_ingests_bronze_refines_to_gold_and_exports_driver_data(
    spark, data, target, tmp_path
):
    bodies = [
        b.envelope(usuario_id=user, payload={"CompletedLaps": 4})
        for user in ("ann", "bob")
    ]
    messages = [
        b.message(i, b.framed(body), topic=GRAPHICS.topic)
        for i, body in enumerate(bodies)
    ]
    data.add("topic_messages", messages)
    main(["consume", "--broker", data.table("topic_messages"), "--target", target])
    main(["refine", "--target", target])
    laps_df = GoldTables(spark, target).read("laps")
    assert collect_rows(laps_df, "usuario_id", "lap_no") == [("ann", 4), ("bob", 4)]

    main(
        [
            "hand-out",
            "--target",
            target,
            "--driver",
            "bob",
            "--to",
            str(tmp_path / "out"),
        ]
    )
    assert [file.parent.name for file in (tmp_path / "out").rglob("part-*")] == [
        "usuario_id=bob"
    ]


def test_close_finalises_windows_and_find_looks_up_account(spark, data, target, capsys):
    data.add("telemetry_events", [b.event(1)])
    main(
        ["close", "windows", "--data-dir", data.path, "--target", target, "--for-good"]
    )
    announcements_df = spark.read.parquet(f"{target}/window_closing/announcements")
    assert collect_rows(announcements_df, "records", "closed_by") == [(1, "shutdown")]

    data.add("app_users", [b.account("ann")])
    main(
        [
            "find",
            "--data-dir",
            data.path,
            "--target",
            target,
            "--email",
            "ANN@example.com",
        ]
    )
    assert "ann@example.com" in capsys.readouterr().out


def test_logins_lists_only_sessions_of_given_account(spark, data, target, capsys):
    data.add("app_users", [b.account("ann"), b.account("bob")])
    data.add("machines", [b.machine("attic"), b.machine("cellar")])
    sessions = [
        b.login_session("s1", "ann", "attic"),
        b.login_session("s2", "bob", "cellar"),
    ]
    data.add("auth_sessions", sessions)
    main(
        [
            "logins",
            "--data-dir",
            data.path,
            "--target",
            target,
            "--email",
            "Ann@example.com",
        ]
    )
    output = capsys.readouterr().out
    assert "attic" in output and "cellar" not in output


def test_run_executes_query_by_name(spark, data, capsys):
    data.add("telemetry_events", [b.event(1, graphics={"Flag": 12})])
    main(["run", "state_labels", "--data-dir", data.path])
    assert "unknown(12)" in capsys.readouterr().out
