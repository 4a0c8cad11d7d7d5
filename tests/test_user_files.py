"""Tests for user files: cached users, active user resolution and identity changes."""

import json
from pathlib import Path

from kerbstone.plans.capture import user_caches
from kerbstone.plans.capture.identity import active_user_resolution, identity_changes
from tests import builders as b
from tests.builders import collect_rows, user_file_text, collect_values


def add_readings(data, *texts):
    data.add(
        "stored_files",
        [b.file_snapshot(i, 5 * i, text) for i, text in enumerate(texts)],
    )


def test_each_snapshot_resolves_to_active_user_or_failure_reason(spark, data):
    with_duplicate = user_file_text(
        "ann", "bob", {"id": "ann", "email": "first@example.com"}, "ann"
    )
    add_readings(
        data,
        None,
        "",
        with_duplicate,
        user_file_text("nobody", "ann"),
        with_duplicate[:-1],
    )
    assert collect_rows(active_user_resolution(spark, data.path).drop("run_id")) == [
        (0, "no_active_user", None, None, None, 0),
        (1, "no_active_user", None, None, None, 0),
        (2, "ok", "ann", "first@example.com", "", 3),
        (3, "not_in_cache", "nobody", None, None, 1),
        (4, "malformed", None, None, None, None),
    ]


def test_single_input_split_is_repartitioned_across_all_cores(spark, data):
    cores = spark.sparkContext.defaultParallelism
    add_readings(data, *[user_file_text("ann", "ann")] * 4 * cores)
    resolved_df = active_user_resolution(spark, data.path)
    assert (resolved_df.rdd.getNumPartitions(), resolved_df.count()) == (
        cores,
        4 * cores,
    )


def test_identity_changes_only_for_new_and_listed_active_id(spark, data):
    ann = user_file_text("ann", "ann")
    renamed = user_file_text("ann", {"id": "ann", "display_name": "Annie"})
    unlisted = user_file_text("bob", "ann")
    listed = user_file_text("bob", "bob")
    add_readings(data, ann, ann, renamed, "{", ann, None, ann, unlisted, listed, ann)
    assert collect_rows(identity_changes(spark, data.path), "file_id", "valid_to") == [
        (0, b.at(30)),
        (6, b.at(45)),
        (9, None),
    ]


def test_malformed_file_is_quarantined_and_previous_snapshot_is_used(
    spark, data, target, caplog
):
    add_readings(data, user_file_text("bob", "ann", "bob"), '{"users": [')
    users_df = user_caches.user_cache_load(spark, data.path, target)
    assert collect_rows(users_df, "entry_no", "user_id", "marker") == [
        (1, "ann", ""),
        (2, "bob", "*"),
    ]
    assert collect_values(
        spark.read.parquet(f"{target}/quarantine/user_files"), "file_id"
    ) == [1]
    assert "1 malformed user files" in caplog.text


def test_upsert_keeps_latest_values_and_original_position(spark, data):
    updated_user = {"id": "ann", "email": "new@example.com"}
    add_readings(
        data, user_file_text("", "ann", "bob"), user_file_text("", "cy", updated_user)
    )
    users_df = user_caches.cached_user_upsert(spark, data.path)
    assert collect_rows(users_df, "entry_no", "email", "writes") == [
        (1, "new@example.com", 2),
        (2, "bob@example.com", 1),
        (3, "cy@example.com", 1),
    ]


def test_logins_are_merged_into_one_document_per_machine(spark, data, target):
    add_readings(data, user_file_text("zed", "zed", "ann"))
    data.add("app_users", [b.account("ann"), b.account("bob")])
    new_user_login = b.login(1, 60, "bob", "rig-1", email=" Bob@Example.com")
    data.add("auth_requests", [new_user_login, b.login(2, 70, "ann", "rig-1")])
    user_caches.user_cache_login_merge(spark, data.path, target)

    (document,) = (
        json.loads(file.read_text()) for file in Path(target).rglob("part-*")
    )
    assert document["active_user_id"] == "ann"
    assert [user["display_name"] for user in document["users"]] == ["Zed", "Ann", ""]
    assert document["users"][2] == {
        "id": "bob",
        "email": "Bob@Example.com",
        "display_name": "",
        "created_at": "2025-01-01T00:01:00.000000Z",
    }


def test_machine_with_many_users_is_written_as_single_document(spark, target):
    users_df = spark.range(100_001).selectExpr(
        "repeat('m', 255) AS machine_uid",
        "string(id) AS user_id",
        "int(id) + 1 AS entry_no",
        "'' AS email",
        "'line\\nbreak' AS display_name",
        "timestamp(NULL) AS created_at",
        "id = 100000 AS is_active",
    )
    user_caches.write_user_files(users_df, target)
    (document,) = (
        json.loads(file.read_text()) for file in Path(target).rglob("part-*")
    )
    assert (document["machine_uid"], document["active_user_id"]) == (
        "m" * 255,
        "100000",
    )
    assert [user["id"] for user in document["users"]] == [
        str(i) for i in range(100_001)
    ]
