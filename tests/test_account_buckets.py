"""Test that single-key upserts and lookups touch one bucket. Emails and tokens are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import upper

from kerbstone.plans.accounts.logins import machine_upsert
from kerbstone.plans.accounts.lookups import find_account, find_token
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.session import setting
from kerbstone.sources.buckets import BUCKETS_SETTING, DEFAULT_BUCKETS
from kerbstone.sources.filesystem import FileSystem
from tests import builders as b
from tests.builders import collect_rows, collect_values
from tests.scans import count_files_scanned, get_final_plan


@pytest.fixture
def store(spark, data, target):
    data.add("app_users", [b.account(f"user{n}") for n in range(200)])
    data.add("machines", [b.machine(f"rig{n}") for n in range(200)])
    data.add(
        "refresh_tokens", [b.token(f"token{n}", "s", f"user{n}") for n in range(200)]
    )
    return AccountStore(spark, data.path, target)


def test_single_login_upsert_rewrites_one_bucket_and_rerun_is_noop(
    spark, data, target, store
):
    def list_data_files():
        return set(Path(target).rglob("part-*"))

    store.adopt("machines")
    files_before = list_data_files()
    data.add("auth_requests", [b.login(1, 5, "user1", "rig7", device_name="Sim")])
    machine_upsert(spark, data.path, target)
    files_after = list_data_files()
    # The table and its index each have one file per bucket; the upsert leaves the index unchanged.
    assert (len(files_before), len(files_after - files_before)) == (
        2 * DEFAULT_BUCKETS,
        1,
    )

    machine_upsert(spark, data.path, target)
    assert list_data_files() == files_after
    machines = collect_rows(
        store.table("machines"), "device_name", "machine_uid", "last_seen_at"
    )
    assert (len(machines), machines[-1]) == (200, ("Sim", "rig7", b.at(5)))


def test_lookup_by_email_or_token_reads_one_bucket(spark, store):
    store.adopt("app_users", "refresh_tokens")
    with setting(spark, BUCKETS_SETTING, "7"):
        account_df = find_account(store, " User7@Example.com")
        token_df = find_token(store, "token9\n")
    assert (collect_values(account_df, "id"), collect_values(token_df, "user_id")) == (
        ["user7"],
        ["user9"],
    )
    assert (count_files_scanned(account_df), count_files_scanned(token_df)) == (1, 1)
    assert "EqualTo(email,user7@example.com)" in get_final_plan(account_df)
    assert "token9" not in get_final_plan(token_df)
    assert find_account(store, "nobody@example.com").isEmpty()


def test_commit_is_atomic_and_allows_empty_buckets(store, monkeypatch):
    def raise_os_error(self, path):
        raise OSError("power cut")

    store.adopt("machines")
    retained_df = store.table("machines").where("machine_uid = 'rig3'")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "mark", raise_os_error)
        store.commit(machines=retained_df)
    assert store.table("machines").count() == 200

    bucket_slice = store.near("machines", retained_df)
    wrong_bucket_df = bucket_slice.rows.withColumn("machine_uid", upper("machine_uid"))
    with pytest.raises(ValueError, match="outside"):
        store.commit(machines=bucket_slice.replaced_by(wrong_bucket_df))
    store.commit(machines=retained_df)
    assert collect_values(store.table("machines"), "machine_uid") == ["rig3"]
