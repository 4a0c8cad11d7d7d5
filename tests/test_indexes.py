"""Tests for bucket pruning with secondary indexes. All accounts and tokens are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from kerbstone.plans.accounts.credentials import (
    REASON_LOGGED_OUT,
    REASON_MACHINE_REASSIGNED,
    REASON_USER_MOVED,
    Policy,
)
from kerbstone.plans.accounts.lookups import refused_login_exposure
from kerbstone.plans.accounts.replay import replay_requests
from kerbstone.plans.accounts.sessions import apply_logins
from kerbstone.plans.accounts.store import ACCOUNT_TABLES, AccountStore
from kerbstone.plans.accounts.tokens import logout_sessions
from kerbstone.sources.buckets import (
    DEFAULT_BUCKETS,
    BucketedTables,
    SecondaryIndex,
    TableLayout,
    TableSlice,
    hash_bucket,
)
from tests import builders as b
from tests.builders import collect_rows, collect_values
from tests.scans import files_opened, count_parquet_rows

TEAM_INDEXES = [SecondaryIndex("team", where="racing")]


def create_car_tables(spark, target, indexes=TEAM_INDEXES):
    layout = TableLayout("car bigint, team string, racing boolean", "car", indexes)
    return BucketedTables(spark, target, {"cars": layout})


def create_cars_df(spark, rows):
    schema = pa.schema({"car": pa.int64(), "team": pa.string(), "racing": pa.bool_()})
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=schema)
    ).coalesce(1)


def lookup_by_team(tables, team):
    return tables.near("cars", team=create_cars_df(tables.spark, [(0, team, True)]))


def count_buckets_per_table(files):
    return Counter(
        match[1] for file in files if (match := re.search(r"(\w+)/bucket=", str(file)))
    )


def collect_revoked_rows(store, table):
    return collect_rows(
        store.table(table).where("revoked_reason IS NOT NULL"), "id", "revoked_reason"
    )


@pytest.fixture
def store(spark, data, target):
    """Return a store with each user logged in on their own rig and many past logins for user1."""
    user_numbers = range(200)
    revoked_fields = {"revoked_at": b.at(-1)}
    data.add("app_users", [b.account(f"user{n}") for n in user_numbers])
    data.add("machines", [b.machine(f"rig{n}") for n in user_numbers])
    for table, rows in {
        "auth_sessions": [
            b.login_session(f"s{n}", f"user{n}", f"rig{n}") for n in user_numbers
        ]
        + [
            b.login_session(f"old{n}", "user1", "rig1", **revoked_fields)
            for n in user_numbers
        ],
        "refresh_tokens": [b.token(f"t{n}", f"s{n}", f"user{n}") for n in user_numbers]
        + [b.token(f"old{n}", "s1", "user1", **revoked_fields) for n in user_numbers],
    }.items():
        data.add(table, rows)
    account_store = AccountStore(spark, data.path, target)
    account_store.adopt(*ACCOUNT_TABLES)
    return account_store


def test_incrementally_maintained_index_matches_full_rebuild(spark, target):
    rng = random.Random(0)
    tables = create_car_tables(spark, f"{target}/kept")

    def generate_random_cars(count):
        teams = ["red", "blue", "grey", None]
        racing_flags = [True, True, False, None]
        car_ids = rng.sample(range(40), count)
        return create_cars_df(
            spark, [(n, rng.choice(teams), rng.choice(racing_flags)) for n in car_ids]
        )

    tables.commit({"cars": TableSlice(generate_random_cars(30))})
    for _ in range(3):
        changes_df = generate_random_cars(6)
        table_slice = tables.near("cars", changes_df)
        merged_df = table_slice.rows.join(changes_df, "car", "left_anti").union(
            changes_df.where("car % 3 > 0")
        )
        tables.commit({"cars": table_slice.replaced_by(merged_df)})

    rebuilt_tables = create_car_tables(spark, f"{target}/anew")
    rebuilt_tables.commit({"cars": TableSlice(tables.read("cars"))})
    assert collect_rows(tables.read("cars_index")) == collect_rows(
        rebuilt_tables.read("cars_index")
    )
    red_cars_df = tables.read("cars").where("team = 'red' AND racing")
    expected_buckets = collect_values(
        red_cars_df.select(hash_bucket("car", DEFAULT_BUCKETS)).distinct(), "bucket"
    )
    assert lookup_by_team(tables, "red").buckets == expected_buckets != []
    assert (
        lookup_by_team(tables, "green").buckets
        == lookup_by_team(tables, None).buckets
        == []
    )


def test_new_index_falls_back_to_full_scan_until_built_and_stays_compact(spark, target):
    cars_df = create_cars_df(
        spark, [(0, "blue", True), *((n, "red", True) for n in range(1, 2000))]
    )
    create_car_tables(spark, target, indexes=[]).commit({"cars": TableSlice(cars_df)})
    tables = create_car_tables(spark, target)
    assert lookup_by_team(tables, "blue").rows.count() == 2000

    tables.commit({"cars": tables.near("cars", cars_df.where("car = 7"))})
    assert len(lookup_by_team(tables, "blue").buckets) == 1
    assert tables.read("cars_index").count() == DEFAULT_BUCKETS + 1
    assert (
        count_buckets_per_table(Path(target).rglob("part-*"))["cars"] == DEFAULT_BUCKETS
    )
    with pytest.raises(ValueError, match="no index on racing"):
        tables.near("cars", racing=cars_df)


@pytest.mark.parametrize("job", [apply_logins, replay_requests])
def test_login_reads_only_buckets_of_created_and_revoked_sessions(data, store, job):
    data.add("auth_requests", [b.login(1, 5, "user1", "rig7")])
    with files_opened() as files:
        job(store, Policy(token_secret="made up"))

    # Two sessions are revoked and one is created, involving two users and two machines.
    assert count_buckets_per_table(files) == {
        "app_users": 1,
        "machines": 1,
        "auth_sessions": 3,
        "auth_sessions_index": 4,
        "refresh_tokens": 3,
        "refresh_tokens_index": 3,
    }
    assert collect_revoked_rows(store, "auth_sessions") == [
        ("s1", REASON_USER_MOVED),
        ("s7", REASON_MACHINE_REASSIGNED),
    ]
    assert collect_revoked_rows(store, "refresh_tokens") == [
        ("id-t1", REASON_USER_MOVED),
        ("id-t7", REASON_MACHINE_REASSIGNED),
    ]
    assert [store.table(name).count() for name in ACCOUNT_TABLES] == [
        200,
        200,
        401,
        401,
    ]


def test_logout_reads_and_writes_one_bucket_per_table(spark, data, target, store):
    data.add(
        "auth_requests",
        [b.request(1, 5, "logout", refresh_token="t1", machine_uid="rig1")],
    )
    files_before = set(map(str, Path(target).rglob("part-*")))
    with files_opened() as files:
        report = collect_rows(logout_sessions(spark, data.path, target))

    assert report == [(1, "logged_out", "s1", True, 1)]
    # Each session is indexed by both user and machine.
    expected_writes = Counter(auth_sessions=1, auth_sessions_index=2)
    expected_writes.update(refresh_tokens=1, refresh_tokens_index=1)
    assert (
        count_buckets_per_table(
            set(map(str, Path(target).rglob("part-*"))) - files_before
        )
        == expected_writes
    )
    assert count_buckets_per_table(files) == expected_writes + Counter(
        machines=1, machines_index=1
    )
    assert count_parquet_rows(files) < count_parquet_rows(files_before) / 10
    assert collect_revoked_rows(store, "refresh_tokens") == [
        ("id-t1", REASON_LOGGED_OUT)
    ]


def test_failed_login_lookup_finds_active_sessions_of_targeted_account(
    spark, data, target, store
):
    attempts = [
        ("user1", "rig1"),
        ("user1", "rig9"),
        ("user1", "rig9"),
        ("nobody", "rig9"),
    ]
    failed_logins = [
        b.login(n, n, *attempt, password_hash="wrong")
        for n, attempt in enumerate(attempts)
    ]
    data.add(
        "auth_requests",
        [*failed_logins, failed_logins[0], b.login(9, 9, "user2", "rig2")],
    )
    with files_opened() as files:
        exposed_sessions = collect_rows(
            refused_login_exposure(spark, data.path, target).drop("expires_at")
        )

    assert exposed_sessions == [("user1", "s1", "rig1", 1, 3, 2, b.at(2))]
    buckets_read = count_buckets_per_table(files)
    assert (
        buckets_read["auth_sessions"]
        == buckets_read["machines"]
        == buckets_read["refresh_tokens"]
        == 1
    )
