"""Test the tables written by the account jobs. All credentials are synthetic."""

import hashlib
from collections import Counter

import pytest

from kerbstone.plans.accounts.credentials import Policy
from kerbstone.plans.accounts.integrity import expired_session_purge
from kerbstone.plans.accounts.logins import machine_upsert
from kerbstone.plans.accounts.registration import register_users
from kerbstone.plans.accounts.replay import account_log_replay, replay_requests
from kerbstone.plans.accounts.sessions import login_sessions
from kerbstone.plans.accounts.store import ACCOUNT_TABLES, AccountStore
from kerbstone.plans.accounts.tokens import logout_sessions, refresh_token_rotation
from tests import builders as b
from tests.account_model import AccountModel
from tests.awkward import WEEK, generate_edge_case_rows
from tests.builders import collect_rows, collect_values

FOREIGN_KEYS = {
    "user_id": "app_users",
    "machine_id": "machines",
    "session_id": "auth_sessions",
    "replaced_by_token_id": "refresh_tokens",
}


def populate_account_tables(data, seed=0):
    """Populate the account tables and return their reference model and the logged requests."""
    tables = {
        name: generate_edge_case_rows(name, seed)
        for name in (*ACCOUNT_TABLES, "auth_requests")
    }
    for name, rows in tables.items():
        data.add(name, rows)
    requests = tables.pop("auth_requests")
    return AccountModel(**tables), requests


def read_stored_tables(store):
    return {
        name: store.table(name).toArrow().sort_by("id").to_pylist()
        for name in ACCOUNT_TABLES
    }


def assert_same_tables(stored_tables, model):
    """Assert that the tables match the model, ignoring the arbitrary IDs and hashes of new rows."""
    columns = {name: list(rows[0]) for name, rows in stored_tables.items()}
    existing_ids = {row["id"] for rows in vars(model).values() for row in rows}
    existing_ids = {row_id for row_id in existing_ids if isinstance(row_id, str)}

    def normalise_row(tables, name, row_id):
        row = next((row for row in tables[name] if row["id"] == row_id), None)
        if row is None:
            return row_id
        ignored_columns = () if row_id in existing_ids else ("id", "token_hash")
        return tuple(
            (
                normalise_row(tables, FOREIGN_KEYS[column], row.get(column))
                if column in FOREIGN_KEYS and row.get(column) not in existing_ids
                else row.get(column)
            )
            for column in columns[name]
            if column not in ignored_columns
        )

    for name in ACCOUNT_TABLES:
        actual, expected = (
            Counter(normalise_row(tables, name, row["id"]) for row in tables[name])
            for tables in (stored_tables, vars(model))
        )
        assert actual == expected, name


@pytest.mark.parametrize(
    ("endpoint", "job"),
    [
        ("register", register_users),
        ("login", login_sessions),
        ("refresh", refresh_token_rotation),
        ("logout", logout_sessions),
    ],
)
def test_job_matches_reference_model_and_is_idempotent(
    spark, data, target, endpoint, job
):
    model, requests = populate_account_tables(data)
    outcomes = model.apply(
        [request for request in requests if request["endpoint"] == endpoint]
    )
    store = AccountStore(spark, data.path, target)

    job(spark, data.path, target)
    first_run_tables = read_stored_tables(store)
    assert_same_tables(first_run_tables, model)
    job(spark, data.path, target)
    assert read_stored_tables(store) == first_run_tables
    assert collect_rows(store.decisions(), "request_id", "outcome") == sorted(
        outcomes.items()
    )


@pytest.mark.parametrize(("seed", "stops"), [(0, []), (1, [14])])
def test_log_replay_matches_sequential_processing(spark, data, target, seed, stops):
    model, requests = populate_account_tables(data, seed)
    outcomes = model.apply(requests)
    store = AccountStore(spark, data.path, target)

    for seconds in stops:
        replay_requests(store, Policy(), until=b.at(WEEK + seconds))
        assert 0 < store.decisions().count() < len(outcomes)
    decisions_df = account_log_replay(spark, data.path, target)
    assert collect_rows(decisions_df, "request_id", "outcome") == sorted(
        outcomes.items()
    )
    assert_same_tables(read_stored_tables(store), model)


def test_token_derived_from_secret_is_accepted_for_refresh(spark, data, target):
    registration = b.login(2, 2, "new", "rig") | {
        "endpoint": "register",
        "display_name": "New",
    }
    early_login = b.login(1, 1, "new", "rig")
    valid_login = b.login(3, 3, "new", "rig")
    data.add("auth_requests", [early_login, registration, valid_login])
    store = AccountStore(spark, data.path, target)
    policy = Policy(token_secret="made-up secret")
    replay_requests(store, policy)

    (token_id,) = collect_values(store.table("refresh_tokens"), "id")
    raw_token = hashlib.sha256(f"{token_id}:made-up secret".encode()).hexdigest()
    assert raw_token not in str(read_stored_tables(store))
    data.add(
        "auth_requests",
        [b.request(4, 4, "refresh", machine_uid="rig", refresh_token=raw_token)],
    )
    refresh_token_rotation(spark, data.path, target)
    assert collect_rows(store.decisions(), "request_id", "outcome") == [
        (1, "invalid_credentials"),
        (2, "created"),
        (3, "ok"),
        (4, "ok"),
    ]


def test_machine_upsert_is_idempotent(spark, data, target):
    populate_account_tables(data)
    first_run_rows = collect_rows(
        machine_upsert(spark, data.path, target).drop("is_new")
    )
    assert (
        collect_rows(machine_upsert(spark, data.path, target).drop("is_new"))
        == first_run_rows
    )
    ids = collect_values(AccountStore(spark, data.path, target).table("machines"), "id")
    assert len(set(ids)) == len(first_run_rows)


def test_purge_leaves_no_orphans_and_is_idempotent(spark, data, target):
    populate_account_tables(data)
    store = AccountStore(spark, data.path, target)
    tables_before = read_stored_tables(store)
    deleted_keys = set(
        collect_rows(
            expired_session_purge(spark, data.path, target), "table_name", "id"
        )
    )

    assert deleted_keys
    assert read_stored_tables(store) == {
        name: [row for row in rows if (name, row["id"]) not in deleted_keys]
        for name, rows in tables_before.items()
    }
    assert collect_rows(expired_session_purge(spark, data.path, target)) == []


def test_token_secret_does_not_leak_into_query_plan(spark):
    tokens_df = spark.range(1).select(
        Policy(token_secret="made-up secret").token_text(spark, "id")
    )
    assert tokens_df.first()[0] == hashlib.sha256(b"0:made-up secret").hexdigest()
    assert "made-up" not in tokens_df._jdf.queryExecution().toString()
