"""Replaying registration, login, logout and refresh requests in one batch.

The dependencies between request types are acyclic: registrations determine which logins succeed,
logins and logouts determine when each session is revoked, and revocations determine which refreshes
are valid. A single pass over the log is therefore equivalent to applying requests sequentially.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from kerbstone.operators.rows import union_by_name
from kerbstone.plans.accounts.credentials import Policy, apply_revocation
from kerbstone.plans.accounts.logins import (
    filter_accepted_logins,
    evaluate_logins,
    merge_machines,
)
from kerbstone.plans.accounts.registration import evaluate_registrations, with_new_users
from kerbstone.plans.accounts.requests import get_endpoint_requests
from kerbstone.plans.accounts.sessions import (
    plan_sessions,
    merge_session_tokens,
    read_session_buckets,
    read_token_buckets,
)
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.plans.accounts.tokens import (
    evaluate_logouts,
    evaluate_refreshes,
    get_logout_revocations,
    get_presented_hashes,
    read_presented_token_records,
    rotate_tokens,
    get_rotated_hashes,
)
from kerbstone.session import checkpoint


def replay_requests(
    store: AccountStore, policy: Policy, until: datetime | None = None
) -> None:
    """Apply pending requests (only those before ``until``, if set) and commit all tables atomically.

    Reads only the buckets affected by those requests. Tokens issued in this batch have not been
    returned to clients yet, so they can only be presented in a later batch.
    """
    request_log = store.pending_requests()
    if until is not None:
        request_log = request_log.where(col("requested_at") < until)
    presented_hashes = get_presented_hashes(request_log).select("token_hash").distinct()
    token_records = checkpoint(
        read_presented_token_records(store, request_log).join(
            presented_hashes, "token_hash"
        )
    )

    emails = union_by_name(
        get_endpoint_requests(request_log, endpoint).select("email")
        for endpoint in ("register", "login")
    )
    user_slice = store.near("app_users", emails)
    registrations = checkpoint(evaluate_registrations(request_log, user_slice.rows))
    users = with_new_users(user_slice.rows, registrations)
    logins = checkpoint(evaluate_logins(request_log, users))
    logouts = checkpoint(evaluate_logouts(request_log, token_records))

    accepted_logins = filter_accepted_logins(logins)
    machine_slice = store.near("machines", accepted_logins)
    session_slice = read_session_buckets(
        store,
        machine_slice.rows,
        accepted_logins,
        token_records.selectExpr("session_id AS id"),
    )
    planned_sessions = checkpoint(
        plan_sessions(session_slice.rows, machine_slice.rows, accepted_logins, policy)
        .join(get_logout_revocations(logouts).toDF("id", "logout"), "id", "left")
        .withColumn("ending", least("ending", "logout"))
    )
    revocations = planned_sessions.selectExpr("id AS session_id", "ending")
    refreshes = evaluate_refreshes(
        request_log, token_records.join(revocations, "session_id")
    )
    token_slice = read_token_buckets(
        store, planned_sessions, policy, get_rotated_hashes(refreshes, policy)
    )
    rotated_tokens = rotate_tokens(token_slice.rows, refreshes, policy)

    store.commit(
        app_users=user_slice.replaced_by(users),
        machines=machine_slice.replaced_by(
            merge_machines(machine_slice.rows, accepted_logins)
        ),
        auth_sessions=session_slice.replaced_by(apply_revocation(planned_sessions)),
        refresh_tokens=token_slice.replaced_by(
            merge_session_tokens(rotated_tokens, planned_sessions, policy)
        ),
        decisions=union_by_name([registrations, logins, refreshes, logouts]),
    )


def account_log_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bring all four account tables up to date, and list the outcome of every request so far."""
    store = AccountStore(spark, data_dir, target)
    replay_requests(store, Policy())
    return store.decisions()
