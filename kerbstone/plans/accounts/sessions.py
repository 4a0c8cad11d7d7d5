"""Login sessions, limited to one active session per user and one per machine.

Each login revokes its user's sessions, then any remaining sessions on its machine. A session is
therefore revoked by the next login of its user or on its machine, whichever comes first, so each
login can be processed independently of the state left by earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, when

from kerbstone.functions.columns import deterministic_uuid
from kerbstone.functions.times import add_hours
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.operators.timeline import Timeline, next_row
from kerbstone.plans.accounts.credentials import (
    REASON_MACHINE_REASSIGNED,
    REASON_USER_MOVED,
    Policy,
    apply_revocation,
    build_revocation,
    issue_tokens,
    revoke_sessions,
    revoke_tokens,
)
from kerbstone.plans.accounts.logins import (
    filter_accepted_logins,
    evaluate_pending_logins,
    merge_machines,
    new_machine_id,
)
from kerbstone.plans.accounts.requests import REQUEST_ORDER
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.session import checkpoint
from kerbstone.sources.buckets import TableSlice

# Join key between a login and the sessions it revokes -> column holding that login's `moment`.
_CONFLICT_COLUMNS = {"user_id": "by_user", "machine_uid": "by_machine"}


def _earliest_revocation() -> Column:
    """Return the earlier of the user and machine revocations; the user revocation wins ties."""
    return least(
        build_revocation(col("by_user"), REASON_USER_MOVED),
        build_revocation(col("by_machine"), REASON_MACHINE_REASSIGNED, 1),
    )


def _new_session_id() -> Column:
    return deterministic_uuid("login", "request_id")


def _plan_stored_sessions(
    sessions: DataFrame, machines: DataFrame, logins: DataFrame
) -> DataFrame:
    machine_uids = machines.selectExpr("id AS machine_id", "machine_uid")
    stored_sessions = sessions.join(machine_uids, "machine_id", "left")
    for key, moment_column in _CONFLICT_COLUMNS.items():
        stored_sessions = lookup_join(
            stored_sessions,
            logins.groupBy(key).agg(F.min("moment").alias(moment_column)),
            key,
        )
    return stored_sessions.withColumn(
        "ending", when(isnull("revoked_at"), _earliest_revocation())
    )


def _plan_new_sessions(
    machines: DataFrame, logins: DataFrame, policy: Policy
) -> DataFrame:
    new_sessions = logins.select(*_CONFLICT_COLUMNS, *REQUEST_ORDER)
    for key, moment_column in _CONFLICT_COLUMNS.items():
        timeline = Timeline([key], REQUEST_ORDER, like=logins)
        new_sessions = timeline.scan(
            timeline.settle(new_sessions), **{moment_column: next_row(*REQUEST_ORDER)}
        )
    machine_ids = machines.groupBy("machine_uid").agg(F.min("id").alias("machine_id"))
    return lookup_join(new_sessions, machine_ids, "machine_uid").withColumns(
        {
            "id": _new_session_id(),
            "machine_id": coalesce("machine_id", new_machine_id()),
            "created_at": col("requested_at"),
            "expires_at": add_hours("requested_at", policy.session_hours),
            "ending": _earliest_revocation(),
        }
    )


def plan_sessions(
    sessions: DataFrame, machines: DataFrame, logins: DataFrame, policy: Policy
) -> DataFrame:
    """Return the stored sessions plus a new session for each accepted login.

    ``ending`` holds the revocation caused by a login, if any, and is null for sessions that were
    already revoked. New sessions keep their ``request_id`` and ``requested_at``.
    """
    stored_sessions = _plan_stored_sessions(sessions, machines, logins)
    return union_by_name(
        [stored_sessions, _plan_new_sessions(machines, logins, policy)]
    ).drop(*_CONFLICT_COLUMNS.values())


def read_session_buckets(
    store: AccountStore, machines: DataFrame, logins: DataFrame, *extra_ids: DataFrame
) -> TableSlice:
    """Read the buckets for sessions that accepted logins create or revoke, and for ``extra_ids``.

    ``machines`` must include every stored machine that the logins come from.
    """
    new_session_ids = logins.select(_new_session_id().alias("id"))
    matched_machines = machines.join(
        logins.select("machine_uid").distinct(), "machine_uid"
    )
    machine_ids = matched_machines.selectExpr("id AS machine_id")
    return store.near(
        "auth_sessions",
        union_by_name([new_session_ids, *extra_ids]),
        user_id=logins,
        machine_id=machine_ids,
    )


def _filter_new_sessions(planned_sessions: DataFrame) -> DataFrame:
    return planned_sessions.where(col("request_id").isNotNull())


def _issue_initial_tokens(planned_sessions: DataFrame, policy: Policy) -> DataFrame:
    return issue_tokens(
        _filter_new_sessions(planned_sessions).withColumnRenamed("id", "session_id"),
        policy,
    )


def _session_revocations(planned_sessions: DataFrame) -> DataFrame:
    return planned_sessions.where(col("ending").isNotNull()).selectExpr(
        "id AS session_id", "ending"
    )


def read_token_buckets(
    store: AccountStore,
    planned_sessions: DataFrame,
    policy: Policy,
    *extra_hashes: DataFrame,
) -> TableSlice:
    """Read the token buckets affected by ``merge_session_tokens``, and those for ``extra_hashes``."""
    hashes = union_by_name(
        [
            _issue_initial_tokens(planned_sessions, policy).select("token_hash"),
            *extra_hashes,
        ]
    )
    return store.near(
        "refresh_tokens", hashes, session_id=_session_revocations(planned_sessions)
    )


def merge_session_tokens(
    tokens: DataFrame, planned_sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Add an initial token for each new session, then cascade session revocations to the tokens."""
    return revoke_tokens(
        union_by_name([tokens, _issue_initial_tokens(planned_sessions, policy)]),
        _session_revocations(planned_sessions),
    )


def apply_logins(store: AccountStore, policy: Policy) -> DataFrame:
    """Evaluate pending logins, and commit the resulting machines, sessions and tokens.

    Reads only the affected buckets and returns the ``plan_sessions`` result for them.
    """
    evaluated_logins = checkpoint(evaluate_pending_logins(store))
    accepted_logins = filter_accepted_logins(evaluated_logins)
    machine_slice = store.near("machines", accepted_logins)
    session_slice = read_session_buckets(store, machine_slice.rows, accepted_logins)
    planned_sessions = checkpoint(
        plan_sessions(session_slice.rows, machine_slice.rows, accepted_logins, policy)
    )
    if not evaluated_logins.isEmpty():
        token_slice = read_token_buckets(store, planned_sessions, policy)
        store.commit(
            machines=machine_slice.replaced_by(
                merge_machines(machine_slice.rows, accepted_logins)
            ),
            auth_sessions=session_slice.replaced_by(apply_revocation(planned_sessions)),
            refresh_tokens=token_slice.replaced_by(
                merge_session_tokens(token_slice.rows, planned_sessions, policy)
            ),
            decisions=evaluated_logins,
        )
    return planned_sessions


def login_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply pending logins, and list every stored or new session in its final state."""
    store = AccountStore(spark, data_dir, target)
    machine_uids = store.table("machines").selectExpr("id AS machine_id", "machine_uid")
    stored_sessions = store.table("auth_sessions").join(
        machine_uids, "machine_id", "left"
    )
    planned_sessions = apply_logins(store, Policy())
    sessions = union_by_name(
        [
            revoke_sessions(stored_sessions, _session_revocations(planned_sessions)),
            apply_revocation(_filter_new_sessions(planned_sessions)),
        ]
    )
    return sessions.selectExpr(
        "coalesce('login:' || request_id, id) AS session_ref",
        "user_id",
        "machine_uid",
        "created_at",
        "expires_at",
        "revoked_at",
        "revoked_reason",
    )


def login_token_revocation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply pending logins, and list the stored tokens with the login that revoked each."""
    store = AccountStore(spark, data_dir, target)
    stored_tokens = store.table("refresh_tokens")
    return revoke_tokens(
        stored_tokens, _session_revocations(apply_logins(store, Policy()))
    ).selectExpr(
        "id AS token_id",
        "session_id",
        "revoked_at",
        "revoked_reason",
        "revoked_by AS request_id",
    )
