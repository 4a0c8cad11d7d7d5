"""Processing refresh and logout requests, both of which present a refresh token."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, lit, when

from kerbstone.functions.columns import first_matching_rule, null_as_false
from kerbstone.functions.times import add_hours
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import first_per_key, union_by_name
from kerbstone.plans.accounts.credentials import (
    REASON_LOGGED_OUT,
    REASON_ROTATED,
    Policy,
    apply_revocation,
    build_revocation,
    issue_tokens,
    issued_token_id,
    revoke_sessions,
    revoke_tokens,
    token_hash,
)
from kerbstone.plans.accounts.requests import (
    REQUEST_ORDER,
    has_valid_machine_uid,
    get_endpoint_requests,
)
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

# Export time of the account database; reports on the export use it as the current time.
EXPORTED_AT = datetime(2025, 1, 8, tzinfo=UTC)

TOKEN_TABLES = ("refresh_tokens", "auth_sessions", "machines")


def build_token_records(
    tokens: DataFrame, sessions: DataFrame, machines: DataFrame
) -> DataFrame:
    """Inner-join tokens to their session and machine, adding the columns needed for validation."""
    sessions_with_machine = sessions.join(
        machines.selectExpr("id AS machine_id", "machine_uid"), "machine_id"
    )
    return tokens.withColumnRenamed("id", "token_id").join(
        sessions_with_machine.selectExpr(
            "id AS session_id",
            "expires_at AS session_expires_at",
            "revoked_at AS session_revoked_at",
            "machine_uid AS session_machine",
        ),
        "session_id",
    )


def get_presented_hashes(request_log: DataFrame) -> DataFrame:
    """Return the ``token_hash`` and ``requested_at`` of every request that presents a token."""
    requests = union_by_name(
        get_endpoint_requests(request_log, endpoint)
        for endpoint in ("refresh", "logout")
    )
    hash_column = token_hash("refresh_token").alias("token_hash")
    return requests.where(col("refresh_token") != "").select(
        hash_column, "requested_at"
    )


def read_presented_token_records(
    store: AccountStore, request_log: DataFrame
) -> DataFrame:
    """Build token records from the buckets of presented tokens and their sessions and machines."""
    hashes = get_presented_hashes(request_log).select("token_hash").distinct()
    tokens = store.near("refresh_tokens", hashes).rows
    session_ids = (
        tokens.join(hashes, "token_hash").selectExpr("session_id AS id").distinct()
    )
    sessions = store.near("auth_sessions", session_ids).rows
    machine_ids = sessions.join(session_ids, "id").selectExpr("machine_id AS id")
    return build_token_records(
        tokens, sessions, store.near("machines", id=machine_ids).rows
    )


def _unusable_reason(now: Column) -> Column:
    """Return why a token is unusable at ``now``, or null. It is still valid at its expiry time."""
    return first_matching_rule(
        {
            "token_revoked": isnotnull("revoked_at"),
            "token_expired": now > col("expires_at"),
            "session_revoked": isnotnull("session_revoked_at"),
            "session_expired": now > col("session_expires_at"),
        }
    )


def _join_presented_tokens(
    request_log: DataFrame, endpoint: str, token_records: DataFrame
) -> DataFrame:
    """Join an endpoint's requests to their token records, dropping the plaintext token."""
    requests = get_endpoint_requests(request_log, endpoint).select(
        *REQUEST_ORDER,
        "endpoint",
        "moment",
        "machine_uid",
        ((col("refresh_token") != "") & has_valid_machine_uid()).alias("well_formed"),
        token_hash("refresh_token").alias("token_hash"),
    )
    # Hashes are unique in the database; if the export has duplicates, keep the lowest token id.
    matched_records = token_records.join(
        requests.select("token_hash").distinct(), "token_hash", "left_semi"
    )
    return lookup_join(
        requests,
        first_per_key(matched_records, ["token_hash"], ["token_id"]),
        "token_hash",
    )


def _outcome(is_unusable: Column, success_outcome: str) -> Column:
    return first_matching_rule(
        {
            "invalid_input": ~col("well_formed"),
            "invalid_token": isnull("token_id") | is_unusable,
            "machine_mismatch": col("machine_uid") != col("session_machine"),
        },
        otherwise=success_outcome,
    )


def evaluate_refreshes(request_log: DataFrame, token_records: DataFrame) -> DataFrame:
    """Return each refresh request with its token record and ``outcome``.

    Tokens are single-use: the first request that passes all checks consumes the token, and ``used``
    holds that request's ``moment``. A request from the wrong machine does not consume it. If
    ``token_records`` has an ``ending`` column, requests after that revocation are rejected.
    """
    is_unusable = _unusable_reason(col("requested_at")).isNotNull()
    if "ending" in token_records.columns:
        is_unusable |= null_as_false(col("moment") > col("ending.moment"))
    requests = checkpoint(_join_presented_tokens(request_log, "refresh", token_records))
    first_uses = (
        requests.where(_outcome(is_unusable, "ok") == "ok")
        .groupBy("token_hash")
        .agg(F.min("moment").alias("used"))
    )
    is_already_used = null_as_false(col("moment") > col("used"))
    outcome = _outcome(is_unusable | is_already_used, "ok")
    return lookup_join(requests, first_uses, "token_hash").withColumn(
        "outcome", outcome
    )


def get_rotated_hashes(refreshes: DataFrame, policy: Policy) -> DataFrame:
    """Return the ``token_hash`` of every token that ``rotate_tokens`` revokes or adds."""
    accepted_refreshes = refreshes.where(col("outcome") == "ok")
    return union_by_name(
        df.select("token_hash")
        for df in (accepted_refreshes, issue_tokens(accepted_refreshes, policy))
    )


def rotate_tokens(tokens: DataFrame, refreshes: DataFrame, policy: Policy) -> DataFrame:
    """Revoke each used token, link it to its replacement, and append the replacement tokens."""
    accepted_refreshes = refreshes.where(col("outcome") == "ok")
    rotations = accepted_refreshes.select(
        col("token_id").alias("id"),
        build_revocation(col("moment"), REASON_ROTATED).alias("ending"),
        issued_token_id().alias("successor"),
    )
    updated_tokens = apply_revocation(tokens.join(rotations, "id", "left")).withColumn(
        "replaced_by_token_id", coalesce("successor", "replaced_by_token_id")
    )
    return union_by_name(
        [
            updated_tokens.select(*tokens.columns),
            issue_tokens(accepted_refreshes, policy),
        ]
    )


def evaluate_logouts(request_log: DataFrame, token_records: DataFrame) -> DataFrame:
    """Return each logout with its ``outcome``. Expired and revoked tokens are accepted."""
    outcome = _outcome(lit(False), "logged_out")
    return _join_presented_tokens(request_log, "logout", token_records).withColumn(
        "outcome", outcome
    )


def get_logout_revocations(logouts: DataFrame) -> DataFrame:
    """Return one revocation (``ending``) per ``session_id``, from its first successful logout."""
    return (
        logouts.where(col("outcome") == "logged_out")
        .groupBy("session_id")
        .agg(build_revocation(F.min("moment"), REASON_LOGGED_OUT).alias("ending"))
    )


def token_status(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """List refresh tokens with their session, machine and status as of ``now``."""
    unusable_reason = _unusable_reason(lit(now))
    usable_until = when(
        unusable_reason.isNull(), least("expires_at", "session_expires_at")
    )
    return build_token_records(
        *(read_table(spark, data_dir, name) for name in TOKEN_TABLES)
    ).select(
        "token_id",
        "session_id",
        "user_id",
        col("session_machine").alias("machine_uid"),
        coalesce(unusable_reason, lit("usable")).alias("status"),
        usable_until.alias("usable_until"),
    )


def refresh_token_rotation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Evaluate pending refresh requests, and rotate each token at most once."""
    store = AccountStore(spark, data_dir, target)
    policy = Policy()
    request_log = store.pending_requests()
    refreshes = evaluate_refreshes(
        request_log, read_presented_token_records(store, request_log)
    )
    token_slice = store.near("refresh_tokens", get_rotated_hashes(refreshes, policy))
    rotated_slice = token_slice.replaced_by(
        rotate_tokens(token_slice.rows, refreshes, policy)
    )
    store.commit(refresh_tokens=rotated_slice, decisions=refreshes)
    is_accepted = col("outcome") == "ok"
    success_columns = {
        "token_id": col("token_id"),
        "session_id": col("session_id"),
        "new_expires_at": add_hours("requested_at", policy.token_hours),
    }
    return refreshes.select(
        "request_id",
        "outcome",
        *(
            when(is_accepted, value).alias(name)
            for name, value in success_columns.items()
        ),
    )


def logout_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply pending logouts: each revokes its session and all of that session's active tokens."""
    store = AccountStore(spark, data_dir, target)
    request_log = store.pending_requests()
    logouts = checkpoint(
        evaluate_logouts(request_log, read_presented_token_records(store, request_log))
    )
    revocations = get_logout_revocations(logouts)
    session_slice = store.near(
        "auth_sessions", revocations.selectExpr("session_id AS id")
    )
    token_slice = store.near("refresh_tokens", session_id=revocations)
    updated_tokens = revoke_tokens(token_slice.rows, revocations)
    store.commit(
        auth_sessions=session_slice.replaced_by(
            revoke_sessions(session_slice.rows, revocations)
        ),
        refresh_tokens=token_slice.replaced_by(updated_tokens),
        decisions=logouts,
    )

    first_logouts = revocations.selectExpr(
        "ending.moment.request_id", "true AS is_first"
    )
    revoked_counts = updated_tokens.groupBy(
        col("revoked_by").alias("request_id")
    ).count()
    return (
        logouts.join(first_logouts, "request_id", "left")
        .join(revoked_counts, "request_id", "left")
        .selectExpr(
            "request_id",
            "outcome",
            "if(outcome = 'logged_out', session_id, NULL) AS session_id",
            "is_first IS NOT NULL AND session_revoked_at IS NULL AS session_revoked",
            "coalesce(count, 0) AS tokens_revoked",
        )
    )
