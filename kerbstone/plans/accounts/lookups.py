"""Bucket-pruned lookups of accounts, sessions and refresh tokens."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from kerbstone.functions.text import simple_lower, trim_whitespace
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.accounts.credentials import token_hash
from kerbstone.plans.accounts.logins import evaluate_pending_logins
from kerbstone.plans.accounts.store import (
    ACCOUNT_TABLES,
    ACTIVE_PREDICATE,
    AccountStore,
)
from kerbstone.plans.accounts.tokens import get_presented_hashes
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table


def find_account(store: AccountStore, email: str) -> DataFrame:
    """Look up an account by trimmed, lowercased email, omitting its password hash."""
    return store.find("app_users", simple_lower(trim_whitespace(lit(email)))).drop(
        "password_hash"
    )


def find_token(store: AccountStore, plaintext: str) -> DataFrame:
    """Look up a refresh token by its plaintext; only the hash appears in the query plan."""
    plaintext_df = store.spark.createDataFrame(pa.table({"text": [plaintext]}))
    return store.find(
        "refresh_tokens",
        lit(plaintext_df.select(token_hash(trim_whitespace("text"))).first()[0]),
    )


def find_active_sessions(store: AccountStore, users: DataFrame) -> DataFrame:
    """Return each user's unrevoked sessions with their machine and ``active_tokens`` count.

    Uses secondary indexes to find sessions by ``user_id``, then their machines and tokens.
    """
    user_ids = users.select("user_id").distinct()
    candidate_sessions = store.near(
        "auth_sessions", user_id=user_ids
    ).rows.withColumnRenamed("id", "session_id")
    sessions = checkpoint(
        lookup_join(
            candidate_sessions.where(ACTIVE_PREDICATE), user_ids, "user_id", "inner"
        )
    )
    machines = store.near("machines", id=sessions.selectExpr("machine_id AS id")).rows
    tokens = store.near("refresh_tokens", session_id=sessions).rows.where(
        ACTIVE_PREDICATE
    )
    return (
        sessions.join(
            machines.selectExpr("id AS machine_id", "machine_uid"), "machine_id", "left"
        )
        .join(tokens.groupBy("session_id").count(), "session_id", "left")
        .select(
            "user_id",
            "session_id",
            "machine_uid",
            "expires_at",
            zeroifnull("count").alias("active_tokens"),
        )
    )


def refused_login_exposure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the active sessions of accounts that have pending logins with a wrong password.

    Failures from the session's own machine are probably typos. ``refused_elsewhere`` counts those
    from other machines, which identifies the users to alert and the machines to alert them on.
    """
    store = AccountStore(spark, data_dir, target)
    store.adopt(*ACCOUNT_TABLES)
    failed_logins = evaluate_pending_logins(store).where(
        col("outcome") == "invalid_credentials"
    )
    attempts = checkpoint(
        failed_logins.groupBy("email", "machine_uid").agg(
            count("*").alias("attempts"), F.max("requested_at").alias("last_at")
        )
    )
    accounts = store.near("app_users", attempts).rows.selectExpr(
        "email", "id AS user_id"
    )
    attempts_per_machine = attempts.join(accounts, "email")
    attempts_per_user = attempts_per_machine.groupBy("user_id").agg(
        F.sum("attempts").alias("refused"), F.max("last_at").alias("last_refused_at")
    )
    active_sessions = find_active_sessions(store, attempts_per_user)
    return (
        lookup_join(active_sessions, attempts_per_user, "user_id")
        .join(attempts_per_machine, ["user_id", "machine_uid"], "left")
        .select(
            *active_sessions.columns,
            "refused",
            (col("refused") - zeroifnull("attempts")).alias("refused_elsewhere"),
            "last_refused_at",
        )
    )


def presented_token_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up the stored refresh tokens presented in requests, with a request count per token."""
    store = AccountStore(spark, data_dir, target)
    store.adopt("refresh_tokens")
    requests = get_presented_hashes(read_table(spark, data_dir, "auth_requests"))
    request_stats = checkpoint(
        requests.groupBy("token_hash").agg(
            count("*").alias("requests"),
            F.max("requested_at").alias("last_presented_at"),
        )
    )
    tokens = store.near("refresh_tokens", request_stats).rows.join(
        request_stats, "token_hash"
    )
    return tokens.selectExpr(
        "id AS token_id",
        "session_id",
        "user_id",
        "revoked_at",
        "requests",
        "last_presented_at",
    )
