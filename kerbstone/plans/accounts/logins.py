"""Validating logins and upserting the machines they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from kerbstone.functions.columns import (
    first_matching_rule,
    null_as_false,
    deterministic_uuid,
)
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import first_per_key
from kerbstone.plans.accounts.requests import (
    has_valid_email,
    has_valid_machine_uid,
    get_endpoint_requests,
)
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.session import checkpoint
from kerbstone.sources.buckets import TableSlice
from kerbstone.sources.tables import read_table


def evaluate_logins(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return each login with its ``outcome`` and, if the outcome is 'ok', its ``user_id``.

    An unknown email and a wrong password produce the same outcome. If ``users`` has a
    ``registered`` column, logins that precede the account's registration are rejected.
    """
    registered = F.min("registered") if "registered" in users.columns else lit(None)
    accounts = users.groupBy("email", "password_hash").agg(
        F.min("id").alias("account_id"), registered.alias("registered")
    )
    is_before_registration = null_as_false(col("moment") < col("registered"))
    outcome = first_matching_rule(
        {
            "invalid_email": ~has_valid_email(),
            "password_required": ~null_as_false(col("password_bytes") > 0),
            "invalid_machine": ~has_valid_machine_uid(),
            "invalid_credentials": isnull("account_id") | is_before_registration,
        },
        otherwise="ok",
    )
    return (
        lookup_join(
            get_endpoint_requests(request_log, "login"),
            accounts,
            ["email", "password_hash"],
        )
        .withColumn("outcome", outcome)
        .withColumn("user_id", when(col("outcome") == "ok", col("account_id")))
        .drop("account_id", "registered", "password_hash", "refresh_token")
    )


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all login requests and evaluate them against the exported accounts."""
    request_log, users = (
        read_table(spark, data_dir, name) for name in ("auth_requests", "app_users")
    )
    return evaluate_logins(request_log, users)


def evaluate_pending_logins(store: AccountStore) -> DataFrame:
    """Evaluate the store's pending logins, reading only the account buckets for their emails."""
    request_log = store.pending_requests()
    return evaluate_logins(
        request_log,
        store.near("app_users", get_endpoint_requests(request_log, "login")).rows,
    )


def filter_accepted_logins(logins: DataFrame) -> DataFrame:
    return logins.where(col("outcome") == "ok")


def new_machine_id() -> Column:
    return deterministic_uuid("machine", "machine_uid")


def merge_machines(machines: DataFrame, logins: DataFrame) -> DataFrame:
    """Upsert machines from accepted logins, flagging inserts with ``is_new``.

    A blank device name does not overwrite the existing one.
    """
    moment_if_named = when(col("device_name") != "", col("moment"))
    updates = logins.groupBy("machine_uid").agg(
        max_by("device_name", moment_if_named).alias("new_name"),
        F.min("requested_at").alias("first_login"),
        F.max("requested_at").alias("last_login"),
    )
    return machines.join(updates, "machine_uid", "full").select(
        "machine_uid",
        coalesce("id", new_machine_id()).alias("id"),
        isnull("id").alias("is_new"),
        coalesce("new_name", "device_name").alias("device_name"),
        coalesce("created_at", "first_login").alias("created_at"),
        coalesce("last_login", "last_seen_at").alias("last_seen_at"),
    )


def merge_machine_buckets(store: AccountStore, logins: DataFrame) -> TableSlice:
    """Apply ``merge_machines`` to only the buckets affected by accepted logins."""
    machine_slice = store.near("machines", logins)
    return machine_slice.replaced_by(merge_machines(machine_slice.rows, logins))


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate login requests and check their credentials against the accounts."""
    logins = read_logins(spark, data_dir)
    return logins.select("request_id", "email", "machine_uid", "outcome", "user_id")


def machine_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the machines seen in accepted logins into the machine table."""
    store = AccountStore(spark, data_dir, target)
    logins = checkpoint(filter_accepted_logins(evaluate_pending_logins(store)))
    machines = merge_machines(store.table("machines"), logins)
    store.commit(machines=merge_machine_buckets(store, logins))
    # If the export has duplicate uids, the table keeps every row but only the lowest id is reported.
    return first_per_key(machines, ["machine_uid"], ["id"])
