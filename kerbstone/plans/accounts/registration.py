"""Validating registrations and creating accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from kerbstone.functions.columns import (
    first_matching_rule,
    null_as_false,
    deterministic_uuid,
)
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.accounts.requests import (
    MAX_DISPLAY_NAME_BYTES,
    MIN_PASSWORD_BYTES,
    has_valid_length,
    has_valid_email,
    get_endpoint_requests,
)
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.session import checkpoint


def evaluate_registrations(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return each registration with its ``outcome`` and, if 'created', its ``user_id``.

    An unregistered email is assigned to the first valid request; rejected requests do not reserve it.
    """
    has_valid_password = null_as_false(
        col("password_bytes") >= MIN_PASSWORD_BYTES
    ) & isnotnull("password_hash")
    validation_rules = {
        "invalid_email": ~has_valid_email(),
        "invalid_display_name": ~has_valid_length(
            "display_name", MAX_DISPLAY_NAME_BYTES
        ),
        "invalid_password": ~has_valid_password,
    }
    requests = get_endpoint_requests(request_log, "register")
    first_valid_requests = (
        requests.where(first_matching_rule(validation_rules).isNull())
        .groupBy("email")
        .agg(F.min("moment").alias("winner"))
        .join(users, "email", "left_anti")
    )
    duplicate_rule = {"already_exists": ~col("moment").eqNullSafe(col("winner"))}
    user_id = when(
        col("outcome") == "created", deterministic_uuid("user", "request_id", "email")
    )
    return (
        lookup_join(requests, first_valid_requests, "email")
        .withColumn(
            "outcome", first_matching_rule(validation_rules | duplicate_rule, "created")
        )
        .withColumn("user_id", user_id)
    )


def with_new_users(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Append created accounts to ``users``, with ``registered`` set to their request's ``moment``."""
    new_users = registrations.where(col("outcome") == "created").selectExpr(
        "user_id AS id",
        "email",
        "display_name",
        "password_hash",
        "requested_at AS created_at",
        "requested_at AS updated_at",
        "moment AS registered",
    )
    return users.unionByName(new_users, allowMissingColumns=True)


def register_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Evaluate pending registrations and insert the new accounts, rejecting duplicate emails."""
    store = AccountStore(spark, data_dir, target)
    request_log = store.pending_requests()
    user_slice = store.near("app_users", get_endpoint_requests(request_log, "register"))
    registrations = checkpoint(evaluate_registrations(request_log, user_slice.rows))
    updated_slice = user_slice.replaced_by(
        with_new_users(user_slice.rows, registrations)
    )
    store.commit(app_users=updated_slice, decisions=registrations)
    return registrations.select(
        "request_id", "email", "display_name", "outcome", "user_id"
    )
