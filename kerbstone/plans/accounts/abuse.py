"""Abuse detection: leaked tokens, shared accounts and unauthenticated telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    unix_micros,
    when,
)

from kerbstone.functions.columns import first_matching_rule, null_as_false
from kerbstone.functions.times import period_index
from kerbstone.model.keys import EVENT_ORDER, USER_SESSION_KEY
from kerbstone.operators.graphs import find_chain_ends, connected_components
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.operators.timeline import Timeline, running_max
from kerbstone.plans.accounts.tokens import (
    TOKEN_TABLES,
    evaluate_refreshes,
    build_token_records,
)
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table


def token_rotation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each refresh token to the end of its rotation chain, to trace a leak's impact."""
    tokens = read_table(spark, data_dir, "refresh_tokens")
    successors = tokens.selectExpr("id AS replaced_by_token_id", "id AS successor")
    state = first_matching_rule(
        {
            "broken": isnotnull("replaced_by_token_id"),
            "revoked": isnotnull("revoked_at"),
        },
        otherwise="open",
    )
    edges = checkpoint(
        tokens.join(successors, "replaced_by_token_id", "left").select(
            col("id").alias("node"), "successor", state.alias("state")
        )
    )
    terminal_tokens = edges.where(isnull("successor")).selectExpr(
        "node AS last", "state"
    )
    return (
        find_chain_ends(edges)
        .join(terminal_tokens, "last", "left")
        .selectExpr(
            "node AS token_id",
            "last AS last_token_id",
            "hops",
            "coalesce(state, 'loop') AS chain_state",
        )
    )


def token_reuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the login sessions in which a refresh token was reused after rotation.

    The legitimate client already uses the replacement by then, so reuse suggests a stolen token,
    especially from a different machine. If the session ``is_open``, it should be revoked.
    """
    token_records = build_token_records(
        *(read_table(spark, data_dir, name) for name in TOKEN_TABLES)
    )
    is_session_open = expr(
        "session_revoked_at IS NULL AND requested_at <= session_expires_at"
    )
    return (
        evaluate_refreshes(read_table(spark, data_dir, "auth_requests"), token_records)
        .where("well_formed AND (replaced_by_token_id IS NOT NULL OR moment > used)")
        .groupBy("session_id")
        .agg(
            count("*").alias("reuses"),
            count_distinct("token_id").alias("tokens"),
            count_if(col("machine_uid") != col("session_machine")).alias(
                "from_elsewhere"
            ),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            bool_and(is_session_open).alias("is_open"),
        )
    )


def shared_machine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared machines, to detect venues and account sharing."""
    user_machines = (
        read_table(spark, data_dir, "auth_sessions")
        .select("user_id", "machine_id")
        .distinct()
    )
    # Linking a machine's users to one representative connects them without a quadratic self-join.
    representatives = user_machines.groupBy("machine_id").agg(
        F.min("user_id").alias("first_user")
    )
    edges = checkpoint(lookup_join(user_machines, representatives, "machine_id"))
    components = connected_components(
        edges.selectExpr("user_id AS a", "first_user AS b")
    )
    members = (
        edges.groupBy("user_id")
        .agg(count_if(col("user_id") == col("first_user")).alias("machines"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("group_id", coalesce("root", "user_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("machines").alias("group_machines")
    )
    return lookup_join(members, group_sizes, "group_id").select(
        "user_id", "group_id", "group_users", "group_machines"
    )


def _login_intervals(sessions: DataFrame) -> DataFrame:
    """Return each login's validity interval in whole epoch milliseconds, both ends inclusive."""
    last_valid_micros = least(unix_micros("expires_at"), unix_micros("revoked_at") - 1)
    return sessions.select(
        col("user_id").alias("usuario_id"),
        period_index(unix_micros("created_at") + 999, 1000).alias("event_time"),
        period_index(last_valid_micros, 1000).alias("until"),
    )


def telemetry_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find telemetry sent under a user id that had no valid login at the event time.

    To avoid a range join, events and logins are unioned and sorted by time. An event is covered if
    it is no later than the running maximum of the login end times.
    """
    events = read_table(spark, data_dir, "telemetry_events").select(
        *USER_SESSION_KEY, *EVENT_ORDER
    )
    users = read_table(spark, data_dir, "app_users").selectExpr(
        "id AS usuario_id", "true AS known"
    )
    logins = (
        _login_intervals(read_table(spark, data_dir, "auth_sessions"))
        .groupBy("usuario_id", "event_time")
        .agg(F.max("until").alias("until"))
    )
    # Logins have a null record_id, so they sort before events in the same millisecond.
    events_and_logins = union_by_name([events, logins])
    uncovered_time = when(
        ~null_as_false(col("event_time") <= col("covered_until")), col("event_time")
    )
    return (
        Timeline(["usuario_id"], EVENT_ORDER, like=events_and_logins)
        .scan(events_and_logins, covered_until=running_max("until"))
        .where(isnotnull("record_id"))
        .groupBy(*USER_SESSION_KEY)
        .agg(
            count("*").alias("records"),
            count(uncovered_time).alias("uncovered"),
            F.min(uncovered_time).alias("first_uncovered"),
            F.max(uncovered_time).alias("last_uncovered"),
        )
        .where("uncovered > 0")
        .join(users, "usuario_id", "left")
        .selectExpr(
            *USER_SESSION_KEY,
            "known IS NOT NULL AS known_user",
            "* EXCEPT (usuario_id, session_id, known)",
        )
    )
