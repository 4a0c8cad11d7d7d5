"""Account table integrity: constraint audits and purging of expired sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from kerbstone.functions.columns import first_matching_rule
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.accounts.store import ACCOUNT_TABLES, AccountStore
from kerbstone.plans.accounts.tokens import EXPORTED_AT
from kerbstone.sources.tables import read_table

# Rule name -> (table, unique column, predicate selecting the rows to check).
UNIQUE_RULES = {
    "active_per_user": ("auth_sessions", "user_id", "revoked_at IS NULL"),
    "active_per_machine": ("auth_sessions", "machine_id", "revoked_at IS NULL"),
    "unique_email": ("app_users", "email", "true"),
    "unique_machine_uid": ("machines", "machine_uid", "true"),
    "unique_token_hash": ("refresh_tokens", "token_hash", "true"),
}

# Rule name -> (table, foreign key column, parent table whose id it references).
FOREIGN_KEY_RULES = {
    "session_user": ("auth_sessions", "user_id", "app_users"),
    "session_machine": ("auth_sessions", "machine_id", "machines"),
    "token_session": ("refresh_tokens", "session_id", "auth_sessions"),
    "token_user": ("refresh_tokens", "user_id", "app_users"),
    "token_successor": ("refresh_tokens", "replaced_by_token_id", "refresh_tokens"),
}


def _select_rule_values(
    rule: str, df: DataFrame, column: str, weight: int
) -> DataFrame:
    return df.selectExpr(
        f"'{rule}' AS rule_name", f"{column} AS bad_value", f"{weight} AS uses"
    )


def account_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate the account tables' unique and foreign key constraints.

    All rules share one aggregation, which counts each value's occurrences and flags whether it
    exists as an id in the parent table.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ACCOUNT_TABLES}
    rule_values = [
        _select_rule_values(rule, tables[table].where(predicate), column, 1)
        for rule, (table, column, predicate) in UNIQUE_RULES.items()
    ]
    for rule, (table, column, parent) in FOREIGN_KEY_RULES.items():
        rule_values += [
            _select_rule_values(rule, tables[table], column, 1),
            _select_rule_values(rule, tables[parent], "id", 0),
        ]
    is_unique_rule = col("rule_name").isin(*UNIQUE_RULES)
    return (
        union_by_name(rule_values)
        .dropna()
        .groupBy("rule_name", "bad_value")
        .agg(F.sum("uses").alias("row_count"), (F.min("uses") == 0).alias("is_id"))
        .where(when(is_unique_rule, col("row_count") > 1).otherwise(~col("is_id")))
        .drop("is_id")
    )


def expired_session_purge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Delete expired sessions and orphaned tokens, and list the deleted rows.

    A token is orphaned if its session is deleted or missing, or if its user is missing.
    """
    store = AccountStore(spark, data_dir, target)
    is_expired = col("expires_at") < now
    sessions = store.table("auth_sessions").withColumn(
        "cause", when(is_expired, "expired")
    )
    users = store.table("app_users").selectExpr("id AS user_id", "true AS has_user")
    purge_reason = first_matching_rule(
        {
            "session_deleted": col("expired"),
            "session_missing": isnull("expired"),
            "user_missing": isnull("has_user"),
        }
    )
    session_status = sessions.select(
        col("id").alias("session_id"), is_expired.alias("expired")
    )
    tokens = (
        store.table("refresh_tokens")
        .join(session_status, "session_id", "left")
        .join(users, "user_id", "left")
        .withColumn("cause", purge_reason)
    )
    flagged_tables = {"auth_sessions": sessions, "refresh_tokens": tokens}
    store.commit(
        **{name: df.where(isnull("cause")) for name, df in flagged_tables.items()}
    )
    return union_by_name(
        df.select(lit(name).alias("table_name"), "id", "user_id", "cause")
        for name, df in flagged_tables.items()
    ).where(isnotnull("cause"))
