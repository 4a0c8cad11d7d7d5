"""Issuing and revoking sessions and refresh tokens."""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from kerbstone.functions.columns import ColumnOrName, deterministic_uuid
from kerbstone.functions.times import add_hours
from kerbstone.operators.joins import lookup_join
from kerbstone.settings import validate_rules

# Values of the revoked_reason column.
REASON_USER_MOVED = "user logged in from another machine"
REASON_MACHINE_REASSIGNED = "machine assigned to another user"
REASON_ROTATED = "refresh token rotation"
REASON_LOGGED_OUT = "logout"


@dataclass(frozen=True)
class Policy:
    """Session and token lifetimes, and the secret used to derive new tokens.

    ``token_text`` derives a token from its id and the secret, so task retries issue the same token
    and only a service holding the secret can return it to a client. The secret defaults to a random
    value. It is passed to tasks as a data row to keep it out of query plans and event logs.
    """

    session_hours: int = 720
    token_hours: int = 168
    token_secret: str = field(default_factory=secrets.token_hex, repr=False)

    def __post_init__(self) -> None:
        validate_rules(
            {
                "session_hours must be positive": self.session_hours > 0,
                "token_hours must be positive": self.token_hours > 0,
                "token_secret must not be empty": self.token_secret,
            }
        )

    def token_text(self, spark: SparkSession, token_id: ColumnOrName) -> Column:
        secret = spark.createDataFrame(
            pa.table({"secret": [self.token_secret]})
        ).scalar()
        return sha2(concat_ws(":", token_id, secret), 256)


def token_hash(plaintext: ColumnOrName) -> Column:
    """Return the SHA-256 hash that is stored instead of the plaintext token."""
    return sha2(plaintext, 256)


def issued_token_id() -> Column:
    """Return the deterministic id of the token issued for a request."""
    return deterministic_uuid("token", "request_id")


def issue_tokens(accepted_requests: DataFrame, policy: Policy) -> DataFrame:
    """Build one token row per accepted request, using its ``session_id`` and ``user_id``."""
    return accepted_requests.select(
        issued_token_id().alias("id"),
        "session_id",
        "user_id",
        token_hash(
            policy.token_text(accepted_requests.sparkSession, issued_token_id())
        ).alias("token_hash"),
        col("requested_at").alias("created_at"),
        add_hours("requested_at", policy.token_hours).alias("expires_at"),
    )


def build_revocation(moment: Column, reason: str, precedence: int = 0) -> Column:
    """Build a revocation struct, or null if ``moment`` is null.

    Structs sort by ``moment``, then ``precedence``; when several apply, the minimum takes effect.
    """
    revocation = struct(
        moment.alias("moment"),
        lit(precedence).alias("precedence"),
        lit(reason).alias("reason"),
    )
    return when(moment.isNotNull(), revocation)


def apply_revocation(df: DataFrame) -> DataFrame:
    """Apply the revocation in the ``ending`` column and record its request id in ``revoked_by``.

    Existing revocations are preserved.
    """
    revocation = when(isnull("revoked_at"), col("ending"))
    return df.withColumns(
        {
            "revoked_at": coalesce(revocation["moment"]["requested_at"], "revoked_at"),
            "revoked_reason": coalesce(revocation["reason"], "revoked_reason"),
            "revoked_by": revocation["moment"]["request_id"],
        }
    ).drop("ending")


def revoke_sessions(sessions: DataFrame, revocations: DataFrame) -> DataFrame:
    """Revoke sessions. ``revocations`` must have at most one ``ending`` per ``session_id``."""
    revocations_by_id = revocations.selectExpr("session_id AS id", "ending")
    return apply_revocation(sessions.join(revocations_by_id, "id", "left"))


def revoke_tokens(tokens: DataFrame, revocations: DataFrame) -> DataFrame:
    """Cascade session ``revocations`` to all tokens of those sessions."""
    return apply_revocation(
        lookup_join(tokens, revocations.select("session_id", "ending"), "session_id")
    )
