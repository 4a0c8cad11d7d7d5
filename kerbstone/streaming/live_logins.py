"""A live table of active logins by user and machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.functions.times import add_hours
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.rows import last_per_key
from kerbstone.plans.accounts.credentials import Policy
from kerbstone.plans.accounts.logins import filter_accepted_logins, evaluate_logins
from kerbstone.plans.accounts.requests import REQUEST_ORDER
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.tables import read_table, stream_table
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.upserts import UpsertTable

LOGIN_COLUMNS = ("user_id", "machine_uid", *REQUEST_ORDER)
LOGIN_DDL = (
    "user_id string, machine_uid string, requested_at timestamp, request_id bigint"
)


class ActiveLogins(StreamJob):
    """Tracks at most one active login per user and per machine, starting from an empty state.

    A login is displaced by any later login by the same user or on the same machine, so it is active
    if and only if it is the latest for both. The state therefore needs only the latest login per
    user and per machine, even when requests arrive out of order.
    """

    name = "active_logins"

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str, policy: Policy
    ) -> None:
        super().__init__(spark, target)
        self.data_dir = data_dir
        self.policy = policy
        self._machines = UpsertTable(
            spark, f"{target}/machine_logins", LOGIN_DDL, ["machine_uid"]
        )
        self._users = UpsertTable(
            spark,
            f"{target}/user_logins",
            f"{LOGIN_DDL}, is_displaced boolean",
            key=["user_id"],
            order=[*REQUEST_ORDER, "is_displaced"],
        )

    def rows(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "auth_requests")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        accounts = read_table(self.spark, self.data_dir, "app_users")
        logins = checkpoint(
            filter_accepted_logins(evaluate_logins(batch, accounts)).select(
                *LOGIN_COLUMNS
            )
        )
        # Spark applies a broadcast semi-join at the scan, so other machines are never shuffled.
        batch_machines = broadcast_if_small(logins.select("machine_uid").distinct())
        previous_logins = self._machines.read(batch_id - 1).join(
            batch_machines, "machine_uid", "left_semi"
        )
        candidates = checkpoint(logins.unionByName(previous_logins))
        latest_per_machine = last_per_key(candidates, ["machine_uid"], REQUEST_ORDER)
        self._machines.upsert(latest_per_machine, batch_id)

        latest_request_ids = latest_per_machine.selectExpr(
            "machine_uid", "request_id AS winner"
        )
        flagged_logins = lookup_join(
            candidates, latest_request_ids, "machine_uid"
        ).selectExpr(*LOGIN_COLUMNS, "request_id <> winner AS is_displaced")
        self._users.upsert(
            last_per_key(flagged_logins, self._users.key, self._users.order), batch_id
        )

    def read(self) -> DataFrame:
        """Return the active logins as of the last committed batch."""
        return (
            self._users.read()
            .where("NOT is_displaced")
            .select(
                "user_id",
                "machine_uid",
                "request_id",
                col("requested_at").alias("logged_in_at"),
                add_hours("requested_at", self.policy.session_hours).alias(
                    "expires_at"
                ),
            )
        )


def stream_active_logins(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a live table of active logins by user and machine."""
    stream = ActiveLogins(spark, data_dir, resolve_output_dir(spark, target), Policy())
    stream.drain()
    return stream.read()
