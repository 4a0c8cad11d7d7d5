"""Incremental refresh of silver and gold from the consumer's bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, zeroifnull

from kerbstone.functions.times import extract_date_parts
from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.bronze import BRONZE_DDL, BronzeStore
from kerbstone.plans.ingest.windows import FALLBACK_IDS
from kerbstone.plans.ingest.write_reports import WriteReports
from kerbstone.plans.lake.daily_merge import SilverEvents
from kerbstone.plans.lake.gold import GoldTables, repartition_load
from kerbstone.sources.sinks import create_empty_df
from kerbstone.sources.topics import collect_topic_names

# Maximum number of consumer batches per silver commit when processing a backlog.
BATCHES_PER_COMMIT = 100


class LakeRefresher:
    """Keeps the silver and gold tables under ``target`` in sync with the ``bronze`` tables there.

    The consumer's write reports list the partitions and offsets each batch wrote, so new rows are
    found without listing bronze, regardless of message format. Each layer commits its upstream
    position together with its rows, so a failure at any point neither loses nor duplicates data.
    The refresher can run in a separate process from the consumer.
    """

    def __init__(self, bronze: BronzeStore, target: str) -> None:
        self.bronze = bronze
        self.reports = WriteReports(bronze.spark, target)
        self.silver = SilverEvents(bronze.spark, target)
        self.gold = GoldTables(bronze.spark, target)

    def catch_up(self) -> None:
        """Process the batches reported since the last call; run no Spark job if there are none."""
        processed_batch = self.silver.progress().get("bronze_batch", 0)
        latest_batch = self.reports.last_batch()
        for after in range(processed_batch, latest_batch, BATCHES_PER_COMMIT):
            until = min(after + BATCHES_PER_COMMIT, latest_batch)
            self.silver.apply(self.landed(after, until), bronze_batch=until)
        self.gold.refresh(self.silver)

    def landed(self, after: int, until: int) -> DataFrame:
        """Return the bronze rows of a batch range, with fallback ids reset to empty strings."""
        offset_bounds = explode(array("first_offset", "last_offset")).alias(
            "msg_offset"
        )
        reports = self.reports.read(after, until)
        windows = reports.select("*", offset_bounds).withColumns(
            extract_date_parts("start_ms")
        )
        pruned_tables = [
            self.bronze.table(name).partitions_of(
                windows.where(col("bronze_table") == name), rising="msg_offset"
            )
            for name in collect_topic_names(windows, "bronze_table")
        ]
        rows = union_by_name(
            [create_empty_df(self.bronze.spark, BRONZE_DDL), *pruned_tables]
        )
        for name, fallback in FALLBACK_IDS.items():
            rows = rows.replace(fallback, "", [name])
        (record_count,) = reports.agg(zeroifnull(F.sum("records"))).first()
        positions = repartition_load(
            self.reports.messages(after, until), record_count
        ).hint("shuffle_hash")
        # Reported positions are unique, so an inner join is safe. Spark would push a semi-join
        # below the repartition, repeating it for each table and shuffling the payloads twice.
        return repartition_load(rows, record_count).join(
            positions, list(MESSAGE_POSITION_KEY)
        )
