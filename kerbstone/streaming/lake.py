"""A bronze consumer that also refreshes the silver and gold layers incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.plans.lake.refinery import LakeRefresher
from kerbstone.settings import ConsumerSettings
from kerbstone.streaming.consumer import BronzeStream, build_table_consumer_settings


class LakeStream(BronzeStream):
    """Propagates new bronze data to silver and gold after each batch.

    It shares its checkpoint with ``BronzeStream``, so either can resume from the other.
    """

    def __init__(self, spark: SparkSession, settings: ConsumerSettings) -> None:
        super().__init__(spark, settings)
        self.refinery = LakeRefresher(self.consumer.bronze, settings.target)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(batch, batch_id)
        self.refinery.catch_up()

    def tend(self) -> None:
        super().tend()
        self.refinery.catch_up()


def stream_bronze_to_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream messages through bronze, silver and gold, and return the tyre stints."""
    stream = LakeStream(spark, build_table_consumer_settings(spark, data_dir, target))
    stream.drain()
    stints = stream.refinery.gold.read("tyre_stints").where("tyre_set IS NOT NULL")
    return stints.selectExpr(
        *USER_SESSION_KEY,
        "tyre_set",
        "track",
        "laps",
        "clean_laps",
        "mean_ms",
        "ms_per_lap AS loss_ms_per_lap",
    )
