"""Test bronze tables published to the catalog and exports that read only one user's files."""

from pathlib import Path

import pytest
from kerbstone.sources.catalog import Database
from tests import builders as b

FIRST_BATCH_DRIVERS = ["ann", "stranger", "stranger" * 40, b.EDGE_CASE_IDS[0]]
LATER_BATCH_DRIVERS = [*b.EDGE_CASE_IDS[1:], "Ann", "o'${env:HOME} 100%\\"]
DRIVERS = [*FIRST_BATCH_DRIVERS, *LATER_BATCH_DRIVERS]


def test_publish_does_not_replace_managed_table(spark, target):
    database = Database(spark, "owned")
    database.create(f"{target}/owned")
    spark.range(3).write.saveAsTable("owned.laps")
    with pytest.raises(ValueError, match="managed"):
        database.publish("laps", f"{target}/laps", "id long")
    assert spark.table("owned.laps").count() == 3
