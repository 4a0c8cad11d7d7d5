"""Tests that each query with a plain SQL equivalent returns the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.timeline import SLICE_ROWS_SETTING
from kerbstone.plain_sql import list_sql_queries, load_query_sql
from kerbstone.queries import QUERIES
from tests.awkward import generate_edge_case_rows
from tests.builders import DataFolder
from tests.comparing import assert_matches_sql

# The edge-case dataset also runs with hot keys sliced and a session time zone far from UTC.
SPARK_CONFIGS = {
    "sample": {},
    "awkward": {
        SLICE_ROWS_SETTING: "3",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    },
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    sample_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    edge_case_data = DataFolder(tmp_path_factory.mktemp("awkward"))
    for table in TABLE_DDLS:
        rows = generate_edge_case_rows(table)
        edge_case_data.add(table, rows[::2])
        edge_case_data.add(table, rows[1::2])
    data_dirs = {"sample": sample_dir, "awkward": edge_case_data.path}

    def compare(name: str, dataset: str) -> int:
        session = spark.newSession()
        for key, value in SPARK_CONFIGS[dataset].items():
            session.conf.set(key, value)
        result = QUERIES[name](session, data_dirs[dataset])
        return assert_matches_sql(result, load_query_sql(name), data_dirs[dataset])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONFIGS)
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0
