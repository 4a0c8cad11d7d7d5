"""Helpers for inspecting the query plans, scan metrics and input files of jobs and DataFrames."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader

from kerbstone.session import setting


def get_final_plan(df: DataFrame) -> str:
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "100000"):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


def get_partition_filters(df: DataFrame) -> list[str]:
    """Return the partition filters of each scan in the DataFrame's physical plan."""
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "100000"):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)


def count_files_scanned(df: DataFrame) -> int:
    """Execute a DataFrame with no joins and sum its scans' 'number of files read' metric."""
    return _sum_scan_metric(df, "numFiles")


def count_rows_scanned(df: DataFrame) -> int:
    """Like ``count_files_scanned``, but count the rows the scans output after data skipping."""
    return _sum_scan_metric(df, "numOutputRows")


def _sum_scan_metric(df: DataFrame, metric: str) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply(metric).value() for i in range(leaves.size())
    )


@contextmanager
def files_opened() -> Iterator[set[str]]:
    """Record the input files of all batch reads defined inside the ``with`` block."""
    input_files: set[str] = set()

    def track_input_files(read: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        def wrapper(*args: object, **options: object) -> DataFrame:
            df = read(*args, **options)
            input_files.update(unquote(urlparse(file).path) for file in df.inputFiles())
            return df

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "load"):
            patch.setattr(
                DataFrameReader,
                method,
                track_input_files(getattr(DataFrameReader, method)),
            )
        yield input_files


def count_parquet_rows(files: set[str]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)
