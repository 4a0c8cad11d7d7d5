"""Readers for the platform's input tables, stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.session import apply_defaults

# Default file limit per micro-batch, so crash recovery never reprocesses an entire backlog.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, from a single file or a directory of files."""
    apply_defaults(spark)
    return spark.read.schema(TABLE_DDLS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    return stream_files(
        spark, table_path(data_dir, table_name), TABLE_DDLS[table_name], files_per_batch
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file, or all Parquet files under a directory, as a stream."""
    apply_defaults(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    # The file source accepts a single file only as a glob pattern, so wrap the name in braces.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
