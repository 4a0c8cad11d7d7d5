"""Spark session setup, the shared scratch directory, and checkpointing and staging helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, zeroifnull

from kerbstone.sources.filesystem import literal_path, scratch_folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4
# A task buffers one staged row group in memory, and a row group is also the minimum split size.
STAGED_ROW_GROUP_BYTES = 8 * 2**20
PARQUET_PAGE_BYTES = 2**20
# Maximum number of staging files that a task writes concurrently.
MAX_STAGING_WRITERS = 8

RUNTIME_DEFAULTS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Keep small shuffles parallel, since a megabyte can take seconds to parse and write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Let AQE coalesce small partitions and split skewed ones for cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # List many directories per task; the default is one task per directory, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Keep streaming state on disk instead of in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Telemetry compresses so well that file sizes are poor estimates, so broadcast joins rely on AQE
# runtime statistics only. Neither setting is applied if the session sets its own threshold.
ESTIMATED_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_DEFAULTS = {
    ESTIMATED_BROADCAST_SETTING: "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("kerbstone")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library defaults for any settings that are not already set on the session."""
    has_threshold = spark.conf.get(ESTIMATED_BROADCAST_SETTING, None) is not None
    for key, value in (
        RUNTIME_DEFAULTS | ({} if has_threshold else BROADCAST_DEFAULTS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="kerbstone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given, otherwise a unique path under the shared root."""
    if target:
        return target.rstrip("/")
    return f"{get_shared_root(spark)}/kerbstone-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context; lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, lane: Column | None = None) -> Iterator[DataFrame]:
    """Stage a wide DataFrame as Parquet in the shared directory for reuse across actions.

    A cache would hold the rows uncompressed, one block per input split, and every action would read
    whole blocks. Parquet allows column pruning and bounds the split size per task.

    If ``lane`` is given, its value partitions each task's output into up to ``MAX_STAGING_WRITERS``
    files, so that filters can skip files using Parquet statistics. This overrides a session setting
    during the write, so ``rows`` must have an isolated session, as a micro-batch does.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, get_shared_root(spark)) as staging_dir:
        path = f"{staging_dir}/rows"
        if lane is None:
            writer = rows.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES)
            writer.parquet(path, compression="zstd")
        else:
            _write_task_partitions(rows, lane, path)
        yield spark.read.schema(rows.schema).parquet(
            literal_path(path), recursiveFileLookup=True
        )


def _write_task_partitions(rows: DataFrame, lane: Column, path: str) -> None:
    """Partition by ``lane`` without sorting; concurrent writers split one file's buffer budget."""
    buffer_options = {
        "parquet.block.size": STAGED_ROW_GROUP_BYTES // MAX_STAGING_WRITERS,
        "parquet.page.size": PARQUET_PAGE_BYTES // MAX_STAGING_WRITERS,
        "parquet.dictionary.page.size": PARQUET_PAGE_BYTES // MAX_STAGING_WRITERS,
    }
    keyed_df = rows.withColumn("lane", pmod(zeroifnull(lane), lit(MAX_STAGING_WRITERS)))
    # Spark falls back to sorting the remaining rows once a task has this many files open.
    writer_limit = str(MAX_STAGING_WRITERS + 1)
    with setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", writer_limit
    ):
        keyed_df.write.options(**buffer_options).partitionBy("lane").parquet(
            path, compression="zstd"
        )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
