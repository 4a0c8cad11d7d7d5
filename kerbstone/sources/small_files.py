"""Partitioned writes optimised for a large number of mostly small partitions.

On a mounted file system, Hadoop without its native library spawns a ``chmod`` process for every
file and directory it creates, and the driver then moves them into place sequentially. To avoid this,
tasks write and move the files themselves there. All other storage uses Spark's built-in writer.
"""

from __future__ import annotations

import json
import secrets
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import array, col, to_json

from kerbstone.functions.columns import quoted
from kerbstone.sources.filesystem import FileSystem, MountedFileSystem, folder_name

_MOVE_MANIFEST_FILE = "moves.json"


def write_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], file_format: str = "parquet"
) -> None:
    """Append one file per task and partition; each task's rows must be sorted by ``columns``.

    Files become visible only after all write tasks succeed. Output from failed task attempts is
    never committed.
    """
    spark = rows.sparkSession
    local_dir = FileSystem(spark, path).mounted(path)
    if local_dir is None or file_format not in _FORMAT_WRITERS:
        create_append_writer(rows).partitionBy(*columns).save(path, file_format)
        return
    partition_key = to_json(array(*(col(name).cast("string") for name in columns)))
    data_cols = [quoted(name) for name in rows.columns if name not in columns]
    staging_dir = Path(local_dir, f"_temporary-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)
    try:
        stage_files = partial(_stage, str(staging_dir), list(columns), file_format)
        keyed_df = rows.select(partition_key.alias("_partition"), *data_cols)
        attempt_dirs = [
            row.attempt
            for row in keyed_df.mapInArrow(stage_files, "attempt string").collect()
        ]
        if attempt_dirs:
            num_tasks = min(len(attempt_dirs), spark.sparkContext.defaultParallelism)
            spark.sparkContext.parallelize(attempt_dirs, num_tasks).foreach(
                partial(_commit_staged_files, local_dir)
            )
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with an isolated staging directory.

    By default, jobs share a staging directory and commit all completed task output found there,
    including output left by an earlier crashed job. A random attempt id per writer prevents that.
    """
    attempt_id = secrets.randbelow(2**31)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _stage(
    staging: str,
    columns: Sequence[str],
    file_format: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a task's files to a per-attempt staging directory, with a manifest of target paths."""
    write_file, suffix = _FORMAT_WRITERS[file_format]
    attempt_dir = Path(staging, uuid.uuid4().hex)
    target_paths = []
    attempt_dir.mkdir()
    for file_index, (partition_key, runs) in enumerate(
        groupby(_runs(batches), itemgetter(0))
    ):
        write_file(f"{attempt_dir}/{file_index}", map(itemgetter(1), runs))
        partition_dirs = map(
            "{}={}".format, columns, map(folder_name, json.loads(partition_key))
        )
        target_paths.append(
            "/".join([*partition_dirs, f"part-{attempt_dir.name}-{file_index}{suffix}"])
        )
    if target_paths:
        (attempt_dir / _MOVE_MANIFEST_FILE).write_text(json.dumps(target_paths))
        yield pa.record_batch({"attempt": [str(attempt_dir)]})


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (value, remaining columns) for each run of rows with the same first-column value."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        data_batch = batch.remove_column(0)
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, data_batch.slice(start, end - start)


def _commit_staged_files(folder: str, attempt: str) -> None:
    for file_index, target_path in enumerate(
        json.loads(Path(attempt, _MOVE_MANIFEST_FILE).read_text())
    ):
        Path(folder, target_path).parent.mkdir(parents=True, exist_ok=True)
        MountedFileSystem.move(f"{attempt}/{file_index}", f"{folder}/{target_path}")


def _write_parquet(file: str, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    # Min/max statistics for long strings would take more space than the data in a small file.
    stats_cols = [
        field.name for field in first_batch.schema if pa.types.is_primitive(field.type)
    ]
    options = {
        "write_statistics": stats_cols,
        "write_page_checksum": True,
        "store_schema": False,
    }
    with open(file, "wb") as sink, pq.ParquetWriter(
        sink, first_batch.schema, **options
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _write_text(file: str, batches: Iterator[pa.RecordBatch]) -> None:
    with open(file, "wb") as sink:
        for batch in batches:
            lines = batch.column(0).cast(pa.large_binary()).fill_null(b"").to_pylist()
            sink.write(b"\n".join([*lines, b""]))


_FORMAT_WRITERS = {
    "parquet": (_write_parquet, ".snappy.parquet"),
    "text": (_write_text, ".txt"),
}
