"""A commit log for jobs that commit every batch and cannot afford to list their history."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone.session import run_concurrently
from kerbstone.sources.filesystem import FileSystem, literal_path
from kerbstone.sources.sinks import COMMIT_MARKER, create_empty_df

_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class Commit:
    """An in-progress commit. Its metadata, ``note``, is initialized from the previous commit."""

    spark: SparkSession
    number: int
    folder: str
    note: dict

    def write(self, /, **tables: DataFrame | Callable[[str], None]) -> None:
        """Write tables concurrently, each given as a DataFrame or a function that writes to a path."""
        writers = {
            n: t.write.parquet if isinstance(t, DataFrame) else t
            for n, t in tables.items()
        }
        run_concurrently(
            self.spark, [partial(w, f"{self.folder}/{n}") for n, w in writers.items()]
        )


class CommitLog:
    """Commit directories numbered from 1, each holding tables and JSON metadata on job progress.

    A commit is visible only once it has a marker file. The latest is found by binary search, so old
    commit directories must be kept even when their table data is deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def folder(self, commit_id: int) -> str:
        return f"{self.path}/{commit_id:010d}"

    def last(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        started_ids = range(self._begun(), 0, -1)
        return next(
            (
                commit_id
                for commit_id in started_ids
                if self._files.exists(self._marker(commit_id))
            ),
            0,
        )

    def note(self) -> dict:
        """Return the metadata of the latest completed commit, or an empty dict if there is none."""
        latest_id = self.last()
        return (
            json.loads(
                self._files.read_text(f"{self.folder(latest_id)}/{_METADATA_FILE}")
            )
            if latest_id
            else {}
        )

    @contextmanager
    def committing(self) -> Iterator[Commit]:
        """Start a commit that becomes visible only if the block exits without an exception."""
        commit_id = self._begun() + 1
        commit = Commit(self.spark, commit_id, self.folder(commit_id), self.note())
        yield commit
        self._files.write_text(
            f"{commit.folder}/{_METADATA_FILE}", json.dumps(commit.note)
        )
        self._files.mark(self._marker(commit_id))

    def read(
        self, name: str, schema: str, after: int = 0, until: int | None = None
    ) -> DataFrame:
        """Read the rows added to a table by the commits in the range ``(after, until]``."""
        commit_ids = range(after + 1, (self.last() if until is None else until) + 1)
        return self.read_parts(((commit_id, name) for commit_id in commit_ids), schema)

    def read_parts(self, parts: Iterable[tuple[int, str]], schema: str) -> DataFrame:
        """Read ``(commit number, relative path)`` pairs, skipping uncommitted or missing paths."""
        parts = list(parts)
        existing_markers = set(
            self._files.existing(self._marker(commit_id) for commit_id, _ in parts)
        )
        data_dirs = self._files.existing(
            f"{self.folder(n)}/{path}"
            for n, path in parts
            if self._marker(n) in existing_markers
        )
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(literal_path, data_dirs), recursiveFileLookup=True
        )

    def _marker(self, commit_id: int) -> str:
        return f"{self.folder(commit_id)}/{COMMIT_MARKER}"

    def _begun(self) -> int:
        return self._files.count_numbered(lambda index: self.folder(index + 1))
