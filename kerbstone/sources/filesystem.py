"""File and directory utilities for any file system that Spark supports."""

from __future__ import annotations

import glob
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from itertools import compress, count

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, regexp_count, sha2, when

from kerbstone.functions.columns import ColumnOrName, as_column

MAX_CONCURRENT_CHECKS = 16

# File names are limited to 255 bytes, and a partition directory name also includes the column name.
MAX_PARTITION_VALUE_BYTES = 240
DIGEST_PREFIX = "sha256-"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class FileSystem:
    """Wrapper around the Hadoop FileSystem that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def existing(self, paths: Iterable[str]) -> list[str]:
        """Return the ``paths`` that exist, sorted. Checks are concurrent, as object stores are slow."""
        unique_paths = sorted(set(paths))
        with ThreadPoolExecutor(MAX_CONCURRENT_CHECKS) as pool:
            return list(compress(unique_paths, pool.map(self.exists, unique_paths)))

    def existing_below(self, base_dir: str, paths: Iterable[str]) -> list[str]:
        """Like ``existing``, but optimized for a large number of ``paths`` under ``base_dir``.

        Locally mounted file systems are checked directly, avoiding several JVM calls per path.
        """
        if (local_dir := self.mounted(base_dir)) is None:
            return self.existing(paths)
        return sorted(
            p
            for p in set(paths)
            if os.path.exists(f"{local_dir}/{p.removeprefix(base_dir)}")
        )

    def count_numbered(self, path_for_index: Callable[[int], str]) -> int:
        """Count paths numbered consecutively from 0, using binary search instead of a listing."""

        def is_missing(index: int) -> bool:
            return not self.exists(path_for_index(index))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(upper_bound), True, key=is_missing)

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and host, so it resolves the same on every machine."""
        return self._store.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local OS path for ``path``, or None if the file system is not mounted locally."""
        uri = self._store.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create_folder(self, path: str) -> str:
        """Create a directory if it does not exist, and return its qualified path."""
        self._store.mkdirs(self._path(path))
        return self.qualified(path)

    def mark(self, path: str) -> None:
        """Create an empty marker file."""
        self._store.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._store.create(self._path(path), False)) as file:
            file.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._store.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def move(self, path: str, dest_path: str) -> None:
        """Move a file into an existing directory, tolerating a concurrent move of the same file."""
        if not self.exists(dest_path) and not self._store.rename(
            self._path(path), self._path(dest_path)
        ):
            if not self.exists(dest_path):
                raise OSError(f"could not move {path} to {dest_path}")

    def below(self, path: str, pattern: str) -> list[str]:
        """Return the paths under ``path`` that match the glob ``pattern``, relative to ``path``."""
        depth = pattern.count("/") + 1
        return [
            "/".join(full_path.rsplit("/", depth)[1:])
            for full_path in self._glob(path, pattern)
        ]

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(self.below(path, "*"))

    def nested_names(self, path: str) -> list[tuple[str, str]]:
        """Return sorted ``(subdirectory, entry)`` name pairs for all immediate subdirectories."""
        return sorted(
            tuple(relative_path.split("/")) for relative_path in self.below(path, "*/*")
        )

    def _glob(self, path: str, pattern: str) -> list[str]:
        statuses = self._store.globStatus(self._path(f"{literal_path(path)}/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]


class MountedFileSystem:
    """``below`` and ``move`` on a local mount, for executor tasks, which cannot call the Hadoop API."""

    @staticmethod
    def below(path: str, pattern: str) -> list[str]:
        return glob.glob(pattern, root_dir=path)

    @staticmethod
    def move(path: str, dest_path: str) -> None:
        """Move a file along with its Hadoop checksum file, if it has one."""
        if os.path.exists(dest_path):
            return
        with suppress(FileNotFoundError):
            os.rename(
                *(
                    "{}/.{}.crc".format(*os.path.split(file))
                    for file in (path, dest_path)
                )
            )
        with suppress(FileNotFoundError):
            os.rename(path, dest_path)
        if not os.path.exists(dest_path):
            raise OSError(f"could not move {path} to {dest_path}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    fs = FileSystem(spark, parent)
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs.create_folder(scratch_dir)
    try:
        yield scratch_dir
    finally:
        fs._store.delete(fs._path(scratch_dir), True)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def folder_name(value: object) -> str:
    """Escape a partition value the way Spark does in partition directory names."""
    if value is None or value == "":
        return _HIVE_DEFAULT_PARTITION
    return _PARTITION_ESCAPE_PATTERN.sub(_percent_encode, str(value))


def encode_table_dir_name(name: str) -> str:
    """Encode a data-derived table name as a directory name that is never hidden or '..'."""
    return re.sub("^[._]", _percent_encode, folder_name(name))


def is_valid_partition_value(column: ColumnOrName) -> Column:
    """Check whether a string can be written as a partition value and read back."""
    value = as_column(column)
    num_bytes = octet_length(column)
    num_escapes = regexp_count(value, lit(_PARTITION_ESCAPE_PATTERN.pattern))
    fits_limit = (3 * num_bytes <= MAX_PARTITION_VALUE_BYTES) | (
        num_bytes + 2 * num_escapes <= MAX_PARTITION_VALUE_BYTES
    )
    return fits_limit & ~value.contains("\0") & ~value.isin("", _HIVE_DEFAULT_PARTITION)


def encode_partition_value(column: ColumnOrName) -> Column:
    """Return the string if it is a valid partition value, otherwise its prefixed SHA-256 digest."""
    digest = concat(lit(DIGEST_PREFIX), sha2(column, 256))
    return when(is_valid_partition_value(column), as_column(column)).otherwise(digest)


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"
