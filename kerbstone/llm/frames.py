"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from kerbstone.operators.joins import broadcast_if_small
from kerbstone.session import checkpoint

GroupKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest hashes, regardless of partitioning.

    Only the hashes are sorted, which avoids moving wide rows to compare them.
    """
    digest = xxhash64(*df.columns)
    smallest_hashes_df = (
        df.select(digest.alias("digest")).distinct().orderBy("digest").limit(limit)
    )
    cutoff = smallest_hashes_df.agg(F.max("digest")).first()[0]
    return df.where(digest <= lit(cutoff)).distinct()


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return distinct non-null ``text`` values, comparing only texts with duplicate hashes."""
    texts_df = documents.select("text").dropna()
    digest = xxhash64("text")
    counts_df = texts_df.groupBy(digest.alias("digest")).count()
    duplicate_hashes_df = broadcast_if_small(
        counts_df.where("count > 1").select("digest")
    )
    hash_matches = digest == col("digest")
    unique_df = texts_df.join(duplicate_hashes_df, hash_matches, "left_anti")
    return unique_df.union(
        checkpoint(
            texts_df.join(duplicate_hashes_df, hash_matches, "left_semi").distinct()
        )
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Like ``applyInArrow`` on integer ``keys``, but batch small groups to reduce call overhead.

    ``kernel`` receives a batch of complete groups and the offsets of the group boundaries.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*buffered, input_batch])
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            group_starts = np.flatnonzero(
                np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
            )
            if len(group_starts) > 1:
                yield kernel(batch.slice(0, group_starts[-1]), group_starts)
            buffered = [batch.slice(group_starts[-1])]
        for last_group in buffered:
            yield kernel(last_group, np.array([0, len(last_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
