"""Pack related documents into the same training sequence using BM25 retrieval.

Each context window starts with a seed document and is filled with the seed's top-ranked unused
neighbours from an inverted index (Staniszewski et al., "Structured Packing in LLM Training Improves
Long Context Utilization", 2023). The document that overflows is split and seeds the next window.

The index is sharded by topic: each document is assigned to a shard by one of its terms, sampled by
weight, so related documents tend to be co-located at any corpus size. Term weights are computed
over the whole corpus. Each shard is processed by one task, so used documents are tracked locally.
Texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kerbstone.llm.bm25 import Bm25, InvertedIndex
from kerbstone.llm.tokens import Tokenizer
from kerbstone.llm.words import RaggedArray
from kerbstone.operators.joins import broadcast_if_small

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_DDL = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_bytes binary"
)

# Per-row overhead on top of the text size, which bounds the number of empty rows in a shard.
_ROW_BYTES = 256
# Topics larger than two ranges are salted across shards. A size-weighted sample detects this skew.
_RANGES_PER_SHARD = 8
_SAMPLES_PER_RANGE = 8
_DOCUMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class RetrievalPackingSettings:
    """Settings for the sequence format, retrieval queries and index shard size."""

    capacity: int = 2048
    # Token id appended to every document.
    separator: int = 1
    # Number of a seed's terms to use as its query, chosen by highest BM25 weight.
    query_terms: int = 32
    shard_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.query_terms, self.shard_bytes) < 1
            or self.separator < 0
        ):
            raise ValueError("sizes must be positive, and the separator not negative")


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer: Tokenizer,
    settings: RetrievalPackingSettings = RetrievalPackingSettings(),
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them into sequences, one row per piece.

    Every token belongs to exactly one piece. A piece has its ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in
    that sequence, and its token ids as little-endian 32-bit integers in ``token_bytes``. Every
    sequence is full except the last one in each shard.

    A null or empty text yields only the separator, and a long text spans as many sequences as
    needed. Rows with null ids and duplicate rows are packed like any other. Ties are broken by
    topic and id, so the result is independent of input order. Empty input returns no rows. Other
    columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.fillna({"text": ""})
    bm25 = Bm25.fit(texts)
    make_encoder = tokenizer.encoder_factory()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for shard, shard_batches in groupby(
            _iter_shard_batches(batches, 2 * settings.shard_bytes), itemgetter(0)
        ):
            token_offset = 0
            for _, batch in shard_batches:
                tokens = encode(batch["text"])
                sizes = tokens.lengths + 1
                order = fill_windows(
                    InvertedIndex(batch["text"], bm25), sizes, settings, token_offset
                )
                token_ids = tokens.lists()
                for start in range(0, len(order), _DOCUMENTS_PER_BATCH):
                    indices = order[start : start + _DOCUMENTS_PER_BATCH]
                    ordered_tokens = [token_ids[idx] for idx in indices]
                    yield _split_into_pieces(
                        batch["doc_id"].take(indices),
                        ordered_tokens,
                        shard,
                        token_offset,
                        settings,
                    )
                    token_offset += int(sizes[indices].sum())

    return _partition_by_shard(texts, bm25, settings).mapInArrow(
        pack_partition, PIECES_DDL
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ordered ``doc_ids`` and ``token_ids``."""

    def decode_token_ids(sequences: pa.Array) -> pa.Array:
        token_arrays = (
            np.frombuffer(b"".join(parts.as_py()), TOKEN_ID_DTYPE)
            for parts in sequences
        )
        return pa.array(map(np.int32, token_arrays), pa.list_(pa.int32()))

    parts = sort_array(collect_list(struct("offset", "doc_id", "token_bytes")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            arrow_udf(decode_token_ids, "array<int>")("parts.token_bytes").alias(
                "token_ids"
            ),
        )
    )


def fill_windows(
    index: InvertedIndex,
    sizes: np.ndarray,
    settings: RetrievalPackingSettings,
    token_offset: int = 0,
) -> list[int]:
    """Return the packing order for documents of ``sizes`` tokens, starting at ``token_offset``.

    A seed's neighbours are appended until its window is full or none remain, and the last one
    becomes the next seed. If a seed has no unused neighbours, the first unused document is next.
    """
    unused, order = np.ones(len(sizes), bool), []
    for idx in range(len(sizes)):
        selected = [idx] if unused[idx] else []
        while selected:
            order += selected
            unused[selected] = False
            token_offset += int(sizes[selected].sum())
            seed = selected[-1]
            selected = []
            remaining = settings.capacity - token_offset % settings.capacity
            for neighbour in index.neighbours(seed, settings.query_terms, unused):
                selected.append(neighbour)
                if (remaining := remaining - sizes[neighbour]) <= 0:
                    break
    return order


def _partition_by_shard(
    texts: DataFrame, bm25: Bm25, settings: RetrievalPackingSettings
) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``text``, partitioned by shard and sorted deterministically."""
    num_shards = (
        bm25.n_bytes + _ROW_BYTES * bm25.n_documents
    ) // settings.shard_bytes + 1
    range_bytes = settings.shard_bytes / _RANGES_PER_SHARD
    sample_bytes = lit(int(range_bytes / _SAMPLES_PER_RANGE) + 1)
    row_size = octet_length("text") + _ROW_BYTES
    row_hash = xxhash64("doc_id", "text")
    topic = bm25.topic(col("text")).alias("topic")
    skewed_topics = broadcast_if_small(
        texts.where(pmod(row_hash, sample_bytes) < row_size)
        .select(topic, greatest(row_size, sample_bytes).alias("stands_for"))
        .groupBy("topic")
        .agg(ceil(F.sum("stands_for") / range_bytes).alias("lots"))
        .where("lots > 2")
    )
    salt = pmod(F.hash(row_hash), coalesce("lots", lit(1)))
    return (
        texts.select("*", topic)
        .join(skewed_topics, "topic", "left")
        .withColumn("shard", pmod(F.hash("topic") + salt, lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "topic", "doc_id", "text")
        .select("shard", "doc_id", "text")
    )


def _iter_shard_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, splitting shards larger than ``max_bytes`` into several."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            end_offsets = bytes_read + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            keys = np.column_stack(
                [batch["shard"].to_numpy(), end_offsets // max_bytes]
            )
            bytes_read = end_offsets[-1]
            starts = np.flatnonzero(
                np.diff(keys, axis=0, prepend=-1).any(axis=1)
            ).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                yield tuple(keys[start].tolist()), batch[start:end]

    for (shard, _), slices in groupby(iter_slices(), itemgetter(0)):
        yield shard, pa.concat_batches([rows for _, rows in slices])


def _split_into_pieces(
    doc_ids: pa.Array,
    tokens: list[np.ndarray],
    shard: int,
    token_offset: int,
    settings: RetrievalPackingSettings,
) -> pa.RecordBatch:
    """Concatenate documents starting at ``token_offset`` and split them at sequence boundaries."""
    separator = np.array([settings.separator], TOKEN_ID_DTYPE)
    stream = np.concatenate(
        [part for ids in tokens for part in (ids, separator)], dtype=TOKEN_ID_DTYPE
    )
    sizes = np.array([len(ids) + 1 for ids in tokens])
    doc_starts = np.cumsum(sizes) - sizes
    piece_starts = np.union1d(
        doc_starts,
        np.arange(-token_offset % settings.capacity, len(stream), settings.capacity),
    )
    doc_indices = np.searchsorted(doc_starts, piece_starts, "right") - 1
    pieces = RaggedArray(stream, np.diff(piece_starts, append=len(stream)))
    sequence_indices, offsets = np.divmod(
        token_offset + piece_starts, settings.capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": pieces.lengths,
            "doc_tokens": sizes[doc_indices],
            "sequence_id": (shard << 32) + sequence_indices,
            "offset": offsets,
            "token_bytes": pieces.as_bytes(),
        }
    )
