"""Best-fit bin packing of documents into training sequences, subject to conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are hash-partitioned into shards, which avoids skew from a large source or
cluster, and each shard is packed by one task. The most underfilled sequences from several shards
are then merged and repacked, level by level, until a single shard remains.

Each distinct text is tokenised once. Pieces carry their tokens, so the task that packs a sequence
also assembles it.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from kerbstone.llm.frames import deduplicate_texts
from kerbstone.llm.tokens import Tokenizer
from kerbstone.llm.words import get_text_buffers
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.session import checkpoint

_PIECE_KEY = ("doc_id", "text_hash", "source", "cluster", "copy", "start")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "next_shard")
_COPIES_PER_BATCH = 2**16
_SHARDS_PER_MERGE = 8
# Approximate number of copies of a text per salt value in the salted join with its tokens.
_COPIES_PER_CHUNK = 256
# Used only to estimate the number of shards before the texts are tokenised.
_BYTES_PER_TOKEN = 3


@dataclass(frozen=True)
class PackingConstraints:
    """Constraints on which pieces may share a sequence.

    Two pieces from the same duplicate cluster are never packed together.
    """

    capacity: int = 2048
    # Whether to limit each sequence to one piece per source.
    one_per_source: bool = True
    # Pairs of sources that must not share a sequence, e.g. because of incompatible licences.
    rival_sources: tuple[tuple[str, str], ...] = ()
    shard_pieces: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.shard_pieces) < 1:
            raise ValueError("capacity and shard_pieces must be positive")


class Piece(NamedTuple):
    tokens: int
    source: str | None
    cluster: int | None


@dataclass
class _Bin:
    used: int = 0
    sources: int = 0
    clusters: int = 0


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str = "text",
) -> DataFrame:
    """Split ``documents`` into pieces and assign each piece to a sequence.

    The input needs ``doc_id``, ``text`` and ``source``. Rows with the same value in the ``cluster``
    column are duplicates. The default matches exact duplicates; a column of near-duplicate group
    ids also works. Returns one row per piece with ``doc_id``, ``text_hash``, ``source``, the hashed
    ``cluster``, its ``start`` token position in the document, ``n_tokens``, and its assigned
    ``sequence_id`` and ``offset``.

    Duplicate rows are all packed and are numbered from 0 in ``copy``. A null or empty text yields
    one piece with no tokens and no sequence. A null source or cluster never conflicts, and null ids
    are packed normally. Ties are broken by cluster and id, so the result does not depend on row
    order. Long texts are split into as many pieces as needed, and empty input returns no rows.
    Other columns are ignored.
    """
    schema = (
        f"doc_id {dict(documents.dtypes)['doc_id']}, text_hash long, source string, cluster long, "
        "copy long, start long, n_tokens long, sequence_id long, offset long"
    )
    pieces, num_shards = _split_into_pieces(
        documents, deduplicate_texts(documents), tokenizer, constraints, cluster
    )
    return _pack_pieces(
        pieces.drop("tokens"), num_shards, constraints, lambda placed: placed, schema
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str = "text",
    texts: DataFrame | None = None,
) -> DataFrame:
    """Pack as in ``pack_documents`` and return each ``sequence_id`` with its ``token_ids``.

    ``doc_ids``, ``starts`` and ``offsets`` give each piece's origin and position in the sequence.
    Pass ``texts`` to reuse an existing ``deduplicate_texts`` result.
    """
    texts = deduplicate_texts(documents) if texts is None else texts
    schema = (
        f"sequence_id long, doc_ids array<{dict(documents.dtypes)['doc_id']}>, "
        "starts array<long>, offsets array<long>, token_ids array<int>"
    )
    pieces, num_shards = _split_into_pieces(
        documents, texts, tokenizer, constraints, cluster
    )
    return _pack_pieces(
        pieces,
        num_shards,
        constraints,
        partial(_assemble_sequences, tokenizer.id_type),
        schema,
    )


def _split_into_pieces(
    documents: DataFrame,
    texts: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints,
    cluster: str,
) -> tuple[DataFrame, int]:
    """Return the pieces of all rows with their ``tokens``, and the estimated number of shards."""
    rows = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col("source").cast("string"),
        when(isnotnull(cluster), xxhash64(cluster)).alias("cluster"),
        zeroifnull(octet_length("text")).alias("bytes"),
    )
    copy_counts = checkpoint(
        rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    estimated_pieces = (
        floor(copy_counts.bytes / (_BYTES_PER_TOKEN * constraints.capacity)) + 1
    )
    num_shards = (
        copy_counts.agg(F.sum(copy_counts.copies * estimated_pieces)).first()[0] or 0
    ) // constraints.shard_pieces + 1
    return _with_tokens(copy_counts, texts, tokenizer, constraints.capacity), num_shards


def _pack_pieces(
    pieces: DataFrame,
    num_shards: int,
    constraints: PackingConstraints,
    finalize: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pack pieces level by level and apply ``finalize`` to the pieces of completed sequences.

    Each level is packed twice from one shuffle, which is cheaper than persisting its tokens again.
    """
    piece_schema = pieces.schema.toDDL().replace(" NOT NULL", "")
    placed_schema = f"{piece_schema}, sequence_id long, offset long, next_shard long"

    def pack_last_level(key: tuple, table: pa.Table) -> pa.Table:
        return finalize(
            _pack_shard(key[0].as_py(), table, constraints).drop_columns("next_shard")
        )

    def pack_completed(key: tuple, table: pa.Table) -> pa.Table:
        placed = _pack_shard(key[0].as_py(), table, constraints, pc.is_null)
        return finalize(placed.drop_columns("next_shard"))

    def pack_carryover(key: tuple, table: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), table, constraints, pc.is_valid)

    level = pieces.groupBy(pmod(xxhash64(*_PIECE_KEY), lit(num_shards)).alias("shard"))
    completed = []
    while num_shards > 1:
        completed.append(level.applyInArrow(pack_completed, schema))
        level = level.applyInArrow(pack_carryover, placed_schema).groupBy("next_shard")
        num_shards = math.ceil(num_shards / _SHARDS_PER_MERGE)
    return reduce(
        lambda acc, df: acc.union(df),
        completed,
        level.applyInArrow(pack_last_level, schema),
    )


def _with_tokens(
    copy_counts: DataFrame, texts: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Return one row per piece of each copy in ``copy_counts``, joined with its ``tokens``."""
    num_salts = ceil(F.sum("copies") / _COPIES_PER_CHUNK).alias("lots")
    hot_keys = broadcast_if_small(
        copy_counts.groupBy("text_hash").agg(num_salts).where("lots > 1")
    )
    salts_per_text = coalesce("lots", lit(1))
    # Use an outer explode and non-null keys: any filter on the result would re-tokenise each text.
    tokenized = (
        texts.select(xxhash64("text"), tokenizer.cut(col("text"), capacity))
        .toDF("text_hash", "encoded")
        .select("text_hash", posexplode_outer("encoded").alias("number", "tokens"))
        .join(hot_keys, "text_hash", "left")
        .withColumn("lot", explode(sequence(lit(0), salts_per_text - 1)))
    )
    piece_columns = {
        "start": zeroifnull("number").cast("long") * capacity,
        "n_tokens": zeroifnull(tokenizer.size(col("tokens"))),
    }
    return (
        _explode_copies(copy_counts)
        .join(hot_keys, "text_hash", "left")
        .withColumn("lot", pmod(xxhash64("doc_id", "source", "copy"), salts_per_text))
        .join(tokenized.drop("lots"), ["text_hash", "lot"], "left")
        .withColumns(piece_columns)
        .select(*_PIECE_KEY, "n_tokens", "tokens")
    )


def pack_best_fit(
    pieces: Sequence[Piece], constraints: PackingConstraints
) -> dict[int, tuple[int, int]]:
    """Map the index of each non-empty piece to its bin and offset, in placement order.

    Open bins are sorted by residual capacity and track their sources and clusters as bitmasks. The
    search starts at the tightest bin that fits and continues until it finds one with no conflict.
    Once a bin receives a piece, it is excluded for the rest of that run, so that a hot source or a
    large cluster is not repeatedly checked against the bins it already occupies.
    """
    source_bits = _assign_bitmasks(piece.source for piece in pieces)
    cluster_sizes = Counter(piece.cluster for piece in pieces)
    cluster_bits = _assign_bitmasks(
        cluster for cluster, size in cluster_sizes.items() if size > 1
    )
    conflict_masks = {
        source: bit if constraints.one_per_source else 0
        for source, bit in source_bits.items()
    }
    for source_a, source_b in constraints.rival_sources:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]

    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []

    def acquire_bin(piece: Piece) -> int:
        source_mask = conflict_masks.get(piece.source, 0)
        cluster_mask = cluster_bits.get(piece.cluster, 0)
        for position in range(
            bisect_left(open_bins, (piece.tokens, 0)), len(open_bins)
        ):
            candidate = bins[open_bins[position][1]]
            if not (
                candidate.sources & source_mask or candidate.clusters & cluster_mask
            ):
                return open_bins.pop(position)[1]
        bins.append(_Bin())
        return len(bins) - 1

    placed = {}
    for run in _runs(pieces, constraints):
        bins_to_reinsert = []
        for index in run:
            piece = pieces[index]
            bin_index = acquire_bin(piece)
            target_bin = bins[bin_index]
            placed[index] = bin_index, target_bin.used
            target_bin.used += piece.tokens
            target_bin.sources |= source_bits.get(piece.source, 0)
            target_bin.clusters |= cluster_bits.get(piece.cluster, 0)
            if target_bin.used < constraints.capacity:
                bins_to_reinsert.append(
                    (constraints.capacity - target_bin.used, bin_index)
                )
        for entry in bins_to_reinsert:
            insort(open_bins, entry)
    return placed


def _runs(pieces: Sequence[Piece], constraints: PackingConstraints) -> list[list[int]]:
    """Group the indices of non-empty pieces into runs of mutually conflicting pieces.

    Pieces are packed longest first. With ``one_per_source``, the most frequent source comes before
    all others, since each of its pieces needs a separate bin.
    """
    source_counts = Counter(
        p.source for p in pieces if constraints.one_per_source and p.source is not None
    )
    top_source = dict(source_counts.most_common(1))
    non_empty = (index for index, piece in enumerate(pieces) if piece.tokens)
    ordered = sorted(
        non_empty, key=lambda i: (-pieces[i].tokens, pieces[i].cluster or 0)
    )
    runs = [[index for index in ordered if pieces[index].source in top_source]]
    remaining = (index for index in ordered if pieces[index].source not in top_source)
    for cluster, members in groupby(remaining, lambda index: pieces[index].cluster):
        runs += [[index] for index in members] if cluster is None else [list(members)]
    return runs


def _assign_bitmasks(values: Iterable[Hashable]) -> dict[Hashable, int]:
    distinct = dict.fromkeys(value for value in values if value is not None)
    return {value: 1 << index for index, value in enumerate(distinct)}


def _explode_copies(copy_counts: DataFrame) -> DataFrame:
    """Return one row per ``copy``, exploding in two stages to limit the size of each array."""

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return explode(sequence(start, end - 1, lit(step)))

    batches = copy_counts.withColumn(
        "lot", explode_range(lit(0), copy_counts.copies, _COPIES_PER_BATCH)
    )
    batch_end = least(batches.lot + _COPIES_PER_BATCH, batches.copies)
    return batches.withColumn("copy", explode_range(batches.lot, batch_end, 1))


def _pack_shard(
    shard: int,
    rows: pa.Table,
    constraints: PackingConstraints,
    predicate: Callable | None = None,
) -> pa.Table:
    """Pack one shard. Existing placements change only if repacking uses fewer sequences.

    Returns pieces sorted by sequence and offset, filtered by ``predicate`` on ``next_shard`` if one
    is given.
    """
    sort_indices = pc.sort_indices(rows, [(name, "ascending") for name in _PIECE_KEY])
    table = rows.select([name for name in rows.column_names if name != "tokens"]).take(
        sort_indices
    )
    columns = (table[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    pieces = list(map(Piece, *columns))
    placed = pack_best_fit(pieces, constraints)
    if "sequence_id" in table.column_names:
        sequence_ids, offsets = (
            table["sequence_id"].to_pylist(),
            table["offset"].to_pylist(),
        )
        available_ids = sorted(set(sequence_ids))
        if len({bin_index for bin_index, _ in placed.values()}) >= len(available_ids):
            placed = {}
    else:
        sequence_ids, offsets = [None] * len(table), [None] * len(table)
        available_ids = range(shard << 32, (shard + 1) << 32)
    for index, (bin_index, offset) in placed.items():
        sequence_ids[index], offsets[index] = available_ids[bin_index], offset
    underfilled = _select_underfilled_sequences(pieces, sequence_ids, constraints)
    next_shards = [
        shard // _SHARDS_PER_MERGE if sequence_id in underfilled else None
        for sequence_id in sequence_ids
    ]
    placements = pa.table(
        [
            pa.array(values, pa.int64())
            for values in (sequence_ids, offsets, next_shards)
        ]
        + [sort_indices],
        [*_PLACEMENT_COLUMNS, "row"],
    ).sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    if predicate:
        placements = placements.filter(predicate(placements["next_shard"]))
    payload = rows.drop_columns(set(_PLACEMENT_COLUMNS) & set(rows.column_names)).take(
        placements["row"]
    )
    return pa.table(
        [*payload.columns, *placements.select(_PLACEMENT_COLUMNS).columns],
        [*payload.column_names, *_PLACEMENT_COLUMNS],
    )


def _assemble_sequences(id_type: np.dtype, placed: pa.Table) -> pa.Table:
    """Combine pieces into one row per sequence, dropping those with no sequence.

    ``placed`` must be sorted by sequence and offset, with nulls last.
    """
    placed = placed.slice(0, len(placed) - placed["sequence_id"].null_count)
    sequence_ids = placed["sequence_id"].to_numpy()
    bounds = np.flatnonzero(np.diff(sequence_ids, prepend=-1, append=-2))
    data, byte_offsets = get_text_buffers(placed["tokens"].combine_chunks())
    columns = {"sequence_id": sequence_ids[bounds[:-1]]}
    for name in ("doc_id", "start", "offset"):
        columns[f"{name}s"] = pa.ListArray.from_arrays(
            bounds, placed[name].combine_chunks()
        )
    token_ids = data.view(id_type).astype(np.int32)
    columns["token_ids"] = pa.ListArray.from_arrays(
        byte_offsets[bounds] // id_type.itemsize, token_ids
    )
    return pa.table(columns)


def _select_underfilled_sequences(
    pieces: list[Piece], sequence_ids: list[int | None], constraints: PackingConstraints
) -> set[int]:
    """Select the least-filled sequences until this shard's share of a merged shard is reached."""
    token_counts = Counter()
    piece_counts = Counter(sequence_ids)
    for piece, sequence_id in zip(pieces, sequence_ids):
        token_counts[sequence_id] += piece.tokens
    selected = set()
    piece_budget = constraints.shard_pieces / _SHARDS_PER_MERGE
    for sequence_id, num_tokens in reversed(token_counts.most_common()):
        if piece_budget > 0 and 0 < num_tokens < constraints.capacity:
            selected.add(sequence_id)
            piece_budget -= piece_counts[sequence_id]
    return selected
