"""Build a prefix trie of conversation turns and compute the tokens saved by prefix sharing.

Each conversation is encoded as a path of fixed-width turn digests. Sampled *splitter* paths
range-partition the sorted paths into shards, and the trie of the splitters (the *skeleton*) is
broadcast. Any node that spans two shards lies on the splitter between them. A single pass over a
sorted shard therefore fully aggregates every non-skeleton node, while skeleton nodes get partial
aggregates that are merged afterwards. This avoids skew: a first turn shared by all conversations,
or a huge group of duplicates, is spread over many tasks.

Path length is bounded by splitting long conversations into *segments*, indexed by the ``stretch``
column. Each later segment starts with a digest of all preceding turns, and subtree totals are
rolled up from later segments to earlier ones.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnotnull,
    length,
    lit,
    md5,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from kerbstone.operators.timeline import Timeline, row_number, running_sum
from kerbstone.session import checkpoint

SYMBOL_BYTES = 16
# The skeleton has at most one node per splitter turn; this limit keeps it below 32 MiB.
MAX_SKELETON_NODES = 2**19
SAMPLES_PER_SHARD = 8

_MIN_SHARD_PATHS = 64
_ROWS_PER_BATCH = 4096
_SEGMENT_KEYS = ["conv_id", "stretch"]
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_AGGREGATE_COLUMNS = ("n_convs", *_SUBTREE_COLUMNS)
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_AGGREGATE_COLUMNS, "tokens")
_SWEEP_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (*_NODE_COLUMNS, "level", "joint", "parent_joint")
        ),
        ("ends", pa.list_(pa.int64())),
    ]
)
_SWEEP_DDL = ", ".join(
    [*(f"{name} long" for name in _SWEEP_SCHEMA.names[:-1]), "ends array<long>"]
)


@dataclass(frozen=True)
class TrieLayout:
    """Partitioning settings for building the trie. They do not affect the result."""

    stretch_turns: int = 32
    # Target number of paths per shard. Shards are larger if max_shards would be exceeded, and
    # smaller if there would be fewer shards than shuffle partitions.
    shard_paths: int = 100_000
    max_shards: int = 8192

    def __post_init__(self) -> None:
        if min(self.stretch_turns, self.shard_paths, self.max_shards) < 1:
            raise ValueError(
                "stretch_turns, shard_paths and max_shards must be positive"
            )
        if self.max_shards * (self.stretch_turns + 1) > MAX_SKELETON_NODES:
            raise ValueError(f"the skeleton could exceed {MAX_SKELETON_NODES} nodes")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by their minimum ``conv_id`` and their ``depth`` in turns.

    Attributes:
        nodes: One row per node, with its key, ``parent_conv_id`` (null at the root), ``n_convs``
            (conversations sharing the prefix), ``n_children``, ``tokens`` (of its last turn), and
            the subtree totals ``n_leaves`` and ``saved_tokens`` (tokens saved by storing each
            node once instead of once per conversation).
        endings: The ids of the conversations that end at each node, as sorted runs in ``ends``.
            A node has at most one run per shard.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the conversation ids ending at each.

        The hash covers the ascending, comma-separated ids. It is updated one run at a time, so a
        node's full id list is never materialized.
        """
        node_key = ["conv_id", "depth"]
        ids = array_join(col("ends").cast("array<string>"), ",").alias("ids")
        runs = self.endings.select(*node_key, col("ends")[0].alias("first"), ids)
        sorted_runs = (
            runs.repartition(*node_key)
            .sortWithinPartitions(*node_key, "first")
            .drop("first")
        )
        digests = sorted_runs.mapInArrow(
            _hash_runs, "conv_id long, depth long, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, node_key, "left").fillna(
            {"ends_sha256": empty_digest}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    layout: TrieLayout = TrieLayout(),
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, with columns ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are compared by a SHA-256 digest of their role and full text, truncated to 128 bits.
    ``tokens`` computes a turn's token count from its role and text, and defaults to the text length
    in code points. ``conversations`` may supply additional ``conv_id`` values; conversations
    without turns end at the root.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Rows with a null
    ``conv_id`` are dropped. Duplicate rows count as repeated turns, and ties in ``turn`` are broken
    by digest. If there are no conversations, the trie has no nodes, not even a root. Other columns
    are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", length(role), role, text), 256)
    hashed_turns = checkpoint(
        turns.where(isnotnull("conv_id")).select(
            col("conv_id").cast("long"),
            "turn",
            substring(digest, 1, 2 * SYMBOL_BYTES).alias("symbol"),
            zeroifnull(length(text) if tokens is None else tokens)
            .cast("long")
            .alias("tokens"),
        )
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        )
    segments = checkpoint(
        _split_into_segments(hashed_turns, conv_ids.distinct(), layout)
    )
    nodes, endings = _sweep_shards(
        _with_subtree_totals(segments, layout), segments, layout
    )
    # Drop the root of each later segment, which duplicates the last node of the previous segment.
    return PrefixTrie(
        nodes.where("level > 0 OR depth = 0").select(*_NODE_COLUMNS), endings
    )


class SplitterTrie(NamedTuple):
    """The trie of the splitter paths (the skeleton).

    Nodes have integer ids, stored in the ``joint`` column; 0 is a virtual root above all paths.
    Shard n starts at the n-th splitter. ``homes`` maps each node to its *owner* shard: the last
    shard with paths through the node, which is also the one that can tell whether it has children.
    """

    splitters: Sequence[tuple[bytes, int]]
    children: dict[tuple[int, bytes], int]
    homes: dict[int, int]

    @classmethod
    def of(cls, splitters: Sequence[tuple[bytes, int]]) -> SplitterTrie:
        """Build the trie from ``(path, conv_id)`` pairs in ascending order."""
        children, owner_shards = {}, {}
        for shard, (path, _) in enumerate(splitters, 1):
            node_id = 0
            for symbol in _split_symbols(path):
                node_id = children.setdefault((node_id, symbol), len(children) + 1)
                owner_shards[node_id] = shard
        return cls(splitters, children, owner_shards)

    @classmethod
    def sample(cls, paths: DataFrame, layout: TrieLayout) -> SplitterTrie:
        n_paths = paths.count()
        shuffle_partitions = int(
            paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_shards = min(shuffle_partitions, n_paths // _MIN_SHARD_PATHS)
        n_shards = min(
            max(n_paths // layout.shard_paths + 1, min_shards), layout.max_shards
        )
        sample_size = SAMPLES_PER_SHARD * n_shards
        is_sampled = pmod(xxhash64(*_SEGMENT_KEYS), lit(max(n_paths, 1))) < sample_size
        sampled_rows = (
            paths.where(is_sampled)
            .select("path", "conv_id")
            .limit(2 * sample_size)
            .collect()
        )
        keys = sorted((bytes(path), conv_id) for path, conv_id in sampled_rows)
        step = len(keys) // n_shards + 1
        return cls.of(keys[step::step])

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def _split_into_segments(
    hashed_turns: DataFrame, conv_ids: DataFrame, layout: TrieLayout
) -> DataFrame:
    """Split conversations into segments, each with a ``path`` and ``tokens``.

    A full segment is always followed by another one, which may be empty.
    """
    timeline = Timeline(["conv_id"], ["turn", "symbol"], like=hashed_turns)
    sorted_turns = sort_array(collect_list(struct("place", "symbol", "tokens")))
    segment_bodies = checkpoint(
        timeline.scan(hashed_turns, place=row_number())
        .groupBy(
            "conv_id", expr(f"(place - 1) div {layout.stretch_turns}").alias("stretch")
        )
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            *_SEGMENT_KEYS,
            "array_join(turns.symbol, '') AS body",
            "turns.tokens AS tokens",
        )
    )

    # Fingerprint each prefix with two running sums of 64-bit hashes of segment index and body.
    full_segments = segment_bodies.where(size("tokens") == layout.stretch_turns).select(
        *_SEGMENT_KEYS,
        *(
            xxhash64(lit(salt), "stretch", "body").cast("decimal(20)").alias(salt)
            for salt in "ab"
        ),
    )
    prefix_sums = Timeline(["conv_id"], ["stretch"], like=full_segments).scan(
        full_segments, sum_a=running_sum("a"), sum_b=running_sum("b")
    )
    later_roots = prefix_sums.select(
        "conv_id", col("stretch") + 1, md5(concat_ws(":", "stretch", "sum_a", "sum_b"))
    )
    first_roots = conv_ids.select(
        "conv_id", lit(0).alias("stretch"), md5(lit("")).alias("top")
    )
    return (
        first_roots.union(later_roots)
        .join(segment_bodies, _SEGMENT_KEYS, "left")
        .selectExpr(
            *_SEGMENT_KEYS,
            "unhex(concat_ws('', top, body)) AS path",
            "concat(array(0L), coalesce(tokens, array())) AS tokens",
        )
    )


def _with_subtree_totals(segments: DataFrame, layout: TrieLayout) -> DataFrame:
    """Add the child count, leaf count and saved tokens of the subtree below each segment.

    The totals under a segment root are attributed to its minimum ``conv_id``, since that
    conversation also passes through every ancestor node.
    """
    zero_filled = segments.withColumns(
        {name: lit(0).cast("long") for name in _SUBTREE_COLUMNS}
    )
    later_segments = zero_filled.where("stretch > 0")
    if later_segments.isEmpty():
        return zero_filled
    nodes, _ = _sweep_shards(later_segments, later_segments, layout)
    root_totals = nodes.where("level = 0").selectExpr(
        "conv_id", f"depth div {layout.stretch_turns} AS stretch", *_SUBTREE_COLUMNS
    )
    bottom_up = checkpoint(
        later_segments.selectExpr(*_SEGMENT_KEYS, "-stretch AS height")
        .join(root_totals, _SEGMENT_KEYS, "left")
        .fillna(0)
    )
    subtree_totals = (
        Timeline(["conv_id"], ["height"], like=bottom_up)
        .scan(
            bottom_up, leaves=running_sum("n_leaves"), saved=running_sum("saved_tokens")
        )
        .select("conv_id", col("stretch") - 1, "n_children", "leaves", "saved")
        .toDF(*_SEGMENT_KEYS, *_SUBTREE_COLUMNS)
    )
    return segments.join(subtree_totals, _SEGMENT_KEYS, "left").fillna(
        0, list(_SUBTREE_COLUMNS)
    )


def _sweep_shards(
    segments: DataFrame, sample_source: DataFrame, layout: TrieLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of ``segments``, each with its ``level`` in the segment, and the endings."""
    splitter_trie = SplitterTrie.sample(sample_source, layout)
    # Broadcast a plain tuple, since this package may not be installed on the executors.
    broadcast_trie = segments.sparkSession.sparkContext.broadcast(tuple(splitter_trie))

    def assign_shards(paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
        shards = map(
            SplitterTrie(*broadcast_trie.value).shard_of,
            paths.to_pylist(),
            conv_ids.to_pylist(),
        )
        return pa.array(shards, pa.int32())

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton = SplitterTrie(*broadcast_trie.value)
        shards = groupby(_rows(batches), itemgetter(0))
        nodes = (
            node
            for shard, rows in shards
            for node in _sweep_shard(shard, rows, skeleton)
        )
        return _to_record_batches(
            map(attrgetter(*_SWEEP_SCHEMA.names), nodes), _SWEEP_SCHEMA
        )

    shard = arrow_udf(assign_shards, "int")("path", "conv_id").alias("shard")
    root_depth = (col("stretch") * layout.stretch_turns).alias("top_depth")
    is_last = (size("tokens") <= layout.stretch_turns).alias("is_last")
    partial_nodes = checkpoint(
        segments.select(
            shard, "path", "conv_id", root_depth, "tokens", is_last, *_SUBTREE_COLUMNS
        )
        .repartitionById(len(splitter_trie.splitters) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(sweep_partition, _SWEEP_DDL)
    )

    min_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "tokens",
        "level",
        "parent_joint",
    )
    skeleton_nodes = checkpoint(
        partial_nodes.where("joint IS NOT NULL")
        .groupBy("joint")
        .agg(
            *(F.min(c).alias(c) for c in min_columns),
            *(F.sum(c).alias(c) for c in _AGGREGATE_COLUMNS),
        )
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        lookup = broadcast(
            skeleton_nodes.select("joint", "conv_id").toDF(join_key, "of_joint")
        )
        return df.join(lookup, join_key, "left").withColumn(
            id_col, coalesce("of_joint", id_col)
        )

    nodes = (
        partial_nodes.where("joint IS NULL").drop("ends").unionByName(skeleton_nodes)
    )
    endings = resolve_conv_ids(
        partial_nodes.where("size(ends) > 0"), "joint", "conv_id"
    )
    return (
        resolve_conv_ids(nodes, "parent_joint", "parent_conv_id"),
        endings.select("conv_id", "depth", "ends"),
    )


@dataclass
class _PartialNode:
    """A node's aggregates within one shard, which are final unless it is a skeleton node."""

    symbol: bytes
    conv_id: int
    depth: int
    level: int
    tokens: int
    joint: int | None
    parent_joint: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    # Completed children, buffered until this node's minimum conv_id is known.
    waiting: list[_PartialNode] = field(default_factory=list)

    def add(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved_tokens: int,
    ) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


def _sweep_shard(
    shard: int, rows: Iterable[tuple], skeleton: SplitterTrie
) -> Iterator[_PartialNode]:
    """Yield the nodes of a shard's sorted paths, keeping the current path's nodes on a stack.

    Once-per-node quantities are counted only in the node's owner shard, so that partial aggregates
    can be summed without double counting.
    """
    stack: list[_PartialNode] = []

    def pop_to_level(level: int) -> Iterator[_PartialNode]:
        while len(stack) > level:
            node = stack.pop()
            is_owner = node.joint is None or skeleton.homes[node.joint] == shard
            node.n_leaves += (
                is_owner and not (node.n_children or node.n_leaves) and bool(node.ends)
            )
            node.saved_tokens += (node.n_convs - is_owner) * node.tokens
            while node.waiting:
                child = node.waiting.pop()
                child.parent_conv_id = node.conv_id
                yield child
            if stack:
                stack[-1].add(
                    node.conv_id,
                    node.n_convs,
                    is_owner,
                    node.n_leaves,
                    node.saved_tokens,
                )
                node.parent_joint = stack[-1].joint
            if stack and node.parent_joint is None:
                stack[-1].waiting.append(node)
            else:
                yield node

    for _, path, conv_id, root_depth, tokens, is_last, *subtree_totals in rows:
        for level, symbol in enumerate(_split_symbols(path)):
            if level == len(stack) or stack[level].symbol != symbol:
                yield from pop_to_level(level)
                skeleton_id = skeleton.children.get(
                    (stack[-1].joint if stack else 0, symbol)
                )
                stack.append(
                    _PartialNode(
                        symbol,
                        conv_id,
                        root_depth + level,
                        level,
                        tokens[level],
                        skeleton_id,
                    )
                )
        stack[-1].add(conv_id, 1, *subtree_totals)
        if is_last:
            stack[-1].ends.append(conv_id)
    yield from pop_to_level(0)


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        for node_key, runs in groupby(_rows(batches), itemgetter(0, 1)):
            digest = hashlib.sha256(next(runs)[2].encode())
            for _, _, ids in runs:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    schema = pa.schema(
        {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    )
    return _to_record_batches(iter_digests(), schema)


def _split_symbols(path: bytes) -> list[bytes]:
    return [
        path[offset : offset + SYMBOL_BYTES]
        for offset in range(0, len(path), SYMBOL_BYTES)
    ]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
