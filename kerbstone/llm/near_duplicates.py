"""Near-duplicate detection using MinHash LSH with odd-sketch prefiltering.

Documents that share an LSH bucket are candidates. Odd sketches filter out most dissimilar
candidates, and the rest are verified on their full shingle sets. Bucket sizes are not capped, and
the full set of pairs in a bucket is never materialised:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with the first members of its buckets. This connects even a very large
   group of near duplicates in linear time.
3. Buckets that still span several groups are split into tiles of bounded size. Within each tile,
   members of different groups are compared, and only edges that merge two groups are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbstone.llm.frames import deduplicate_texts, unique_column_name, map_groups
from kerbstone.llm.odd_sketches import Sketcher, hamming_distances
from kerbstone.llm.words import chunks, build_shingle_sets
from kerbstone.operators.graphs import connected_components
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.session import checkpoint

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>, sketch array<long>"
_TILE_KEYS = ("bucket", "tile_row", "tile_column")
_CANDIDATE_SCHEMA = "bucket long, tile_row long, tile_column long, doc_id long, label long, rivals array<long>"
_EDGE_SCHEMA = "a long, b long"
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity settings and per-task size limits for near-duplicate detection."""

    sketcher: Sketcher = Sketcher()
    shingle_words: int = 5
    # Target size of a block (one side of a tile), in documents or shingles, whichever fills first.
    block_documents: int = 512
    block_shingles: int = 2**21
    links_per_task: int = 1_000_000


def find_near_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their ``text`` shingle sets meets the
    sketcher's threshold; shingles are compared by their 64-bit hashes. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    Null, empty and blank texts never match. Rows with a null id never match either; they have no
    component and are kept. Rows that share an id are treated as one document, which can match on
    any of its texts. Long texts are not truncated, and empty input returns no rows. Other columns
    are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    signatures = checkpoint(
        texts.mapInArrow(partial(_compute_signatures, settings), _SIGNATURE_SCHEMA)
    )
    valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")

    members = checkpoint(_find_colliding_buckets(valid_signatures, settings))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    sketches = checkpoint(
        valid_signatures.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    texts = checkpoint(texts.join(candidate_ids, "doc_id", "left_semi").distinct())

    initial_candidates = _find_first_member_candidates(members, sketches, settings)
    groups = _find_components(
        _verify_candidates(initial_candidates, texts, settings), settings
    )
    cross_group_candidates = _find_cross_group_candidates(
        members, groups, sketches, settings
    )
    edges = (
        _verify_candidates(cross_group_candidates, texts, settings)
        .union(groups)
        .union(_link_identical_sets(valid_signatures))
    )

    roots = _find_components(edges, settings).withColumnRenamed("node", "doc_id")
    return signatures.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    join_key = unique_column_name(documents, "listed_id")
    duplicate_ids = broadcast_if_small(
        find_near_duplicate_groups(documents, settings)
        .where(isnotnull("doc_id"))
        .groupBy(col("doc_id").alias(join_key), "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    join_condition = col("doc_id") == col(join_key)
    unique = documents.join(duplicate_ids.select(join_key), join_condition, "left_anti")
    repeated_ids = duplicate_ids.where("kept").select(join_key)
    if repeated_ids.isEmpty():
        return unique
    row = struct("*")
    repeated = documents.join(repeated_ids, join_condition, "left_semi").groupBy(
        "doc_id", "text"
    )
    return unique.union(
        repeated.agg(min_by(row, to_json(row)).alias("row")).select("row.*")
    )


def with_duplicate_clusters(
    documents: DataFrame,
    output_col: str,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, a cluster id shared by exact and near duplicates of a ``text``.

    Each distinct text gets one signature and is keyed by its hash, so null and duplicate ids do not
    affect the result. Pass ``texts`` to reuse an existing ``deduplicate_texts`` result.
    """
    text_hash = xxhash64("text")
    mapping_col = unique_column_name(documents, f"{output_col}_link")
    texts = deduplicate_texts(documents) if texts is None else texts
    groups = find_near_duplicate_groups(
        texts.select(text_hash.alias("doc_id"), "text"), settings
    )
    duplicates = groups.where("NOT kept").select("doc_id", "component_id")
    lookup_df = broadcast_if_small(duplicates.select(struct("*").alias(mapping_col)))
    mapping = col(mapping_col)
    return (
        documents.join(lookup_df, text_hash == mapping.doc_id, "left")
        .withColumn(output_col, coalesce(mapping.component_id, text_hash))
        .drop(mapping_col)
    )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return edges from each document to the smallest id with an identical shingle set."""
    representatives = (
        signatures.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )
    return lookup_join(signatures, representatives, "fingerprint", "inner").select(
        "doc_id", "first"
    )


def _find_colliding_buckets(
    signatures: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of buckets that contain more than one distinct shingle set.

    ``load`` is how much each member counts towards the size of a block.
    """
    load = greatest(
        "n_shingles", lit(settings.block_shingles // settings.block_documents)
    )
    members = (
        signatures.groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", load.alias("load"), explode("buckets").alias("bucket"))
    )
    colliding_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("first"),
            _num_blocks(F.sum("load"), settings).alias("blocks"),
            count("*").alias("size"),
        )
        .where("size > 1")
        .drop("size")
    )
    return lookup_join(members, colliding_buckets, "bucket", "inner")


def _find_first_member_candidates(
    members: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Pair each document with up to two of its buckets' first (smallest-id) members.

    Of those whose estimated similarity meets the threshold, select the most similar one and the one
    with the smallest id.
    """
    doc_sketches = sketches.select("doc_id", "sketch")
    similar_pairs = (
        members.where("doc_id <> first")
        .groupBy("doc_id", "first")
        .agg(F.max("blocks").alias("blocks"))
        .join(doc_sketches.toDF("first", "first_sketch"), "first")
        .join(doc_sketches, "doc_id")
        .withColumn(
            "estimate", settings.sketcher.estimate(col("sketch"), col("first_sketch"))
        )
        .where(100 * col("estimate") >= settings.sketcher.percent)
    )
    tile = struct("first", pmod(xxhash64("doc_id"), "blocks").alias("block"))
    best_tiles = array(max_by(tile, struct("estimate", "first")), F.min(tile))
    doc_tiles = similar_pairs.groupBy("doc_id").agg(
        array_distinct(best_tiles).alias("tiles")
    )
    return (
        doc_tiles.select("doc_id", inline("tiles"))
        .select("first", "block", explode(array("doc_id", "first")).alias("doc_id"))
        .distinct()
        .selectExpr(
            "first AS bucket",
            "0L AS tile_row",
            "block AS tile_column",
            "doc_id",
            "doc_id AS label",
            "array_remove(array(first), doc_id) AS rivals",
        )
    )


def _find_cross_group_candidates(
    members: DataFrame,
    groups: DataFrame,
    sketches: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return all candidates from different groups that pass the sketch prefilter.

    The largest group in a bucket gets dedicated blocks, which are never paired with each other.
    """
    labelled = members.join(groups.toDF("doc_id", "root"), "doc_id", "left").select(
        "bucket", "doc_id", "load", coalesce("root", "doc_id").alias("label")
    )
    multi_group_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            max_by("label", struct("load", "label")).alias("largest"),
            _num_blocks(F.max("load"), settings).alias("major"),
            _num_blocks(F.sum("load") - F.max("load"), settings).alias("minor"),
        )
        .where("minor > 0")
    )
    in_largest = col("label") == col("largest")
    doc_hash = xxhash64("doc_id")
    minor, major = col("minor"), col("major")
    block = when(in_largest, minor + pmod(doc_hash, major)).otherwise(
        pmod(doc_hash, minor)
    )
    num_paired_blocks = when(in_largest, minor).otherwise(minor + major)
    tiles = (
        lookup_join(labelled, multi_group_buckets, "bucket", "inner")
        .join(sketches, "doc_id")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "bucket",
            "least(block, other) AS tile_row",
            "greatest(block, other) AS tile_column",
            "doc_id",
            "label",
            "block",
            "n_shingles",
            "sketch",
            "transform(buckets, key -> int(shiftright(key, 32))) AS prefixes",
        )
    )
    return map_groups(
        tiles,
        _TILE_KEYS,
        partial(_prefilter_tiles, settings.sketcher),
        _CANDIDATE_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    verify = partial(_verify_tiles, settings)
    return map_groups(
        candidates.join(texts, "doc_id"), _TILE_KEYS, verify, _EDGE_SCHEMA
    )


def _find_components(edges: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Find connected components, first contracting edges per partition to reduce iterations."""
    edges = checkpoint(edges)
    num_partitions = edges.count() // settings.links_per_task + 1
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, _EDGE_SCHEMA)
    )


def _num_blocks(load: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(load / settings.block_shingles)


def _compute_signatures(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"]):
            shingle_sets = build_shingle_sets(
                batch["text"][rows], settings.shingle_words
            )
            buckets, sketches = settings.sketcher.sign(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": shingle_sets.lengths,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles)
                        for shingles in shingle_sets.lists()
                    ],
                    "buckets": list(buckets),
                    "sketch": list(sketches),
                }
            )


def _prefilter_tiles(
    sketcher: Sketcher, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return each tile's members that may have a match, with the ids to verify in ``rivals``."""
    bucket, tile_row, tile_column, ids, labels, blocks, sizes = (
        batch[name].to_numpy()
        for name in (*_TILE_KEYS, "doc_id", "label", "block", "n_shingles")
    )
    sketches, prefixes = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("sketch", "prefixes")
    )

    def should_verify(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # To avoid duplicate work, verify a pair only in the first bucket it shares.
        first_shared = prefixes[a, (prefixes[a] == prefixes[b]).argmax(axis=1)]
        smaller = np.minimum(sizes[a], sizes[b])
        larger = np.maximum(sizes[a], sizes[b])
        return (first_shared == bucket[a] >> 32) & (
            100 * smaller >= sketcher.percent * larger
        )

    candidates: dict[int, list[int]] = defaultdict(list)
    on_left = blocks == tile_row
    on_right = blocks == tile_column
    for start, end in pairwise(bounds.tolist()):
        left, right = (
            start + side[start:end].nonzero()[0] for side in (on_left, on_right)
        )
        compare_labels = (
            np.less if tile_row[start] == tile_column[start] else np.not_equal
        )
        is_close = (
            hamming_distances(sketches[left], sketches[right])
            <= sketcher.distance_limit
        )
        i, j = (is_close & compare_labels.outer(labels[left], labels[right])).nonzero()
        for offset in range(0, len(i), _PAIRS_PER_BATCH):
            pair_slice = slice(offset, offset + _PAIRS_PER_BATCH)
            a, b = left[i[pair_slice]], right[j[pair_slice]]
            mask = should_verify(a, b)
            for left_row, right_row in zip(a[mask].tolist(), b[mask].tolist()):
                candidates[left_row].append(right_row)
                candidates.setdefault(right_row, [])
    candidate_rows = batch.select([*_TILE_KEYS, "doc_id", "label"]).take(
        pa.array(list(candidates), pa.int64())
    )
    candidate_ids = pa.array(
        [ids[rows] for rows in candidates.values()], pa.list_(pa.int64())
    )
    return candidate_rows.append_column("rivals", candidate_ids)


def _verify_tiles(
    settings: NearDuplicateSettings, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity, skipping pairs already connected in a tile."""
    texts = batch["text"]
    shingle_chunks = (
        build_shingle_sets(texts[rows], settings.shingle_words)
        for rows in chunks(texts)
    )
    shingle_sets = [shingles for chunk in shingle_chunks for shingles in chunk.lists()]
    ids = batch["doc_id"].to_pylist()
    labels = batch["label"].to_pylist()
    label_by_id = dict(zip(ids, labels))

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * overlap >= settings.sketcher.percent * (
            len(left) + len(right) - overlap
        )

    edges = []
    for start, end in pairwise(bounds.tolist()):
        components, sets_by_id = _DisjointSets(), defaultdict(list)
        for row in range(start, end):
            sets_by_id[ids[row]].append(shingle_sets[row])
        for a, candidate_ids in zip(
            ids[start:end], batch["rivals"][start:end].to_pylist()
        ):
            for b in candidate_ids:
                if components.root(label_by_id[a]) != components.root(
                    label_by_id[b]
                ) and any(
                    is_similar(*pair) for pair in product(sets_by_id[a], sets_by_id[b])
                ):
                    components.unite(label_by_id[a], label_by_id[b])
                    edges.append((a, b))
    return _build_edge_batch(edges)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    components = _DisjointSets()
    for batch in batches:
        for a, b in zip(batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()):
            components.unite(a, b)
    yield _build_edge_batch(
        [(node, components.root(node)) for node in components.parents]
    )


def _build_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


class _DisjointSets:
    """Union-find in which the smallest member is the root."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            grandparent = self.parents.get(parent, parent)
            self.parents[node], node = grandparent, grandparent
        return node

    def unite(self, a: int, b: int) -> None:
        smaller, larger = sorted((self.root(a), self.root(b)))
        if smaller != larger:
            self.parents[larger] = smaller
