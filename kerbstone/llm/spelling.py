"""Group rare spelling variants under a frequent word at edit distance one.

Each word is encoded as a bit vector with one bit per (letter, occurrence index) pair. Words at edit
distance one have vectors within Hamming distance two. PartEnum (Arasu et al., "Efficient Exact
Set-Similarity Joins", 2006) guarantees that such vectors share at least one signature, so an
equi-join on signatures followed by candidate verification finds every pair.

Anagrams share all signatures, so buckets can be heavily skewed. A skewed bucket is split by edit
position: if the edit is in one half of a word, the other half is identical in both words. Splitting
repeats until the bucket is small, or until its words differ at only one position and all match.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from kerbstone.operators.graphs import find_chain_ends
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.session import checkpoint

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Dimensions are hashed into this many bits. Collisions can only reduce the Hamming distance.
VECTOR_BITS = 60
MAX_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that partitions the bits into ``groups``, and each group into ``parts``.

    By the pigeonhole principle, some group has at most ``MAX_DISTANCE // groups`` differing bits,
    so it matches on all but that many parts. A signature is the bits of one such subset of parts.
    """

    groups: int = 1
    parts: int = 4
    # A bucket with more words than this is split before the join.
    bucket_words: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.groups, self.bucket_words) < 1
            or self.parts <= MAX_DISTANCE // self.groups
        ):
            raise ValueError("a group needs more parts than it may have differences")

    def masks(self) -> list[int]:
        """Return bit masks such that vectors within ``MAX_DISTANCE`` match under at least one."""
        matching_parts = self.parts - MAX_DISTANCE // self.groups
        total_parts = self.groups * self.parts
        return [
            sum(
                1 << bit
                for bit in range(VECTOR_BITS)
                if bit % total_parts in selected_parts
            )
            for group_start in range(0, total_parts, self.parts)
            for selected_parts in combinations(
                range(group_start, group_start + self.parts), matching_parts
            )
        ]

    def insertion_masks(self) -> list[int]:
        """Return a small subset of ``masks`` sufficient for vectors that differ in a single bit."""
        selected_masks, common_bits = [], 2**VECTOR_BITS - 1
        while common_bits:
            selected_masks.append(
                min(self.masks(), key=lambda mask: (mask & common_bits).bit_count())
            )
            common_bits &= selected_masks[-1]
        return selected_masks


@dataclass(frozen=True)
class VariantRules:
    """Word eligibility thresholds and the minimum frequency ratio of a form to its variant."""

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    signatures: PartEnum = PartEnum()

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2:
            raise ValueError("min_length must be positive, and dominance at least 2")


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``LETTER_PATTERN``, lowercasing A-Z.

    Texts are never truncated. Null or empty texts produce no rows.
    """
    matches = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    word = col("word")
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(word) == octet_length(word), lower(word)).otherwise(
        ascii_lowercased
    )
    return documents.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds.

    ``n`` is the word's frequency, and ``n_near`` is its number of neighbours: words reached by
    inserting, deleting or substituting one code point. ``form`` is the most frequent neighbour and
    ``form_n`` its frequency; both are null unless it is at least ``dominance`` times as frequent as
    the word. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Every input row counts as an occurrence, including duplicates; null words are skipped. Ties
    between forms are broken by code point order. Word length is unbounded. Empty input produces no
    rows. Other columns are ignored.
    """
    word_counts = checkpoint(
        occurrences.groupBy("word").agg(count("*").alias("n"))
        # A single predicate on both columns is not pushed below the aggregate, so it is evaluated
        # once per distinct word.
        .where(when(col("n") >= rules.min_count, length("word")) >= rules.min_length)
    )
    bidirectional_edges = array(
        struct("word", struct((-col("other_n")).alias("rank"), "other").alias("near")),
        struct(
            col("other").alias("word"),
            struct((-col("n")).alias("rank"), col("word").alias("other")).alias("near"),
        ),
    )
    neighbour_stats = (
        find_single_edit_pairs(word_counts, rules.signatures)
        .select(inline(bidirectional_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("near").alias("best"))
    )
    top_neighbour_count = -col("best.rank")
    is_dominant = top_neighbour_count >= rules.dominance * col("n")
    word_forms = checkpoint(
        word_counts.join(neighbour_stats, "word", "left").select(
            "word",
            when(is_dominant, col("best.other")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_dominant, top_neighbour_count).alias("form_n"),
        )
    )
    edges = word_forms.where("n_near > 0").selectExpr(
        "word AS node", "form AS successor"
    )
    roots = find_chain_ends(edges).where("hops > 0").selectExpr("node AS word", "last")
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(last, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    word_counts: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each unique pair of words at edit distance one, with their counts.

    The columns are ``word``, ``n``, ``other`` and ``other_n``, where ``word < other``.
    """
    vectors = checkpoint(
        word_counts.select("word", "n", letter_bit_vector(col("word")).alias("vector"))
    )
    signatures = _split_skewed_buckets(
        _explode_signatures(vectors, scheme), scheme.bucket_words
    )
    bucketed_words = signatures.select("bucket", "word", "n", "vector")
    is_candidate = expr(
        f"bit_count(a.vector ^ b.vector) <= {MAX_DISTANCE} AND a.word < b.word"
    )
    # Rename columns only after the self-join so that both sides reuse the same shuffle.
    return (
        bucketed_words.alias("a")
        .join(bucketed_words.alias("b"), "bucket")
        .where(is_candidate & (levenshtein("a.word", "b.word", 1) == 1))
        .selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")
        .distinct()
    )


def letter_bit_vector(word: Column) -> Column:
    """Hash a word's multiset of code points into a bit vector, flipping one bit per occurrence."""

    def make_state(letter: Column, repeats: Column, bits: Column) -> Column:
        return struct(
            letter.alias("letter"), repeats.alias("repeats"), bits.alias("bits")
        )

    def flip_bit(acc: Column, letter: Column) -> Column:
        repeats = when(letter == acc.letter, acc.repeats + 1).otherwise(0)
        bit_index = pmod(F.hash(letter, repeats), lit(VECTOR_BITS))
        bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
        return make_state(letter, repeats, acc.bits.bitwiseXOR(bit))

    initial_state = make_state(lit(""), lit(0), lit(0).cast("long"))
    return aggregate(sort_array(split(word, "")), initial_state, flip_bit).bits


def _explode_signatures(vectors: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return one row per signature, with ``size`` set to the word's length or that length + 1."""
    mask_structs = [
        struct(lit(mask).cast("long").alias("mask"), lit(extra_length).alias("extra"))
        for extra_length, masks in enumerate([scheme.masks(), scheme.insertion_masks()])
        for mask in masks
    ]
    exploded = vectors.select("*", inline(array(*mask_structs))).selectExpr(
        "word", "n", "vector", "mask", "length(word) + extra AS size"
    )
    return exploded.selectExpr(
        "* EXCEPT (mask)",
        "xxhash64(mask, vector & mask, size) AS bucket",
        "0 AS start",
        "size AS stop",
        "true AS is_new",
    )


def _split_skewed_buckets(signatures: DataFrame, max_bucket_size: int) -> DataFrame:
    """Split oversized buckets by repeatedly bisecting the edit range ``start`` to ``stop``."""
    bisect_range_expr = """inline(if(crowded,
        array(struct(start, int((start + stop) / 2) AS stop),
              struct(int((start + stop) / 2) AS start, stop)),
        array(struct(start, stop)))) AS (start, stop)"""
    sub_bucket_expr = (
        "xxhash64(bucket, start, left(word, start), right(word, size - stop))"
    )
    while True:
        bucket_sizes = (
            signatures.where("is_new AND stop - start > 1").groupBy("bucket").count()
        )
        skewed_buckets = broadcast_if_small(
            bucket_sizes.where(col("count") > max_bucket_size).select("bucket")
        )
        if skewed_buckets.isEmpty():
            return signatures
        signatures = (
            signatures.join(
                skewed_buckets.withColumn("crowded", lit(True)), "bucket", "left"
            )
            .selectExpr("* EXCEPT (start, stop, is_new)", bisect_range_expr)
            .withColumn("bucket", expr(f"if(crowded, {sub_bucket_expr}, bucket)"))
            .withColumnRenamed("crowded", "is_new")
        )
