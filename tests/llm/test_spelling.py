"""Test spelling variants against a brute-force all-pairs reference. Misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations_with_replacement, permutations
from os.path import commonprefix

import pytest

from kerbstone.llm.spelling import (
    VECTOR_BITS,
    PartEnum,
    VariantRules,
    group_variants,
    extract_words,
    find_single_edit_pairs,
)
from kerbstone.session import checkpoint
from tests.builders import collect_rows, collect_values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, add_conflicting_columns
from tests.scans import get_final_plan


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    offsets = [(1, 1), (0, 1), (1, 0)]
    return left != right and any(
        left[prefix_len + i :] == right[prefix_len + j :] for i, j in offsets
    )


def brute_force_variants(occurrences, rules):
    counts = Counter(
        word for word in occurrences if word and len(word) >= rules.min_length
    )
    freq = {word: count for word, count in counts.items() if count >= rules.min_count}
    neighbours = {
        word: [other for other in freq if is_one_edit_apart(word, other)]
        for word in freq
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if freq[parent] >= rules.dominance * freq[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            freq[w],
            len(neighbours[w]),
            freq.get(parents.get(w)),
        )
        for w in freq
    )


def collect_variants(spark, occurrences, rules=VariantRules()):
    words_df = create_df(spark, [(word,) for word in occurrences], "word string")
    return collect_rows(group_variants(add_conflicting_columns(words_df), rules))


def test_groups_variants_under_dominant_spelling(spark):
    counts = {
        "necessary": 200,
        "necesary": 20,
        "necesery": 2,
        "necessarx": 200,
        "nexessary": 1,
    }
    assert collect_variants(
        spark, [*Counter(counts).elements(), "short", "short", None, None]
    ) == [
        ("necesary", "necessary", "necessary", 20, 2, 200),
        ("necesery", "necesary", "necessary", 2, 1, 20),
        ("necessarx", None, "necessarx", 200, 1, None),
        ("necessary", None, "necessary", 200, 2, None),
    ]


@pytest.mark.parametrize(
    "scheme", [PartEnum(bucket_words=3), PartEnum(2, 3, bucket_words=1000)]
)
def test_matches_brute_force_regardless_of_bucket_splitting(spark, scheme):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(500)]
    words += ["xy" + "".join(letters) for letters in permutations("abcde")]
    words += [
        "xyabcd",
        "xyabcdd",
        "z" * 3000,
        "z" * 2999,
        "z" * 1500 + "q" + "z" * 1499,
    ]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 1, 1, 2, 6, 20]))
    ]
    rules = VariantRules(min_length=1, min_count=1, dominance=2, signatures=scheme)
    assert collect_variants(spark, occurrences, rules) == brute_force_variants(
        occurrences, rules
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(1, 7), PartEnum(2, 2), PartEnum(3, 1)]
)
def test_vectors_within_hamming_distance_share_a_signature(scheme):
    masks = scheme.masks()
    insertion_masks = scheme.insertion_masks()
    for bit_a, bit_b in combinations_with_replacement(range(VECTOR_BITS), 2):
        assert any(not mask & (1 << bit_a | 1 << bit_b) for mask in masks)
        assert any(not mask & 1 << bit_a for mask in insertion_masks)


def test_signature_self_join_reuses_exchange(spark):
    word_counts_df = (
        spark.range(300).selectExpr("'word' || id AS word").groupBy("word").count()
    )
    plan = get_final_plan(
        find_single_edit_pairs(checkpoint(word_counts_df.toDF("word", "n")))
    )
    assert re.search(r"ReusedExchange .* hashpartitioning\(bucket", plan)


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    documents_df = create_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "ÉCOLE d'Été×2 Straße-Ārt"])
    )
    assert collect_values(
        extract_words(add_conflicting_columns(documents_df), 4), "word"
    ) == sorted(["cödé", "words", "here", "x" * 200_000, "École", "Été×", "straße"])


def test_empty_input_returns_no_rows(spark):
    assert collect_variants(spark, []) == []
