import random
import string
from itertools import combinations

import numpy as np
import pytest

from kerbstone.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbstone.llm.odd_sketches import Sketcher, hamming_distances
from kerbstone.llm.queries import near_duplicate_components, read_corpus_table
from kerbstone.llm.words import RaggedArray
from kerbstone.session import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(rows, threshold_percent):
    def build_shingles(text):
        words = [word.translate(ASCII_LOWER) for word in split_words(text)]
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                low, high = sorted((group_ids[left_id], group_ids[right_id]))
                group_ids = {
                    node: low if root == high else root
                    for node, root in group_ids.items()
                }
    return sorted(
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i) for i in shingles
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_borderline_clusters_and_chains_match_brute_force_with_small_blocks(spark):
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(generate_text(1, 220), 1 + i % 4, i) for i in range(120)),
        *(" ".join(numbered_words[i : i + 100]) for i in range(0, 200, 7)),
        # A text with 100 shingles, then two that share 85 and 84 of them, from opposite ends.
        " ".join(numbered_words[296:]),
        " ".join(numbered_words[296:385]),
        " ".join(numbered_words[312:]),
        *("Two Words", "two  words", "words two", "É a", "é a"),
        *[generate_text(2)] * 60,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    settings = NearDuplicateSettings(
        Sketcher(85), block_documents=8, links_per_task=100
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        actual = find_near_duplicate_groups(
            add_conflicting_columns(create_df(spark, rows)), settings
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(rows, 85)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = near_duplicate_components(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(rows, 85)


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (3, text),
        (5, apply_random_edits(text, 1, 0)),
        (None, text),
        (7, None),
        (8, None),
    ]
    documents = add_conflicting_columns(create_df(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "3",
        "7",
        "8",
        "None",
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).count() == 0


def test_sketches_estimate_high_similarity_without_false_negatives_at_threshold(spark):
    sketcher, num_pairs = Sketcher(85), 3000
    hashes = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 200), np.uint64)
    (buckets_a, sketches_a), (buckets_b, sketches_b) = (
        sketcher.sign(RaggedArray(subset.ravel(), np.full(num_pairs, 185)))
        for subset in (hashes[:, :185], hashes[:, 15:])
    )
    assert (buckets_a == buckets_b).any(axis=1).all()
    distances = [
        hamming_distances(a[None], b[None]).item()
        for a, b in zip(sketches_a, sketches_b)
    ]
    assert max(distances) <= sketcher.distance_limit < sketcher.bits / 3

    pairs = create_df(
        spark, zip(sketches_a, sketches_b), "a array<long>, b array<long>"
    )
    estimates = np.array(pairs.select(sketcher.estimate(pairs.a, pairs.b)).collect())
    assert estimates.mean() == pytest.approx(0.85, abs=0.003)
    assert estimates.std() < 0.025
