import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kerbstone.llm.mixing import MixtureSpec, apply_mixture, fit_rates
from kerbstone.llm.queries import LANGUAGE_MIXTURE, plan_language_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SYLLABLES = {"aa": "ba do ki lu", "bb": "ze fo xu wi", "cc": "ch ng th sh"}
MEMBERS_DDL = "n_rows long, n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def rows():
    languages = ["aa"] * 7 + ["bb"] * 2 + ["cc"]
    labeled_rows = [
        (
            i,
            generate_text(i, 30 + i % 50, SYLLABLES[languages[i % 10]]),
            None,
            languages[i % 10],
        )
        for i in range(300)
    ]
    unlabeled_rows = [(1000, generate_text(0, 40, SYLLABLES["bb"]))] * 3
    return [*labeled_rows, *unlabeled_rows, *((None, text) for text in EDGE_CASE_TEXTS)]


@pytest.fixture(scope="module")
def plan(spark, rows):
    mixture = MixtureSpec({"aa": 1, "bb": 1, "absent": 5}, size=0.8)
    with pytest.warns(UserWarning, match="no tokens for absent"):
        return plan_language_mixture(
            add_conflicting_columns(create_df(spark, rows)), mixture
        )


def test_expected_tokens_match_targets_and_unweighted_domains_keep_their_share(
    plan, rows
):
    assert not re.search("Python|Arrow", get_executed_plan(plan))
    plan_rows = plan.collect()
    total_tokens = sum(len(split_words(row[1])) for row in rows)
    assert sum(row.n_rows * row.n_tokens for row in plan_rows) == total_tokens

    def sum_tokens(domain, apply_rate=True):
        return sum(
            r.n_rows * r.n_tokens * r.posteriors[domain] * r.rate**apply_rate
            for r in plan_rows
        )

    assert sum_tokens("aa") == pytest.approx(sum_tokens("bb"), rel=1e-3)
    assert sum_tokens("cc") == pytest.approx(
        0.8 * sum_tokens("cc", apply_rate=False), rel=1e-3
    )
    assert sum(map(sum_tokens, SYLLABLES)) == pytest.approx(
        0.8 * total_tokens, rel=1e-3
    )
    assert [(row.domain, row.n_rows) for row in plan_rows if row.doc_id == 1000] == [
        ("bb", 3)
    ]


def test_apply_mixture_emits_planned_number_of_copies(spark, plan, rows):
    documents_df = add_conflicting_columns(create_df(spark, rows))
    mixed_df = apply_mixture(documents_df, plan)
    assert mixed_df.columns == documents_df.columns
    expected_counts = Counter()
    for row in plan.collect():
        assert abs(row.copies - row.rate) < 1
        expected_counts[row.doc_id] += row.copies * row.n_rows
    assert Counter(row.doc_id for row in mixed_df.collect()) == +expected_counts


def test_fits_soft_memberships_within_rate_bounds(spark):
    posteriors = np.random.default_rng(0).dirichlet([0.5, 0.5, 0.5], 300)
    memberships_df = create_df(spark, [(1, 10, row) for row in posteriors], MEMBERS_DDL)
    mixture = MixtureSpec({"a": 0.62, "b": 0.26, "c": 0.12}, max_rate=3, tolerance=1e-3)
    fitted_rows = fit_rates(memberships_df, "abc", mixture).collect()
    rates = np.array([row.rate for row in fitted_rows])
    assert (rates.min(), rates.max()) == (0, 3)
    shares = rates @ np.array([row.posteriors for row in fitted_rows]) / 300
    assert shares == pytest.approx([0.62, 0.26, 0.12], abs=2e-3)


def test_upsamples_rare_domain_to_target(spark):
    memberships_df = create_df(
        spark, [(1, 990, [1.0, 0.0]), (1, 10, [0.0, 1.0])], MEMBERS_DDL
    )
    fitted_rows = fit_rates(
        memberships_df, "ab", MixtureSpec({"a": 1, "b": 1})
    ).collect()
    assert [row.rate for row in fitted_rows] == pytest.approx([500 / 990, 50])


def test_rebalances_skewed_corpus_to_language_weights(spark):
    memberships_df = create_df(
        spark, [(1, *row) for row in zip([900, 40, 30, 30], np.eye(4))], MEMBERS_DDL
    )
    fitted_rows = fit_rates(
        memberships_df, ["en", "de", "es", "fr"], LANGUAGE_MIXTURE
    ).collect()
    assert [row.rate * row.n_tokens for row in fitted_rows] == pytest.approx(
        [400, 200, 200, 200]
    )


def test_max_rate_shrinks_mixture_and_preserves_weights(spark):
    memberships_df = create_df(
        spark, [(1, 990, [1.0, 0.0]), (1, 10, [0.0, 1.0])], MEMBERS_DDL
    )
    fitted_rows = fit_rates(
        memberships_df, "ab", MixtureSpec({"a": 1, "b": 1}, max_rate=4)
    ).collect()
    assert [row.rate * row.n_tokens for row in fitted_rows] == pytest.approx([40, 40])


def test_infeasible_target_warns_with_closest_fit(spark):
    memberships_df = create_df(spark, [(1, 1000, [0.9, 0.1])], MEMBERS_DDL)
    with pytest.warns(UserWarning, match="a 900 of 500, b 100 of 500"):
        fit_rates(memberships_df, "ab", MixtureSpec({"a": 1, "b": 1}))


@pytest.mark.parametrize("rows", [[], [(1, "no language at all")]])
def test_skips_resampling_without_labeled_examples(spark, rows):
    plan_df = plan_language_mixture(create_df(spark, rows)).select(
        "domain", "rate", "copies"
    )
    assert plan_df.collect() == [("unknown", 1.0, 1)] * len(rows)


def test_posteriors_and_rates_match_numpy_reference(spark):
    rows = [
        (0, "a a a b", None, "x"),
        (1, "b b b a", None, "y"),
        (2, "a b"),
        (3, "a a new"),
    ]
    plan_rows = sorted(
        plan_language_mixture(
            create_df(spark, rows), MixtureSpec({"x": 1, "y": 1})
        ).collect()
    )

    term_counts = np.array([[3, 1], [1, 3], [1, 1], [2, 0]])
    doc_lengths = np.array([4, 4, 2, 3])
    log_odds = np.log(0.1 + 0.9 * (term_counts[:2] / 4) / 0.5)
    odds = np.exp(term_counts @ log_odds.T / np.sqrt(doc_lengths)[:, None])
    posteriors = odds / odds.sum(axis=1, keepdims=True)
    assert np.array(
        [list(row.posteriors.values()) for row in plan_rows]
    ) == pytest.approx(posteriors)
    assert [row.domain for row in plan_rows] == ["x", "y", "x", "x"]

    # If no rate is clipped at zero, descent converges to the smallest change that meets the targets.
    expected_tokens = posteriors.T * doc_lengths
    rate_deltas = posteriors @ np.linalg.solve(
        expected_tokens @ posteriors, 6.5 - expected_tokens.sum(axis=1)
    )
    assert [row.rate for row in plan_rows] == pytest.approx(1 + rate_deltas, abs=2e-3)


def test_classifies_two_hundred_languages(spark):
    rows = [
        (i, " ".join(f"w{i}x{n % 9}" for n in range(40)), None, f"l{i}")
        for i in range(200)
    ]
    plan_rows = plan_language_mixture(
        create_df(spark, rows), MixtureSpec({"l0": 3, "l1": 1})
    ).collect()
    assert all(row.domain == f"l{row.doc_id}" for row in plan_rows)
    assert [row.rate for row in sorted(plan_rows)] == pytest.approx(
        [1.5, 0.5] + [1] * 198, abs=0.01
    )


def test_meets_target_under_extreme_class_imbalance(spark):
    documents_df = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "if(id < 5, 'de', 'en') AS lang",
        "if(id < 5, repeat('der hund ', 20), repeat('the dog ', 10)) || id AS text",
    )
    plan_df = plan_language_mixture(documents_df, MixtureSpec({"en": 4, "de": 1}))
    tokens_by_domain = dict(
        plan_df.groupBy("domain").agg(expr("sum(copies * n_tokens)")).collect()
    )
    assert tokens_by_domain["de"] / tokens_by_domain["en"] == pytest.approx(
        0.25, rel=0.01
    )


def test_heavy_upsampling_is_distributed_across_partitions(spark):
    documents_df = create_df(spark, [(1, "rare"), (2, "common")])
    copies_expr = "if(doc_id = 1, 1000001, 1) AS copies"
    plan_df = documents_df.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", copies_expr
    )
    mixed_df = apply_mixture(documents_df, plan_df)
    partition_sizes = [
        size for _, size in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_002
    assert max(partition_sizes) < 400_000
