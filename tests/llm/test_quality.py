import re
from collections import Counter
from operator import itemgetter

import pytest

from kerbstone.llm.quality import drop_low_quality, evaluate_hosts, evaluate_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b c d e a b c d e f",
    "a a a a a a",
    "A b c d e a b c d e",
    "same\nsame\n \n \nsame \nsame\r\nsame",
    "#a *b $c %d &e |f <g> ! " + generate_text(1, 12),
    generate_text(2).upper(),
    generate_text(3, 150_000),
    generate_text(4),
]


def measured_by_hand(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_source_documents(source, num_good, num_bad):
    return [
        (None, generate_text(i) if i < num_good else "spam", source)
        for i in range(num_good + num_bad)
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    for site_id in range(30):
        rows += make_source_documents(f"site{site_id}", 20 - site_id % 5, site_id % 5)
    rows += make_source_documents(
        "https://www.Farm.example/a?b=1", 5, 30
    ) + make_source_documents("http://farm.example/", 5, 30)
    return add_conflicting_columns(
        create_df(spark, rows + make_source_documents("tiny", 1, 2))
    )


@pytest.fixture(scope="module")
def verdicts(documents):
    return evaluate_documents(documents).collect()


def test_metrics_match_python_reference(verdicts):
    get_metrics = itemgetter(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    actual = {
        row.doc_id: get_metrics(row) for row in verdicts if row.doc_id is not None
    }
    assert actual == dict(enumerate(map(measured_by_hand, TEXTS)))


def test_failed_rules_are_reported_by_name(verdicts):
    failed_rules = {row.doc_id: row.failed_rules for row in verdicts}
    assert [failed_rules[i] for i in (0, 6, 9, 10, 11, 13)] == [
        ["too_short"],
        ["repetitive"],
        ["too_short"],
        ["symbols"],
        ["capitals"],
        [],
    ]


def test_blocks_large_low_quality_host_but_not_small_host(verdicts):
    hosts = {row.host: row for row in verdicts}
    assert [name for name, row in hosts.items() if row.host_blocked] == ["farm.example"]
    assert hosts["farm.example"].host_failure_rate == pytest.approx(60 / 70, abs=0.1)
    assert hosts["tiny"].host_failure_rate < 0.5
    assert not any(row.kept for row in verdicts if row.host == "farm.example")
    assert sum(row.kept for row in verdicts if row.host == "tiny") == 1


def test_smoothed_failure_rates_match_hand_computed_prior(spark):
    # Rates of 0.1, 0.3 and 0.5 have mean 0.3 and variance 0.04. With ten documents per host, the
    # intraclass correlation is (0.04 / 0.21 - 0.1) / 0.9 = 19 / 189, so prior strength is 170 / 19.
    failure_counts = {"a": 1, "b": 3, "c": 5}
    rows = [
        (host, ["symbols"] * (i < n))
        for host, n in failure_counts.items()
        for i in range(10)
    ]
    hosts = evaluate_hosts(
        create_df(spark, rows, "host string, failed_rules array<string>")
    )
    rates = [row.host_failure_rate for row in sorted(hosts.collect())]
    assert rates == pytest.approx([70 / 360, 108 / 360, 146 / 360])


def test_filter_matches_evaluation_and_preserves_columns(documents, verdicts):
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        row.doc_id for row in verdicts if row.kept
    )


def test_empty_input(spark):
    assert evaluate_documents(create_df(spark, [])).count() == 0
