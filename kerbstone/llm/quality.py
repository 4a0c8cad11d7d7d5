"""Rule-based quality filtering of documents and their source hosts.

A host whose documents mostly fail the rules is likely to be a spam farm, so its remaining
documents are suspect too. Raw failure rates would block small hosts by chance, so each rate is
shrunk towards a beta prior that is fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sqrt,
    try_parse_url,
    var_samp,
    when,
)

from kerbstone.llm.frames import unique_column_name
from kerbstone.llm.words import RaggedArray, chunks, mix64, hash_ngrams, hash_words
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.session import checkpoint

REPEAT_WINDOW_WORDS = 5
METRIC_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
)

# Bounds on the prior's strength, as a pseudo-count of documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_capital_percent: int = 50
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    # Number of posterior standard deviations by which a host must exceed the limit to be blocked.
    host_margin: float = 2.0

    def broken_by(self, metrics: Column) -> Column:
        """Return the names of the failed rules, given a struct from ``compute_text_metrics``."""
        failure_conditions = {
            "too_short": metrics.n_words < self.min_words,
            "repetitive": 100 * metrics.n_repeat_words
            > self.max_repeated_word_percent * metrics.n_words,
            "symbols": 100 * metrics.n_symbols
            > self.max_symbols_per_100_words * metrics.n_words,
            "capitals": 100 * metrics.n_capitals
            > self.max_capital_percent * metrics.word_chars,
            "duplicate_lines": (
                100 * metrics.n_dup_lines
                > self.max_duplicate_line_percent * metrics.n_lines
            ),
        }
        return array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Compute ``text`` metrics and quality check results for each row of ``documents``.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``failed_rules``, the columns of ``evaluate_hosts``
    and ``kept``, which is true if the document passes every rule and its host is not blocked.
    ``source_col`` names the column that holds a URL or a source name.

    A null or empty text has no words and fails as too short. A null source has no host and is
    never blocked. Ids are only passed through, so rows with null or duplicate ids are evaluated
    normally, and every duplicate row counts towards its host. Long texts are not truncated, and
    empty input gives empty output. Other columns are ignored.
    """
    evaluated = checkpoint(_apply_quality_rules(documents, rules, source_col))
    is_blocked = coalesce("host_blocked", lit(False))
    return (
        evaluated.join(
            broadcast_if_small(evaluate_hosts(evaluated, rules)), "host", "left"
        )
        .withColumns(
            {
                "host_blocked": is_blocked,
                "kept": (size("failed_rules") == 0) & ~is_blocked,
            }
        )
        .select("doc_id", *METRIC_COLUMNS, "failed_rules", *_HOST_STATS_COLUMNS, "kept")
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their columns.

    The metrics are computed twice to avoid shuffling the texts in a join with the results.
    """
    host_stats = evaluate_hosts(
        _apply_quality_rules(documents, rules, source_col), rules
    )
    host_col = unique_column_name(documents, "host")
    metrics_col = unique_column_name(documents, "measures")
    blocked_hosts = broadcast_if_small(
        host_stats.where("host_blocked").select(col("host").alias(host_col))
    )
    return (
        documents.join(
            blocked_hosts, extract_host(col(source_col)) == col(host_col), "left_anti"
        )
        .withColumn(metrics_col, compute_text_metrics(col("text")))
        .where(size(rules.broken_by(col(metrics_col))) == 0)
        .drop(metrics_col)
    )


_HOST_STATS_COLUMNS = (
    "host",
    "host_documents",
    "host_failures",
    "host_failure_rate",
    "host_blocked",
)


def evaluate_hosts(
    evaluated: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the document count, failure count, smoothed failure rate and blocked flag per host.

    A document fails if it has any ``failed_rules``. A host is blocked if both its raw failure rate
    and the lower credible bound of its smoothed rate exceed the limit.
    """
    hosts = checkpoint(
        evaluated.where(isnotnull("host"))
        .groupBy("host")
        .agg(
            count("*").alias("n"), count_if(size("failed_rules") > 0).alias("failures")
        )
    )
    mean, strength = _fit_beta_prior(hosts)
    rate = (hosts.failures + mean * strength) / (hosts.n + strength)
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (hosts.n + strength + 1)
    )
    is_blocked = (
        least(lower_bound, hosts.failures / hosts.n) > rules.max_host_failure_rate
    )
    return hosts.select("host", "n", "failures", rate, is_blocked).toDF(
        *_HOST_STATS_COLUMNS
    )


def extract_host(source: Column) -> Column:
    """Return the lowercased host of a URL without "www.", falling back to the value itself."""
    host = coalesce(try_parse_url(source, lit("HOST")), source)
    return regexp_replace(lower(host), r"^www\.", "")


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``METRIC_COLUMNS``, computed over the full text.

    The fields count words, words covered by a repeated 5-gram, code points in words, symbols,
    uppercase ASCII letters, non-blank lines, and non-blank lines that duplicate an earlier one.
    """
    return arrow_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )(text)


def _apply_quality_rules(
    documents: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    metrics = compute_text_metrics(col("text")).alias("measures")
    return documents.select(
        "doc_id", extract_host(col(source_col)).alias("host"), metrics
    ).select(
        "doc_id",
        "host",
        "measures.*",
        rules.broken_by(col("measures")).alias("failed_rules"),
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments for the beta-binomial.

    Hosts are weighted equally, so that one very large host does not dominate the prior.
    """
    rate = hosts.failures / hosts.n
    mean, variance, sampling_noise, n_documents = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / hosts.n), F.sum("n")
    ).first()
    if variance is None or not 0 < mean < 1 or sampling_noise == 1:
        return 0.5, MIN_PRIOR_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return mean, max(MIN_PRIOR_STRENGTH, min(strength, n_documents, MAX_PRIOR_STRENGTH))


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(texts), len(METRIC_COLUMNS)), np.int64)
    for rows in chunks(texts):
        words = hash_words(texts[rows])
        encoded = texts[rows].fill_null("").cast(pa.large_binary()).to_pylist()
        char_line_counts = [_count_characters_and_lines(text) for text in encoded]
        counts[rows] = np.column_stack(
            [words.lengths, _count_repeated_words(words), char_line_counts]
        )
    return pa.StructArray.from_arrays(list(counts.T), names=METRIC_COLUMNS)


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    hashes, starts = hash_ngrams(words, REPEAT_WINDOW_WORDS)
    per_text_hashes = hashes.values + mix64(hashes.owners().astype(np.uint64))
    repeat_starts = starts[pd.Series(per_text_hashes).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return words.where(is_repeated).lengths


def _count_characters_and_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
    )
