"""Resample a corpus to target domain weights using probabilistic domain membership.

A naive Bayes classifier, trained on a labelled table, assigns each document a posterior over the
domains. Projected gradient descent then fits a sampling rate per document so that each domain's
expected token count meets its target. Everything runs as DataFrame operations; only one value per
domain per step is collected to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kerbstone.llm.expressions import nested_literal, let
from kerbstone.llm.frames import unique_column_name
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import collect_bounded
from kerbstone.session import checkpoint

WORD_BUCKETS = 2**15
# Documents with more copies than this are spread across tasks in chunks of this size.
COPIES_PER_CHUNK = 4096

# Interpolation weight of the global word distribution in each domain's word distribution.
SMOOTHING = 0.1
UNKNOWN_DOMAIN = "unknown"
STEPS_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class MixtureSpec:
    """Target size and domain weights of the resampled corpus.

    Domains missing from ``weights`` keep their current token share, and the listed domains split
    the remainder by weight. A listed domain with no tokens is skipped with a warning.
    """

    weights: Mapping[str, float]
    # Token count of the mixture, as a multiple of the corpus token count.
    size: float = 1.0
    # Optional sampling rate cap. All targets are scaled down together until the rarest domain fits.
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.size, self.max_rate) <= 0 or any(
            w < 0 for w in self.weights.values()
        ):
            raise ValueError(
                "size and max_rate must be positive, and weights not negative"
            )

    def targets(self, token_counts: Mapping[str, float]) -> list[float]:
        """Return the target token count for each domain, given the current ``token_counts``."""
        active_weights = {
            name: w for name, w in self.weights.items() if token_counts.get(name)
        }
        tokens_per_weight = sum(token_counts[name] for name in active_weights) / (
            sum(active_weights.values()) or 1
        )
        shares = {
            **token_counts,
            **{
                name: weight * tokens_per_weight
                for name, weight in active_weights.items()
            },
        }
        size_limits = [
            self.max_rate * token_counts[name] / share
            for name, share in shares.items()
            if share
        ]
        return [min([self.size, *size_limits]) * tokens for tokens in shares.values()]


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    # One row per word ``bucket``, with its ``log_odds`` in each domain relative to all domains.
    evidence: DataFrame

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_examples: int = 10_000
    ) -> DomainClassifier:
        """Fit on at most ``max_examples`` distinct rows of ``text`` and ``domain``.

        The sample is stratified with an equal quota per domain, however rare, so up to
        ``max_examples`` domains are supported. Priors are computed from all rows. Rows with nulls
        are skipped. If there are no examples, the only domain is ``UNKNOWN_DOMAIN``.
        """
        valid_df = labelled_df.select("text", col("domain").cast("string")).dropna()
        domain_sizes, examples_df = _sample_per_domain(valid_df, max_examples)
        domain_sizes = domain_sizes or {UNKNOWN_DOMAIN: 1}

        counts_df = checkpoint(
            examples_df.select("domain", explode(_split_words()).alias("word"))
            .where("word <> ''")
            .groupBy(_bucket().alias("bucket"), "domain")
            .agg(F.count("*").alias("n"))
        )
        word_totals = dict(counts_df.groupBy("domain").sum("n").collect())
        domains = [
            {"name": name, "words": word_totals.get(name, 1)} for name in domain_sizes
        ]

        def log_odds(domain: Column) -> Column:
            domain_prob = (
                zeroifnull(try_element_at("by_domain", domain["name"])) / domain.words
            )
            global_prob = col("n") / max(sum(word_totals.values()), 1)
            return log(SMOOTHING + (1 - SMOOTHING) * domain_prob / global_prob).cast(
                "float"
            )

        domains_array = nested_literal(
            domains, "array<struct<name: string, words: long>>"
        )
        counts_by_domain = map_from_entries(collect_list(struct("domain", "n")))
        log_odds_df = (
            counts_df.groupBy("bucket")
            .agg(counts_by_domain.alias("by_domain"), F.sum("n").alias("n"))
            .select("bucket", transform(domains_array, log_odds).alias("log_odds"))
        )
        return cls(
            list(domain_sizes),
            [math.log(size) for size in domain_sizes.values()],
            broadcast_if_small(log_odds_df),
        )

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` per ``doc_id`` and ``text_hash``.

        ``n_tokens`` is the number of whitespace-delimited words per row. Words are not independent,
        so the summed log odds are divided by the square root of the token count. This keeps the
        posteriors soft for short and mixed-domain texts.
        """
        log_odds_sums = [
            zeroifnull(F.sum(col("log_odds")[d])) for d in range(len(self.domains))
        ]
        scores_df = (
            documents.select("doc_id", _text_hash().alias("text_hash"), "text")
            .select(
                "doc_id", "text_hash", posexplode(_split_words()).alias("place", "word")
            )
            .join(self.evidence, _bucket() == col("bucket"), "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                count_if(col("place") == 0).alias("n_rows"),
                count_if(col("word") != "").alias("words"),
                array(*log_odds_sums).alias("evidence"),
            )
            .withColumn("n_tokens", expr("words div n_rows"))
        )
        scale = scores_df.n_rows * sqrt(greatest("n_tokens", lit(1)))
        logits = zip_with(
            "evidence", lit(self.log_priors), lambda score, prior: prior + score / scale
        )
        posteriors = let(logits, _softmax).alias("posteriors")
        return scores_df.select("doc_id", "text_hash", "n_rows", "n_tokens", posteriors)


def plan_mixture(
    documents: DataFrame, classifier: DomainClassifier, mixture: MixtureSpec
) -> DataFrame:
    """Fit a sampling ``rate`` for each document and stochastically round it to ``copies``.

    The result has one row per distinct ``doc_id`` and ``text``, with the columns of ``classify``
    and the most likely ``domain``; ``posteriors`` is a map keyed by domain. Rates are initialised
    uniformly and minimise the squared errors against the targets, each divided by the domain's
    current token count. Infeasible targets are approximated, and a warning reports the achieved and
    target token counts.

    Null ids are treated like any other id. Duplicate rows are all counted and share the same rate
    and number of copies. Null or blank texts have no tokens, and their posteriors equal the priors.
    Ties between domains are broken by name. Long texts are not truncated, and empty input produces
    empty output. Other columns are ignored.
    """
    classified_df = checkpoint(classifier.classify(documents))
    rates_df = fit_rates(classified_df, classifier.domains, mixture)
    uniform_draw = (
        pmod(xxhash64(lit(mixture.seed), "doc_id", "text_hash"), lit(2**32)) / 2**32
    )
    domain_names = lit(list(classifier.domains))
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    return rates_df.withColumns(
        {
            "posteriors": map_from_arrays(domain_names, "posteriors"),
            "domain": element_at(domain_names, argmax_position),
            "copies": floor(col("rate") + uniform_draw),
        }
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row of ``documents`` according to ``plan``, preserving all columns."""
    change_col = unique_column_name(documents, "change")
    copy_col = unique_column_name(documents, "copy")
    plan_struct = struct("doc_id", "text_hash", "copies").alias(change_col)
    changes_df = broadcast_if_small(plan.where("copies <> 1").select(plan_struct))
    plan_entry = col(change_col)
    join_condition = col("doc_id").eqNullSafe(plan_entry.doc_id) & (
        _text_hash() == plan_entry.text_hash
    )
    copies = coalesce(plan_entry.copies, lit(1))

    def replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
        dummy_array = array_repeat(
            lit(0), least(n_copies, lit(COPIES_PER_CHUNK)).cast("int")
        )
        return df.withColumn(copy_col, explode(dummy_array)).drop(change_col, copy_col)

    first_chunks_df = replicate_rows(
        documents.join(changes_df, join_condition, "left"), copies
    )
    overflow_df = changes_df.where(copies > COPIES_PER_CHUNK)
    if overflow_df.isEmpty():
        return first_chunks_df
    chunk_offset = explode(
        sequence(lit(COPIES_PER_CHUNK), copies - 1, lit(COPIES_PER_CHUNK))
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = (
        documents.join(overflow_df, join_condition)
        .withColumn(copy_col, chunk_offset)
        .repartition(n_partitions, change_col, copy_col)
    )
    return first_chunks_df.union(replicate_rows(chunks_df, copies - col(copy_col)))


def fit_rates(
    classified_df: DataFrame, domains: Sequence[str], mixture: MixtureSpec
) -> DataFrame:
    """Add a sampling ``rate`` to rows with ``n_rows``, ``n_tokens`` and a ``posteriors`` array.

    Uses projected gradient descent with Nesterov momentum. Dividing each residual by the domain's
    current token count makes 1 a safe step size. Each step is a single aggregation that does not
    shuffle the rows: every row computes its rate by replaying the gradients since the last
    checkpoint.
    """

    def sum_expected_tokens(df: DataFrame, rate: Column) -> list[float]:
        expected = rate * col("n_rows") * col("n_tokens")
        sums = [
            zeroifnull(F.sum(expected * col("posteriors")[d]))
            for d in range(len(domains))
        ]
        return list(df.agg(*sums).first())

    def replay_steps(df: DataFrame, steps: list[dict]) -> DataFrame:
        def apply_step(state: Column, step: Column) -> Column:
            terms = zip_with(
                "posteriors", step.gradient, lambda prob, residual: prob * residual
            )
            rate_gradient = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
            updated = (
                state.rate + step.momentum * (state.rate - state.before) - rate_gradient
            )
            projected = least(greatest(updated, lit(0.0)), lit(mixture.max_rate))
            return _momentum_state(projected, state.rate)

        history = nested_literal(
            steps, "array<struct<momentum: double, gradient: array<double>>>"
        )
        return df.withColumn("state", aggregate(history, col("state"), apply_step))

    token_counts = sum_expected_tokens(classified_df, lit(1.0))
    tokens_by_domain = dict(zip(domains, token_counts))
    targets = mixture.targets(tokens_by_domain)
    if missing_domains := [
        name
        for name, w in mixture.weights.items()
        if w and not tokens_by_domain.get(name)
    ]:
        warnings.warn(
            f"the corpus has no tokens for {', '.join(missing_domains)}", stacklevel=2
        )
    abs_tolerance = mixture.tolerance * sum(targets)

    initial_rate = float(min(mixture.size, mixture.max_rate))
    state_df, steps = (
        classified_df.withColumn(
            "state", _momentum_state(lit(initial_rate), lit(initial_rate))
        ),
        [],
    )
    totals = prev_totals = [initial_rate * count for count in token_counts]
    for step in range(mixture.max_steps):
        stalled = step > 0 and math.dist(totals, prev_totals) <= abs_tolerance / 100
        if stalled or math.dist(totals, targets) <= abs_tolerance:
            break
        if len(steps) == STEPS_PER_CHECKPOINT:
            state_df, steps = checkpoint(replay_steps(state_df, steps)), []
        momentum = step / (step + 3) if step > 2 else 0.0
        gradient = [
            (total + momentum * (total - prev_total) - target) / (count or 1)
            for total, prev_total, target, count in zip(
                totals, prev_totals, targets, token_counts
            )
        ]
        steps.append({"momentum": momentum, "gradient": gradient})
        totals, prev_totals = (
            sum_expected_tokens(replay_steps(state_df, steps), col("state.rate")),
            totals,
        )
    if math.dist(totals, targets) > abs_tolerance:
        report = ", ".join(map("{} {:.0f} of {:.0f}".format, domains, totals, targets))
        warnings.warn(f"the mix misses its targets, in tokens: {report}", stacklevel=2)
    return replay_steps(state_df, steps).select(*classified_df.columns, "state.rate")


def _sample_per_domain(df: DataFrame, limit: int) -> tuple[dict[str, int], DataFrame]:
    """Return row counts per ``domain`` and a stratified sample of ``limit`` lowest-hash texts."""
    df = df.withColumn("luck", pmod(xxhash64("text"), lit(2**52)) / 2**52)
    stats_df = df.groupBy("domain").agg(
        F.count("*").alias("n"), F.min("luck").alias("least")
    )
    domains_df = broadcast_if_small(stats_df)
    domain_sizes = dict(
        sorted(collect_bounded(domains_df.select("domain", "n"), limit, "domains"))
    )
    quota = limit // max(len(domain_sizes), 1)
    rank = row_number().over(Window.partitionBy("domain").orderBy("luck"))
    candidates_df = df.join(domains_df, "domain").where(
        f"luck <= least + {2 * quota} / n"
    )
    candidates_df = checkpoint(
        candidates_df.select("domain", "luck", "text").distinct()
    )
    sample_keys_df = candidates_df.select("domain", "luck", rank.alias("rank")).where(
        col("rank") <= quota
    )
    return domain_sizes, candidates_df.join(
        broadcast(sample_keys_df), ["domain", "luck"], "left_semi"
    )


def _momentum_state(rate: Column, prev_rate: Column) -> Column:
    return struct(rate.alias("rate"), prev_rate.alias("before"))


def _softmax(logits: Column) -> Column:
    def normalise(exps: Column) -> Column:
        total = aggregate(exps, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exps, lambda x: x / denominator)
        )

    exps = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return let(exps, normalise)


def _split_words() -> Column:
    """Split ``text`` on whitespace into an array that is never empty.

    Leading or trailing whitespace produces an empty string element.
    """
    return split(coalesce("text", lit("")), r"\s+")


def _bucket() -> Column:
    return when(col("word") != "", pmod(xxhash64("word"), lit(WORD_BUCKETS)))


def _text_hash() -> Column:
    return xxhash64("text")
