"""Scan texts for credentials, using a random forest to filter out false positives.

A high-recall regex finds candidate secrets. Most are harmless: checksums, identifiers, placeholders
and long words. Label a sample of the findings and train a ``SecretForest`` to classify the rest.
Features and trees are evaluated with built-in Spark functions, and the scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    sqrt,
    struct,
    transform,
    when,
)

from kerbstone.llm.expressions import (
    build_alternation_pattern,
    nested_literal,
    let,
    find_match_spans,
    replace_spans,
)
from kerbstone.llm.frames import sample_by_hash
from kerbstone.session import checkpoint

_KEY_LABEL_PATTERN = "[A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_SECRET_PATTERNS = (
    # A complete multi-line PEM or ASCII-armoured private key.
    rf"-----BEGIN {_KEY_LABEL_PATTERN}(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL_PATTERN}",
    # A JSON Web Token (JWT) with all three segments.
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    # A password of any length in a URL.
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)",
    # Any other assigned value of eight or more characters.
    r"""(?=[^\s"',;]{8})(?<=[:=]>?[ \t]{0,16}["']?)(?!//|[=>]|[\w+]++://[^\s:/@]*+:[^\s/@]++@)"""
    r"""[^\s"',;]++""",
    # Any token of twenty or more characters.
    r"[\w+/-]{20,}+={0,2}",
)
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{'|'.join(_SECRET_PATTERNS)})"
PLACEHOLDER = "[SECRET]"

# Words that are common in identifiers and placeholders.
DICTIONARY = """
    abstract access account add admin and api app application array auth base buffer build cache
    call change check class client code config connection content context controller count create
    current data date default delete demo dummy element enter error event example factory field file
    filter for format from function get handler here http id index info input insert instance
    interface item key line list load local login manager me message method model module my name new
    node null number object of option output page param password path placeholder private process
    property provider public query read replace request resource response result sample secret
    server service session set setting size source start state status string system table test text
    the this time to token type update url user util value version view with write your
""".split()

FINDING_COLUMNS = ("value", "before", "after", "path")
_NODES_DDL = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


def find_candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Find candidate secrets in ``text``; ``path`` names the column with each document's path.

    Returns ``doc_id``, ``path``, ``start`` and ``end`` in code points, the ``value``, and the
    context ``before`` and ``after`` it. Texts are searched in full; null and empty texts have no
    candidates. Ids and paths may be null, duplicate rows produce duplicate findings, and other
    columns are ignored. Empty input returns no rows.
    """
    path_col = _path(path).alias("path")
    # A non-outer generator would make Spark infer a filter that runs the regex a second time.
    matches = inline_outer(find_match_spans(col("text"), CANDIDATE_PATTERN))
    return documents.select("doc_id", path_col, matches).where(isnotnull("value"))


@dataclass(frozen=True)
class SecretForest:
    """Random forest over length, character transition, dictionary coverage and context features."""

    dictionary: Sequence[str]
    # Words from paths and surrounding text that are used as binary features.
    terms: Sequence[str]
    roots: Sequence[int]
    nodes: Sequence[dict]
    depth: int

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        *,
        max_findings: int = 20_000,
        trees: int = 25,
        depth: int = 8,
        max_terms: int = 48,
        dictionary: Sequence[str] = tuple(DICTIONARY),
    ) -> SecretForest:
        """Fit on at most ``max_findings`` distinct ``find_candidates`` rows labelled ``is_secret``.

        Unlabelled rows are skipped. Unless both classes are present, training is skipped and the
        forest classifies every candidate as a secret.
        """
        label = col("is_secret").cast("double").alias("label")
        labelled = findings.select(*FINDING_COLUMNS, label)
        examples = checkpoint(
            sample_by_hash(labelled.dropna(subset="label"), max_findings)
        )
        positive_rate = examples.agg(avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return cls(dictionary, [], [0], [_make_leaf(0, 1.0)], 1)

        terms = _select_discriminative_terms(examples, positive_rate, max_terms)
        # Bagging depends on row order, so sort the bounded sample to make training deterministic.
        ordered = examples.repartition(1).sortWithinPartitions(*examples.columns)
        features = array_to_vector(
            _extract_features(_finding_struct(), dictionary, terms)
        ).alias("features")
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
        ).fit(checkpoint(ordered.select(features, "label")))
        return cls(dictionary, terms, *_parse_forest(forest.toDebugString), depth)

    def score(self, finding: Column) -> Column:
        """Return the fraction of trees that classify a ``FINDING_COLUMNS`` struct as a secret."""
        nodes = nested_literal(self.nodes, _NODES_DDL)

        def count_votes(features: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                is_low = features[node.feature] <= node.threshold
                return nodes[when(is_low, node.low).otherwise(node.high)]

            levels = sequence(lit(1), lit(self.depth))
            return aggregate(
                nested_literal(self.roots, "array<int>"),
                lit(0.0),
                lambda votes, root: votes
                + aggregate(levels, nodes[root], descend).vote,
            )

        return let(
            _extract_features(finding, self.dictionary, self.terms), count_votes
        ) / len(self.roots)


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return every candidate with its ``score`` and an ``is_secret`` flag (score >= ``threshold``).

    To avoid leaking secrets, the report includes only each value's first characters, as ``hint``,
    and its ``sha256``. Nulls, duplicates and empty input are handled as in ``find_candidates``.
    """
    scored = find_candidates(documents, path).select(
        "doc_id",
        "path",
        "start",
        "end",
        expr("left(value, least(4, length(value) div 5))").alias("hint"),
        sha2("value", 256).alias("sha256"),
        forest.score(_finding_struct()).alias("score"),
    )
    return scored.withColumn("is_secret", scored.score >= threshold)


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` that ``scan_secrets`` would flag with ``PLACEHOLDER``.

    All rows and all other columns are preserved. Null and empty texts are unchanged.
    """

    def is_secret(match: Column) -> Column:
        return forest.score(match.withField("path", _path(path))) >= threshold

    text = col("text")
    secrets = F.filter(find_match_spans(text, CANDIDATE_PATTERN), is_secret)
    return documents.withColumn(
        "text", replace_spans(text, secrets, lambda _: lit(PLACEHOLDER))
    )


def _path(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def _finding_struct() -> Column:
    return struct(*FINDING_COLUMNS)


def _extract_features(
    finding: Column, dictionary: Sequence[str], terms: Sequence[str]
) -> Column:
    length = F.length(finding.value)

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(finding.value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(finding.value, lit(pattern)) / length

    value_features = array(
        length.cast("double"),
        # Transition rates: between character classes, between letters and digits, from vowel to
        # consonant, and between repeated characters.
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        match_rate(r"(.)(?=\1)"),
        match_coverage("[A-Z]"),
        match_coverage("[0-9]"),
        match_coverage("[^A-Za-z0-9]"),
        match_coverage(f"(?i){build_alternation_pattern(dictionary)}"),
    )
    vocabulary = nested_literal(terms, "array<string>")
    context_features = let(
        _extract_context_terms(finding),
        lambda context: transform(
            vocabulary, lambda term: array_contains(context, term).cast("double")
        ),
    )
    return concat(value_features, context_features)


def _extract_context_terms(finding: Column) -> Column:
    """Extract a finding's path words, two preceding words and next word, prefixed by field name."""

    def tokenize(column: str) -> Column:
        text = coalesce(finding[column], lit(""))
        words = regexp_extract_all(text, lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+"), 0)
        return transform(words, lambda word: concat(lit(f"{column}:"), lower(word)))

    adjacent_terms = F.slice(reverse(tokenize("before")), 1, 2), F.slice(
        tokenize("after"), 1, 1
    )
    return array_distinct(concat(tokenize("path"), *adjacent_terms))


def _select_discriminative_terms(
    examples: DataFrame, positive_rate: float, limit: int
) -> list[str]:
    """Return the terms whose rate of secrets deviates most significantly from ``positive_rate``."""
    residual = F.sum("label") - positive_rate * count("*")
    ranked = (
        examples.select(
            "label", explode(_extract_context_terms(_finding_struct())).alias("term")
        )
        .groupBy("term")
        .agg((F.abs(residual) / sqrt(count("*"))).alias("significance"))
        .orderBy(desc("significance"), "term")
    )
    return [row.term for row in ranked.take(limit)]


def _parse_forest(debug_string: str) -> tuple[list[int], list[dict]]:
    """Parse a forest's pre-order ``toDebugString`` output into root indices and nodes."""
    roots, nodes, stack = [], [], []
    for line in map(str.strip, debug_string.splitlines()):
        if line.startswith("Tree "):
            roots.append(len(nodes))
        elif split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
            node = {
                "feature": int(split[1]),
                "threshold": float(split[2]),
                "low": len(nodes) + 1,
            }
            nodes.append(node)
            stack.append(node)
        elif line.startswith("Else "):
            stack.pop()["high"] = len(nodes)
        elif line.startswith("Predict: "):
            nodes.append(_make_leaf(len(nodes), float(line.removeprefix("Predict: "))))
    return roots, nodes


def _make_leaf(node_id: int, vote: float) -> dict:
    """Create a leaf that points to itself, so every tree can be traversed to the same depth."""
    return {
        "feature": 0,
        "threshold": 0.0,
        "low": node_id,
        "high": node_id,
        "vote": vote,
    }
