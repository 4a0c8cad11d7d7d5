"""Detection and redaction of personal data (PII) using weak supervision.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
flagged. For ambiguous cases, regex, gazetteer and context labeling functions vote on each candidate
span. Expectation-maximisation over the votes from the whole corpus estimates the reliability of
each labeling function, and the resulting soft labels train the final classifier. Texts are
processed using only built-in Spark functions and are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    concat,
    exp,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from kerbstone.llm.expressions import nested_literal, let, replace_spans, prefix_scan
from kerbstone.llm.personal_data_labelers import (
    RECOGNIZERS,
    ENTITY_TYPES,
    LABELING_FUNCTIONS,
    SPAN_FEATURES,
    find_candidate_spans,
)
from kerbstone.llm.weak_supervision import LabelModel, CandidatePatterns, SpanClassifier
from kerbstone.operators.rows import collect_bounded

NUM_VOTE_PATTERNS = len(RECOGNIZERS) * 2 ** (
    len(LABELING_FUNCTIONS) + len(SPAN_FEATURES)
)

PRIOR_LABEL_MODEL = LabelModel(
    np.array([recognizer.prior for recognizer in RECOGNIZERS]),
    np.array([labeler.on_true for labeler in LABELING_FUNCTIONS]),
    np.array([labeler.on_false for labeler in LABELING_FUNCTIONS]),
)


@dataclass(frozen=True)
class PersonalDataDetector:
    """Builds expressions that detect and redact personal data in the ``text`` column.

    A fitted detector can be applied to any corpus. Texts are scanned in full regardless of length.
    A null or empty text has no spans and is left unchanged. No other column is read, so duplicate
    rows get identical results; each one counts towards the fit. Fitting on an empty corpus leaves
    the reliabilities at ``PRIOR_LABEL_MODEL``.
    """

    reliabilities: LabelModel
    classifier: SpanClassifier
    candidates: Column
    threshold: float = 0.5

    @classmethod
    def fit(cls, documents: DataFrame, threshold: float = 0.5) -> PersonalDataDetector:
        candidates = find_candidate_spans(col("text"))
        # With a non-outer generator, Spark would infer a filter that recomputes the candidates.
        exploded = documents.select(inline_outer(candidates))
        pattern_counts = exploded.groupBy("finder", "votes", "traits").count()
        collected = collect_bounded(
            pattern_counts, NUM_VOTE_PATTERNS + 1, "vote patterns"
        )
        rows = sorted((row for row in collected if row.finder is not None), key=str)
        patterns = CandidatePatterns(
            np.array([row.finder for row in rows], int),
            np.array([row.votes for row in rows], float).reshape(
                -1, len(LABELING_FUNCTIONS)
            ),
            np.array([row.traits for row in rows], float).reshape(
                -1, len(SPAN_FEATURES)
            ),
            np.array([row["count"] for row in rows], float),
        )
        label_model = PRIOR_LABEL_MODEL.fitted(patterns)
        return cls(label_model, label_model.teach(patterns), candidates, threshold)

    def spans(self) -> Column:
        """Return the personal data spans in a text, sorted by ``start``, then ``ENTITY_TYPES``.

        Each span has ``kind``, ``start`` and ``end`` in code points, the classifier's ``score``,
        and ``certain``. Certain spans may overlap. Other spans need a score that meets the
        threshold and at least one positive vote, and are dropped if contained in another span.
        """
        scored = transform(self.candidates, self._scored)
        accepted = F.filter(
            scored, lambda span: span.certain | (span.score >= self.threshold)
        )
        return transform(
            array_sort(let(array_sort(accepted), _drop_contained_spans)),
            lambda span: struct(
                lit(list(ENTITY_TYPES))[span.rank].alias("kind"),
                *(
                    span[name].alias(name)
                    for name in ("start", "end", "score", "certain")
                ),
            ),
        )

    def redacted(self) -> Column:
        """Return the text with each span replaced by a placeholder such as ``[EMAIL]``."""
        return replace_spans(
            col("text"),
            self.spans(),
            lambda span: format_string("[%s]", upper(span.kind)),
        )

    def _scored(self, candidate: Column) -> Column:
        weights = np.column_stack(
            [self.classifier.if_no, self.classifier.if_yes]
        ).tolist()
        terms = zip_with(
            concat(candidate.votes, candidate.traits),
            nested_literal(weights, "array<array<double>>"),
            lambda feature, feature_weights: zeroifnull(
                feature_weights[feature.cast("int")]
            ),
        )
        bias = nested_literal(self.classifier.biases.tolist(), "array<double>")[
            candidate.finder
        ]
        logit = aggregate(terms, bias, lambda acc, term: acc + term)
        positive_indices = [
            i
            for i, labeler in enumerate(LABELING_FUNCTIONS)
            if labeler.on_true > labeler.on_false
        ]
        has_positive_vote = greatest(*(candidate.votes[i] for i in positive_indices))
        ranks = lit([ENTITY_TYPES.index(recognizer.kind) for recognizer in RECOGNIZERS])
        return struct(
            candidate.start.alias("start"),
            (~candidate.certain).alias("uncertain"),
            (-candidate.end).alias("shortness"),
            ranks[candidate.finder].alias("rank"),
            candidate.end.alias("end"),
            when(has_positive_vote, 1 / (1 + exp(-logit)))
            .otherwise(0.0)
            .alias("score"),
            candidate.certain.alias("certain"),
        )


def _drop_contained_spans(spans: Column) -> Column:
    """Drop uncertain spans that are contained in an earlier span."""

    def filter_contained(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda s, i: s.certain | (i == 0) | (s.end > get(running_max_end, i - 1)),
        )

    fields = ("start", "rank", "end", "score", "certain")
    return transform(
        let(prefix_scan(spans["end"], greatest), filter_contained),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )
