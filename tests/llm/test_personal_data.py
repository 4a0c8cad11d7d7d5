import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from kerbstone.llm.personal_data import PersonalDataDetector
from kerbstone.llm.queries import personal_data_report
from kerbstone.llm.weak_supervision import LabelModel, CandidatePatterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

# All names, numbers and addresses below are synthetic test data.
REDACTIONS = {
    "😀 mail jo.doe@mail.example.com, or 10.0.0.7.": "😀 mail [EMAIL], or [IP].",
    "\ufeffpay 4111 1111 1111 1111\ufeff now": "\ufeffpay [CARD]\ufeff now",
    "at +1 (555) 010-4477 or (555) 010-9921": "at [PHONE] or [PHONE]",
    "10.0.0.3 4111111111111111": "[IP] [CARD]",
    "root@10.0.0.1 only": "[EMAIL] only",
    "Dear Mary Smith, you were born on 1984-03-09": "Dear [NAME], you were born on [BIRTHDATE]",
    "SSN: 219-09-9999, IBAN DE89 3704 0044 0532 0130 00": "SSN: [SSN], IBAN [IBAN]",
    "lives at 12 Maple Street": "lives at [ADDRESS]",
    "write to jo [at] example [dot] org": "write to [EMAIL]",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Licensed under the Apache License, Version 2.0.",
    "the General Public License was released 2007-06-29",
    "order 4111111111111112 and part 000-12-3456",
    "a trip to New Zealand",
    generate_text(1),
]


def is_card_number(digits):
    luhn_terms = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def find_rule_based_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": ("[0-9]([ -]?[0-9])+", lambda v: is_card_number(extract_digits(v))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    matches = [
        (match.start(), priority, f"{pii_type}:{match.start()}:{match.end()}")
        for priority, (pii_type, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_rule_based_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0123456789..  --++(@é😀_",
        "a.b",
        "x@y.z",
        "4111111111111111",
        "1.2.",
        "0000",
        "256.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        None,
        "",
        *REDACTIONS,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é a@b.c " * 5_000,
    ]
    create_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    report = personal_data_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))
    rows = report.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_rule_based_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in spans
            )


@pytest.mark.parametrize("fitted_rows", [0, 1000])
def test_redacts_pii_and_preserves_other_text(spark, fitted_rows):
    documents = add_conflicting_columns(
        create_df(spark, [(None, text) for text in [*REDACTIONS, *NON_PII_TEXTS] * 2])
    )
    detector = PersonalDataDetector.fit(documents.limit(fitted_rows))
    redacted = dict(documents.select("text", detector.redacted()).collect())
    assert redacted == REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_label_model_recovers_rates_without_labels_and_classifier_uses_extra_feature():
    tpr = np.array([0.9, 0.8, 0.7, 0.5, 0.9])
    fpr = np.array([0.1, 0.05, 0.2, 0.5, 0.1])
    signals = np.array(list(product([0.0, 1.0], repeat=5)))
    pos_likelihood, neg_likelihood = (
        np.where(signals, p, 1 - p).prod(axis=1) for p in (tpr, fpr)
    )
    groups = np.zeros(len(signals), int)
    patterns = CandidatePatterns(
        groups,
        signals[:, :4],
        signals[:, 4:],
        1e5 * (0.3 * pos_likelihood + 0.7 * neg_likelihood),
    )

    model = LabelModel(np.array([0.5]), np.full(4, 0.7), np.full(4, 0.2)).fitted(
        patterns
    )
    assert model.on_true == pytest.approx(tpr[:4], abs=0.06)
    assert model.on_false == pytest.approx(fpr[:4], abs=0.06)
    assert model.priors == pytest.approx([0.3], abs=0.05)

    classifier = model.teach(patterns)
    assert classifier.if_yes[4] > classifier.if_no[4]
    predictions = classifier.probabilities(groups, signals) >= 0.5
    assert (
        0.3 * pos_likelihood[predictions].sum()
        + 0.7 * neg_likelihood[~predictions].sum()
        > 0.93
    )
