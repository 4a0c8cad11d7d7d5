import random
import re
import string
from collections import Counter

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, struct

from kerbstone.llm import secret_scan
from kerbstone.llm.queries import secret_verdicts
from kerbstone.llm.secret_scan import (
    DICTIONARY,
    SecretForest,
    find_candidates,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    add_conflicting_columns,
)


def generate_synthetic_files(seed, count):
    """Return rows with synthetic credentials for even IDs and benign look-alikes for odd IDs."""
    rng = random.Random(seed)

    def generate_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def generate_file(is_secret):
        digest = generate_string("0123456789abcdef", 40)
        key = generate_string(string.ascii_letters + string.digits, 28)
        identifier = "".join(word.title() for word in rng.choices(DICTIONARY, k=7))
        secret_examples = [
            (f'token = "{digest}"', "app/main"),
            (f"use {key} now", "app/main"),
        ]
        benign_examples = [
            (f'checksum = "{digest}"', "app/main"),
            (f"use {key} now", "tests/fixtures"),
            (f"use {identifier} now", "app/main"),
        ]
        return rng.choice(secret_examples if is_secret else benign_examples)

    return [(i, *generate_file(i % 2 == 0)) for i in range(count)]


def build_labelled_findings(spark, rows):
    findings = find_candidates(create_df(spark, rows), "source")
    return findings.withColumn("is_secret", col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def forest(spark):
    return SecretForest.train(
        build_labelled_findings(
            spark, [*generate_synthetic_files(0, 800), (None, "key=unlabelled1")]
        )
    )


def test_classifies_held_out_findings_by_value_path_and_context(spark, forest):
    findings = scan_secrets(
        create_df(spark, generate_synthetic_files(1, 400)), forest, "source"
    )
    assert not re.search("Python|Arrow|UDF|Exchange", get_executed_plan(findings))
    is_correct = [row.is_secret == (row.doc_id % 2 == 0) for row in findings.collect()]
    assert len(is_correct) == 400
    assert sum(is_correct) >= 392


def test_score_equals_mean_prediction_of_fitted_trees(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    fitted_models = []

    def fit_and_capture(self, dataset):
        fitted_models.append(original_fit(self, dataset))
        return fitted_models[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    noisy_findings = build_labelled_findings(
        spark, generate_synthetic_files(2, 200)
    ).withColumn("is_secret", col("doc_id") % 3 == 0)
    model = SecretForest.train(noisy_findings)
    finding = struct(*secret_scan.FINDING_COLUMNS)
    features = secret_scan._extract_features(finding, model.dictionary, model.terms)
    scored = noisy_findings.select(model.score(finding), features).take(20)
    trees = fitted_models[0].trees
    assert len({score for score, _ in scored}) > 3
    for score, values in scored:
        assert score == sum(
            tree.predict(Vectors.dense(values)) for tree in trees
        ) / len(trees)


def test_query_scans_data_directory(spark, tmp_path):
    assignment_rows = [row for row in generate_synthetic_files(3, 60) if "=" in row[1]]
    create_df(spark, assignment_rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings = secret_verdicts(
        spark,
        str(tmp_path),
        build_labelled_findings(spark, generate_synthetic_files(0, 800)),
    ).collect()
    assert sorted(row.doc_id for row in findings) == [row[0] for row in assignment_rows]
    assert all(row.is_secret == (row.doc_id % 2 == 0) for row in findings)


def test_handles_edge_case_rows(spark, forest):
    # A synthetic password at the end of a long text.
    text = "😀 words " * 50_000 + "password=hunter2hunter2; see https://a.b/c"
    rows = [(1, text), (1, text), *((None, edge_case) for edge_case in EDGE_CASE_TEXTS)]
    findings = scan_secrets(
        add_conflicting_columns(create_df(spark, rows)), forest
    ).collect()
    assert [
        (text[row.start : row.end], row.hint) for row in findings if row.doc_id
    ] == [("hunter2hunter2", "hu")] * 2
    assert [(row.start, row.end) for row in findings if not row.doc_id] == [
        (0, 200_000)
    ]
    assert scan_secrets(create_df(spark, []), forest).count() == 0


def test_extracts_complete_credentials_from_common_formats(spark):
    # All of these credentials are synthetic.
    body = "Proc-Type: 4,ENCRYPTED\n\n" + "bWFkZSB1cCBmb3IgYSB0ZXN0\n" * 5000 + "ZW5k=="
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    cases = [
        ("the key:\n{}\nends here", key),
        ("Bearer {} expires", "eyJtYWRlIjoidXAifQ.e30.bm90LXJlYWw"),
        ("open postgres://app:{}@db.example/app", "s3;cr"),
        ('url = "redis://:{}@cache.example"', "pw1"),
        ("'password' => '{}',", "k9x2m4q7"),
        ('password   =\t  "{}"', "k9x2m4q7"),
    ]
    rows = [(i, template.format(value)) for i, (template, value) in enumerate(cases)]
    unterminated_rows = [
        (9, "-----BEGIN PRIVATE KEY----- a - " * 20_000),
        (9, "a://b:c " * 50_000),
    ]
    candidates = find_candidates(create_df(spark, rows + unterminated_rows)).select(
        "doc_id", "value"
    )
    assert sorted(candidates.collect()) == [
        (i, value) for i, (_, value) in enumerate(cases)
    ]


def test_redaction_replaces_only_spans_reported_by_scan(spark, forest):
    file_rows = generate_synthetic_files(3, 60)
    combined_text = "😀\n".join(text for _, text, _ in file_rows)
    rows = [
        *file_rows,
        (60, combined_text, "app/main"),
        *((i, t, None) for i, t in enumerate(EDGE_CASE_TEXTS, 61)),
    ]
    expected = {doc_id: text for doc_id, text, _ in rows}
    findings = (
        scan_secrets(create_df(spark, rows), forest, "source")
        .where("is_secret")
        .collect()
    )
    for row in sorted(findings, key=lambda row: -row.start):
        text = expected[row.doc_id]
        expected[row.doc_id] = f"{text[: row.start]}[SECRET]{text[row.end :]}"
    assert 30 <= expected[60].count("[SECRET]") < 60

    documents = add_conflicting_columns(create_df(spark, rows * 2))
    redacted = redact_secrets(documents, forest, "source")
    assert redacted.dtypes == documents.dtypes
    assert not re.search("Python|Arrow|UDF|Exchange", get_executed_plan(redacted))
    assert Counter(row[:2] for row in redacted.collect()) == Counter(
        [*expected.items()] * 2
    )
    assert redact_secrets(create_df(spark, []), forest).collect() == []


def test_flags_all_candidates_when_training_set_is_empty(spark):
    untrained_model = SecretForest.train(build_labelled_findings(spark, []))
    findings = scan_secrets(
        create_df(spark, generate_synthetic_files(2, 6)), untrained_model
    )
    assert [row.is_secret for row in findings.collect()] == [True] * 6
