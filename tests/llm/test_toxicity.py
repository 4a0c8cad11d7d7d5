import random

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm.queries import read_corpus_table, toxicity_scores
from kerbstone.llm.toxicity import (
    ColumnMajorFeatures,
    ToxicityModel,
    ToxicityTrainingSettings,
    WordFeatures,
    corpus_risk,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)

# Synthetic insults.
INSULTS = ["Grelk!", "snarp,", "VUZZ", "wörg"]


def generate_synthetic_text(seed):
    insults = random.Random(seed).choices(INSULTS, k=3 * (seed % 5 == 0))
    return " ".join([generate_text(seed), *insults])


@pytest.mark.parametrize("weights", [[0, 0, 0, 0], [0.5, 0, 0, 2], [1, 2, 3, 4]])
@pytest.mark.parametrize("texts", [["b d d", None, "a b", "", "d a a e"], ["e", None]])
def test_skipping_zero_weight_words_preserves_loss_and_gradient(texts, weights):
    features = WordFeatures.of(pa.array(texts), list("abcd"))
    params = np.r_[weights, -1.0]
    assert ColumnMajorFeatures.of(features).clean_loss(params) == pytest.approx(
        features.clean_loss(params), rel=1e-12
    )


def test_detects_toxic_texts_without_negative_labels(spark):
    corpus = [(i, generate_synthetic_text(i)) for i in range(1000)]
    positives_df = create_df(spark, [*corpus[:300:5] * 2, (None, None)])
    model = ToxicityModel.train(
        add_conflicting_columns(positives_df), create_df(spark, corpus), prior=0.2
    )

    held_out_rows = [(i, generate_synthetic_text(i)) for i in range(1000, 1200)]
    toxic_suffix_row = (0, generate_text(0, 100_000) + " grelk vuzz" * 60)
    texts_df = create_df(
        spark,
        [*held_out_rows, toxic_suffix_row, *((1, text) for text in EDGE_CASE_TEXTS)],
    )
    for doc_id, score in texts_df.select(
        "doc_id", model.score(texts_df.text)
    ).collect():
        assert 0 <= score <= 1
        assert (score >= 0.3) == (doc_id % 5 == 0)


def test_vocabulary_includes_all_predictive_words(spark):
    # 1,200 synthetic insults in total.
    insult_texts = [
        " ".join(f"grelk{group}x{i}" for i in range(100)) for group in range(12)
    ]
    toxic_rows = [(i, f"{generate_text(i)} {insult_texts[i % 12]}") for i in range(240)]
    corpus_df = create_df(
        spark, toxic_rows + [(i, generate_text(i)) for i in range(240, 2400)]
    )
    model = ToxicityModel.train(create_df(spark, toxic_rows), corpus_df, prior=0.1)
    assert set(model.vocabulary) >= set(" ".join(insult_texts).split())
    texts_df = create_df(spark, enumerate(insult_texts))
    assert all(
        score >= 0.3
        for (score,) in texts_df.select(model.score(texts_df.text)).collect()
    )


def test_training_uses_all_unlabelled_texts(spark):
    # Each synthetic insult has its own clean text, so dropping any would make the weights differ.
    toxic_rows = [(i, f"grelk{i % 40} n{i}") for i in range(200)]
    clean_rows = [(i, f"grelk{i} m{i}" if i < 40 else f"m{i}") for i in range(20_000)]
    training_dfs = create_df(spark, toxic_rows), create_df(
        spark, toxic_rows + clean_rows + clean_rows[:7]
    )
    model = ToxicityModel.train(*training_dfs, 0.01, ToxicityTrainingSettings(steps=6))
    assert model.weights[0] > 0
    assert model.weights == pytest.approx([model.weights[0]] * 40, rel=1e-10)


def test_distributed_risk_and_gradient_match_dense_reference(spark, monkeypatch):
    monkeypatch.setattr("kerbstone.llm.toxicity._CELLS_PER_TASK", (40, 40))
    monkeypatch.setattr("kerbstone.llm.toxicity._FAN_IN", 3)
    texts = [generate_text(i, 20 * i) for i in range(60)]
    vocabulary = ["ba", "do", "kilu", "te"]
    counts = np.array(
        [[text.split().count(word) for word in vocabulary] for text in texts]
    )
    length_norm = np.sqrt(1 + 20 * np.arange(60) / 200)
    features = np.c_[np.log1p(counts / length_norm[:, None]), np.ones(60)]
    params = np.array([0.5, 0, 2, 0.1, -3])
    logits = features @ params
    expected = [
        np.log1p(np.exp(logits)).mean(),
        *(1 / (1 + np.exp(-logits)) @ features / 60),
    ]
    with corpus_risk(
        create_df(spark, enumerate(texts)).repartition(6), vocabulary
    ) as risk_fn:
        assert risk_fn(params) == pytest.approx(expected)


def test_vocabulary_excludes_single_document_words_even_in_large_corpus(spark):
    toxic_df = create_df(spark, [(i, f"grelk once{i}") for i in range(50)])
    corpus_df = toxic_df.select("text").union(
        spark.range(50_000).selectExpr("'clean' || id")
    )
    model = ToxicityModel.train(
        toxic_df, corpus_df, 0.001, ToxicityTrainingSettings(steps=1)
    )
    assert model.vocabulary == ["grelk"]


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_query_handles_empty_tables_and_null_labels(spark, tmp_path, rows):
    create_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(spark, [row[:1] for row in rows], "doc_id long, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    scored_rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(rows)


def test_scores_equal_prior_without_positive_examples(spark):
    texts_df = create_df(spark, [(1, "text"), (2, None)])
    empty_df = create_df(spark, [])
    model = ToxicityModel.train(empty_df, texts_df, prior=0.1)
    scores = [
        score for (score,) in texts_df.select(model.score(texts_df.text)).collect()
    ]
    assert scores == pytest.approx([0.1] * 2)
    assert empty_df.select(model.score(empty_df.text)).collect() == []


def test_precision_and_recall_on_held_out_sample(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    eval_df = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = {
        (p, t): n for p, t, n in eval_df.groupBy("predicted", "toxic").count().collect()
    }
    assert confusion[1, 1] / (confusion[1, 1] + confusion.get((1, 0), 0)) >= 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion.get((0, 1), 0)) >= 0.8
