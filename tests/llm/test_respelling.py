"""Test replacing spelling variants with their canonical form. All misspellings are synthetic."""

from kerbstone.llm.respelling import normalize_spelling
from kerbstone.llm.spelling import group_variants, extract_words
from kerbstone.operators import joins
from tests.builders import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, add_conflicting_columns

VARIANTS_DDL = "word string, root string"


def test_normalizes_rare_spellings_and_preserves_case(spark):
    canonical_row = (1, "necessary " * 40)
    documents = create_df(
        spark, [canonical_row, (2, "Necesary? NECESARY, 😀necesary1 unnecesary")]
    )
    normalized = normalize_spelling(documents, group_variants(extract_words(documents)))
    assert collect_rows(normalized, "doc_id", "text") == [
        canonical_row,
        (2, "Necessary? NECESSARY, 😀necessary1 unnecesary"),
    ]


def test_preserves_edge_case_rows_when_broadcast_is_disabled(spark, monkeypatch):
    def make_rows(word):
        long_text = f"{word} " * 50_000
        return [
            *enumerate(EDGE_CASE_TEXTS),
            (None, word),
            (9, long_text),
            (9, long_text),
        ]

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    variant_rows = [
        ("grün", "zinc"),
        ("grün", "green"),
        ("grün", "green"),
        ("one", None),
        (None, "x"),
    ]
    documents = add_conflicting_columns(create_df(spark, make_rows("grün")))
    normalized = normalize_spelling(
        documents, create_df(spark, variant_rows, VARIANTS_DDL)
    )
    assert normalized.columns == documents.columns
    assert normalized.exceptAll(
        add_conflicting_columns(create_df(spark, make_rows("green")))
    ).isEmpty()
    assert normalized.count() == documents.count()


def test_empty_inputs(spark):
    documents = create_df(spark, [(1, "teh")])
    variants = create_df(spark, [("teh", "the")], VARIANTS_DDL)
    assert normalize_spelling(create_df(spark, []), variants).isEmpty()
    assert collect_rows(
        normalize_spelling(documents, create_df(spark, [], VARIANTS_DDL))
    ) == collect_rows(documents)
