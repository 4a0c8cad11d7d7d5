from collections import Counter, namedtuple

import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES, run
from kerbstone.llm.tokens import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)

Placed = namedtuple("Placed", "sequence_id doc_id start token_ids")


def unpack_sequences(sequences):
    return [
        Placed(row.sequence_id, doc_id, start, tuple(row.token_ids[offset:end]))
        for row in sequences
        for doc_id, start, offset, end in zip(
            row.doc_ids, row.starts, row.offsets, [*row.offsets[1:], None]
        )
    ]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    english = [(i, generate_text(i, 200), f"site{i % 4}", "en") for i in range(40)]
    german = [
        (i, generate_text(i, 200, "sch ein ung ber"), f"site{i % 4}", "de")
        for i in range(40, 48)
    ]
    dirty_rows = [
        english[0],
        (100, f"{english[1][1]} and a little more", "site0", "en"),
        # The email address is synthetic.
        (101, f"{generate_text(101)} jo@mail.example.com", None, None),
        (None, generate_text(102, 5000), "site1", "en"),
        *((200 + i, text, "site2", "en") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    documents = add_conflicting_columns(create_df(spark, english + german + dirty_rows))
    documents = documents.withColumn("n_chars", length("text").cast("long"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = unpack_sequences(run(spark, str(tmp_path), f"{tmp_path}/out").collect())
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_outputs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_outputs)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered) == Counter([*range(48), 0, 100, 101, None])
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == Counter([*range(48), 101, None])
    )
    (changed,) = set(redacted) - set(deduplicated)
    assert (changed.text, changed.n_chars) == (
        f"{generate_text(101)} [EMAIL]",
        len(generate_text(101)) + 8,
    )
    assert all(count_ids(mixed)[i] >= 2 for i in range(40, 48))
    assert sum(count_ids(mixed)[i] for i in range(40)) < 40
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)
    assert len({(chunk.sequence_id, chunk.doc_id) for chunk in chunks}) == len(chunks)
    encoded = (
        stage_outputs[-1]
        .select("doc_id", Tokenizer(spark).encode(col("text")))
        .collect()
    )
    assert Counter(chunk[1:] for chunk in chunks) == Counter(
        (doc_id, start, tuple(tokens[start : start + 2048]))
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 2048)
    )


EDGE_CASE_ROWS = [
    *((i, text, None, "en") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(10, generate_text(10), "site", None)] * 2,
    (None, generate_text(11), None, None),
    (None, None, None, None),
]
ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [10, 10, None],
    "near_duplicates": [*range(len(EDGE_CASE_TEXTS)), 10, None, None],
    "personal_data": ALL_IDS,
    "mixing": ALL_IDS,
    "packing": [row[0] for row in EDGE_CASE_ROWS if row[1]],
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, stage):
    documents = add_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result = stage(spark, documents, str(tmp_path)).collect()
    if name == "packing":
        result = [chunk for chunk in unpack_sequences(result) if chunk.start == 0]
    else:
        assert set(result) <= set(documents.collect())
    assert Counter(row.doc_id for row in result) == Counter(EXPECTED_IDS_BY_STAGE[name])


def test_empty_input(spark, tmp_path):
    create_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
