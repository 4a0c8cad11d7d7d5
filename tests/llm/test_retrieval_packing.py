"""Test retrieval packing: lossless round trips, BM25 scoring and co-location of related texts."""

import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from kerbstone.llm.bm25 import Bm25, InvertedIndex
from kerbstone.llm.queries import read_corpus_table, retrieval_packed_pieces
from kerbstone.llm.retrieval_packing import (
    RetrievalPackingSettings,
    fill_windows,
    assemble_sequences,
    pack_by_retrieval,
)
from kerbstone.llm.tokens import Tokenizer, vocabulary_path
from tests.builders import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(VOCABULARY_FILE)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def bm25_scores(texts, query_index):
    term_counts = [
        Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())) for text in texts
    ]
    avg_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def score_term(term, counts):
        doc_freq = sum(term in other for other in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )

    return [
        sum(score_term(term, counts) for term in term_counts[query_index])
        for counts in term_counts
    ]


def test_neighbours_are_available_texts_ranked_by_bm25_score(spark):
    texts = [generate_text(seed, 5 + seed % 17).title() + "." for seed in range(40)] + [
        "",
        "alone",
    ]
    index = InvertedIndex(pa.array(texts), Bm25.fit(create_df(spark, enumerate(texts))))
    for query_index in range(len(texts)):
        available = (np.arange(len(texts)) % 5 > 0) & (
            np.arange(len(texts)) != query_index
        )
        scores = bm25_scores(texts, query_index)
        expected = sorted(
            (s for s, is_available in zip(scores, available) if is_available and s > 0),
            reverse=True,
        )
        neighbours = index.neighbours(query_index, 1000, available)
        assert [scores[i] for i in neighbours] == pytest.approx(expected, rel=1e-5)


def test_top_neighbours_fill_window_and_overflowing_document_seeds_next_window(spark):
    texts = ["a b c", "c x", "a b z", "a b c", "z y", "q"]
    index = InvertedIndex(pa.array(texts), Bm25.fit(create_df(spark, enumerate(texts))))
    token_counts = np.full(len(texts), 4)
    assert fill_windows(index, token_counts, RetrievalPackingSettings(capacity=10)) == [
        0,
        3,
        2,
        4,
        1,
        5,
    ]
    assert fill_windows(index, token_counts, RetrievalPackingSettings(capacity=16)) == [
        0,
        3,
        2,
        1,
        4,
        5,
    ]


def test_edge_case_rows_round_trip_regardless_of_input_order(spark, tokenizer, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "one <|endoftext|> two",
        *(generate_text(seed) for seed in range(30)),
    ]
    rows = [*enumerate(texts), *[(99, generate_text(0)), (None, "no id")] * 40]
    settings = RetrievalPackingSettings(capacity=100, shard_bytes=8000)
    pieces = pack_by_retrieval(
        add_conflicting_columns(create_df(spark, rows)), tokenizer, settings
    ).cache()

    sequences = dict(
        collect_rows(assemble_sequences(pieces), "sequence_id", "token_ids")
    )
    reconstructed = []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    expected = [(doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows]
    assert sorted(reconstructed, key=str) == sorted(expected, key=str)

    partial_sequence_shards = [
        sequence_id >> 32 for sequence_id, ids in sequences.items() if len(ids) != 100
    ]
    assert max(map(len, sequences.values())) == 100
    assert len(partial_sequence_shards) == len(set(partial_sequence_shards))
    reordered = pack_by_retrieval(
        create_df(spark, rows[::-1]).repartition(3), tokenizer, settings
    )
    assert collect_rows(reordered) == collect_rows(pieces)


def test_same_topic_texts_are_packed_together_with_multiple_shards(spark, tokenizer):
    rng = random.Random(3)
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 20, "a e"),
                    *(f"s{n % 20}w{rng.randint(0, 2)}" for _ in range(9)),
                ]
            ),
        )
        for n in range(400)
    ]
    settings = RetrievalPackingSettings(capacity=512, shard_bytes=40_000)
    sequences = assemble_sequences(
        pack_by_retrieval(create_df(spark, rows), tokenizer, settings)
    ).collect()
    assert len({row.sequence_id >> 32 for row in sequences}) > 2
    same_topic = [
        a % 20 == b % 20 for row in sequences for a, b in pairwise(row.doc_ids)
    ]
    assert sum(same_topic) > 0.75 * len(same_topic)


def test_large_duplicate_group_is_distributed_across_shards(spark, tokenizer):
    duplicates = spark.range(2000).selectExpr(
        "id AS doc_id", "'the same words' AS text"
    )
    pieces = pack_by_retrieval(
        duplicates, tokenizer, RetrievalPackingSettings(shard_bytes=100_000)
    )
    shard_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_rows(pieces, "sequence_id")
    )
    assert len(shard_sizes) == 6
    assert max(shard_sizes.values()) < 500


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_by_retrieval(create_df(spark, []), tokenizer).count() == 0


def test_sample_data_is_packed_without_gaps(spark, sample_dir, ids_of):
    documents = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in documents}
    sequence_offsets = defaultdict(int)
    doc_offsets = defaultdict(int)
    pieces = retrieval_packed_pieces(spark, sample_dir).collect()
    for row in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (row.offset, row.start) == (
            sequence_offsets[row.sequence_id],
            doc_offsets[row.doc_id],
        )
        piece_tokens = tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.length}I", *piece_tokens)
        )
        sequence_offsets[row.sequence_id] += row.length
        doc_offsets[row.doc_id] += row.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert len(sequence_offsets) == math.ceil(sum(doc_offsets.values()) / 2048)
