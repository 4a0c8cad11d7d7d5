import base64
import random
from collections import defaultdict

import pytest

from kerbstone.llm.packing import (
    PackingConstraints,
    Piece,
    pack_best_fit,
    pack_documents,
    pack_sequences,
)
from kerbstone.llm.queries import packed_sequences
from kerbstone.llm.tokens import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def byte_tokenizer(spark, tmp_path_factory):
    """Return a tokenizer with no merges, so each token ID equals its byte value."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([i])), i) for i in range(256))
    )
    return Tokenizer(spark, str(path))


@pytest.mark.parametrize("one_per_source", [False, True])
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(one_per_source):
    rng = random.Random(0)
    constraints = PackingConstraints(100, one_per_source, (("b", "c"),))
    pieces = [
        Piece(
            rng.randint(0, 100),
            rng.choice([*"aabcd", None]),
            rng.choice([*range(9), None]),
        )
        for _ in range(600)
    ]

    def has_conflict(left, right):
        same_source = (
            one_per_source and left.source is not None and left.source == right.source
        )
        same_cluster = left.cluster is not None and left.cluster == right.cluster
        return same_source or same_cluster or {left.source, right.source} == {"b", "c"}

    def count_tokens(bin_pieces):
        return sum(piece.tokens for piece in bin_pieces)

    placements = pack_best_fit(pieces, constraints)
    bins = defaultdict(list)
    assert sorted(placements) == [i for i, piece in enumerate(pieces) if piece.tokens]
    for index, (bin_id, offset) in placements.items():
        piece = pieces[index]
        compatible_bins = {
            candidate_id: count_tokens(bin_pieces)
            for candidate_id, bin_pieces in bins.items()
            if count_tokens(bin_pieces) + piece.tokens <= 100
            and not any(has_conflict(piece, p) for p in bin_pieces)
        }
        assert (
            offset
            == max(compatible_bins.values(), default=0)
            == count_tokens(bins[bin_id])
        )
        assert bin_id in compatible_bins or not compatible_bins
        bins[bin_id].append(piece)


@pytest.mark.parametrize("hot", [Piece(10, "hot", None), Piece(10, None, 7)])
def test_skewed_source_or_cluster_gets_one_bin_per_piece_and_other_pieces_backfill(hot):
    placements = pack_best_fit(
        [hot] * 50_000 + [Piece(5, None, None)] * 18, PackingConstraints(100)
    )
    assert len({placements[index][0] for index in range(50_000)}) == 50_000
    assert [placements[50_000 + i] for i in range(18)] == [
        (0, 10 + 5 * i) for i in range(18)
    ]


def test_texts_round_trip_through_packed_sequences(spark, byte_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, i % 90) for i in range(150)),
        " " * 1_100_000 + "end",
    ]
    rows = [(i, text, f"source{i % 11 % 7}") for i, text in enumerate(texts)]
    rows += [(None, "a row that is repeated")] * 40
    documents = add_conflicting_columns(create_df(spark, rows))
    constraints = PackingConstraints(capacity=400, shard_pieces=900)
    pieces = pack_documents(documents, byte_tokenizer, constraints)
    sequence_rows = pack_sequences(documents, byte_tokenizer, constraints).collect()
    assert all(
        len(row.token_ids) <= 400 and row.doc_ids.count(None) <= 1
        for row in sequence_rows
    )
    sequences = {row.sequence_id: row for row in sequence_rows}

    piece_rows = pieces.collect()
    reconstructed = defaultdict(bytearray)
    for piece in sorted(piece_rows, key=lambda piece: piece.start):
        token_ids = (
            sequences[piece.sequence_id].token_ids[piece.offset :]
            if piece.n_tokens
            else []
        )
        reconstructed[piece.doc_id, piece.copy].extend(token_ids[: piece.n_tokens])
    expected = {(i, 0): (text or "").encode() for i, text in enumerate(texts)}
    assert reconstructed == expected | {
        (None, copy): b"a row that is repeated" for copy in range(40)
    }

    reordered = pack_documents(
        create_df(spark, reversed(rows)), byte_tokenizer, constraints
    )
    assert set(reordered.collect()) == set(piece_rows)


def test_partially_filled_sequences_are_merged_across_shards(spark, byte_tokenizer):
    documents = create_df(spark, [(i, f"{i:03}") for i in range(100)])
    pieces = pack_documents(
        documents, byte_tokenizer, PackingConstraints(300, shard_pieces=10)
    ).collect()
    assert len({piece.sequence_id for piece in pieces}) == 1
    assert sorted(piece.offset for piece in pieces) == list(range(0, 300, 3))


def test_merging_shards_respects_source_and_cluster_constraints(spark, byte_tokenizer):
    rows = [(i, f"{i:03}" if i % 2 else "copy", f"source{i % 7}") for i in range(600)]
    pieces = pack_documents(
        create_df(spark, rows), byte_tokenizer, PackingConstraints(300, shard_pieces=40)
    )
    piece_rows = pieces.collect()
    assert sorted(piece.doc_id for piece in piece_rows if piece.n_tokens) == list(
        range(600)
    )
    assert len({(piece.sequence_id, piece.source) for piece in piece_rows}) == 600
    assert len({(piece.sequence_id, piece.cluster) for piece in piece_rows}) == 600


def test_cluster_column_is_configurable(spark, byte_tokenizer):
    rows = [(1, "aaa", None, "x"), (2, "bb", None, "x"), (3, "c", None, None)]
    pieces = pack_documents(create_df(spark, rows), byte_tokenizer, cluster="lang")
    assert sorted(pieces.select("doc_id", "sequence_id").collect()) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


@pytest.fixture(scope="module")
def near_copies(spark, tmp_path_factory):
    """Return four short near-duplicate documents and their packed sequences."""
    suffixes = [(1, ""), (2, " more"), (None, " else"), (None, "")]
    documents = create_df(
        spark, [(doc_id, generate_text(0, 100) + suffix) for doc_id, suffix in suffixes]
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    add_conflicting_columns(documents).write.parquet(f"{data_dir}/documents.parquet")
    return documents, packed_sequences(spark, str(data_dir)).collect()


def test_near_duplicates_never_share_a_sequence(near_copies):
    _, packed = near_copies
    assert len({row.sequence_id for row in packed}) == 4


def test_packed_sequences_contain_document_tokens(spark, near_copies):
    documents, packed = near_copies
    encoded = documents.select(Tokenizer(spark).encode(documents.text)).collect()
    assert sorted(row.token_ids for row in packed) == sorted(
        tokens for (tokens,) in encoded
    )


def test_empty_input(spark, byte_tokenizer, tmp_path):
    create_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert packed_sequences(spark, str(tmp_path)).count() == 0
    assert pack_documents(create_df(spark, []), byte_tokenizer).count() == 0
