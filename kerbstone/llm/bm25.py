"""Document-level BM25 with corpus-wide statistics and a per-shard inverted index.

A term is a run of letters and digits, with A-Z lowercased. All non-ASCII characters are treated as
letters. Terms are identified by hashes of ``TERM_BITS`` bits.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kerbstone.llm.words import RaggedArray, chunks, hash_byte_runs, get_text_buffers

TERM_BITS = 40
# Document frequencies are tracked per hash bucket, which limits the broadcast to 16 MiB.
FREQUENCY_BUCKETS = 2**22

_TERM_CHARS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _TERM_CHARS else 0 for byte in range(256)
).lower()
# Corpus totals are stored in extra slots after the last frequency bucket.
_TOTALS = _DOCUMENTS, _TERMS, _BYTES = range(FREQUENCY_BUCKETS, FREQUENCY_BUCKETS + 3)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring model with corpus-wide statistics."""

    n_documents: int
    n_bytes: int
    mean_terms: float
    frequencies: Broadcast
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def fit(cls, documents: DataFrame) -> Bm25:
        """Compute document frequencies from the ``text`` column, treating nulls as empty."""
        partial_df = documents.select("text").mapInArrow(
            _compute_partial_counts, "bucket int, n long"
        )
        bucket_counts = (
            partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(_TOTALS.stop, np.int64)
        counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
        n_documents, n_terms, n_bytes = counts[_TOTALS].tolist()
        frequencies = documents.sparkSession.sparkContext.broadcast(
            counts.astype(np.float32)
        )
        return cls(
            n_documents, n_bytes, max(n_terms, 1) / max(n_documents, 1), frequencies
        )

    def weigh(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's terms and BM25 weights, keeping those with document frequency > 1."""
        terms, term_freqs, doc_lengths = count_terms(texts)
        doc_freqs = self.frequencies.value[terms.values % FREQUENCY_BUCKETS]
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_terms)
        weights = (
            idf
            * term_freqs
            * (self.k1 + 1)
            / (term_freqs + np.repeat(length_norm, terms.lengths))
        )
        return terms.where(doc_freqs > 1), weights[doc_freqs > 1].astype(np.float32)

    def topic(self, text: Column) -> Column:
        """Sample one of a text's shared terms in proportion to its weight, or return 0 if none.

        As in weighted MinHash, a term uses the same pseudorandom value in every text, so the
        probability that two texts get the same topic approximates the overlap of their weights.
        """

        def sample_topics(texts: pa.Array) -> pa.Array:
            topics = np.zeros(len(texts), np.int64)
            for chunk in chunks(texts):
                terms, weights = self.weigh(texts[chunk])
                priorities = weights / -np.log((terms.values + 0.5) / 2**TERM_BITS)
                doc_indices = terms.owners()
                max_priorities = np.zeros(len(terms.lengths))
                np.maximum.at(max_priorities, doc_indices, priorities)
                selected = np.flatnonzero(priorities == max_priorities[doc_indices])
                topics[chunk][doc_indices[selected]] = terms.values[selected]
            return pa.array(topics)

        return arrow_udf(sample_topics, "long")(text)


class InvertedIndex:
    """Posting lists for an array of texts, each identified by its zero-based index."""

    def __init__(self, texts: pa.Array, bm25: Bm25) -> None:
        weighted_chunks = [bm25.weigh(texts[chunk]) for chunk in chunks(texts)]
        terms = RaggedArray.joined([chunk_terms for chunk_terms, _ in weighted_chunks])
        weights = np.concatenate(
            [chunk_weights for _, chunk_weights in weighted_chunks]
        )
        term_order = np.argsort(terms.values)
        is_new_term = np.diff(terms.values[term_order], prepend=-1) > 0
        self._starts = np.r_[np.flatnonzero(is_new_term), len(term_order)]
        self._texts = terms.owners().astype(np.int32)[term_order]
        self._weights = weights[term_order]

        term_ids = np.empty(len(term_order), np.int32)
        term_ids[term_order] = np.cumsum(is_new_term) - 1
        is_shared = np.diff(self._starts)[term_ids] > 1
        shared_terms = RaggedArray(term_ids, terms.lengths).where(is_shared)
        self._own_lists = shared_terms.values
        self._own_weights = weights[is_shared]
        self._own_starts = shared_terms.offsets().tolist()

    def neighbours(
        self, seed_index: int, max_query_terms: int, allowed_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the allowed texts that match a seed text, by descending score and then by index.

        The query consists of the seed's highest-weighted terms that occur in another indexed text.
        """
        seed_slice = slice(
            self._own_starts[seed_index], self._own_starts[seed_index + 1]
        )
        if seed_slice.start == seed_slice.stop:
            return
        top_indices = np.argsort(-self._own_weights[seed_slice], kind="stable")[
            :max_query_terms
        ]
        term_ids = self._own_lists[seed_slice][top_indices]
        postings = list(
            map(
                slice,
                self._starts[term_ids].tolist(),
                self._starts[term_ids + 1].tolist(),
            )
        )
        scores = allowed_mask * np.bincount(
            np.concatenate([self._texts[term_slice] for term_slice in postings]),
            np.concatenate([self._weights[term_slice] for term_slice in postings]),
            len(allowed_mask),
        )
        # A context window rarely needs more than a few matches, so avoid sorting all of them.
        while scores[best := int(scores.argmax())] > 0:
            yield best
            scores[best] = 0


def count_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct term hashes, term frequencies and total term count."""
    raw_bytes, offsets = get_text_buffers(texts)
    normalised_bytes = np.frombuffer(
        raw_bytes.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    tokens = hash_byte_runs(normalised_bytes, offsets, normalised_bytes > 0)
    hashes = (tokens.values >> (64 - TERM_BITS)).view(np.int64)
    doc_lengths = tokens.lengths
    doc_prefixes = np.arange(len(texts) + 1) << TERM_BITS
    keys = np.sort(np.repeat(doc_prefixes[:-1], doc_lengths) | hashes)
    first_indices = np.flatnonzero(np.diff(keys, prepend=-1))
    term_freqs = np.diff(first_indices, append=len(keys))
    keys = keys[first_indices]
    terms = RaggedArray(
        keys & (2**TERM_BITS - 1), np.diff(np.searchsorted(keys, doc_prefixes))
    )
    return terms, term_freqs, doc_lengths


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_TOTALS.stop, np.int64)
    for batch in batches:
        texts = batch["text"]
        counts[_DOCUMENTS] += len(texts)
        counts[_BYTES] += len(get_text_buffers(texts)[0])
        for chunk in chunks(texts):
            terms, _, doc_lengths = count_terms(texts[chunk])
            np.add.at(counts, terms.values % FREQUENCY_BUCKETS, 1)
            counts[_TERMS] += doc_lengths.sum()
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonzero_buckets.astype(np.int32), "n": counts[nonzero_buckets]}
    )
