"""Vectorised 64-bit hashing of words and word n-grams over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text, stored as a flat array of values and per-row lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ``parts``."""
        values = np.concatenate([part.values for part in parts])
        return cls(values, np.concatenate([part.lengths for part in parts]))

    def offsets(self) -> np.ndarray:
        return np.r_[0, np.cumsum(self.lengths)]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets().tolist())
        ]

    def where(self, mask: np.ndarray) -> RaggedArray:
        cumulative_counts = np.r_[0, np.cumsum(mask)]
        return RaggedArray(
            self.values[mask], np.diff(cumulative_counts[self.offsets()])
        )

    def as_bytes(self) -> pa.Array:
        """Return the raw bytes of each row's values as one binary value."""
        byte_offsets = pa.array(self.offsets() * self.values.itemsize, pa.int32())
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = (texts.fill_null("") if texts.null_count else texts).cast(
        pa.large_binary()
    )
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` of text, to bound intermediate array sizes."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words. A null text has no words."""
    data, offsets = get_text_buffers(texts)
    return hash_byte_runs(data, offsets, (data != ord(" ")) & (data - ord("\t") > 4))


def hash_byte_runs(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> RaggedArray:
    """Hash each ``token_mask`` run in the output of ``get_text_buffers``, eight bytes at a time."""
    is_boundary = np.diff(token_mask, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & token_mask)
    lengths = np.flatnonzero(is_boundary[1:] & token_mask) + 1 - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=1
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[positions] << excess_bits)
            + remaining.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_runs = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_runs] - 1) // 8
    run_ids = np.repeat(long_runs, tail_counts)
    tail_starts = np.cumsum(tail_counts) - tail_counts
    block_offsets = 8 * (
        np.arange(1, len(run_ids) + 1) - np.repeat(tail_starts, tail_counts)
    )
    tail_hashes = np.add.reduceat(
        hash_blocks(starts[run_ids] + block_offsets, lengths[run_ids] - block_offsets),
        tail_starts,
    )
    hashes[long_runs] = mix64(hashes[long_runs] + tail_hashes)
    return RaggedArray(hashes, np.diff(np.searchsorted(starts, offsets)))


def hash_ngrams(words: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's ``width``-word n-gram hashes and their start indices in ``words``."""
    ngram_counts = np.maximum(words.lengths - width + 1, 0)
    index_shifts = words.offsets()[:-1] - (np.cumsum(ngram_counts) - ngram_counts)
    starts = np.arange(ngram_counts.sum()) + np.repeat(index_shifts, ngram_counts)
    sums = np.zeros(max(len(words.values) - width + 1, 0), np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        sums += words.values[position : position + len(sums)] * multiplier
    return RaggedArray(mix64(sums[starts]), ngram_counts), starts


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingle hashes after ASCII lowercasing.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has none.
    """
    words = hash_words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets()[1:], pad_lengths), 0)
    shingles, _ = hash_ngrams(RaggedArray(padded, words.lengths + pad_lengths), width)
    for text_shingles in shingles.lists():
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets()[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)
