"""Count tokens and encode texts with a byte-level BPE vocabulary.

A small set of words makes up most of a corpus. Texts are therefore split into *fragments* at
boundaries that no token can span, and each distinct fragment in a batch is encoded only once.
"""

from __future__ import annotations

import binascii
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, call_function, lit, octet_length

from kerbstone.llm.words import RaggedArray, chunks, get_text_buffers

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 16 * 2**20

# GPT-2 style pre-tokenization regex, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on whitespace runs much longer than this.
_MAX_WHITESPACE_RUN = 100_000
# Word fragments of up to ``_WORD_BYTES`` are encoded in batches of ``_WORDS_PER_CALL``.
_WORD_BYTES = 64
_WORDS_PER_CALL = 256


def vocabulary_path(filename: str) -> str:
    """Return the path of ``filename`` in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Encoder:
    """Executor-side tokenizer that maps an Arrow array of texts to token ids."""

    encode_text: Callable[[str], Sequence[int]]
    # Fast path for texts made up only of ASCII words, each preceded by a single space.
    encode_plain_words: Callable[[str], Sequence[int]]
    # Length in bytes of each token, indexed by token id.
    token_sizes: np.ndarray
    # Whether the tokenizer uses ``SPLIT_PATTERN``. If not, texts are encoded without splitting.
    may_cut: bool
    # Special token strings. Texts that contain one are encoded without splitting.
    special_texts: Sequence[str] = ()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        id_dtype = _token_id_dtype(len(self.token_sizes))
        split_chunks = [self._fragments(texts[rows]) for rows in chunks(texts)]
        fragment_arrays = [fragments for fragments, _ in split_chunks if len(fragments)]
        if not fragment_arrays:
            return RaggedArray(np.zeros(0, id_dtype), np.zeros(len(texts), np.int64))
        dict_encoded = pa.chunked_array(fragment_arrays).dictionary_encode()
        id_lookup = self._encode_each(dict_encoded.chunk(0).dictionary, id_dtype)
        dict_chunks = iter(dict_encoded.chunks)
        encoded = []
        for fragments, text_offsets in split_chunks:
            ids, byte_offsets = get_text_buffers(
                id_lookup.take(next(dict_chunks).indices)
                if len(fragments)
                else fragments
            )
            encoded.append(
                RaggedArray(
                    ids.view(id_dtype),
                    np.diff(byte_offsets[text_offsets]) // id_dtype.itemsize,
                )
            )
        return RaggedArray.joined(encoded)

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of fragments and return it with the per-text offsets."""
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            is_letter = _is_letter(data)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[:-2] |= _is_word_start(data[:-1], data[1:])
        for special_token in self.special_texts:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(data, np.diff(boundaries)).as_bytes(), np.searchsorted(
            boundaries, offsets
        )

    def _encode_each(self, fragments: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Return the token ids of each fragment, packed as bytes.

        A word's token ids do not depend on the preceding text, so words are encoded in batches and
        the output is split back into words by byte length.
        """
        data, offsets = get_text_buffers(fragments)
        sizes, starts = np.diff(offsets), offsets[:-1]
        is_word = _is_word_start(data[starts], data.take(starts + 1, mode="clip"))
        is_word &= (sizes > 1) & (sizes <= _WORD_BYTES) & self.may_cut
        is_plain = is_word & (
            np.add.reduceat(~_is_letter(data), starts, dtype=np.uint8) == 1
        )

        def encode_individually(
            texts: pa.Array, encode: Callable[[str], Sequence[int]]
        ) -> RaggedArray:
            ids_per_text = [
                np.asarray(encode(text.decode()), id_dtype)
                for text in texts.to_pylist()
            ]
            ids = np.concatenate([np.zeros(0, id_dtype), *ids_per_text])
            return RaggedArray(ids, np.fromiter(map(len, ids_per_text), np.int64))

        def encode_batched(
            texts: pa.Array, encode: Callable[[str], Sequence[int]]
        ) -> RaggedArray:
            word_data, word_offsets = get_text_buffers(texts)
            batches = RaggedArray(
                word_data,
                np.diff(word_offsets[:-1:_WORDS_PER_CALL], append=len(word_data)),
            )
            ids = encode_individually(batches.as_bytes(), encode).values
            return RaggedArray(
                ids,
                np.diff(
                    self.token_sizes[ids].cumsum().searchsorted(word_offsets, "right")
                ),
            )

        plain_idx, mixed_idx, other_idx = map(
            np.flatnonzero, (is_plain, is_word & ~is_plain, ~is_word)
        )
        encoded = [
            encode_batched(fragments.take(plain_idx), self.encode_plain_words),
            encode_batched(fragments.take(mixed_idx), self.encode_text),
            encode_individually(fragments.take(other_idx), self.encode_text),
        ]
        return (
            RaggedArray.joined(encoded)
            .as_bytes()
            .take(np.argsort(np.r_[plain_idx, mixed_idx, other_idx]))
        )


class Tokenizer:
    """BPE tokenizer whose vocabulary is read on the driver and broadcast to the executors.

    ``path`` is either a tiktoken ranks file, which is used with ``pattern``, or a ``.json`` file
    from the tokenizers library. It defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR``
    directory. Texts are never truncated and no special tokens are added; a null text has no
    tokens.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        vocab_file = Path(path or vocabulary_path(DEFAULT_VOCABULARY))
        if vocab_file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{vocab_file} is too large for a vocabulary")
        content = spark.sparkContext.broadcast(vocab_file.read_bytes())
        load_encoder = (
            _load_json
            if vocab_file.suffix == ".json"
            else partial(_load_ranks, pattern=pattern)
        )
        self._load = partial(load_encoder, content)
        self.id_type = _token_id_dtype(len(self._load().token_sizes))

    def encoder_factory(self) -> Callable[[], Encoder]:
        """Return a factory that each task calls once to build its ``Encoder``."""
        return self._load

    def count(self, text: Column) -> Column:
        return self._apply(text, lambda ids: pa.array(ids.lengths), "long")

    def encode(self, text: Column) -> Column:
        return self._apply(text, _to_list_array, "array<int>")

    def cut(self, text: Column, length: int) -> Column:
        """Split a text into chunks of up to ``length`` tokens, packed as bytes to shuffle cheaply."""

        def split_into_chunks(ids: RaggedArray) -> pa.Array:
            chunk_counts = -(-ids.lengths // length)
            ends = np.cumsum(chunk_counts)
            sizes = np.full(chunk_counts.sum(), length)
            sizes[ends[chunk_counts > 0] - 1] = (
                ids.lengths[chunk_counts > 0] - 1
            ) % length + 1
            return pa.ListArray.from_arrays(
                np.r_[0, ends], RaggedArray(ids.values, sizes).as_bytes()
            )

        return self._apply(text, split_into_chunks, "array<binary>")

    def size(self, chunk: Column) -> Column:
        """Return the number of tokens in a chunk produced by ``cut``."""
        return call_function("div", octet_length(chunk), lit(self.id_type.itemsize))

    def _apply(
        self,
        text: Column,
        postprocess: Callable[[RaggedArray], pa.Array],
        return_type: str,
    ) -> Column:
        load_encoder = self._load

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = load_encoder()
            for texts in batches:
                yield postprocess(encoder(texts))
                # An idle worker would otherwise retain the memory of its largest batch.
                pa.default_memory_pool().release_unused()

        return arrow_udf(encode_batches, return_type)(text)


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _is_word_start(first_byte: np.ndarray, second_byte: np.ndarray) -> np.ndarray:
    """Check for a space followed by a byte that cannot start a UTF-8 whitespace character."""
    return (
        (first_byte == 0x20)
        & (second_byte > 0x20)
        & (second_byte != 0xC2)
        & (second_byte - 0xE1 > 2)
    )


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")


def _to_list_array(ids: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(ids.offsets(), ids.values.astype(np.int32))


def _token_sizes(ids: dict[bytes, int] | dict[str, int]) -> np.ndarray:
    sizes = np.zeros(max(ids.values()) + 1, np.int64)
    sizes[list(ids.values())] = list(map(len, ids))
    return sizes


def _load_ranks(content: Broadcast, pattern: str) -> Encoder:
    fields = content.value.split()
    ranks = dict(zip(map(binascii.a2b_base64, fields[::2]), map(int, fields[1::2])))
    # This token is never emitted, but without one the special-token search stops at every byte.
    placeholder_tokens = {"<|unused|>": max(ranks.values()) + 1}
    bpe = tiktoken.Encoding(
        "corpus",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=placeholder_tokens,
    )

    def encode(text: str) -> np.ndarray:
        if len(text) <= _MAX_WHITESPACE_RUN:
            return bpe.encode_to_numpy(text, disallowed_special=())
        parts = re.findall(
            rf"(?s).{{1,{_MAX_WHITESPACE_RUN}}}(?<=\S)\S*|\s{{1,{_MAX_WHITESPACE_RUN}}}",
            text,
        )
        return np.concatenate(
            [bpe.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )

    return Encoder(encode, encode, _token_sizes(ranks), pattern == SPLIT_PATTERN)


def _load_json(content: Broadcast) -> Encoder:
    bpe = tokenizers.Tokenizer.from_buffer(content.value)
    bpe.no_truncation()
    bpe.no_padding()
    added_tokens = bpe.get_added_tokens_decoder().values()
    is_splittable = (
        bpe.normalizer is None
        and isinstance(
            pre_tokenizer := bpe.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
        )
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("<[!-~]+>", t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )

    def encode(text: str) -> list[int]:
        return bpe.encode_batch_fast([text], add_special_tokens=False)[0].ids

    # Plain words only need the byte-level space marker, so skip the regex, which is half the cost.
    word_tokenizer = tokenizers.Tokenizer(bpe.model)
    word_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()

    def encode_plain_words(text: str) -> list[int]:
        return word_tokenizer.encode_batch_fast([text.replace(" ", " Ġ")])[0].ids

    sizes = _token_sizes(bpe.get_vocab())
    return Encoder(
        encode,
        encode_plain_words,
        sizes,
        is_splittable,
        [t.content for t in added_tokens],
    )
