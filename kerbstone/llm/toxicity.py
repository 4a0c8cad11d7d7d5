"""A toxicity classifier that needs confirmed toxic texts and unlabelled ones, but no clean ones.

Reports and moderation logs say which texts are toxic, never which are not. Given the share of toxic
texts in the corpus, the risk on clean texts can be estimated as that on unlabelled texts less the
toxic part of it. Keeping that estimate from going negative prevents overfitting; see Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, log, when

from kerbstone.llm.frames import sample_by_hash, deduplicate_texts
from kerbstone.llm.words import chunks
from kerbstone.operators.rows import collect_bounded
from kerbstone.session import checkpoint

# From weights and bias to the mean of ``WordFeatures.clean_loss`` over a set of texts.
RiskFunction = Callable[[np.ndarray], np.ndarray]

_BLOCK_SCHEMA = "texts long, cells long, lengths binary, columns binary, values binary"
# Every step pays as much for starting a task as for ten million cells. So a task is added for each
# lot of the first size while cores are idle, and none has much more than the second.
_CELLS_PER_TASK = (2**23, 2**25)
# A tile is worth its calls and its gradient, and its arrays still fit the processor's cache.
_CELLS_PER_TILE = 2**17
# No task, and not the driver, adds up more gradients than this.
_FAN_IN = 64


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings of the fit. Only the confirmed toxic texts are sampled."""

    max_toxic: int = 5_000
    # A word is a feature only if its surplus in toxic texts has a G statistic of at least this,
    min_significance: float = 10.0
    # and if this many of them have it: in a large corpus every stray word would be significant.
    min_toxic_texts: int = 3
    # The model is sent to every task. Training fails, and drops no word, if it would have more.
    max_words: int = 2**19
    # The L1 penalty on the weights of words, times the number of toxic examples.
    sparsity: float = 0.015
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class WordFeatures:
    """A sparse matrix with a row per text, and a column per word of the vocabulary.

    The cells lie row after row, in types that are cheap to hand to a task at every step.
    """

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Sequence[str]) -> WordFeatures:
        """Damped counts, discounted in long texts, which hold a stray word more easily."""
        words, owners = _tokenize(texts)
        places = (
            pc.index_in(words, pa.array(vocabulary, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        width = max(len(vocabulary), 1)
        cells, counts = np.unique(
            (owners * width + places)[places >= 0], return_counts=True
        )
        rows, columns = np.divmod(cells, width)
        lengths = np.bincount(owners, minlength=len(texts))
        values = np.log1p(counts / np.sqrt(1 + lengths[rows] / 200))
        return cls(
            np.bincount(rows, minlength=len(texts)),
            columns.astype(np.min_scalar_type(width)),
            values.astype(np.float32),
            (len(texts), len(vocabulary)),
        )

    @classmethod
    def of_blocks(cls, blocks: Sequence[Row], width: int) -> WordFeatures:
        def joined(name: str, kind: type | np.dtype) -> np.ndarray:
            return np.frombuffer(b"".join(block[name] for block in blocks), kind)

        lengths = joined("lengths", np.int64)
        columns = joined("columns", np.min_scalar_type(width))
        return cls(
            lengths, columns, joined("values", np.float32), (len(lengths), width)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        filled = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[filled]
        sums[filled] = np.add.reduceat(self.values * weights.take(self.columns), starts)
        return sums

    def transposed_times(self, per_text: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * per_text.repeat(self.lengths), self.shape[1]
        )

    def clean_loss(self, point: np.ndarray) -> np.ndarray:
        """The logistic loss of calling all texts clean, then its gradient by weights and bias."""
        logits = self.times(point[:-1]) + point[-1]
        scores = _sigmoid(logits)
        return np.r_[
            np.logaddexp(0, logits).sum(), self.transposed_times(scores), scores.sum()
        ]


@dataclass(frozen=True)
class ColumnMajorFeatures:
    """``WordFeatures`` with the cells word after word, which is cheaper to train on.

    Most weights are zero, above all those of common words, and the logits then skip their cells.
    """

    words: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, features: WordFeatures) -> ColumnMajorFeatures:
        n_texts = features.shape[0]
        order = np.argsort(features.columns, kind="stable")
        rows = np.arange(n_texts, dtype=np.min_scalar_type(n_texts)).repeat(
            features.lengths
        )
        words, lengths = np.unique(features.columns, return_counts=True)
        return cls(
            words,
            lengths.astype(np.int32),
            rows[order],
            features.values[order],
            n_texts,
        )

    def clean_loss(self, point: np.ndarray) -> np.ndarray:
        """As ``WordFeatures.clean_loss``."""
        weights = point[self.words]
        starts = np.cumsum(self.lengths) - self.lengths
        active = np.flatnonzero(weights)
        sizes = self.lengths[active]
        cells = np.arange(sizes.sum()) + np.repeat(
            starts[active] - sizes.cumsum() + sizes, sizes
        )
        terms = self.values[cells] * weights[active].repeat(sizes)
        logits = np.bincount(self.rows[cells], terms, self.n_texts) + point[-1]
        scores = _sigmoid(logits)
        slopes = np.zeros(len(point) - 1)
        pulls = scores.take(self.rows)
        pulls *= self.values
        slopes[self.words] = np.add.reduceat(pulls, starts)
        return np.concatenate([[np.logaddexp(0, logits).sum()], slopes, [scores.sum()]])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose words can only add to a score, so that polite ones hide nothing."""

    vocabulary: Sequence[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    ) -> ToxicityModel:
        """Fit to the column ``text`` of both; ``prior`` is the toxic share of ``unlabelled``.

        Null texts are skipped and equal texts count once. If either side has no text, or no word
        tells them apart, every score is the prior. Other columns are ignored.
        """
        if not 0 < prior < 1:
            raise ValueError("prior must be between 0 and 1")
        confirmed = checkpoint(
            sample_by_hash(toxic.select("text").dropna(), training.max_toxic)
        )
        corpus = deduplicate_texts(unlabelled)
        if not (vocabulary := _select_vocabulary(confirmed, corpus, training)):
            return cls([], np.zeros(0), float(np.log(prior / (1 - prior))))
        features = WordFeatures.of_blocks(
            _build_feature_blocks(confirmed, vocabulary).collect(), len(vocabulary)
        )
        with corpus_risk(corpus, vocabulary) as risk:
            return cls(vocabulary, *minimise_risk(features, risk, prior, training))

    def score(self, text: Column) -> Column:
        """The probability that a whole text is toxic; null and empty texts get the lowest."""

        def run(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for rows in chunks(texts):
                logits[rows] += WordFeatures.of(texts[rows], self.vocabulary).times(
                    self.weights
                )
            return pa.array(_sigmoid(logits))

        return arrow_udf(run, "double")(text)


def minimise_risk(
    toxic: WordFeatures,
    unlabelled_risk: RiskFunction,
    prior: float,
    training: ToxicityTrainingSettings,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative logistic risk, by projected Adam."""
    n_toxic, width = toxic.shape
    # The gradient of calling a text toxic is that of calling it clean, less its features.
    toxic_features = (
        prior * np.r_[toxic.transposed_times(np.ones(n_toxic)) / n_toxic, 1]
    )
    penalty = np.r_[np.full(width, training.sparsity / n_toxic), 0]
    point = np.r_[np.zeros(width), np.log(prior / (1 - prior))]
    mean = np.zeros_like(point)
    square = np.zeros_like(point)
    for step in range(1, training.steps + 1):
        toxic_part = prior * toxic.clean_loss(point) / n_toxic
        clean = unlabelled_risk(point) - toxic_part
        # A negative risk on clean texts is overfitting, and the step then only undoes it.
        slopes = (
            toxic_part[1:] - toxic_features + clean[1:] if clean[0] >= 0 else -clean[1:]
        )
        gradient = slopes + penalty
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        scale = np.sqrt(square / (1 - 0.99**step)) + 1e-8
        point -= training.learning_rate * mean / (1 - 0.9**step) / scale
        point[:-1] = np.maximum(point[:-1], 0)
    return point[:-1], float(point[-1])


def _select_vocabulary(
    toxic: DataFrame, corpus: DataFrame, training: ToxicityTrainingSettings
) -> list[str]:
    """All words that occur in significantly more of the toxic texts than of the unlabelled ones."""
    examples = toxic.selectExpr("text", "true AS toxic").union(
        corpus.selectExpr("text", "false")
    )
    counts = checkpoint(
        examples.mapInArrow(
            _count_document_frequencies, "word string, toxic long, texts long"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    n_toxic, n_texts = counts.where("word = ''").select("toxic", "texts").first() or (
        0,
        0,
    )
    if not 0 < n_toxic < n_texts:
        return []
    share = n_toxic / n_texts

    def surprise(seen: Column, expected: Column) -> Column:
        return when(seen > 0, 2 * seen * log(seen / expected)).otherwise(0)

    significance = surprise(counts.toxic, share * counts.texts) + surprise(
        counts.texts - counts.toxic, (1 - share) * counts.texts
    )
    suspects = counts.where(
        (counts.toxic > share * counts.texts)
        & (counts.toxic >= training.min_toxic_texts)
        & (significance >= training.min_significance)
    )
    found = collect_bounded(
        suspects.select("word"), training.max_words, "telling words"
    )
    return sorted(word for (word,) in found if word)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is, and in how many toxic ones. The empty word is in all."""
    for batch in batches:
        nothing = pa.array([""], batch["text"].type)
        yield pa.record_batch(
            {
                "word": nothing,
                "toxic": [batch["toxic"].true_count],
                "texts": [len(batch)],
            }
        )
        for rows in chunks(batch["text"]):
            words, owners = _tokenize(batch["text"][rows])
            coded = pc.dictionary_encode(words)
            width = len(coded.dictionary)
            cells = np.sort(owners * width + coded.indices.to_numpy())
            texts, codes = np.divmod(
                cells[np.diff(cells, prepend=-1) > 0], max(width, 1)
            )
            in_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[texts]
            yield pa.record_batch(
                {
                    "word": coded.dictionary,
                    "toxic": np.bincount(codes[in_toxic], minlength=width),
                    "texts": np.bincount(codes, minlength=width),
                }
            )


@contextmanager
def corpus_risk(corpus: DataFrame, vocabulary: list[str]) -> Iterator[RiskFunction]:
    """The ``Risk`` on all of a corpus. Its features stay on the executors; a call is one job."""
    blocks = checkpoint(_build_feature_blocks(corpus, vocabulary))
    width = len(vocabulary)
    n_texts, n_cells = blocks.agg(F.sum("texts"), F.sum("cells")).first()
    most, fewest = ((n_texts + n_cells) // cells + 1 for cells in _CELLS_PER_TASK)
    tasks = max(min(corpus.sparkSession.sparkContext.defaultParallelism, most), fewest)
    depth = max(math.ceil(math.log(tasks, _FAN_IN)), 1)
    spread = blocks.repartition(tasks).rdd.mapPartitions(
        partial(_merge_blocks_into_tiles, width=width)
    )
    spread.persist(StorageLevel.MEMORY_AND_DISK)

    def risk(point: np.ndarray) -> np.ndarray:
        def add(total: np.ndarray, own: ColumnMajorFeatures) -> np.ndarray:
            return total + own.clean_loss(point)

        return spread.treeAggregate(0.0, add, np.add, depth) / n_texts

    try:
        yield risk
    finally:
        spread.unpersist()


def _merge_blocks_into_tiles(
    blocks: Iterable[Row], width: int
) -> Iterator[ColumnMajorFeatures]:
    """Blocks joined up to about ``_CELLS_PER_TILE`` texts and cells."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        if (size := size + block.texts + block.cells) >= _CELLS_PER_TILE:
            yield ColumnMajorFeatures.of(WordFeatures.of_blocks(held, width))
            held, size = [], 0
    if held:
        yield ColumnMajorFeatures.of(WordFeatures.of_blocks(held, width))


def _build_feature_blocks(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The features of ``texts``, with a row per chunk of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                found = WordFeatures.of(batch["text"][rows], vocabulary)
                yield pa.record_batch(
                    {
                        "texts": [found.shape[0]],
                        "cells": [len(found.values)],
                        "lengths": [found.lengths.tobytes()],
                        "columns": [found.columns.tobytes()],
                        "values": [found.values.tobytes()],
                    }
                )

    return texts.mapInArrow(run, _BLOCK_SCHEMA)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of letters and digits in lower case, and the number of the text that each is in."""
    spaced = pc.replace_substring_regex(texts.fill_null(""), r"[^\pL\pN\s]+", " ")
    pieces = pc.ascii_split_whitespace(pc.utf8_lower(spaced))
    words = pieces.flatten()
    owners = np.repeat(np.arange(len(texts)), pieces.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), owners[is_word]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
