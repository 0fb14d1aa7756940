"""A quality classifier that learns from trusted documents and unlabelled ones, without any rejected example.

It minimises the non-negative unbiased risk of Kiryo et al. (2017). The share of good documents among the
unlabelled ones, which that risk needs, is estimated by the best-bin rule of Garg et al. (2021).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    derive_columns,
    map_batches,
)
from corkboard.llm.columns import unique_column_name, sanitize_text
from corkboard.llm.words import WordIndex, rolling_hashes
from corkboard.sources.scratch import drop_materialized, materialize_with_metrics

# The most trusted documents that a model is fitted on. The unlabelled ones all count.
SAMPLE_ROWS = 20_000

# Sums over a corpus of up to so many documents are taken in this process, which spares a job for each step.
_LOCAL_ROWS = 20_000
_BLOCK_ROWS = 4096

# Starting a task costs as much as summing tens of thousands of rows, so a sum takes another core for each so many.
_ROWS_PER_CORE = 100_000

ACCEPTED_SCORE = 0.7

# The kinds of characters whose shares are features. Other ASCII symbols, control codes and the rest of
# Unicode make three more kinds.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
)

_SHORT_WORD, _LONG_WORD = 3, 20
_FEATURES = len(_CHARACTER_KINDS) + 3 + 7
_FEATURE_COLUMNS = [f"feature_{number}" for number in range(_FEATURES)]

# Each feature bends at the trusted documents' mean, and where its tails begin, in standard deviations from it.
_BENDS = (0.0, 3.0, 6.0)
_CENTRAL_WEIGHTS = slice(1, 1 + 2 * _FEATURES)
_TAIL_WEIGHTS = slice(1 + 2 * _FEATURES, None)
_WEIGHTS = 1 + 2 * len(_BENDS) * _FEATURES
_LEAST_SPREAD = 0.02

_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4

# Central weights act on every document and overfit most easily, so they decay by this over the trusted rows.
_CENTRAL_DECAY = 0.5

# Given the margins of the trusted and the unlabelled rows, the slope of a loss at each of them.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# What a block of unlabelled rows from half 0 or 1 of the corpus adds to a sum, and that sum over each whole half.
TermFn = Callable[["_SparseBasis", int], np.ndarray | int]
SumFn = Callable[[TermFn], np.ndarray]


def _build_byte_class_table() -> np.ndarray:
    """For each byte a row with 1 under its kind; none for the bytes that continue a character."""
    symbol, control, wide = range(len(_CHARACTER_KINDS), len(_CHARACTER_KINDS) + 3)
    listed = {
        ord(character): kind
        for kind, characters in enumerate(_CHARACTER_KINDS)
        for character in characters
    }
    kinds = np.zeros((256, wide + 1))
    for byte in range(128):
        kinds[
            byte, listed.get(byte, symbol if chr(byte).isprintable() else control)
        ] = 1
    kinds[0xC0:, wide] = 1
    return kinds


def _count_repeats(hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """How many of each text's hashes equal another of it, not counting the first of each value."""
    keys = np.sort(owners << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=texts)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each whole text: its kinds of characters, word lengths, repetition and size."""
    words = WordIndex(texts)
    count = len(texts)
    owners = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    histograms = [
        np.bincount(text, minlength=256)
        for text in np.split(words.data, words.bounds[1:-1])
    ]
    characters = np.array(histograms) @ _build_byte_class_table()
    pairs = words.run_starts(2)
    triples = words.run_starts(3)
    notable_words = [
        np.bincount(owners[lengths <= _SHORT_WORD], minlength=count),
        np.bincount(owners[lengths >= _LONG_WORD], minlength=count),
        np.bincount(owners[pairs[hashes[pairs] == hashes[pairs + 1]]], minlength=count),
        _count_repeats(hashes, owners, count),
        _count_repeats(rolling_hashes(hashes, 3)[triples], owners[triples], count),
    ]
    size = characters.sum(axis=1)
    word_count = np.maximum(words.counts, 1)
    shares = np.column_stack(
        [characters / np.maximum(size, 1)[:, None], *(notable_words / word_count)]
    )
    # Roots even out the spread of small and large shares.
    return np.column_stack(
        [np.sqrt(shares), np.log1p(size / word_count), np.log1p(words.counts)]
    )


@dataclass(frozen=True)
class StoredFeatures:
    """A scratch table of ``count`` documents: the ``doc_id``, ``half`` of the corpus and ``text_features`` of each."""

    rows: DataFrame
    count: int


def store_features(documents: DataFrame) -> StoredFeatures:
    """Read the texts once. The result can stand for ``documents`` both in the fit and in scoring."""
    halved = documents.select(
        "doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), 2).alias("half")
    )
    added = ", ".join(f"{name} double" for name in _FEATURE_COLUMNS)
    rows = derive_columns(
        halved,
        ["doc_id", "half"],
        [sanitize_text()],
        lambda texts: extract_text_features(texts).T,
        added,
    )
    stored, measured = materialize_with_metrics(rows, documents=F.count("*"))
    return StoredFeatures(stored, measured["documents"])


def _derive_from_features(
    rows: DataFrame, keep: Sequence[str], work: Callable[[np.ndarray], list], added: str
) -> DataFrame:
    """As ``derive``, for rows of ``StoredFeatures``: ``work`` is given the ``text_features`` of each batch."""

    def columns(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:-_FEATURES],
            *work(np.column_stack(batch.columns[-_FEATURES:])),
        ]

    schema = StructType([*rows.select(*keep).schema, *StructType.fromDDL(added)])
    return map_batches(
        rows.select(*keep, *_FEATURE_COLUMNS),
        lambda batches: map(columns, batches),
        schema,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _expand_basis(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """A constant, and for each feature how far it lies above and below each bend, so that both can count."""
    standard = (features - centre) / spread
    beyond = [
        np.log1p(np.maximum(side * standard - bend, 0))
        for bend in _BENDS
        for side in (1, -1)
    ]
    return np.column_stack([np.ones(len(features)), *beyond]).astype(np.float32)


def _to_sparse_basis(basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each feature's signed distance from the centre, and the row, column and value of each entry in the tails.

    A feature lies on only one side of the centre, and seldom in a tail, so most of a ``_basis`` is zero.
    """
    above, below = np.vsplit(basis[:, _CENTRAL_WEIGHTS].T, 2)
    tails = basis[:, _TAIL_WEIGHTS]
    rows, columns = np.nonzero(tails)
    return (
        np.ascontiguousarray(above - below),
        rows.astype(np.int32),
        columns.astype(np.int16),
        tails[rows, columns],
    )


class _SparseBasis:
    """A ``_basis`` that is given ``_without_zeros``. A vector multiplies it from either side, as it would the whole."""

    # Makes NumPy leave ``vector @ self`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(
        self,
        distances: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        tails: np.ndarray,
    ):
        above = np.maximum(distances, 0)
        self.central = np.concatenate([above, above - distances], dtype=float)
        self.rows = rows.astype(int)
        self.columns = columns.astype(int)
        self.tails = tails.astype(float)

    def __len__(self) -> int:
        return self.central.shape[1]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        of_tails = np.bincount(
            self.rows, self.tails * weights[_TAIL_WEIGHTS][self.columns], len(self)
        )
        return weights[0] + weights[_CENTRAL_WEIGHTS] @ self.central + of_tails

    def __rmatmul__(self, slopes: np.ndarray) -> np.ndarray:
        of_tails = np.bincount(
            self.columns, self.tails * slopes[self.rows], _WEIGHTS - _TAIL_WEIGHTS.start
        )
        return np.concatenate([[slopes.sum()], self.central @ slopes, of_tails])


def _minimise_with_adam(
    gradient_at: Callable[[np.ndarray], np.ndarray], trusted_rows: Sequence[int]
) -> np.ndarray:
    """Linear weights by full-batch Adam. Straying far from the trusted documents can only lower a score.

    There is a model for each of ``trusted_rows``. They step together, so that they share each pass over the corpus.
    """
    weights, momentum, energy = np.zeros((3, len(trusted_rows), _WEIGHTS), np.float32)
    decay = np.full_like(weights, _WEIGHT_DECAY)
    decay[:, _CENTRAL_WEIGHTS] += _CENTRAL_DECAY / np.array(trusted_rows)[:, None]
    for step in range(1, _STEPS + 1):
        gradient = gradient_at(weights).astype(np.float32) + decay * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        energy = 0.99 * energy + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
        )
        weights[:, _TAIL_WEIGHTS] = np.minimum(weights[:, _TAIL_WEIGHTS], 0)
    return weights


def _fit_logistic_weights(
    halves: Sequence[np.ndarray], sums: SumFn, counts: np.ndarray
) -> np.ndarray:
    """For each half, the weights with the least logistic loss of its trusted against its unlabelled rows."""

    def gradient_at(weights: np.ndarray) -> np.ndarray:
        trusted = [
            (_sigmoid(rows @ own) - 1) @ rows / len(rows)
            for rows, own in zip(halves, weights, strict=True)
        ]
        return (
            sums(lambda rows, half: _sigmoid(rows @ weights[half]) @ rows)
            / counts[:, None]
            + trusted
        )

    sizes = list(map(len, halves))
    return (
        _minimise_with_adam(gradient_at, sizes)
        if min(*sizes, *counts)
        else np.zeros((2, _WEIGHTS))
    )


def non_negative_risk(prior: float) -> LossGradientFn:
    """The risk ``prior * R(trusted as good) + max(0, R(unlabelled as bad) - prior * R(trusted as bad))``.

    R is the mean sigmoid loss. The second term estimates the loss on bad documents. Below zero it shows
    overfitting, so the step then raises it instead.
    """

    def slopes(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        good = _sigmoid(trusted)
        unknown = _sigmoid(unlabelled)
        at_good = prior * good * (1 - good)
        at_unknown = unknown * (1 - unknown)
        if unknown.mean() < prior * good.mean():
            return at_good, -at_unknown
        return -2 * at_good, at_unknown

    return slopes


def _minimise_pu_risk(
    trusted: np.ndarray, sums: SumFn, count: int, prior: float
) -> np.ndarray:
    """The weights with the least ``non_negative_risk`` over all ``count`` unlabelled rows."""
    slopes = non_negative_risk(prior)

    def gradient_at(weights: np.ndarray) -> np.ndarray:
        def loss_and_gradient(rows: _SparseBasis, _: int) -> np.ndarray:
            scores = _sigmoid(rows @ weights[0])
            return np.append(scores.sum(), scores * (1 - scores) @ rows)

        means = sums(loss_and_gradient).sum(axis=0) / count
        # Only their mean score decides which way the unlabelled rows pull, so one margin with that score tells.
        pooled = 2 * np.arctanh(np.clip(2 * means[:1] - 1, -1 + 1e-15, 1 - 1e-15))
        at_trusted, at_pooled = slopes(trusted @ weights[0], pooled)
        return (
            at_trusted @ trusted / len(trusted) + np.copysign(1, at_pooled) * means[1:]
        )

    return _minimise_with_adam(gradient_at, [len(trusted)])[0]


def estimate_prior(trusted: np.ndarray, sums: SumFn, counts: np.ndarray) -> float:
    """The share of good rows among the unlabelled ones. Each half is scored by a model that hasn't seen it.

    Above a high enough score all rows are good, so there the ratio of the two shares is the prior. The cut is
    the one with the least upper confidence bound.
    """
    halves = trusted[0::2], trusted[1::2]
    weights = _fit_logistic_weights(halves, sums, counts)

    def margins(rows: np.ndarray | _SparseBasis, half: int) -> np.ndarray:
        return (rows @ weights[1 - half]).astype(np.float32)

    scores = np.concatenate([margins(rows, half) for half, rows in enumerate(halves)])
    cuts = np.quantile(scores, np.linspace(0, 0.9, 91))[:, None]
    of_trusted = (scores >= cuts).mean(axis=1)
    of_unlabelled = (
        sums(lambda rows, half: (margins(rows, half) >= cuts).sum(axis=1)).sum(axis=0)
        / counts.sum()
    )
    margin = 1.5 * (len(trusted) ** -0.5 + counts.sum() ** -0.5)
    best = np.argmin((of_unlabelled + margin) / of_trusted)
    return float(np.clip(of_unlabelled[best] / of_trusted[best], 0.01, 0.99))


@dataclass(frozen=True)
class QualityModel:
    """About a hundred weights over ``text_features``, and the estimated share of good documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(cls, trusted: np.ndarray, documents: StoredFeatures) -> QualityModel:
        centre = trusted.mean(axis=0)
        spread = np.maximum(trusted.std(axis=0), _LEAST_SPREAD)
        trusted = _expand_basis(trusted, centre, spread).astype(float)
        with _corpus_aggregator(documents, centre, spread) as sums:
            counts = sums(lambda rows, _: len(rows))
            prior = estimate_prior(trusted, sums, counts)
            return cls(
                centre,
                spread,
                _minimise_pu_risk(trusted, sums, counts.sum(), prior),
                prior,
            )

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (_expand_basis(features, self.centre, self.spread) * self.weights).sum(
                axis=1, dtype=float
            )
        )


def _stop_python_workers(context: SparkContext) -> None:
    """Free the Python workers of RDD tasks, which Arrow tasks don't reuse. One that leaves its input unread exits."""
    tasks = 4 * context.defaultParallelism
    context.parallelize([None] * tasks, tasks).foreachPartition(lambda _: None)


@contextmanager
def _corpus_aggregator(
    documents: StoredFeatures, centre: np.ndarray, spread: np.ndarray
) -> Iterator[SumFn]:
    """Sums over the ``_basis`` of every document. Each task hands back only its sums."""

    def in_blocks(rows: Iterator[Row]) -> Iterator[list[tuple]]:
        while len(block := np.array([tuple(row) for row in islice(rows, _BLOCK_ROWS)])):
            halves, features = block[:, 0], block[:, 1:]
            yield [
                _to_sparse_basis(
                    _expand_basis(features[halves == half], centre, spread)
                )
                for half in (0, 1)
            ]

    def by_half(term: TermFn) -> Callable[[list[tuple]], np.ndarray]:
        return lambda block: np.array(
            [term(_SparseBasis(*rows), half) for half, rows in enumerate(block)]
        )

    stored = documents.rows.select("half", *_FEATURE_COLUMNS)
    tasks = min(
        1 + documents.count // _ROWS_PER_CORE,
        stored.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = (
        stored.coalesce(tasks)
        .rdd.mapPartitions(in_blocks)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        if documents.count <= _LOCAL_ROWS:
            held = blocks.collect()
            yield lambda term: sum(map(by_half(term), held))
        else:
            yield lambda term: blocks.map(by_half(term)).sum()
        _stop_python_workers(blocks.context)
    finally:
        blocks.unpersist()


def _sample_features(
    documents: StoredFeatures, ids: DataFrame, rows: int, seed: int
) -> np.ndarray:
    """The features of at most ``rows`` documents, chosen by a hash of their ids and in a fixed order."""
    drawn = ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows)
    chosen = documents.rows.join(F.broadcast(drawn), "doc_id", "semi")

    def packed(features: np.ndarray) -> list[pa.Array]:
        return [
            to_binary_array(features.ravel(), np.arange(len(features) + 1) * _FEATURES)
        ]

    features = _derive_from_features(chosen, ["doc_id"], packed, "features binary")
    sample = (
        features.orderBy("doc_id", "features")
        .limit(rows)
        .toArrow()["features"]
        .combine_chunks()
    )
    return (
        to_byte_buffer(sample)[0].view(float).reshape(-1, _FEATURES)
        if len(sample)
        else np.empty((0, _FEATURES))
    )


def fit_quality_model(
    documents: DataFrame | StoredFeatures,
    trusted: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel | None:
    """Learn from the documents whose ``doc_id`` is in ``trusted``, with all documents as the unlabelled mixture.

    Every row counts as unlabelled, and at most ``sample_rows`` as trusted. Returns None if no document is trusted.
    """
    stored = (
        documents
        if isinstance(documents, StoredFeatures)
        else store_features(documents)
    )
    try:
        ids = stored.rows.select("doc_id").dropna().distinct()
        good = _sample_features(
            stored,
            ids.join(trusted.select("doc_id"), "doc_id", "semi"),
            sample_rows,
            seed=1,
        )
        return QualityModel.fit(good, stored) if len(good) else None
    finally:
        if stored is not documents:
            drop_materialized(stored.rows)


def score_quality(
    documents: DataFrame | StoredFeatures,
    model: QualityModel | None,
    keep: Sequence[str] = ("doc_id",),
    name: str = "score",
) -> DataFrame:
    """The columns ``keep`` with a score from 0 to 1 for every row, which depends on its text alone.

    A text without words, as a null one, scores 0. Without a model nothing speaks against the others: all score 1.
    Of the documents' columns, ``StoredFeatures`` have only ``doc_id`` to keep.
    """

    def score(features: np.ndarray) -> list[np.ndarray]:
        has_words = features[:, -1] > 0
        return [has_words * (model.score(features) if model else 1.0)]

    if isinstance(documents, StoredFeatures):
        return _derive_from_features(documents.rows, keep, score, f"{name} double")
    return derive_columns(
        documents,
        keep,
        [sanitize_text()],
        lambda texts: score(extract_text_features(texts)),
        f"{name} double",
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None, accepted: float = ACCEPTED_SCORE
) -> DataFrame:
    """The rows that score at least ``accepted``, unchanged."""
    score = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, documents.columns, score)
        .filter(F.col(score) >= accepted)
        .drop(score)
    )
