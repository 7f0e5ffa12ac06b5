"""Quality filtering: two fixed rules on text statistics, then a calibrated logistic regression on n-grams.

The features are hashed word and character n-grams. Each n-gram type is normalized to relative frequencies, so
a margin is a sum of mean weights and scoring needs no feature matrix. Calibration is fitted on out-of-fold
margins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.arrays import segment_offsets, segment_sums
from shelfrank.llm.documents import chunks, pack_row, apply_text_udf, unpack_row
from shelfrank.llm.labelled import (
    N_FOLDS,
    Calibration,
    Sample,
    SampleLimits,
    sample_labelled_docs,
    sigmoid,
)
from shelfrank.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_ngrams

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def base_failed(self, n_words: Counts, n_repeat_words: Counts) -> Counts:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class NgramSettings:
    word_orders: tuple[int, ...] = (1, 2)
    char_orders: tuple[int, ...] = (2, 3, 4)
    feature_bits: int = 18
    epochs: int = 4
    step: float = 16.0
    sample: SampleLimits = SampleLimits()


class NgramModel(NamedTuple):
    weights: np.ndarray
    calibration: Calibration
    settings: NgramSettings

    @classmethod
    def fit(
        cls, sample: Sample, settings: NgramSettings = NgramSettings()
    ) -> "NgramModel":
        """Fit one regression per fold, average their weights, and calibrate on the out-of-fold margins."""
        rows = [
            row
            for chunk in chunks(sample.texts)
            for row in _iter_sparse_rows(sample.texts[chunk], settings)
        ]
        weights = np.zeros(2**settings.feature_bits, np.float32)
        margins = np.zeros(len(rows))
        for fold in range(N_FOLDS):
            fold_weights = _fit_sgd(
                rows, sample.labels, np.flatnonzero(sample.folds != fold), settings
            )
            for row in np.flatnonzero(sample.folds == fold):
                margins[row] = fold_weights[rows[row].features] @ rows[row].values
            weights += fold_weights / N_FOLDS
        return cls(weights, Calibration.fit(margins, sample.labels), settings)

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        mean_weights = (
            segment_sums(self.weights.take(features), counts, np.float64)
            / np.maximum(counts, 1)
            for features, counts in _hash_ngrams(texts, words, self.settings)
        )
        return self.calibration.probabilities(sum(mean_weights))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NgramSettings = NgramSettings(),
    thresholds: QualityThresholds = QualityThresholds(),
) -> NgramModel:
    """Train on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``quality``).

    The model's score only matters for texts that pass the base rules, so it is fitted and calibrated on those.
    """
    sample = sample_labelled_docs(docs, labels, settings.sample)
    text_chunks = (sample.texts[chunk] for chunk in chunks(sample.texts))
    n_words, *_, n_repeat_words = np.hstack(
        [compute_text_statistics(texts, TokenizedTexts(texts)) for texts in text_chunks]
    )
    passing = ~thresholds.base_failed(n_words, n_repeat_words)
    return NgramModel.fit(
        Sample(
            sample.texts.filter(passing), sample.labels[passing], sample.folds[passing]
        ),
        settings,
    )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, the model's ``probability``, and ``kept``.

    A text fails the base rules if it has too few words (including null and empty texts) or too many repeated words. It
    is kept if it passes them and scores at least ``min_probability``. A model trained without labels keeps every
    passing text. Each row is evaluated independently on its full text, without a shuffle.
    """
    names = (*STATISTIC_COLUMNS, "base_failed", "kept", "probability")
    return unpack_row(
        _apply_quality_rules(docs, model, thresholds),
        {name: col(name) for name in names},
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return unpack_row(_apply_quality_rules(docs, model, thresholds).where("kept"), {})


def _apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: QualityThresholds
) -> DataFrame:
    def score_texts(texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts)
        columns = [
            *compute_text_statistics(texts, words),
            model.probabilities(texts, words),
        ]
        return pa.StructArray.from_arrays(columns, [*STATISTIC_COLUMNS, "probability"])

    schema = (
        ", ".join(f"{name} long" for name in STATISTIC_COLUMNS) + ", probability double"
    )
    scored = docs.select(
        pack_row(docs), apply_text_udf(docs, score_texts, schema).alias("measured")
    ).select("row", "measured.*")
    base_failed = thresholds.base_failed(col("n_words"), col("n_repeat_words"))
    should_keep = ~base_failed & (col("probability") >= thresholds.min_probability)
    return scored.withColumns({"base_failed": base_failed, "kept": should_keep})


def compute_text_statistics(texts: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text.

    These count words, characters within words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and
    words inside any five-word window that occurs more than once in the text.
    """
    counts = np.zeros((len(texts), 3), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        chars = text.translate(None, _NOT_WORD_CHARS)
        counts[row] = (
            len(chars),
            len(chars) - len(chars.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
        )

    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_hashes = (
        hash_ngrams(words.hashes, REPEAT_WINDOW)
        + words.owners().view(np.uint64) * GOLDEN_RATIO_64
    )[starts]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.starts), np.bool_)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return [words.counts, *counts.T, segment_sums(is_repeated, words.counts, np.int64)]


def _hash_ngrams(
    texts: pa.Array, words: TokenizedTexts, settings: NgramSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the concatenated feature indices of all texts and the n-gram count per text."""
    remaining = words.remaining()
    for order in settings.word_orders:
        ngrams = hash_ngrams(words.hashes, order)[remaining >= order]
        yield (ngrams >> (64 - settings.feature_bits)).view(np.int64), np.maximum(
            words.counts - order + 1, 0
        )

    strings = texts.to_pylist()
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    chars = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    ngrams = np.zeros_like(chars)
    is_complete = np.ones(len(chars), np.bool_)
    for order in range(1, max(settings.char_orders, default=0) + 1):
        ngrams = (ngrams + np.roll(chars, order - 1) + 1) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        if order in settings.char_orders:
            yield ngrams[is_complete] >> (32 - settings.feature_bits), np.maximum(
                sizes - order + 1, 0
            )
        is_complete[segment_offsets(sizes)[sizes >= order] + order - 1] = False


class _SparseRow(NamedTuple):
    features: np.ndarray
    values: np.ndarray


def _iter_sparse_rows(texts: pa.Array, settings: NgramSettings) -> Iterator[_SparseRow]:
    by_type = [
        np.split(ngrams, np.cumsum(counts))[:-1]
        for ngrams, counts in _hash_ngrams(texts, TokenizedTexts(texts), settings)
    ]
    for ngrams in zip(*by_type, strict=True):
        counts = np.array([*map(len, ngrams)])
        features, inverse = np.unique(
            np.concatenate(ngrams, dtype=np.int32, casting="unsafe"),
            return_inverse=True,
        )
        yield _SparseRow(
            features,
            np.bincount(inverse, np.repeat(1 / np.maximum(counts, 1), counts)).astype(
                np.float32
            ),
        )


def _fit_sgd(
    rows: list[_SparseRow],
    labels: np.ndarray,
    train_indices: np.ndarray,
    settings: NgramSettings,
) -> np.ndarray:
    """Minimize the logistic loss with SGD, dividing each update by the squared norm of its row."""
    weights = np.zeros(2**settings.feature_bits, np.float32)
    rng = np.random.default_rng(settings.sample.seed)
    row_order = np.concatenate(
        [rng.permutation(train_indices) for _ in range(settings.epochs)]
    )
    for row, step_size in zip(
        row_order,
        np.linspace(settings.step, 0, len(row_order), endpoint=False),
        strict=True,
    ):
        features, values = rows[row]
        if len(features):
            active_weights = weights.take(features)
            error = labels[row] - sigmoid(active_weights @ values)
            weights[features] = (
                active_weights
                + np.float32(step_size * error / (values @ values)) * values
            )
    return weights
