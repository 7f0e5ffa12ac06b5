"""A quality classifier that compares a text's compressed size under two Zstandard dictionaries.

One dictionary is trained on high-quality texts and the other on low-quality texts. The raw score is the difference
in compressed size per input byte. It is calibrated on texts held out from dictionary training.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressionDict, ZstdCompressor, train_dictionary

from shelfrank.functions.arrays import chunk_slices
from shelfrank.llm.documents import apply_text_udf
from shelfrank.llm.labelled import (
    Calibration,
    Sample,
    SampleLimits,
    sample_labelled_docs,
)

# Minimum sample count and total size that Zstandard needs to train a dictionary.
_MIN_SAMPLES, _MIN_BYTES = 8, 256


@dataclass(frozen=True)
class CompressionSettings:
    dictionary_bytes: int = 2**18
    level: int = 3
    sample: SampleLimits = SampleLimits()


class CompressionDictionaries(NamedTuple):
    good: bytes
    bad: bytes
    level: int

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the ``good`` dictionary relative to the ``bad`` one, per byte of each full text."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        good_sizes, bad_sizes = (
            self._sizes(dictionary, encoded) for dictionary in (self.good, self.bad)
        )
        return (bad_sizes - good_sizes) / np.fromiter(
            (max(len(text), 1) for text in encoded), np.int64
        )

    def _sizes(self, dictionary: bytes, texts: list[bytes]) -> np.ndarray:
        compressor = ZstdCompressor(
            self.level, ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return np.fromiter((len(compressor.compress(text)) for text in texts), np.int64)


class CompressionClassifier(NamedTuple):
    dictionaries: CompressionDictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls, sample: Sample, settings: CompressionSettings = CompressionSettings()
    ) -> "CompressionClassifier":
        is_holdout = sample.folds == 0
        good, bad = (
            sample.texts.filter(~is_holdout & (sample.labels == label))
            for label in (True, False)
        )
        dictionaries = CompressionDictionaries(
            _train_dictionary(good, settings),
            _train_dictionary(bad, settings),
            settings.level,
        )
        raw_scores = dictionaries.differences(sample.texts.filter(is_holdout))
        return cls(dictionaries, Calibration.fit(raw_scores, sample.labels[is_holdout]))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration.probabilities(self.dictionaries.differences(texts))
        )


def train_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
) -> CompressionClassifier:
    """Train a classifier on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``quality``)."""
    return CompressionClassifier.fit(
        sample_labelled_docs(docs, labels, settings.sample), settings
    )


def score_by_compression(
    docs: DataFrame, classifier: CompressionClassifier
) -> DataFrame:
    """Add ``score``, the probability of high quality, computed from each row's full text alone without a shuffle.

    Text too short to compress (null, empty, blank or a few symbols) carries no signal. It is scored as a size
    difference of zero, which may pass a low threshold; the length rule in ``quality_rules`` filters it out.
    A classifier trained without any labels scores every text 0.5.
    """
    return docs.withColumn(
        "score",
        apply_text_udf(docs, classifier.probabilities, "double", chunk_bytes=2**22),
    )


def _train_dictionary(texts: pa.Array, settings: CompressionSettings) -> bytes:
    """Train a Zstandard dictionary on the distinct, non-empty texts.

    If the texts are too few or too short to train on, their concatenation is used as the dictionary when it fits
    in ``dictionary_bytes``, and is otherwise split into more samples.
    """
    samples = [
        text for text in texts.unique().cast(pa.large_binary()).to_pylist() if text
    ]
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) < _MIN_BYTES:
        joined = b"\n".join(samples)
        if len(joined) <= settings.dictionary_bytes:
            return joined
        samples = [
            joined[span]
            for span in chunk_slices(len(joined), len(joined) // _MIN_SAMPLES)
        ]
    return train_dictionary(
        settings.dictionary_bytes, samples, k=200, d=6, level=settings.level
    ).as_bytes()
