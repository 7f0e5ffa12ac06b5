"""Utilities shared by both quality models: bounded sampling of labelled texts and calibration of raw scores."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from shelfrank.functions.arrays import to_numpy
from shelfrank.functions.draws import SEED, draw
from shelfrank.llm.documents import clean_text_column
from shelfrank.sources.scratch import materialize, scratch_scope

N_FOLDS = 3


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for the uniform sample of whole texts that a model is fitted on in a single process."""

    max_rows: int = 4_000
    max_bytes: int = 16 * 2**20
    seed: int = SEED


class Sample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray
    folds: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> Sample:
    """Sample documents whose ``quality`` in ``labels`` is 0 or 1. The result is independent of partitioning.

    Null ids and other labels are ignored, and conflicting labels resolve to 0. Identical texts are assigned to the
    same fold to prevent leakage between training and calibration data.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        matched.withColumn("draw", draw(limits.seed, "sample", "doc_id"))
        .orderBy("draw")
        .limit(limits.max_rows)
    )
    with scratch_scope():
        rows = docs.select("doc_id", clean_text_column().alias("text")).join(
            broadcast(materialize(sampled)), "doc_id"
        )
        rows = materialize(
            rows.distinct().withColumns(
                {"digest": xxhash64("text"), "size": octet_length("text")}
            )
        )
        sort_keys = ["draw", "digest"]
        sizes = rows.where(col("size") <= limits.max_bytes).select(*sort_keys, "size")
        sizes = sizes.orderBy(*sort_keys).limit(limits.max_rows).toArrow()
        within_budget = docs.sparkSession.createDataFrame(
            sizes.filter(np.cumsum(sizes["size"]) <= limits.max_bytes)
        )
        table = rows.join(broadcast(within_budget), sort_keys, "left_semi").toArrow()
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    return Sample(
        table["text"].combine_chunks(),
        to_numpy(table["label"]) == 1,
        to_numpy(table["digest"]) % N_FOLDS,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Calibration(NamedTuple):
    """A monotonic mapping from raw score to the probability of label 1, stored as interpolation points."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit Platt scaling on score ranks, so that a few outliers cannot flatten the curve.

        Platt's smoothed targets keep the fit finite on separable scores. Empty input gives a constant probability
        of 0.5; single-class input gives the smoothed positive rate.
        """
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        if not (n_positive and n_negative):
            return cls(np.zeros(1), np.array([(n_positive + 1) / (len(labels) + 2)]))
        knots, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        ranks = np.column_stack(
            [(np.cumsum(counts) - counts / 2) / len(scores) - 0.5, np.ones(len(knots))]
        )
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls(
            knots, sigmoid(ranks @ _fit_logistic_regression(ranks[inverse], targets))
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the logistic loss over a few dense features using damped Newton steps."""

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(new_weights) > loss(weights) - 1e-9:
            return weights
        weights = new_weights
