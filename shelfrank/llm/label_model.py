"""A generative label model that estimates the accuracies and correlations of noisy voters (labelling functions).

Each row has a latent class and a bit mask of the voters that fired on it. Given the class, each voter may depend on
one other voter, so that highly correlated voters are not double-counted. The dependencies form the spanning forest
with maximum mutual information (Chow and Liu, 1968; Friedman, Geiger and Goldszmidt, 1997).

Vote rates and the forest are estimated jointly by expectation-maximisation (EM). Rows are first counted by vote
pattern, and each iteration is one Spark job over those counts that returns voter co-occurrence counts per class.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank.functions.arrays import to_numpy
from shelfrank.llm.labelled import sigmoid
from shelfrank.sources.scratch import materialize, scratch_scope

MAX_VOTERS = 63
# Smoothing prior: the pseudo-count of votes per voter, and the accuracy assumed for those votes.
_PRIOR_VOTES, _PRIOR_ACCURACY = 1.0, 0.8
# Weaker correlations are attributed to the class. Otherwise dependencies could explain away all voter agreement.
_MIN_CORRELATION = 0.3
# Posteriors are rounded to multiples of 1 / _RESOLUTION, so that their sums do not depend on summation order.
_RESOLUTION = 2.0**16


def decode_vote_masks(votes: np.ndarray, n_voters: int) -> np.ndarray:
    """Expand bit masks into a binary matrix with one column per voter."""
    return (votes[:, None] >> np.arange(n_voters)) & 1


class LabelModel(NamedTuple):
    """``joint[y, i, j, a, b]`` is the joint probability of class y, voter i in state a and voter j in state b.

    A voter with no dependency is its own parent.
    """

    sides: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, sides: np.ndarray, cooccurrence: np.ndarray) -> "LabelModel":
        """Build a model from per-class voter ``cooccurrence`` counts, whose last voter is a dummy that always fires."""
        class_sizes = cooccurrence[:, -1, -1]
        vote_counts = cooccurrence[:, -1, :-1]
        both = cooccurrence[:, :-1, :-1]
        rows = vote_counts[:, :, None]
        columns = vote_counts[:, None, :]
        counts = np.stack(
            [
                class_sizes[:, None, None] - rows - columns + both,
                columns - both,
                rows - both,
                both,
            ],
            axis=-1,
        )

        # Distribute the pseudo-counts as if voters were independent, so that no vote pattern has zero probability.
        is_correct = np.arange(2)[:, None] == sides
        prior_votes = _PRIOR_VOTES * np.where(
            is_correct, _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY
        )
        state_priors = np.stack([2 * _PRIOR_VOTES - prior_votes, prior_votes], axis=-1)
        prior = (
            state_priors[:, :, None, :, None]
            * state_priors[:, None, :, None, :]
            / (2 * _PRIOR_VOTES)
        )
        joint = (counts.reshape(prior.shape) + prior) / (
            class_sizes.sum() + 4 * _PRIOR_VOTES
        )

        independent = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = (
            joint * np.log(joint * joint.sum(axis=(3, 4), keepdims=True) / independent)
        ).sum(axis=(0, 3, 4))
        model = cls(sides, joint, np.arange(len(sides)))
        return model._replace(
            parents=_maximum_spanning_forest(
                mutual_info * (model.correlations >= _MIN_CORRELATION)
            )
        )

    @property
    def _with_parents(self) -> np.ndarray:
        """Joint probabilities indexed by class, voter, voter state and parent state."""
        return self.joint[:, np.arange(len(self.sides)), self.parents]

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote mask."""
        voters = np.arange(len(self.sides))
        pair_probs = self._with_parents
        class_priors = pair_probs[:, 0].sum(axis=(1, 2))
        pair_probs = np.where(
            (self.parents == voters)[:, None, None],
            pair_probs.sum(axis=3, keepdims=True),
            pair_probs,
        )
        log_probs_0, log_probs_1 = np.log(
            pair_probs / pair_probs.sum(axis=2, keepdims=True)
        )
        states = decode_vote_masks(votes, len(voters))
        log_likelihood_ratio = (log_probs_1 - log_probs_0)[
            voters, states, states[:, self.parents]
        ].sum(axis=1)
        return sigmoid(np.log(class_priors[1] / class_priors[0]) + log_likelihood_ratio)

    @property
    def coverages(self) -> np.ndarray:
        """The fraction of rows on which each voter fires."""
        return self._with_parents[:, :, 1].sum(axis=(0, 2))

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each voter on the rows where it fires."""
        return (
            self._with_parents[self.sides, np.arange(len(self.sides)), 1].sum(axis=1)
            / self.coverages
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations after controlling for the class."""
        class_priors = self.joint[:, 0, 0].sum(axis=(1, 2))[:, None]
        rates = self._with_parents[:, :, 1].sum(axis=2) / class_priors
        covariances = (
            self.joint[..., 1, 1]
            - (class_priors * rates)[:, :, None] * rates[:, None, :]
        ).sum(axis=0)
        std_devs = np.sqrt((class_priors * rates * (1 - rates)).sum(axis=0))
        return covariances / np.outer(std_devs, std_devs)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each vertex's parent in a maximum spanning forest of the positive-weight edges, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best = np.zeros(len(weights))
    unvisited = np.ones(len(weights), np.bool_)
    while unvisited.any():
        vertex = np.where(unvisited, best, -1).argmax()
        unvisited[vertex] = False
        improved = unvisited & (weights[vertex] > best)
        parents[improved], best[improved] = vertex, weights[vertex, improved]
    return parents


@scratch_scope()
def fit_label_model(
    ballots: DataFrame,
    sides: Sequence[int],
    max_steps: int = 50,
    tolerance: float = 2e-3,
) -> LabelModel:
    """Fit a model on the ``votes`` and ``label`` of all rows, where voter i predicts class ``sides[i]`` when it fires.

    A label of 0 or 1 fixes the row's class. Null means unlabelled, and all rows may be unlabelled. EM starts by
    treating all voters as equally accurate, and converges once no accuracy changes by more than ``tolerance``.
    """
    if not 0 < len(sides) <= MAX_VOTERS:
        raise ValueError(f"need 1 to {MAX_VOTERS} voters, got {len(sides)}")
    sides, patterns = np.array(sides), materialize(
        ballots.groupBy("votes", "label").count()
    )
    pooled_counts = _expected_counts(
        patterns.withColumn("label", lit(0)), len(sides), np.zeros_like
    )
    weights = (2 * sides - 1) / np.maximum(
        np.square(LabelModel.of(sides, pooled_counts).correlations).sum(axis=1), 1
    )

    def initial_posteriors(votes: np.ndarray) -> np.ndarray:
        """Take a soft majority vote in which correlated voters share one vote and a margin of one vote gives 0.5."""
        return sigmoid(3 * (decode_vote_masks(votes, len(sides)) @ weights - 1))

    model = LabelModel.of(
        sides, _expected_counts(patterns, len(sides), initial_posteriors)
    )
    for _ in range(max_steps):
        previous = model
        model = LabelModel.of(
            sides, _expected_counts(patterns, len(sides), model.posteriors)
        )
        if np.abs(model.accuracies - previous.accuracies).max() <= tolerance:
            break
    return model


def _expected_counts(
    patterns: DataFrame, n_voters: int, posteriors: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    shape = (2, n_voters + 1, n_voters + 1)

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros(shape)
        for batch in batches:
            votes = to_numpy(batch["votes"])
            labels = to_numpy(batch["label"].cast(pa.float64()))
            probs = np.where(
                np.isnan(labels),
                np.rint(posteriors(votes) * _RESOLUTION) / _RESOLUTION,
                labels,
            )
            states = np.column_stack(
                [decode_vote_masks(votes, n_voters), np.ones(len(votes))]
            )
            cooccurrence += [
                (states.T * weight * to_numpy(batch["count"])) @ states
                for weight in (1 - probs, probs)
            ]
        cells = np.flatnonzero(cooccurrence)
        yield pa.record_batch({"cell": cells, "n": cooccurrence.ravel()[cells]})

    sums = (
        patterns.mapInArrow(count_cooccurrences, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        to_numpy(sums["cell"]), to_numpy(sums["n"]), np.prod(shape)
    ).reshape(shape)
