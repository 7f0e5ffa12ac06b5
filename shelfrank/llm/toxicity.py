"""Toxicity scoring with weak supervision, based on Ratner et al., "Data Programming" (2016).

1. Voters (labelling functions) are applied to every document: built-in lexicons and patterns, plus lexicons learned
   from any available labelled texts, in any language.
2. A generative label model estimates voter accuracies and correlations from all the votes. It converts the votes
   on a text into the posterior probability that the text is toxic.
3. A logistic regression over words and stems is trained on those posteriors. It alone produces the score, so it also
   detects abusive terms that no voter lists but that co-occur with listed ones.

A stem can be abusive in one word and harmless in another. Both the lexicons and the regression therefore distinguish
stems that occur in one word form in a text from those that occur in several.

The label model is fitted on all distinct texts. The lexicons and the regression use samples capped by ``SampleLimits``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from shelfrank.functions.arrays import segment_offsets, to_numpy
from shelfrank.functions.draws import draw
from shelfrank.llm.documents import chunks, apply_text_udf, clean_text_column
from shelfrank.llm.label_model import LabelModel, fit_label_model
from shelfrank.llm.labelled import (
    N_FOLDS,
    Sample,
    SampleLimits,
    sample_labelled_docs,
    sigmoid,
)
from shelfrank.llm.minhash import Banding
from shelfrank.llm.voters import (
    TOXIC,
    VOTERS,
    NO_STEMMING,
    Held,
    LexiconVoter,
    VoterEnsemble,
    Voter,
    lookup_by_term_and_form_count,
    iter_stems,
)
from shelfrank.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_ngrams
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.sources.parquet import create_local_table
from shelfrank.sources.scratch import materialize, scratch_scope

# Texts that share most of their word bigrams collide in one of these MinHash bands.
_NEAR_DUPLICATE_BANDING = Banding(bands=12, rows=4)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Truncating words to ``stem_letters`` letters groups inflected forms in any language.

    A term enters a learned lexicon if it adds at least ``min_support`` more toxic texts than clean ones. The
    regression keeps the ``max_terms`` most predictive terms per stem length and uses an L1 coefficient of ``penalty``.
    Up to ``max_forms`` distinct words with the same stem each contribute evidence.
    """

    voters: tuple[Voter, ...] = VOTERS
    stem_letters: tuple[int, ...] = (4, 5, 6, 7, NO_STEMMING)
    max_forms: int = 3
    min_support: int = 3
    max_terms: int = 2_000
    penalty: float = 0.5
    dropout: float = 0.5
    n_steps: int = 400
    sample: SampleLimits = SampleLimits()


class TermClassifier(NamedTuple):
    """A logistic regression on term presence, with term hashes and weights for each stem length.

    Each array in ``weights`` has a row per term and a column per count of distinct word forms in a text.
    """

    stem_letters: tuple[int, ...]
    terms: list[pd.Index]
    weights: list[np.ndarray]
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), self.bias)
        for stems, terms, weights in zip(
            iter_stems(texts, self.stem_letters), self.terms, self.weights, strict=True
        ):
            matches = stems.held(terms)
            margins += np.bincount(
                matches.rows,
                lookup_by_term_and_form_count(weights, matches),
                len(texts),
            )
        return pa.array(sigmoid(margins))


class ToxicityModel(NamedTuple):
    panel: VoterEnsemble
    label_model: LabelModel
    classifier: TermClassifier

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each voter's estimated coverage and accuracy, the voter it depends on, and their correlation."""
        voters = self.panel.voters
        model = self.label_model
        rows = []
        coverages = model.coverages
        accuracies = model.accuracies
        correlations = model.correlations
        for i, parent in enumerate(model.parents):
            dependency = (
                (voters[parent].name, correlations[i, parent])
                if parent != i
                else (None, None)
            )
            rows.append(
                (
                    voters[i].name,
                    voters[i].side,
                    coverages[i],
                    accuracies[i],
                    *dependency,
                )
            )
        schema = "voter string, side int, coverage double, accuracy double, depends_on string, correlation double"
        return create_local_table(spark, rows, schema)


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on the documents. ``labels`` (``doc_id``, ``toxic``) may be partial or empty.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id or a text resolve to 1, and
    duplicate texts count once. The result does not depend on partitioning.
    """
    texts = docs.select(col("doc_id").cast("long"), clean_text_column().alias("text"))
    known_labels = labels.where(col("toxic").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    known_labels = materialize(
        known_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    )

    def aggregate_by_text(**extra_columns: Column) -> DataFrame:
        hashed_docs = texts.withColumns(
            {"digest": xxhash64("text"), **extra_columns}
        ).drop("text")
        by_digest = skew_join(hashed_docs, known_labels, ["doc_id"], "left").groupBy(
            "digest"
        )
        aggregates = (F.max(name).alias(name) for name in ("label", *extra_columns))
        return materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *aggregates).drop("digest")
        )

    labelled_sample = _balanced_sample(texts, aggregate_by_text(), settings.sample)
    ensemble = VoterEnsemble(
        [*settings.voters, *learn_lexicons(*labelled_sample, settings)]
    )
    votes_df = aggregate_by_text(
        votes=apply_text_udf(
            texts, lambda chunk: pa.array(ensemble.votes(chunk)), "long"
        )
    )
    label_model = fit_label_model(votes_df, [voter.side for voter in ensemble.voters])

    @arrow_udf("int")
    def predict_label(votes: pa.Array) -> pa.Array:
        return pa.array(
            (label_model.posteriors(to_numpy(votes)) > 0.5).astype(np.int32)
        )

    training_labels = votes_df.withColumn(
        "label", coalesce("label", predict_label("votes"))
    )
    sample, sample_weights = _balanced_sample(texts, training_labels, settings.sample)
    votes = np.concatenate(
        [ensemble.votes(sample.texts[chunk]) for chunk in chunks(sample.texts)]
    )
    # As in the label model itself, a known label overrides the votes.
    posteriors = label_model.posteriors(votes)
    posteriors = np.where(
        (posteriors > 0.5) == sample.labels, posteriors, sample.labels
    )
    classifier = fit_classifier(sample.texts, posteriors, sample_weights, settings)
    return ToxicityModel(ensemble, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, computed from the full text alone without a shuffle.

    Each word counts once regardless of text length, so surrounding text does not dilute abuse. Null and empty texts
    score the same as any text with no known terms. A model trained on no documents scores every text 0.5.
    """
    return docs.withColumn(
        "score", apply_text_udf(docs, model.classifier.probabilities, "double")
    )


def _balanced_sample(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[Sample, np.ndarray]:
    """Sample up to half the row limit per ``label``, with weights of mean 1 that restore the true class balance."""
    labels = labels.select("doc_id", col("label").alias("quality")).dropna()
    class_counts = dict(labels.groupBy("quality").count().collect())
    sort_key = draw(limits.seed, "class", "doc_id")
    strata = (
        labels.where(col("quality") == label)
        .orderBy(sort_key)
        .limit(limits.max_rows // 2)
        for label in (0, 1)
    )
    sample = _deduplicate_sample(sample_labelled_docs(texts, union_all(strata), limits))
    classes = sample.labels.astype(np.int64)
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[classes]
        / np.bincount(classes)[classes]
    )
    return sample, weights * len(weights) / max(weights.sum(), 1)


def _deduplicate_sample(sample: Sample) -> Sample:
    """Drop near-duplicates so that harmless words in a toxic text with many variants do not look predictive."""
    keys = []
    for chunk in chunks(sample.texts):
        words = TokenizedTexts(sample.texts[chunk])
        # Add a constant shingle to every text so that no shingle set is empty.
        shingles = np.insert(
            hash_ngrams(words.hashes, 2), segment_offsets(words.counts), GOLDEN_RATIO_64
        )
        keys.append(_NEAR_DUPLICATE_BANDING.keys(shingles, words.counts + 1))
    bands = pd.DataFrame(np.vstack(keys) + sample.labels[:, None])
    is_first = ~np.any([bands[band].duplicated() for band in bands], axis=0)
    return Sample(
        sample.texts.filter(is_first), sample.labels[is_first], sample.folds[is_first]
    )


class _Incidence(NamedTuple):
    """A sample's sparse document-term matrix, with ``terms`` as its vocabulary."""

    terms: np.ndarray
    held: Held

    @classmethod
    def of(cls, texts: pa.Array, stem_length: int) -> "_Incidence":
        parts = []
        for chunk in chunks(texts):
            stems = next(iter_stems(texts[chunk], [stem_length]))
            unique_hashes = pd.unique(stems.cut.hashes)
            matches = stems.held(pd.Index(unique_hashes))
            parts.append(
                (
                    matches.rows + chunk.start,
                    unique_hashes[matches.columns],
                    matches.n_forms,
                )
            )
        rows, hashes, n_forms = map(np.concatenate, zip(*parts, strict=True))
        columns, terms = pd.factorize(hashes)
        return cls(terms, Held(rows, columns, n_forms))

    def term_sums(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum ``values`` over the texts that contain it."""
        return np.bincount(self.held.columns, values[self.held.rows], len(self.terms))

    def only(self, term_idx: np.ndarray) -> "_Incidence":
        columns = pd.Index(term_idx).get_indexer(self.held.columns)
        return _Incidence(
            self.terms[term_idx],
            self.held._replace(columns=columns).where(columns >= 0),
        )

    def by_forms(self, max_forms: int) -> list["_Incidence"]:
        """Return one matrix per form-count threshold: at least one word form, at least two, and so on."""
        return [
            self._replace(held=self.held.where(self.held.n_forms > threshold))
            for threshold in range(max_forms)
        ]


def learn_lexicons(
    sample: Sample, weights: np.ndarray, settings: ToxicitySettings
) -> Iterator[LexiconVoter]:
    """For each stem length and held-out fold, learn a lexicon that requires one word form and one that requires two.

    The lexicons make different errors, which the label model can detect.
    """
    if not sample.labels.any():
        return
    text_gains = np.where(
        sample.labels, 1.0, -np.maximum(weights / weights[sample.labels][0], 1)
    )
    for stem_length in settings.stem_letters:
        incidences = _Incidence.of(sample.texts, stem_length).by_forms(
            min(settings.max_forms, 2)
        )
        selected_terms = {
            (min_forms, fold): _greedy_set_cover(
                incidence, text_gains * (sample.folds != fold), settings.min_support
            )
            for min_forms, incidence in enumerate(incidences, 1)
            for fold in range(N_FOLDS)
        }
        stem_by_hash = _spellings(
            sample.texts.filter(sample.labels),
            stem_length,
            set().union(*selected_terms.values()),
        )
        for (min_forms, fold), terms in selected_terms.items():
            if terms:
                words = " ".join(sorted(stem_by_hash[term] for term in terms))
                yield LexiconVoter(
                    f"learned_{stem_length or 'whole'}_{min_forms}_{fold}",
                    TOXIC,
                    words,
                    stem_length,
                    min_forms,
                )


def _greedy_set_cover(
    incidence: _Incidence, text_gains: np.ndarray, min_gain: float
) -> list[int]:
    """Greedily select terms by total gain, counting each toxic text only for the first term that covers it."""
    candidates = incidence.only(
        np.flatnonzero(incidence.term_sums(text_gains) >= min_gain)
    )
    text_gains = text_gains.copy()
    terms = []
    while (gains := candidates.term_sums(text_gains)).max(initial=0) >= max(
        min_gain, 1
    ):
        covered_rows = candidates.held.rows[candidates.held.columns == gains.argmax()]
        text_gains[covered_rows] = np.minimum(text_gains[covered_rows], 0)
        terms.append(int(candidates.terms[gains.argmax()]))
    return terms


def _spellings(texts: pa.Array, stem_length: int, terms: set[int]) -> dict[int, str]:
    stem_by_hash = {}
    for chunk in chunks(texts):
        if missing := terms - stem_by_hash.keys():
            stems = next(iter_stems(texts[chunk], [stem_length])).cut
            for i in np.flatnonzero(
                np.isin(stems.hashes, np.array([*missing], np.uint64))
            ):
                stem_by_hash[int(stems.hashes[i])] = stems.data[
                    stems.starts[i] : stems.ends[i]
                ].decode()
    return stem_by_hash


def fit_classifier(
    texts: pa.Array,
    posteriors: np.ndarray,
    weights: np.ndarray,
    settings: ToxicitySettings,
) -> TermClassifier:
    """Minimise the expected logistic loss under the posteriors, with an L1 penalty.

    Each term has one feature per form count. Features are scaled by their toxic-to-clean log-count ratio (Wang and
    Manning, 2012), so predictive ones are penalised less. Weights are constrained to be non-negative so that adding
    harmless text cannot hide abuse.
    """
    toxic_weights = weights * posteriors
    clean_weights = weights * (1 - posteriors)
    prior = (toxic_weights.sum() + 1) / (weights.sum() + 2)
    terms = []
    rows = []
    columns = []
    scales = []
    for stem_length in settings.stem_letters:
        incidence = _Incidence.of(texts, stem_length)
        levels = incidence.by_forms(settings.max_forms)
        n_toxic, n_clean = (
            np.column_stack([level.term_sums(w) for level in levels])
            for w in (toxic_weights, clean_weights)
        )
        log_ratios = np.log((n_toxic / prior + 1) / (n_clean / (1 - prior) + 1))
        term_scores = (
            (n_toxic - prior * (n_toxic + n_clean)) / np.sqrt(n_toxic + n_clean + 1)
        ).max(axis=1)
        top_idx = np.argsort(-term_scores, kind="stable")[
            : min(settings.max_terms, np.count_nonzero(term_scores > 0))
        ]
        for level_idx, level in enumerate(
            incidence.only(top_idx).by_forms(settings.max_forms)
        ):
            rows.append(level.held.rows)
            columns.append(
                (level.held.columns + sum(map(len, terms))) * settings.max_forms
                + level_idx
            )
        terms.append(pd.Index(incidence.terms[top_idx]))
        scales.append(np.maximum(log_ratios[top_idx], 0).ravel())

    bias, coefs = _fit_rmsprop(
        *map(np.concatenate, (rows, columns, scales)),
        posteriors,
        weights,
        prior,
        settings,
    )
    cumulative_coefs = coefs.reshape(-1, settings.max_forms).cumsum(axis=1)
    return TermClassifier(
        settings.stem_letters,
        terms,
        np.split(cumulative_coefs, np.cumsum([*map(len, terms)])[:-1]),
        bias,
    )


def _fit_rmsprop(
    rows: np.ndarray,
    columns: np.ndarray,
    scales: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[float, np.ndarray]:
    """Fit the bias and feature weights using full-batch projected RMSProp with a decaying learning rate.

    Each step applies term dropout to toxic texts, because unseen texts contain fewer known terms than training texts.
    """
    params = np.append(np.zeros(len(scales)), np.log(prior / (1 - prior)))
    mean_sq_grad = 1.0
    penalties = settings.penalty / np.maximum(scales, 1e-9)
    rng = np.random.default_rng(settings.sample.seed)
    for learning_rate in np.linspace(0.05, 0, settings.n_steps, endpoint=False):
        keep_mask = rng.random(len(rows)) >= settings.dropout * targets[rows]
        errors = weights * (
            sigmoid(
                np.bincount(rows, params[columns] * keep_mask, len(targets))
                + params[-1]
            )
            - targets
        )
        gradient = np.append(
            np.bincount(columns, errors[rows] * keep_mask, len(scales)) + penalties,
            errors.sum(),
        )
        mean_sq_grad = 0.97 * mean_sq_grad + 0.03 * np.square(gradient)
        params -= (
            learning_rate
            * np.append(scales, 1)
            * gradient
            / np.sqrt(mean_sq_grad + 1e-2)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return float(params[-1]), params[:-1]
