"""Tests for toxicity scoring. All abusive texts are synthetic, and most use an invented language."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfrank.llm import queries
from shelfrank.llm.label_model import fit_label_model
from shelfrank.llm.labelled import SampleLimits
from shelfrank.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from shelfrank.llm.voters import (
    CLEAN,
    TOXIC,
    VOTERS,
    LexiconVoter,
    VoterEnsemble,
    RegexVoter,
)
from shelfrank.llm.words import TokenizedTexts
from tests.helpers import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, make_prose

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = [
    stem + suffix for stem in ("grømp", "xerk") for suffix in ("a", "en", "ish", "oid")
]


def make_toxic_text(seed, words=SLURS):
    return " ".join(
        [
            make_prose(30, seed),
            *random.Random(seed).sample(words, 3),
            make_prose(10, -seed),
        ]
    )


def score_texts(documents, model, texts):
    return [
        score
        for _, score in sorted(
            score_toxicity(documents(texts), model).select("doc_id", "score").collect()
        )
    ]


@pytest.fixture(scope="module")
def corpus(documents, table):
    """Return documents and labels for half of them. A third of the documents are near-duplicates of one toxic text."""
    texts = [
        make_toxic_text(doc_id) if doc_id % 5 == 0 else make_prose(43, doc_id)
        for doc_id in range(400)
    ]
    texts += [
        replace_words(make_toxic_text(0), i % 30, mark=f"x{i}") for i in range(200)
    ]
    return documents(texts), table(
        [
            (doc_id, int(doc_id % 5 == 0 or doc_id >= 400))
            for doc_id in range(0, 600, 2)
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


def test_label_model_recovers_voter_accuracies_and_correlation_without_labels(spark):
    rng = np.random.default_rng(0)
    polarities = [TOXIC, TOXIC, TOXIC, TOXIC, CLEAN, TOXIC]
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.7, 0.5, 0.6, 0.4, 0.05, 0],
        [0.02, 0.05, 0.01, 0.15, 0.4, 0],
    )
    voted = rng.random(vote_rates.shape) < vote_rates
    voted[:, 5] = voted[:, 3] & (rng.random(len(true_labels)) < 0.9)
    votes_table = pa.table(
        {
            "votes": voted @ 2 ** np.arange(6),
            "label": pa.nulls(len(true_labels), pa.int32()),
        }
    )
    label_model = fit_label_model(spark.createDataFrame(votes_table), polarities)

    expected_accuracies = [
        (true_labels[mask] == polarity).mean()
        for mask, polarity in zip(voted.T, polarities, strict=True)
    ]
    np.testing.assert_allclose(label_model.accuracies, expected_accuracies, atol=0.05)
    assert label_model.parents[5] == 3 or label_model.parents[3] == 5
    assert (
        label_model.correlations[3, 5] > 0.9
        and abs(label_model.correlations[0, 1]) < 0.05
    )
    # Two correlated votes form a majority but should carry less weight than two independent votes.
    correlated, independent = label_model.posteriors(np.array([0b101000, 0b000011]))
    assert correlated < 0.2 and independent > 0.9


def test_voters_match_whole_words_stems_and_patterns():
    lexicons = LexiconVoter("a", TOXIC, "Grømp xerk"), LexiconVoter(
        "b", TOXIC, "grømpish", 4
    )
    ensemble = VoterEnsemble([*lexicons, RegexVoter("c", CLEAN, "^é.*!$")])
    cases = {
        "a GRØMP.": 0b011,
        "grømling": 0b010,
        "grø xerks agrømp": 0,
        "é—xerk!": 0b101,
        "": 0,
    }
    assert ensemble.votes(pa.array(cases)).tolist() == [*cases.values()]


def test_lexicon_voter_respects_min_forms():
    ensemble = VoterEnsemble(
        [
            LexiconVoter(f"in_{n}", TOXIC, "grømp xerk", 4, min_forms=n)
            for n in (1, 2, 3)
        ]
    )
    cases = {
        "xerka XERKA xerka": 0b001,
        "xerka grømpa": 0b001,
        "xerk, xerka": 0b011,
        " ".join(SLURS): 0b111,
        "": 0,
    }
    assert ensemble.votes(pa.array(cases)).tolist() == [*cases.values()]


def test_learns_stem_that_is_toxic_only_in_multiple_forms(documents, table):
    forms = [f"blorg{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnp"]
    texts = [
        (
            make_toxic_text(doc_id, forms)
            if doc_id % 10 == 0
            else f"{make_prose(42, doc_id)} {forms[doc_id // 3 % 25] * (doc_id % 3 == 0)}"
        )
        for doc_id in range(400)
    ]
    trained_model = train_toxicity_model(
        documents(texts),
        table(
            [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)], LABELS_SCHEMA
        ),
    )
    suffixes = ["blorgeth blorgix blorgak", "blorgak", "blorgak " * 9]
    multi_form_score, *single_form_scores = score_texts(
        documents,
        trained_model,
        [f"{make_prose(40, 900)} {suffix}" for suffix in suffixes],
    )
    assert multi_form_score > 0.5 > max(single_form_scores)


def test_generalizes_to_unseen_word_forms_in_unknown_language(documents, model):
    toxic_texts = [
        make_toxic_text(900),
        f"{make_prose(40, 901)} GRØMPETTE, xerkful {make_prose(9, 902)}",
    ]
    toxic_texts += [f"{make_prose(60_000, 903)} {make_toxic_text(904)}"]
    clean_texts = [
        make_prose(43, 905),
        make_prose(60_000, 903),
        make_prose(30, 0),
        "",
        None,
    ]
    scores = score_texts(documents, model, toxic_texts + clean_texts)
    assert (
        min(scores[: len(toxic_texts)]) > 0.5 and max(scores[len(toxic_texts) :]) < 0.1
    )


def test_classifier_generalizes_beyond_voters_without_labels(spark, documents, table):
    insults = ["idiot", "stupid", "scum", "shut up", "bastard"]
    texts = [
        (
            f"{make_toxic_text(doc_id, insults)} numbskull"
            if doc_id % 5 == 0
            else make_prose(43, doc_id)
        )
        for doc_id in range(300)
    ]
    trained_model = train_toxicity_model(documents(texts), table([], LABELS_SCHEMA))
    out_of_lexicon_text = f"{make_prose(40, 900)} numbskull"
    assert not trained_model.panel.votes(pa.array([out_of_lexicon_text])).any()
    toxic_score, clean_score = score_texts(
        documents, trained_model, [out_of_lexicon_text, make_prose(40, 900)]
    )
    assert toxic_score > 0.5 > clean_score
    report = {row.voter: row for row in trained_model.voter_report(spark).collect()}
    assert len(report) == len(VOTERS) and report["name_calling"].accuracy > 0.9
    assert report["name_calling"].coverage == pytest.approx(
        sum("idiot" in text for text in texts) / 300, abs=0.01
    )


def test_scores_match_reference_for_edge_case_texts(documents, model):
    def reference_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        classifier = model.classifier
        margin = classifier.bias
        for prefix_length, terms, weights in zip(*classifier[:3], strict=True):
            n_forms = Counter(word[: prefix_length or None] for word in set(words))
            term_indices = terms.get_indexer(
                TokenizedTexts(pa.array([" ".join(n_forms)])).hashes
            )
            margin += sum(
                weights[index][:n][-1]
                for index, n in zip(term_indices, n_forms.values(), strict=True)
                if index >= 0
            )
        return 1 / (1 + math.exp(-margin))

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_toxic_text(7).upper()]),
        *[(None, "xerka " * 50)] * 2,
    ]
    docs_df = documents(rows).withColumns(
        {name: lit("mine") for name in ("votes", "label", "a.b", "SCORE")}
    )
    assert_rows_equal(
        score_toxicity(docs_df, model),
        [(*row, "mine", "mine", "mine", reference_score(row[1])) for row in rows],
    )


def test_training_handles_edge_case_rows_and_respects_max_terms(
    corpus, documents, table
):
    docs_df = corpus[0].union(
        documents(
            [
                (None, "xerka"),
                (None, None),
                *((1_000, text) for text in EDGE_CASE_TEXTS * 2),
            ]
        )
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("votes", "label", "digest", "toxic", "quality")}
    )
    labels_df = corpus[1].union(
        table([(None, 1), (1, None), (3, 7), (0, 0), (5_000, 1)], LABELS_SCHEMA)
    )
    settings = ToxicitySettings(
        voters=VOTERS[:1], sample=SampleLimits(max_rows=200), max_terms=50
    )
    trained_model = train_toxicity_model(docs_df, labels_df, settings)
    assert max(map(len, trained_model.classifier.terms)) == 50
    toxic_score, clean_score = score_texts(
        documents, trained_model, [make_toxic_text(900), make_prose(43, 900)]
    )
    assert toxic_score > 0.5 > clean_score


def test_empty_training_set_gives_neutral_scores(documents, table):
    empty_model = train_toxicity_model(documents([]), table([], LABELS_SCHEMA))
    assert score_toxicity(documents([]), empty_model).collect() == []
    assert score_texts(documents, empty_model, [None, "idiot"]) == [0.5, 0.5]


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    labels_df = queries.read_input(spark, medium_dir, "labels")
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)

    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_input(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), rows)
