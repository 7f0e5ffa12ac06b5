"""Lexicon and regex labelling functions that vote toxic or clean, or abstain. Individual voters may be noisy."""

from collections.abc import Iterator, Sequence
from copy import copy
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import to_numpy
from shelfrank.llm.decontamination import normalised_words
from shelfrank.llm.words import GOLDEN_RATIO_64, TokenizedTexts

CLEAN, TOXIC = 0, 1
# Sentinel stem length that keeps the whole word.
NO_STEMMING = 0


class LexiconVoter(NamedTuple):
    """Votes if a text contains any of its words, ignoring case. ``letters`` first truncates words to that length.

    Harmless words can share a stem, so ``min_forms`` sets how many distinct words in the text must have it.
    """

    name: str
    side: int
    words: str
    letters: int = NO_STEMMING
    min_forms: int = 1


class RegexVoter(NamedTuple):
    """Votes if an RE2 expression matches anywhere in a text."""

    name: str
    side: int
    expression: str


Voter = LexiconVoter | RegexVoter

# Common English abuse, and signs of civil or formal writing. Other languages are learned from labelled texts.
VOTERS = (
    LexiconVoter(
        "name_calling",
        TOXIC,
        "cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    LexiconVoter(
        "contempt",
        TOXIC,
        "brainless disgusting dumb pathetic repulsive stupid ugly useless worthless",
    ),
    LexiconVoter(
        "dehumanising",
        TOXIC,
        "cockroaches filth garbage parasites savages scum subhuman trash vermin",
    ),
    LexiconVoter("obscenity", TOXIC, "cunt fuck shit twat wank", letters=4),
    LexiconVoter(
        "vulgar_names",
        TOXIC,
        "arsehole asshole bastard bitch dickhead douchebag prick slut whore",
    ),
    LexiconVoter("violence", TOXIC, "behead exterminate lynch slaughter stab strangle"),
    LexiconVoter(
        "courtesy",
        CLEAN,
        "appreciate grateful kindly please sincerely thank thanks welcome",
    ),
    LexiconVoter(
        "formal",
        CLEAN,
        "consequently furthermore hypothesis moreover respectively therefore",
    ),
    RegexVoter(
        "put_down",
        TOXIC,
        r"(?i)\byou(?: are|'re) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    ),
    RegexVoter(
        "threat",
        TOXIC,
        r"(?i)\b(?:i|we)(?: will|'ll| am going to|'m gonna) (?:beat|destroy|hurt|kill) you\b",
    ),
    RegexVoter(
        "death_wish",
        TOXIC,
        r"(?i)\b(?:drop dead|go die|go to hell|hope you die|kill yourself)\b",
    ),
    RegexVoter(
        "dismissal",
        TOXIC,
        r"(?i)\b(?:get lost|nobody likes you|screw you|shut up|shut your)\b",
    ),
    RegexVoter(
        "masked_word",
        TOXIC,
        r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!]ot|m0r[o0]n)",
    ),
    RegexVoter("shouting", TOXIC, r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!"),
    RegexVoter("citation", CLEAN, r"\bet al\.|\bdoi:|\[[0-9]{1,3}\]"),
)


class Held(NamedTuple):
    """A sparse document-term matrix in COO format: text index, term index and count of distinct word forms."""

    rows: np.ndarray
    columns: np.ndarray
    n_forms: np.ndarray

    def where(self, mask: np.ndarray) -> "Held":
        return Held(*(values[mask] for values in self))


class Stems(NamedTuple):
    """Words truncated to a stem length (``cut``) and the hashes of the full words (``forms``)."""

    cut: TokenizedTexts
    forms: np.ndarray

    def held(self, terms: pd.Index) -> Held:
        """Build the document-term matrix for the given stem hashes."""
        term_idx = terms.get_indexer(self.cut.hashes)
        word_idx = np.flatnonzero(term_idx >= 0)
        text_ids = np.searchsorted(np.cumsum(self.cut.counts), word_idx, "right")
        is_first = ~pd.Index(
            self.forms[word_idx] + text_ids.view(np.uint64) * GOLDEN_RATIO_64
        ).duplicated()
        codes, pairs = pd.factorize(
            text_ids[is_first] * 2**32 + term_idx[word_idx[is_first]]
        )
        return Held(*np.divmod(pairs, 2**32), np.bincount(codes))


def iter_stems(texts: pa.Array, stem_lengths: Sequence[int]) -> Iterator[Stems]:
    """For each stem length, yield the texts' normalised words truncated to at most that many letters."""
    words = normalised_words(texts)
    char_starts = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 != 2)
    first_char_idx = np.searchsorted(char_starts, words.starts)
    full_words = copy(words)
    for stem_length in stem_lengths:
        stemmed = full_words
        if stem_length != NO_STEMMING:
            stemmed = copy(words)
            stemmed.ends = np.minimum(
                words.ends, char_starts.take(first_char_idx + stem_length, mode="clip")
            )
        yield Stems(stemmed, full_words.hashes)


class VoterEnsemble:
    """Voters compiled for joint evaluation. Lexicons with the same stem length share one lookup per word."""

    def __init__(self, voters: Sequence[Voter]):
        self.voters = tuple(voters)
        lexicons = {
            bit: voter
            for bit, voter in enumerate(voters)
            if isinstance(voter, LexiconVoter)
        }
        max_forms = max((lexicon.min_forms for lexicon in lexicons.values()), default=1)
        # Per stem length and term: bitmasks of the voters that fire on one word form, on two, and so on.
        masks: dict[int, dict[int, np.ndarray]] = {}
        for bit, lexicon in lexicons.items():
            for term in next(
                iter_stems(pa.array([lexicon.words]), [lexicon.letters])
            ).cut.hashes.tolist():
                form_masks = masks.setdefault(lexicon.letters, {}).setdefault(
                    term, np.zeros(max_forms, np.int64)
                )
                form_masks[lexicon.min_forms - 1 :] |= 1 << bit
        self._lexicons = {
            stem_length: (
                pd.Index(np.array([*term_masks], np.uint64)),
                np.array([*term_masks.values()]),
            )
            for stem_length, term_masks in masks.items()
        }
        self._patterns = {
            bit: voter.expression
            for bit, voter in enumerate(voters)
            if isinstance(voter, RegexVoter)
        }

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with bit i set if voter i fires."""
        votes = np.zeros(len(texts), np.int64)
        for stems, (terms, masks) in zip(
            iter_stems(texts, [*self._lexicons]), self._lexicons.values(), strict=True
        ):
            matches = stems.held(terms)
            np.bitwise_or.at(
                votes, matches.rows, lookup_by_term_and_form_count(masks, matches)
            )
        for bit, expression in self._patterns.items():
            votes[to_numpy(pc.match_substring_regex(texts, expression))] |= 1 << bit
        return votes


def lookup_by_term_and_form_count(table: np.ndarray, matches: Held) -> np.ndarray:
    """Look up each match by term (row) and form count (column), clamping larger counts to the last column."""
    return table[matches.columns, np.minimum(matches.n_forms, table.shape[1]) - 1]
