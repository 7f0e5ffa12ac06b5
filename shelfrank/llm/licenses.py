"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file, a comment header, or a few paragraphs or a single sentence in a long page. Each text is
therefore split into sentences at line breaks and sentence boundaries, and every span of consecutive sentences is a
candidate passage. Four lossless pruning rules keep this cheap: the text must contain one of the template's cue words,
it must contain enough of the template's bigrams, a span is only extended while its score can still improve, and
sentences that add no new bigram are skipped. The cost per span thus scales with the size of the template rather than
the text. A ``Phrase`` is instead matched exactly at every word position.
"""

import json
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    overlay,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfrank.llm.documents import pack_row, clean_text_column, unpack_row
from shelfrank.llm.license_templates import TEMPLATES, Phrase, Signature, Template
from shelfrank.sources.parquet import create_local_table

# Templates are embedded in the query plan. All SPDX licence texts combined are about a third of this limit.
MAX_TEMPLATE_CHARS = 2**24

# Matches the end of a sentence or a line break.
_SENTENCE_BOUNDARY = r"[.!?]\s|\R"
_TEMPLATE_SCHEMA = "license: string, bigrams: array<string>, cues: array<string>, phrase: array<string>, signs: boolean"
# English stop words appear in almost every text, so they are the last choice for cue words.
_STOP_WORDS = frozenset(
    "a and any as at be by for from in is it not of on or that the this to under with".split()
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Add the best-matching ``license``, its ``dice`` score, all matched ``licenses`` (sorted) and ``matched_by``.

    Each passage is assigned to its most similar template if the score reaches ``min_dice``, with ties broken by
    licence name. Among overlapping passages, only the one with the most shared bigrams, weighted by its Dice
    coefficient, is kept.

    ``matched_by`` is ``template``, ``signature`` if a signature overrode the licence of a template match, or
    ``phrase`` for an exact phrase within a sentence. Phrase matches have a null ``dice`` and rank last, because the
    surrounding sentence may negate them.

    Case, punctuation and whitespace are ignored. Texts with no match, including null and empty ones, get an empty
    array and three nulls. Each row is scanned independently and in full, without a shuffle.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates may hold {MAX_TEMPLATE_CHARS} characters in all; scan for the rest separately"
        )
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    template_array = _json_literal(prepared, f"array<struct<{_TEMPLATE_SCHEMA}>>")
    cues = _json_literal(
        sorted({cue for template in prepared for cue in template["cues"]}),
        "array<string>",
    )

    def scan(found_cues: Column) -> Column:
        candidates = F.filter(
            template_array,
            lambda template: arrays_overlap(template["cues"], found_cues),
        )
        return _match_passages(col("text"), candidates, min_dice)

    words = _tokenize(col("text"))
    matches = when(
        arrays_overlap(words, cues), _let(array_intersect(cues, words), scan)
    ).otherwise(array())
    scanned = docs.select(pack_row(docs), clean_text_column().alias("text")).select(
        "row", matches.alias("matches")
    )
    best = array_min("matches")
    licenses = array_sort(array_distinct("matches.license"))
    dice = when(best["matched_by"] != "phrase", -best["negated_dice"])
    results = {
        "license": best["license"],
        "dice": dice,
        "licenses": licenses,
        "matched_by": best["matched_by"],
    }
    return unpack_row(scanned, results)


def select_cue_words(bigrams: set[tuple[str, str]], min_dice: float) -> list[str]:
    """Select template words, preferring long ones, until a passage with none of them cannot reach ``min_dice``."""
    cues, uncovered, words = (
        [],
        bigrams,
        {word for bigram in bigrams for word in bigram},
    )
    for word in sorted(words, key=lambda word: (word in _STOP_WORDS, -len(word), word)):
        if 2 * len(uncovered) / (len(uncovered) + len(bigrams)) < min_dice:
            break
        cues.append(word)
        uncovered = {bigram for bigram in uncovered if word not in bigram}
    return cues


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> list[dict]:
    """Tokenise templates with the same expression as the texts, dropping those too short to form a bigram."""
    rows = create_local_table(
        spark,
        [(i, template.text) for i, template in enumerate(templates)],
        "at int, text string",
    )
    return [
        {
            "license": templates[i].license,
            "bigrams": sorted({*map(" ".join, pairwise(words))}),
            "cues": select_cue_words(set(pairwise(words)), min_dice),
            "phrase": words if isinstance(templates[i], Phrase) else None,
            "signs": isinstance(templates[i], Signature),
        }
        for i, words in rows.select("at", _tokenize(col("text"))).collect()
        if len(words) > 1
    ]


def _json_literal(value: list, ddl: str) -> Column:
    return from_json(lit(json.dumps(value)), ddl)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _dice_coefficient(n_shared: Column, n_bigrams: Column, template: Column) -> Column:
    return 2 * n_shared / (n_bigrams + F.size(template["bigrams"]))


def _match_passages(text: Column, templates: Column, min_dice: float) -> Column:
    """Return a ``_match_struct`` for each matching passage."""

    def filter_candidates(bigrams: Column) -> Column:
        def add_shared_bigrams(template: Column) -> Column:
            return template.withField(
                "held", array_intersect(bigrams, template["bigrams"])
            )

        def can_match(shared: Column, template: Column) -> Column:
            return (
                _dice_coefficient(F.size(shared), F.size(shared), template) >= min_dice
            )

        short_enough = F.filter(
            templates, lambda template: can_match(bigrams, template)
        )
        return F.filter(
            transform(short_enough, add_shared_bigrams),
            lambda template: can_match(template["held"], template),
        )

    def match_candidates(words: Column, candidates: Column) -> Column:
        def find_spans(sentences: Column, min_table: Column) -> Column:
            def find_template_spans(template: Column) -> Column:
                fuzzy_spans = _best_matching_spans(
                    sentences, min_table, template, min_dice
                )
                return when(template["phrase"].isNull(), fuzzy_spans).otherwise(
                    _exact_phrase_spans(words, template)
                )

            return flatten(transform(candidates, find_template_spans))

        def classify_span(span: Column) -> Column:
            best = _let(
                F.slice(words, span["start"] + 1, span["length"]),
                lambda passage: _best_match(passage, candidates),
            )
            return when(span["quoted"].isNull(), best).otherwise(
                _match_struct(lit(0.0), span["quoted"], "phrase")
            )

        spans = _let(
            _split_sentences(text, words),
            lambda sentences: _let(
                _build_range_min_table(sentences),
                lambda min_table: find_spans(sentences, min_table),
            ),
        )
        return when(
            F.size(candidates) > 0,
            transform(_let(spans, _resolve_overlaps), classify_span),
        )

    def scan(words: Column) -> Column:
        return _let(
            _let(_distinct_bigrams(words), filter_candidates),
            lambda candidates: match_candidates(words, candidates),
        )

    return coalesce(_let(_tokenize(text), scan), array())


def _split_sentences(text: Column, words: Column) -> Column:
    """Group the tokens from ``_index_bigrams`` by sentence or line."""
    start_flags = transform(
        F.split(text, _SENTENCE_BOUNDARY),
        lambda sentence: transform(_tokenize(sentence), lambda _, i: i == 0),
    )
    starts = array_compact(
        transform(
            flatten(start_flags), lambda is_first, position: when(is_first, position)
        )
    )

    def split(tokens: Column, starts: Column) -> Column:
        def slice_sentence(start: Column, i: Column) -> Column:
            return F.slice(
                tokens, start + 1, coalesce(get(starts, i + 1), F.size(tokens)) - start
            )

        return transform(starts, slice_sentence)

    return _let(
        _index_bigrams(words),
        lambda tokens: _let(starts, lambda starts: split(tokens, starts)),
    )


def _index_bigrams(words: Column) -> Column:
    """Return each word's position (``place``), the ``bigram`` it ends, and that bigram's ``previous`` position or 0."""

    def make_token(word: Column, position: Column) -> Column:
        return struct(
            concat_ws(" ", get(words, position - 1), word).alias("bigram"),
            position.alias("place"),
        )

    def link_occurrences(sorted_tokens: Column) -> Column:
        def with_previous(token: Column, i: Column) -> Column:
            prev_token = get(sorted_tokens, i - 1)
            previous = when(
                prev_token["bigram"] == token["bigram"], prev_token["place"]
            ).otherwise(0)
            return struct(
                token["place"].alias("place"),
                previous.alias("previous"),
                token["bigram"].alias("bigram"),
            )

        return sort_array(transform(sorted_tokens, with_previous))

    return _let(sort_array(transform(words, make_token)), link_occurrences)


def _powers_of_two(limit: Column) -> Column:
    """Return 1, 2, 4, ... up to the first power of two that is at least ``limit``."""
    return transform(
        sequence(lit(0), ceil(log2(limit))), lambda power: F.pow(2, power).cast("int")
    )


def _build_range_min_table(sentences: Column) -> Column:
    """Build a sparse table of the minimum ``previous`` position in each window of ``width`` sentences.

    Widths are powers of two, in descending order.
    """

    def make_level(width: Column, positions: Column) -> Column:
        return array(struct(width.alias("width"), positions.alias("places")))

    def add_level(levels: Column, width: Column) -> Column:
        positions = levels[0]["places"]
        merged = transform(
            positions, lambda position, i: least(position, get(positions, i + width))
        )
        return concat(make_level(2 * width, merged), levels)

    base_level = make_level(
        lit(1), transform(sentences, lambda sentence: array_min(sentence["previous"]))
    )
    return aggregate(_powers_of_two(F.size(sentences)), base_level, add_level)


def _next_novel_sentence(min_table: Column, index: Column, start: Column) -> Column:
    """Find the first sentence at or after ``index`` that adds a new bigram to the span beginning at word ``start``.

    Return its index, or an index past the last sentence if there is none.
    """

    def can_skip(level: Column, i: Column) -> Column:
        return get(level["places"], i) > start

    next_index = aggregate(
        min_table,
        index,
        lambda i, level: when(can_skip(level, i), i + level["width"]).otherwise(i),
    )
    return when(can_skip(element_at(min_table, -1), index), next_index).otherwise(index)


def _best_matching_spans(
    sentences: Column, min_table: Column, template: Column, min_dice: float
) -> Column:
    """Return the best-scoring span from each start sentence if it reaches ``min_dice``. Ties go to the shortest."""
    max_shared = F.size(template["held"])

    def annotate_shared(sentence: Column) -> Column:
        shared = F.filter(
            sentence, lambda token: array_contains(template["held"], token["bigram"])
        )
        return struct(sentence.alias("all"), shared.alias("shared"))

    def make_state(
        index: Column, n_bigrams: Column, n_shared: Column, dice: Column, span: Column
    ) -> Column:
        """Build the search state: next sentence index, distinct and shared bigram counts, and best score and span."""
        return _struct(at=index, size=n_bigrams, shared=n_shared, dice=dice, run=span)

    def search_from(
        annotated: Column, first_index: Column, start: Column, strides: Column
    ) -> Column:
        def count_new(tokens: Column) -> Column:
            return F.size(
                F.filter(
                    tokens,
                    lambda token: (token["previous"] <= start)
                    & (token["place"] > start),
                )
            )

        def add_sentence(state: Column, i: Column) -> Column:
            def update_state(counts: Column) -> Column:
                n_bigrams, n_shared = counts[0], counts[1]
                dice = _dice_coefficient(n_shared, n_bigrams, template)
                length = element_at(annotated[i]["all"], -1)["place"] + 1 - start
                span = when(
                    dice > state["dice"], _span_struct(start, length, n_shared * dice)
                ).otherwise(state["run"])
                return make_state(
                    i + 1, n_bigrams, n_shared, greatest(dice, state["dice"]), span
                )

            counts = array(
                state["size"] + count_new(annotated[i]["all"]),
                state["shared"] + count_new(annotated[i]["shared"]),
            )
            return when(i < F.size(annotated), _let(counts, update_state)).otherwise(
                state.withField("at", i)
            )

        def extend(state: Column, _: Column) -> Column:
            return _let(
                _next_novel_sentence(min_table, state["at"], start),
                lambda i: add_sentence(state, i),
            )

        def advance(state: Column, stride: Column) -> Column:
            upper_bound = _dice_coefficient(
                max_shared, state["size"] - state["shared"] + max_shared, template
            )
            can_improve = (
                (state["at"] < F.size(annotated))
                & (upper_bound >= min_dice)
                & (upper_bound > state["dice"])
            )
            return when(
                can_improve, aggregate(array_repeat(lit(0), stride), state, extend)
            ).otherwise(state)

        initial = make_state(
            first_index, lit(0), lit(0), lit(0.0), _span_struct(start, lit(0), lit(0.0))
        )
        return aggregate(strides, initial, advance)

    def search_all_starts(annotated: Column, strides: Column) -> Column:
        def try_start(sentence: Column, i: Column) -> Column:
            # Skip start sentences that contribute to no shared bigram, as dropping one can only improve the score.
            may_contribute = (F.size(sentence["shared"]) > 0) | (
                F.size(get(annotated, i + 1)["shared"]) > 0
            )
            return when(
                may_contribute,
                _let(
                    sentence["all"][0]["place"],
                    lambda start: search_from(annotated, i, start, strides),
                ),
            )

        return F.filter(
            transform(annotated, try_start), lambda best: best["dice"] >= min_dice
        )["run"]

    # F.aggregate cannot exit early, so iterate in strides of doubling size that can each be skipped entirely.
    strides = _powers_of_two(F.size(sentences))
    return _let(
        transform(sentences, annotate_shared),
        lambda annotated: _let(
            strides, lambda strides: search_all_starts(annotated, strides)
        ),
    )


def _exact_phrase_spans(words: Column, template: Column) -> Column:
    """Return the word spans that exactly match the template's phrase."""
    phrase = template["phrase"]

    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, start + 1, F.size(phrase)) == phrase
        )
        return when(
            is_match,
            _span_struct(
                start, F.size(phrase), F.size(template["bigrams"]), template["license"]
            ),
        )

    return array_compact(transform(words, match_at))


def _span_struct(
    start: Column, length: Column, weight: Column, license: Column | None = None
) -> Column:
    """Build a word span that sorts by start position. For phrase matches, the ``quoted`` field holds the licence."""
    return _struct(
        start=start,
        length=length,
        weight=weight.cast("double"),
        quoted=lit(license).cast("string"),
    )


def _resolve_overlaps(runs: Column) -> Column:
    """Apply ``_select_spans_by_weight`` to each independent group of spans, splitting at boundaries no span crosses."""

    def resolve_groups(sorted_spans: Column, offsets: Column) -> Column:
        def resolve_group(offset: Column, i: Column) -> Column:
            size = coalesce(get(offsets, i + 1), F.size(sorted_spans)) - offset
            return _let(
                F.slice(sorted_spans, offset + 1, size), _select_spans_by_weight
            )

        return flatten(transform(offsets, resolve_group))

    def split(sorted_spans: Column, ends: Column) -> Column:
        group_starts = transform(
            sorted_spans,
            lambda span, i: when((i == 0) | (get(ends, i - 1) <= span["start"]), i),
        )
        return _let(
            array_compact(group_starts),
            lambda offsets: resolve_groups(sorted_spans, offsets),
        )

    ends = sort_array(transform(runs, lambda span: span["start"] + span["length"]))
    return _let(
        sort_array(runs),
        lambda sorted_spans: _let(ends, lambda ends: split(sorted_spans, ends)),
    )


def _select_spans_by_weight(runs: Column) -> Column:
    """Greedily select non-overlapping spans by highest weight, then shortest length. ``runs`` must be sorted by start.

    Each selected span is recorded as ``<===>`` in an occupancy mask with one byte per word.
    """
    origin = runs[0]["start"]
    end = array_max(transform(runs, lambda span: span["start"] + span["length"]))

    def empty_mask(length: Column) -> Column:
        return repeat(lit(" "), length).cast("binary")

    def encode_span(span: Column) -> Column:
        return concat(lit("<"), repeat(lit("="), span["length"] - 2), lit(">")).cast(
            "binary"
        )

    def slice_mask(mask: Column, span: Column) -> Column:
        return substring(mask, span["start"] - origin + 1, span["length"])

    def mark_if_free(mask: Column, span: Column) -> Column:
        is_free = slice_mask(mask, span) == empty_mask(span["length"])
        return when(
            is_free, overlay(mask, encode_span(span), span["start"] - origin + 1)
        ).otherwise(mask)

    ranked = sort_array(
        transform(
            runs,
            lambda span: struct(-span["weight"], span["length"], span.alias("run")),
        )
    )
    occupancy = aggregate(ranked["run"], empty_mask(end - origin), mark_if_free)
    return _let(
        occupancy,
        lambda mask: F.filter(
            runs, lambda span: slice_mask(mask, span) == encode_span(span)
        ),
    )


def _match_struct(dice: Column, license: Column, matched_by: str) -> Column:
    """Build a match struct that sorts by descending Dice score."""
    return _struct(negated_dice=-dice, license=license, matched_by=lit(matched_by))


def _best_match(words: Column, templates: Column) -> Column:
    """Return the best template match for a passage. A signature in the passage overrides the matched licence."""

    def score_template(bigrams: Column, template: Column) -> Column:
        dice = _dice_coefficient(
            F.size(array_intersect(bigrams, template["held"])),
            F.size(bigrams),
            template,
        )
        return when(
            template["phrase"].isNull(),
            _match_struct(dice, template["license"], "template"),
        )

    def apply_signature(best: Column) -> Column:
        signatures = F.filter(
            templates,
            lambda template: template["signs"]
            & (F.size(_exact_phrase_spans(words, template)) > 0),
        )
        matches = transform(
            signatures,
            lambda template: _match_struct(
                -best["negated_dice"], template["license"], "signature"
            ),
        )
        return coalesce(array_min(matches), best)

    matches = _let(
        _distinct_bigrams(words),
        lambda bigrams: transform(
            templates, lambda template: score_template(bigrams, template)
        ),
    )
    return _let(array_min(matches), apply_signature)


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    n_pairs = F.size(words) - 1
    pairs = zip_with(
        F.slice(words, 1, n_pairs),
        F.slice(words, 2, n_pairs),
        lambda a, b: concat_ws(" ", a, b),
    )
    return array_distinct(pairs)
