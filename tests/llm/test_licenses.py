"""Tests for license detection. All copyright holders and files are fictional."""

import random
import re
import time
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.license_templates import TEMPLATES, Phrase, Signature, Template
from shelfrank.llm.licenses import select_cue_words, scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.texts import make_prose

FULL_TEXTS = dict(reversed(TEMPLATES))
WORDS = st.lists(st.sampled_from(["a", "bb", "ccc", "dddd"]), min_size=2, max_size=12)


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def dice(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def find_phrase_positions(phrase, words):
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def reference_matches(text, tokenized_templates):
    """Yield exact phrase matches and each template's best span from every sentence or line start, by brute force."""
    words = tokenize(text)
    text_bigrams = set(pairwise(words))
    boundaries = {
        0,
        *accumulate(
            len(tokenize(segment)) for segment in re.split(r"[.!?]\s|\n", text)
        ),
    }
    for template, tokens, bigrams in tokenized_templates:
        if dice(text_bigrams & bigrams, bigrams) < 0.8:
            continue
        if isinstance(template, Phrase):
            yield from (
                (-len(bigrams), len(tokens), pos, template.license)
                for pos in find_phrase_positions(tokens, words)
            )
            continue
        for start in boundaries:
            neg_dice, end = min(
                (-dice(set(pairwise(words[start:end])), bigrams), end)
                for end in boundaries
            )
            if -neg_dice >= 0.8:
                yield neg_dice * len(
                    set(pairwise(words[start:end])) & bigrams
                ), end - start, start, ""


def reference_scan(texts, templates=TEMPLATES):
    """Yield the expected scan rows: document ID, best license, its Dice coefficient, all licenses and match type."""
    tokenized_templates = [
        (template, tokenize(template.text), set(pairwise(tokenize(template.text))))
        for template in templates
    ]
    for doc_id, text in texts:
        selected_spans, matches = set(), []
        for _, length, start, phrase_license in sorted(
            reference_matches(text, tokenized_templates)
        ):
            span, passage = (
                range(start, start + length),
                tokenize(text)[start : start + length],
            )
            if any(
                other != span and set(other) & set(span) for other in selected_spans
            ):
                continue
            selected_spans.add(span)
            passage_bigrams = set(pairwise(passage))
            template_scores = [
                (-dice(passage_bigrams, bigrams), t.license)
                for t, _, bigrams in tokenized_templates
                if type(t) is Template
            ]
            signature_licenses = [
                t.license
                for t, tokens, _ in tokenized_templates
                if type(t) is Signature and find_phrase_positions(tokens, passage)
            ]
            best_match = (
                (min(template_scores)[0], min(signature_licenses), "signature")
                if signature_licenses
                else (*min(template_scores), "template")
            )
            matches.append(
                (0, phrase_license, "phrase") if phrase_license else best_match
            )
        neg_dice, license, matched_by = min(matches, default=(0, None, None))
        yield doc_id, license, -neg_dice or None, sorted(
            {match[1] for match in matches}
        ), matched_by


def test_query_matches_brute_force_reference(spark, medium_dir):
    expected = [
        *reference_scan(
            queries.read_input(spark, medium_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    ]
    assert len({row[1] for row in expected}) > 4
    assert_rows_equal(queries.license_scan(spark, medium_dir), expected)


def test_scan_matches_reference_for_adjacent_noisy_notices(documents):
    rng = random.Random(0)
    notices = [
        template.text.split() for template in TEMPLATES if len(template.text) < 600
    ]

    def add_noise(words):
        return "".join(
            word + rng.choices([" ", "\n", " too "], [20, 2, 1])[0] for word in words
        )

    texts = [
        "\n".join(map(add_noise, rng.sample(notices, rng.randint(1, 3))))
        for _ in range(150)
    ]
    expected = [*reference_scan(enumerate(texts))]
    assert {row[4] for row in expected} >= {"template", "phrase", None}
    assert_rows_equal(scan_licenses(documents(texts)).drop("text"), expected)


def test_distinguishes_standard_notices_of_related_licenses(documents):
    def make_gnu_header(work_type, name, versions):
        return (
            f"This {work_type} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU "
            f"{name} Public\nLicense as published by the Free Software Foundation; {versions}."
        )

    or_later = "either version {} of the License, or (at your option) any later version"
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial-{} 4.0 International License."
    cases = {
        make_gnu_header(
            "program", "Affero General", or_later.format(3)
        ): "AGPL-3.0-or-later",
        make_gnu_header(
            "library", "Lesser General", or_later.format(3)
        ): "LGPL-3.0-or-later",
        make_gnu_header(
            "library", "Lesser General", or_later.format(2.1)
        ): "LGPL-2.1-or-later",
        make_gnu_header("program", "General", or_later.format(2)): "GPL-2.0-or-later",
        make_gnu_header(
            "program", "General", "version 2 of the License"
        ): "GPL-2.0-only",
        "This work is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        cc_notice.format("NoDerivatives"): "CC-BY-NC-ND-4.0",
        cc_notice.format("ShareAlike"): "CC-BY-NC-SA-4.0",
        "This project is licensed under the Apache 2.0 License.": "Apache-2.0",
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
    }
    expected = [
        (doc_id, name, 1.0, [name], "template")
        for doc_id, name in enumerate(cases.values())
    ]
    negated_notice = (
        "Contrary to what some say, this is not available under the MIT License."
    )
    result_df = scan_licenses(documents([*cases, negated_notice])).drop("text")
    assert_rows_equal(
        result_df, [*expected, (len(cases), "MIT", None, ["MIT"], "phrase")]
    )


@pytest.mark.parametrize(
    ("line", "licenses"),
    [
        ("all rights", []),
        ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        ("under the MIT License", ["MIT"]),
    ],
)
def test_large_document_with_repeated_cue_words_scans_within_time_limit(
    documents, line, licenses
):
    result_df = scan_licenses(
        documents([f"{line}\n" * (2**20 // len(line)) + "x rights reserved"])
    )
    start_time = time.monotonic()
    assert (
        result_df.first().licenses == licenses and time.monotonic() - start_time < 120
    )


def test_detects_licenses_regardless_of_formatting(documents):
    header = "".join(
        f"// {line}\n"
        for line in f"Copyright 2020 Nobody\n\n{FULL_TEXTS['Apache-2.0']}".split("\n")
    )
    filler = make_prose(2_000, 0)
    cases = {
        f"MIT Licence\n\nCopyright (c) 2001 Nobody\n\n{FULL_TEXTS['MIT'].upper()}": [
            "MIT"
        ],
        FULL_TEXTS["BSD-2-Clause"].replace("THE COPYRIGHT HOLDER", "NOBODY"): [
            "BSD-2-Clause"
        ],
        FULL_TEXTS["BSD-3-Clause"].replace("\n", " "): ["BSD-3-Clause"],
        header + filler: ["Apache-2.0"],
        f"{filler}. Released under the MIT licence! {filler}\nLicensed under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        FULL_TEXTS["MIT"][:300]: [],
        "She lost her driving license under the bridge, and reserved all her rights.": [],
    }
    assert_rows_equal(
        scan_licenses(documents(cases)).select("text", "licenses"), cases.items()
    )


def test_detects_multi_paragraph_license_inside_long_page(documents):
    before, after = (
        "\n\n".join(f"{make_prose(60, seed)}." for seed in seeds)
        for seeds in (range(9), range(9, 18))
    )
    groups = [
        [name]
        for name in (
            "MIT",
            "ISC",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "Apache-2.0",
            "GPL-3.0-or-later",
        )
    ]
    groups += [["BSD-2-Clause", "BSD-3-Clause", "MIT"]]
    pages = [
        "\n\n".join([before, *map(FULL_TEXTS.get, names), after]) for names in groups
    ]
    result_df = scan_licenses(
        documents(pages + [page.replace("\n", " ") for page in pages])
    )
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "dice"),
        [(*row, 1.0) for row in enumerate(groups * 2)],
    )


def test_detects_long_license_and_ignores_licenses_it_quotes(documents):
    names = ["Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    names += [
        f"{name}-only"
        for name in (
            "GPL-1.0",
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-2.0",
            "LGPL-2.1",
            "LGPL-3.0",
        )
    ]
    texts = {name: text for name, text in TEMPLATES if len(text) > 5_000}
    pages = {
        name: f"{make_prose(300, 1)}\n\n{texts[name]}\n\n{make_prose(300, 2)}"
        for name in names
    }
    # These two texts are synthetic: each is a related license with its name replaced.
    pages["AGPL-3.0-only"] = texts["GPL-3.0-only"].replace(
        "GNU General", "GNU Affero General"
    )
    pages["CC-BY-NC-4.0"] = texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")
    result_df = scan_licenses(documents(pages.values())).select("doc_id", "licenses")
    assert_rows_equal(result_df, enumerate([name] for name in pages))


def test_detects_notice_anywhere_in_sentence(documents):
    cases = {
        "This project is licensed under the MIT License": ["MIT"],
        "All of our code is available under the terms of the ISC\nlicence - see the file for details.": [
            "ISC"
        ],
        "Maps are under CC BY-SA 4.0 and tools under the Apache License 2.0": [
            "Apache-2.0",
            "CC-BY-SA-4.0",
        ],
        "Use it under the GNU General Public License, version 2 or later.": [
            "GPL-2.0-or-later"
        ],
        "It is sold under the terms of the\nNobody License, and was written under the MIT dome.": [],
    }
    assert_rows_equal(
        scan_licenses(documents(cases)).select("text", "licenses"), cases.items()
    )


def test_scan_matches_reference_for_repetitive_lines(documents):
    rng = random.Random(0)
    templates = [Template("long", "a b c d e a c e b"), Template("short", "c d e a c")]
    lines = [
        "a b c",
        "d",
        "e a",
        "c e b",
        "x",
        "a b",
        "c d e",
        "",
        "y z",
        "a c",
        "e",
        "d\n" * 9,
        "e a\n" * 20,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 24))) for _ in range(300)]
    expected = [*reference_scan(enumerate(texts), templates)]
    assert {row[1] for row in expected} == {"long", "short", None}
    assert 10 < sum(row[1] is not None for row in expected) < 290
    assert_rows_equal(scan_licenses(documents(texts), templates).drop("text"), expected)


def test_size_bounds_are_inclusive_and_ties_break_by_license_name(documents):
    templates = [
        Template("second", "a b c d e f g"),
        Template("first", "a b c d e f g"),
        Template("none", "a"),
    ]
    result_df = scan_licenses(
        documents(["a b c d e", "a b c d e f g h i j", "a b c d", "a"]), templates
    )
    expected = [(0, "first", 0.8), (1, "first", 0.8), (2, None, None), (3, None, None)]
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)
    assert scan_licenses(documents(["a b"]), []).first().licenses == []


@given(WORDS, WORDS, st.sampled_from([0.3, 0.8, 1.0]))
def test_every_match_contains_a_cue_word(template, passage, min_dice):
    if dice(set(pairwise(template)), set(pairwise(passage))) >= min_dice:
        assert set(select_cue_words(set(pairwise(template)), min_dice)) & set(passage)


def test_scan_plan_has_no_python_udfs_shuffles_or_joins(spark, small_dir):
    plan = (
        queries.license_scan(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", plan)
