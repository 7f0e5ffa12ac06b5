import random
import re
import tracemalloc
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import minhash, queries
from shelfrank.llm.minhash import Banding, find_verified_edges
from shelfrank.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from shelfrank.llm.text_sketches import band_entries, sketch
from shelfrank.operators.components import find_component_roots
from tests.helpers import assert_rows_equal, inject_failure
from tests.llm.texts import (
    replace_words,
    make_prose,
    find_connected_components,
    ngrams,
    words_of,
)


def similar(left, right):
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared) >= 0.8


def wrap_text(text, words_per_line):
    words = text.split(" ")
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def reference_blocks(text, min_words):
    boundaries = sorted(
        {0, *accumulate(len(words_of(line)) for line in text.split("\n"))}
    )
    blocks = set(
        pairwise(
            [
                0,
                *accumulate(
                    len(words_of(part)) for part in re.split(r"(?a)\n\s*\n", text)
                ),
            ]
        )
    )
    for boundary in boundaries:
        blocks.add(
            (
                boundary,
                min(
                    (end for end in boundaries if end - boundary >= min_words),
                    default=boundary,
                ),
            )
        )
        blocks.add(
            (
                max(
                    (start for start in boundaries if boundary - start >= min_words),
                    default=boundary,
                ),
                boundary,
            )
        )
    return [(start, end) for start, end in blocks if end - start >= min_words]


def reference_block_removals(texts, min_words):
    shingles = {doc_id: ngrams(words_of(text), 5) for doc_id, text in texts.items()}
    first_ends = {}
    spans = [
        (doc_id, *block)
        for doc_id, text in texts.items()
        for block in reference_blocks(text or "", min_words)
    ]
    blocks = {
        (doc_id, start, end): set(shingles[doc_id][start : end - 4])
        for doc_id, start, end in spans
    }
    for (doc_id, start, end), root in sorted(
        find_connected_components(blocks, similar).items()
    ):
        indexed_shingles = enumerate(shingles[doc_id][start : end - 4], start)
        duplicates = {
            pos: shingle
            for pos, shingle in indexed_shingles
            if first_ends.setdefault((root, shingle), (doc_id, pos + 5))
            <= (doc_id, start)
        }
        if len(set(duplicates.values())) / len(blocks[doc_id, start, end]) >= 0.8:
            yield doc_id, range(min(duplicates), max(duplicates) + 5)


def reference_removals(texts, min_words=50):
    """Return the word positions to remove from each text by comparing all paragraphs, blocks and windows."""
    removed = {doc_id: set() for doc_id in texts}
    first_ends = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        for start, window in enumerate(ngrams(words_of(text), min_words)):
            if first_ends.setdefault(window, (doc_id, start + min_words)) <= (
                doc_id,
                start,
            ):
                removed[doc_id].update(range(start, start + min_words))
        end = 0
        for words in map(words_of, (text or "").split("\n")):
            start, end = end, end + len(words)
            if len(words) >= min_words:
                paragraphs[doc_id, start, end] = set(ngrams(words, 5))
    for (doc_id, start, end), root in find_connected_components(
        paragraphs, similar
    ).items():
        if (doc_id, start, end) != root:
            removed[doc_id].update(range(start, end))
    for doc_id, positions in reference_block_removals(texts, min_words):
        removed[doc_id].update(positions)
    return removed


def word_positions_in_spans(text, spans):
    word_offsets = (
        word.start() for word in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
    )
    return {
        pos
        for pos, offset in enumerate(word_offsets)
        if any(start <= offset < end for start, end in spans)
    }


def test_query_matches_brute_force_reference(spark, small_dir):
    texts = dict(
        queries.read_input(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_removals(texts)
    rows = queries.repeated_passages(spark, small_dir).collect()
    assert {
        row.doc_id: word_positions_in_spans(texts[row.doc_id], row.removed_spans)
        for row in rows
    } == expected
    assert all(row.n_removed_words == len(expected[row.doc_id]) for row in rows)
    assert 0 < sum(row.has_repeats for row in rows) < len(rows) / 2


def test_removes_expected_spans_for_small_examples(documents):
    paragraph = make_prose(80, 1)
    passage = make_prose(50, 2)
    short_passage = make_prose(49, 3)
    intra_doc_repeat = make_prose(60, 4)
    source = f"{paragraph}\nintro {passage} outro\n{short_passage}"
    cases = {
        (1, source): source,
        (2, source): "",
        (3, f"títle\n\n{replace_words(paragraph, 40)}\nend"): "títle\n\nend",
        (4, f"before {passage.replace(' ', chr(10), 3)} after"): "before after",
        (5, f"also {short_passage} fine"): f"also {short_passage} fine",
        (6, replace_words(paragraph, 20, 60, mark="y")): replace_words(
            paragraph, 20, 60, mark="y"
        ),
        (
            7,
            f"{intra_doc_repeat}\nbetween\n{intra_doc_repeat}\n",
        ): f"{intra_doc_repeat}\nbetween",
        (7, "same id, other text"): "same id, other text",
        (None, f" {passage} {make_prose(30, 6)}"): make_prose(30, 6),
        (None, f"{passage} nearly-the-same-paragraph"): "",
        (8, None): None,
        (9, ""): "",
    }
    docs_df = documents(
        [*cases, (4, f"before {passage.replace(' ', chr(10), 3)} after")]
    )
    expected = [(doc_id, text) for (doc_id, _), text in cases.items()] + [
        (4, "before after")
    ]
    rows = remove_duplicate_spans(docs_df).collect()
    assert_rows_equal([row[:2] for row in rows], expected)
    assert [row[2:] for row in rows if row.doc_id == 3] == [
        (80, [(7, 7 + len(replace_words(paragraph, 40)))])
    ]
    assert_rows_equal(
        deduplicate_substrings(docs_df),
        [row for row in expected if row not in [(2, ""), (None, "")]],
    )


def test_removes_line_wrapped_near_duplicates_and_keeps_surrounding_text(
    documents, either_size
):
    passage = make_prose(80, 11)
    line = make_prose(80, 12)
    column_text = make_prose(200, 13)
    intra_doc_repeat = make_prose(80, 14)
    sources = [
        wrap_text(passage, 10),
        line,
        wrap_text(column_text, 1),
        wrap_text(make_prose(200, 15), 2),
    ]
    cases = {text: text for text in sources} | {
        f"title\n{wrap_text(replace_words(passage, 40), 10)}\nend": "title\nend",
        wrap_text(replace_words(passage, 35), 47): "",
        f"other title\n\n{wrap_text(replace_words(line, 40), 7)}\n\nlast": "other title\n\nlast",
        f"top\n{wrap_text(replace_words(column_text, 45, 100, 155), 1)}\nbottom": "top\nbottom",
        f"{wrap_text(intra_doc_repeat, 10)}\nbetween\n{wrap_text(replace_words(intra_doc_repeat, 40), 10)}": f"{wrap_text(intra_doc_repeat, 10)}\nbetween",
    }
    assert_rows_equal(
        remove_duplicate_spans(documents(cases)).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_deduplicates_passages_within_a_document(documents):
    passage = make_prose(60, 21)
    min_length_passage = make_prose(50, 22)
    short_passage = make_prose(49, 23)
    cases = {
        f"one {passage} two {passage} three {passage}": f"one {passage} two three",
        f"{min_length_passage} {min_length_passage}": min_length_passage,
        f"one {short_passage} two {short_passage} three": f"one {short_passage} two {short_passage} three",
        "same " * 400: " ".join(["same"] * 50),
        "echo " * 99: "echo " * 99,
    }
    assert_rows_equal(
        remove_duplicate_spans(documents(cases)).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_deduplicates_cjk_text_without_spaces(documents):
    # Randomly generated Chinese characters; the text has no meaning.
    rng = random.Random(0)
    paragraph, before, after = (
        "".join(map(chr, rng.choices(range(0x4E00, 0x5600), k=n)))
        for n in (2_000, 900, 9)
    )
    near_duplicate = "の".join(
        paragraph[start : start + 49] for start in range(0, 2_000, 50)
    )
    cases = {
        paragraph: paragraph,
        f"題\n{paragraph}": "題",
        before + paragraph + after: before + after,
        near_duplicate: "",
    }
    assert_rows_equal(
        remove_duplicate_spans(documents(cases)).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_duplicate_spans_report_match_type(documents):
    paragraph = make_prose(80, 31)
    block = make_prose(80, 32)
    passage = make_prose(50, 33)
    texts = [
        f"{paragraph}\n\n{wrap_text(block, 40)}\n\n{passage}",
        replace_words(paragraph, 40),
        wrap_text(replace_words(block, 40), 40),
    ]
    spans_df = (
        find_duplicate_spans(documents([*texts, f"{make_prose(30, 34)} {passage}"]))
        .drop("variant")
        .distinct()
    )
    assert_rows_equal(
        spans_df,
        [
            (1, 0, 80, "paragraph"),
            (1, 0, 80, "block"),
            (2, 0, 80, "block"),
            (3, 30, 80, "verbatim"),
        ],
    )


def test_sketch_memory_is_bounded_for_large_document_with_one_word_per_line():
    batch = pa.record_batch(
        {"doc": [0], "variant": [0], "text": [wrap_text(make_prose(112_000, 41), 1)]}
    )
    tracemalloc.start()
    n_blocks = len(sketch(batch, 50)["blocks"][0])
    n_entries = sum(map(len, band_entries(batch, 50, 5, Banding(14, 5))))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        batch.nbytes > 2**20 and n_blocks == 112_000 - 48 and n_entries == 14 * n_blocks
    )
    assert peak_bytes < 40 * batch.nbytes


def test_rewrapped_near_duplicates_match_reference_regardless_of_partitioning(
    documents, either_size
):
    rng = random.Random(2)
    base_texts = [make_prose(130, seed) for seed in (51, 52, 53)]
    copies = (
        replace_words(
            rng.choice(base_texts), *rng.sample(range(130), rng.randint(0, 4))
        )
        for _ in range(24)
    )
    texts = {
        doc_id: wrap_text(text, rng.choice([7, 9, 30, 65]))
        for doc_id, text in enumerate(copies)
    }
    rows = remove_duplicate_spans(
        documents([*texts.items()] * 2),
        SubstringDedupSettings(recall=1 - 1e-9, max_hashes=128),
    ).collect()
    assert len(rows) == 2 * len(texts)
    assert {
        row.doc_id: word_positions_in_spans(texts[row.doc_id], row.removed_spans)
        for row in rows
    } == reference_removals(texts)


def test_splitting_hot_bucket_across_tasks_preserves_matches(documents, configured):
    rng = random.Random(0)
    base_text = make_prose(64, 5)
    texts = {
        doc_id: replace_words(base_text, *rng.sample(range(64), rng.randint(1, 3)))
        for doc_id in range(150)
    }
    settings = SubstringDedupSettings(recall=1 - 1e-9, max_hashes=128)
    with configured(
        {minhash.BLOCK_SETS.key: 8, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        removed_counts = dict(
            remove_duplicate_spans(documents([*texts.items()]), settings)
            .select("doc_id", "n_removed_words")
            .collect()
        )
    assert removed_counts == {
        doc_id: len(positions)
        for doc_id, positions in reference_removals(texts).items()
    }
    assert {0, 64} <= set(removed_counts.values())


def test_links_similar_sets_that_do_not_match_the_pivot(table):
    sets = {1: range(100), 2: range(10, 110), 3: range(20, 120)}
    sets |= {4: range(500, 508), 5: range(500, 510), 6: range(500, 513)}
    members_df = table(
        [(node, 0, 1) for node in sets], "node long, bucket long, pivot long"
    )
    shingles_df = table(
        [(node, list(hashes)) for node, hashes in sets.items()],
        "node long, hashes array<long>",
    )
    assert_rows_equal(
        find_component_roots(find_verified_edges(members_df, shingles_df, 0.8)),
        [(2, 1), (3, 1), (5, 4)],
    )


def test_prunes_candidates_that_share_only_boilerplate(table, monkeypatch):
    sets = {
        node: [*range(60), *range(100 * node, 100 * node + 40)]
        for node in range(1, 200)
    }
    sets[200], compared_nodes = sets[199][:80], []
    members_df = table(
        [(node, 0, 1) for node in sets], "node long, bucket long, pivot long"
    )
    inject_failure(
        monkeypatch,
        minhash,
        "link_tiles",
        lambda tiles_df, _: compared_nodes.extend(
            row.node for row in tiles_df.collect()
        ),
    )
    assert_rows_equal(
        find_verified_edges(
            members_df, table(sets.items(), "node long, hashes array<long>"), 0.8
        ),
        [(200, 199)],
    )
    assert sorted(compared_nodes) == [199, 200]


def test_compares_templated_documents_only_when_they_share_a_field(table, monkeypatch):
    sets = {
        node: [*range(56), *range(100 * node, 100 * node + 10)]
        for node in range(1, 300)
    }
    sets[300], compared_rows = sets[299][:61] + [-1, -2, -3, -4, -5], []
    members_df = table(
        [(node, 0, 1) for node in sets], "node long, bucket long, pivot long"
    )
    inject_failure(
        monkeypatch,
        minhash,
        "link_tiles",
        lambda tiles_df, _: compared_rows.extend(tiles_df.collect()),
    )
    assert_rows_equal(
        find_verified_edges(
            members_df, table(sets.items(), "node long, hashes array<long>"), 0.8
        ),
        [(300, 299)],
    )
    assert sorted(row.node for row in compared_rows if row.lead) == [299, 300]


def test_components_match_all_pairs_reference_regardless_of_bucket_leaders(
    table, configured
):
    rng, sets, expected = random.Random(1), {}, {}
    for first_node in range(0, 1_200, 20):
        min_unique, bucket_sets = rng.randint(0, 7), {}
        for node in range(first_node, first_node + 20):
            shared_hashes = rng.sample(
                range(-100 * first_node - 50, -100 * first_node), rng.randint(46, 50)
            )
            bucket_sets[node] = {
                *shared_hashes,
                *range(
                    100 * node, 100 * node + rng.randint(min_unique, min_unique + 7)
                ),
            }
        sets |= bucket_sets
        expected |= find_connected_components(bucket_sets, similar)
    members_df = table(
        [(node, node // 20, node // 20 * 20) for node in sets],
        "node long, bucket long, pivot long",
    )
    shingles_df = table(
        [(node, list(hashes)) for node, hashes in sets.items()],
        "node long, hashes array<long>",
    )
    with configured({minhash.BLOCK_SETS.key: 6}):
        roots_df = find_component_roots(
            find_verified_edges(members_df, shingles_df, 0.8)
        )
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.995, 96)
    n_pairs = 5_000
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    overlapping = hashes[:, :90], hashes[:, 10:], hashes[:, 70:]
    left, right, dissimilar = (
        banding.keys(sets.ravel(), np.full(n_pairs, sets.shape[1]))
        for sets in overlapping
    )
    assert (left == right).any(axis=1).mean() > 0.99 and (left == dissimilar).any(
        axis=1
    ).mean() < 0.01
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)
