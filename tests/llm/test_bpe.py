import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.bpe import Vocabulary, decode_ids, encode_texts
from shelfrank.llm.merges import MergeTable
from tests.helpers import assert_rows_equal, inject_failure
from tests.llm.texts import EDGE_CASE_TEXTS

EDGE_CASE_CHARS = [
    *"' s t d S a 7 ½ é . ! 中 🧦".split(),
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "\u0301",
]
EDGE_CASE_CHARS += ["'re", "'ll", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


def assert_encoding_matches(reference_tokenizer, vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), max_size=5
    )
)
def test_encode_matches_reference_for_arbitrary_text(library, vocabulary, texts):
    assert_encoding_matches(library, vocabulary, texts)


def test_encode_matches_reference_for_long_words_and_all_tokens(library, vocabulary):
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoin", "01", "=-", " \n", "中文")
    ]
    tokens = [token.decode(errors="ignore") for token in vocabulary.merges.tokens]
    assert_encoding_matches(
        library,
        vocabulary,
        [*long_words, "\n".join(tokens), *filter(None, EDGE_CASE_TEXTS)],
    )


@pytest.mark.parametrize("seed", range(20))
def test_token_pair_is_compatible_iff_it_encodes_to_itself(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    pairs = []
    while len(pairs) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            pairs.append((left, right))
    merges = MergeTable(pairs)
    reachable_ids = [ids[0] for ids in map(merges.merge, tokens) if len(ids) == 1]
    left, right = np.repeat(reachable_ids, len(reachable_ids)), np.tile(
        reachable_ids, len(reachable_ids)
    )
    words = [
        merges.tokens[a] + merges.tokens[b] for a, b in zip(left, right, strict=True)
    ]
    expected_ids = [*map(merges.merge, words)]
    expected_compatible = [
        ids == pair for ids, *pair in zip(expected_ids, left, right, strict=True)
    ]
    assert merges.compatible(left, right).tolist() == expected_compatible
    assert merges.encode(pa.array(words)).to_pylist() == expected_ids


@pytest.mark.parametrize("length", [255, 256, 257, 512, 513])
def test_encode_matches_reference_at_chunk_boundaries(library, vocabulary, length):
    assert_encoding_matches(
        library,
        vocabulary,
        [(unit * length)[:length] for unit in ("x", "nation", "é", "中", "\0")],
    )


def test_encode_falls_back_to_merging_only_when_fast_path_fails(
    vocabulary, monkeypatch
):
    merged_words = []
    inject_failure(
        monkeypatch,
        MergeTable,
        "merge_all",
        lambda _, words: merged_words.extend(words.to_pylist()),
    )
    vocabulary.encode(pa.array(["the quick tokenization of thonanthing"]))
    assert merged_words == [b" thonanthing"]


def test_decode_matches_reference_for_arbitrary_ids(library, vocabulary, table):
    rng = random.Random(0)
    sequences = [
        rng.choices(range(limit), k=30) for limit in (256, 50_257) for _ in range(50)
    ]
    sequences += [[], [50_256, 99_999]]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, ""), ([None, -1, 64], "a")]
    assert_rows_equal(
        decode_ids(
            table([row[:1] for row in expected], "token_ids array<int>"), vocabulary
        ),
        expected,
    )


def test_encode_decode_round_trip(documents, vocabulary):
    decoded_df = decode_ids(
        encode_texts(documents(EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_query_digests_match_reference(spark, medium_dir, library):
    expected = []
    for row in queries.read_input(spark, medium_dir, "documents").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, medium_dir), expected)


def test_rejects_unsupported_tokenizer(vocabulary_path, tmp_path):
    tokenizer_config = json.loads(Path(vocabulary_path).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary(str(tmp_path / "other.json"))
