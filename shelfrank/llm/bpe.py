"""Byte-level BPE encoding and decoding. Token ids match those of the ``tokenizers`` library for the same file.

Each task splits its texts into words and encodes each distinct word once per chunk, using the speculative
algorithm in ``merges``. The vocabulary is serialised in the UDF closure; no shuffle is needed.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from shelfrank.llm.documents import (
    limit_arrow_batch_size,
    pack_row,
    apply_text_udf,
    unpack_row,
)
from shelfrank.llm.merges import MergeTable
from shelfrank.llm.pretokenizer import SEPARATOR, split_words

# Larger chunks have more repeated words, so deduplication saves more work.
_CHUNK_BYTES = 2**22

# Vocabulary files map these bytes to the same code points, and the remaining bytes, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNICODE_TO_BYTE = dict(
    enumerate(
        (value for value in range(256) if value not in _PRINTABLE_BYTES), start=256
    )
)


class Vocabulary:
    """A byte-level BPE vocabulary loaded from ``tokenizer.json``, ignoring truncation, padding and post-processing."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs]
        )
        self.special_ids = {
            token["content"].encode(): token["id"]
            for token in config.get("added_tokens", [])
        }
        base_vocab = {
            token: id_
            for token, id_ in model["vocab"].items()
            if token.encode() not in self.special_ids
        }
        token_to_id = {_token_to_bytes(token): id_ for token, id_ in base_vocab.items()}
        self._ids = pa.array(
            map((self.special_ids | token_to_id).__getitem__, self.merges.tokens),
            pa.int32(),
        )
        id_to_token = {
            id_: token
            for token, id_ in [*token_to_id.items(), *self.special_ids.items()]
        }
        self._spellings = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_starts = split_words(texts, self.special_ids)
        dict_encoded = words.dictionary_encode()
        tokens = self.merges.encode(dict_encoded.dictionary)
        ids_by_word = pa.ListArray.from_arrays(
            tokens.offsets, self._ids.take(tokens.values)
        )

        reserved = {
            SEPARATOR: [],
            **{token: [id_] for token, id_ in self.special_ids.items()},
        }
        lookup = pa.concat_arrays(
            [pa.array(reserved.values(), ids_by_word.type), ids_by_word]
        )
        lookup_indices = pc.index_in(
            dict_encoded.dictionary, pa.array(reserved, words.type)
        )
        lookup_indices = pc.coalesce(
            lookup_indices,
            pa.array(np.arange(len(reserved), len(lookup), dtype=np.int32)),
        )
        ids = lookup.take(lookup_indices.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.append(text_starts, len(words))), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        tokens_by_text = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), tokens
        )
        joined = pc.binary_join(tokens_by_text, pa.scalar(b"", tokens.type))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each row's full text independently. Null or empty text yields no tokens.

    Special tokens that appear in the text map to their own ids; none are added automatically. With ``round_trip``,
    the same pass also decodes the ids into a ``decoded`` column.
    """
    fields = {"token_ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)] if round_trip else [ids], list(fields)
        )

    encoded = apply_text_udf(
        docs, encode, ", ".join(map(" ".join, fields.items())), chunk_bytes=_CHUNK_BYTES
    )
    encoded_docs = docs.select(pack_row(docs), encoded.alias("encoded"))
    return unpack_row(encoded_docs, {name: col("encoded")[name] for name in fields})


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as a sequence
    truncated mid-character, is replaced with U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    token_ids = coalesce("token_ids", array()).cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode, "string")(token_ids))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(key)
            for token in special_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )
