"""Detect benchmark contamination in training documents using rare n-gram seeds and Smith-Waterman alignment.

Matching ignores case and punctuation. The first pass counts the benchmark's words across the corpus and selects
n-grams with a low estimated probability as seeds. Rarity is estimated from word frequencies rather than n-gram
counts, so an item that has leaked into a million documents is not mistaken for common text.

In the second pass, each task joins its documents' n-grams to the seeds and aligns each item with the passages
around its seed hits. This is a map-side join: the small seed table is sent to the tasks, so the documents are
never shuffled. Larger benchmarks are split into shards, and the second pass runs once per shard. All counts cover
the whole benchmark, so seed selection is independent of sharding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_numpy,
    weighted_chunk_slices,
)
from shelfrank.limits import Limit, ceil_div
from shelfrank.llm.alignment import GAP, MATCH, Sequences, align
from shelfrank.llm.documents import (
    ROW_KEY,
    limit_arrow_batch_size,
    chunks,
    map_texts,
    pack_row,
    row_key,
    clean_text_column,
    unpack_row,
)
from shelfrank.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_ngrams, mix64
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.sources.scratch import materialize

# Benchmarks with more text than this are split into multiple shards.
BENCHMARK_SHARD_BYTES = Limit("spark.shelfrank.llm.benchmarkShardBytes", 16 * 2**20)
# Approximate number of (item, hit) pairs a task processes at a time, regardless of how many items share a seed.
HITS_PER_BATCH = 2**17

_MATCHES_SCHEMA = "doc_id long, doc long, variant int, item_id long, score long, similarity double, start long, end long"
# Size of the bitmap filter that the first pass uses to skip words outside the benchmark vocabulary.
_FILTER_BITS = 2**23
_WORD_BYTES = bytes(value >= 0x80 or bytes([value]).isalnum() for value in range(256))


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for matching a passage to a benchmark item.

    An n-gram is a seed if the product of its word frequencies is at most ``max_seed_rate`` and it occurs in at most
    ``max_seed_items`` distinct items. The rarer half of an item's n-grams are always seeds. A passage is aligned if it
    has at least ``min_seeds`` hits, capped at the item's seed count. Another bigram from the item within
    ``pair_reach`` words of a hit can replace one missing hit. The passage matches if its score reaches either
    ``min_similarity`` times the item's maximum score or the score of ``min_run_words`` matching words, which detects
    excerpts. Boilerplate shared by many items therefore does not match at any length unless it is most of an item.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    max_seed_items: int = 16
    min_seeds: int = 2
    pair_reach: int = 8
    min_similarity: float = 0.5
    min_run_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per match of a benchmark item (``item_id``, ``text``) in a document.

    Each row has ``doc_id``, ``item_id``, ``score``, ``similarity`` and the match's 0-based character range (``start``,
    ``end``). Among nearby matches of the same item, only the best is returned. Items and documents with fewer words
    than a seed, including null and empty ones, never match.
    """
    return _find_matches(docs, benchmark, settings).drop(*ROW_KEY)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``contaminated``, the distinct item count ``n_items``, and the best match's ``item_id`` and ``similarity``.

    Ties are broken by the smallest item id. Uncontaminated documents have a null item id and similarity 0. An empty
    benchmark flags no documents.
    """
    best_match = F.min(struct((-col("similarity")).alias("negated"), "item_id")).alias(
        "closest"
    )
    matches = _find_matches(docs, benchmark, settings)
    item_matches = matches.groupBy(*ROW_KEY, "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    doc_matches = materialize(
        item_matches.groupBy(*ROW_KEY).agg(count("*").alias("n_items"), best_match)
    )
    result_columns = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        "item_id": col("closest.item_id"),
        "similarity": coalesce(-col("closest.negated"), lit(0.0)),
    }
    return unpack_row(
        skew_join(
            docs.select(pack_row(docs), *row_key()), doc_matches, ROW_KEY, "left"
        ),
        result_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop documents that match any benchmark item and return the remaining rows unchanged."""
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, settings).select(*ROW_KEY).distinct()
    )
    return unpack_row(
        skew_join(
            docs.select(pack_row(docs), *row_key()),
            contaminated_keys,
            ROW_KEY,
            "left_anti",
        ),
        {},
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    keyed_docs = docs.select(
        col("doc_id").cast("long"), *row_key(), clean_text_column().alias("text")
    )
    seed_tables = iter_seed_tables(docs, benchmark, settings)
    return union_all(
        [
            materialize(map_texts(keyed_docs, seed_table.search, _MATCHES_SCHEMA))
            for seed_table in seed_tables
        ]
    )


def normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words and single Chinese or Japanese characters, preserving positions."""
    cleaned_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return TokenizedTexts(cleaned_texts, _WORD_BYTES, split_ideographs=True)


class FrequencyStats(NamedTuple):
    """Corpus word counts and the number of distinct items containing each n-gram, both indexed by hash."""

    n_words: int
    word_counts: pd.Series
    gram_uses: pd.Series

    def word_rates(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's smoothed corpus frequency, ``(count + 1) / (n_words + 1)``."""
        return (
            self.word_counts.reindex(hashes.view(np.int64), fill_value=0).to_numpy() + 1
        ) / (self.n_words + 1)

    def uses(self, hashes: np.ndarray) -> np.ndarray:
        return self.gram_uses.reindex(hashes.view(np.int64), fill_value=1).to_numpy()


def iter_seed_tables(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> Iterator["SeedTable"]:
    """Yield one seed table per benchmark shard, collecting only that shard's items and counts to the driver."""
    items = benchmark.select(
        col("item_id").cast("long"), clean_text_column().alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_shards = ceil_div(n_bytes, BENCHMARK_SHARD_BYTES.of(docs.sparkSession))
    items = materialize(
        items.distinct().withColumn(
            "shard", pmod(xxhash64("item_id", "text"), lit(n_shards))
        )
    )

    shards = collect_set("shard").alias("shards")
    vocabulary = materialize(_hash_item_ngrams(items, 1).groupBy("hash").agg(shards))
    word_counts = materialize(_count_words(docs, vocabulary))
    n_words = word_counts.agg(F.sum("n")).first()[0] or 0
    ngram_counts = (
        _hash_item_ngrams(items, settings.seed_words)
        .groupBy("hash")
        .agg(count_distinct("wording").alias("n"), shards)
    )
    count_dfs = vocabulary.join(word_counts, "hash"), materialize(
        ngram_counts.where("n > 1")
    )
    for shard in range(n_shards):
        shard_counts = (
            df.where(array_contains("shards", shard)).select("hash", "n").toArrow()
            for df in count_dfs
        )
        stats = FrequencyStats(
            n_words,
            *(
                pd.Series(to_numpy(table["n"]), to_numpy(table["hash"]))
                for table in shard_counts
            )
        )
        yield SeedTable(items.where(col("shard") == shard).toArrow(), stats, settings)


def _hash_item_ngrams(items: DataFrame, n: int) -> DataFrame:
    """Return one row per item n-gram with its ``hash`` and the item's ``shard`` and full-text hash (``wording``)."""

    def explode_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = normalised_words(batch["text"])
        is_complete = words.remaining() >= n
        hashes = pa.array(hash_ngrams(words.hashes, n)[is_complete].view(np.int64))
        return (
            batch.select(["shard", "wording"])
            .take(words.owners()[is_complete])
            .append_column("hash", hashes)
        )

    return map_texts(
        items.withColumn("wording", xxhash64("text")),
        explode_ngrams,
        "shard long, wording long, hash long",
    )


def _count_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count corpus occurrences (``n``) of each vocabulary ``hash``. Most other words are counted under hash 0."""
    bit_index = pmod("hash", lit(_FILTER_BITS))
    byte_masks = vocabulary.select(
        (bit_index / 8).cast("int").alias("cell"),
        F.pow(2, bit_index % 8).cast("int").alias("bits"),
    )
    byte_masks = byte_masks.groupBy("cell").agg(bit_or("bits")).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 8, np.uint8)
    bitmap[to_numpy(byte_masks[0])] = to_numpy(byte_masks[1])

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = np.concatenate(
                [
                    normalised_words(batch["text"][chunk]).hashes
                    for chunk in chunks(batch["text"])
                ]
            )
            bit_indices = hashes.view(np.int64) & (_FILTER_BITS - 1)
            counts = pc.value_counts(
                hashes.view(np.int64)
                * (bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
            )
            yield pa.record_batch(counts.flatten(), ["hash", "n"])

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(clean_text_column().alias("text")).mapInArrow(
        count_batch_words, "hash long, n long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("n").alias("n"))


class SeedTable:
    """The items of one benchmark shard, with an inverted index from seed n-grams to items."""

    def __init__(
        self, items: pa.Table, stats: FrequencyStats, settings: ContaminationSettings
    ):
        words = normalised_words(items["text"].combine_chunks())
        n = settings.seed_words
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        self.items = Sequences(
            words.hashes, segment_offsets(words.counts), words.counts
        )

        starts = np.flatnonzero(words.remaining() >= n)
        ngrams = hash_ngrams(words.hashes, n)[starts]
        rates = stats.word_rates(words.hashes)[starts[:, None] + np.arange(n)].prod(
            axis=1
        )
        is_boilerplate = stats.uses(ngrams) > settings.max_seed_items
        item_indices = words.owners()[starts]
        n_ngrams = np.maximum(words.counts - n + 1, 0)
        rarity_order = np.lexsort((rates, is_boilerplate, item_indices))
        is_seed = ((rates <= settings.max_seed_rate) & ~is_boilerplate)[rarity_order]
        is_seed |= 2 * positions_in_segments(n_ngrams) < n_ngrams[item_indices]
        seed_hashes, seed_indices = np.unique(
            ngrams[rarity_order[is_seed]], return_inverse=True
        )

        seed_indices, self.holders = np.divmod(
            np.unique(seed_indices * 2**32 + item_indices[is_seed]), 2**32
        )
        self.seeds = pd.Index(seed_hashes)
        self.n_holders = np.bincount(seed_indices)
        self.first_holders = segment_offsets(self.n_holders)
        self.needed_hits = np.minimum(
            np.bincount(self.holders, minlength=len(items)), settings.min_seeds
        )
        # Exclude boilerplate bigrams too; otherwise boilerplate followed by one coincidental word would match.
        bigram_starts = np.setdiff1d(
            np.flatnonzero(words.remaining() >= 2),
            starts[is_boilerplate, None] + np.arange(n - 1),
        )
        self.pairs = pd.Index(
            _item_bigram_keys(words, words.owners()[bigram_starts], bigram_starts)
        ).unique()

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Align each item with the passages that contain enough of its seeds and return the matches."""
        words = normalised_words(docs["text"])
        matches = [
            self._copies(words, items, positions)
            for items, positions in self._hits(words)
        ]
        doc_indices, items, scores, starts, ends = np.hstack(
            [np.empty((5, 0), np.int64), *matches]
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 2
        )
        byte_offsets = np.stack([words.text_starts[doc_indices], starts, ends])
        doc_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in ("doc_id", *ROW_KEY)},
                "item_id": self.item_ids.take(items),
                "score": scores,
                "similarity": scores / (MATCH * self.items.sizes[items]),
                "start": starts - doc_starts,
                "end": ends - doc_starts,
            }
        )

    def _hits(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seed hits as sorted (item indices, word positions). An item never spans batches."""
        seed_indices = self.seeds.get_indexer(
            hash_ngrams(words.hashes, self.settings.seed_words)
        )
        positions = np.flatnonzero(
            (seed_indices >= 0) & (words.remaining() >= self.settings.seed_words)
        )
        positions = positions[np.argsort(seed_indices[positions])]
        seeds, position_offsets, n_positions = np.unique(
            seed_indices[positions], return_index=True, return_counts=True
        )

        # A posting is a (seed, item) pair, so the number of postings is bounded by the size of the index.
        fan_out = self.n_holders[seeds]
        posting_items = self.holders[
            np.repeat(self.first_holders[seeds], fan_out)
            + positions_in_segments(fan_out)
        ]
        item_order = np.argsort(posting_items)
        posting_items = posting_items[item_order]
        posting_seeds = np.repeat(np.arange(len(seeds)), fan_out)[item_order]
        _, posting_offsets, n_postings = np.unique(
            posting_items, return_index=True, return_counts=True
        )
        for chunk in weighted_chunk_slices(
            segment_sums(n_positions[posting_seeds], n_postings), HITS_PER_BATCH
        ):
            postings = posting_offsets[chunk.start] + np.arange(n_postings[chunk].sum())
            n_hits = n_positions[posting_seeds[postings]]
            items = np.repeat(posting_items[postings], n_hits)
            hits = positions[
                np.repeat(position_offsets[posting_seeds[postings]], n_hits)
                + positions_in_segments(n_hits)
            ]
            yield items, hits[np.lexsort((hits, items))]

    def _copies(
        self, words: TokenizedTexts, items: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the matches around the hits as five rows: document index, item index, score, start byte, end byte."""
        doc_indices, items, passages = self._passages(words, items, positions)
        scores, starts, ends = align(self.items.take(items), passages)
        min_scores = MATCH * np.minimum(
            self.settings.min_similarity * self.items.sizes[items],
            self.settings.min_run_words,
        )
        byte_range = (
            words.starts[passages.starts + starts],
            words.ends[passages.starts + ends - 1],
        )
        return np.stack([doc_indices, items, scores, *byte_range])[
            :, scores >= min_scores
        ]

    def _passages(
        self, words: TokenizedTexts, items: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Sequences]:
        """Return the document, item and words of each passage with enough hits, padded to fit any alignment."""
        doc_ends = np.cumsum(words.counts)
        doc_indices = np.searchsorted(doc_ends, positions, "right")

        # Any alignment with a positive score spans fewer words than this.
        max_span = self.items.sizes[items] * (1 + MATCH // -GAP)
        is_new_group = (np.diff(items, prepend=-1) != 0) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        first_hits = np.flatnonzero(
            is_new_group | (np.diff(positions, prepend=0) > max_span)
        )
        n_hits = np.diff(first_hits, append=len(positions))
        n_missing = self.needed_hits[items[first_hits]] - n_hits
        is_candidate = n_missing <= 0
        borderline = first_hits[n_missing == 1]
        is_candidate[n_missing == 1] = self._has_pair_nearby(
            words, doc_indices[borderline], items[borderline], positions[borderline]
        )
        first_hits, last_hits = (
            first_hits[is_candidate],
            (first_hits + n_hits - 1)[is_candidate],
        )
        starts = np.maximum(
            positions - max_span, (doc_ends - words.counts)[doc_indices]
        )[first_hits]
        ends = np.minimum(positions + max_span, doc_ends[doc_indices])[last_hits]
        return (
            doc_indices[first_hits],
            items[first_hits],
            Sequences(words.hashes, starts, ends - starts),
        )

    def _has_pair_nearby(
        self,
        words: TokenizedTexts,
        doc_indices: np.ndarray,
        items: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return whether each hit has a bigram from its item within ``pair_reach`` words before or after it."""
        max_distance = self.settings.pair_reach
        has_bigram = np.zeros(len(positions), np.bool_)
        min_start = segment_offsets(words.counts)[doc_indices]
        max_start = min_start + words.counts[doc_indices] - 2
        for offset in np.r_[
            -max_distance:0, self.settings.seed_words - 1 + np.arange(max_distance)
        ]:
            candidates = np.flatnonzero(
                ~has_bigram
                & (positions + offset >= min_start)
                & (positions + offset <= max_start)
            )
            has_bigram[candidates] = (
                self.pairs.get_indexer(
                    _item_bigram_keys(
                        words, items[candidates], positions[candidates] + offset
                    )
                )
                >= 0
            )
        return has_bigram


def _item_bigram_keys(
    words: TokenizedTexts, items: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each item index together with the bigram starting at the corresponding position."""
    return mix64(
        words.hashes[positions] * GOLDEN_RATIO_64 + words.hashes[positions + 1]
    ) + items.astype(np.uint64)
