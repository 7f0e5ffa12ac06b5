"""Near-duplicate document detection using SimHash and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Fingerprints within a small Hamming distance must nearly match on at least one segment. Each fingerprint is
indexed by its segments and probes a small Hamming ball around each; candidates are then verified on all
64 bits. The search is exact, and identical fingerprints are deduplicated beforehand.

Each segment's table is sharded by its leading bits. A fingerprint is shuffled to its home shard and to the few
shards its ball intersects. The rest of the ball is enumerated locally, so candidates are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, xxhash64
from xxhash import xxh64_intdigest

from shelfrank.functions.arrays import segment_offsets, to_numpy
from shelfrank.limits import Limit, ceil_div
from shelfrank.llm.buckets import PairBatches, assign_tiles, link_tiles
from shelfrank.llm.documents import (
    ROW_KEY,
    pack_row,
    apply_text_udf,
    row_key,
    unpack_row,
)
from shelfrank.llm.words import TokenizedTexts
from shelfrank.operators.components import find_component_roots
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ordering import top_k_per_group
from shelfrank.session import eager_shuffle_cleanup
from shelfrank.sources.scratch import materialize

HASH_SEED = 42
# The target shard size is one eighth of this limit. A shard that exceeds the limit is searched by several tasks.
BLOCK_FINGERPRINTS = Limit("spark.shelfrank.llm.blockFingerprints", 8_192)


@dataclass(frozen=True)
class SimHashSettings:
    """``segments`` only affects performance: fewer segments mean more lookups but fewer false candidates at scale."""

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= 32
        ):
            raise ValueError(f"unusable settings: {self}")


def simhash_components(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the connected component of near-duplicate fingerprints, and is null only
    if all ids in the component are null. Null, empty and blank texts have fingerprint 0 and are clustered like any
    other. Other columns, regardless of name, are neither read nor returned, and no text is shuffled.
    """
    return _assign_components(docs, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component. If that id is duplicated, keep only one of its rows."""
    min_id_rows = _assign_components(docs, settings).where("doc_id <=> component_id")
    min_key_columns = (F.min(name).alias(name) for name in ROW_KEY)
    canonical_keys = materialize(
        min_id_rows.groupBy("root").agg(*min_key_columns, count("*").alias("n"))
    )
    deduplicated = docs.select(pack_row(docs), *row_key()).join(
        canonical_keys, ROW_KEY, "left_semi"
    )
    if not canonical_keys.where("n > 1").isEmpty():
        deduplicated = top_k_per_group(
            deduplicated, ROW_KEY, [xxhash64(col("row").cast("string"))], 1
        )
    return unpack_row(deduplicated, {})


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's key and fingerprint, with its component's ``root`` fingerprint and ``component_id``."""
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprint = apply_text_udf(
            docs, partial(fingerprints, shingle_words=settings.shingle_words), "long"
        )
        fingerprinted = materialize(
            docs.select("doc_id", *row_key(), fingerprint.alias("fingerprint"))
        )
        nodes = materialize(
            fingerprinted.select(col("fingerprint").alias("node")).distinct()
        )
        roots = find_component_roots(
            find_hamming_edges(nodes, settings)
        ).withColumnRenamed("node", "fingerprint")
        with_roots = skew_join(
            fingerprinted, roots, ["fingerprint"], "left", origin=fingerprinted
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(with_roots, component_ids, ["root"], origin=with_roots)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, shingle words are joined by single spaces, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = TokenizedTexts(texts)
    data = b" ".join(words.data.lower().split())
    word_lengths = words.ends - words.starts
    starts, remaining, text_indices = (
        segment_offsets(word_lengths + 1),
        words.remaining(),
        words.owners(),
    )
    first_words = np.flatnonzero(
        (remaining >= shingle_words) | (remaining == words.counts[text_indices])
    )
    last_words = first_words + np.minimum(remaining[first_words], shingle_words) - 1
    byte_ranges = zip(
        starts[first_words].data, (starts + word_lengths)[last_words].data, strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges),
        "<u8",
        len(first_words),
    )

    # Counting byte values per text and expanding the counts is far cheaper than expanding every hash to 64 bits.
    text_indices, byte_to_bits = (
        text_indices[first_words],
        (np.arange(256)[:, None] >> np.arange(8)) & 1,
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_hamming_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges that connect fingerprints within a Hamming distance of ``max_distance``.

    ``nodes`` must be materialized and contain distinct fingerprints in its ``node`` column.
    """
    block_size = BLOCK_FINGERPRINTS.of(nodes.sparkSession)
    shard_bits = min(
        (8 * nodes.count() // block_size).bit_length(), 64 // settings.segments
    )
    probes = nodes.select("node", inline(_shard_probes(settings, shard_bits)))
    home_shard = expr(
        f"shiftrightunsigned(node, shift + key_bits) & {2**shard_bits - 1}"
    )
    target_shard = home_shard.bitwiseXOR(col("flips"))
    # For each pair of distinct shards, only the higher one probes the lower, which halves the shuffle volume.
    members = probes.where(target_shard <= home_shard).select(
        (target_shard * 64 + col("shift")).alias("bucket"),
        "node",
        expr("shiftrightunsigned(node, shift) & (shiftleft(1L, key_bits) - 1) AS key"),
        "radius",
        expr("flips = 0 AS lead"),
        lit(1).alias("weight"),
    )
    key_bits = ceil_div(64, settings.segments) - shard_bits
    find_pairs = partial(
        _find_near_pairs, key_bits=key_bits, max_distance=settings.max_distance
    )
    return link_tiles(assign_tiles(members, block_size), find_pairs)


def _hamming_ball_masks(n_bits: int, radius: int) -> Iterator[int]:
    """Yield every bitmask of width ``n_bits`` with at most ``radius`` bits set."""
    return (
        sum(2**bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(n_bits), n)
    )


def _shard_probes(settings: SimHashSettings, shard_bits: int) -> Column:
    """Build one probe per segment and leading-bit mask in its Hamming ball, with the radius left for the other bits.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``, so by the pigeonhole principle every
    near-duplicate pair falls within at least one segment's ball.
    """
    boundaries = [
        64 * segment // settings.segments for segment in range(settings.segments + 1)
    ]
    probes = []
    for segment, (low, high) in enumerate(pairwise(boundaries)):
        radius = (settings.max_distance - segment) // settings.segments
        for mask in _hamming_ball_masks(shard_bits, radius):
            segment_fields = f"{low} AS shift, {high - low - shard_bits} AS key_bits"
            probes.append(
                f"struct({segment_fields}, {mask}L AS flips, {radius - mask.bit_count()} AS radius)"
            )
    return expr(f"array({', '.join(probes)})")


def _find_near_pairs(
    members: pa.RecordBatch, ends: np.ndarray, key_bits: int, max_distance: int
) -> PairBatches:
    """Probe each tile's ``lead`` rows within each member's remaining radius, and verify candidates on all 64 bits."""
    nodes = to_numpy(members["node"]).view(np.uint64)
    radii = to_numpy(members["radius"])
    keys = np.repeat(
        np.arange(len(ends)), np.diff(ends, prepend=0)
    ) << key_bits | to_numpy(members["key"])
    sort_order = np.argsort(keys)
    lead_indices = sort_order[to_numpy(members["lead"])[sort_order]]
    lead_keys = keys[lead_indices]
    for mask in _hamming_ball_masks(key_bits, radii.max()):
        queries = sort_order[radii[sort_order] >= mask.bit_count()]
        cursors, stops = (
            np.searchsorted(lead_keys, keys[queries] ^ mask, side)
            for side in ("left", "right")
        )
        # Process one candidate per member at a time so that memory does not grow with the number of pairs.
        while len(active := np.flatnonzero(cursors < stops)):
            queries, candidates, cursors, stops = (
                queries[active],
                lead_indices[cursors[active]],
                cursors[active] + 1,
                stops[active],
            )
            is_match = (
                np.bitwise_count(nodes[queries] ^ nodes[candidates]) <= max_distance
            )
            yield queries[is_match], candidates[is_match]
