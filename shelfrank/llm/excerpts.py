"""Sliding-window hashes for selected word ranges, stored only once where ranges overlap.

A part is a word range (``start``, ``end``) of a document with a ``key`` and a window size of ``width`` words. Parts of
equal width that share windows are merged into a region, which stores the packed window ``hashes`` from its ``start``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_lists,
    to_numpy,
    union_sets,
    weighted_chunk_slices,
)
from shelfrank.llm.documents import ROW_KEY, map_texts
from shelfrank.llm.key_sieve import DuplicateKeyFinder, make_entry_dtype
from shelfrank.llm.packing import pack_runs, unpack_values
from shelfrank.llm.text_sketches import tokenize_words
from shelfrank.llm.words import hash_ngrams
from shelfrank.sources.scratch import materialize

_HASHES_PER_BATCH = 2**18
_WINDOW_DTYPE = make_entry_dtype(region=np.int64, place=np.int32)


def materialize_regions(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Merge parts into regions and materialize them, each with a ``region`` id and all fields of its ``parts``."""
    extra_columns = [
        name for name in parts.columns if name not in (*ROW_KEY, "width", "start")
    ]
    sorted_parts = sort_array(collect_set(struct("width", "start", *extra_columns)))
    parts_by_doc = materialize(parts.groupBy(*ROW_KEY).agg(sorted_parts.alias("parts")))
    schema = f"doc long, variant int, width int, start int, size int, hashes binary, parts {parts_by_doc.dtypes[-1][1]}"
    regions = map_texts(
        texts.dropDuplicates(ROW_KEY).join(parts_by_doc, ROW_KEY), _merge, schema
    )
    return materialize(regions.withColumn("region", monotonically_increasing_id()))


def explode_parts(regions: DataFrame) -> DataFrame:
    """Return one row per part with its ``region`` id, omitting the hashes."""
    return regions.select("region", inline("parts"))


def replace_parts(regions: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace the regions' parts with ``parts``, a subset of the ``explode_parts`` rows whose keys may have changed."""
    collected_parts = collect_list(struct("key", "width", "start", "end")).alias(
        "parts"
    )
    return regions.drop("parts").join(
        parts.groupBy("region").agg(collected_parts), "region"
    )


def extract_excerpts(regions: DataFrame) -> DataFrame:
    """Return one row per part with its packed ``hashes`` and hash count (``size``)."""
    return _map_parts(regions, pack_runs, "binary")


def extract_hash_sets(regions: DataFrame) -> DataFrame:
    """Return each part's ``key`` and an array of its distinct ``hashes``."""
    return _map_parts(regions, to_lists, "array<long>").select(
        "key", array_distinct("hashes").alias("hashes")
    )


def _map_parts(
    regions: DataFrame,
    encode_hashes: Callable[[np.ndarray, np.ndarray], pa.Array],
    hashes_type: str,
) -> DataFrame:
    def extract_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (region_indices, starts, sizes), keys = _flatten_parts(batch), batch[
                "parts"
            ].flatten().field("key")
            hashes = unpack_values(batch["hashes"])
            offsets = _region_offsets(batch)[region_indices] + starts
            for chunk in weighted_chunk_slices(sizes, _HASHES_PER_BATCH):
                part_hashes = hashes[
                    np.repeat(offsets[chunk], sizes[chunk])
                    + positions_in_segments(sizes[chunk])
                ]
                columns = {
                    name: batch[name].take(region_indices[chunk]) for name in ROW_KEY
                } | {"key": keys[chunk]}
                columns |= {
                    "start": starts[chunk].astype(np.int32),
                    "size": sizes[chunk].astype(np.int32),
                }
                yield pa.record_batch(
                    columns | {"hashes": encode_hashes(part_hashes, sizes[chunk])}
                )

    schema = (
        f"doc long, variant int, key long, start int, size int, hashes {hashes_type}"
    )
    # Hint a sort-merge join to prevent a broadcast: the planner assumes the output is as small as the input regions.
    return (
        regions.where(size("parts") > 0).mapInArrow(extract_parts, schema).hint("merge")
    )


def count_unique_windows(regions: DataFrame) -> DataFrame:
    """Return each part's ``key`` and count of globally unique windows (``n_own``), omitting regions with none."""

    def build_window_entries(batch: pa.RecordBatch) -> list[np.ndarray]:
        sizes = _to_int64(batch["size"])
        entries = np.ones(sizes.sum(), _WINDOW_DTYPE)
        entries["key"], entries["region"] = unpack_values(batch["hashes"]), np.repeat(
            batch["region"], sizes
        )
        entries["place"] = np.repeat(
            _to_int64(batch["start"]), sizes
        ) + positions_in_segments(sizes)
        return [entries]

    def count_per_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_indices, starts, sizes = _flatten_parts(batch)
            position_keys = np.sort(
                (_parent_indices(batch["places"]) << 32)
                + _to_int64(batch["places"].flatten())
            )
            lower, upper = np.searchsorted(
                position_keys, (region_indices << 32) + [starts, starts + sizes]
            )
            yield pa.record_batch(
                {"key": batch["parts"].flatten().field("key"), "n_own": upper - lower}
            )

    n_windows = regions.agg(F.sum("size")).first()[0] or 0
    unique_windows = DuplicateKeyFinder(
        regions.select("region", "start", "size", "hashes"),
        ["region"],
        build_window_entries,
        _WINDOW_DTYPE,
        n_windows,
    ).lone()
    unique_positions = unique_windows.groupBy("region").agg(
        collect_list("place").alias("places")
    )
    return (
        regions.select("region", "parts")
        .join(unique_positions, "region")
        .mapInArrow(count_per_part, "key long, n_own long")
    )


def find_overlap_edges(regions: DataFrame, min_jaccard: float) -> DataFrame:
    """Return edges between keys that connect all overlapping parts with hash-set similarity >= ``min_jaccard``.

    The union of two overlapping parts is a contiguous range, so distinct hash counts give the exact Jaccard similarity.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (region_indices, starts, sizes), keys = _flatten_parts(batch), _to_int64(
                batch["parts"].flatten().field("key")
            )
            starts = _region_offsets(batch)[region_indices] + starts
            count_distinct = _make_distinct_counter(batch)
            part_indices = np.arange(len(keys))
            ends, roots = starts + sizes, part_indices
            n_distinct = count_distinct(starts, ends)
            n_overlaps = np.searchsorted(starts, ends) - part_indices - 1
            for chunk in weighted_chunk_slices(n_overlaps, _HASHES_PER_BATCH):
                left = np.repeat(part_indices[chunk], n_overlaps[chunk])
                right = left + 1 + positions_in_segments(n_overlaps[chunk])
                union_sizes = count_distinct(
                    starts[left], np.maximum(ends[left], ends[right])
                )
                is_similar = (
                    n_distinct[left] + n_distinct[right] - union_sizes
                ) / union_sizes >= min_jaccard
                roots = union_sets(roots, left[is_similar], right[is_similar])
            yield pa.record_batch({"key": keys, "other": keys[roots]}).filter(
                roots != part_indices
            )

    return regions.where(size("parts") > 1).mapInArrow(
        build_edges, "key long, other long"
    )


def _make_distinct_counter(
    regions: pa.RecordBatch,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that counts distinct hashes per range, scanning only hashes duplicated within a region."""
    hashes = unpack_values(regions["hashes"])
    region_indices = np.repeat(np.arange(len(regions)), _to_int64(regions["size"]))
    order = np.flatnonzero(pd.Index(hashes + region_indices).duplicated(keep=False))
    order = order[np.argsort(hashes[order], kind="stable")]
    pair_indices = np.flatnonzero(
        (np.diff(hashes[order]) == 0) & (np.diff(region_indices[order]) == 0)
    )
    pair_indices = pair_indices[np.argsort(order[pair_indices + 1])]
    duplicate_positions = order[pair_indices + 1]
    previous_positions = order[pair_indices]

    def count_distinct(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        ranges, inverse = np.unique((starts << 32) + ends, return_inverse=True)
        starts, ends = np.divmod(ranges, 2**32)
        (lower, upper), counts = (
            np.searchsorted(duplicate_positions, [starts, ends]),
            ends - starts,
        )
        for chunk in weighted_chunk_slices(upper - lower, _HASHES_PER_BATCH):
            n_in_range = (upper - lower)[chunk]
            indices = np.repeat(lower[chunk], n_in_range) + positions_in_segments(
                n_in_range
            )
            counts[chunk] -= segment_sums(
                previous_positions[indices] >= np.repeat(starts[chunk], n_in_range),
                n_in_range,
                np.int64,
            )
        return counts[inverse]

    return count_distinct


def _region_offsets(regions: pa.RecordBatch) -> np.ndarray:
    """Return per-region offsets that convert document word positions to indices into the batch's flattened hashes."""
    return segment_offsets(_to_int64(regions["size"])) - _to_int64(regions["start"])


def _to_int64(column: pa.Array) -> np.ndarray:
    return to_numpy(column).astype(np.int64)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), _to_int64(lists.value_lengths()))


def _flatten_parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each part's parent row index, start position and window count."""
    starts, ends, widths = (
        _to_int64(batch["parts"].flatten().field(name))
        for name in ("start", "end", "width")
    )
    return _parent_indices(batch["parts"]), starts, ends - starts - widths + 1


def _merge(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping ``parts`` into regions. Parts must be sorted by width and start."""
    (doc_indices, starts, sizes), parts, words = (
        _flatten_parts(docs),
        docs["parts"].flatten(),
        tokenize_words(docs["text"]),
    )
    widths = _to_int64(parts.field("width"))
    # Shift each (document, width) group into a disjoint range so that one cumulative maximum covers all groups.
    shifted_starts = starts + (
        np.cumsum(
            (np.diff(doc_indices, prepend=-1) != 0) | (np.diff(widths, prepend=0) != 0)
        )
        << 32
    )
    max_ends = np.maximum.accumulate(shifted_starts + sizes)
    first_parts = np.flatnonzero(shifted_starts >= np.append(0, max_ends)[:-1])
    n_parts = np.diff(first_parts, append=len(parts))
    doc_indices, widths, sizes = (
        doc_indices[first_parts],
        widths[first_parts],
        max_ends[first_parts + n_parts - 1] - shifted_starts[first_parts],
    )

    positions = np.repeat(
        segment_offsets(words.counts)[doc_indices] + starts[first_parts], sizes
    ) + positions_in_segments(sizes)
    hashes = np.empty(len(positions), np.uint64)
    for width in np.unique(widths):
        width_mask = np.repeat(widths == width, sizes)
        hashes[width_mask] = hash_ngrams(words.hashes, width)[positions[width_mask]]
    columns = {name: docs[name].take(doc_indices) for name in ROW_KEY}
    columns |= {
        name: parts.field(name).take(first_parts) for name in ("width", "start")
    }
    columns |= {"size": sizes.astype(np.int32), "hashes": pack_runs(hashes, sizes)}
    return pa.record_batch(columns | {"parts": to_lists(parts, n_parts)})
