"""Separate duplicate from unique 64-bit keys, for jobs that generate billions of them.

Stored as one row each, entries would be shuffled twice: to count the keys and to join the counts back. Here they are
shuffled once, in packed form: each task buckets a block of entries by key, and Spark repartitions by bucket id (the
``lot`` column). A key that is already a duplicate within its block sends a single marker to its bucket, and its
entries are distributed evenly. This avoids skew from hot keys, and a task only holds one block, or the unresolved
keys of one bucket, in memory.

Entries are NumPy records with a ``key``, a ``weight`` of 0 or 1, and any other fixed-width fields. A key is a
duplicate if its weights sum to 2 or more.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.arrays import chunk_slices
from shelfrank.limits import BLOCK_ROWS, ceil_div, shuffle_partitions
from shelfrank.llm.documents import limit_arrow_batch_size
from shelfrank.llm.packing import pack_runs, unpack_values

# Sentinel weights: an entry with a confirmed duplicate key, and a marker that only flags a key as a duplicate.
_PROVEN, _MARKER = 2, 3
_BUCKETS_PER_BLOCK = 4
_BUCKETS_PER_PARTITION = 8


def make_entry_dtype(**fields: type) -> np.dtype:
    return np.dtype([("key", np.int64), ("weight", np.uint8), *fields.items()])


class DuplicateKeyFinder(NamedTuple):
    """Finds duplicate keys among the roughly ``n_entries`` entries that ``entries_of`` yields from batches of ``rows``.

    The ``order`` columns must uniquely identify a row, so that a retried task produces the same blocks.
    """

    rows: DataFrame
    order: Sequence[str]
    entries_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
    dtype: np.dtype
    n_entries: int

    def repeated(self) -> DataFrame:
        """Return one row per entry whose key is a duplicate, without the ``weight`` field."""
        return self._sift(keep_repeated=True)

    def lone(self) -> DataFrame:
        """Return one row per entry whose key is not a duplicate, without the ``weight`` field."""
        return self._sift(keep_repeated=False)

    def _sift(self, keep_repeated: bool) -> DataFrame:
        spark = self.rows.sparkSession
        extract_entries = self.entries_of
        dtype = self.dtype
        bucket_size = BLOCK_ROWS.of(spark)
        empty = np.empty(0, dtype)
        n_buckets = max(
            ceil_div(self.n_entries, bucket_size),
            _BUCKETS_PER_PARTITION * shuffle_partitions(spark),
        )

        def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            synthetic_ids = count(-1 - (TaskContext.get().partitionId() << 32), -1)
            entry_arrays = (
                entries for batch in batches for entries in extract_entries(batch)
            )
            for duplicates, unresolved in map(
                _split_duplicates,
                _iter_blocks(entry_arrays, _BUCKETS_PER_BLOCK * bucket_size),
            ):
                yield _pack_by_bucket(unresolved, unresolved["key"] % n_buckets)
                for chunk in chunk_slices(
                    len(duplicates) if keep_repeated else 0, ceil_div(bucket_size, 32)
                ):
                    yield _pack_by_bucket(
                        duplicates[chunk],
                        np.full(chunk.stop - chunk.start, next(synthetic_ids)),
                    )

        def reduce_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = empty
            for batch in filter(len, batches):
                duplicates, unresolved = _split_duplicates(
                    np.concatenate([pending, unpack_values(batch["entries"], dtype)])
                )
                in_last_bucket = (
                    unresolved["key"] % n_buckets == batch["lot"][-1].as_py()
                )
                pending = unresolved.compress(in_last_bucket)
                yield _to_record_batch(
                    duplicates
                    if keep_repeated
                    else unresolved.compress(~in_last_bucket)
                )
            yield _to_record_batch(empty if keep_repeated else pending)

        limit_arrow_batch_size(spark)
        packed = self.rows.sortWithinPartitions(*self.order).mapInArrow(
            pack_buckets, "lot long, entries binary"
        )
        shuffled = packed.repartition("lot").sortWithinPartitions("lot")
        return shuffled.mapInArrow(
            reduce_buckets, from_arrow_schema(_to_record_batch(empty).schema)
        )


def _iter_blocks(arrays: Iterator[np.ndarray], block_size: int) -> Iterator[np.ndarray]:
    block, n_buffered = [], 0
    for array in arrays:
        block.append(array)
        n_buffered += len(array)
        if n_buffered >= block_size:
            yield np.concatenate(block)
            block, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(block)


def _split_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split entries into confirmed duplicates and the rest, adding one marker per duplicate key to the latter."""
    codes, keys = pd.factorize(entries["key"].copy(), size_hint=len(entries))
    is_duplicate = np.bincount(codes, entries["weight"]) >= _PROVEN
    duplicates = entries.compress(is_duplicate[codes] & (entries["weight"] != _MARKER))
    markers = np.zeros(is_duplicate.sum(), entries.dtype)
    duplicates["weight"], markers["weight"], markers["key"] = (
        _PROVEN,
        _MARKER,
        keys[is_duplicate],
    )
    return duplicates, np.concatenate([entries.compress(~is_duplicate[codes]), markers])


def _pack_by_bucket(entries: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=bucket_ids.min() - 1))
    packed = pack_runs(entries.take(order), np.diff(starts, append=len(entries)))
    return pa.record_batch({"lot": bucket_ids[order[starts]], "entries": packed})


def _to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
    not_marker = entries["weight"] != _MARKER
    return pa.record_batch(
        {
            name: entries[name][not_marker]
            for name in entries.dtype.names
            if name != "weight"
        }
    )
