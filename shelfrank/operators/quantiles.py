"""Exact order statistics of an integer column, computed by radix selection instead of sorting.

Each pass counts rows per value bucket and then refines the buckets that contain the requested ranks. Only
bounded histograms are collected to the driver, and duplicate values add no cost.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

_BITS_PER_PASS = 16
_MAX_RANGES = 2**_BITS_PER_PASS


class _RankLocation(NamedTuple):
    """The histogram bucket containing a requested rank: its bit prefix, the rank within it, and its row count."""

    prefix: int
    rank: int
    n_rows: int


class OrderStatistics:
    """The non-null values of a 64-bit expression, indexed by 0-based rank.

    ``span_bits`` is a hint that the values lie within ``2 ** span_bits`` of each other. It reduces the number of
    passes; a wrong hint adds passes but does not affect results.
    """

    def __init__(self, rows: DataFrame, value: Column, span_bits: int = 64):
        self._values = rows.select(value.cast("long").alias("value")).where(
            "value IS NOT NULL"
        )
        for bits in (span_bits, 64):
            self._shift = max(bits - _BITS_PER_PASS, 0)
            self._prefixes, self._counts = _histogram(
                self._values, self._shift, _MAX_RANGES + 1
            )
            if len(self._prefixes) <= _MAX_RANGES:
                break
        self.count = int(self._counts.sum())

    def at(self, ranks: Iterable[int]) -> dict[int, int]:
        """Return the value at each rank."""
        locations = {
            rank: _locate_rank(self._prefixes, self._counts, rank) for rank in ranks
        }
        shift = self._shift
        while locations and shift:
            fits_in_one_pass = all(
                location.n_rows <= _MAX_RANGES for location in locations.values()
            )
            next_shift = 0 if fits_in_one_pass else max(shift - _BITS_PER_PASS, 0)
            target_prefixes = sorted(
                {location.prefix for location in locations.values()}
            )
            values_in_range = self._values.where(
                " OR ".join(
                    _range_predicate(prefix, shift) for prefix in target_prefixes
                )
            )
            prefixes, counts = _histogram(
                values_in_range, next_shift, len(target_prefixes) * _MAX_RANGES
            )
            for rank, location in locations.items():
                in_bucket = prefixes >> (shift - next_shift) == location.prefix
                locations[rank] = _locate_rank(
                    prefixes[in_bucket], counts[in_bucket], location.rank
                )
            shift = next_shift
        return {rank: location.prefix for rank, location in locations.items()}

    def quantiles(self, probabilities: Sequence[Fraction]) -> list[Fraction | None]:
        """Return linearly interpolated quantiles as exact fractions; each is None if there are no values."""
        if not self.count:
            return [None] * len(probabilities)
        ranks = [(self.count - 1) * probability for probability in probabilities]
        values = self.at(
            {round_fn(rank) for rank in ranks for round_fn in (floor, ceil)}
        )
        return [
            values[floor(rank)] + rank % 1 * (values[ceil(rank)] - values[floor(rank)])
            for rank in ranks
        ]


def _range_predicate(prefix: int, shift: int) -> str:
    """Build a plain range predicate for a bucket, so Parquet can prune row groups using their statistics."""
    return f"value BETWEEN {prefix << shift}L AND {(prefix + 1 << shift) - 1}L"


def _histogram(
    values: DataFrame, shift: int, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = values.groupBy(shiftright("value", shift).alias("prefix")).count()
    table = counts.orderBy("prefix").limit(max_buckets).toArrow()
    return table["prefix"].to_numpy(), table["count"].to_numpy()


def _locate_rank(prefixes: np.ndarray, counts: np.ndarray, rank: int) -> _RankLocation:
    cumulative_counts = np.cumsum(counts)
    bucket = np.searchsorted(cumulative_counts, rank, side="right")
    return _RankLocation(
        int(prefixes[bucket]),
        int(rank - cumulative_counts[bucket] + counts[bucket]),
        int(counts[bucket]),
    )
