"""The words of a chunk of texts as NumPy arrays, for use inside tasks."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_numpy,
)

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Which byte values belong to a word: all but space, tab, line feed, vertical tab, form feed and carriage return.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
# The first UTF-8 bytes of U+3000 to U+9FFF: kana and the Chinese characters in common use, three bytes each.
_IDEOGRAPH_LEAD_BYTE_TABLE = bytes(0xE3 <= value <= 0xE9 for value in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def join_as_bytes(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """The texts with a one-byte separator before and after each, and the offset at which each begins."""
    ends = pa.array([b""], pa.large_binary())
    parts = pa.ListArray.from_arrays(
        [0, len(texts) + 2], pa.concat_arrays([ends, texts.cast(ends.type), ends])
    )
    sizes = to_numpy(pc.binary_length(texts)).astype(np.int64)
    return (
        pc.binary_join(parts, pa.scalar(separator, ends.type))[0].as_py(),
        segment_offsets(sizes + 1) + 1,
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words that begin at each word, found by doubling. The last ``n - 1`` mean nothing."""
    width = 1
    while width < n:
        step = min(width, n - width)
        hashes = mix64(hashes * GOLDEN_RATIO_64 + np.roll(hashes, -step))
        width = width + step
    return hashes


class TokenizedTexts:
    """Words numbered through all texts of a chunk, with their byte ranges in ``data`` and their ``counts`` by text.

    With ``split_ideographs``, each Chinese character and each kana is a word, as those scripts leave no spaces.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE_TABLE,
        split_ideographs: bool = False,
    ):
        self.data, self.text_starts = join_as_bytes(texts, b"\n")
        inside = np.frombuffer(self.data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if split_ideographs:
            leads = np.flatnonzero(
                np.frombuffer(self.data.translate(_IDEOGRAPH_LEAD_BYTE_TABLE), np.bool_)
            )
            borders = np.union1d(leads, leads + 3)
            inner = np.repeat(borders[inside[borders - 1] & inside[borders]], 2)
            edges = np.insert(edges, np.searchsorted(edges, inner), inner)
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.counts = np.diff(
            np.searchsorted(self.starts, self.text_starts), append=len(self.starts)
        )

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """How many words its text holds from each word on, that word included."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, which are read eight at a time."""
        eights = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long = np.flatnonzero(sizes > 8)
        n_more = (sizes[long] - 1) // 8
        word = np.repeat(long, n_more)
        offsets = 8 * (positions_in_segments(n_more) + 1)
        more = (
            eights[self.starts[word] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - offsets, 8)]
        )
        hashes[long] += segment_sums(
            mix64(more + offsets.view(np.uint64) * GOLDEN_RATIO_64), n_more
        )
        return hashes
