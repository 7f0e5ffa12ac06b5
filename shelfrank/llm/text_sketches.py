"""Task-side text sketching and span removal for substring deduplication.

Ranges are zero-based, half-open word offsets (``start``, ``end``) relative to their own text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_lists,
    to_numpy,
)
from shelfrank.llm.documents import ROW_KEY, chunks
from shelfrank.llm.key_sieve import make_entry_dtype
from shelfrank.llm.minhash import Banding
from shelfrank.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_ngrams, mix64

SKETCHES_SCHEMA = (
    "doc long, variant int, "
    "blocks array<struct<start: int, end: int, is_line: boolean, node: long, digest: long>>, "
    "stretches array<struct<start: int, end: int, anchor: long, digest: long>>"
)
BAND_ENTRY_DTYPE = make_entry_dtype(node=np.int64, is_line=np.bool_)
SPAN_REMOVAL_SCHEMA = "text string, n_removed_words long, removed_spans array<struct<start: long, end: long>>"


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, treating each Chinese or Japanese character as a word."""
    return TokenizedTexts(texts, split_ideographs=True)


def sketch(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Compute each text's line blocks (``blocks``) and anchor spans (``stretches``)."""
    words = tokenize_words(docs["text"])
    starts, ends, is_line = _block_ranges(words, min_words)
    nodes, digests = _hash_word_ranges(words, starts, ends)
    columns = {name: docs[name] for name in ROW_KEY}
    columns["blocks"] = _group_ranges_by_text(
        words, starts, ends, is_line=is_line, node=nodes, digest=digests
    )
    columns["stretches"] = _anchor_spans(words, min_words)
    return pa.record_batch(columns)


def band_entries(
    docs: pa.RecordBatch, min_words: int, shingle_words: int, banding: Banding
) -> Iterator[np.ndarray]:
    """Yield a ``BAND_ENTRY_DTYPE`` entry per block and band, one band at a time to keep memory linear in word count.

    Among a text's blocks with the same key, only the first and those that start after another has ended get a
    nonzero weight. A key therefore does not count as a duplicate if its blocks merely overlap.
    """
    for chunk in chunks(docs["text"]):
        words = tokenize_words(docs["text"][chunk])
        starts, ends, is_line = _block_ranges(words, min_words)
        blocks = np.zeros(len(starts), BAND_ENTRY_DTYPE)
        text_ids = np.searchsorted(np.cumsum(words.counts), starts, "right")
        blocks["node"], blocks["is_line"] = (
            _hash_word_ranges(words, starts, ends)[0],
            is_line,
        )
        for keys in banding.keys_by_band(
            hash_ngrams(words.hashes, shingle_words), starts, ends - shingle_words + 1
        ):
            codes = pd.factorize(keys + text_ids)[0]
            min_ends = np.full(len(keys), 2**62)
            entries = blocks.copy()
            np.minimum.at(min_ends, codes, ends)
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            entries["key"], entries["weight"] = keys, is_first | (
                starts >= min_ends[codes]
            )
            yield entries


def _hash_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each range's words to 128 bits and return the halves: a non-negative ``node`` and a ``digest``."""
    hashes = memoryview(words.hashes)
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    halves = np.frombuffer(
        b"".join([xxh3_128_digest(hashes[start:end]) for start, end in ranges]),
        np.int64,
    )
    return halves[::2] & (2**63 - 1), halves[1::2].copy()


def _block_ranges(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping blocks of whole lines with at least ``min_words`` words, flagging single-line blocks.

    The blocks are the shortest such run starting at each line, the shortest ending at each line, and each paragraph
    between blank lines, which is independent of line wrapping. Together they cover every word of a long enough text.
    """
    breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    (bounds, n_breaks), text_ends = np.unique(breaks, return_counts=True), np.cumsum(
        words.counts
    )
    line_idx = np.arange(len(bounds))
    paragraph_idx = np.flatnonzero(
        (n_breaks > 1) | (bounds == 0) | np.isin(bounds, text_ends)
    )
    start_idx = np.concatenate(
        [
            line_idx,
            np.searchsorted(bounds, bounds - min_words, "right") - 1,
            paragraph_idx[:-1],
        ]
    )
    end_idx = np.concatenate(
        [np.searchsorted(bounds, bounds + min_words), line_idx, paragraph_idx[1:]]
    )
    in_range = (start_idx >= 0) & (end_idx < len(bounds))
    start_idx, end_idx = np.divmod(
        np.unique((start_idx * len(bounds) + end_idx)[in_range]), len(bounds)
    )
    starts, ends = bounds[start_idx], bounds[end_idx]
    is_valid = (ends - starts >= min_words) & (
        ends <= text_ends[np.searchsorted(text_ends, starts, "right")]
    )
    return starts[is_valid], ends[is_valid], (end_idx - start_idx == 1)[is_valid]


def _anchor_spans(words: TokenizedTexts, min_words: int) -> pa.ListArray:
    """Merge consecutive ``min_words``-word windows with the same anchor into spans.

    A window's anchor is a single-band, single-row MinHash over shingles a third of its length. Identical
    windows have the same anchor, and about 18 consecutive 50-word windows share one.
    """
    shingle_size = max(min_words // 3, 1)
    anchors = hash_ngrams(words.hashes, shingle_size)
    n_covered = 1
    while step := min(n_covered, min_words - shingle_size + 1 - n_covered):
        anchors = np.minimum(anchors, np.roll(anchors, -step))
        n_covered = n_covered + step
    windows = np.flatnonzero(words.remaining() >= min_words)
    is_first = np.ones(len(windows), np.bool_)
    is_first[1:] = (np.diff(anchors[windows]) != 0) | (
        np.diff(words.owners()[windows]) != 0
    )
    starts = windows[is_first]
    n_windows = np.diff(np.flatnonzero(is_first), append=len(windows))
    positional_hashes = mix64(
        hash_ngrams(words.hashes, min_words)[windows]
        + positions_in_segments(n_windows).view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes = {
        "anchor": anchors[starts].view(np.int64),
        "digest": segment_sums(positional_hashes, n_windows).view(np.int64),
    }
    return _group_ranges_by_text(
        words, starts, starts + n_windows + min_words - 1, **hashes
    )


def _group_ranges_by_text(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    **fields: np.ndarray | pa.Array,
) -> pa.ListArray:
    text_ids = np.searchsorted(np.cumsum(words.counts), starts, "right")
    offsets = segment_offsets(words.counts)[text_ids]
    columns = {
        "start": (starts - offsets).astype(np.int32),
        "end": (ends - offsets).astype(np.int32),
        **fields,
    }
    ranges = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_lists(ranges, np.bincount(text_ids, minlength=len(words.counts)))


def cut(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
    """Remove possibly overlapping word ranges from each text and report the removed character spans."""
    words = tokenize_words(texts)
    flat_ranges = ranges.flatten()
    word_offsets = segment_offsets(words.counts)
    depth_deltas = np.zeros(len(words.starts) + 1, np.int64)
    range_offsets = np.repeat(word_offsets, to_numpy(ranges.value_lengths()))
    np.add.at(depth_deltas, range_offsets + to_numpy(flat_ranges.field("start")), 1)
    np.add.at(depth_deltas, range_offsets + to_numpy(flat_ranges.field("end")), -1)
    is_removed = np.cumsum(depth_deltas) > 0
    results = []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if not text:
            results.append(("", 0, []))
            continue
        word_slice = slice(word_offsets[row], word_offsets[row] + words.counts[row])
        byte_offset = words.text_starts[row]
        remaining_text, spans = _remove_spans(
            text,
            is_removed[word_slice],
            words.starts[word_slice] - byte_offset,
            words.ends[word_slice] - byte_offset,
        )
        results.append((remaining_text, is_removed[word_slice].sum(), spans))
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.array(
        results,
        pa.struct(
            {
                "text": pa.utf8(),
                "n_removed_words": pa.int64(),
                "removed_spans": spans_type,
            }
        ),
    )


def _remove_spans(
    text: bytes, is_removed: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list[tuple]]:
    """Remove flagged word spans, keeping the adjacent whitespace with more newlines, or none at the text's ends."""
    pieces, spans, position, n_chars = [], [], 0, 0
    for first, end in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        gap_start = ends[first - 1] if first else 0
        gap_end = starts[end] if end < len(starts) else len(text)
        bounds = position, gap_start, starts[first], ends[end - 1], gap_end
        retained, gap_before, removed, gap_after = (
            text[start:stop].decode() for start, stop in pairwise(bounds)
        )
        is_interior = first > 0 and end < len(starts)
        pieces += [
            retained,
            (
                max(gap_before, gap_after, key=lambda gap: gap.count("\n"))
                if is_interior
                else ""
            ),
        ]
        span_start = n_chars + len(retained) + len(gap_before)
        spans.append((span_start, span_start + len(removed)))
        position = gap_end
        n_chars = span_start + len(removed) + len(gap_after)
    return "".join(pieces) + text[position:].decode(), spans
