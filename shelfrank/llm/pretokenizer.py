r"""Cutting texts into the words that byte-level BPE encodes one by one, for use inside tasks.

This is the usual split pattern, applied to whole chunks by array operations on character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import to_numpy
from shelfrank.llm.words import join_as_bytes

# Never part of UTF-8. It stands between texts as a word of its own.
SEPARATOR = b"\xff"

_OTHER, _LETTER, _NUMBER, _SPACE, _RESERVED = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_ASCII_CLASSES = bytes(
    _LETTER * char.isalpha()
    + _NUMBER * char.isdigit()
    + _SPACE * char.isspace()
    + _RESERVED * (char == SEPARATOR)
    for char in (bytes([value]) for value in range(256))
)


def split_words(
    texts: pa.Array, special_tokens: Iterable[bytes]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words of all texts end to end, and the word at which each text begins. A special token is one word."""
    data, text_starts = join_as_bytes(texts, SEPARATOR)
    raw = np.frombuffer(data, np.uint8)
    classes = _classify_bytes(data)
    starts = raw == SEPARATOR[0]
    if pattern := b"|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    ):
        for found in re.finditer(pattern, data):
            classes[found.start() : found.end()], starts[found.start()] = (
                _RESERVED,
                True,
            )
    starts[1:] |= classes[1:] != classes[:-1]

    # Before a word, the last white-space character leaves its run, and a plain space joins that word.
    lasts = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    starts[lasts[raw[lasts] == ord(" ")] + 1] = False
    while (inside := raw[lasts] >> 6 == 2).any():
        lasts -= inside
    starts[lasts] = True

    for found in _CONTRACTION.finditer(data):
        if (
            starts[found.start()]
            and _RESERVED not in classes[found.start() : found.end()].data
        ):
            starts[found.start() + 1], starts[found.end()] = False, True

    offsets = np.append(np.flatnonzero(starts), len(data))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return words, np.searchsorted(offsets, text_starts)


def _classify_bytes(data: bytes) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    raw = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_ASCII_CLASSES), np.uint8).copy()
    wide = np.flatnonzero((raw >= 0x80) & (raw != SEPARATOR[0]))
    offsets = np.append(np.flatnonzero(raw[wide] >= 0xC0), len(wide))
    chars = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw[wide])
    )
    tests = [
        to_numpy(test(chars))
        for test in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    classes[wide] = np.repeat(
        np.select(tests, [_LETTER, _NUMBER, _SPACE], _OTHER), np.diff(offsets)
    )
    return classes
