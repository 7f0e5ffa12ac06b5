"""Encoding distinct words with a list of BPE merges by speculation, for use inside tasks.

A sequence of tokens is the BPE encoding of its bytes exactly if every token encodes to itself and every two
neighbours encode to themselves (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So a cheap
guess can be verified pair by pair, and only words with a failing pair have to be merged step by step.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.functions.arrays import positions_in_segments, to_lists, to_vectors
from shelfrank.limits import ceil_div
from shelfrank.llm.words import join_as_bytes

_NO_MERGE = np.iinfo(np.int64).max
# Merging words side by side takes steps in the square of their length, so longer ones go through a heap.
_SHORT_WORD_BYTES = 64
# Guessing takes a step per byte of the longest word, so a longer one is guessed in pieces of this size.
_PIECE_BYTES = 256


class MergeTable:
    """The tokens that a list of merges can make. Token ``256 + r`` is made by merge ``r``; lower ones are bytes."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        numbers = {bytes([value]): value for value in range(256)}
        self.merged: dict[int, int] = {}
        for left, right in pairs:
            if left not in numbers or right not in numbers or left + right in numbers:
                raise ValueError(
                    f"merge {left!r} + {right!r} does not make a new token of two earlier ones"
                )
            self.merged[numbers[left] << 32 | numbers[right]] = numbers[
                left + right
            ] = len(numbers)
        self.tokens = list(numbers)
        self._pairs = pd.Index(np.fromiter(self.merged, np.int64))
        self._left, self._right = np.divmod(
            np.append(np.zeros(256, np.int64), self._pairs), 2**32
        )

        # A token is never proposed if an earlier merge across its two halves keeps it from forming.
        forms = self.compatible(self._left, self._right, np.arange(len(numbers)))
        for token in range(256, len(numbers)):
            forms[token] &= forms[self._left[token]] and forms[self._right[token]]
        proposable = {
            token: number for token, number in numbers.items() if forms[number]
        }

        # A trie: edge ``n`` leads from a node by a byte to node ``n``, and the root is -1.
        prefixes = dict.fromkeys(
            token[: end + 1] for token in proposable for end in range(len(token))
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(
            [proposable.get(prefix, -1) for prefix in prefixes]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The tokens of each non-empty word."""
        tokens, owners = self.propose(words)
        inner = np.flatnonzero(owners[1:] == owners[:-1])
        failing = np.unique(
            owners[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]
        )
        results = [to_lists(tokens, np.bincount(owners, minlength=len(words)))]
        latest = np.arange(len(words))
        n_results = len(words)
        for merged_words, rows in self.merge_all(words.take(failing)):
            latest[failing[merged_words]] = n_results + np.arange(len(rows))
            results.append(to_vectors(rows))
            n_results += len(rows)
        return pa.concat_arrays(results).take(latest)

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches, for all words at once: the tokens in order, and the word of each.

        No match reaches across two pieces of a long word. Such a seam is verified like any other pair.
        """
        data, word_starts = join_as_bytes(words, b" ")
        raw = np.frombuffer(data, np.uint8)
        found = np.full(len(data), -1)
        word_ends = np.append(word_starts, len(data))[1:] - 1
        n_pieces = ceil_div(word_ends - word_starts, _PIECE_BYTES)
        starts = np.repeat(
            word_starts, n_pieces
        ) + _PIECE_BYTES * positions_in_segments(n_pieces)
        ends = np.minimum(starts + _PIECE_BYTES, np.repeat(word_ends, n_pieces))
        while len(starts):
            resume = starts.copy()
            active = np.arange(len(starts))
            places = starts
            nodes = np.full(len(starts), -1)
            while len(active):
                nodes = self._edges.get_indexer(nodes * 256 + raw[places])
                going = np.flatnonzero((nodes >= 0) & (places < ends[active]))
                active = active[going]
                places = places[going] + 1
                nodes = nodes[going]
                whole = np.flatnonzero(self._node_tokens[nodes] >= 0)
                found[starts[active[whole]]], resume[active[whole]] = (
                    self._node_tokens[nodes[whole]],
                    places[whole],
                )
            starts = resume[resume < ends]
            ends = ends[resume < ends]
        places = np.flatnonzero(found >= 0)
        return found[places], np.searchsorted(word_starts, places, "right") - 1

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Whether no merge reaches across each pair of tokens, or none that makes a token below ``before``.

        The merges that made the two are undone, latest first. At each step, the tokens that touch the boundary
        must not have a merge of their own that would have come sooner; of equal merges, the leftmost is first.
        """
        verdicts = np.ones(len(left), np.bool_)
        open_pairs = np.arange(len(left))
        while len(open_pairs):
            ranks = self._pairs.get_indexer(left << 32 | right)
            crossed = (ranks >= 0) & (ranks + 256 < before)
            verdicts[open_pairs[crossed]] = False
            going = np.flatnonzero(~crossed & (np.maximum(left, right) >= 256))
            open_pairs = open_pairs[going]
            left = left[going]
            right = right[going]
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return verdicts

    def merge_all(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Exact BPE of many words: the positions of some of them at a time, with a row of tokens for each.

        The words that have equally many tokens left form a matrix, and all make their earliest merge in one step.
        """
        data, starts = join_as_bytes(words, b" ")
        raw = np.frombuffer(data, np.uint8)
        sizes = np.diff(starts, append=len(data)) - 1
        for word in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
            yield np.array([word]), np.array([self.merge(words[word].as_py())])
        owners = tokens = np.empty(0, np.int64)
        for width in range(min(sizes.max(initial=0), _SHORT_WORD_BYTES), 0, -1):
            joining = np.flatnonzero(sizes == width)
            columns = np.arange(width)
            owners = np.append(owners, joining)
            tokens = np.append(tokens, raw[starts[joining, None] + columns])
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1)).reshape(
                -1, width
            )
            rows, ranks[:, -1] = tokens.reshape(-1, width), -1
            earliest = np.arange(len(rows)), ranks.view(np.uint64).argmin(axis=1)
            is_done = ranks[earliest] < 0
            yield owners[is_done], rows[is_done]
            rows[earliest] = 256 + ranks[earliest]
            owners = owners[~is_done]
            tokens = rows[~is_done[:, None] & (columns != earliest[1][:, None] + 1)]

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE of one word, with a heap so that a word of any length takes n log n steps."""
        merged = self.merged.get
        spelled = self.tokens
        tokens = [*word, -1]
        previous = list(range(-1, len(word)))
        queue = [
            (made, at)
            for at in range(len(word) - 1)
            if (made := merged(tokens[at] << 32 | tokens[at + 1]))
        ]
        heapify(queue)
        while queue:
            made, at = heappop(queue)
            if (left := tokens[at]) < 0 or merged(
                left << 32 | tokens[middle := at + len(spelled[left])]
            ) != made:
                continue
            after = at + len(spelled[made])
            tokens[at], tokens[middle], previous[after] = made, -1, at
            if wider := merged(tokens[previous[at]] << 32 | made):
                heappush(queue, (wider, previous[at]))
            if wider := merged(made << 32 | tokens[after]):
                heappush(queue, (wider, at))
        return [token for token in tokens if token >= 0]
