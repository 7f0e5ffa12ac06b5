"""Synthetic test texts and pure-Python reference implementations for several operators."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "dor", "in", "ul", "zö", "pa"]


def make_prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_junk_text(n_words: int, seed: int) -> str:
    return " ".join(word.upper() + "!!##" for word in make_prose(n_words, seed).split())


def read_texts(
    folder: str, table: str = "documents", key: str = "doc_id"
) -> dict[int, str]:
    return {
        row[key]: row["text"] or ""
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_connected_components(values: dict, is_linked) -> dict:
    """Map each key to the smallest key in its connected component, using brute-force pairwise comparison."""
    components = {key: {key} for key in values}
    for left, right in combinations(values, 2):
        if components[left] is not components[right] and is_linked(
            values[left], values[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école\u00a0no-break\u2028line \x1c \x00 🧦🧦",
    "a b c d e\na b c d e\r\n\n \na b c d e",
    "#*$%&|<> " * 12,
    "x" * 70_000,
    "same " * 400,
    make_prose(60_000, seed=99),
]
