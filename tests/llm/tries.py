"""Pure-Python reference implementation of the prefix trie, derived directly from its definition."""

from collections import defaultdict
from hashlib import sha256

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    cleaned_rows = (
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    )
    for conv_id, _, *message in sorted(
        cleaned_rows, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        conversations[conv_id].append(tuple(message))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_chars = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        n_children[prefix[:-1]] += 1
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_chars[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (
            len(conv_ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_chars[prefix],
        )
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows
