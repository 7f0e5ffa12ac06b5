"""An adaptive radix tree (Leis, Kemper and Neumann, 2013) over one block of byte strings, for use inside a task.

Each node branches on one byte and grows to a larger layout when full: a sorted list of 4 or 16 children, an indexed
table of 48, or a direct-address table of 256. Path compression collapses each non-branching path into its last node.
"""

from bisect import bisect
from collections.abc import Iterable
from typing import Any


class Node:
    """A node for the prefix ``key[:depth]``, storing the values of the keys that end at it."""

    __slots__ = ("key", "depth", "values", "children")

    def __init__(self, key: bytes, depth: int):
        self.key = key
        self.depth = depth
        self.values = []
        self.children = SortedChildren(4)

    def attach(self, child: "Node") -> None:
        """Add a child node, replacing any existing child for the same next byte."""
        byte = child.key[self.depth]
        if self.children.is_full() and self.children.find(byte) is None:
            resized = self.children.next_layout()
            for entry in self.children.items():
                resized.put(*entry)
            self.children = resized
        self.children.put(byte, child)


class DirectChildTable:
    __slots__ = ("nodes",)
    capacity = 256

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def is_full(self) -> bool:
        return False

    def find(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.nodes[byte] = node

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class IndexedChildTable:
    """A child table where ``slots`` maps each byte to a 1-based index into ``nodes``, or to 0 if absent."""

    __slots__ = ("slots", "nodes")
    capacity = 48

    def __init__(self):
        self.slots, self.nodes = bytearray(256), []

    def is_full(self) -> bool:
        return len(self.nodes) == self.capacity

    def next_layout(self) -> DirectChildTable:
        return DirectChildTable()

    def find(self, byte: int) -> Node | None:
        return self.nodes[self.slots[byte] - 1] if self.slots[byte] else None

    def put(self, byte: int, node: Node) -> None:
        if self.slots[byte]:
            self.nodes[self.slots[byte] - 1] = node
        else:
            self.nodes.append(node)
            self.slots[byte] = len(self.nodes)

    def items(self) -> Iterable[tuple[int, Node]]:
        return (
            (byte, self.nodes[slot - 1]) for byte, slot in enumerate(self.slots) if slot
        )


class SortedChildren:
    __slots__ = ("capacity", "labels", "nodes")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.labels = bytearray()
        self.nodes = []

    def is_full(self) -> bool:
        return len(self.nodes) == self.capacity

    def next_layout(self) -> "SortedChildren | IndexedChildren":
        return SortedChildren(16) if self.capacity < 16 else IndexedChildTable()

    def find(self, byte: int) -> Node | None:
        index = self.labels.find(byte)
        return self.nodes[index] if index >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        if byte in self.labels:
            self.nodes[self.labels.index(byte)] = node
        else:
            index = bisect(self.labels, byte)
            self.labels.insert(index, byte)
            self.nodes.insert(index, node)

    def items(self) -> Iterable[tuple[int, Node]]:
        return zip(self.labels, self.nodes, strict=True)


def insert(root: Node, key: bytes, key_length: int, value: Any) -> None:
    """Insert a value under ``key[:key_length]``. Nodes reference the key without copying it."""
    node = root
    while node.depth < key_length:
        child = node.children.find(key[node.depth])
        if child is None:
            child = Node(key, key_length)
            node.attach(child)
        elif (
            common_length := _first_difference(
                key, child.key, node.depth + 1, min(key_length, child.depth)
            )
        ) < child.depth:
            split_node = Node(key, common_length)
            split_node.attach(child)
            node.attach(child := split_node)
        node = child
    node.values.append(value)


def _first_difference(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` at which two keys differ, or ``end`` if there is none."""
    differing_bits = int.from_bytes(left[start:end], "big") ^ int.from_bytes(
        right[start:end], "big"
    )
    return end - (differing_bits.bit_length() + 7) // 8
