"""A compressed radix (Patricia) trie over byte strings that can spill one subtree at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

NODE_BYTES = 400

# (key, smallest identifier inserted with that key, row count)
Entry = tuple[bytes, tuple, int]


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: tuple | None = None
    count: int = 0


class RadixTrie:
    """Tracks the smallest identifier and the row count for each distinct non-empty key."""

    def __init__(self):
        self.size = 0
        self._root = _Node(b"")
        self._subtree_sizes: Counter[int] = Counter()

    def insert(self, key: bytes, identifier: tuple, count: int = 1) -> None:
        """Add `count` rows for `key` and increase `size` by the estimated bytes allocated."""
        node, offset = self._root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = _Node(key[offset:])
                self._charge(key[0], len(child.label) + NODE_BYTES)
            elif not key.startswith(child.label, offset):
                child = _split_node(child, memoryview(key)[offset:])
                self._charge(key[0], NODE_BYTES)
            node.children[key[offset]] = child
            node, offset = child, offset + len(child.label)
        node.owner = min(node.owner, identifier) if node.count else identifier
        node.count += count

    def spill(self, down_to: int = 0) -> Iterator[list[Entry]]:
        """Remove and yield the largest subtrees of the root until `size` is at most `down_to`."""
        for first_byte, size in self._subtree_sizes.most_common():
            if self.size <= down_to:
                return
            self.size -= size
            del self._subtree_sizes[first_byte]
            yield list(_iter_entries(self._root.children.pop(first_byte)))

    def _charge(self, first_byte: int, size: int) -> None:
        self._subtree_sizes[first_byte] += size
        self.size += size


def _split_node(node: _Node, suffix: memoryview) -> _Node:
    """Split `node` and return a new parent holding the common prefix of its label and `suffix`."""
    mismatches = (
        i
        for i, (label_byte, key_byte) in enumerate(zip(node.label, suffix))
        if label_byte != key_byte
    )
    prefix_length = next(mismatches, len(suffix))
    parent = _Node(node.label[:prefix_length], {node.label[prefix_length]: node})
    node.label = node.label[prefix_length:]
    return parent


def _iter_entries(root: _Node) -> Iterator[Entry]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.count:
            yield key, node.owner, node.count
        stack += ((key, child) for child in node.children.values())
