"""A Patricia (compressed radix) trie over byte strings that can spill one subtree at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Approximate memory overhead of a node and its DuplicateGroup, excluding the edge label.
_NODE_BYTES = 600


@dataclass
class DuplicateGroup:
    """The minimum id, occurrence count and origins of a key, stored on its terminal node."""

    smallest_id: int
    copies: int = 0
    origins: set[int] = field(default_factory=set)


@dataclass
class _Node:
    edge: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: DuplicateGroup | None = None


class PatriciaTrie:
    """Maps non-empty byte strings to duplicate groups. Subtrees are keyed by their first byte."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.subtree_bytes: Counter[int] = Counter()

    def insert(self, key: bytes, min_id: int, count: int, origin: int) -> None:
        """Upsert ``key``, merging one origin's count and minimum id into its duplicate group."""
        node = self._terminal(key)
        group = node.owner = node.owner or DuplicateGroup(min_id)
        group.smallest_id = min(group.smallest_id, min_id)
        group.copies += count
        group.origins.add(origin)

    def spill(self, subtree: int) -> Iterator[tuple[bytes, DuplicateGroup]]:
        """Remove a subtree from the trie and yield its keys with their duplicate groups."""
        del self.subtree_bytes[subtree]
        stack = [(b"", self._root.children.pop(subtree))]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            if node.owner:
                yield key, node.owner
            stack.extend((key, child) for child in node.children.values())

    def _terminal(self, key: bytes) -> _Node:
        """Return the terminal node for ``key``, creating it if needed."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.subtree_bytes[key[0]] += len(child.edge) + _NODE_BYTES
            elif not key.startswith(child.edge, depth):
                prefix_length = _common_prefix_length(
                    child.edge, memoryview(key)[depth:]
                )
                split_node = _Node(
                    child.edge[:prefix_length], {child.edge[prefix_length]: child}
                )
                child.edge = child.edge[prefix_length:]
                child = node.children[key[depth]] = split_node
                self.subtree_bytes[key[0]] += _NODE_BYTES
            node, depth = child, depth + len(child.edge)
        return node


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    is_mismatch = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    index = int(is_mismatch.argmax())
    return index if is_mismatch[index] else length
