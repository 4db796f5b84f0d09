"""A compressed radix trie that maps byte strings to their document ids."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Approximate Python memory usage of a node with its terminal, and of each additional id.
_NODE_BYTES, _ID_BYTES = 500, 40


@dataclass
class Terminal:
    """A key's smallest id (``owner``), remaining ids (``others``) and total count (``copies``)."""

    owner: int
    copies: int
    others: list[int] = field(default_factory=list)


@dataclass
class _Node:
    edge: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """A trie in which keys share a terminal only if they are byte-for-byte identical."""

    def __init__(self):
        self.held_bytes = 0
        self._root = _Node(b"")

    def insert(self, key: bytes, doc_id: int, copies: int = 1) -> None:
        """Record ``copies`` occurrences of ``key``, represented by ``doc_id``."""
        node = self._node_for(key)
        if (terminal := node.terminal) is None:
            node.terminal = Terminal(doc_id, copies)
            return
        terminal.others.append(max(terminal.owner, doc_id))
        terminal.owner = min(terminal.owner, doc_id)
        terminal.copies += copies
        self.held_bytes += _ID_BYTES

    def spill(self) -> Iterator[tuple[bytes, Terminal]]:
        """Empty the trie depth-first, yielding each key with its terminal."""
        stack, self._root, self.held_bytes = [(b"", self._root)], _Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            stack += ((key, child) for child in node.children.values())
            if node.terminal:
                yield key, node.terminal

    def _node_for(self, key: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.held_bytes += _NODE_BYTES + len(child.edge)
            elif not key.startswith(child.edge, depth):
                prefix_length = _common_prefix_length(
                    child.edge, key[depth : depth + len(child.edge)]
                )
                prefix, child.edge = (
                    child.edge[:prefix_length],
                    child.edge[prefix_length:],
                )
                child = _Node(prefix, {child.edge[0]: child})
                self.held_bytes += _NODE_BYTES
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.edge)
        return node


def _common_prefix_length(edge: bytes, segment: bytes) -> int:
    """Return the common prefix length. ``segment`` must be non-empty, no longer than ``edge``."""
    mismatches = np.frombuffer(edge, np.uint8, len(segment)) != np.frombuffer(
        segment, np.uint8
    )
    return int(mismatches.argmax()) if mismatches.any() else len(segment)
