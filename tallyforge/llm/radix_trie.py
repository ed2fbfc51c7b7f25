"""A compressed radix (Patricia) trie of byte strings that can spill whole subtrees to limit memory usage."""

from collections.abc import Iterator

import numpy as np

# Approximate Python object overhead per key, so that the size of short keys is not underestimated.
_BYTES_PER_ENTRY = 600

Entry = tuple[bytes, tuple, int]


class _Node:
    """A trie node with its incoming edge label and, if a key ends here, that key's minimum owner and count."""

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: tuple | None = None
        self.count = 0


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    length = min(len(label), len(key) - start)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, start
    )
    return int(mismatches.argmax()) if mismatches.any() else length


class RadixTrie:
    """Tracks the count and minimum owner of each byte string. `size` is the estimated memory usage in bytes."""

    def __init__(self):
        self._root = _Node(b"")
        self.size = 0

    def insert(self, key: bytes, owner: tuple, count: int) -> None:
        """Record `count` more occurrences of `key`."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.size += len(child.label)
            elif not key.startswith(child.label, depth):
                tail = child
                prefix_length = _common_prefix_length(child.label, key, depth)
                child, tail.label = (
                    _Node(tail.label[:prefix_length]),
                    tail.label[prefix_length:],
                )
                child.children[tail.label[0]] = tail
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        self.size += 0 if node.count else _BYTES_PER_ENTRY
        node.owner = min(node.owner, owner) if node.count else owner
        node.count += count

    def spill(self, retained_key: bytes, target_size: int) -> Iterator[Entry]:
        """Evict and yield entries other than `retained_key`, top-down by subtree, until `target_size` is reached.

        `retained_key` must be in the trie. If keys arrive sorted and it is the latest, no spilled key can recur.
        """
        node, depth = self._root, 0
        while node is not None and self.size > target_size:
            next_byte = retained_key[depth] if depth < len(retained_key) else None
            if next_byte is not None and node.count:
                yield self._take_entry(node, retained_key[:depth])
            for branch in sorted(node.children.keys() - {next_byte}):
                if self.size > target_size:
                    yield from self._take_subtree(
                        node.children.pop(branch), retained_key[:depth]
                    )
            node = node.children.get(next_byte)
            depth += len(node.label) if node else 0

    def drain(self) -> Iterator[Entry]:
        """Remove and yield every key with its owner and count."""
        root, self._root = self._root, _Node(b"")
        return self._take_subtree(root, b"")

    def _take_entry(self, node: _Node, key: bytes) -> Entry:
        entry, node.owner, node.count = (key, node.owner, node.count), None, 0
        self.size -= _BYTES_PER_ENTRY
        return entry

    def _take_subtree(self, root: _Node, prefix: bytes) -> Iterator[Entry]:
        path = bytearray(prefix)
        stack = [(root, len(prefix))]
        while stack:
            node, depth = stack.pop()
            path[depth:] = node.label
            self.size -= len(node.label)
            if node.count:
                yield self._take_entry(node, bytes(path))
            stack.extend((child, len(path)) for child in node.children.values())
