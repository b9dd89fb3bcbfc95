"""Node positions for a Merkle tree stored as a postorder log, where each node is appended once it is complete."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import count


@dataclass(frozen=True)
class TreeShape:
    """The shape of a tree with ``size`` leaves. Nodes are identified by level (0 for leaves) and index in that level.

    A *run* is a group of ``fan_out`` consecutive siblings sharing one parent. The last run of a level may be shorter.
    """

    size: int
    fan_out: int

    @cached_property
    def height(self) -> int:
        """The level of the root, or 0 for a single-leaf tree."""
        return next(level for level in count() if self.fan_out**level >= self.size)

    def width(self, level: int) -> int:
        """Return the number of nodes at ``level``."""
        return -(-self.size // self.fan_out**level)

    def position(self, level: int, index: int) -> int:
        """Return a node's postorder position.

        A node comes after all subtrees that end before its last leaf, and after the descendants on its rightmost path.
        """
        last_leaf = min((index + 1) * self.fan_out**level, self.size) - 1
        return (
            sum(
                last_leaf // self.fan_out**subtree_level
                for subtree_level in range(self.height)
            )
            + level
        )

    @property
    def root_position(self) -> int:
        """The position of the root, which is last in the log."""
        return self.position(self.height, 0)

    def run_positions(self, level: int, parent_index: int) -> list[int]:
        """Return the positions of the siblings at ``level`` with the given parent, from left to right."""
        start = parent_index * self.fan_out
        return [
            self.position(level, index)
            for index in range(start, min(start + self.fan_out, self.width(level)))
        ]

    def ancestry(self, level: int, index: int) -> Iterator[tuple[int, int]]:
        """Yield ``(level, index)`` for a node and its ancestors, excluding the root."""
        return (
            (ancestor_level, index // self.fan_out ** (ancestor_level - level))
            for ancestor_level in range(level, self.height)
        )

    def appended(
        self, nodes: Iterable[tuple[int, str]], level: int, max_level: int
    ) -> Iterator[tuple[int, int, str]]:
        """Yield ``(level, index, digest)`` for the given nodes at ``level`` and their ancestors up to ``max_level``.

        ``nodes`` are ``(index, digest)`` pairs and must include all descendants of those ancestors at ``level``. Each
        node is followed by the ancestors it completes, and only one incomplete run per level is buffered in memory.
        """
        pending_digests = defaultdict(list)
        for index, digest in nodes:
            yield level, index, digest
            for child_level in range(level, min(max_level, self.height)):
                pending_digests[child_level].append(digest)
                if len(
                    pending_digests[child_level]
                ) < self.fan_out and index + 1 < self.width(child_level):
                    break
                index = index // self.fan_out
                digest = sha256(
                    "".join(pending_digests.pop(child_level)).encode()
                ).hexdigest()
                yield child_level + 1, index, digest
