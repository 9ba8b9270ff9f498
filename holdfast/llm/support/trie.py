"""A byte-level double-array trie (Aoe, 1989) with vectorised prefix search from many text positions."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie in which state ``s`` has the child ``base[s] + byte`` if ``check[base[s] + byte] == s``.

    ``value[s]`` is the value of the key that ends at state ``s``, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, assigning each state the first base at which all its child slots are free."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1")
        cursors = {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            if branches:
                # Skip slots already rejected for a state with the same number of children.
                base[state] = _find_free_base(
                    occupied, list(branches), cursors.get(len(branches), 256)
                )
                cursors[len(branches)] = base[state] + min(branches)
            for byte, child_keys in branches.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                queue.append((child, depth + 1, child_keys))
        return cls(
            _to_dense_array(base, len(occupied), 0),
            _to_dense_array(check, len(occupied), -1),
            _to_dense_array(value, len(occupied), -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys that begin at ``starts`` and end by ``limits``. Returns three rows: start, end and value."""
        results = [np.empty((3, 0), np.int64)]
        positions = starts
        states = np.zeros(len(starts), np.int32)
        while len(positions):
            children = self.base[states] + data[positions]
            positions = positions + 1
            is_active = self.check[children] == states
            is_match = is_active & (self.value[children] >= 0)
            results.append(
                np.stack(
                    [
                        starts[is_match],
                        positions[is_match],
                        self.value[children[is_match]],
                    ]
                )
            )
            is_active &= positions < limits
            starts = starts[is_active]
            positions = positions[is_active]
            limits = limits[is_active]
            states = children[is_active]
        return np.concatenate(results, axis=1)


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    while True:
        occupied.extend(bytes(max(0, slot + 1024 - len(occupied))))
        slot = occupied.index(0, slot)
        occupied.extend(bytes(max(0, slot + 1024 - len(occupied))))
        if not any(occupied[slot - labels[0] + label] for label in labels):
            return slot - labels[0]
        slot += 1


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(max(size, 256), default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
