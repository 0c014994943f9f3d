"""Double-array tries (Aoe, 1989) over dense integer labels, built and traversed level by level."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gustline.llm.arrays import change_mask, concat_ranges

ROOT, FREE = 0, -1

_SLOTS_PER_TRY = 32


def _build_edges(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and edge label of each non-root node. Nodes are numbered breadth-first, with the root as 0."""
    lengths = np.diff(offsets)
    rows = np.arange(len(offsets) - 1)
    nodes = np.zeros_like(rows)
    node_count = 1
    parents = [rows[:0]]
    edge_labels = [rows[:0]]
    for level in range(lengths.max(initial=0)):
        is_active = lengths[rows] > level
        rows, nodes = rows[is_active], nodes[is_active]
        level_labels = labels[offsets[rows] + level]
        is_new_node = change_mask(nodes) | change_mask(level_labels)
        parents.append(nodes[is_new_node])
        edge_labels.append(level_labels[is_new_node])
        nodes = node_count - 1 + np.cumsum(is_new_node)
        node_count = nodes[-1] + 1
    return np.concatenate(parents), np.concatenate(edge_labels)


def _assign_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign a slot to each non-root node so that the spacing between siblings matches their label differences.

    Each sibling group takes the next position where all its slots are free. Nodes without siblings then fill the gaps.
    """
    group_starts = np.flatnonzero(change_mask(parents))
    group_sizes = np.diff(group_starts, append=len(parents))
    slots = np.zeros_like(parents)
    occupied = np.zeros(len(parents) + 1, bool)
    cursor = ROOT
    occupied[ROOT], max_span = True, labels.max(initial=0) + _SLOTS_PER_TRY
    for start, size in zip(
        group_starts[group_sizes > 1].tolist(), group_sizes[group_sizes > 1].tolist()
    ):
        siblings = slice(start, start + size)
        offsets = labels[siblings] - labels[siblings].min()
        while True:
            if cursor + max_span > len(occupied):
                occupied = np.pad(occupied, (0, cursor + max_span))
            free_slots = cursor + np.flatnonzero(
                ~occupied[cursor : cursor + _SLOTS_PER_TRY]
            )
            if len(
                valid_starts := free_slots[
                    ~occupied[free_slots[:, None] + offsets].any(axis=1)
                ]
            ):
                break
            cursor += _SLOTS_PER_TRY
        cursor = valid_starts[0]
        slots[siblings] = cursor + offsets
        occupied[slots[siblings]] = True
    singletons = group_starts[group_sizes == 1]
    slots[singletons] = np.flatnonzero(~occupied)[: len(singletons)]
    return slots


@dataclass(frozen=True)
class DoubleArray:
    """Double-array trie: the node in slot s has a child labeled c in slot t = ``base[s] + c`` if ``check[t]`` is s."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, labels: np.ndarray, offsets: np.ndarray) -> DoubleArray:
        """Build a trie from sequences of ``labels``. Sequences that share a prefix must be adjacent."""
        parents, edge_labels = _build_edges(labels, offsets)
        slots = np.append(ROOT, _assign_slots(parents, edge_labels))
        base = np.zeros(slots.max() + 1, np.int32)
        check = np.full(slots.max() + 1, FREE, np.int32)
        base[slots[parents]], check[slots[1:]] = slots[1:] - edge_labels, slots[parents]
        return cls(base, check)

    def walk(self, labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the slot reached by each sequence of ``labels``, or ``FREE`` if the trie has no such path."""
        lengths = np.diff(offsets)
        rows = np.arange(len(offsets) - 1)
        slots = np.full(len(rows), ROOT)
        for level in range(lengths.max(initial=0)):
            rows = rows[(lengths[rows] > level) & (slots[rows] != FREE)]
            targets = self.base[slots[rows]] + labels[offsets[rows] + level]
            in_bounds = (targets >= 0) & (targets < len(self.check))
            slots[rows] = np.where(
                in_bounds & (self.check.take(targets, mode="clip") == slots[rows]),
                targets,
                FREE,
            )
        return slots

    def labels_of(self, slots: np.ndarray) -> np.ndarray:
        """Return the incoming edge label of each node in ``slots``."""
        return slots - self.base[self.check[slots]]

    def path_to(self, slot: int) -> np.ndarray:
        """Return the slots on the path from the root (exclusive) to ``slot`` (inclusive)."""
        path = []
        while slot != ROOT:
            path.append(slot)
            slot = self.check[slot]
        return np.array(path[::-1], int)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node slots grouped by depth, starting with the root's children."""
        slots_by_parent = np.argsort(self.check, kind="stable")
        parents = self.check[slots_by_parent]
        levels = [np.array([ROOT])]
        while len(levels[-1]):
            starts, stops = (
                np.searchsorted(parents, levels[-1], side) for side in ("left", "right")
            )
            levels.append(slots_by_parent[concat_ranges(starts, stops - starts)])
        return levels[1:-1]

    def over_subtrees(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` with ``ufunc`` over each slot's subtree, including the slot itself."""
        totals = values.copy()
        for level in reversed(self.levels):
            ufunc.at(totals, self.check[level], totals[level])
        return totals
