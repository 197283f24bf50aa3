"""Simple tree matching (Yang, 1991), exact for any number of children per element.

A common prefix of structurally identical children is paired in linear time. For the rest, each slot
is scored against a batch of nodes, keeping only a few dynamic programming (DP) rows in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice, takewhile
from math import isqrt

import numpy as np

from fleetgauge.llm.html_tree import Node

NAMES_WEIGHT = 2

# Maps each matched child of a node to the corresponding slot child and their subtree matching.
Matching = dict[Node, tuple[Node, "Matching"]]


def simple_tree_matching(
    slot: Node, node: Node, pair_weight: int = 1
) -> tuple[int, Matching]:
    """Return ``(weight, matching)`` for the maximum-weight matching preserving depth and order.

    Nodes can match if their tags are equal. Each pair contributes ``pair_weight``, plus
    :data:`NAMES_WEIGHT` if its class and id names are also equal.
    """
    if slot.tag != node.tag:
        return 0, {}
    pairs = list(takewhile(_subtrees_match, zip(slot.children, node.children)))
    pairs += _align_siblings(
        slot.children[len(pairs) :], node.children[len(pairs) :], pair_weight
    )
    total_weight = pair_weight + NAMES_WEIGHT * (slot.names == node.names)
    matching = {}
    for child_slot, child in pairs:
        weight, child_matching = simple_tree_matching(child_slot, child, pair_weight)
        total_weight += weight
        matching[child] = child_slot, child_matching
    return total_weight, matching


def _subtrees_match(pair: tuple[Node, Node]) -> bool:
    slot, node = pair
    if (slot.tag, slot.names, len(slot.children)) != (
        node.tag,
        node.names,
        len(node.children),
    ):
        return False
    return all(map(_subtrees_match, zip(slot.children, node.children)))


def _align_siblings(
    slots: list[Node], nodes: list[Node], pair_weight: int
) -> Iterator[tuple[Node, Node]]:
    """Yield matched sibling pairs in reverse order, recomputing DP rows between checkpoints."""
    if len(slots) * len(nodes) <= 1:
        yield from (
            (slot, node) for slot, node in zip(slots, nodes) if slot.tag == node.tag
        )
        return
    parent = Node("", children=nodes)
    max_weight = (pair_weight + NAMES_WEIGHT) * sum(1 for _ in parent.walk())
    table = _MatchingBatch([parent], pair_weight, max_weight)
    step = isqrt(len(slots)) + 1
    starts = range(0, len(slots), step)
    rows = accumulate(slots[: starts[-1]], table.next_row, initial=table.first_row)
    column = len(nodes)
    for start, checkpoint in reversed(list(zip(starts, islice(rows, 0, None, step)))):
        dp_rows = list(
            accumulate(slots[start : start + step], table.next_row, initial=checkpoint)
        )
        for i in reversed(range(len(dp_rows) - 1)):
            if dp_rows[i + 1][column] > dp_rows[i][column]:
                column = dp_rows[i + 1].searchsorted(dp_rows[i + 1][column]) - 1
                yield slots[start + i], nodes[column]


class _MatchingBatch:
    """Concatenated DP tables for nodes with the same tag: one column per node and one per child.

    Each table is offset ``max_weight`` above the previous, so one cumulative maximum covers all.
    """

    def __init__(
        self, nodes: Sequence[Node], pair_weight: int, max_weight: int
    ) -> None:
        name_index = defaultdict(list)
        columns = defaultdict(list)
        children = defaultdict(list)
        base_weights, ends = [], []
        for i, node in enumerate(nodes):
            name_index[node.names].append(i)
            for column, child in enumerate(node.children, len(base_weights) + 1):
                columns[child.tag].append(column)
                children[child.tag].append(child)
            base_weights += [i * max_weight] * (1 + len(node.children))
            ends.append(len(base_weights) - 1)
        self.first_row = np.array(base_weights, np.int64)
        self._ends = np.array(ends)
        self._offsets = pair_weight - self.first_row[self._ends]
        self._named = {
            names: np.array(indices) for names, indices in name_index.items()
        }
        self._below = {
            tag: (
                np.array(columns[tag]),
                _MatchingBatch(child_nodes, pair_weight, max_weight),
            )
            for tag, child_nodes in children.items()
        }

    def weights(self, slot: Node) -> np.ndarray:
        """Return the maximum matching weight between ``slot`` and each node in the batch."""
        weights = (
            reduce(self.next_row, slot.children, self.first_row)[self._ends]
            + self._offsets
        )
        if slot.names in self._named:
            weights[self._named[slot.names]] += NAMES_WEIGHT
        return weights

    def next_row(self, prev: np.ndarray, child_slot: Node) -> np.ndarray:
        """Compute the next DP row: the best weight up to each child, including ``child_slot``."""
        if child_slot.tag not in self._below:
            return prev
        columns, children = self._below[child_slot.tag]
        row = prev.copy()
        row[columns] = np.maximum(
            prev[columns], prev[columns - 1] + children.weights(child_slot)
        )
        return np.maximum.accumulate(row)
