"""An ordered decision diagram whose paths are filter failure bitmasks and whose terminals are document counts.

Levels are reordered by swapping adjacent levels in place (Rudell, 1993), which leaves all other levels unchanged.
"""

from collections.abc import Iterator, Mapping
from operator import add

Counts = tuple[int, ...]
# ID of the node with no documents below it, reserved on every level.
_EMPTY_NODE = 0


class DecisionDiagram:
    """Decision diagram in which level ``i`` tests filter ``order[i]`` and each node is a (pass, fail) pair of children.

    Identical nodes are shared. A node's weight is the sum of the counts of all paths below it.
    """

    def __init__(self, counts_by_mask: Mapping[int, Counts], num_filters: int) -> None:
        """Build the diagram from the counts of each observed bitmask, where bit ``i`` is set if filter ``i`` failed."""
        terminals = {(0,) * len(next(iter(counts_by_mask.values()))): _EMPTY_NODE}
        node_by_mask = {
            mask: terminals.setdefault(counts, len(terminals))
            for mask, counts in counts_by_mask.items()
        }
        self.order = list(range(num_filters))
        self.levels: list[list[tuple[int, int]]] = [[] for _ in self.order]
        self.weights: list[list[Counts]] = [*([] for _ in self.order), list(terminals)]
        for level in reversed(self.order):
            bit = 1 << level
            prefixes = sorted({mask % bit for mask in node_by_mask})
            child_pairs = [
                (
                    node_by_mask.get(prefix, _EMPTY_NODE),
                    node_by_mask.get(prefix | bit, _EMPTY_NODE),
                )
                for prefix in prefixes
            ]
            node_by_mask = dict(zip(prefixes, self._set_level(level, child_pairs)))
        self.root = node_by_mask[0]

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``. Nodes at ``level`` keep their IDs and weights."""
        next_level = self.levels[level + 1]
        child_pairs = [
            pair
            for pass_child, fail_child in self.levels[level]
            for pair in zip(next_level[pass_child], next_level[fail_child])
        ]
        node_ids = self._set_level(level + 1, child_pairs)
        self.levels[level] = list(zip(node_ids[::2], node_ids[1::2]))
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Yield each filter in the current order with its pass and fail counts among the documents that reach it."""
        node = self.root
        for level, filter_index in enumerate(self.order):
            node, fail_child = self.levels[level][node]
            yield filter_index, self.weights[level + 1][node], self.weights[level + 1][
                fail_child
            ]

    def every_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every permutation of the filters, reordering the diagram in place with one swap per step."""
        yield tuple(self.order)
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def _set_level(self, level: int, child_pairs: list[tuple[int, int]]) -> list[int]:
        """Store the deduplicated child pairs as the level's nodes and return the node ID of each input pair."""
        unique_table = {(_EMPTY_NODE, _EMPTY_NODE): _EMPTY_NODE}
        node_ids = [
            unique_table.setdefault(pair, len(unique_table)) for pair in child_pairs
        ]
        child_weights = self.weights[level + 1]
        self.levels[level] = list(unique_table)
        self.weights[level] = [
            tuple(map(add, child_weights[pass_child], child_weights[fail_child]))
            for pass_child, fail_child in unique_table
        ]
        return node_ids


def generate_adjacent_swaps(count: int) -> Iterator[int]:
    """Yield the adjacent swaps that visit each permutation of ``count`` items once (Steinhaus-Johnson-Trotter).

    The last item sweeps back and forth. Whenever it reaches an end, the remaining items advance by one swap.
    """
    if count < 2:
        return
    sweep, at_front = range(count - 2, -1, -1), True
    yield from sweep
    for swap_index in generate_adjacent_swaps(count - 1):
        yield swap_index + at_front
        sweep, at_front = sweep[::-1], not at_front
        yield from sweep
