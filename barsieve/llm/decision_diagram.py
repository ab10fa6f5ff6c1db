"""A count-weighted ordered decision diagram whose variables can be reordered in place."""

from collections.abc import Iterator, Mapping
from operator import add

Weight = tuple[int, ...]

# At every level, node 0 represents the empty set of documents.
_EMPTY_NODE = 0


class FailureDiagram:
    """Document counts grouped by failed filters, with one level per filter in ``order``.

    Each node is a (pass, fail) pair of children for its level's filter, and its weight is the sum
    of theirs. Identical nodes are shared. Bit i of a mask is set if filter i fails, and a weight is
    a fixed-length tuple of counts.
    """

    def __init__(self, n_filters: int, weights_by_mask: Mapping[int, Weight]) -> None:
        self.order = list(range(n_filters))
        zero_weight = (0,) * len(next(iter(weights_by_mask.values())))
        leaves = {zero_weight: _EMPTY_NODE}
        nodes = {
            mask: _intern(leaves, weight) for mask, weight in weights_by_mask.items()
        }
        self._children: list[list[tuple[int, int]]] = [[] for _ in self.order]
        self._weights: list[list[Weight]] = [*([] for _ in self.order), list(leaves)]
        for level in reversed(self.order):
            bit, unique_table = 1 << level, {(_EMPTY_NODE, _EMPTY_NODE): _EMPTY_NODE}
            nodes = {
                prefix: _intern(
                    unique_table,
                    (
                        nodes.get(prefix, _EMPTY_NODE),
                        nodes.get(prefix | bit, _EMPTY_NODE),
                    ),
                )
                for prefix in {mask & (bit - 1) for mask in nodes}
            }
            self._set_level(level, list(unique_table))
        self._root = nodes[0]

    def swap(self, level: int) -> None:
        """Swap the filter at ``level`` with the next, preserving this level's node ids and weights."""
        next_level = self._children[level + 1]
        unique_table = {(_EMPTY_NODE, _EMPTY_NODE): _EMPTY_NODE}
        self._children[level] = [
            tuple(
                _intern(unique_table, pair)
                for pair in zip(next_level[passed], next_level[failed], strict=True)
            )
            for passed, failed in self._children[level]
        ]
        self._set_level(level + 1, list(unique_table))
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Yield the index, retained weight and removed weight of each filter in the current order."""
        node = self._root
        for level, filter_index in enumerate(self.order):
            node, failed = self._children[level][node]
            yield filter_index, self._weights[level + 1][node], self._weights[
                level + 1
            ][failed]

    def every_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every filter permutation, reordering the diagram in place with one swap per step."""
        yield tuple(self.order)
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def _set_level(self, level: int, children: list[tuple[int, int]]) -> None:
        child_weights = self._weights[level + 1]
        self._children[level] = children
        self._weights[level] = [
            tuple(map(add, child_weights[a], child_weights[b])) for a, b in children
        ]


def generate_adjacent_swaps(size: int) -> Iterator[int]:
    """Yield the adjacent swaps that enumerate all permutations (Steinhaus-Johnson-Trotter)."""
    if size < 2:
        return
    sweep, at_front = range(size - 2, -1, -1), True
    yield from sweep
    for inner_swap in generate_adjacent_swaps(size - 1):
        yield inner_swap + at_front
        sweep, at_front = sweep[::-1], not at_front
        yield from sweep


def _intern(node_ids: dict, key: tuple) -> int:
    return node_ids.setdefault(key, len(node_ids))
