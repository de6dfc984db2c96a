"""A balanced search tree of open bins for best-fit bin packing, ordered by remaining capacity."""

from typing import NamedTuple

Bin = tuple[int, int]


class _Node(NamedTuple):
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


class CapacityTree:
    """An AVL tree of (remaining capacity, bin id) entries with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, remaining_capacity: int, bin_id: int) -> None:
        self._root = _insert(self._root, (remaining_capacity, bin_id))

    def take_tightest(self, size: int) -> Bin | None:
        """Remove and return the bin with the smallest remaining capacity >= `size`, breaking ties by lowest bin id."""
        self._root, best_fit = _pop_best_fit(self._root, size)
        return best_fit


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, entry: Bin, right: _Node | None) -> _Node:
    return _Node(left, entry, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: _Node | None, entry: Bin, right: _Node | None) -> _Node:
    """Build a balanced node, rotating if needed. The subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, child_entry, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_entry, _make_node(inner, entry, right))
        return _make_node(
            _make_node(outer, child_entry, inner.left),
            inner.bin,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_entry, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, entry, inner), child_entry, outer)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.bin,
            _make_node(inner.right, child_entry, outer),
        )
    return _make_node(left, entry, right)


def _insert(node: _Node | None, entry: Bin) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.bin:
        return _rebalance(_insert(node.left, entry), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, entry))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, Bin | None]:
    if node is None:
        return None, None
    if node.bin[0] < size:
        right, best_fit = _pop_best_fit(node.right, size)
        return _rebalance(node.left, node.bin, right), best_fit
    left, best_fit = _pop_best_fit(node.left, size)
    if best_fit:
        return _rebalance(left, node.bin, node.right), best_fit
    right, successor = _pop_best_fit(node.right, size)
    return (_rebalance(left, successor, right) if successor else left), node.bin
