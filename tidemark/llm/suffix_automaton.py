"""Online detection of squares (tandem repeats) using a suffix automaton and a link-cut tree.

The suffix links form a tree in which the states of a prefix's suffixes lie on one path to the root.
Each state is coloured with the end position of its last occurrence, and appending a symbol
recolours its whole path. This is the access operation of a link-cut tree (Sleator and Tarjan,
1983), whose preferred paths are the single-colour segments, so each symbol visits an amortised
O(log n) segments. If the distance to the previous end is at most the length of the segment's
longest suffix, the two occurrences are adjacent or overlap, and that distance is the smallest
period of a square.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence


def squares(symbols: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and smallest period of each span covering at least two full periods.

    Each span extends as far left as its period holds. It is yielded once per end position, in
    ascending order of end.
    """
    automaton = _SuffixAutomaton(symbols)
    for end in range(1, len(symbols) + 1):
        for state, previous_end in automaton.append(end):
            match_length = automaton.length[state]
            period = end - previous_end
            if period <= match_length:
                yield previous_end - match_length, end, period


class _SuffixAutomaton:
    """Suffix automaton in which state ``n`` is the prefix of length ``n``.

    Clones are numbered after the prefixes. Transitions between consecutive prefixes are implicit in
    the sequence. Only the others are stored, and a periodic sequence has few of those regardless of
    its length.
    """

    def __init__(self, symbols: Sequence[int]):
        max_states = 2 * len(symbols) + 1
        self.length = array("i", range(len(symbols) + 1))
        self._symbols = symbols
        self._link = array("i", [-1]) * max_states
        self._others = defaultdict(dict)
        self._last_ends = _LinkCutTree(max_states)

    def append(self, end: int) -> list[tuple[int, int]]:
        """Add the symbol at ``end - 1``; return each segment's deepest state and previous end."""
        symbol = self._symbols[end - 1]
        state = self._link[end - 1]
        while state >= 0 and not (target := self._follow(state, symbol)):
            self._others[state][symbol] = end
            state = self._link[state]
        if state < 0:
            target = 0
        elif self.length[target] > self.length[state] + 1:
            target = self._split(state, symbol, target)
        self._link[end] = target
        return self._last_ends.add_leaf(end, target)

    def _follow(self, state: int, symbol: int) -> int | None:
        if state < len(self._symbols) and self._symbols[state] == symbol:
            return state + 1
        return self._others[state].get(symbol)

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Clone ``target`` and redirect the transitions from ``state`` and its suffixes to it."""
        clone = len(self.length)
        self.length.append(self.length[state] + 1)
        self._others[clone] = dict(self._others.get(target, ()))
        if target < len(self._symbols):
            self._others[clone][self._symbols[target]] = target + 1
        self._link[clone], self._link[target] = self._link[target], clone
        self._last_ends.insert_above(clone, target)
        while state >= 0 and self._follow(state, symbol) == target:
            self._others[state][symbol] = clone
            state = self._link[state]
        return clone


class _LinkCutTree:
    """A tree rooted at node 0, stored as one splay tree per segment, ordered by depth.

    Only the root of a splay tree stores a colour, and its ``up`` is the path-parent pointer.
    """

    def __init__(self, num_nodes: int):
        arrays = (array("i", [0]) * num_nodes for _ in range(4))
        self._left, self._right, self._up, self._colour = arrays

    def insert_above(self, new_node: int, node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the colour of ``node``."""
        self._splay(node)
        left_child = self._left[new_node] = self._left[node]
        self._left[node], self._up[left_child], self._up[new_node] = (
            new_node,
            new_node,
            node,
        )

    def add_leaf(self, leaf: int, parent: int) -> list[tuple[int, int]]:
        """Add a leaf and colour its root path with its index; return the overwritten segments."""
        right = self._right
        up = self._up
        colour = self._colour
        segments, child, up[leaf] = [], leaf, parent
        while node := up[child]:
            self._splay(node)
            segments.append((node, colour[node]))
            colour[right[node]], colour[child] = colour[node], 0
            right[node], child = child, node
        colour[child] = leaf
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        left = self._left
        up = self._up
        colour = self._colour
        while not colour[node]:
            parent = up[node]
            if not colour[parent]:
                is_zig_zig = (left[parent] == node) == (left[up[parent]] == parent)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        up = self._up
        colour = self._colour
        parent = up[node]
        grandparent = up[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        if colour[parent]:
            colour[node], colour[parent] = colour[parent], 0
        else:
            (left if left[grandparent] == parent else right)[grandparent] = node
        up[inner_child], up[parent], up[node] = parent, node, grandparent
