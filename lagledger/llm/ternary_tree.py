"""A ternary search tree over integer sequences, based on Bentley and Sedgewick (1997)."""

from collections.abc import Iterator, Sequence

ROOT = 0
_NO_NODE = -1


class TernaryTree:
    """A trie in which the children of each node form a binary search tree.

    Each node is an integer id representing one prefix; ``ROOT`` is the empty prefix. A node's ``equal`` link points to
    its children, and ``lower`` and ``higher`` to its siblings. All operations are iterative, so depth is unlimited.
    """

    def __init__(self) -> None:
        self.symbols = [-1]
        self.lower = [_NO_NODE]
        self.equal = [_NO_NODE]
        self.higher = [_NO_NODE]

    def __len__(self) -> int:
        return len(self.symbols)

    def is_leaf(self, node: int) -> bool:
        return self.equal[node] == _NO_NODE

    def insert(self, sequence: Sequence[int]) -> int:
        """Insert a sequence and all its prefixes, and return its terminal node."""
        node = ROOT
        for symbol in sequence:
            links, prev_node = self.equal, node
            while (node := links[prev_node]) != _NO_NODE and self.symbols[
                node
            ] != symbol:
                links = self.lower if symbol < self.symbols[node] else self.higher
                prev_node = node
            if node == _NO_NODE:
                node = links[prev_node] = self._new_node(symbol)
        return node

    def insert_sorted(self, sequences: Sequence[Sequence[int]]) -> list[int]:
        """Insert sorted sequences in median-first order and return their terminal nodes.

        Inserting in sorted order would degrade each sibling tree to a linked list. Median-first insertion keeps the
        total number of sibling links followed in a search logarithmic.
        """
        nodes = [ROOT] * len(sequences)
        ranges = [(0, len(sequences))]
        while ranges:
            start, end = ranges.pop()
            if start < end:
                median = (start + end) // 2
                nodes[median] = self.insert(sequences[median])
                ranges += [(start, median), (median + 1, end)]
        return nodes

    def top_down(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for every non-root trie node, visiting parents before their children."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_NODE:
                yield node, parent
                stack += [
                    (self.lower[node], parent),
                    (self.higher[node], parent),
                    (self.equal[node], node),
                ]

    def _new_node(self, symbol: int) -> int:
        self.symbols.append(symbol)
        for links in (self.lower, self.equal, self.higher):
            links.append(_NO_NODE)
        return len(self.symbols) - 1
