"""Cover trees over whole-number points, and the nearest of a few entries for all points at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 16
#: A node's children reach this much less far than the node.
SHRINK = 1.3


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _members(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges from first up to last, after each one's range."""
    sizes = last - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return owner, np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner]


def _children(points: np.ndarray, node: np.ndarray, centre: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal each node's points among its children: the child's number and its centre for each point.

    The first child takes the node's own centre; each further one starts from
    the first point that none before it reaches. reach holds squares.
    """
    nth, pivot = np.zeros(len(points), int), np.empty_like(points)
    left, step, now = np.arange(len(points)), 0, centre.copy()
    while len(left):
        at = node[left]
        near = _squares(points[left], now[at]) <= reach[at]
        nth[left[near]], pivot[left[near]] = step, now[at[near]]
        left, step = left[~near], step + 1
        heads = left[np.flatnonzero(np.diff(node[left], prepend=-1))]
        now[node[heads]] = points[heads]
    return nth, pivot


@dataclass
class CoverTree:
    """Points, their order in the tree, and one row a node.

    A node's row holds the first and last place of its points in that order,
    its first child and its number of children, the square of its radius, its
    centre, and the sum of its points.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """The tree of at least one point."""
        order = np.arange(len(points))
        first, last, centre = np.array([0]), np.array([len(points)]), points[:1]
        levels, n_nodes = [], 1
        while len(first):
            node, place = _members(first, last)
            far = _squares(points[order[place]], centre[node])
            radius = np.maximum.reduceat(far, np.searchsorted(node, np.arange(len(first))))
            splits = ((last - first > LEAF_POINTS) & (radius > 0))[node]
            node, place = node[splits], place[splits]
            nth, pivot = _children(points[order[place]], node, centre, radius / SHRINK**2)
            by_child = np.lexsort((nth, node))
            order[place] = order[place][by_child]
            node, nth, pivot = node[by_child], nth[by_child], pivot[by_child]
            starts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(nth, prepend=-1) != 0))
            children = np.bincount(node[starts], minlength=len(first))
            levels.append(np.column_stack([first, last, n_nodes + np.cumsum(children) - children, children, radius, centre]))
            n_nodes += len(starts)
            last = place[np.append(starts[1:], len(place))[: len(starts)] - 1] + 1
            first, centre = place[starts], pivot[starts]
        nodes = np.vstack(levels)
        before = np.vstack([np.zeros_like(points[:1]), np.cumsum(points[order], axis=0)])
        return cls(points, order, np.hstack([nodes, before[nodes[:, 1]] - before[nodes[:, 0]]]))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes whose points all have one nearest entry, those entries, all other points, and theirs.

        Of equally near entries the first counts. A node is decided when every
        other entry is farther from its centre than the nearest one by more
        than twice its radius.
        """
        dim = self.points.shape[1]
        found = [(np.zeros(0, int),) * 4]
        now = np.array([0])
        while len(now):
            first, last, child, children, radius = self.nodes[now, :5].T
            squares = _squares(self.nodes[now, None, 5 : 5 + dim], entries)
            best = squares.argmin(axis=1)
            limit = np.sqrt(squares[np.arange(len(now)), best]) + 2 * np.sqrt(radius)
            # The margin covers the rounding of the roots.
            rivals = (np.sqrt(squares) <= (limit * (1 + 1e-12) + 1e-9)[:, None]).sum(axis=1)
            decided = (rivals == 1) | (radius == 0)
            leaf, inner = ~decided & (children == 0), ~decided & (children > 0)
            points = self.order[_members(first[leaf], last[leaf])[1]]
            found.append((now[decided], best[decided], points, _squares(self.points[points][:, None], entries).argmin(axis=1)))
            now = _members(child[inner], (child + children)[inner])[1]
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the number of points nearest to it, then their sum."""
        dim = self.points.shape[1]
        nodes, node_entries, points, point_entries = self.assign(entries)
        out = np.zeros((len(entries), 1 + dim), np.int64)
        first, last = self.nodes[nodes, :2].T
        np.add.at(out, node_entries, np.column_stack([last - first, self.nodes[nodes, 5 + dim :]]))
        np.add.at(out, point_entries, np.column_stack([np.ones_like(points), self.points[points]]))
        return out

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point, in the points' own order."""
        nodes, node_entries, points, point_entries = self.assign(entries)
        out = np.empty(len(self.points), int)
        out[points] = point_entries
        owner, place = _members(*self.nodes[nodes, :2].T)
        out[self.order[place]] = node_entries[owner]
        return out
