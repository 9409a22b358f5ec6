"""Exact nearest-neighbour codebook search that skips most distance computations (Orchard, 1991).

Each entry has a list of the other entries sorted by distance. For each point, the search scans the
list of the current best entry, and restarts on the list of any closer entry it finds. By the
triangle inequality, an entry more than twice as far from the best entry as the point is cannot be
closer to the point, so the search stops there.
"""

from typing import NamedTuple

import numpy as np


class NearestEntries(NamedTuple):
    """Each point's nearest ``entry``, squared ``distance``, and number of entries ``measured``."""

    entry: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class NeighbourLists:
    """Sorted neighbour lists for a codebook.

    Values must be whole numbers in a dtype wide enough to hold their squares.
    """

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        pairwise_distances = np.stack(
            [_squared_norms(entries - entry) for entry in entries]
        )
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find each point's nearest entry in a vectorized search, breaking ties by lowest index."""
        active = np.arange(len(points))
        best = self._first_guess(points)
        cursor = np.zeros(len(points), np.intp)
        distance = _squared_norms(points - self._entries[best])
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            # An entry at exactly twice the distance may still tie.
            active = active[
                self._gaps[best[active], cursor[active]] <= 4 * distance[active]
            ]
            candidates = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1

            is_new = ~visited[active, candidates]
            to_check = active[is_new]
            candidates = candidates[is_new]
            visited[to_check, candidates] = True
            new_dist = _squared_norms(points[to_check] - self._entries[candidates])
            best_dist = distance[to_check]
            is_better = (new_dist < best_dist) | (
                (new_dist == best_dist) & (candidates < best[to_check])
            )
            improved = to_check[is_better]
            best[improved], distance[improved], cursor[improved] = (
                candidates[is_better],
                new_dist[is_better],
                0,
            )
            active = active[cursor[active] < len(self._entries)]
        return NearestEntries(best, distance, visited.sum(axis=1))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick the entry with the closest component sum, since nearby vectors have similar sums."""
        sums = self._entries.sum(axis=1)
        order = np.argsort(sums, kind="stable")
        return order[
            np.searchsorted(sums[order][:-1] + sums[order][1:], 2 * points.sum(axis=1))
        ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
