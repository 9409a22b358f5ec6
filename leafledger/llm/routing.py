"""Learn a vector space partition from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few cut edges. A small neural network
then learns to predict which partitions hold a point's neighbours, generalising to unseen vectors.
"""

import math
from dataclasses import astuple, dataclass
from io import BytesIO

import numpy as np

from leafledger.llm.descent import Adam
from leafledger.llm.vectors import query_slices

_NUM_NEIGHBOURS = 10
_MAX_IMBALANCE = 0.1
_REFINEMENT_ITERATIONS = 6
_POWER_ITERATIONS = 10

_HIDDEN_UNITS = 128
_EPOCHS = 20
_MIN_TRAINING_STEPS = 120
_BATCH_SIZE = 256
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1.0


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a vector."""

    centre: np.ndarray
    spread: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> "Router":
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        centre = np.median(sample, axis=0)
        distances = np.linalg.norm(sample - centre, axis=1)
        p90_distance = (
            np.quantile(distances[distances > 0], 0.9) if distances.any() else 1.0
        )
        router = cls(
            centre,
            p90_distance / math.sqrt(dim),
            rng.normal(0, dim**-0.5, (dim, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros((_HIDDEN_UNITS, num_partitions)),
            np.zeros(num_partitions),
        )
        if num_partitions > 1:
            points = router._standardise(sample)
            graph = build_knn_graph(points)
            labels = balanced_partition(points, graph, num_partitions, rng)
            router._train(points, np.column_stack([labels, labels[graph]]), rng)
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> "Router":
        with np.load(BytesIO(data)) as arrays:
            return cls(*arrays.values())

    def to_bytes(self) -> bytes:
        np.savez(buffer := BytesIO(), *astuple(self))
        return buffer.getvalue()

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the log probability that a neighbour is in each partition."""
        _, logits = self._forward(self._standardise(vectors))
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _standardise(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and scale vectors, compressing outliers so they cannot destabilise training."""
        return np.arcsinh((vectors - self.centre) / self.spread / 4) * 4

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(points @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def _train(
        self, points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy against the partition labels of each point and its neighbours."""
        optimiser = Adam([self.hidden, self.hidden_bias, self.output, self.output_bias])
        num_steps = max(_MIN_TRAINING_STEPS, _EPOCHS * len(points) // _BATCH_SIZE)
        for step in range(num_steps):
            batch = rng.integers(len(points), size=_BATCH_SIZE)
            activations, logits = self._forward(points[batch])
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            for labels in targets[batch].T:
                error[np.arange(_BATCH_SIZE), labels] -= 1 / targets.shape[1]
            delta = error @ self.output.T * (activations > 0)
            grads = [
                points[batch].T @ delta,
                delta.sum(0),
                activations.T @ error,
                error.sum(0),
            ]
            learning_rate = _LEARNING_RATE * (1 - step / num_steps)
            optimiser.step(grads, learning_rate)
            for weights in (self.hidden, self.output):
                weights *= 1 - learning_rate * _WEIGHT_DECAY


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours. Requires at least two points."""
    k = min(_NUM_NEIGHBOURS, len(points) - 1)
    points = points.astype(np.float32)
    squared_norms = (points**2).sum(axis=1)
    indices = np.arange(len(points))
    graph = np.empty((len(points), k), np.intp)
    for batch in query_slices(len(points), len(points)):
        distances = squared_norms - 2 * points[batch] @ points.T
        distances[indices[batch] - batch.start, indices[batch]] = np.inf
        graph[batch] = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return graph


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point a partition, keeping sizes within 10% of the mean and cutting few edges.

    Recursive bisection along the principal component gives a balanced initial assignment. Points
    then move one at a time to the partition with spare capacity that has most of their neighbours.
    """
    labels = _bisect_recursively(points, num_partitions, rng)
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    sources, targets = np.concatenate([edges, edges[::-1]], axis=1)
    neighbours = np.split(
        targets[np.argsort(sources)], np.cumsum(np.bincount(sources))[:-1]
    )
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    for _ in range(_REFINEMENT_ITERATIONS):
        for point in rng.permutation(len(points)):
            old = labels[point]
            edge_counts = np.bincount(
                labels[neighbours[point]], minlength=num_partitions
            )
            scores = edge_counts * (sizes + 1 <= mean_size * (1 + _MAX_IMBALANCE))
            new = scores.argmax()
            if scores[new] > edge_counts[old] and sizes[old] - 1 >= mean_size * (
                1 - _MAX_IMBALANCE
            ):
                labels[point] = new
                sizes[[old, new]] += -1, 1
    return labels


def _bisect_recursively(
    points: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(len(points), np.intp)
    if num_parts > 1:
        centred = points - points.mean(axis=0)
        direction = rng.normal(size=points.shape[1])
        for _ in range(_POWER_ITERATIONS):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        order = np.argsort(centred @ direction)
        left_parts = num_parts // 2
        left, right = np.split(order, [len(points) * left_parts // num_parts])
        labels[left] = _bisect_recursively(points[left], left_parts, rng)
        labels[right] = left_parts + _bisect_recursively(
            points[right], num_parts - left_parts, rng
        )
    return labels
