"""Distributed training of a sentence-level noisy-OR model from document-level labels.

A sentence's hazard is -log(1 - p), so a document is clean with probability exp(-sum of hazards).
The documents stay on the executors. Each gradient descent step sends the weights to the tasks and
sums their gradients with a tree reduction.
"""

from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from leafledger.llm.descent import Adam

_TRAINING_STEPS = 60
_LEARNING_RATE = 1.0
_INITIAL_BIAS = -6.0
_SPARSITY_PENALTY = 0.1
_SHRINKAGE_PENALTY = 0.05
# Probability that a clean document is labelled toxic. Avoids attributing label errors to sentences.
LABEL_NOISE = 0.002

# Target feature hits per task, to amortize the overhead of launching tasks on every step.
_HITS_PER_TASK = 1_000_000

# Multiples of this value sum exactly, so the fit does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24


class Bags(NamedTuple):
    """A batch of documents, stored sparsely as the hits of known features in their sentences.

    ``feature`` and ``sentence`` have one index per hit, and ``document`` has one per sentence with
    hits. ``toxic`` and ``importance`` hold each document's label and sample weight. Sentences
    without hits have zero hazard.
    """

    feature: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    toxic: np.ndarray
    importance: np.ndarray

    def slopes(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the negative log-likelihood gradient for each weight, followed by the bias."""
        hazards = compute_hazards(
            np.bincount(self.sentence, weights[self.feature]), bias
        )
        doc_hazards = np.bincount(self.document, hazards, len(self.toxic)) + LABEL_NOISE
        hazard_grads = self.importance * np.where(
            self.toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        hazard_grads, baseline = hazard_grads[self.document], np.logaddexp(0, bias)
        logit_grads, baseline_grads = (
            _quantize(hazard_grads * -np.expm1(-x))
            for x in (hazards + baseline, baseline)
        )
        weight_grads = np.bincount(
            self.feature, logit_grads[self.sentence], len(weights)
        )
        return np.append(weight_grads, logit_grads.sum() - baseline_grads.sum())


BAGS_SCHEMA = (
    "feature array<long>, sentence array<long>, document array<long>, "
    "toxic array<boolean>, importance array<double>"
)


def compute_hazards(scores: np.ndarray, bias: float) -> np.ndarray:
    """Return the hazard above the baseline: ``softplus(bias + scores) - softplus(bias)``."""
    return np.logaddexp(0, bias + scores) - np.logaddexp(0, bias)


def fit_weights(bags: DataFrame, num_features: int) -> tuple[np.ndarray, float]:
    """Fit a bias and non-negative, L1- and L2-regularized weights by maximum likelihood.

    Each row holds the fields of one ``Bags`` batch. Batches are cached as arrays in an RDD, since
    a DataFrame would convert them again on every step. Lost partitions are recomputed.
    """
    weights = np.zeros(num_features)
    bias = np.array([_INITIAL_BIAS])
    optimizer = Adam([weights, bias])
    num_hits = bags.agg(F.sum(size("feature"))).first()[0] or 0
    bags_rdd = (
        bags.coalesce(num_hits // _HITS_PER_TASK + 1).rdd.map(_row_to_bags).cache()
    )
    try:
        for step in range(_TRAINING_STEPS if num_features else 0):
            grads = bags_rdd.map(
                lambda batch: batch.slopes(weights, bias[0])
            ).treeReduce(add)
            penalty_grads = _SPARSITY_PENALTY + _SHRINKAGE_PENALTY * weights
            optimizer.step(
                [grads[:-1] + penalty_grads, grads[-1:]],
                _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
            )
            weights.clip(0, out=weights)
    finally:
        bags_rdd.unpersist()
    return weights, float(bias[0])


def _row_to_bags(row: Row) -> Bags:
    return Bags(*map(np.array, row))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
