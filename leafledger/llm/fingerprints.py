"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

For each sample, two Gamma(2, 1) variates and one uniform variate are derived from each term's hash.
They quantize the term's weight into random steps and assign the resulting step a random rank. The
sample is the term and step with the lowest rank. Two sets produce the same sample with probability
sum(min(weights)) / sum(max(weights)), which is their generalised Jaccard similarity.

A fingerprint stores two bytes per sample. It depends only on its own row, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    create_map,
    isnotnull,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    sequence,
    substr,
    when,
)

from leafledger.defaults import SEED
from leafledger.llm.batches import pack_runs, mark_run_starts, slice_by_text_bytes
from leafledger.llm.hashing import hash_strings, splitmix64
from leafledger.llm.texts import text_or_empty

_SAMPLE_DTYPE = np.dtype(">u2")
_SAMPLE_VALUES = 1 << 8 * _SAMPLE_DTYPE.itemsize

# Size of the exponential quantile lookup table, which is indexed by 16 bits of a hash.
_QUANTILES = 1 << 16
# Number of low bits left unused when a float is widened to a double.
_FREE_BITS = 29


@dataclass(frozen=True)
class WeightedMinHasher:
    """Computes weighted MinHash fingerprints with the given number of ``samples``.

    Fingerprints are only comparable between hashers with the same settings. The standard error of
    a similarity estimate is at most 0.5 / sqrt(samples).
    """

    samples: int = 128
    seed: int = SEED

    def of_texts(self, *columns: str) -> Column:
        """Return an array with one fingerprint per text column, weighted by word count.

        Texts are lowercased and split on whitespace. Processing columns that share many words,
        such as a text and its revision, costs little more than processing one.
        """

        def sample(*texts: pa.Array) -> pa.Array:
            batches = (
                [column[row_slice] for column in texts]
                for row_slice in slice_by_text_bytes(*texts)
            )
            return pa.concat_arrays([self._sample_texts(batch) for batch in batches])

        return arrow_udf(sample, "array<binary>")(*map(text_or_empty, columns))

    def of_weights(self, column: str) -> Column:
        """Return the fingerprint of a map from terms to arbitrary weights, such as TF-IDF.

        Null, non-finite and non-positive weights are ignored. A null map is treated as empty.
        """

        def sample(terms: pa.Array, weights: pa.Array) -> pa.Array:
            row_indices = pc.list_parent_indices(terms).to_numpy()
            entries = (
                row_indices,
                hash_strings(terms.flatten()),
                weights.flatten().to_numpy(),
            )
            return self.sample(*entries, len(terms))

        weights = coalesce(col(column).cast("map<string, double>"), create_map())
        weights = map_filter(
            weights, lambda _, weight: (weight > 0) & (weight < np.inf)
        )
        return arrow_udf(sample, "binary")(map_keys(weights), map_values(weights))

    def sample(
        self, set_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, num_sets: int
    ) -> pa.BinaryArray:
        """Compute one fingerprint per set from hashed terms and weights sorted by set id."""
        # Compute ranks once per distinct (term, weight) pair. The sort order breaks ties.
        order = np.lexsort((weights, terms))
        is_new_pair = mark_run_starts(terms[order]) | mark_run_starts(weights[order])
        inverse_indices = np.empty(len(order), np.intp)
        inverse_indices[order] = np.cumsum(is_new_pair) - 1
        terms = terms[order[is_new_pair]]
        log_weights = np.log(weights[order[is_new_pair]]).astype(np.float32)
        pair_ids = np.arange(len(terms))
        starts = np.flatnonzero(mark_run_starts(set_ids))
        exponentials = -np.log((np.arange(_QUANTILES) + 0.5) / _QUANTILES).astype(
            np.float32
        )

        samples = np.zeros((num_sets, self.samples), _SAMPLE_DTYPE)
        for sample_idx, salt in enumerate(self._salts()):
            hashes = splitmix64(terms ^ salt)
            ranks, steps = _compute_log_ranks(
                exponentials.take(hashes.view("<u2")).reshape(-1, 4), log_weights
            )
            # Pack the pair id into each rank's low bits, so one reduction gives the min and argmin.
            packed_ranks = (ranks.astype(np.float64).view(np.int64) | pair_ids).view(
                np.float64
            )
            min_ranks = np.minimum.reduceat(
                packed_ranks.take(inverse_indices), starts
            ).view(np.int64)
            argmin = min_ranks & (1 << _FREE_BITS) - 1
            sample_hashes = splitmix64(
                hashes[argmin] + steps[argmin].astype(np.int64).view(np.uint64)
            )
            samples[set_ids[starts], sample_idx] = sample_hashes % np.uint64(
                _SAMPLE_VALUES - 1
            ) + np.uint64(1)
        return pack_runs(np.arange(samples.size) // self.samples, samples.ravel())[1]

    def _salts(self) -> np.ndarray:
        seed_hash = splitmix64(np.array([self.seed], np.int64).view(np.uint64))
        return splitmix64(seed_hash + np.arange(self.samples, dtype=np.uint64))

    def _sample_texts(self, columns: list[pa.Array]) -> pa.ListArray:
        texts = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = self.sample(
            *_count_words(texts.dictionary), len(texts.dictionary)
        )
        row_major_indices = texts.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        offsets = np.arange(0, len(row_major_indices) + 1, len(columns), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, fingerprints.take(row_major_indices))


def add_fingerprints(
    documents: DataFrame, hasher: WeightedMinHasher = WeightedMinHasher()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, regardless of length.

    Texts with identical word counts, including duplicate rows, get the same fingerprint. Null,
    empty and blank texts get all zeros; other texts never have a zero sample. An existing
    ``fingerprint`` column is replaced and others are preserved. Empty input gives an empty result.
    """
    return documents.withColumn("fingerprint", hasher.of_texts("text")[0])


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    width = lit(_SAMPLE_DTYPE.itemsize)
    starts = sequence(lit(1), length(left), width)
    matches = F.filter(
        starts, lambda pos: substr(left, pos, width) == substr(right, pos, width)
    )
    return when(isnotnull(right), array_size(matches) / array_size(starts))


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word hash and count for each distinct word in each text."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    pairs = np.sort(text_indices << 32 | words.indices.to_numpy())
    starts = np.flatnonzero(mark_run_starts(pairs))
    word_hashes = hash_strings(words.dictionary)[pairs[starts] & (1 << 32) - 1]
    return pairs[starts] >> 32, word_hashes, np.diff(starts, append=len(pairs))


def _compute_log_ranks(
    exponentials: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's log rank and quantization step from four exponential variates.

    The sum of two exponential variates is Gamma(2, 1). The ratio of either to the sum is uniform
    and independent of the sum.
    """
    step_size = exponentials[:, 0] + exponentials[:, 1]
    scale = exponentials[:, 2] + exponentials[:, 3]
    offset = exponentials[:, 2] / scale
    steps = np.floor(log_weights / step_size + offset)
    # Use double precision because the last bit of a single-precision log varies across CPUs.
    log_scale = np.log(scale, dtype=np.float64).astype(np.float32)
    return log_scale - step_size * (steps - offset + 1), steps
