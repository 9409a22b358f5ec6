"""Word shingles and MinHash LSH band keys for a batch of texts.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the
hash range is split into bins, and each bin keeps its minimum hash. Empty bins are filled by optimal
densification (Shrivastava, 2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leafledger.llm.batches import mark_run_starts
from leafledger.llm.hashing import hash_ngrams, hash_words, splitmix64

_PROBES_PER_BATCH = 100_000


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_size``
    words produces a single shingle, and a text with no words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    hashes = hash_words(words.flatten())
    shingles = hash_ngrams(hashes, shingle_size)

    shingle_sets = []
    lengths = pc.binary_length(trimmed).to_pylist()
    for length, (start, end) in zip(lengths, pairwise(words.offsets.to_pylist())):
        if length == 0:
            shingle_sets.append(hashes[:0])
        elif end - start < shingle_size:
            shingle_sets.append(
                np.array([xxhash.xxh3_64_intdigest(hashes[start:end])], np.uint64)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Return one signature per set. A bin's collision probability is the Jaccard similarity."""
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    flat_indices = set_indices * bins + (
        (hashes >> np.uint64(32)).astype(np.int64) * bins >> 32
    )
    is_bin_min = mark_run_starts(flat_indices)
    signatures = np.zeros((len(shingle_sets), bins), np.uint64)
    filled = np.zeros((len(shingle_sets), bins), bool)
    signatures.flat[flat_indices[is_bin_min]] = hashes[is_bin_min]
    filled.flat[flat_indices[is_bin_min]] = True
    _densify(signatures, filled)
    return signatures


def compute_band_keys(
    shingle_sets: list[np.ndarray], bands: int, band_size: int
) -> np.ndarray:
    """Return one LSH bucket key per set and band. Sets share a key if the whole band matches."""
    banded = compute_signatures(shingle_sets, bands * band_size).reshape(
        len(shingle_sets), bands, band_size
    )
    keys = np.arange(bands, dtype=np.uint64)
    for offset in range(band_size):
        keys = splitmix64(keys) + banded[:, :, offset]
    return keys.view(np.int64)


def _densify(signatures: np.ndarray, filled: np.ndarray) -> None:
    """Fill each empty bin in place from the first non-empty bin in its random probe sequence.

    The sequence depends only on the bin, so all sets share it and bins are filled independently.
    """
    bins = signatures.shape[1]
    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    offset = 0
    while len(rows):
        attempts = min(bins, _PROBES_PER_BATCH // len(rows) + 1)
        hashes = splitmix64(
            np.arange(offset * bins, (offset + attempts) * bins, dtype=np.uint64)
        )
        probes = (
            (hashes % np.uint64(bins))
            .astype(np.intp)
            .reshape(attempts, bins)
            .T[empty_bins]
        )
        hits = filled[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        offset = offset + attempts
