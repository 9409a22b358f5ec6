"""Feature hashing of words and their prefixes into a table of bounded size.

Prefixes let words with the same stem share features. As in a Bloom filter, each feature maps to
one cell in each of the table's three rows and is known if all three are set. Its cell in the first
row determines its weight index. The table accepts any number of features, and false positives on
unknown words are negligible, which would not be true with a single row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, pmod, shiftright

from leafledger.llm.hashing import hash_strings

# A feature is a word prefix, or the whole word followed by the end-of-word marker.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_END_MARK = " "

_ROWS = 3
_CELL_BITS = 21
_ROW_CELLS = 1 << _CELL_BITS


def extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature hash for every feature of every word."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    features = [pc.binary_join_element_wise(words, _END_MARK, "")]
    for length in _PREFIX_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        features.append(
            pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length)
        )
    return np.concatenate(word_indices), hash_features(pa.concat_arrays(features))


def hash_features(features: pa.Array) -> np.ndarray:
    return hash_strings(features).view(np.int64)


@dataclass(frozen=True)
class FeatureTable:
    """A Bloom filter of features. ``marks`` holds the sorted flat indices of the set cells."""

    marks: np.ndarray

    @classmethod
    def of_hashes(cls, hashes: np.ndarray) -> "FeatureTable":
        return cls(np.unique([_cell_indices(hashes, row) for row in range(_ROWS)]))

    @classmethod
    def of_rows(cls, features: DataFrame) -> "FeatureTable":
        """Build a table from the hashes in ``feature``, collecting only the set cells."""
        shifted = (shiftright("feature", row * _CELL_BITS) for row in range(_ROWS))
        cells = (
            pmod(bits, _ROW_CELLS) + row * _ROW_CELLS
            for row, bits in enumerate(shifted)
        )
        distinct_cells = features.select(
            explode(array(*cells)).alias("cell")
        ).distinct()
        return cls(np.sort(distinct_cells.toArrow()["cell"].to_numpy()))

    def __len__(self) -> int:
        """Return the number of weights."""
        return int(np.searchsorted(self.marks, _ROW_CELLS))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the known hashes and their weight indices."""
        known = np.arange(len(hashes))
        for row in range(_ROWS):
            known = known[
                np.isin(_cell_indices(hashes[known], row), self.marks, kind="table")
            ]
        return known, np.searchsorted(self.marks, _cell_indices(hashes[known], 0))

    def hits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and weight index for every known feature of every word."""
        word_indices, hashes = extract_features(words)
        known, weight_indices = self.look_up(hashes)
        return word_indices[known], weight_indices


def _cell_indices(hashes: np.ndarray, row: int) -> np.ndarray:
    return (hashes >> row * _CELL_BITS & _ROW_CELLS - 1) + row * _ROW_CELLS
