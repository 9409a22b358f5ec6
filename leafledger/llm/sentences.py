"""Split a batch of texts into sentences and lowercase words, represented as index arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafledger.llm.batches import positions_in_runs

_SENTENCE_END = r"[.!?…。！？][^\pL\pN]*$"
_WORD_SEPARATOR = r"[^\pL\pM\pN]+"
_MAX_SENTENCE_WORDS = 64


class Sentences:
    """Sentence and word segmentation of a batch of texts.

    A sentence ends at a line end, at a space after terminal punctuation, or at its 64th space.

    ``words`` holds the ``vocabulary`` index of every word in order, and ``sentence_of_word`` its
    sentence index. ``text_of_sentence`` maps each sentence to its text, and ``first_of_text`` maps
    each text to its first sentence. Every text has at least one sentence, though ``has_words`` may
    be false for it.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        chunks = pc.split_pattern(lines.flatten(), " ")
        line_offsets = chunks.offsets.to_numpy()
        self._chunks = chunks.flatten().dictionary_encode()
        self._first_chunks = line_offsets[lines.offsets.to_numpy()[:-1]]

        # Run the regexes on distinct chunks only, as they are a small fraction of the total.
        unique_chunks = self._chunks.dictionary
        codes = self._chunks.indices
        is_end = pc.match_substring_regex(unique_chunks, _SENTENCE_END).take(codes)
        is_boundary = np.append(True, is_end.to_numpy(zero_copy_only=False))
        is_boundary[line_offsets] = True
        is_boundary = (
            positions_in_runs(np.cumsum(is_boundary)) % _MAX_SENTENCE_WORDS == 0
        )
        self._bounds = np.flatnonzero(is_boundary)
        self.first_of_text = np.searchsorted(self._bounds, self._first_chunks)
        self.text_of_sentence = (
            np.searchsorted(self._first_chunks, self._bounds[:-1], "right") - 1
        )

        splits = pc.split_pattern_regex(pc.utf8_lower(unique_chunks), _WORD_SEPARATOR)
        tokens = splits.flatten()
        encoded = pc.if_else(pc.equal(tokens, ""), None, tokens).dictionary_encode()
        id_lists = pa.ListArray.from_arrays(
            splits.offsets, encoded.indices.fill_null(-1)
        ).take(codes)
        word_ids = id_lists.flatten().to_numpy()
        chunk_ids = pc.list_parent_indices(id_lists)
        self.vocabulary = encoded.dictionary
        self.words = word_ids[word_ids >= 0].astype(np.intp)
        self.sentence_of_word = (np.cumsum(is_boundary) - 1)[
            chunk_ids.to_numpy()[word_ids >= 0]
        ]
        self.has_words = self.sum_words(None) > 0

    def sum_words(self, values: np.ndarray | None) -> np.ndarray:
        """Sum per-word ``values`` by sentence, or count words if ``values`` is None."""
        return np.bincount(self.sentence_of_word, values, len(self.text_of_sentence))

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start offset within its text and its length, in code points."""
        lengths = (
            pc.utf8_length(self._chunks.dictionary)
            .take(self._chunks.indices)
            .to_numpy()
            + 1
        )
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        starts = (
            offsets[self._bounds[:-1]]
            - offsets[self._first_chunks][self.text_of_sentence]
        )
        return starts, np.diff(offsets[self._bounds]) - 1
