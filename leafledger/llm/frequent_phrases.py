"""Exact counts of frequent phrases in a corpus, pruning rare ones before building their strings.

1. Texts are packed into chunks. Each chunk hashes its phrases to a partition and a short key
   within it, and sends each partition four bytes per key: the key and its count.
2. Each partition merges these counts into a Misra-Gries summary. The summary has more counters than
   the partition's total count divided by the threshold, so it retains every frequent key. Each
   chunk gets back only its own candidate keys, so no candidate list is broadcast or collected.
3. A second pass over the chunks decodes and counts the phrases that match candidate keys. The
   partitions sum these counts by phrase text, so hash collisions can add candidates but never
   affect the final counts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from leafledger.llm.batches import (
    Batches,
    group_values_by_row,
    map_wide_rows,
    pack_runs,
    positions_in_runs,
    mark_run_starts,
    serialize_compressed,
    slice_by_text_bytes,
    unpack_runs,
    deserialize_compressed,
)
from leafledger.llm.hashing import hash_strings, splitmix64
from leafledger.llm.misra_gries import (
    KEY_BITS,
    MisraGriesSummary,
    required_capacity,
    merge,
)
from leafledger.llm.texts import text_or_empty
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize

# Language code for an undetermined language.
UNKNOWN_LANGUAGE = "und"

# Phrase boundary characters and word separators.
_BREAKS = b".,;:!?\n\v\f\r"
_SPACES = b" \t"
_SEPARATOR_TABLE = bytes.maketrans(
    _BREAKS + _SPACES, b"\n" * len(_BREAKS) + b" " * len(_SPACES)
)

# Target text size per chunk and per partition. These affect work distribution, not the result.
_CHUNK_BYTES = 4 << 20
_PARTITION_BYTES = 8 << 20
# Number of phrases hashed per batch, sized to keep intermediate arrays in the CPU cache.
_PHRASES_PER_BATCH = 1 << 14
# Batch size for merging into a summary, as a multiple of its capacity.
_BUFFER_FACTOR = 8

_PACKED_COUNT_DTYPE = np.dtype("<u4")
_COUNT_BITS = 8 * _PACKED_COUNT_DTYPE.itemsize - KEY_BITS
_MAX_COUNT = (1 << _COUNT_BITS) - 1
_KEY_SPACE_SIZE = 1 << KEY_BITS


def count_frequent_phrases(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times.

    Returns one row per ``lang`` and ``phrase``. ``occurrences`` is exact and includes overlaps, and
    ``lang_words`` is the language's total word count. ASCII letters are lowercased and words are
    split on spaces and tabs. Phrases never span a line break or any of ``.,;:!?``, and their words
    are joined by single spaces.

    Only ``lang`` and ``text`` are read, without truncation. A null text has no words, a null
    language becomes ``und``, duplicate rows are all counted, and empty input gives an empty result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase has at least one word and occurs at least once")
    chunks = _chunks(documents)
    total_bytes = chunks.agg(F.sum("bytes")).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    search = _PhraseSearch(
        min_count,
        max_words,
        max(parallelism, math.ceil(total_bytes / _PARTITION_BYTES)),
    )
    candidate_keys = (
        map_wide_rows(
            chunks, search.tally, "partition long, chunk long, tallies binary"
        )
        .groupBy("partition")
        .applyInArrow(
            lambda partition: search.sift(partition), "chunk long, keys binary"
        )
    )
    chunks_with_keys = chunks.groupBy("chunk").cogroup(candidate_keys.groupBy("chunk"))
    partial_counts = chunks_with_keys.applyInArrow(
        lambda chunk, keys: search.spell(chunk, keys),
        "partition long, lang string, phrases binary, counts binary",
    )
    counts = materialize(
        partial_counts.groupBy("partition").applyInArrow(
            lambda partition: search.add_up(partition),
            "lang string, phrase string, occurrences long",
        )
    )
    totals = counts.filter("phrase = ''").select(
        "lang", col("occurrences").alias("lang_words")
    )
    return join_totals(counts.filter("phrase != ''"), totals, "lang")


def _chunks(documents: DataFrame) -> DataFrame:
    """Pack documents into chunks, materialized so chunk ids stay stable across task retries."""

    def pack_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], size=chunk_bytes):
                texts = [
                    text.lower().translate(_SEPARATOR_TABLE)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                content = serialize_compressed(
                    [batch["lang"][row_slice].to_pylist(), texts]
                )
                yield pa.record_batch(
                    {"bytes": [sum(map(len, texts))], "content": [content]}
                )

    chunk_bytes = _CHUNK_BYTES
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = documents.select(lang, text_or_empty().cast("binary").alias("text"))
    packed = map_wide_rows(texts, pack_chunks, "bytes long, content binary")
    return materialize(packed.withColumn("chunk", monotonically_increasing_id()))


class _TokenizedChunk:
    """A chunk's words in order, each with its language and the end offset of its segment."""

    def __init__(self, content: bytes):
        langs, texts = deserialize_compressed(content)
        segments = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
        words = pc.split_pattern(segments.flatten(), b" ")
        is_word = pc.binary_length(words.flatten()).to_numpy() > 0
        word_offsets = np.append(0, np.cumsum(is_word, dtype=np.int32))
        segment_offsets = word_offsets[words.offsets.to_numpy()].astype(np.int32)
        words_per_text = np.diff(segment_offsets[segments.offsets.to_numpy()])
        words = words.flatten().filter(is_word).dictionary_encode()
        langs = pa.array(langs, pa.string()).dictionary_encode()
        self._vocabulary = words.dictionary
        self._words = words.indices.to_numpy()
        self._languages = langs.dictionary
        self._langs = langs.indices.to_numpy().repeat(words_per_text)
        self._piece_ends = segment_offsets[1:].repeat(np.diff(segment_offsets))

    def hashed(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all phrases in batches of (phrase length, start positions, hashes)."""
        word_hashes = hash_strings(self._vocabulary)
        lang_hashes = hash_strings(self._languages)
        for offset in range(0, len(self._words), _PHRASES_PER_BATCH):
            starts = np.arange(
                offset, min(offset + _PHRASES_PER_BATCH, len(self._words))
            )
            hashes = lang_hashes.take(self._langs.take(starts))
            for length in range(1, max_words + 1):
                valid_indices = np.flatnonzero(
                    starts + length <= self._piece_ends.take(starts)
                )
                starts = starts.take(valid_indices)
                last_words = self._words.take(starts + length - 1)
                hashes = splitmix64(
                    hashes.take(valid_indices) + word_hashes.take(last_words)
                )
                yield length, starts, hashes

    def count(self, length: int, starts: np.ndarray, hashes: np.ndarray) -> pa.Table:
        """Count each distinct phrase of ``length`` words at the given start positions."""
        word_ids = {str(pos): self._words.take(starts + pos) for pos in range(length)}
        phrases = pa.table(
            word_ids | {"lang": self._langs.take(starts), "hash": hashes}
        )
        counts = phrases.group_by([*word_ids, "lang"], use_threads=False).aggregate(
            [("hash", "one"), ("hash", "count")]
        )
        words = (self._vocabulary.take(counts[pos]) for pos in word_ids)
        phrase_texts = pc.binary_join_element_wise(*words, b" ")
        return self._counts(
            counts["hash_one"], counts["lang"], phrase_texts, counts["hash_count"]
        )

    def totals(self) -> pa.Table:
        """Return each language's total word count, stored as the count of the empty phrase."""
        lang_ids = np.arange(len(self._languages), dtype=np.int32)
        counts = np.bincount(self._langs, minlength=len(lang_ids))
        empty_phrases = pa.repeat(b"", len(lang_ids))
        return self._counts(
            hash_strings(self._languages), lang_ids, empty_phrases, counts
        )

    def names_of(self, lang_ids: np.ndarray) -> pa.Array:
        return self._languages.take(lang_ids)

    @staticmethod
    def _counts(*columns: pa.Array | np.ndarray) -> pa.Table:
        return pa.table(list(columns), names=["hash", "lang", "phrase", "count"])


@dataclass(frozen=True)
class _PhraseSearch:
    """Executor-side stages of the frequent phrase search."""

    min_count: int
    max_words: int
    partitions: int

    def tally(self, chunks: Batches) -> Batches:
        for chunk in (row for batch in chunks for row in batch.to_pylist()):
            hash_batches = _TokenizedChunk(chunk["content"]).hashed(self.max_words)
            slots = [
                self._partition(hashes) << KEY_BITS | _hash_to_key(hashes)
                for *_, hashes in hash_batches
            ]
            if slots:
                slots, counts = self._bounded_counts(np.concatenate(slots))
                packed_counts = slots.astype(
                    _PACKED_COUNT_DTYPE
                ) << _COUNT_BITS | counts.astype(_PACKED_COUNT_DTYPE)
                partitions, runs = pack_runs(slots >> KEY_BITS, packed_counts)
                chunk_ids = np.full(len(runs), chunk["chunk"])
                yield pa.record_batch(
                    {"partition": partitions, "chunk": chunk_ids, "tallies": runs}
                )

    def sift(self, partition: pa.Table) -> pa.Table:
        packed_counts, run_lengths = unpack_runs(
            partition["tallies"], _PACKED_COUNT_DTYPE
        )
        keys = packed_counts >> _COUNT_BITS
        counts = packed_counts.astype(np.uint8)
        capacity = required_capacity(int(counts.sum()), self.min_count)
        summary = MisraGriesSummary(keys[:0], counts[:0])
        for offset in range(0, len(keys), _BUFFER_FACTOR * capacity):
            batch = slice(offset, offset + _BUFFER_FACTOR * capacity)
            summary = merge(
                [summary, MisraGriesSummary(keys[batch], counts[batch])], capacity
            )
        candidate_indices = np.flatnonzero(
            _build_key_mask(summary.may_reach(self.min_count))[keys]
        )
        source_rows = np.searchsorted(
            np.cumsum(run_lengths), candidate_indices, "right"
        )
        chunk_ids, runs = pack_runs(
            partition["chunk"].to_numpy()[source_rows], keys[candidate_indices]
        )
        return pa.table({"chunk": chunk_ids, "keys": runs})

    def spell(self, chunk: pa.Table, candidate_keys: pa.Table) -> pa.Table:
        """Decode and count the phrases with a candidate key, grouped by partition and language.

        A rare phrase may be included because its key is a candidate in another partition. Such
        false positives still fall below the threshold in the final aggregation.
        """
        is_candidate = _build_key_mask(
            unpack_runs(candidate_keys["keys"], _PACKED_COUNT_DTYPE)[0]
        )
        tokenized = _TokenizedChunk(chunk["content"][0].as_py())
        by_length = defaultdict(list)
        for length, starts, hashes in tokenized.hashed(self.max_words):
            candidate_indices = np.flatnonzero(is_candidate.take(_hash_to_key(hashes)))
            by_length[length].append(
                (starts.take(candidate_indices), hashes.take(candidate_indices))
            )
        counts = [
            tokenized.count(n, *map(np.concatenate, zip(*batches)))
            for n, batches in by_length.items()
        ]
        counts = pa.concat_tables([tokenized.totals(), *counts])

        group_keys = (
            self._partition(counts["hash"].to_numpy()) << 32 | counts["lang"].to_numpy()
        )
        counts = counts.take(np.argsort(group_keys, kind="stable"))
        group_keys = np.sort(group_keys)
        unique_keys, runs = pack_runs(
            group_keys, counts["count"].to_numpy().astype(_PACKED_COUNT_DTYPE)
        )
        row_indices = np.searchsorted(unique_keys, group_keys)
        phrases = group_values_by_row(
            row_indices, counts["phrase"].combine_chunks(), len(unique_keys)
        )
        return pa.table(
            {
                "partition": unique_keys >> 32,
                "lang": tokenized.names_of(unique_keys.astype(np.int32)),
                "phrases": pc.binary_join(phrases, b"\n"),
                "counts": runs,
            }
        )

    def add_up(self, partition: pa.Table) -> pa.Table:
        counts, run_lengths = unpack_runs(partition["counts"], _PACKED_COUNT_DTYPE)
        langs = partition["lang"].combine_chunks().dictionary_encode()
        phrases = pc.list_flatten(pc.split_pattern(partition["phrases"], b"\n"))
        columns = {
            "lang": langs.indices.to_numpy().repeat(run_lengths),
            "phrase": phrases,
            "n": counts,
        }
        grouped = pa.table(columns).group_by(["lang", "phrase"], use_threads=False)
        frequent = grouped.aggregate([("n", "sum")]).filter(
            pc.field("n_sum") >= self.min_count
        )
        return pa.table(
            {
                "lang": langs.dictionary.take(frequent["lang"]),
                "phrase": frequent["phrase"].cast(pa.string(), safe=False),
                "occurrences": frequent["n_sum"].cast(pa.int64()),
            }
        )

    def _partition(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * self.partitions >> 32

    def _bounded_counts(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted slots and their counts, splitting large counts across several entries.

        Counts are capped at the threshold, since any key that reaches it is already a candidate.
        This limits partition skew, even for a phrase that makes up a third of the corpus.
        """
        slots.sort()
        starts = np.flatnonzero(mark_run_starts(slots))
        counts = np.minimum(np.diff(starts, append=len(slots)), self.min_count)
        if counts.max() > _MAX_COUNT:
            run_indices = np.repeat(np.arange(len(starts)), -(-counts // _MAX_COUNT))
            remaining = (
                counts[run_indices] - positions_in_runs(run_indices) * _MAX_COUNT
            )
            starts = starts[run_indices]
            counts = np.minimum(remaining, _MAX_COUNT)
        return slots.take(starts), counts


def _hash_to_key(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _KEY_SPACE_SIZE - 1


def _build_key_mask(keys: np.ndarray) -> np.ndarray:
    mask = np.zeros(_KEY_SPACE_SIZE, bool)
    mask[keys] = True
    return mask
