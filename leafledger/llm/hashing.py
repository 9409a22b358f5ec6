"""64-bit hash functions over arrays, deterministic across machines and batches."""

import numpy as np
import pyarrow as pa
import xxhash

_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash an array of non-null strings, computing each distinct value's hash only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-null strings, several times faster than ``hash_strings`` for short ones.

    The two functions produce different hashes. Strings of up to 16 bytes are read directly from
    the Arrow buffer as two longs.
    """
    words = words.cast(pa.string())
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1, words.offset * 4)
    data = (data.to_pybytes() if data else b"") + bytes(8)
    longs = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sizes = np.diff(offsets)
    hashes = splitmix64(longs[offsets[:-1]] & _PREFIX_MASKS.take(sizes, mode="clip"))
    hashes += sizes.astype(np.uint64)
    over_8_bytes = np.flatnonzero(sizes > 8)
    over_16_bytes = np.flatnonzero(sizes > 16)
    hashes[over_8_bytes] = (
        splitmix64(hashes[over_8_bytes]) ^ longs[offsets[over_8_bytes + 1] - 8]
    )
    hashes[over_16_bytes] = hash_strings(words.take(over_16_bytes))
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash for each sliding window of ``length`` consecutive hashes."""
    ngram_hashes = hashes
    for offset in range(1, length):
        ngram_hashes = splitmix64(ngram_hashes[:-1]) + hashes[offset:]
    return splitmix64(ngram_hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijection on 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
