"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 500

# An optional space followed by Latin, Greek or Cyrillic letters: a single byte-level pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

_NEVER_MATCH_PATTERN = r"[^\s\S]"

# Each cache entry holds a word of up to 15 bytes, its byte length, and up to 7 token ids.
_TABLE_BYTES = 64 << 20
_KEY_BYTES = 16
_MAX_IDS = 7
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)

# Bit flags for ASCII character classes. All other bytes have no flag set.
_LETTER, _MARK, _SPACE, _NEWLINE = 1, 2, 4, 8
_VISIBLE = _LETTER | _MARK
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to a folder that holds one"
        )
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


class Encoder:
    """Produces the same token ids as the wrapped tokenizer, without adding special tokens.

    Byte-level tokenizers never merge across word boundaries, so for those each distinct word is
    encoded once and cached, which is several times faster. The cache is fixed-size and
    direct-mapped: a collision evicts the previous entry. Texts containing one of the tokenizer's
    added tokens are encoded whole, since an added token may span several words.
    """

    def __init__(self, definition: str):
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = (
            "|".join(re.escape(token.content) for token in added)
            or _NEVER_MATCH_PATTERN
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # A byte-level vocabulary maps each byte to one character: itself or a placeholder.
        alphabet = sorted(ByteLevel.alphabet())
        placeholders = (char for char in alphabet if ord(char) > 255)
        code_points = [
            b if chr(b) in alphabet else ord(next(placeholders)) for b in range(256)
        ]
        self._letters = np.array(code_points, "<u2")
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_per_token = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_per_token[list(vocabulary.values())] = list(map(len, vocabulary))

        id_dtype = np.min_scalar_type(len(self._bytes_per_token))
        slot_dtype = np.dtype(
            [("key", "u8", 2), ("count", "i2"), ("ids", id_dtype, _MAX_IDS)]
        )
        self._slots = np.zeros(_TABLE_BYTES // slot_dtype.itemsize, slot_dtype)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. Texts must be non-null."""
        if not self._by_word:
            return [self._ids_of([text]) for text in texts.to_pylist()]
        has_added_token = pc.match_substring_regex(texts, self._added)
        token_ids = self._encode_by_word(pc.if_else(has_added_token, "", texts))
        for index in pc.indices_nonzero(has_added_token).to_pylist():
            token_ids[index] = self._ids_of([texts[index].as_py()])
        return token_ids

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words, text_starts = _pre_tokenize(texts)
        encoded = words.dictionary_encode()
        offsets, data = _to_buffers(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        ids = data.view(ID_TYPE)
        return [
            ids[start:end]
            for start, end in pairwise(offsets[text_starts] // ID_TYPE.itemsize)
        ]

    def _ids_of(self, segments: list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids for distinct words, calling the tokenizer on cache misses."""
        offsets, data = _to_buffers(words)
        lengths = np.diff(offsets)
        fits_key = lengths < _KEY_BYTES
        keys = _pad_sequences(data, lengths, _KEY_BYTES)
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(32)).astype(np.intp) * len(
            self._slots
        ) >> 32
        entries = self._slots.take(slots)
        is_hit = fits_key & (entries["key"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached_counts = entries["count"][hits]
        cached_ids = entries["ids"][hits][np.arange(_MAX_IDS) < cached_counts[:, None]]
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.large_string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = misses[is_plain]
        others = misses[~is_plain]
        encoded = self._encode_pieces(words.take(plain)), self._encode_words(
            words.take(others)
        )
        misses, (new_ids, new_counts) = np.append(plain, others), map(
            np.concatenate, zip(*encoded)
        )
        new_entries = np.empty(len(misses), self._slots.dtype)
        new_entries["key"], new_entries["count"] = keys[misses], new_counts
        new_entries["ids"] = _pad_sequences(new_ids, new_counts, _MAX_IDS)
        is_cacheable = fits_key[misses] & (new_counts <= _MAX_IDS)
        self._slots[slots[misses[is_cacheable]]] = new_entries[is_cacheable]

        id_offsets = (
            np.cumsum(np.concatenate([[0], cached_counts, new_counts]))
            * ID_TYPE.itemsize
        )
        token_ids = _from_buffers(id_offsets, np.concatenate([cached_ids, new_ids]))
        return token_ids.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def _encode_pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_words``, but pass plain words directly to the tokenizer's model."""
        offsets, data = _to_buffers(words)
        byte_level_text = self._letters[data].tobytes().decode("utf-16-le")
        pre_tokens = [
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        ]
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID_TYPE)
        return ids, np.fromiter(map(len, tokens), np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each word."""
        texts, (offsets, _) = words.cast(pa.large_string()).to_pylist(), _to_buffers(
            words
        )
        batch_starts = range(0, len(texts) + 1, _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids_of(texts[i : i + _WORDS_PER_CALL]) for i in batch_starts]
        )
        ends = self._bytes_per_token[ids].cumsum().searchsorted(offsets[1:], "right")
        return ids, np.diff(ends, prepend=0)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer that neither drops nor adds bytes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed token boundaries. Return the words and each text's offset into them."""
    offsets, data = _to_buffers(texts.cast(pa.large_binary()))
    byte_classes = _BYTE_CLASSES[data]
    before = byte_classes[:-2]
    current = byte_classes[1:-1]
    after = byte_classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (current == _SPACE) & ((before | after) & _VISIBLE > 0)
    is_boundary[1:-2] |= (current == _MARK) & (before == _LETTER)
    is_isolated_newline = (
        (current == _NEWLINE) & (before & _VISIBLE > 0) & (after & _VISIBLE > 0)
    )
    is_boundary[1:-2] |= is_isolated_newline
    is_boundary[2:-1] |= is_isolated_newline
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64)
    return _from_buffers(boundaries, data), np.searchsorted(boundaries, offsets)


def _pad_sequences(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Unpack sequences into zero-padded rows. Sequences longer than ``width`` become all zeros."""
    fits = lengths <= width
    padded = np.zeros((len(lengths), width), values.dtype)
    padded[np.arange(width) < (lengths * fits)[:, None]] = values[
        np.repeat(fits, lengths)
    ]
    return padded


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the end offset, and its data buffer."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
