import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafledger.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from leafledger.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer_definition
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t.,'éÀщώ×😀  \x1c\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "qxz" * 5,
    "<|endoftext|>",
]


def reference_encoder(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(definition), reference_encoder(definition)


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=2,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    actual = encoder.encode(pa.array(texts)[1:])
    assert [token_ids.tolist() for token_ids in actual] == [
        reference_encode(text) for text in texts[1:]
    ]


def test_literal_special_token_encodes_to_its_id():
    actual = Encoder(read_tokenizer_definition()).encode(
        pa.array(["a <|endoftext|> b", "a b"])
    )
    assert [token_ids.tolist() for token_ids in actual] == [
        [64, 220, 50256, 275],
        [64, 275],
    ]


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_packer_matches_linear_scan(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for _ in range(1000):
        length = rng.randint(1, capacity)
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit_space == capacity - offset
        free_space[sequence_id] -= length
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


def test_grouped_packing_is_near_optimal(spark):
    lengths = (
        np.random.default_rng(1)
        .lognormal(6, 1, 6000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    pieces_df = table(
        spark, "doc_id long, piece int, length long", [(1, 0, n) for n in lengths]
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pack_pieces(pieces_df, groups=4), "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert sum(sequence_lengths.values()) == sum(lengths)
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 2048) + 4


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(1, None), (2, ""), (None, "No id."), (3, "Twice."), (3, "Twice.")]
    rows += [
        (4, " a" * 2047),
        (5, " a" * 2048),
        (6, " a" * 4095),
        (7, random_text(50_000, 1)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(
            make_documents_df(spark, rows), "ids", "offset", "length"
        )
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    actual = []
    for doc_id, piece, start, length, sequence_id, offset in packed_df.drop(
        "ids"
    ).collect():
        token_ids = np.frombuffer(sequences[sequence_id].ids, ID_TYPE)
        assert len(token_ids) <= 2048 and offset in sequences[sequence_id].offsets
        actual.append(
            (doc_id or 0, piece, start, token_ids[offset : offset + length].tolist())
        )
    expected = []
    reference_encode = reference_encoder(read_tokenizer_definition())
    for doc_id, text in rows:
        token_ids = [*reference_encode(text), 0]
        ends = range(len(token_ids), 0, -2048)[::-1]
        spans = enumerate(zip([0, *ends], ends))
        expected += [
            (doc_id or 0, piece, start, token_ids[start:end])
            for piece, (start, end) in spans
        ]
    assert sorted(actual) == sorted(expected)
    assert [
        len(token_ids) for doc_id, _, _, token_ids in sorted(actual) if doc_id in (4, 5)
    ] == [2048, 1, 2048]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
