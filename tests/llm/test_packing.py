"""Test non-negative least squares (NNLS) against its optimality conditions, and sequence packing by round trip."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rallynest.llm import packing_plan, queries, tokens
from rallynest.llm.packing import assemble_sequences, pack
from rallynest.llm.packing_plan import non_negative_least_squares, plan_sequences
from rallynest.llm.schemas import DOCUMENTS
from rallynest.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenise_into_pieces
from rallynest.sources.tables import read_table
from tests.compare import largest_partition_fraction
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "Word",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "7",
    "!",
    "é",
    "漢",
    "\xa0",
    " ",
    "\x85",
    "<|endoftext|>",
]


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file()))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return CachingEncoder(tokenizer_json, window=5, end_id=1), Tokenizer.from_str(
        tokenizer_json
    )


def reference_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_sizes(pieces, window):
    """Return sequence sizes, asserting that IDs and offsets are contiguous and each sequence fits the window."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes))) and all(
        size <= window for size in sizes.values()
    )
    return list(sizes.values())


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    for text, pieces in zip(texts, encoder(pa.array(texts))["pieces"].to_pylist()):
        assert (
            b"".join(piece["ids"] for piece in pieces)
            == reference_token_ids(reference_tokenizer, text).tobytes()
        )


def test_word_cache_is_cleared_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_BYTES", 100)
    encoder = CachingEncoder(tokenizer.to_str(), window=2048, end_id=1)
    for text in map(prose, range(3)):
        assert (
            encoder(pa.array([text]))["pieces"][0][0]["ids"].as_py()
            == reference_token_ids(tokenizer, text).tobytes()
        )
        assert len(encoder.known_words) <= len(text.split())


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 50, 12).astype(float)
    counts = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ counts) @ matrix
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[counts > 0]).max() < 1e-6
    )


def test_nnls_finds_perfect_packing_missed_by_greedy_fallback(monkeypatch):
    histogram = 1_000 * np.bincount([13, 4, 3, 11, 5, 4, 8, 7, 5], minlength=21)
    assert sum(repeats for _, repeats in plan_sequences(histogram)) == 3_000
    monkeypatch.setattr(
        packing_plan,
        "non_negative_least_squares",
        lambda matrix, _: np.zeros(matrix.shape[1]),
    )
    assert sum(repeats for _, repeats in plan_sequences(histogram)) > 3_000


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30),
    st.integers(1, 12),
)
def test_plan_assigns_every_piece_exactly_once(counts, num_classes):
    assigned_counts = [0] * (1 + len(counts))
    for pieces, repeats in plan_sequences(np.array([0, *counts]), classes=num_classes):
        assert repeats > 0 and sum(pieces.elements()) <= len(counts)
        for length in pieces.elements():
            assigned_counts[length] += repeats
    assert assigned_counts == [0, *counts]


def test_packing_round_trip_preserves_token_ids(at_scale, tokenizer):
    texts = [
        prose(0, 20_000),
        *(prose(size, size) for size in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    packed = pack(
        tokenise_into_pieces(
            with_clashing_columns(make_documents(at_scale, texts), "ids"), window=64
        ),
        window=64,
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }
    sequence_sizes(pieces, 64)
    unpacked = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        unpacked[piece.doc_id] += sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert unpacked == {
        doc_id: reference_token_ids(tokenizer, text).tobytes()
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("texts", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, texts, expected):
    duplicate_docs = make_documents(spark, [None] * texts).selectExpr(
        "bigint(NULL) AS doc_id", "text"
    )
    (sequence,) = assemble_sequences(
        pack(tokenise_into_pieces(duplicate_docs), window=8), window=8, pad_id=9
    ).collect()
    assert np.frombuffer(
        sequence.ids, "<u4"
    ).tolist() == expected and sequence.offsets == list(range(texts))


def test_packing_equal_length_pieces_avoids_skew_and_preserves_columns(uncoalesced):
    pieces = with_clashing_columns(
        uncoalesced.range(3_000, numPartitions=40).selectExpr("5 AS length"), "offset"
    )
    packed = pack(pieces, window=16)
    assert (
        largest_partition_fraction(packed) < 0.2
        and sequence_sizes(packed.collect(), 16) == [15] * 1_000
    )
    assert packed.drop("sequence_id", "offset").distinct().collect() == pieces.drop(
        "offset"
    ).take(1)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert pack(tokenise_into_pieces(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack(spark.sql("SELECT explode(array(0, 8, 9, NULL)) AS length"), window=8)


def test_sample_documents_pack_with_under_one_percent_padding(
    spark, medium_data, tokenizer
):
    token_ids = [
        reference_token_ids(tokenizer, text)
        for text in collect_by_doc_id(read_table(spark, medium_data, DOCUMENTS), "text")
    ]
    pieces = queries.sequence_layout(spark, medium_data).collect()
    for piece in pieces:
        doc_token_ids = token_ids[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_token_ids),
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
        )
    sizes = sequence_sizes(pieces, 2048)
    assert sum(sizes) == sum(map(len, token_ids)) > 0.99 * 2048 * len(sizes)
