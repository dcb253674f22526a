"""Packing round-trips token IDs exactly and produces near-optimal bin-packing plans."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialscope.llm.corpus import read_table
from dialscope.llm.cutting_stock import plan_bins, solve_lp_relaxation
from dialscope.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from dialscope.llm.queries import default_tokenizer, packed_pieces
from dialscope.llm.tokens import Encoder
from tests.builders import table, collect_tuples
from tests.llm.builders import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\xa0\u3000\x1c.,é×÷aZ7語",
    "  ",
    "\r\n",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert set(lengths) == set(range(len(lengths)))
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(default_tokenizer()).with_name("word_bpe_49k.json")
    text = "Don't, Stop.  Now\nplease"
    ids, _ = Encoder(path.read_text(encoding="utf-8")).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_lp_relaxation_reaches_known_optimum():
    # Example from Chvátal's "Linear Programming", chapter 13.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, bins = solve_lp_relaxation(sizes, demand * 1000, 100)
    assert (
        bins.sum() == pytest.approx(452_250, rel=2e-5)
        and (patterns @ sizes <= 100).all()
    )
    assert (
        sum(pattern.bins for pattern in plan_bins(dict(zip(sizes, demand)), 100)) == 453
    )


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_assigns_every_item_exactly_once(histogram):
    planned = Counter()
    for counts, bins in plan_bins(histogram, 40):
        assert sum(size * count for size, count in counts.items()) <= 40
        planned.update({size: count * bins for size, count in counts.items()})
    assert planned == histogram


def test_sample_corpus_packs_losslessly_with_high_utilization(
    spark, data_root, tokenizer
):
    data_dir = str(data_root / "sf0.01")
    doc_ids, texts = zip(
        *collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    encoded = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(doc_ids, encoded)
    }
    pieces = sorted(packed_pieces(spark, data_dir).collect())
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        default_tokenizer(),
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.start,
            *sequences[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ].tolist(),
        )
        for piece in packed_df.collect()
    )
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, *ids[start : start + 2048])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 2048)
    ]
    assert actual == Counter(expected)
    assert all(len(ids).bit_count() == 1 for ids in sequences.values())


def test_assignment_handles_skewed_lengths_and_column_name_collisions(spark):
    rng = random.Random(1)
    rows = [
        (length, "mine", "mine")
        for length in [30] * 1000 + [rng.randint(1, 100) for _ in range(2000)]
    ]
    pieces = assign_pieces_to_sequences(
        table(spark, "length bigint, size string, offset string", rows), capacity=100
    ).collect()
    lengths = sequence_lengths(pieces)
    assert Counter((row.length, row.size) for row in pieces) == Counter(
        row[:2] for row in rows
    )
    _, fractional_bins = solve_lp_relaxation(
        *np.unique([row[0] for row in rows], return_counts=True), 100
    )
    assert max(lengths) == 100 and len(lengths) == np.ceil(fractional_bins.sum())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, []), default_tokenizer()).isEmpty()
