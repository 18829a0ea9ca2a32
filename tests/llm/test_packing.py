"""Tests for best-fit sequence packing."""

import math
import struct
import zlib
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seasonlake.llm import packing, queries
from tests.llm.support import EDGE_CASE_DOCS, generate_text, with_conflicting_columns
from tests.support import collect_row_counts, get_source_data_dir, make_row_counts


def reference_best_fit_lengths(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting contiguity."""
    sequence_lengths = []
    for _, pieces in groupby(sorted(placements), lambda piece: piece[0]):
        sequence_lengths.append(0)
        for _, offset, length in pieces:
            assert offset == sequence_lengths[-1]
            sequence_lengths[-1] += length
    return sorted(sequence_lengths)


def expected_pieces(docs, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    runs = packing.plan_slots(histogram, 40)
    slots = [
        (run, *divmod(slot_index, run.per_sequence))
        for run in runs
        for slot_index in range(run.n_slots)
    ]
    placements = [
        (r.first_sequence + i, r.first_offset + j * r.length, r.length)
        for r, i, j in slots
    ]
    assert get_sequence_lengths(placements) == reference_best_fit_lengths(
        Counter(histogram).elements(), 40
    )


def test_plan_stays_small_for_a_trillion_pieces():
    runs = packing.plan_slots(
        {n: 10**11 // n + n * n % 997 for n in range(1, 4097)}, 4096
    )
    assert len(runs) < 4 * 4096 * math.log2(2 * 4096)


def test_query_matches_reference_tokenization_and_best_fit_packing(spark):
    docs = queries.read_table(spark, get_source_data_dir("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    pieces = list(expected_pieces(docs.collect(), "word_bpe_49k.json", 4096))
    result = collect_row_counts(
        queries.packed_sequences(spark, get_source_data_dir("sf0.01"))
    )
    assert Counter(row[:5] for row in result) == make_row_counts(
        *((*p[:4], zlib.crc32(p[4])) for p in pieces)
    )
    sequence_lengths = get_sequence_lengths((*row[5:], row[3]) for row in result)
    assert sequence_lengths == reference_best_fit_lengths(
        [piece[3] for piece in pieces], 4096
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_match_reference_tokenization(texts, name, by_word):
    edge_cases = [*EDGE_CASE_DOCS, (7, "ΟΔΟΣ it's 'll é ́x İ a<|endoftext|>b   12,5")]
    docs = with_conflicting_columns(texts(*edge_cases))
    pieces = packing.tokenize_and_split(
        docs, queries.tokenizer_file(name), 1, 4096, by_word
    )
    assert collect_row_counts(pieces) == make_row_counts(
        *expected_pieces(edge_cases, name, 4096)
    )


def test_packing_is_deterministic_and_preserves_token_ids(texts):
    docs = texts(*[(i, generate_text(i, 3 * i)) for i in range(12)] * 2)
    pieces = packing.tokenize_and_split(
        docs, queries.tokenizer_file("byte_bpe_50k.json"), 1, 50
    )
    placements = packing.pack_pieces(pieces, 50)
    assert collect_row_counts(placements) == collect_row_counts(
        packing.pack_pieces(pieces.repartition(3), 50)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(placements).collect()
    }
    for piece in placements.collect():
        assert sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
    assert (
        sum(len(sequence.offsets) for sequence in sequences.values()) == pieces.count()
    )


def test_handles_skewed_piece_lengths(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS before", "if(id % 10 = 0, id % 7 + 1, 3) AS length"
    )
    placements = (
        packing.pack_pieces(pieces, 16)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert get_sequence_lengths(placements) == reference_best_fit_lengths(
        [piece.length for piece in placements], 16
    )
    assert len(placements) == 3000


def test_rejects_invalid_piece_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        packing.pack_pieces(frame("length int", (0,), (4,), (5,), (None,)), 4)


def test_handles_empty_input(texts):
    assert queries.build_sequence_layout(texts()).isEmpty()
