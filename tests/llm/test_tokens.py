"""Tests for tokenizing batches of text."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonlake.llm import tokens


@given(
    st.lists(st.text("ab É😀.,\n\t\x0b\x1c ", max_size=12), max_size=5),
    st.integers(0, 2),
)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_regex(texts, slice_start):
    result = tokens.split(pa.array(texts, pa.string())[slice_start:], alone=b".,\n")
    expected = [
        re.findall(r"[.,\n]|[^.,\x20\x09-\x0d]+", text) for text in texts[slice_start:]
    ]
    values = result.values.to_pylist()
    assert [
        values[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == expected
    data = "".join(texts[slice_start:]).encode()
    assert all(
        data.startswith(value.encode(), offset)
        for value, offset in zip(values, result.starts)
    )


def test_word_shape_encodes_case_and_length():
    shapes = tokens.encode_word_shapes(
        pa.array(["été", "Été", "ÉTÉ", "123", "eTe", "a" * 99])
    )
    kinds = [
        tokens.LOWER,
        tokens.TITLE,
        tokens.UPPER,
        tokens.DIGITS,
        tokens.OTHER,
        tokens.LOWER,
    ]
    assert [divmod(shape, tokens.SHAPE_LENGTHS) for shape in shapes] == [
        *zip(kinds, [3] * 5 + [15])
    ]


def test_word_cache_reuses_entries_and_recomputes_beyond_capacity():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = tokens.WordCache(compute_lengths, capacity=2)
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a", "ccc", "ccc"])).to_pylist() == [
            1,
            2,
            1,
            3,
            3,
        ]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
