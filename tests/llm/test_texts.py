"""Tests for the text slicing and word tokenization that all NumPy kernels depend on."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from channelbook.llm.arrays import RaggedArray
from channelbook.llm.text_statistics import statistics
from channelbook.llm.texts import TokenizedWords, code_points, slice_bounds, tokenize
from tests.llm.documents import generate_text, words_of

TEXTS = st.lists(st.text("aB#1é😀\xa0\x1c\x00 \t\n\x0b\x0c\r", max_size=30), min_size=1)


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_respect_limits(sizes):
    slices = [
        sizes[bounds]
        for bounds in slice_bounds(np.array(sizes, int), max_size=20, max_rows=3)
    ]
    assert [size for chunk in slices for size in chunk] == sizes
    assert all(
        len(chunk) == 1 or (len(chunk) <= 3 and sum(chunk) <= 20) for chunk in slices
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_and_code_points_handle_sliced_arrays(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    words = TokenizedWords(sliced)
    actual = pa.ListArray.from_arrays(words.offsets, words.strings).to_pylist()
    assert actual == list(map(words_of, texts))
    assert code_points(sliced).to_arrow().to_pylist() == [
        list(map(ord, text)) for text in texts
    ]


@settings(max_examples=40, deadline=None)
@given(TEXTS)
@example(["a", "a", "", " "])
def test_batched_statistics_match_per_text_statistics(texts):
    def compute_statistics(batch):
        return np.column_stack(
            list(statistics(TokenizedWords(pa.array(batch))).values())
        )

    assert compute_statistics(texts) == pytest.approx(
        np.vstack([compute_statistics([text]) for text in texts])
    )


def test_cached_words_are_encoded_once_regardless_of_input_size():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return code_points(words)

    slices = [pa.array([f"harbour{' ' * 2**20}town"])] * 40
    for _, tokens in tokenize(iter(slices), encode):
        assert tokens.values.tolist() == list(map(ord, "harbourtown"))
    assert encoded_words == ["harbour", "town"]


@pytest.mark.parametrize(
    ("size", "slots"), [(2**20, 2**16), (2**20, 3), (6000, 64), (64, 1)]
)
def test_tokens_do_not_depend_on_cache_capacity(monkeypatch, size, slots):
    monkeypatch.setattr("channelbook.llm.texts._MEMORY_BYTES", size)
    monkeypatch.setattr("channelbook.llm.texts._MEMORY_SLOTS", slots)

    def find_positions_of_a(word):
        return [index for index, char in enumerate(word) if char == "a"]

    def encode_positions(words):
        return RaggedArray.from_lists(list(map(find_positions_of_a, words.to_pylist())))

    slices = [
        [generate_text(30, n % 7), "", f"same-head{n % 3}same-tail 😀"]
        for n in range(20)
    ]
    slices[5:5] = [[" "], ["a" * 9000], ["\x00 \x00\x00"]]
    actual = tokenize(map(pa.array, slices), code_points, encode_positions)
    for texts, (_, char_codes, positions) in zip(slices, actual, strict=True):
        words = list(map(words_of, texts))
        assert char_codes.to_arrow().to_pylist() == [
            list(map(ord, "".join(row))) for row in words
        ]
        assert positions.to_arrow().to_pylist() == [
            sum(map(find_positions_of_a, row), []) for row in words
        ]
