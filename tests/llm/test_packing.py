"""Test sequence packing against a sequential deficit round-robin and for lossless round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelbook.errors import InputError
from channelbook.llm import jobs
from channelbook.llm.corpus import read_table
from channelbook.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_text,
    make_corpus,
    make_corpus_from_texts,
)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def simulate_weighted_round_robin(totals, weights, window_size):
    """Simulate the scheduler round by round and return the queue index of each emitted token."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    schedule = []
    while any(remaining):
        active_weights = np.array(
            [
                weight * (count > 0)
                for weight, count in zip(weights, remaining, strict=True)
            ]
        )
        active_weights = (
            active_weights
            if active_weights.any()
            else np.array(totals) * (np.array(remaining) > 0)
        )
        for queue, queue_weight in enumerate(active_weights):
            deficits[queue] += int(
                np.ceil(
                    queue_weight / active_weights.sum() * window_size * CREDIT_PER_TOKEN
                )
            )
            num_tokens = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue] -= num_tokens * CREDIT_PER_TOKEN
            remaining[queue] -= num_tokens
            schedule += [queue] * num_tokens
    return schedule


def assert_contiguous(segments, window_size):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, window_size)
        assert 0 < segment.length <= window_size - segment.offset
        position += segment.length


def window_mixtures(segments):
    windows = defaultdict(Counter)
    for segment in segments:
        windows[segment.sequence_id][segment.source] += segment.length
    return [windows[sequence_id] for sequence_id in sorted(windows)]


@pytest.fixture(scope="module")
def mixed(spark):
    sources = ["web"] * 60 + ["books"] * 25 + [None] * 14 + ["rare"]
    return make_corpus(
        spark,
        [
            (n, generate_text(10 + n, n), "en", source)
            for n, source in enumerate(sources)
        ],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 50)), min_size=1, max_size=6
    ),
    st.integers(1, 64),
)
def test_closed_form_matches_sequential_round_robin(queues, window_size):
    totals, weights = zip(*queues, strict=True)
    active_queues = np.flatnonzero(totals)
    scheduler = DeficitRoundRobin(totals, weights, window_size)
    schedule = [None] * sum(totals)
    segments = scheduler.place(
        active_queues, np.zeros_like(active_queues), np.array(totals)[active_queues]
    )
    for span_index, position, length in zip(*segments, strict=True):
        assert position // window_size == (position + length - 1) // window_size
        schedule[position : position + length] = [active_queues[span_index]] * length
    assert schedule == simulate_weighted_round_robin(totals, weights, window_size)


def test_deficits_stay_exact_at_tens_of_trillions_of_tokens():
    totals = [2 * 10**13, 10**13 + 7, 12_345]
    last_offsets = np.array(totals) - 1
    _, positions, _ = DeficitRoundRobin(totals, totals, 4096).place(
        np.arange(3), last_offsets, last_offsets + 1
    )
    assert positions.max() == sum(totals) - 1


def test_full_windows_match_corpus_source_distribution(mixed, vocabulary):
    *full_windows, last_window = window_mixtures(
        pack_documents(mixed, vocabulary, window=256).collect()
    )
    tokens_by_source = sum(full_windows, last_window)
    for mixture in full_windows:
        for source, num_tokens in tokens_by_source.items():
            assert mixture[source] == pytest.approx(
                256 * num_tokens / tokens_by_source.total(), abs=4
            )


def test_weights_apply_until_sources_are_exhausted(mixed, vocabulary):
    segments = pack_documents(
        mixed, vocabulary, window=200, weights={"books": 3, "web": 1}
    ).collect()
    windows = window_mixtures(segments)
    windows_with_books = [mixture for mixture in windows if "books" in mixture]
    assert all(
        mixture == {"books": 150, "web": 50} for mixture in windows_with_books[:-1]
    )
    assert windows[len(windows_with_books) + 1] == {"web": 200}
    assert windows[-2].keys() <= {None, "rare"}
    assert_contiguous(segments, 200)


def test_layout_does_not_depend_on_partitions(mixed, vocabulary):
    layouts = [
        pack_documents(mixed.repartition(num_partitions), vocabulary, 128, max_queues=2)
        for num_partitions in (1, 5)
    ]
    first, second = (sorted(layout.drop("source").collect()) for layout in layouts)
    assert first == second
    assert_contiguous(first, 128)


def test_edge_case_rows_round_trip_losslessly(odd_docs, vocabulary, library):
    segments = pack_documents(odd_docs, vocabulary).collect()
    assert_contiguous(segments, 4096)
    packed_tokens = Counter(
        (row.doc_id, *token)
        for row in segments
        for token in enumerate(unpack_token_ids(row), row.start)
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token in enumerate([*library.encode(text or "").ids, 2])
    )


@pytest.mark.parametrize(
    ("words", "lengths"), [(19, [16, 4]), (20, [16, 16]), (15, [16])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, vocabulary, library, words, lengths
):
    segments_df = pack_documents(
        make_corpus_from_texts(spark, ["cat " * words]), vocabulary, window=16
    )
    rows = sorted(assemble_sequences(segments_df, window=16, pad_id=300).collect())
    assert [len(unpack_token_ids(row)) for row in rows] == lengths
    expected = (
        library.encode("cat").ids * words + [2] + [300] * (sum(lengths) - words - 1)
    )
    assert [token for row in rows for token in unpack_token_ids(row)] == expected


def test_empty_table_and_negative_weights(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).collect() == []
    with pytest.raises(InputError, match="negative"):
        pack_documents(no_docs, vocabulary, weights={"web": -1})


def test_sample_checksums_match_reference(spark, sample_dir, library):
    docs = read_table(spark, sample_dir).collect()
    token_ids_by_doc = {
        doc.doc_id: np.array([*library.encode(doc.text).ids, 2], "<u4") for doc in docs
    }
    segments = jobs.mixture_packing(spark, sample_dir).collect()
    assert_contiguous(segments, 4096)
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids_by_doc.values())
    )
    for segment in segments:
        assert segment.doc_tokens == len(token_ids_by_doc[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            token_ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
