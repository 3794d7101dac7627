"""Per-text counts and ratios used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow.compute as pc

from channelbook.llm.arrays import (
    RaggedArray,
    count_distinct,
    coverage_mask,
    sequence_indices,
    concat_ranges,
    mix64,
    window_hashes,
)
from channelbook.llm.texts import TokenizedWords, utf8_bytes

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each of these statistics is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "symbol_share": SYMBOLS.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "lower_case_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    "words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "letterless_word_share",
    "shouted_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "duplicate_line_share",
    "repeated_word_share",
    *_BYTE_CLASSES,
)


def compute_base_counts(words: TokenizedWords) -> dict[str, np.ndarray]:
    """Compute the ``BASE_COUNTS`` for each text."""
    data = utf8_bytes(words.texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[data.values]), data.offsets)
        ),
        "n_dup_lines": _count_lines(words)[1],
        "n_repeat_words": _count_repeated_words(words),
    }


def statistics(words: TokenizedWords) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. All values are 0 for an empty text."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    sequences = RaggedArray(words.ids, words.offsets)
    text_indices, frequencies = sequences.frequencies()
    max_frequency = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(max_frequency, text_indices, frequencies)
    has_symbol, has_letter = (
        np.asarray(pc.match_substring_regex(words.distinct, pattern))
        for pattern in (f"[{SYMBOLS}]", r"\pL")
    )
    repeats_previous = (
        np.diff(words.ids * n_texts + sequence_indices(words.counts), prepend=-1) == 0
    )
    n_lines, n_duplicate_lines = _count_lines(words)
    data = utf8_bytes(words.texts)
    histogram = np.bincount(
        sequence_indices(data.lengths) * 256 + data.values, minlength=n_texts * 256
    )
    histogram, n_bytes = histogram.reshape(n_texts, 256), np.maximum(data.lengths, 1)
    return {
        "words": words.counts,
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "mean_word_length": words.total(lengths) / n_words,
        "short_word_share": words.total(lengths <= 3) / n_words,
        "long_word_share": words.total(lengths >= 15) / n_words,
        "symbol_word_share": words.total(has_symbol) / n_words,
        "letterless_word_share": words.total(~has_letter) / n_words,
        "shouted_word_share": words.total(np.asarray(pc.utf8_is_upper(words.distinct)))
        / n_words,
        "echoed_word_share": RaggedArray(repeats_previous, words.offsets).sums()
        / n_words,
        "distinct_word_share": np.bincount(text_indices, minlength=n_texts) / n_words,
        "top_word_share": max_frequency / n_words,
        "word_entropy": sequences.entropies(),
        "duplicate_line_share": n_duplicate_lines / np.maximum(n_lines, 1),
        "repeated_word_share": _count_repeated_words(words) / n_words,
    } | {
        name: histogram[:, list(byte_values)].sum(axis=1) / n_bytes
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _count_lines(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(words.texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    distinct_keys, _ = count_distinct(text_indices * len(lines) + line_ids)
    counts = np.bincount(text_indices, minlength=len(lines_by_text))
    return counts, counts - np.bincount(
        distinct_keys // len(lines), minlength=len(lines_by_text)
    )


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    text_indices = sequence_indices(n_windows)
    hashes = window_hashes(mix64(words.ids.view(np.uint64)), REPEAT_WINDOW)[starts]
    hashes += text_indices.view(np.uint64)
    distinct, counts = count_distinct(hashes)
    is_candidate = np.asarray(pc.is_in(hashes, pc.cast(distinct[counts > 1], "uint64")))

    # Hashes can collide, so verify the candidates by comparing them word by word.
    starts = starts[is_candidate]
    rows = np.column_stack(
        [
            text_indices[is_candidate],
            words.ids[starts[:, None] + np.arange(REPEAT_WINDOW)],
        ]
    )
    row_keys = rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    _, inverse, counts = np.unique(row_keys, return_inverse=True, return_counts=True)
    is_repeated = coverage_mask(
        starts[counts[inverse] > 1], REPEAT_WINDOW, len(words.ids)
    )
    return RaggedArray(is_repeated, words.offsets).sums()
