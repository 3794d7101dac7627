"""Compact windows: one row for all subsequences sharing a min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, the node at ``centre`` spans positions ``left`` to
``right``. Every subsequence within that span that includes ``centre`` has that node's hash as its
min-hash. Only about 2n / t of the n nodes span at least t tokens, so that many rows are enough to
represent the min-hashes of all subsequences of t tokens.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from channelbook.llm.arrays import (
    RaggedArray,
    count_distinct,
    offsets_of,
    sequence_indices,
    concat_ranges,
    run_starts,
    mix64,
    window_hashes,
)
from channelbook.llm.texts import TokenizedWords, code_points, word_bounds, xxh64

_POSITION_MASK = np.uint64(2**32 - 1)


class Shingles:
    """Hashed word shingles for a batch of ASCII-lowercased texts.

    Shingle i belongs to text ``owners[i]`` and covers code points ``[starts[i], ends[i])`` of
    that text.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedWords(pc.ascii_lower(texts))
        codepoints = code_points(texts)
        counts = np.maximum(words.counts - shingle_words + 1, 0)
        first_word = concat_ranges(words.offsets[:-1], counts)
        self.owners = sequence_indices(counts)
        hashes = window_hashes(xxh64(words.distinct)[words.ids], shingle_words)[
            first_word
        ]
        self.tokens = RaggedArray(hashes, offsets_of(counts))
        starts, ends = word_bounds(codepoints)
        self.starts = starts[first_word] - codepoints.offsets[self.owners]
        self.ends = (
            ends[first_word + shingle_words - 1] - codepoints.offsets[self.owners]
        )


class Windows(NamedTuple):
    """Cartesian tree nodes ordered by ``centre``. All positions are inclusive."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def subsequence_starts(tokens: RaggedArray, length: int) -> np.ndarray:
    """Return every start position where ``length`` tokens fit within a single sequence."""
    return concat_ranges(
        tokens.offsets[:-1], np.maximum(tokens.lengths - length + 1, 0)
    )


def build_compact_windows(hashes: RaggedArray, length: int) -> Windows:
    """Return the nodes of each sequence's Cartesian tree that span at least ``length`` tokens.

    Hashes are compared by their upper 32 bits, with ties broken by leftmost position. A node
    qualifies if and only if it is the minimum of a sliding window of ``length`` tokens. Its
    ancestors then qualify too, so the tree is built from those minima alone.
    """
    keys = hashes.values & ~_POSITION_MASK | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    current_width = 1
    while current_width < length:
        step = min(current_width, length - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    keys = keys[subsequence_starts(hashes, length)]
    keys = keys[run_starts(keys)]
    centre = (keys & _POSITION_MASK).view(np.int64)

    left_ancestors, right_ancestors = _find_bounding_ancestors(keys.tolist())
    seq_indices = np.searchsorted(hashes.offsets, centre, side="right") - 1
    left = np.maximum(
        np.append(centre, -1)[left_ancestors] + 1, hashes.offsets[seq_indices]
    )
    right = np.minimum(
        np.append(centre, len(hashes.values))[right_ancestors],
        hashes.offsets[seq_indices + 1],
    )
    return Windows(left, centre, right - 1)


def _find_bounding_ancestors(keys: list[int]) -> np.ndarray:
    """Return each node's nearest left and right ancestors, or -1 where there is none.

    The Cartesian tree is built incrementally along its right spine.
    """
    left_ancestors = [-1] * len(keys)
    right_ancestors = [-1] * len(keys)
    spine_node = -1
    for node, key in enumerate(keys):
        while spine_node >= 0 and keys[spine_node] > key:
            right_ancestors[spine_node] = node
            spine_node = left_ancestors[spine_node]
        left_ancestors[node], spine_node = spine_node, node
    return np.array([left_ancestors, right_ancestors], dtype=np.int64)


def compute_signature_runs(tokens: RaggedArray, length: int, seeds: range) -> tuple:
    """Group subsequences of ``length`` tokens by their min-hash signature across all seeds.

    Each hash function's compact windows partition the start positions into intervals. Intersecting
    those intervals produces runs with a constant signature. Returns each run's signature and the
    first and last token positions that its subsequences cover.
    """
    trees = []
    for salt in mix64(np.array(seeds, dtype=np.uint64) + np.uint64(1)):
        hashes = mix64(tokens.values ^ salt)
        left, centre, right = build_compact_windows(
            RaggedArray(hashes, tokens.offsets), length
        )
        first, last = np.maximum(left, centre - length + 1), np.minimum(
            right, centre + length - 1
        )
        trees.append((first, last, hashes[centre]))

    run_first, _ = count_distinct(np.concatenate([first for first, _, _ in trees]))
    signature = np.zeros(len(run_first), dtype=np.uint64)
    run_last = len(tokens.values)
    for first, last, min_hash in trees:
        window = np.searchsorted(first, run_first, side="right") - 1
        signature = mix64(signature) + min_hash[window]
        run_last = np.minimum(run_last, last[window])

    # Repeated tokens produce many adjacent runs with the same signature, so merge them.
    starts = run_starts(
        signature, np.searchsorted(tokens.offsets, run_first, side="right")
    )
    return (
        signature[starts].view(np.int64),
        run_first[starts],
        np.maximum.reduceat(run_last, starts),
    )
