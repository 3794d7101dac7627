"""Local similarity matching for token sequences that do not match a source as a whole.

A match begins and ends with a token that also occurs in its source span. Long matches come from
aligning the query with the source. Repeated or reordered tokens can cause misalignment, so every
window that those matches leave uncovered is compared with all spans of the source.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from channelbook.llm.arrays import offsets_of

FLOAT_TOLERANCE = 1e-9


class PieceMatch(NamedTuple):
    """The inclusive token bounds of a matched query span and of its source span."""

    first: int
    last: int
    source_first: int
    source_last: int


def min_shared_tokens(length: int, similarity: float) -> int:
    """Return the minimum overlap for two sets of size ``length`` to reach a Jaccard similarity."""
    return math.ceil(2 * length * similarity / (1 + similarity) - FLOAT_TOLERANCE)


class SourceMatcher:
    """Finds source matches of at least ``length`` tokens that meet a Jaccard ``threshold``."""

    def __init__(self, tokens: list[int], length: int, threshold: float) -> None:
        self._tokens = tokens
        self._length = length
        self._least = threshold
        self._places: dict[int, list[int]] = {}
        for pos, token in enumerate(tokens):
            self._places.setdefault(token, []).append(pos)

    def pieces_of(self, query: list[int]) -> list[tuple[PieceMatch, float]]:
        """Return matches that cover every similar window of ``query``, with their similarities."""
        candidates = _find_minimal_cover(
            [match for chain in self._chains(query) for match in self._widest(chain)]
        )
        matches = [
            match
            for match in candidates
            if self._similarity(query, match) >= self._least
        ]
        find_similar_span = cache(self._span_like)
        for first in self._open_windows(query, matches):
            window = query[first : first + self._length]
            if span := find_similar_span(
                frozenset(window), frozenset((window[0], window[-1]))
            ):
                matches.append(PieceMatch(first, first + self._length - 1, *span))
        return [
            (match, self._similarity(query, match))
            for match in _find_minimal_cover(matches)
        ]

    def _similarity(self, query: list[int], match: PieceMatch) -> float:
        query_set = set(query[match.first : match.last + 1])
        source_set = set(self._tokens[match.source_first : match.source_last + 1])
        return len(query_set & source_set) / len(query_set | source_set)

    def _chains(self, query: list[int]) -> list[np.ndarray]:
        """Align shared tokens to their nearest source positions, in strictly increasing chains."""
        pairs, offset = [], 0
        for query_pos, token in enumerate(query):
            if positions := self._places.get(token):
                nearest = bisect_left(
                    positions, query_pos + offset, hi=len(positions) - 1
                )
                if (
                    nearest
                    and query_pos + offset - positions[nearest - 1]
                    < positions[nearest] - query_pos - offset
                ):
                    nearest -= 1
                pairs.append((query_pos, positions[nearest]))
                offset = positions[nearest] - query_pos
        pairs = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return np.split(pairs, np.flatnonzero(np.diff(pairs[:, 1]) <= 0) + 1)

    def _widest(self, chain: np.ndarray) -> Iterator[PieceMatch]:
        """Return the longest match starting at each pair in a chain, assuming no repeated tokens.

        Spans of m and n tokens that share k reach the similarity t if (1 + t) k >= t (m + n), which
        can be evaluated as a difference of cumulative scores.
        """
        threshold = self._least
        score = (1 + threshold) * np.arange(len(chain)) - threshold * chain.sum(axis=1)
        suffix_max = np.maximum.accumulate(score[::-1])
        ends = chain[
            len(chain)
            - 1
            - np.searchsorted(suffix_max, score + threshold - 1 - FLOAT_TOLERANCE)
        ]
        has_min_length = (ends - chain + 1 >= self._length).all(axis=1)
        return map(
            PieceMatch._make,
            np.stack([chain, ends], axis=2)[has_min_length].reshape(-1, 4).tolist(),
        )

    def _open_windows(self, query: list[int], matches: list[PieceMatch]) -> list[int]:
        """Return the start positions of candidate windows not fully covered by ``matches``."""
        length = self._length
        is_uncovered = np.ones(len(query), dtype=bool)
        for match in matches:
            is_uncovered[match.first : match.last + 1] = False
        is_shared = np.array([token in self._places for token in query], dtype=bool)
        starts = np.arange(len(query) - length + 1)
        prefix_sums = map(offsets_of, (is_uncovered, is_shared))
        uncovered_counts, shared_counts = (
            sums[starts + length] - sums[starts] for sums in prefix_sums
        )
        has_min_overlap = shared_counts >= min_shared_tokens(length, self._least)
        has_endpoints = is_shared[starts] & is_shared[starts + length - 1]
        return starts[(uncovered_counts > 0) & has_min_overlap & has_endpoints].tolist()

    def _span_like(
        self, query_set: frozenset[int], endpoints: frozenset[int]
    ) -> tuple[int, int] | None:
        """Return the first source span similar to a window and containing its endpoints, if any."""
        tokens = self._tokens
        common_tokens = [token for token in query_set if token in self._places]
        if len(common_tokens) / len(query_set) < self._least:
            return None
        positions = (pos for token in common_tokens for pos in self._places[token])
        # Extending a span left over a shared token never lowers similarity, so try only run starts.
        for first in sorted(
            start
            for start in positions
            if start == 0 or tokens[start - 1] not in query_set
        ):
            intersection, union = set(), set(query_set)
            for last in range(first, len(tokens)):
                if tokens[last] in query_set:
                    intersection.add(tokens[last])
                    has_min_length = last - first + 1 >= self._length
                    if (
                        has_min_length
                        and len(intersection) / len(union) >= self._least
                        and endpoints <= intersection
                    ):
                        return first, last
                    if has_min_length and len(intersection) == len(common_tokens):
                        break
                else:
                    union.add(tokens[last])
                    if len(common_tokens) / len(union) < self._least:
                        break
        return None


def _find_minimal_cover(matches: list[PieceMatch]) -> list[PieceMatch]:
    """Return the smallest subset of ``matches`` that covers the same query intervals."""
    cover = []
    for match in sorted(matches, key=lambda match: (match.first, -match.last)):
        if cover and match.last <= cover[-1].last:
            continue
        if len(cover) > 1 and match.first <= cover[-2].last:
            cover.pop()
        cover.append(match)
    return cover
