"""Vectorized BPE encoding using speculative tokenization and verification.

Applying merges one at a time is inherently sequential. However, a token sequence is a word's BPE
encoding if and only if each token encodes to itself and no merge crosses the boundary between
adjacent tokens (Berglund and van der Merwe, 2023). All words are therefore tokenized by greedy
longest match, the adjacent pairs are validated in bulk, and only words with an incompatible pair
fall back to exact BPE merging.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from channelbook.errors import InputError
from channelbook.llm.arrays import RaggedArray, sequence_indices
from channelbook.llm.texts import iter_text_slices, utf8_bytes

_BLOCK_BYTES = 2**18
# Longer words are merged with a heap, since the matrix approach is quadratic in word length.
_MATRIX_SYMBOLS = 64


class MergeTable:
    """BPE encoder for words, meaning text segments whose boundaries no token crosses.

    Args:
        size: The number of token ids.
        merges: The left, right and merged id of each merge, highest priority first.
        inner_byte: The token id of each byte in a non-final position of a word.
        last_byte: The token id of each byte at the end of a word.
    """

    def __init__(
        self,
        size: int,
        merges: np.ndarray,
        inner_byte: np.ndarray,
        last_byte: np.ndarray,
    ) -> None:
        self._size = size
        self._inner_byte = inner_byte
        self._last_byte = last_byte
        self._index_merges(merges)
        self._build_trie()

    def __len__(self) -> int:
        return self._size

    def _index_merges(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.T
        ranks = np.arange(len(merges))
        self._pairs = pd.Index(left * len(self) + right)
        self._left, self._right, self._born = np.full((3, len(self)), -1)
        self._left[self._merged], self._right[self._merged] = left, right
        self._born[self._merged] = ranks
        is_ordered = np.maximum(self._born[left], self._born[right]) < ranks
        if not (is_ordered & (self._born[self._merged] == ranks)).all():
            raise InputError(
                "Each token must come from one merge, later than those of its parts"
            )

    def _build_trie(self) -> None:
        """Build a byte trie of the tokens that encode to themselves; others are unreachable."""
        merged, size = self._merged, len(self)
        valid = merged[
            self._stay_apart(
                self._left[merged], self._right[merged], self._born[merged]
            )
        ]
        symbols = [*self._inner_byte.tolist(), *self._last_byte.tolist()]
        symbols_by_token = {symbol: (symbol,) for symbol in symbols}
        for token, left, right in np.c_[
            valid, self._left[valid], self._right[valid]
        ].tolist():
            if left in symbols_by_token and right in symbols_by_token:
                symbols_by_token[token] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
        edges, terminal_nodes = {}, []
        for symbols in symbols_by_token.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(symbols_by_token)

    def encode(self, words: pa.Array) -> RaggedArray:
        """Encode each non-empty word as token ids, processing blocks of bounded size."""
        blocks = iter_text_slices(words, _BLOCK_BYTES)
        return RaggedArray.concat(
            [self.speculate_and_verify(self.symbols(block)) for block in blocks]
        )

    def speculate_and_verify(self, symbols: RaggedArray) -> RaggedArray:
        """Return the BPE encoding of each word, given its byte-level symbols."""
        proposed = self.propose(symbols)
        invalid_words = self.failing_words(proposed)
        return proposed.replace(
            invalid_words, self.merge_exactly(symbols.take(invalid_words))
        )

    def symbols(self, words: pa.Array) -> RaggedArray:
        """Convert each non-empty word to one token per byte, with no merges applied."""
        word_bytes = utf8_bytes(words)
        symbols = self._inner_byte[word_bytes.values]
        last = word_bytes.offsets[1:] - 1
        symbols[last] = self._last_byte[word_bytes.values[last]]
        return RaggedArray(symbols, word_bytes.offsets)

    def propose(self, symbols: RaggedArray) -> RaggedArray:
        """Tokenize each word by greedy longest match."""
        size = len(symbols.values)
        longest = symbols.values.copy()
        jump = np.minimum(np.arange(size + 1) + 1, size)
        word_ends = np.repeat(symbols.offsets[1:], symbols.lengths)
        starts = np.arange(size)
        nodes = np.zeros(size, dtype=np.int64)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    nodes * len(self) + symbols.values[starts + depth]
                )
                + 1
            )
            depth += 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest[matched], jump[matched] = tokens[tokens >= 0], matched + depth
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        # Pointer jumping finds all token boundaries in a few steps, even for very long words.
        is_boundary = np.zeros(size + 1, dtype=bool)
        is_boundary[symbols.offsets] = True
        while not is_boundary[reached := jump[is_boundary]].all():
            is_boundary[reached], jump = True, jump[jump]
        token_starts = np.flatnonzero(is_boundary[:size])
        return RaggedArray(
            longest[token_starts], np.searchsorted(token_starts, symbols.offsets)
        )

    def failing_words(self, proposed: RaggedArray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        word_ids = sequence_indices(proposed.lengths)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        rank_limit = np.full(len(pairs), len(self._pairs))
        compatible = self._stay_apart(
            proposed.values[pairs], proposed.values[pairs + 1], rank_limit
        )
        return np.unique(word_ids[pairs[~compatible]])

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked before ``rank_limit`` crosses its boundary.

        Undoes the merges of both tokens in reverse order. At each step, the parts adjacent to the
        boundary must have no merge that precedes the one just undone. Ties go to the leftmost pair.
        """
        compatible = np.ones(len(left), dtype=bool)
        rows = np.arange(len(left))
        while len(rows):
            compatible[rows] = self._ranks(left, right) >= rank_limit
            is_active = compatible[rows] & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            rows = rows[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge."""
        ranks = self._pairs.get_indexer((left * len(self) + right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, len(self._pairs), ranks)

    def merge_exactly(self, symbols: RaggedArray) -> RaggedArray:
        """Apply each word's highest-priority merge, leftmost first, until none applies.

        Words of equal length are batched as matrix rows. After each merge, they move to the batch
        that is one token shorter.
        """
        lengths = symbols.lengths
        result_indices = [np.flatnonzero(lengths > _MATRIX_SYMBOLS)]
        results = [self._merge_by_heap(symbols.take(result_indices[0]))]
        max_width = min(lengths.max(initial=0), _MATRIX_SYMBOLS)
        word_ids, (tokens, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_width), np.int64
        )
        for width in range(max_width, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_tokens = symbols.take(new_word_ids).values.reshape(-1, width)
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens, np.roll(new_tokens, -1, axis=1))]
            )
            # Mask the wraparound pair, since a word's last token has no successor to merge with.
            ranks[:, -1] = len(self._pairs)
            word_ids = np.append(word_ids, new_word_ids)
            tokens = np.vstack([tokens, new_tokens])
            done = ranks.min(axis=1) == len(self._pairs)
            result_indices.append(word_ids[done])
            results.append(
                RaggedArray(tokens[done].ravel(), width * np.arange(done.sum() + 1))
            )
            if width > 1:
                word_ids, (tokens, ranks) = word_ids[~done], self._merge_best(
                    tokens[~done], ranks[~done]
                )
        return RaggedArray.concat(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_best(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        best = ranks.argmin(axis=1)
        width = tokens.shape[1] - 1
        merged = self._merged[ranks[rows, best]]
        keep_mask = np.arange(width + 1) != best[:, None]
        tokens = tokens[keep_mask].reshape(-1, width)
        ranks = ranks[keep_mask].reshape(-1, width)
        tokens[rows, best] = merged
        ranks[rows, best - 1] = self._ranks(tokens[rows, best - 1], merged)
        ranks[rows, best] = self._ranks(merged, tokens[rows, (best + 1) % width])
        return tokens, ranks

    def _merge_by_heap(self, words: RaggedArray) -> RaggedArray:
        pairs = self._pairs.tolist() if len(words.values) else []
        get_rank = {pair: rank for rank, pair in enumerate(pairs)}.get
        size = len(self)

        def merge_word(tokens: list) -> list[int]:
            end = len(tokens)
            next_pos = list(range(1, end + 1))
            prev_pos = list(range(-1, end))
            ranks = [*(get_rank(a * size + b) for a, b in pairwise(tokens)), None]
            heap = sorted(
                (rank, left) for left, rank in enumerate(ranks) if rank is not None
            )
            while heap:
                rank, left = heapq.heappop(heap)
                if ranks[left] != rank:
                    continue
                right = next_pos[left]
                tokens[left], tokens[right], ranks[right] = (
                    int(self._merged[rank]),
                    None,
                    None,
                )
                next_pos[left], prev_pos[next_pos[right]], ranks[left] = (
                    next_pos[right],
                    left,
                    None,
                )
                for pos in (prev_pos[left], left):
                    if pos >= 0 and next_pos[pos] < end:
                        ranks[pos] = rank = get_rank(
                            tokens[pos] * size + tokens[next_pos[pos]]
                        )
                        if rank is not None:
                            heapq.heappush(heap, (rank, pos))
            return [token for token in tokens if token is not None]

        return RaggedArray.from_lists(
            list(map(merge_word, words.to_arrow().to_pylist()))
        )
