"""Locality-sensitive hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within three bits of exactly one codeword,
its *nearest* codeword. Decoding a word and its one-bit neighbours gives its *nearby* codewords, of
which there are at most six. For words one bit apart, each one's nearest codeword is nearby for the
other. Words two bits apart share the nearest codeword of an intermediate word.

A fingerprint is split into three segments. If two are within Hamming distance three, then either

* one segment is equal and the next one, cyclically, differs in at most two bits, so the equal
  segment combined with a nearby codeword of the next forms a shared key; or
* each segment differs in exactly one bit, so one segment of each pair has even parity. Using the
  nearest codeword for even segments and all nearby codewords for odd ones, some combination of
  three codewords forms a shared key.

Keys have at least 33 bits, so unrelated fingerprints rarely collide.
"""

import numpy as np

from channelbook.llm.arrays import count_distinct

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS, _INDEX_BITS, _WORD_BITS = 11, 12, 23
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


class GolayKeys:
    """Generates hash keys for fingerprints using syndrome decoding tables."""

    def __init__(self) -> None:
        bit_masks = np.append(0, 1 << np.arange(_WORD_BITS))
        error_patterns, _ = count_distinct(
            (bit_masks[:, None, None] | bit_masks[:, None] | bit_masks).ravel()
        )
        syndrome_table = error_patterns[np.argsort(_compute_syndromes(error_patterns))]

        # The code is linear, so the XOR delta from a word to a nearby codeword depends only on its
        # syndrome. A codeword's index is its top twelve bits. The first delta gives the nearest one.
        max_width = max(width for _, width in _SEGMENTS)
        bit_masks = bit_masks[: max_width + 1]
        deltas = (
            bit_masks
            ^ syndrome_table[_compute_syndromes(syndrome_table[:, None] ^ bit_masks)]
        ) >> _CHECK_BITS
        self._steps = np.full((len(syndrome_table), 6), -1)
        for syndrome, row in enumerate(deltas.tolist()):
            unique_deltas = list(dict.fromkeys(row))
            self._steps[syndrome, : len(unique_deltas)] = unique_deltas

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return each segment's nearby codeword indices, nearest first, padded to six with -1."""
        deltas = self._steps[_compute_syndromes(words)]
        return np.where(deltas < 0, -1, (words[:, None] >> _CHECK_BITS) ^ deltas)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys of signed fingerprints as parallel arrays of input indices and keys."""
        segments = [
            fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        nearby = [self.nearby(segment) for segment in segments]
        all_indices = np.arange(len(fingerprints))
        tables = []
        for table_id, segment in enumerate(segments):
            tables.append(
                _extend_keys(
                    all_indices, segment, nearby[(table_id + 1) % len(segments)]
                )
            )

        # One bit error per segment flips all three parities, so their pairwise XORs are unchanged.
        parities = np.bitwise_count(segments).astype(np.int64) % 2
        indices, keys = all_indices, (parities[0] ^ parities[1]) << 1 | (
            parities[0] ^ parities[2]
        )
        for is_odd, codewords in zip(parities, nearby, strict=True):
            codewords[is_odd == 0, 1:] = -1
            indices, keys = _extend_keys(indices, keys, codewords)
        tables.append((indices, keys))
        tagged_keys = [
            keys << 2 | table_id for table_id, (_, keys) in enumerate(tables)
        ]
        return np.concatenate([indices for indices, _ in tables]), np.concatenate(
            tagged_keys
        )


def _extend_keys(indices: np.ndarray, keys: np.ndarray, codewords: np.ndarray) -> tuple:
    """Extend each key once for every candidate codeword index of its fingerprint."""
    rows, columns = np.nonzero(codewords[indices] >= 0)
    return indices[rows], keys[rows] << _INDEX_BITS | codewords[indices[rows], columns]
