"""Pre-tokenization, encoding and decoding for the two supported types of BPE vocabulary."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from channelbook.errors import InputError
from channelbook.llm.arrays import RaggedArray, offsets_of
from channelbook.llm.merges import MergeTable
from channelbook.llm.texts import (
    Slices,
    WordEncodingCache,
    TokenizedWords,
    from_bytes,
    is_space,
    gather_token_ids,
    tokenize,
    utf8_bytes,
)

Decoder = Callable[[RaggedArray], pa.Array]

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters, which all Unicode versions normalize and classify identically.
_PLAIN_LATIN = "!-~¡-į"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Final UTF-8 byte of every whitespace character. The highest is U+3000, the ideographic space.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


class Vocabulary(ABC):
    """A BPE vocabulary over bytes, built from a ``tokenizers`` JSON specification.

    Attributes:
        tokens: Token strings, indexed by id.
        special: Mapping from special token to id.
        merges: The merge table that encodes words as token ids.
    """

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = sorted(vocab | self.special, key=(vocab | self.special).get)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        self._front_end = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}}
        )
        self._word_end = model.get("end_of_word_suffix") or ""
        self._byte_of = _byte_alphabet()
        alphabet = sorted(self._byte_of, key=self._byte_of.get)
        self.merges = MergeTable(
            len(self.tokens),
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]),
            inner_byte=np.array([vocab[char] for char in alphabet]),
            last_byte=np.array([vocab[char + self._word_end] for char in alphabet]),
        )

    def __len__(self) -> int:
        return len(self.tokens)

    @abstractmethod
    def encode_slices(self, slices: Slices) -> Iterator[RaggedArray]:
        """Yield the token ids for each slice of texts."""

    @abstractmethod
    def speller(self, readable: bool) -> Decoder:
        """Return a function that decodes token id sequences to bytes; see ``bpe.decode``."""

    def _encode_parts(
        self, cache: WordEncodingCache, pre_tokens: pa.Array
    ) -> RaggedArray:
        """Return the token ids of each word or special token, encoding duplicates only once."""
        dict_array = pre_tokens.dictionary_encode()
        (table,) = cache.encode(dict_array.dictionary)
        return gather_token_ids(table, dict_array.indices)

    def _merge(self, pre_tokens: pa.Array) -> RaggedArray:
        is_special = pc.is_in(pre_tokens, pa.array(self.special, pa.string()))
        ids = [
            [self.special[name]] for name in pre_tokens.filter(is_special).to_pylist()
        ]
        return self.merges.encode(pre_tokens).replace(
            np.flatnonzero(is_special), RaggedArray.from_lists(ids)
        )

    def _cut_carefully(self, strings: pa.Array) -> list[list[str]]:
        """Split strings into normalized words and special tokens using ``tokenizers``' Unicode tables."""
        tokenizer = Tokenizer.from_str(self._front_end)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer

        def pre_tokenize(segment: str) -> list[str]:
            if segment in self.special:
                return [segment]
            text = segment if normalizer is None else normalizer.normalize_str(segment)
            return [
                text[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
            ]

        splits = map(
            re.compile(f"({self._special_pattern})").split, strings.to_pylist()
        )
        return [
            [part for segment in segments for part in pre_tokenize(segment)]
            for segments in splits
        ]

    def _as_bytes(self, token: str) -> bytes:
        if token in self.special:
            return token.encode()
        return bytes(map(self._byte_of.get, token.removesuffix(self._word_end)))


class WordVocabulary(Vocabulary):
    """BPE vocabulary with end-of-word markers. Case and whitespace are not preserved."""

    def __init__(self, spec: dict) -> None:
        super().__init__(spec)
        self._part_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]

    def encode_slices(self, slices: Slices) -> Iterator[RaggedArray]:
        """Encode texts word by word, which is safe because no token spans whitespace."""
        encode = partial(self._encode_words, WordEncodingCache(self._merge))
        return (tokens for _, tokens in tokenize(slices, encode))

    def speller(self, readable: bool) -> Decoder:
        """Return a decoder that outputs raw tokens, or normalized text if ``readable`` is set."""
        if not readable:
            return _make_decoder(map(str.encode, self.tokens), separator=b" ")

        def decode_token(token: str) -> bytes:
            ends_word = token.endswith(self._word_end) or token in self.special
            return self._as_bytes(token) + b" " * ends_word

        decode = _make_decoder(map(decode_token, self.tokens))
        return lambda ids: pc.ascii_rtrim(decode(ids).view(pa.string()), " ").view(
            pa.binary()
        )

    def _encode_words(self, cache: WordEncodingCache, words: pa.Array) -> RaggedArray:
        pre_tokens = TokenizedWords(self._pre_tokenize(words))
        return self._encode_parts(cache, pre_tokens.strings).joined(pre_tokens.offsets)

    def _pre_tokenize(self, words: pa.Array) -> pa.Array:
        """Normalize words and insert spaces between their letter, digit and punctuation parts."""
        lowered = pc.utf8_lower(words)
        needs_split = pc.invert(pc.utf8_is_alpha(lowered))
        split = pc.replace_substring_regex(
            lowered.filter(needs_split), self._part_pattern, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(
            words, f"[^{_PLAIN_LATIN}]|{self._special_pattern}"
        )
        fallback = pa.array(
            map(" ".join, self._cut_carefully(words.filter(needs_fallback))),
            pa.string(),
        )
        return pc.replace_with_mask(
            pc.replace_with_mask(lowered, needs_split, split), needs_fallback, fallback
        )


class ByteVocabulary(Vocabulary):
    """Lossless byte-level BPE vocabulary: decoding restores the text exactly."""

    def encode_slices(self, slices: Slices) -> Iterator[RaggedArray]:
        """Encode texts, processing each distinct word with its leading whitespace once per slice."""
        cache = WordEncodingCache(self._merge)
        for texts in slices:
            chunks, offsets = _split_at_whitespace(texts)
            dict_array = chunks.dictionary_encode()
            pre_tokens = pa.array(
                self._cut_carefully(dict_array.dictionary), pa.list_(pa.string())
            )
            tokens = self._encode_parts(cache, pre_tokens.flatten()).joined(
                pre_tokens.offsets.to_numpy()
            )
            yield tokens.take(dict_array.indices.to_numpy()).joined(offsets)

    def speller(self, readable: bool) -> Decoder:
        """Return a decoder that restores the original text, regardless of ``readable``."""
        return _make_decoder(map(self._as_bytes, self.tokens))


def read_vocabulary(path: Path | str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file.

    Raises:
        InputError: The file does not describe one of the two supported vocabulary types.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    normalizer = spec.get("normalizer") or {}
    is_byte_level = _BYTE_LEVEL.items() <= (spec.get("pre_tokenizer") or {}).items()
    is_standard_bpe = model.get("type") == "BPE" and not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if is_standard_bpe and all(map(_is_simple_special_token, spec["added_tokens"])):
        has_word_suffix = bool(model.get("end_of_word_suffix"))
        if has_word_suffix and normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS:
            return WordVocabulary(spec)
        if is_byte_level and not has_word_suffix and not normalizer:
            return ByteVocabulary(spec)
    raise InputError(
        f"{path} is neither plain byte-level BPE nor lower-casing BPE with word ends"
    )


def _is_simple_special_token(token: dict) -> bool:
    """Check whether a special token is a single word that is matched regardless of context."""
    is_context_sensitive = any(map(token.get, ("single_word", "lstrip", "rstrip")))
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a whitespace run definitely starts; return the chunks and per-text offsets.

    This is safe because a token may start with whitespace but never has it after other characters.
    """
    data = utf8_bytes(texts)
    is_boundary = np.zeros(len(data.values) + 1, dtype=bool)
    is_boundary[1:-1] = is_space(data.values[1:]) & ~np.isin(
        data.values[:-1], _WHITESPACE_LAST_BYTES
    )
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(
        RaggedArray(data.values, boundaries), pa.string()
    ), np.searchsorted(boundaries, data.offsets)


def _make_decoder(tokens: Iterable[bytes], separator: bytes = b"") -> Decoder:
    token_bytes = pa.array(tokens, pa.binary())

    def decode(ids: RaggedArray) -> pa.Array:
        in_vocab = (ids.values >= 0) & (ids.values < len(token_bytes))
        offsets = pa.array(offsets_of(in_vocab)[ids.offsets], pa.int32())
        decoded = pa.ListArray.from_arrays(
            offsets, token_bytes.take(ids.values[in_vocab])
        )
        return pc.binary_join(decoded, separator)

    return decode
