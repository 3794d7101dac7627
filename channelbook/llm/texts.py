"""Pass texts to NumPy in size-bounded slices and split them into words.

Throughout this subpackage a *word* is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from channelbook.llm.arrays import RaggedArray, offsets_of, mix64

# Bound memory regardless of Spark's batch size: intermediate arrays take tens of times a slice's size.
SLICE_BYTES = 2**20
SLICE_ROWS = 1024

# Bytes of text that share one word dictionary during tokenization.
_DICTIONARY_BYTES = 6 * 2**20

# Per-task encoding cache limits: bytes of words and token ids, and number of hash table slots.
_MEMORY_BYTES = 96 * 2**20
_MEMORY_SLOTS = 2**22

WHOLE_TEXT = "coalesce(make_valid_utf8(string(text)), '')"

Slices = Iterator[pa.Array]
WordEncoder = Callable[[pa.Array], RaggedArray]


def slice_bounds(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield row slices within both limits. An oversized row gets its own slice and is never split."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 2**31
) -> Slices:
    """Yield consecutive slices of a string array, bounded by byte size and row count."""
    for bounds in slice_bounds(pc.binary_length(texts).to_numpy(), max_bytes, max_rows):
        yield texts[bounds]


def transform_texts(transform: Callable[[Slices], Slices], result_type: str) -> Column:
    """Apply ``transform`` as an Arrow UDF to each task's ``text`` slices, treating null as empty."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            part
            for texts in batches
            for part in iter_text_slices(texts, max_rows=SLICE_ROWS)
        )
        yield from transform(slices)

    return arrow_udf(transform_batches, result_type)(expr(WHOLE_TEXT))


def map_texts(kernel: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Build a column by applying ``kernel`` to each slice of ``text`` independently."""
    return transform_texts(partial(map, kernel), result_type)


def iter_record_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of record batches, bounded by ``text`` size and row count."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[bounds] for bounds in slice_bounds(sizes, SLICE_BYTES, SLICE_ROWS)
        )


def map_record_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` to each record batch slice of a DataFrame with a ``text`` column."""
    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    return df.mapInArrow(
        lambda batches: map(kernel, iter_record_slices(batches)), spark_schema
    )


def to_struct_array(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine a kernel's named outputs into a single struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of each string or binary value."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def from_bytes(sequences: RaggedArray, data_type: pa.DataType) -> pa.Array:
    """Build a string or binary array from the raw bytes of each sequence."""
    offsets = (sequences.offsets * sequences.values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(sequences.values)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32 = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"), offsets_of(pc.utf8_length(texts).to_numpy())
    )


def xxh64(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def is_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


def word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets into the texts' bytes or code points."""
    in_word = np.concatenate([[False], ~is_space(texts.values), [False]])
    before, after = in_word[:-1], in_word[1:]
    continues_word = before & after
    continues_word[texts.offsets] = False
    return np.flatnonzero(after & ~continues_word), np.flatnonzero(
        before & ~continues_word
    )


class TokenizedWords:
    """A batch of texts split into words: text i has ``strings[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        data = utf8_bytes(texts)
        starts, ends = word_bounds(data)
        word_bytes = RaggedArray(
            data.values[~is_space(data.values)], offsets_of(ends - starts)
        )
        self.strings = from_bytes(word_bytes, pa.string())
        self.offsets = np.searchsorted(starts, data.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._coded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's index into ``distinct``."""
        return self._coded.indices.to_numpy().astype(np.int64)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given per distinct word, over all the words of each text."""
        return RaggedArray(word_values[self.ids], self.offsets).sums()


class WordEncodingCache:
    """A bounded, direct-mapped cache of word encoder results.

    Encoding a word costs tens of times more than a lookup. An entry is evicted when a later word
    hashes to its slot, and the whole cache is cleared when it is full. Lookups compare the full
    word, so eviction only costs time and never changes a result.
    """

    def __init__(self, *encoders: WordEncoder) -> None:
        self._encoders = encoders
        self._forget()

    def encode(self, words: pa.Array) -> list[pa.Array]:
        """Encode distinct words into one token id table per encoder, for ``gather_token_ids``."""
        slots = _hash_words(words)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        cached = pa.Array.from_buffers(pa.binary(), self._used, buffers)
        rows = self._rows[slots]
        is_miss = np.asarray(pc.not_equal(cached.take(rows), words.cast(pa.binary())))
        rows[is_miss] = 0
        tables = [cached.take(rows + 1 + n) for n in range(len(self._encoders))]
        if is_miss.any():
            misses = words.filter(is_miss)
            encoded = [_tokens_to_binary(encode(misses)) for encode in self._encoders]
            tables = list(map(pc.replace_with_mask, tables, repeat(is_miss), encoded))
            self._remember(slots[is_miss], [misses.cast(pa.binary()), *encoded])
        return tables

    def _forget(self) -> None:
        """Clear the cache.

        Each entry is a word row followed by one row of token ids per encoder. Unused slots point
        to a sentinel entry for the empty word.
        """
        self._rows, self._used = np.zeros(_MEMORY_SLOTS, np.int32), 1 + len(
            self._encoders
        )
        self._offsets = np.zeros(_MEMORY_BYTES // 8, np.int32)
        self._bytes = np.empty(_MEMORY_BYTES, np.uint8)

    def _remember(self, slots: np.ndarray, columns: list[pa.Array]) -> None:
        row_order = (
            np.arange(len(slots) * len(columns)).reshape(len(columns), -1).T.ravel()
        )
        new_rows = utf8_bytes(pa.concat_arrays(columns).take(row_order))
        offsets = self._offsets[self._used] + new_rows.offsets
        used = self._used + len(row_order)
        if used >= len(self._offsets) or offsets[-1] > len(self._bytes):
            self._forget()
            return
        self._bytes[offsets[0] : offsets[-1]] = new_rows.values
        self._offsets[self._used : used + 1] = offsets
        self._rows[slots], self._used = np.arange(self._used, used, len(columns)), used


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first and last eight bytes."""
    data = utf8_bytes(words)
    padded = np.pad(data.values, (0, 8))
    lengths = data.lengths
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_bytes = np.minimum(lengths, 8)
    shift = (64 - 8 * n_bytes).view(np.uint64)
    prefix, suffix = (
        windows[pos] << shift for pos in (data.offsets[:-1], data.offsets[1:] - n_bytes)
    )
    return (
        mix64(mix64(prefix) + suffix + lengths.view(np.uint64)).view(np.int64)
        % _MEMORY_SLOTS
    )


def _tokens_to_binary(tokens: RaggedArray) -> pa.Array:
    return from_bytes(
        RaggedArray(tokens.values.astype(np.int32), tokens.offsets), pa.binary()
    )


def gather_token_ids(table: pa.Array, indices: np.ndarray | pa.Array) -> RaggedArray:
    """Return the token ids of the words at ``indices`` in a token id table."""
    selected = utf8_bytes(table.take(indices))
    return RaggedArray(selected.values.view(np.int32), selected.offsets >> 2)


def tokenize(
    slices: Slices, *encoders: WordEncoder
) -> Iterator[tuple[TokenizedWords, *tuple[RaggedArray, ...]]]:
    """Yield each slice's words, followed by its per-text token ids from each word encoder.

    Adjacent slices share a word dictionary. Encoders only receive the words that are not already
    cached from earlier dictionaries.
    """
    group = []
    group_bytes = 0
    cache = WordEncodingCache(*encoders)
    for texts in slices:
        group.append(TokenizedWords(texts))
        group_bytes += texts.nbytes
        if group_bytes >= _DICTIONARY_BYTES:
            yield from _tokenize_batch_group(group, cache)
            group, group_bytes = [], 0
    if group:
        yield from _tokenize_batch_group(group, cache)


def _tokenize_batch_group(
    group: list[TokenizedWords], cache: WordEncodingCache
) -> Iterator[tuple]:
    dict_array = pa.concat_arrays(
        [words.distinct for words in group]
    ).dictionary_encode()
    tables = cache.encode(dict_array.dictionary)
    ends = np.cumsum([len(words.distinct) for words in group])
    for words, shared_ids in zip(
        group, np.split(dict_array.indices.to_numpy(), ends[:-1]), strict=True
    ):
        indices = shared_ids[words.ids]
        yield words, *(
            gather_token_ids(table, indices).joined(words.offsets) for table in tables
        )
