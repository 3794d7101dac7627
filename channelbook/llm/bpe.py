"""Byte-pair encoding and decoding of documents.

A vocabulary pre-tokenizes texts into words, and its merge table encodes them speculatively and
verifies the result. Both are serialized with the tasks. Encoding and decoding are projections, so
neither triggers a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from channelbook.llm.arrays import RaggedArray, offsets_of
from channelbook.llm.corpus import resolve_vocabulary_path
from channelbook.llm.texts import (
    SLICE_BYTES,
    SLICE_ROWS,
    Slices,
    to_struct_array,
    slice_bounds,
    transform_texts,
)
from channelbook.llm.vocabularies import Vocabulary, read_vocabulary

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercasing vocabulary that jobs use by default for encoding and packing."""
    return read_vocabulary(resolve_vocabulary_path(WORD_BPE_FILE, tokenizer_dir))


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lossless byte-level vocabulary."""
    return read_vocabulary(resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, matching the ``tokenizers`` library.

    No special tokens are added, and there is no truncation or padding. Special tokens already in
    the text map to their ids. Each input row produces one output row, including duplicates and
    rows with a null id. Null or blank text produces no ids.
    """

    def transform(slices: Slices) -> Slices:
        for tokens in vocabulary.encode_slices(slices):
            yield tokens.to_arrow()

    return docs_df.select(
        "doc_id", transform_texts(transform, "array<int>").alias("ids")
    )


def decode(ids_col: str, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode a column of token ids, skipping null and unknown ids. A null array decodes to ``''``.

    The default output matches the ``tokenizers`` library. A byte vocabulary returns the original
    text, with U+FFFD for incomplete characters. A word vocabulary returns the raw token strings
    joined by spaces; with ``readable``, it returns normalized, space-separated words that
    re-encode to the same ids.
    """
    decoder = vocabulary.speller(readable)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in slice_bounds(lengths, SLICE_BYTES, SLICE_ROWS):
                values = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield decoder(RaggedArray(values, offsets_of(lengths[row_slice])))

    return make_valid_utf8(arrow_udf(decode_batches, "binary")(ids_col).cast("string"))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column with the result of ``decode``.

    Fusing both steps uses one Python worker per task instead of two.
    """

    def transform(slices: Slices) -> Slices:
        decoder = vocabulary.speller(readable=False)
        for tokens in vocabulary.encode_slices(slices):
            yield to_struct_array(
                {"ids": tokens.to_arrow(), "decoded": decoder(tokens).cast(pa.string())}
            )

    round_trip_col = transform_texts(transform, "ids array<int>, decoded string").alias(
        "both"
    )
    return docs_df.select("doc_id", round_trip_col).select("doc_id", "both.*")
