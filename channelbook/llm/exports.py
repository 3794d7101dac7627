"""Jobs that export full operator outputs: cleaned documents, token ids and training windows.

They read the same corpus directory as the reports in ``jobs``. See each operator for how it
handles edge-case rows.
"""

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import InputError
from channelbook.llm.bpe import BYTE_BPE_FILE, encode
from channelbook.llm.corpus import read_table, resolve_vocabulary_path
from channelbook.llm.packing import assemble_sequences, pack_documents
from channelbook.llm.passages import PassageSettings, remove_repeated_passages
from channelbook.llm.pii import redact_personal_data
from channelbook.llm.vocabularies import read_vocabulary


def redacted_documents(
    spark: SparkSession, input_dir: str, seeds_dir: str | None = None
) -> DataFrame:
    """Return all documents with PII replaced by placeholders.

    ``seeds_dir`` contains ``seeds.parquet`` (value, kind), which lists known identifiers such as
    customer numbers. Their contexts are used to find other identifiers of the same kind.
    """
    seeds_df = read_table(spark, seeds_dir, "seeds") if seeds_dir else None
    return redact_personal_data(read_table(spark, input_dir), seeds_df)


def trimmed_documents(
    spark: SparkSession, input_dir: str, min_words: int = 50
) -> DataFrame:
    """Return all documents, removing passages duplicated from earlier documents."""
    return remove_repeated_passages(
        read_table(spark, input_dir), PassageSettings(min_words)
    )


def token_ids(
    spark: SparkSession,
    input_dir: str,
    vocabulary: str = BYTE_BPE_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token ids, encoded with the given vocabulary file."""
    tokenizer = read_vocabulary(resolve_vocabulary_path(vocabulary, tokenizer_dir))
    return encode(read_table(spark, input_dir), tokenizer)


def training_windows(
    spark: SparkSession,
    input_dir: str,
    window: int = 4096,
    mixture: str | None = None,
    end_token: str = "<|endoftext|>",
    vocabulary: str = BYTE_BPE_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the corpus into training-ready windows of token ids.

    ``mixture`` sets the source weights for every window, e.g. ``books=1,web=3``, and defaults to
    the corpus proportions. ``end_token`` is appended to each document and pads the last window.
    """
    tokenizer = read_vocabulary(resolve_vocabulary_path(vocabulary, tokenizer_dir))
    if end_token not in tokenizer.special:
        raise InputError(
            f"{end_token} is none of the special tokens {list(tokenizer.special)}"
        )
    end_id = tokenizer.special[end_token]
    weights = _parse_mixture_weights(mixture) if mixture else None
    packed_df = pack_documents(
        read_table(spark, input_dir), tokenizer, window, end_id, weights
    )
    return assemble_sequences(packed_df, window, pad_id=end_id)


def _parse_mixture_weights(mixture: str) -> dict[str, float]:
    try:
        entries = (entry.rsplit("=", 1) for entry in mixture.split(","))
        return {source.strip(): float(weight) for source, weight in entries}
    except ValueError:
        raise InputError(
            f"Write the mixture like books=1,web=3, not {mixture}"
        ) from None
