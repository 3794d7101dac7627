"""Document quality rules based on tokeniser fertility.

Public vocabularies are trained on natural prose, so tokenisation statistics indicate text quality.
Markup, all-caps text and encoded data yield few characters per token, broken encodings trigger byte
fallback, and spam has low token entropy. Typical values vary by script and language, so each has
its own thresholds. The rules run as a projection and need no shuffle.
"""

import base64
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from channelbook.errors import InputError, require_at_least
from channelbook.llm.arrays import RaggedArray, offsets_of, sequence_indices
from channelbook.llm.corpus import resolve_vocabulary_path
from channelbook.llm.text_statistics import BASE_COUNTS, compute_base_counts
from channelbook.llm.texts import (
    Slices,
    WordEncoder,
    to_struct_array,
    code_points,
    iter_text_slices,
    tokenize,
    transform_texts,
    utf8_bytes,
)
from channelbook.operators.frames import aggregate

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A mean over few tokens is noisy, so the allowed range of characters per token widens by a fixed
# fraction for each word that a text falls short of this count.
_STABLE_WORD_COUNT = 50
_TOLERANCE_PER_WORD = 0.005

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation pattern for the multilingual vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class QualityThresholds(NamedTuple):
    """Accepted ranges for a text's tokenisation metrics. Entropy is in bits."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback: float
    min_entropy: float = 3.5
    max_entropy: float = 13.0


# Thresholds keyed by (script, language). A language of None is the default for that script.
DEFAULT_THRESHOLDS: Mapping[tuple[str, str | None], QualityThresholds] = {
    ("Latin", "en"): QualityThresholds(1.8, 7.0, 0.05),
    ("Latin", "de"): QualityThresholds(1.8, 7.0, 0.05),
    ("Latin", "es"): QualityThresholds(1.7, 7.0, 0.05),
    ("Latin", "fr"): QualityThresholds(1.7, 7.0, 0.05),
    ("Latin", "vi"): QualityThresholds(1.2, 5.0, 0.5),
    ("Latin", None): QualityThresholds(1.5, 7.0, 0.2),
    ("Cyrillic", None): QualityThresholds(1.4, 7.0, 0.2),
    ("Greek", None): QualityThresholds(1.0, 6.0, 0.3),
    ("Arabic", None): QualityThresholds(0.9, 6.0, 0.4),
    ("Hebrew", None): QualityThresholds(0.9, 6.0, 0.4),
    ("Devanagari", None): QualityThresholds(0.6, 6.0, 0.5),
    ("Thai", None): QualityThresholds(0.6, 6.0, 0.5),
    ("Hangul", None): QualityThresholds(0.6, 4.0, 0.85),
    ("Hiragana", None): QualityThresholds(0.6, 4.0, 0.7),
    ("Katakana", None): QualityThresholds(0.6, 4.0, 0.7),
    ("Han", None): QualityThresholds(0.45, 3.0, 0.9),
}
# For scripts with poor vocabulary coverage, where only entropy is informative.
FALLBACK_THRESHOLDS = QualityThresholds(0.25, 7.0, 1.0, min_entropy=2.5)
OTHER_SCRIPT = "Other"
MAX_FITTED_BANDS = 500

_METRIC_TYPES = {
    **dict.fromkeys(BASE_COUNTS, "long"),
    "script": "string",
    "n_tokens": "long",
    "chars_per_token": "double",
    "byte_fallback_share": "double",
    "token_entropy": "double",
}


def evaluate_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    bands: Mapping[tuple[str, str | None], QualityThresholds] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each document's counts, fertility metrics, ``kept`` flag and rejection ``reason``.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in repeated
    8-word windows. All other texts must meet the thresholds for their dominant script and ``lang``,
    if that column exists. ``chars_per_token`` counts letters and digits, since symbols add tokens
    but no content, and uses the vocabulary that yields fewer tokens; its range is up to 15% wider
    for texts under 50 words. Byte fallback and entropy use the SentencePiece vocabulary.

    Returns one row per input row, including duplicates and null ids. Null or blank texts get zero
    metrics and fail. A null or unlisted language uses its script's thresholds. Ties between scripts
    go to the one listed first in ``bands``. A text without letters has no script and is rejected.
    """
    metrics = _metrics_column(tokenizer_dir, bands).alias("measures")
    metrics_df = docs.select("doc_id", _language_column(docs).alias("lang"), metrics)
    reason = _rejection_reason(col("measures"), col("lang"), bands)
    return metrics_df.select(
        "doc_id",
        *(f"measures.{name}" for name in BASE_COUNTS),
        _base_rejection_reason(col("measures")).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *(f"measures.{name}" for name in _METRIC_TYPES if name not in BASE_COUNTS),
    )


def drop_low_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    bands: Mapping[tuple[str, str | None], QualityThresholds] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return docs.filter(
        _rejection_reason(
            _metrics_column(tokenizer_dir, bands), _language_column(docs), bands
        ).isNull()
    )


def fit_thresholds(
    trusted_docs: DataFrame,
    tokenizer_dir: str | None = None,
    tail: float = 0.005,
    margin: float = 0.1,
    min_documents: int = 200,
) -> dict[tuple[str, str | None], QualityThresholds]:
    """Fit thresholds on a corpus of high-quality documents and merge them over the defaults.

    Each threshold is the quantile that excludes ``tail`` of the documents for a script and language,
    widened by the fraction ``margin``. All documents that pass the base rules are used, including
    duplicates. Metrics are rounded outwards to two decimals to keep each language's histogram small
    regardless of corpus size. Rows with a null language and languages with fewer than
    ``min_documents`` passing documents are ignored. An empty table returns the defaults.

    Raises:
        InputError: More than ``MAX_FITTED_BANDS`` (script, language) pairs qualify.
    """
    require_at_least(1, min_documents=min_documents)
    if not (0 <= tail < 0.5 and 0 <= margin < 1):
        raise InputError(
            "tail must be from 0 to under 0.5, and margin from 0 to under 1"
        )

    def lower_bound(name: str) -> str:
        return f"percentile(floor(100 * {name}), {tail}) * {(1 - margin) / 100}"

    def upper_bound(name: str) -> str:
        return f"percentile(floor(100 * {name}) + 1, {1 - tail}) * {(1 + margin) / 100}"

    metrics = _metrics_column(tokenizer_dir, DEFAULT_THRESHOLDS).alias("measures")
    metrics_df = trusted_docs.select(
        _language_column(trusted_docs).alias("lang"), metrics
    )
    valid_df = metrics_df.filter(
        _base_rejection_reason(col("measures")).isNull()
    ).select("lang", "measures.*")
    thresholds_df = aggregate(
        valid_df.dropna(subset=["script", "lang"]),
        ["script", "lang"],
        documents="count(*)",
        min_chars_per_token=lower_bound("chars_per_token"),
        max_chars_per_token=upper_bound("chars_per_token"),
        max_byte_fallback=upper_bound("byte_fallback_share"),
        min_entropy=lower_bound("token_entropy"),
        max_entropy=upper_bound("token_entropy"),
    )
    fitted = thresholds_df.filter(col("documents") >= min_documents).take(
        MAX_FITTED_BANDS + 1
    )
    if len(fitted) > MAX_FITTED_BANDS:
        raise InputError(
            f"Over {MAX_FITTED_BANDS} languages qualify; raise min_documents"
        )
    return {
        **DEFAULT_THRESHOLDS,
        **{
            (script, lang): QualityThresholds(*bounds)
            for script, lang, _, *bounds in fitted
        },
    }


def _language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _base_rejection_reason(metrics: Column) -> Column:
    word_count = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    return when(word_count < MIN_WORDS, "too_short").when(is_repetitive, "repetitive")


def _rejection_reason(
    metrics: Column, lang: Column, bands: Mapping[tuple, QualityThresholds]
) -> Column:
    """Return the name of the first rule that a text fails, or null if it passes all of them."""

    def to_struct(bounds: QualityThresholds) -> Column:
        fields = (
            f"double({value}) AS {name}" for name, value in bounds._asdict().items()
        )
        return expr(f"struct({', '.join(fields)})")

    script, case_expr = metrics["script"], F
    for (name, language), bounds in sorted(
        bands.items(), key=lambda item: item[0][1] is None
    ):
        condition = (
            (script == name) & (lang == language) if language else script == name
        )
        case_expr = case_expr.when(condition, to_struct(bounds))
    thresholds = case_expr.otherwise(to_struct(FALLBACK_THRESHOLDS))
    chars_per_token = metrics["chars_per_token"]
    entropy = metrics["token_entropy"]
    tolerance = 1 + _TOLERANCE_PER_WORD * greatest(
        _STABLE_WORD_COUNT - metrics["n_words"], lit(0)
    )
    return (
        _base_rejection_reason(metrics)
        .when(script.isNull(), "no_letters")
        .when(
            metrics["byte_fallback_share"] > thresholds["max_byte_fallback"],
            "byte_fallback",
        )
        .when(
            chars_per_token < thresholds["min_chars_per_token"] / tolerance,
            "short_tokens",
        )
        .when(
            chars_per_token > thresholds["max_chars_per_token"] * tolerance,
            "long_tokens",
        )
        .when(entropy < thresholds["min_entropy"], "low_entropy")
        .when(entropy > thresholds["max_entropy"], "high_entropy")
    )


def _metrics_column(
    tokenizer_dir: str | None, bands: Mapping[tuple, QualityThresholds]
) -> Column:
    scripts = list(
        dict.fromkeys(script for script, _ in bands if script != OTHER_SCRIPT)
    )
    transform = partial(
        _compute_metrics,
        resolve_vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir).read_bytes(),
        resolve_vocabulary_path(MULTILINGUAL_FILE, tokenizer_dir).read_bytes(),
        pa.array([None, None, *scripts, OTHER_SCRIPT], pa.string()),
        _build_script_lookup(scripts),
    )
    return transform_texts(transform, ", ".join(map(" ".join, _METRIC_TYPES.items())))


def _build_script_lookup(scripts: list[str]) -> np.ndarray:
    """Map code points to class ids: 1 for digits and marks, a script index from 2 for letters."""
    unicode_chars = "".join(map(chr, range(0x40000)))
    class_ids = np.zeros(len(unicode_chars), dtype=np.uint8)
    char_classes = {1: r"\p{N}\p{M}", len(scripts) + 2: r"\p{L}"}
    char_classes |= {
        index: rf"\p{{L}}&&\p{{{name}}}" for index, name in enumerate(scripts, start=2)
    }
    for class_id, pattern in char_classes.items():
        for match in regex.finditer(f"(?V1)[{pattern}]+", unicode_chars):
            class_ids[match.start() : match.end()] = class_id
    return class_ids


def _compute_metrics(
    piece_model: bytes,
    rank_file: bytes,
    scripts: pa.Array,
    numbers: np.ndarray,
    slices: Slices,
) -> Slices:
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    is_fallback = np.array(processor.is_byte(list(range(len(processor)))))

    def encode_sentencepiece(words: pa.Array) -> RaggedArray:
        batches = (
            chunk.to_numpy(zero_copy_only=False)
            for chunk in iter_text_slices(words, 2**16)
        )
        encoded = (processor.encode(batch.tolist(), num_threads=1) for batch in batches)
        return RaggedArray.concat(list(map(RaggedArray.from_lists, encoded)))

    for words, tokens, byte_bpe_tokens in tokenize(
        slices, encode_sentencepiece, _build_byte_encoder(rank_file)
    ):
        counts = compute_base_counts(words)
        min_token_counts = np.minimum(tokens.lengths, byte_bpe_tokens.lengths)
        fallback_counts = RaggedArray(is_fallback[tokens.values], tokens.offsets).sums()
        script, char_counts = _detect_dominant_scripts(words.texts, scripts, numbers)
        fertility_metrics = {
            "script": script,
            "n_tokens": tokens.lengths,
            "chars_per_token": char_counts / np.maximum(min_token_counts, 1),
            "byte_fallback_share": fallback_counts / np.maximum(tokens.lengths, 1),
            "token_entropy": tokens.entropies(),
        }
        yield to_struct_array(counts | fertility_metrics)


def _build_byte_encoder(rank_file: bytes) -> WordEncoder:
    """Build an encoder that tokenises space-prefixed words in one call, then splits by byte offset."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    token_sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(words: pa.Array) -> RaggedArray:
        word_bytes = utf8_bytes(pc.binary_join_element_wise("", words, " "))
        tokens = encoding.encode_to_numpy(word_bytes.values.tobytes().decode())
        return RaggedArray(
            tokens, np.searchsorted(offsets_of(token_sizes[tokens]), word_bytes.offsets)
        )

    return encode


def _detect_dominant_scripts(
    texts: pa.Array, scripts: pa.Array, numbers: np.ndarray
) -> tuple:
    """Return each text's most frequent script and its count of letters and digits."""
    points = code_points(texts)
    bin_indices = sequence_indices(points.lengths) * len(scripts) + numbers.take(
        points.values, mode="clip"
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * len(scripts)).reshape(
        len(texts), -1
    )
    letter_counts = counts * np.asarray(scripts.is_valid())
    return scripts.take(letter_counts.argmax(axis=1)), counts[:, 1:].sum(axis=1)
