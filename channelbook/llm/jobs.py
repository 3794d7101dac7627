"""Jobs that run each operator on a corpus directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for the
quality classifier, ``labels.parquet`` (doc_id, quality). For operators with large outputs, the job
returns digests for comparing runs, and ``exports`` provides the full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from channelbook.llm import bpe
from channelbook.llm.corpus import read_table
from channelbook.llm.exact_dedup import find_exact_duplicates
from channelbook.llm.fertility import (
    DEFAULT_THRESHOLDS,
    fit_thresholds,
    evaluate_quality,
)
from channelbook.llm.language_id import identify_languages, fit_profiles
from channelbook.llm.license_templates import TEMPLATES, read_templates
from channelbook.llm.licenses import scan_licenses
from channelbook.llm.packing import pack_documents, with_checksums
from channelbook.llm.passages import find_repeated_passages
from channelbook.llm.pii import BASE_FORMATS, find_personal_data
from channelbook.llm.quality_classifier import score_quality
from channelbook.llm.simhash import find_near_duplicates

QUALITY_THRESHOLD = 0.3


def quality_rules(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    trusted_dir: str | None = None,
) -> DataFrame:
    """Evaluate each document against length, repetition and tokeniser fertility rules.

    ``trusted_dir`` is an optional high-quality corpus used to fit thresholds for its languages.
    """
    thresholds = (
        fit_thresholds(read_table(spark, trusted_dir), tokenizer_dir)
        if trusted_dir
        else DEFAULT_THRESHOLDS
    )
    return evaluate_quality(read_table(spark, input_dir), tokenizer_dir, thresholds)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    is_held_out = _in_fold(0, folds=5)
    train_labels = read_table(spark, input_dir, "labels").filter(f"NOT {is_held_out}")
    scored_df = score_quality(read_table(spark, input_dir), train_labels)
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", prediction_expr
    )


def license_scan(
    spark: SparkSession, input_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Detect the licences in each document and report their most restrictive terms.

    ``template_dir`` contains extra licence texts grouped by terms, e.g. ``copyleft/GFDL-1.3.txt``.
    """
    custom_templates = read_templates(spark, template_dir) if template_dir else []
    return scan_licenses(read_table(spark, input_dir), [*TEMPLATES, *custom_templates])


def mixture_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token windows that each match the corpus's source mixture."""
    packed_df = pack_documents(
        read_table(spark, input_dir), bpe.load_word_vocabulary(tokenizer_dir)
    )
    return with_checksums(packed_df).drop("ids")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, input_dir)
    is_held_out = _in_fold(2, folds=4)
    predictions_df = identify_languages(
        docs, fit_profiles(docs.filter(f"NOT {is_held_out}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score", "margin"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the base-format spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_df = find_personal_data(read_table(spark, input_dir)).documents
    return pii_df.selectExpr("*", "filter(spans, s -> s.is_base) AS base").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in BASE_FORMATS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = bpe.load_word_vocabulary(tokenizer_dir)
    return bpe.encode_and_decode(read_table(spark, input_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    return find_exact_duplicates(read_table(spark, input_dir)).drop("row_key")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List passages of 50 or more words with an exact or near duplicate in an earlier document."""
    return find_repeated_passages(read_table(spark, input_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose SimHash of 3-word shingles differs in at most three bits."""
    clusters_df = find_near_duplicates(
        read_table(spark, input_dir), shingle_words=3, max_distance=3
    )
    fingerprint_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return clusters_df.selectExpr("doc_id", fingerprint_expr, "component_id", "kept")


def _in_fold(fold: int, folds: int) -> str:
    """Return a SQL predicate for fold membership by id checksum. Null ids are in every fold."""
    return f"coalesce(crc32(string(doc_id)) % {folds} = {fold}, true)"
