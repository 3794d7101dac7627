"""Preprocess raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return only the columns of the ``documents`` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from channelbook.llm.bpe import load_word_vocabulary
from channelbook.llm.corpus import DOCUMENT_COLUMNS
from channelbook.llm.exact_dedup import drop_exact_duplicates
from channelbook.llm.fertility import drop_low_quality
from channelbook.llm.packing import pack_documents, with_checksums
from channelbook.llm.pii import redact_personal_data
from channelbook.llm.simhash import drop_near_duplicates
from channelbook.llm.stages import count_rows_by_stage, run_stages
from channelbook.session import start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ID (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group.

    Texts with no words form a single group.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and leaving null text as null."""
    return redact_personal_data(docs.select(*DOCUMENT_COLUMNS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into segments that fill fixed-size training windows.

    Null text produces only the end-of-text token ID.
    """
    return with_checksums(pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii", redact),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing and reloading each stage's output.

    Rerunning with the same documents and ``output`` resumes after the last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help="folder for a table per stage")
    arguments = parser.parse_args()
    session = start_session()
    run(session, arguments.input, arguments.output)
    count_rows_by_stage(
        session, list(dict(STAGES)), arguments.input, arguments.output
    ).show()
