"""Locate corpus files, materialize intermediate tables, and filter or rewrite documents."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from channelbook.errors import InputError
from channelbook.llm.expressions import replace_spans
from channelbook.llm.texts import SLICE_BYTES
from channelbook.operators.frames import aggregate, with_columns_no_pushdown
from channelbook.operators.lookups import broadcast_if_small, estimated_bytes
from channelbook.sources.folders import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ROW_GROUP_BYTES = 128 * 2**20
_LEAST_TASK_BYTES = 2 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def table_path(corpus_dir: str, name: str = "documents") -> str:
    """Return the path of a Parquet table in the corpus directory."""
    return f"{str(corpus_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory.

    A single medium-sized file often has one row group, which only one task can read. Processing
    text costs far more than copying it, so such a file is first repartitioned into several files.
    """
    df = spark.read.parquet(table_path(input_dir, name))
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // _LEAST_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return materialize_table(df.repartition(num_partitions), name)
    return df


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file, because its contents are serialized with the tasks.
    """
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory or not Path(directory, name).is_file():
        raise InputError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to a folder that holds {name}"
        )
    return Path(directory, name)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few text slices for actions that run inside this context.

    A task holds several off-heap copies of each batch, and batches can reach 64 MB by default.
    """
    return _temporary_conf(spark, _BATCH_BYTES_CONF, str(2 * SLICE_BYTES))


def materialize_table(
    rows: DataFrame, label: str, path: str | None = None
) -> DataFrame:
    """Write ``rows`` to ``path`` or shared scratch storage and read them back.

    The result survives executor loss. Corpus-sized steps run back to back, so the table is
    compressed with zstd and its upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or f"{scratch_folder(spark, label)}/rows"
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": 32 * 2**20,
    }
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def row_key() -> Column:
    """Build a document join key that tolerates null or reused ids. Duplicate rows share a key."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("row_key")


def filter_documents(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter documents using ``flags_df``, which has a ``row_key`` and ``kept`` flag for each row.

    Duplicate rows are kept once. Only dropped or duplicated keys are joined, which avoids
    shuffling the texts as long as those keys are few enough to broadcast.
    """
    key_stats_df = aggregate(
        flags_df, ["row_key"], kept="bool_or(kept)", copies="count(*)"
    )
    exceptions_df = materialize_table(
        key_stats_df.filter("NOT kept OR copies > 1"), "exceptions"
    )
    keyed_df = docs_df.select(row_key(), struct("*").alias("document"))
    filtered_df = keyed_df.join(
        broadcast_if_small(exceptions_df), "row_key", "left_anti"
    )
    duplicate_keys_df = exceptions_df.filter("kept")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "row_key", "left_semi"
        )
        first_doc_expr = "min_by(document, to_json(document))"
        filtered_df = filtered_df.unionByName(
            aggregate(duplicates_df, ["row_key"], document=first_doc_expr)
        )
    return filtered_df.select("document.*")


def rewrite_texts(docs_df: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """Return all documents with their ``spans`` replaced by a SQL expression over ``span``.

    ``spans`` must have at most one row per ``row_key``. If there is an ``n_chars`` column, it is
    recomputed for changed texts.
    """
    keyed_df = docs_df.select(row_key(), struct("*").alias("document"))
    joined_df = keyed_df.join(
        broadcast_if_small(materialize_table(spans, "spans")), "row_key", "left"
    )
    rewrite_expr = replace_spans("document.text", "spans", replacement)
    rewritten_df = with_columns_no_pushdown(
        joined_df, new_text=f"IF(spans IS NULL, NULL, {rewrite_expr})"
    )
    document = col("document").withField("text", coalesce("new_text", "document.text"))
    if "n_chars" in docs_df.columns:
        length = coalesce(F.length("new_text"), "document.n_chars")
        document = document.withField("n_chars", length)
    return rewritten_df.select(document.alias("document")).select("document.*")
