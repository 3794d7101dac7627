"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are written to spill files and hash-partitioned into buckets. A bucket within the memory
budget is deduplicated with an open-addressing hash table that compares full texts, so collisions
never merge different texts. The remaining records of an oversized bucket are spilled again with a
new hash, recursively, until every bucket fits.

Hashing cannot split identical texts across buckets. To handle this skew, duplicates are combined
map-side before the first spill, and oversized buckets are first salted into sub-buckets that fit
and partially deduplicated there. Even a text that makes up a third of the corpus is therefore
never collected in a single task. Spill files are written to shared scratch storage.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from channelbook.errors import require_at_least
from channelbook.llm.arrays import RaggedArray
from channelbook.llm.corpus import filter_documents, row_key, materialize_table
from channelbook.llm.texts import from_bytes, is_space, slice_bounds, utf8_bytes
from channelbook.operators.frames import aggregate, with_columns
from channelbook.operators.lookups import broadcast_if_small

BUCKET_BYTES = 16 * 2**20

# Per-record memory overhead, excluding the text.
_RECORD_OVERHEAD_BYTES = 200
# Buckets with this many records or fewer are never split, so the recursion terminates even when
# a text exceeds the budget.
_MIN_BUCKET_RECORDS = 8
_BUCKETS_PER_TASK = 8
_RECORD_SCHEMA = "row_id long, doc_id long, leader long, copies long, content binary"


def find_exact_duplicates(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and null is
    treated as empty. Exactly one row per group is kept: the one with the smallest ``doc_id``,
    nulls last. Identical rows all count toward the group size, but only one of them is kept.
    """
    require_at_least(1, bucket_bytes=bucket_bytes)
    records_df = docs_df.select(
        monotonically_increasing_id().alias("row_id"),
        col("doc_id").cast("long"),
        lit(1).cast("long").alias("copies"),
        expr("binary(coalesce(string(text), '')) AS content"),
        row_key(),
    )
    schema = (
        f"{_RECORD_SCHEMA}, row_key struct<doc_id long, text_hash long>, digest binary"
    )
    combined_df = _spill(
        records_df.mapInArrow(partial(_combine_batches, bucket_bytes), schema), 0
    )

    level_dfs = [combined_df]
    for level in count(1):
        deduped_df, overflowed = _deduplicate_level(
            level_dfs[-1].filter("bytes > 0"), bucket_bytes
        )
        level_dfs.append(_spill(deduped_df, level))
        if not overflowed:
            break

    groups_df = _resolve_leaders(level_dfs[1:]).withColumnRenamed("row_id", "leader")
    return combined_df.join(groups_df, "leader").selectExpr(
        "doc_id",
        "head.doc_id AS keep_id",
        "head.copies AS group_size",
        "head.row_id = row_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_documents(docs_df, find_exact_duplicates(docs_df, bucket_bytes))


def find_first_occurrences(
    hashes: Sequence[int], contents: Sequence[bytes]
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``contents``, using linear probing."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), dtype=np.int64)
    for row, (hash_code, content) in enumerate(zip(hashes, contents, strict=True)):
        slot = hash_code & mask
        while (entry := slots[slot]) >= 0 and (
            hashes[entry] != hash_code or contents[entry] != content
        ):
            slot = (slot + 1) & mask
        if entry < 0:
            slots[slot] = entry = row
        first_indices[row] = entry
    return first_indices


def _spill(records: DataFrame, level: int) -> DataFrame:
    """Write records with their size and this level's hash, so planning never reads the texts."""
    size_expr = f"octet_length(content) + {_RECORD_OVERHEAD_BYTES}"
    return materialize_table(
        with_columns(records, bytes=size_expr, hash=f"xxhash64({level}, content)"),
        "spill",
    )


def _deduplicate_level(records: DataFrame, bucket_bytes: int) -> tuple[DataFrame, bool]:
    """Run one deduplication level and return its records and whether any bucket overflowed.

    Only leaders in oversized buckets keep their content for the next level.
    """
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 0
    min_buckets = 2 * total_bytes // bucket_bytes + 1  # Target half-full buckets.
    bucketed_df = with_columns(
        records,
        bucket=f"pmod(hash, {max(min_buckets, _BUCKETS_PER_TASK * num_partitions)})",
    )
    num_salts_expr = f"least(ceil(sum(bytes) / {bucket_bytes}), ceil(count(*) / {_MIN_BUCKET_RECORDS}))"
    oversized_df = materialize_table(
        aggregate(bucketed_df, ["bucket"], shares=num_salts_expr).filter("shares > 1"),
        "oversized",
    )
    salted_df = bucketed_df.join(
        broadcast_if_small(oversized_df), "bucket", "left"
    ).selectExpr(
        "bucket",
        "pmod(xxhash64(row_id, hash), shares) AS share",
        *("row_id", "doc_id", "copies", "content"),
    )
    return (
        salted_df.groupBy("bucket", "share").applyInArrow(
            _deduplicate_bucket, _RECORD_SCHEMA
        ),
        not oversized_df.isEmpty(),
    )


def _resolve_leaders(level_dfs: list[DataFrame]) -> DataFrame:
    """Map each ``row_id`` in the first of ``level_dfs`` to its canonical record, ``head``."""
    resolved_df = None
    for level_df in reversed(level_dfs):
        finalized_df = level_df.filter("row_id = leader AND bytes IS NULL")
        roots_df = finalized_df.selectExpr(
            "row_id", "struct(row_id, doc_id, copies) AS head"
        )
        leaders_df = (
            roots_df if resolved_df is None else roots_df.unionByName(resolved_df)
        ).toDF("leader", "head")
        resolved_df = (
            level_df.select("row_id", "leader")
            .join(leaders_df, "leader")
            .select("row_id", "head")
        )
    return resolved_df


def _combine_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["content"]).to_numpy()
        for row_slice in slice_bounds(sizes, limit // 2, len(batch)):
            records = batch[row_slice].sort_by(
                [("doc_id", "ascending"), ("row_id", "ascending")]
            )
            content = _collapse_whitespace(records["content"])
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in content]
            extra_cols = {
                "row_key": records["row_key"],
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(
                _combine_duplicates(records, content, is_final=False) | extra_cols
            )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    records = bucket.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
    is_whole_bucket = not records["share"][0].is_valid
    return pa.table(
        _combine_duplicates(records, records["content"], is_final=is_whole_bucket)
    )


def _combine_duplicates(
    records: pa.Table | pa.RecordBatch, content: pa.Array, is_final: bool
) -> dict:
    """Set ``leader`` to the first record with the same content and sum ``copies`` onto it."""
    contents = content.to_numpy(zero_copy_only=False)
    first_indices = find_first_occurrences(list(map(hash, contents)), contents)
    copies = np.zeros(len(first_indices), dtype=np.int64)
    np.add.at(copies, first_indices, records["copies"].to_numpy())
    is_resolved = (first_indices != np.arange(len(first_indices))) | is_final
    return {
        "row_id": records["row_id"],
        "doc_id": records["doc_id"],
        "leader": records["row_id"].take(first_indices),
        "copies": copies,
        "content": content.take(pa.array(first_indices, mask=is_resolved)),
    }


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    data = utf8_bytes(texts)
    space_mask = is_space(data.values)
    drop_mask = np.zeros(len(space_mask) + 1, dtype=bool)
    drop_mask[1:-1] = space_mask[1:] & space_mask[:-1]
    drop_mask[data.offsets] = False
    drop_indices = np.flatnonzero(drop_mask)
    values = np.delete(
        np.maximum(data.values, space_mask * np.uint8(0x20)), drop_indices
    )
    offsets = data.offsets - np.searchsorted(drop_indices, data.offsets)
    return from_bytes(RaggedArray(values, offsets), pa.binary())
