"""Near-duplicate detection by SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so exact duplicates add no further work. Each fingerprint gets
Golay bucket keys, and any two within the Hamming distance threshold share at least one. Candidate
pairs in each bucket are verified by Hamming distance, and the resulting edges are grouped into
connected components. No match is missed: hot keys are split losslessly, never truncated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from channelbook.errors import InputError, require_at_least
from channelbook.llm.arrays import (
    offsets_of,
    sequence_indices,
    concat_ranges,
    run_starts,
)
from channelbook.llm.corpus import filter_documents, row_key, materialize_table
from channelbook.llm.golay import MAX_DISTANCE, GolayKeys
from channelbook.llm.texts import TokenizedWords, map_texts, xxh64
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.graph import connected_components, find_component_roots
from channelbook.operators.lookups import broadcast_if_small

HASH_SEED = 42

_KEYED_SCHEMA = "key long, fingerprint long"


def simhash(shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half of the word shingles, including repeats,
    after ASCII lowercasing. A text with fewer than ``shingle_words`` words is a single shingle; a
    null or blank text gives 0.
    """
    require_at_least(1, shingle_words=shingle_words)
    return map_texts(partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the connected component, and that document is kept. Null ids sort
    last, so a component's id is null only if all its ids are. Duplicate rows get the same result.
    Null and blank texts have fingerprint 0 and are linked like any other. ``bucket_rows`` limits
    the fingerprints compared per bucket and does not affect the result.
    """
    fingerprinted = docs.select(row_key(), simhash(shingle_words).alias("fingerprint"))
    fingerprinted = materialize_table(fingerprinted, "fingerprints")
    first_row = "min(struct(row_key.doc_id IS NULL AS unnamed, row_key))"
    deduplicated = materialize_table(
        aggregate(fingerprinted, ["fingerprint"], first=first_row),
        "distinct-fingerprints",
    )
    edges = link_similar_fingerprints(
        deduplicated.select("fingerprint"), max_distance, bucket_rows
    )
    members = connected_components(edges).toDF("fingerprint", "component")
    members = materialize_table(members.join(deduplicated, "fingerprint"), "members")
    representatives = materialize_table(
        aggregate(members, ["component"], head="min(first)"), "heads"
    )
    assignments = members.join(broadcast_if_small(representatives), "component").select(
        "fingerprint", "head"
    )
    resolved = deduplicated.join(assignments, "fingerprint", "left")
    resolved = resolved.selectExpr(
        "fingerprint", "coalesce(head, first).row_key AS head"
    )
    return fingerprinted.join(
        broadcast_if_small(materialize_table(resolved, "components")), "fingerprint"
    ).selectExpr(
        "row_key.doc_id AS doc_id",
        "fingerprint",
        "head.doc_id AS component_id",
        "row_key = head AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per component of ``find_near_duplicates``, preserving all columns."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    They form the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InputError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    require_at_least(2**MAX_DISTANCE, bucket_rows=bucket_rows)
    keyed = fingerprints.mapInArrow(
        partial(_add_bucket_keys, GolayKeys()), _KEYED_SCHEMA
    )
    buckets = (
        _split_hot_keys(keyed, bucket_rows)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(
        partial(_link_sorted_batches, max_distance), "a long, b long"
    ).distinct()


def _split_hot_keys(keyed: DataFrame, bucket_rows: int) -> DataFrame:
    """Split each key with more than ``bucket_rows`` fingerprints into subkeys.

    The bits that vary within a bucket are assigned round-robin to four masks. Two fingerprints
    within ``MAX_DISTANCE`` agree on at least one mask, so they still share a key. Each iteration
    fixes a quarter of the varying bits.
    """
    num_masks, finalized = MAX_DISTANCE + 1, []
    bit_positions = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    mask_bits = f"filter({bit_positions}, (bit, place) -> place % {num_masks} = part)"
    mask = f"aggregate({mask_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    masks = f"transform(sequence(0, {num_masks - 1}), part -> {mask}) AS masks"
    while True:
        varying_bits = "bit_or(fingerprint) ^ bit_and(fingerprint)"
        bucket_stats = aggregate(
            keyed, ["key"], members="count(*)", varying=varying_bits
        )
        hot_keys = materialize_table(
            bucket_stats.filter(f"members > {bucket_rows}").selectExpr("key", masks),
            "crowds",
        )
        if hot_keys.isEmpty():
            return union_by_name([*finalized, keyed])
        hot_keys = broadcast_if_small(hot_keys)
        finalized.append(keyed.join(hot_keys, "key", "left_anti"))
        exploded = with_columns(keyed.join(hot_keys, "key"), mask="explode(masks)")
        subkey = "xxhash64(key, mask, fingerprint & mask) AS key"
        keyed = materialize_table(exploded.selectExpr(subkey, "fingerprint"), "divided")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedWords(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices = sequence_indices(shingle_counts)
    widths = np.minimum(words.counts, shingle_words)[doc_indices]
    shingle_tokens = words.strings.take(
        concat_ranges(concat_ranges(words.offsets[:-1], shingle_counts), widths)
    )
    shingles = pa.LargeListArray.from_arrays(offsets_of(widths), shingle_tokens)
    hashes = xxh64(pc.binary_join(shingles, " "), HASH_SEED).astype("<u8")

    # Deriving bit counts from byte histograms takes eight passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _add_bucket_keys(
    golay: GolayKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _link_sorted_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by key, buffering the last bucket until it is complete."""
    buffered = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.split(rows, run_starts(rows[0])[-1:], axis=1)
        yield _link_buckets(*complete, max_distance)
    yield _link_buckets(*buffered, max_distance)


def _link_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return at most one edge per row, to the smallest connected fingerprint in its bucket."""
    roots = np.arange(len(keys))
    unsigned = fingerprints.view(np.uint64)
    candidates = np.flatnonzero(keys[1:] == keys[:-1])
    offset = 1
    while len(candidates):
        matches = candidates[
            np.bitwise_count(unsigned[candidates] ^ unsigned[candidates + offset])
            <= max_distance
        ]
        edges = np.stack([roots[matches], roots[matches + offset]])
        if (edges[0] != edges[1]).any():
            roots = find_component_roots(edges, len(keys))[roots]
        offset += 1
        candidates = candidates[candidates + offset < len(keys)]
        candidates = candidates[keys[candidates] == keys[candidates + offset]]
    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    has_edge = component_min[roots] != fingerprints
    return pa.record_batch(
        {"a": fingerprints[has_edge], "b": component_min[roots[has_edge]]}
    )
