"""Helpers for joining a large table to a smaller one on potentially skewed keys.

The smaller side is broadcast only if its size is known to be under a limit. Otherwise the join
shuffles, and adaptive query execution splits skewed partitions, provided that both sides come
directly from a shuffle with no aggregate in between.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from channelbook.operators.frames import aggregate
from channelbook.sources.sinks import materialize

BROADCAST_LIMIT_BYTES = 8 * 2**20

# Each Bloom filter word is a row of two 8-byte integers, so the filter fits the broadcast limit.
_BLOOM_FILTER_WORDS = BROADCAST_LIMIT_BYTES // 16


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame read directly from files, if it fits the limit."""
    return broadcast(rows) if _is_broadcastable(rows) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a derived DataFrame as the smaller side of a join, broadcasting it if it fits.

    If its estimated size exceeds the limit, it is materialized first to get its actual size.
    """
    if _is_broadcastable(rows):
        return broadcast(rows)
    return broadcast_if_small(materialize(rows, "lookup"))


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in ``lookup``, without shuffling ``rows``.

    Use this to prefilter a large history before joining it to a small delivery. The lookup keys
    form a blocked Bloom filter of bounded size, with a false positive rate of about 0.2% at a
    million keys and 20% at ten million.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = aggregate(
        lookup, [f"{word_index} AS filter_word"], filter_bits=f"bit_or({bitmask})"
    )
    might_contain = expr(
        f"{word_index} = filter_word AND (~filter_bits & ({bitmask})) = 0"
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_with_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a stored table, using a broadcast or a Bloom filter to reduce shuffling."""
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys))
    return apply_bloom_filter(rows, lookup, keys).join(lookup, list(keys))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, derived from the source files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_broadcastable(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= BROADCAST_LIMIT_BYTES
