"""A salted join that distributes the rows of hot keys across many tasks.

Adaptive query execution splits skewed partitions by shuffle bytes. That misses skew when a row of a
few bytes gains kilobytes of text in the join, so this join detects skew by row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from channelbook.llm.corpus import materialize_table
from channelbook.operators.frames import aggregate, with_columns
from channelbook.operators.lookups import broadcast_if_small

ROWS_PER_SALT = 2**12

# Rows per salt scale with the table to cap the number of hot keys and keep their lookup small.
_MAX_HOT_KEYS = 2**18


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    share_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join, salting hot keys in ``skewed_df`` and replicating ``lookup_df`` rows per salt.

    ``skewed_df`` is scanned three times and should be materialized. The salt is a hash of the row,
    so it is deterministic across task retries.
    """
    keys = list(keys)
    share_rows = max(share_rows, skewed_df.count() // _MAX_HOT_KEYS)
    salt_counts = aggregate(
        skewed_df, keys, shares=f"int(ceil(count(*) / {share_rows}))"
    )
    hot_keys = broadcast_if_small(
        materialize_table(salt_counts.filter("shares > 1"), "hot-keys")
    )
    salt = f"int(pmod(xxhash64({', '.join(skewed_df.columns)}), coalesce(shares, 1)))"
    salted_df = with_columns(skewed_df.join(hot_keys, keys, "left"), share=salt)
    all_salts = "explode(sequence(0, coalesce(shares, 1) - 1))"
    replicated_df = with_columns(
        lookup_df.join(hot_keys, keys, "left"), share=all_salts
    )
    return (
        salted_df.drop("shares")
        .join(replicated_df.drop("shares"), [*keys, "share"])
        .drop("share")
    )
