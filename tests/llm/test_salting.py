"""Tests for the salted join against an unsalted join."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from channelbook.llm.salting import join_salted
from tests.support import assert_same_rows, table

REQUESTS = "owner long, reader long"
SUPPLIES = "owner long, text string"


def test_matches_unsalted_join(spark):
    rows = [
        *((1, reader) for reader in range(50)),
        (2, 0),
        (2, 0),
        (3, 0),
        (None, 0),
        (1, None),
    ]
    skewed_df = table(spark, REQUESTS, rows)
    lookup_df = table(
        spark, SUPPLIES, [(1, "a"), (1, "b"), (2, None), (4, "d"), (None, "e")]
    )
    expected = skewed_df.join(lookup_df, "owner").collect()
    assert_same_rows(
        join_salted(skewed_df, lookup_df, ["owner"], share_rows=4), expected
    )
    assert join_salted(skewed_df.limit(0), lookup_df, ["owner"]).collect() == []


def test_distributes_skewed_key_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = table(session, REQUESTS, [(1, reader) for reader in range(3000)])
    joined_df = join_salted(
        skewed_df, table(session, SUPPLIES, [(1, "a")]), ["owner"], share_rows=30
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000
    assert max(partition_sizes.values()) < 1000
