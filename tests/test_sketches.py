"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from channelbook.operators.sketches import frequent_codes
from channelbook.plans import channels, vouchers
from channelbook.plans.attribution_sql import LABELLED, with_spend
from channelbook.plans.loading_sql import FACTS
from tests.support import run_sql


@pytest.fixture(params=["larger_dir", "messy_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_channel_reach_is_within_error_bounds(spark, input_dir):
    sql = f"""SELECT label, period, count(*), count(DISTINCT vertical || ' ' || order_id),
            count(DISTINCT mobile)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM ({LABELLED}))
        WHERE order_date IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(run_sql(sql, input_dir).fetchall())
    estimated = index_by_key(channels.approx_channel_reach(spark, input_dir).collect())
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_discount_quantiles_are_within_rank_tolerance(spark, input_dir):
    sql = f"""SELECT vertical, label, list(spend::DOUBLE ORDER BY spend)
        FROM ({with_spend(LABELLED, "label")}) WHERE spend > 0 GROUP BY 1, 2"""
    exact = index_by_key(run_sql(sql, input_dir).fetchall())
    estimated = index_by_key(
        vouchers.approx_discount_quantiles(spark, input_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, max_value, *quantiles = estimated[key]
        assert (count, max_value) == (len(values), values[-1])
        rank_tolerance = 0.002 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_frequent_codes_are_within_error_bounds(spark, input_dir):
    sql = f"""SELECT vertical, discount_code, sum(count(*)) OVER (PARTITION BY vertical), count(*)
        FROM ({FACTS}) WHERE discount_code IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(run_sql(sql, input_dir).fetchall())
    estimated = index_by_key(vouchers.approx_frequent_codes(spark, input_dir).collect())
    assert {
        key for key, (total, count) in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for key, (total, count) in estimated.items():
        assert total == exact[key][0]
        assert exact[key][1] >= 0.004 * total
        assert abs(count - exact[key][1]) <= 0.001 * total


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = """CASE WHEN id % 1000 < 333 THEN 'public' WHEN id % 1000 < 338 THEN 'just enough'
        WHEN id % 10000 > 9960 THEN 'too rare' ELSE string(id) END AS discount_code"""
    facts_df = spark.range(0, 500_000, 1, 7).selectExpr("'bus' AS vertical", code_expr)
    estimated = {
        row.discount_code: row.estimated_rows
        for row in frequent_codes(facts_df).collect()
    }
    assert estimated == pytest.approx({"public": 166_500, "just enough": 2500}, abs=500)
