"""Approximate aggregations using mergeable sketches, where exact results don't justify a shuffle."""

from pyspark.sql import DataFrame

from channelbook.functions.dates import format_year_month
from channelbook.functions.numbers import fill_zero
from channelbook.functions.sql import array_of, literal
from channelbook.functions.text import has_voucher
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.trends import ALL
from channelbook.settings.verticals import ORGANIC

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
REACH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep each code's count error below 0.05% of all rows with a discount code.
TRACKED_CODES = 5000
FREQUENT_SHARE = 0.0045


def build_reach_summaries(facts: DataFrame) -> DataFrame:
    """Build bounded-size HLL sketches per vertical, label and day, mergeable over any period."""
    return aggregate(
        facts.filter("order_date IS NOT NULL"),
        ["vertical", "label", "order_date"],
        fact_rows="count(*)",
        order_sketch=f"hll_sketch_agg(concat(vertical, ':', order_id), {REACH_PRECISION})",
        customer_sketch=f"hll_sketch_agg(mobile, {REACH_PRECISION})",
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate each label's distinct orders and customers, per month and overall."""
    period_summaries = with_columns(
        summaries, period=f"explode(array({format_year_month('order_date')}, '{ALL}'))"
    )
    return aggregate(
        period_summaries,
        ["label", "period"],
        fact_rows="sum(fact_rows)",
        orders=fill_zero("hll_sketch_estimate(hll_union_agg(order_sketch))"),
        customers=fill_zero("hll_sketch_estimate(hll_union_agg(customer_sketch))"),
    )


def discount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute discount count, maximum and quantiles, deduplicating ticket vouchers per order."""
    channel_keys = ["vertical", "label"]
    vouchers = facts.filter(f"discount > 0 AND label != {literal(ORGANIC)}")
    ticket_vouchers = vouchers.filter("ticket_row AND order_id IS NOT NULL")
    union_inputs = [
        vouchers.filter("NOT ticket_row").select(*channel_keys, "discount"),
        ticket_vouchers.select(*channel_keys, "order_id", "discount").distinct(),
    ]
    probabilities = array_of(QUANTILES.values())
    summary = aggregate(
        union_by_name(union_inputs),
        channel_keys,
        n_values="count(*)",
        max_discount="double(max(discount))",
        quantiles=f"percentile_approx(double(discount), {probabilities}, {QUANTILE_ACCURACY})",
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return summary.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)


def frequent_codes(facts: DataFrame) -> DataFrame:
    """Find codes used on roughly 0.5% or more of a vertical's voucher rows, in a single pass.

    Only one sketch per task and vertical is shuffled, regardless of the number of personal codes.
    The top-k limit is twice the number of codes that can reach ``FREQUENT_SHARE``.
    """
    top_k = int(2 / FREQUENT_SHARE)
    sketches = aggregate(
        facts.filter(has_voucher("discount_code")),
        ["vertical"],
        coded_rows="count(*)",
        leaders=f"approx_top_k(discount_code, {top_k}, {TRACKED_CODES})",
    )
    codes = sketches.selectExpr(
        "*", "inline(leaders) AS (discount_code, estimated_rows)"
    )
    frequent = codes.filter(f"estimated_rows >= {literal(FREQUENT_SHARE)} * coded_rows")
    return frequent.select("vertical", "discount_code", "coded_rows", "estimated_rows")
