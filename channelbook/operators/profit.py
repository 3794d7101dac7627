"""Profitability metrics: order revenue and margin from finance entries versus acquisition cost.

Orders and entries are unioned and aggregated by order key in one shuffle, which avoids
many-to-many join fan-out when an order has multiple rows and entries.
"""

from pyspark.sql import DataFrame

from channelbook.functions.dates import in_period, month_start
from channelbook.functions.labels import label_bit, decode_label_mask
from channelbook.functions.numbers import fill_zero, ratio, sum_or_zero
from channelbook.functions.sql import literal
from channelbook.operators.customers import purchase_rank, decode_purchase_rank
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.lookups import apply_bloom_filter
from channelbook.operators.measures import VOUCHER_COST, mark_voucher_spend
from channelbook.operators.planning import LINE_KEYS
from channelbook.operators.report import IS_TOTAL, matches_lines, total_line_value
from channelbook.operators.spend import filter_spend_by_period
from channelbook.settings.layout import ORGANIC_LINE, SELLING_LINES, TOTAL
from channelbook.settings.periods import Period
from channelbook.settings.verticals import ORGANIC, PAID_SEARCH

ORDER_KEYS = ["vertical", "order_id"]
_COHORT_KEYS = ["cohort_month", "first_vertical", "first_label"]


def join_order_values(facts: DataFrame, order_values: DataFrame) -> DataFrame:
    """Return each order in ``facts`` with its label bitmask, entry count, revenue and margin.

    A Bloom filter prunes entries for other periods' orders before the shuffle.
    """
    order_rows = facts.filter("order_id IS NOT NULL")
    union_inputs = [
        order_rows.selectExpr(
            *ORDER_KEYS, "order_date", f"{label_bit('label')} AS label_bit"
        ),
        with_columns(
            apply_bloom_filter(order_values, order_rows, ORDER_KEYS), is_entry="true"
        ),
    ]
    return aggregate(
        union_by_name(union_inputs),
        ORDER_KEYS,
        order_date="min(order_date)",
        labels="bit_or(label_bit)",
        entries="count(is_entry)",
        revenue="sum(revenue)",
        margin="sum(margin)",
    ).filter("labels IS NOT NULL")


def orders_without_entries(orders: DataFrame) -> DataFrame:
    """Return orders from ``join_order_values`` that have no finance entries, with decoded labels."""
    unmatched = orders.filter("entries = 0")
    return unmatched.selectExpr(
        *ORDER_KEYS, "order_date", f"{decode_label_mask('labels')} AS labels"
    )


def channel_profit(report: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare revenue and margin with spend for each selling line and total line.

    An order's value is split equally across its labels and counted in full in the total. No orders
    are labeled as paid search, so its values are prorated from the total by order share.
    """
    value_columns = ("revenue", "margin")
    by_mask = aggregate(
        orders,
        ["vertical", "labels"],
        valued_orders="count_if(entries > 0)",
        **{name: f"sum({name})" for name in value_columns},
    )
    label_expr = (
        f"explode(array_append({decode_label_mask('labels')}, {literal(TOTAL)}))"
    )
    exploded = with_columns(
        with_columns(by_mask, label=label_expr),
        channel=f"IF(label = {literal(ORGANIC)}, {literal(ORGANIC_LINE)}, label)",
        parts=f"IF(label = {literal(TOTAL)}, 1, bit_count(labels))",
    )
    channel_values = aggregate(
        exploded,
        LINE_KEYS,
        valued_orders="sum(valued_orders)",
        **{name: f"double(sum({name} / parts))" for name in value_columns},
    )
    lines = report.filter(
        f"{matches_lines(SELLING_LINES)} OR {IS_TOTAL} AND orders IS NOT NULL"
    )
    is_paid = f"channel = {literal(PAID_SEARCH)}"
    enriched = with_columns(
        lines.join(channel_values, LINE_KEYS, "left"),
        valued_orders=f"IF({is_paid}, NULL, {fill_zero('valued_orders')})",
        **{
            name: fill_zero(f"IF({is_paid}, os * {total_line_value(name)}, {name})")
            for name in value_columns
        },
    )
    measures = (
        "bdg",
        "orders",
        "valued_orders",
        *value_columns,
        "margin - bdg AS net_margin",
    )
    return enriched.selectExpr(
        *LINE_KEYS, *measures, f"{ratio('revenue', 'bdg')} AS roas"
    )


def customer_payback(
    purchases: DataFrame, order_values: DataFrame, spend: DataFrame, period: Period
) -> DataFrame:
    """Compare monthly contribution with acquisition cost for each cohort in the period's months.

    An order's contribution is its margin minus voucher cost, attributed to the customer and month
    of its earliest row. A vertical's monthly ledger spend is split equally across its new customers.
    """
    period = Period.whole_months(period.start, period.end)
    first_purchase_exprs = decode_purchase_rank("first_rank")
    customer_months = with_columns(
        with_columns(
            _aggregate_customer_months(purchases, order_values),
            first_rank=f"min(rank) {window_clause(['mobile'])}",
        ),
        cohort_month=month_start(first_purchase_exprs.pop("first_date")),
        **first_purchase_exprs,
    )
    activity = aggregate(
        customer_months.filter(in_period("cohort_month", period)),
        [*_COHORT_KEYS, "int(months_between(month, cohort_month)) AS months_since"],
        active="count(*)",
        worth="sum(worth)",
    )
    cohorts = aggregate(
        activity,
        _COHORT_KEYS,
        customers="min_by(active, months_since)",
        worth="map_from_entries(collect_list(struct(months_since, worth)))",
    )
    costs = aggregate(
        filter_spend_by_period(spend, period),
        [f"{month_start('spend_date')} AS cohort_month", "vertical AS first_vertical"],
        cost="double(sum(cost))",
    )
    share = f"customers / sum(customers) {window_clause(_COHORT_KEYS[:2])}"
    cohort_costs = with_columns(
        cohorts.join(costs, _COHORT_KEYS[:2], "left"),
        cost=f"{fill_zero('cost')} * {share}",
    )
    cohort_age = (
        f"int(months_between({month_start(literal(period.end))}, cohort_month))"
    )
    cohort_months = with_columns(
        cohort_costs, months_since=f"explode(sequence(0, {cohort_age}))"
    )
    return with_columns(
        cohort_months, earned=fill_zero("try_element_at(worth, months_since)")
    ).selectExpr(
        *_COHORT_KEYS,
        "months_since",
        "customers",
        "cost AS acquisition_cost",
        "double(earned) AS contribution",
        f"double(sum(earned) {window_clause(_COHORT_KEYS, 'months_since')}) - cost AS balance",
    )


def _aggregate_customer_months(
    purchases: DataFrame, order_values: DataFrame
) -> DataFrame:
    """Return the first purchase ``rank`` and contribution (``worth``) per customer and month."""
    vouchers = aggregate(
        mark_voucher_spend(purchases.filter("order_id IS NOT NULL")),
        [*ORDER_KEYS, "label", "voucher_order", "voucher_amount"],
        owner="min(struct(order_date, mobile))",
        worth=f"-{VOUCHER_COST}",
    )
    orders = aggregate(
        union_by_name(
            [vouchers, order_values.selectExpr(*ORDER_KEYS, "margin AS worth")]
        ),
        ORDER_KEYS,
        owner="min(owner)",
        worth=sum_or_zero("worth"),
    )
    union_inputs = [
        orders.filter("owner IS NOT NULL").select("owner.*", "worth"),
        purchases.selectExpr(
            "order_date", "mobile", f"{purchase_rank('order_date')} AS rank"
        ),
    ]
    month_expr = f"{month_start('order_date')} AS month"
    return aggregate(
        union_by_name(union_inputs),
        ["mobile", month_expr],
        rank="min(rank)",
        worth="sum(worth)",
    )
