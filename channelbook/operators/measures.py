"""Compute exact orders, units and voucher spend from attributed facts in one large shuffle.

Two of the three measures are non-additive. An order counts once regardless of its row count, and
a voucher repeated across an order's ticket rows must be deduplicated. ``pre_aggregate_measures``
reduces the facts to additive rows, so every downstream aggregation is a plain sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from channelbook.functions.labels import label_bit, decode_label_mask
from channelbook.functions.numbers import fill_zero, sum_or_zero
from channelbook.functions.sql import literal
from channelbook.operators.frames import aggregate, with_columns, to_aliased_columns
from channelbook.settings.verticals import ORGANIC

# Voucher cost of a group of rows with the same ``voucher_order`` and ``voucher_amount``.
VOUCHER_COST = (
    "voucher_amount * CAST(IF(voucher_order IS NULL, count(*), 1) AS decimal(13))"
)

# Sums over pre-aggregated rows. Most have no spend, so the filter avoids wide decimal arithmetic.
MEASURE_AGGREGATES = {
    "orders": "sum(orders)",
    "units": sum_or_zero("units"),
    "voucher_spend": fill_zero(
        "sum(voucher_spend) FILTER (WHERE voucher_spend IS NOT NULL)"
    ),
}


def mark_voucher_spend(facts: DataFrame) -> DataFrame:
    """Add the columns used to count discounts as marketing spend. Organic discounts do not count.

    ``voucher_amount`` counts on every booking row. On ticket rows it counts once per label and
    ``voucher_order``, and is excluded if the order id is null.
    """
    is_spend = f"label != {literal(ORGANIC)} AND NOT (ticket_row AND order_id IS NULL)"
    return with_columns(
        facts,
        voucher_order=f"IF(ticket_row AND {is_spend}, order_id, NULL)",
        voucher_amount=f"IF({is_spend}, discount, NULL)",
    )


def pre_aggregate_measures(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate facts into rows that are additive within each group of keys and vertical.

    Two grouping sets over a single scan produce two row types:

    * One order row per order id contributes to ``orders`` and ``paid_orders``.
    * One sales row per label and voucher holds ``units``, ``paid_units`` and ``voucher_spend``.

    ``labels`` is a bitmask of the labels contributing to a row. Both sets are combined map-side
    and distributed by order id, so a dominant channel, customer or order does not cause skew.
    """
    keys = list(dict.fromkeys([*keys, "vertical"]))
    sales_keys = list(
        dict.fromkeys([*keys, "label", "voucher_order", "voucher_amount"])
    )
    columns = {name: col(name) for name in [*sales_keys, "order_id"]}
    grouping_sets = [
        [columns[name] for name in names] for names in (sales_keys, [*keys, "order_id"])
    ]

    def on_sales_rows(expression: str) -> str:
        return f"IF(grouping(order_id) = 1, {expression}, NULL)"

    rows = with_columns(mark_voucher_spend(facts), label_bit=label_bit("label"))
    return rows.groupingSets(grouping_sets, *columns.values()).agg(
        *to_aliased_columns(
            labels="bit_or(label_bit)",
            orders="int(order_id IS NOT NULL)",
            paid_orders="int(order_id IS NOT NULL AND bool_or(is_paid))",
            units=on_sales_rows("sum(units)"),
            paid_units=on_sales_rows("sum(IF(is_paid, units, NULL))"),
            voucher_spend=VOUCHER_COST,
        )
    )


def aggregate_measures(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``orders``, ``units`` and ``voucher_spend`` by the given keys."""
    return aggregate(pre_aggregate_measures(facts, keys), keys, **MEASURE_AGGREGATES)


def pre_aggregate_with_total(
    facts: DataFrame, keys: Sequence[str], total_label: str
) -> DataFrame:
    """Return partial aggregates to be summed by the keys, vertical and ``label``.

    Vertical totals appear under ``total_label``, so an order with rows in two channels counts
    once in each channel and once in the total.
    """
    by_mask = aggregate(
        pre_aggregate_measures(facts, keys),
        [*keys, "vertical", "labels"],
        **MEASURE_AGGREGATES,
        paid_orders="sum(paid_orders)",
        paid_units=sum_or_zero("paid_units"),
    )
    labels = f"array_append({decode_label_mask('labels')}, {literal(total_label)})"
    return by_mask.selectExpr("* EXCEPT (labels)", f"explode({labels}) AS label")
