"""Reconciliation of the report against the ledger, the ad platform and earlier reports."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from channelbook.functions.dates import in_period, month_start, text_in_period
from channelbook.functions.labels import LABEL_BITS, label_bit, decode_label_mask
from channelbook.functions.numbers import ratio, sum_or_zero
from channelbook.functions.sql import array_of, case_when, literal
from channelbook.operators.facts import (
    filter_period,
    is_reportable_fact,
    is_in_legacy_period,
    is_in_period,
)
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.lookups import prepare_lookup
from channelbook.operators.report import IS_TOTAL, matches_lines, period_amounts
from channelbook.operators.spend import parse_ledger
from channelbook.settings.layout import LEDGER_LINES, LEDGER_PRODUCTS
from channelbook.settings.periods import Period
from channelbook.settings.verticals import PAID_SEARCH, Vertical


def reconcile_ledger(
    ledger: DataFrame, channel_map: DataFrame, period: Period
) -> DataFrame:
    """Aggregate parseable ledger costs by vertical and outcome (reported, or an exclusion reason).

    ``reported_cost`` exceeds ``entered_cost`` when an action maps to multiple reported types.
    """
    mapping_counts = aggregate(
        with_columns(
            channel_map, vertical=f"explode({array_of(LEDGER_PRODUCTS.values())})"
        ),
        ["vertical", "action_in_channels"],
        times_shown=f"count_if({matches_lines(LEDGER_LINES, 'channel_type')})",
    )
    exclusion_rules = {
        "bad_date": "entry_date IS NULL",
        "outside_period": f"NOT {in_period('entry_date', period)}",
        "unknown_product": "vertical IS NULL",
        "unmapped_action": "times_shown IS NULL",
        "unreported_type": "times_shown = 0",
    }
    outcome = case_when(
        ((condition, literal(reason)) for reason, condition in exclusion_rules.items()),
        "'reported'",
    )
    entries = parse_ledger(ledger).filter("cost IS NOT NULL")
    mapped = entries.join(
        prepare_lookup(mapping_counts), ["vertical", "action_in_channels"], "left"
    )
    return aggregate(
        with_columns(mapped, fate=outcome),
        ["vertical", "fate"],
        entries="count(*)",
        entered_cost="double(sum(cost))",
        reported_cost="IF(fate = 'reported', double(sum(cost * times_shown)), 0D)",
    )


def spend_by_action(
    ledger: DataFrame, channel_map: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the period's spend by vertical, action and channel type.

    ``mappings`` counts the channel map rows for the action and type: 0 for an unmapped action, but
    nonzero for one mapped to a null type. ``reported_cost`` is the amount included in the report.
    """
    entries = parse_ledger(ledger.filter(text_in_period("spend_date", period)))
    valid_entries = entries.dropna(subset=["entry_date", "vertical", "cost"])
    keys = ["vertical", "action_in_channels"]
    action_spend = aggregate(valid_entries, keys, entries="count(*)", cost="sum(cost)")
    mapping_counts = aggregate(
        channel_map, ["action_in_channels", "channel_type"], mappings="count(*)"
    )
    is_reported = f"{matches_lines(LEDGER_LINES, 'channel_type')} IS TRUE"
    return action_spend.join(
        prepare_lookup(mapping_counts), "action_in_channels", "left"
    ).selectExpr(
        *keys,
        "channel_type",
        "entries",
        "double(cost) AS cost",
        "coalesce(mappings, 0) AS mappings",
        f"{is_reported} AS is_reported",
        f"IF({is_reported}, double(cost * mappings), 0D) AS reported_cost",
    )


def filtered_out_sales(facts: DataFrame, verticals: Collection[Vertical]) -> DataFrame:
    """Aggregate sales excluded from reports by vertical, sales channel and status.

    ``misspelled`` flags sales excluded only because of letter case or leading or trailing spaces.
    """
    keys = ["vertical", "sales_channel", "status"]
    excluded = with_columns(
        facts.filter(f"NOT {is_reportable_fact(verticals)}"),
        misspelled=is_reportable_fact(verticals, loosely=True),
    )
    return aggregate(
        excluded,
        [*keys, "misspelled"],
        fact_rows="count(*)",
        orders="count(DISTINCT order_id)",
        units=sum_or_zero("units"),
    )


def compare_paid_units(
    facts: DataFrame, paid_orders: DataFrame, period: Period
) -> DataFrame:
    """Estimate paid-search units per vertical from both sample and overall average order size."""
    amounts = union_by_name(period_amounts(period, facts, None, paid_orders))

    def sum_for_line(column: str, line_condition: str = IS_TOTAL) -> str:
        return sum_or_zero(f"IF({line_condition}, {column}, NULL)")

    totals = aggregate(
        amounts,
        ["vertical"],
        paid_orders=sum_for_line("orders", f"channel = {literal(PAID_SEARCH)}"),
        sample_orders=sum_for_line("sample_orders"),
        sample_units=sum_for_line("sample_tickets"),
        total_orders=sum_for_line("orders"),
        total_units=sum_for_line("tickets"),
    )
    return with_columns(
        totals,
        units_from_sample=ratio("paid_orders * sample_units", "sample_orders"),
        units_from_total=ratio("paid_orders * total_units", "total_orders"),
    )


def guarantee_cost(hotel_facts: DataFrame) -> DataFrame:
    """Return monthly orders and discounts per guarantee label, with its share of all discounts."""
    is_guarantee = "startswith(label, 'guarantee_')"
    monthly_totals = aggregate(
        hotel_facts.filter("order_date IS NOT NULL"),
        [f"{month_start('order_date')} AS month_start", "label"],
        orders=f"count(DISTINCT IF({is_guarantee}, order_id, NULL))",
        units=sum_or_zero("units"),
        voucher_spend=sum_or_zero("discount"),
    )
    return with_columns(
        monthly_totals,
        voucher_spend="double(voucher_spend)",
        spend_share=ratio(
            "voucher_spend", f"sum(voucher_spend) {window_clause(['month_start'])}"
        ),
    ).filter(is_guarantee)


def channel_overlap(facts: DataFrame) -> DataFrame:
    """Count the orders shared by each pair of channels, along with each channel's total.

    Orders are pre-aggregated by channel bitmask. Pairs are then generated from at most a few
    thousand masks, so the cost of pairing does not grow with order volume.
    """
    channel_bits = f"{label_bit('label')} | IF(is_paid, {LABEL_BITS[PAID_SEARCH]}, 0)"
    orders = aggregate(
        facts.filter("order_id IS NOT NULL"),
        ["vertical", "order_id"],
        mask=f"bit_or({channel_bits})",
    )
    mask_counts = aggregate(orders, ["vertical", "mask"], orders="count(*)").coalesce(1)
    channel_expr = f"explode({decode_label_mask('mask')})"
    pairs = aggregate(
        with_columns(
            with_columns(mask_counts, channel_a=channel_expr), channel_b=channel_expr
        ),
        ["vertical", "channel_a", "channel_b"],
        shared_orders="sum(orders)",
    )
    channel_total = "max(IF(channel_a = channel_b, shared_orders, NULL))"
    return with_columns(
        pairs,
        orders_a=f"{channel_total} {window_clause(['vertical', 'channel_a'])}",
        orders_b=f"{channel_total} {window_clause(['vertical', 'channel_b'])}",
    ).filter("channel_a < channel_b")


def aggregate_conditional_measures(
    facts: DataFrame, keys: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Compute ``NAME_orders``, ``NAME_units`` and ``NAME_rows`` for each named condition.

    All conditions share one shuffle by order, instead of needing one per distinct count.
    """
    order_aggs, total_aggs = {}, {}
    for name in conditions:
        order_aggs[f"{name}_rows"] = f"count_if({name})"
        order_aggs[f"{name}_units"] = f"sum(IF({name}, units, NULL))"
        total_aggs[f"{name}_orders"] = f"count(IF({name}_rows > 0, order_id, NULL))"
        total_aggs[f"{name}_units"] = sum_or_zero(f"{name}_units")
        total_aggs[f"{name}_rows"] = f"sum({name}_rows)"
    orders = aggregate(
        with_columns(facts, **conditions), [*keys, "order_id"], **order_aggs
    )
    return aggregate(orders, keys, **total_aggs)


def compare_period_rules(
    facts: DataFrame, period: Period, verticals: Iterable[Vertical]
) -> DataFrame:
    """Compare each channel's orders and units under the whole-day and legacy date rules."""
    conditions = {
        "by_day": is_in_period(period),
        "legacy": is_in_legacy_period(period, verticals),
    }
    return aggregate_conditional_measures(
        facts, ["vertical", "label"], conditions
    ).selectExpr(
        "vertical",
        "label",
        "by_day_orders AS orders",
        "by_day_units AS units",
        "legacy_orders",
        "legacy_units",
    )


def late_row_restatement(facts: DataFrame) -> DataFrame:
    """Compare monthly channel measures at close (the next month's first day) with final values."""
    dated_facts = with_columns(
        facts.filter("order_date IS NOT NULL"), month_start=month_start("order_date")
    )
    conditions = {
        "timely": "export_date IS NULL OR export_date <= add_months(month_start, 1)",
        "final": "true",
    }
    keys = ["vertical", "label", "month_start"]
    return aggregate_conditional_measures(dated_facts, keys, conditions).selectExpr(
        *keys,
        "timely_orders AS orders_at_close",
        "timely_units AS units_at_close",
        "final_orders AS orders_final",
        "final_units AS units_final",
        "final_rows - timely_rows AS late_rows",
    )


def reconcile_campaigns(
    facts: DataFrame, campaign_orders: DataFrame, period: Period
) -> DataFrame:
    """Compare internal paid-search order counts with the ad platform's for each campaign."""
    campaign_keys = ["vertical", "utm_campaign"]
    internal_orders = (
        filter_period(facts, period)
        .filter("is_paid")
        .select(*campaign_keys, "order_id", "units")
    )
    platform_orders = campaign_orders.filter(in_period("report_date", period)).dropna(
        subset=campaign_keys
    )
    counts = aggregate(
        union_by_name(
            [internal_orders, platform_orders.select(*campaign_keys, "paid_orders")]
        ),
        campaign_keys,
        own_orders="count(DISTINCT order_id)",
        own_units=sum_or_zero("units"),
        platform_orders=sum_or_zero("paid_orders"),
    )
    return with_columns(counts, gap="platform_orders - own_orders")
