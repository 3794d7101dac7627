"""Voucher code and tag analysis: usage, spend and code sharing between customers."""

from pyspark.sql import DataFrame

from channelbook.functions.dates import month_start
from channelbook.functions.numbers import ratio, sum_or_zero
from channelbook.functions.sql import literal, names_where
from channelbook.functions.text import has_voucher, tag_contains
from channelbook.operators.attribution import attribute_channels, channel_label
from channelbook.operators.code_sheet import tag_by_code_prefix
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    to_aliased_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.graph import connected_components
from channelbook.operators.lookups import prepare_lookup
from channelbook.operators.measures import (
    MEASURE_AGGREGATES,
    aggregate_measures,
    pre_aggregate_measures,
)
from channelbook.settings.verticals import ORGANIC, Vertical
from channelbook.sources.sinks import materialize

# Tag keywords matched by the attribution rules, in alphabetical order.
TAG_KEYWORDS = ("affiliate", "campaign", "cross", "guarantee", "journey", "loyalty")

# Codes used by more customers than this are treated as public, not as shared personal codes.
MAX_PERSONAL_USERS = 5


def voucher_spend_per_order(ticket_facts: DataFrame) -> DataFrame:
    """Aggregate tickets by order and label, counting each distinct discount (including 0) once.

    Deduplicating an order's discounts requires an extra shuffle. Full-price tickets skip it,
    because their duplicates add no spend.
    """
    order_keys = ["vertical", "order_id", "label"]
    tickets = ticket_facts.filter("order_id IS NOT NULL").selectExpr(
        *order_keys, "discount", "1L AS ticket_rows", "units"
    )
    sum_exprs = {"ticket_rows": "sum(ticket_rows)", "units": sum_or_zero("units")}
    discounts = aggregate(
        tickets.filter("discount != 0"), [*order_keys, "discount"], **sum_exprs
    )
    full_price = tickets.filter("discount IS NULL OR discount = 0")
    orders = aggregate(
        union_by_name([discounts, full_price]),
        order_keys,
        **sum_exprs,
        amounts="count_if(discount != 0) + int(bool_or(discount <=> 0))",
        voucher_spend=f"double({sum_or_zero('discount')})",
    )
    return with_columns(orders, disagrees="amounts > 1")


def code_catalog(facts: DataFrame, code_families: DataFrame) -> DataFrame:
    """Return usage statistics and the code sheet tag for every code in use, including null."""
    usage_exprs = {
        "ticket_rows": "count(*)",
        "orders": "count(DISTINCT order_id)",
        "first_date": "min(order_date)",
        "last_date": "max(order_date)",
    }
    codes = tag_by_code_prefix(
        aggregate(facts, ["discount_code"], **usage_exprs), code_families
    )
    return codes.selectExpr(
        "discount_code", "in_sheet IS NOT NULL AS in_sheet", "tag", *usage_exprs
    )


def recategorized_sales(
    facts: DataFrame, code_families: DataFrame, vertical: Vertical
) -> DataFrame:
    """Return monthly sales that changed channel when a later sheet row recategorized their code."""
    voucher_facts = facts.filter(
        f"{has_voucher('discount_code')} AND order_date IS NOT NULL"
    )
    recategorized = code_families.filter("category IS DISTINCT FROM first_category")
    labelled = with_columns(
        attribute_channels(
            tag_by_code_prefix(voucher_facts, recategorized).filter("in_sheet"),
            vertical,
        ),
        old_label=channel_label(vertical.rules, "lower(first_tag)"),
        month_start=month_start("order_date"),
    )
    changed_sales = aggregate_measures(
        labelled.filter("old_label != label"), ["month_start", "old_label", "label"]
    )
    return changed_sales.selectExpr(
        "month_start",
        "old_label",
        "label AS new_label",
        "orders",
        "units AS tickets",
        "double(voucher_spend) AS voucher_spend",
    )


def tag_conflicts(facts: DataFrame) -> DataFrame:
    """Return multi-keyword tags with their label per vertical and distinct channel count."""
    keyword_conditions = {
        keyword: tag_contains("tag", keyword) for keyword in TAG_KEYWORDS
    }
    tag_usage = aggregate(
        facts.filter("tag IS NOT NULL").selectExpr(
            "lower(tag) AS tag", "vertical", "label"
        ),
        ["tag", "vertical", "label"],
        fact_rows="count(*)",
    )
    channels = (
        f"collect_set(nullif(label, {literal(ORGANIC)})) {window_clause(['tag'])}"
    )
    return tag_usage.filter(
        " + ".join(f"int({condition})" for condition in keyword_conditions.values())
        + " > 1"
    ).selectExpr(
        "tag",
        "vertical",
        "label",
        f"array_join({names_where(keyword_conditions)}, ',') AS keywords",
        "fact_rows",
        f"bigint(size({channels})) AS labels",
    )


def top_codes(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` codes by spend for each vertical and label, with their spend share.

    The label's subtotal row is ranked ahead of its codes. Spark can then keep only each task's top
    rows before the shuffle, which avoids sending a channel's millions of codes to one partition.
    """
    channel_keys = ["vertical", "label"]
    code_keys = [*channel_keys, "discount_code"]
    voucher_facts = facts.filter(
        f"{has_voucher('discount_code')} AND label != {literal(ORGANIC)}"
    )
    totals = (
        pre_aggregate_measures(voucher_facts, code_keys)
        .groupingSets([code_keys, channel_keys], *code_keys)
        .agg(*to_aliased_columns(**MEASURE_AGGREGATES))
    )
    rank_window = window_clause(
        channel_keys, "discount_code IS NOT NULL, voucher_spend DESC, discount_code"
    )
    top_rows = with_columns(totals, place=f"row_number() {rank_window}").filter(
        f"place <= {top_n + 1:d}"
    )
    subtotal = f"max(IF(place = 1, voucher_spend, NULL)) {window_clause(channel_keys)}"
    return top_rows.selectExpr(
        *channel_keys,
        "place - 1 AS code_rank",
        "discount_code",
        "orders",
        "double(voucher_spend) AS voucher_spend",
        f"{ratio('voucher_spend', subtotal)} AS spend_share",
    ).filter("code_rank > 0")


def shared_code_users(facts: DataFrame) -> DataFrame:
    """Pair each ``mobile`` that used a shared personal code with that code's minimum ``mobile``.

    ``MAX_PERSONAL_USERS + 1`` users are enough to identify a public code, so each task emits at
    most that many per code. The result is exact and avoids skew from heavily used public codes.
    """
    users = facts.select("discount_code", "mobile").dropna().distinct()
    capped_users = with_columns(
        users, place=f"row_number() {window_clause(['discount_code'], 'mobile')}"
    ).filter(f"place <= {MAX_PERSONAL_USERS + 1}")
    code_window = window_clause(["discount_code"])
    users_with_counts = with_columns(
        capped_users,
        users=f"count(*) {code_window}",
        least_user=f"min(mobile) {code_window}",
    )
    return users_with_counts.filter(f"users BETWEEN 2 AND {MAX_PERSONAL_USERS}").select(
        "mobile", "least_user"
    )


def sharing_groups(facts: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared personal codes.

    Each group's ID is its minimum ``mobile``.
    """
    users = materialize(shared_code_users(facts), "shared-codes")
    components = connected_components(users.toDF("a", "b")).toDF("mobile", "component")
    code_counts = aggregate(users, ["mobile"], shared_codes="count(*)")
    members = materialize(code_counts.join(components, "mobile"), "group-members")
    groups = aggregate(
        members, ["component"], group_id="min(mobile)", group_size="count(*)"
    )
    return members.join(prepare_lookup(groups), "component").select(
        "mobile", "group_id", "group_size", "shared_codes"
    )
