"""Attribute order rows to marketing channels using each vertical's ordered rules."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.functions.numbers import has_discount
from channelbook.functions.sql import all_of, any_of, case_when, literal
from channelbook.functions.text import (
    code_starts_with,
    has_voucher,
    is_numeric_campaign,
    tag_contains,
)
from channelbook.operators.code_sheet import get_latest_per_prefix, tag_by_code_prefix
from channelbook.operators.facts import reportable_facts
from channelbook.settings.verticals import ORGANIC, AttributionRule, Vertical


def matches_rule(rule: AttributionRule, lowered_tag: str) -> str:
    """Build a SQL predicate for facts that match the rule. It never evaluates to null."""
    conditions = []
    if rule.tag_has is not None:
        conditions.append(tag_contains(lowered_tag, rule.tag_has))
    if rule.tag_lacks is not None:
        conditions.append(f"NOT {tag_contains(lowered_tag, rule.tag_lacks)}")
    if rule.code_starts is not None:
        conditions.append(code_starts_with("discount_code", rule.code_starts))
    for expected, predicate in (
        (rule.has_code, has_voucher("discount_code")),
        (rule.has_discount, has_discount("discount")),
        (rule.numeric_campaign, is_numeric_campaign("utm_campaign")),
    ):
        if expected is not None:
            conditions.append(predicate if expected else f"NOT {predicate}")
    return all_of(conditions)


def channel_label(rules: Iterable[AttributionRule], lowered_tag: str) -> str:
    """Build a SQL expression for the first matching rule's label, defaulting to organic."""
    branches = (
        (matches_rule(rule, lowered_tag), literal(rule.label)) for rule in rules
    )
    return case_when(branches, otherwise=literal(ORGANIC))


def attribute_channels(facts: DataFrame, vertical: Vertical) -> DataFrame:
    """Add each fact's channel as ``label``, and ``is_paid`` for the paid-search sample.

    The two are independent: an order that came through an ad can still use a voucher.
    """
    is_paid = any_of(matches_rule(rule, "lowered_tag") for rule in vertical.paid_sample)
    return facts.selectExpr("*", "lower(tag) AS lowered_tag").selectExpr(
        "* EXCEPT (lowered_tag)",
        f"{channel_label(vertical.rules, 'lowered_tag')} AS label",
        f"{is_paid} AS is_paid",
    )


def attribute_export(
    export: DataFrame,
    vertical: Vertical,
    code_sheet: DataFrame | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Filter, clean, tag and label a batch or streaming export without shuffling its rows.

    Args:
        code_sheet: The voucher code sheet, required if the vertical takes its tags from it.
        details: Optional fields to include in the output, such as ``mobile``.
    """
    facts = reportable_facts(export, vertical, details)
    if vertical.tags_from_sheet:
        if code_sheet is None:
            raise InputError(
                f"{vertical.name} takes its tags from the voucher code sheet"
            )
        tagged = tag_by_code_prefix(facts, get_latest_per_prefix(code_sheet))
        facts = tagged.selectExpr(*facts.columns)
    return attribute_channels(facts, vertical)
