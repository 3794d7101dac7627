"""Data quality checks on the ledger and order exports, for data owners to review before reporting."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from channelbook.functions.numbers import clean_amount_text, fill_zero
from channelbook.functions.sql import names_where
from channelbook.operators.facts import is_reportable_fact
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.lookups import prepare_lookup
from channelbook.operators.spend import parse_ledger
from channelbook.settings.verticals import Vertical

# Entries that match on all of these columns are likely duplicates from manual data entry.
LEDGER_ENTRY_COLUMNS = (
    "spend_date",
    "product",
    "action_in_channels",
    "cost_tt",
    "payee",
    "team",
)

_BLANK_COST = f"coalesce({clean_amount_text('cost_tt')}, '') = ''"
LEDGER_CHECKS = {
    "bad_date": "entry_date IS NULL",
    "blank_cost": _BLANK_COST,
    "bad_cost": f"cost IS NULL AND NOT {_BLANK_COST}",
    "unknown_product": "vertical IS NULL",
    "unmapped_action": "mappings IS NULL",
    "multiple_mappings": "mappings > 1",
    "double_entry": "is_original IS NULL",
}

_VALUE_CHECKS = {
    "no_order_id": "order_id IS NULL",
    "no_date": "order_date IS NULL",
    "bad_units": f"{fill_zero('units')} <= 0",
    "negative_discount": f"{fill_zero('discount')} < 0",
    "code_without_discount": f"discount_code IS NOT NULL AND {fill_zero('discount')} = 0",
    "discount_without_code": f"discount_code IS NULL AND {fill_zero('discount')} > 0",
}
ORDER_CHECK_NAMES = (*_VALUE_CHECKS, "filtered_out")


def find_ledger_problems(ledger: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return one row per ledger entry and failed check.

    First occurrences are joined back on the unique ``row_pos``, so a heavily duplicated entry
    cannot skew the join.
    """
    first_occurrences = aggregate(ledger, LEDGER_ENTRY_COLUMNS, row_pos="min(row_pos)")
    mapping_counts = aggregate(channel_map, ["action_in_channels"], mappings="count(*)")
    entries = ledger.join(
        prepare_lookup(mapping_counts), "action_in_channels", "left"
    ).join(
        first_occurrences.selectExpr("row_pos", "true AS is_original"),
        "row_pos",
        "left",
    )
    return parse_ledger(entries).selectExpr(
        "row_pos",
        f"explode({names_where(LEDGER_CHECKS)}) AS problem",
        "spend_date",
        "cost_tt",
    )


def flag_quality_issues(facts: DataFrame, verticals: Iterable[Vertical]) -> DataFrame:
    """Return rows of the unfiltered facts that fail any check, with a boolean column per check."""
    flagged = with_columns(
        facts, **_VALUE_CHECKS, filtered_out=f"NOT {is_reportable_fact(verticals)}"
    )
    return flagged.filter(" OR ".join(ORDER_CHECK_NAMES))


def count_findings(facts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count the rows read and the rows failing each check, per vertical."""
    union_inputs = [
        facts.selectExpr("vertical", "1 AS read"),
        flagged.select("vertical", *ORDER_CHECK_NAMES),
    ]
    count_exprs = {name: f"count_if({name})" for name in ORDER_CHECK_NAMES}
    return aggregate(
        union_by_name(union_inputs),
        ["vertical"],
        rows_read="count(read)",
        **count_exprs,
    )
