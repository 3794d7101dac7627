"""Parse the manually maintained ledger into typed spend with a vertical and a channel type."""

from pyspark.sql import DataFrame

from channelbook.functions.dates import parse_iso_date, text_in_period
from channelbook.functions.numbers import parse_amount, scale_currency
from channelbook.functions.sql import lookup
from channelbook.operators.frames import with_columns, with_columns_no_pushdown
from channelbook.operators.lookups import prepare_lookup
from channelbook.settings.layout import LEDGER_MONEY_FACTOR, LEDGER_PRODUCTS
from channelbook.settings.periods import Period


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """Add ``entry_date``, ``vertical`` and ``cost``, each null if its raw value is invalid."""
    return with_columns_no_pushdown(
        with_columns(ledger, vertical=lookup("product", LEDGER_PRODUCTS)),
        entry_date=parse_iso_date("spend_date"),
        cost=scale_currency(parse_amount("cost_tt"), LEDGER_MONEY_FACTOR),
    )


def get_unparseable_entries(ledger: DataFrame) -> DataFrame:
    """Return the entries rejected because their date or cost cannot be parsed."""
    flagged = parse_ledger(ledger).selectExpr(
        *ledger.columns, "entry_date IS NULL AS bad_date", "cost IS NULL AS bad_cost"
    )
    return flagged.filter("bad_date OR bad_cost")


def map_spend_channels(entries: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Join parsed entries that have a vertical and a cost to the channel map by action.

    Entries with an unmapped action are dropped, and an action mapped twice is counted twice.
    """
    valid_entries = entries.filter("vertical IS NOT NULL AND cost IS NOT NULL")
    return valid_entries.join(
        prepare_lookup(channel_map), "action_in_channels"
    ).selectExpr(
        "row_pos",
        "spend_date AS date_text",
        "entry_date AS spend_date",
        "vertical",
        "action_in_channels",
        "channel_type",
        "cost",
    )


def clean_spend(ledger: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return mapped spend for entries with a valid date, a parseable cost and a known product."""
    return map_spend_channels(
        parse_ledger(ledger).filter("entry_date IS NOT NULL"), channel_map
    )


def filter_spend_by_period(spend: DataFrame, period: Period) -> DataFrame:
    """Filter spend to a period, comparing raw date strings to allow predicate pushdown."""
    return spend.filter(text_in_period("date_text", period))


def legacy_spend(
    ledger: DataFrame, channel_map: DataFrame, period: Period
) -> DataFrame:
    """Return a period's spend under the legacy report rules, which did not validate dates."""
    return filter_spend_by_period(
        map_spend_channels(parse_ledger(ledger), channel_map), period
    )
