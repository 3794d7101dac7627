"""Transform each vertical's order export into the fact schema shared by all verticals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.functions.dates import in_period, parse_iso_date, text_in_period
from channelbook.functions.numbers import fill_zero, nan_as_null, scale_currency
from channelbook.functions.sql import all_of, case_when, literal, is_in
from channelbook.functions.text import (
    is_present,
    missing_as_null,
    normalize_code,
    normalize_phone,
    text_prefix,
)
from channelbook.settings.periods import Period
from channelbook.settings.verticals import Vertical
from channelbook.sources.readers import quote_identifier
from channelbook.sources.schemas import order_fields

MONEY = "decimal(24, 2)"
_DATE_LENGTH = len("YYYY-MM-DD")


def conform_columns(
    export: DataFrame, vertical: Vertical, details: Sequence[str] = ()
) -> DataFrame:
    """Rename an export's columns to their canonical names, filling missing fields with null."""
    return export.selectExpr(
        *(
            (
                f"{quote_identifier(vertical.columns[field])} AS {field}"
                if field in vertical.columns
                else f"CAST(NULL AS {data_type}) AS {field}"
            )
            for field, data_type in order_fields(vertical, details).items()
        )
    )


def is_reportable_in_vertical(vertical: Vertical, loosely: bool = False) -> str:
    """Build a SQL predicate for conformed rows that are completed consumer sales.

    Args:
        loosely: Ignore case and surrounding spaces in storefronts and the required status.
    """

    def matches_any(column: str, values: Sequence[str]) -> str:
        if loosely:
            return is_in(f"lower(trim({column}))", map(str.lower, values))
        return is_in(column, values)

    conditions = []
    if vertical.storefronts:
        conditions.append(matches_any("sales_channel", vertical.storefronts))
    if vertical.required_status is not None:
        conditions.append(matches_any("status", [vertical.required_status]))
    if vertical.rejected_status is not None:
        conditions.append(
            f"status IS DISTINCT FROM {literal(vertical.rejected_status)}"
        )
    if vertical.requires_order_id:
        conditions.append(is_present("order_id"))
    return all_of(conditions)


def is_reportable_fact(verticals: Iterable[Vertical], loosely: bool = False) -> str:
    """Build a non-nullable SQL predicate for facts that pass their vertical's report filters."""
    vertical_filters = case_when(
        (
            f"vertical = {literal(vertical.name)}",
            is_reportable_in_vertical(vertical, loosely),
        )
        for vertical in verticals
    )
    return f"coalesce({vertical_filters}, false)"


def clean_rows(
    rows: DataFrame, vertical: Vertical, details: Sequence[str] = ()
) -> DataFrame:
    """Convert conformed rows to facts, normalizing missing values, currency and unit counts."""
    discount = scale_currency("discount", vertical.money_factor)
    if vertical.missing_discount_is_zero:
        discount = fill_zero(discount)
    seats = f"1 + {fill_zero(nan_as_null('empty_seat_fraction'))}"

    columns = {
        "vertical": literal(vertical.name),
        "order_id": missing_as_null("order_id"),
        **_time_columns(vertical),
        "sales_channel": missing_as_null("sales_channel"),
        "status": missing_as_null("status"),
        "tag": missing_as_null("tag"),
        "discount_code": normalize_code(missing_as_null("discount_code")),
        "utm_campaign": missing_as_null("utm_campaign"),
        "discount": f"CAST({discount} AS {MONEY})",
        "units": f"double({seats if vertical.ticket_rows else 'units'})",
        "ticket_row": literal(vertical.ticket_rows),
    }
    columns |= {field: field for field in details if field not in columns}
    if "mobile" in details:
        columns["mobile"] = normalize_phone(missing_as_null("mobile"))
    return rows.selectExpr(
        *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def _time_columns(vertical: Vertical) -> dict[str, str]:
    if vertical.time_as_text:
        return {
            "order_date": parse_iso_date(text_prefix("order_time", _DATE_LENGTH)),
            "order_time": "CAST(NULL AS timestamp_ntz)",
            "order_time_text": "order_time",
        }
    return {
        "order_date": "date(order_time)",
        "order_time": "order_time",
        "order_time_text": "CAST(NULL AS string)",
    }


def all_facts(
    export: DataFrame, vertical: Vertical, details: Sequence[str] = ()
) -> DataFrame:
    """Return one fact per export row, without filtering."""
    return clean_rows(conform_columns(export, vertical, details), vertical, details)


def reportable_facts(
    export: DataFrame, vertical: Vertical, details: Sequence[str] = ()
) -> DataFrame:
    """Return the facts used in reports, filtering before cleaning to allow predicate pushdown."""
    rows = conform_columns(export, vertical, details).filter(
        is_reportable_in_vertical(vertical)
    )
    return clean_rows(rows, vertical, details)


def keep_fulfilled(facts: DataFrame) -> DataFrame:
    """Filter to hotel rows with a confirmed stay."""
    return facts.filter("fulfilled")


def is_in_period(period: Period, date_mode: str = "day") -> str:
    """Build a SQL predicate for facts within the period.

    Args:
        date_mode: ``day`` keeps whole days and is used by all current reports. The other modes
            are for legacy reports: ``instant`` ends at 00:00 on the last day, ``text`` compares
            dates as strings, and ``off`` keeps every row.
    """
    if date_mode == "day":
        # Compare string timestamps as strings for predicate pushdown; parse only those in range.
        end_exclusive = period.widened(after=1).end
        is_typed = "order_time_text IS NULL"
        return all_of(
            [
                f"{is_typed} OR order_time_text >= '{period.start}' AND order_time_text < '{end_exclusive}'",
                f"IF({is_typed}, {in_period('order_date', period)}, order_date IS NOT NULL)",
            ]
        )
    if date_mode == "instant":
        start_ts, end_ts = (
            f"TIMESTAMP_NTZ '{day}'" for day in (period.start, period.end)
        )
        return f"(order_time >= {start_ts} AND order_time <= {end_ts})"
    if date_mode == "text":
        time_text = "coalesce(order_time_text, string(order_time))"
        return text_in_period(text_prefix(time_text, _DATE_LENGTH), period)
    if date_mode == "off":
        return "true"
    raise InputError(
        f"Unknown date mode {date_mode!r}; choose day, instant, text or off"
    )


def is_in_legacy_period(period: Period, verticals: Iterable[Vertical]) -> str:
    """Build a SQL predicate for facts within the period under their vertical's legacy date mode."""
    return case_when(
        (
            f"vertical = {literal(vertical.name)}",
            is_in_period(period, vertical.legacy_date_mode),
        )
        for vertical in verticals
    )


def filter_period(facts: DataFrame, period: Period) -> DataFrame:
    """Filter to facts whose order date is within the period."""
    return facts.filter(is_in_period(period))
