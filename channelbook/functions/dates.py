"""SQL expressions for dates and periods, all independent of the session time zone."""

from channelbook.functions.sql import literal
from channelbook.settings.periods import Period

# Common non-ISO date formats. The first two are ambiguous (day-first vs. month-first).
DATE_PATTERNS = (
    "d/M/yyyy",
    "M/d/yyyy",
    "d.M.yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)


def parse_iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date, returning null if it is invalid.

    A plain cast would also accept padding, one-digit months and the year 0.
    """
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS date), NULL)"


def parse_timestamp(text: str, pattern: str | None = None) -> str:
    """Parse a ``timestamp_ntz`` in ISO format or a Spark datetime ``pattern``; null if invalid."""
    if pattern is None:
        return f"try_cast({text} AS timestamp_ntz)"
    # Only Spark's file format parsers can apply a timestamp_ntz pattern and return null on failure.
    options = f"map('timestampNTZFormat', {literal(pattern)}, 'sep', '\\u0001')"
    return f"from_csv({text}, 'moment timestamp_ntz', {options}).moment"


def parse_date(text: str, pattern: str | None = None) -> str:
    """Parse a date in ISO format or a Spark datetime ``pattern``; null if invalid."""
    if pattern is None:
        return f"try_cast({text} AS date)"
    return f"date({parse_timestamp(text, pattern)})"


def in_period(day: str, period: Period) -> str:
    """Check whether a date falls within the period, inclusive."""
    return f"({day} >= {literal(period.start)} AND {day} <= {literal(period.end)})"


def text_in_period(text: str, period: Period) -> str:
    """Check whether a string sorts between the period's ISO dates, without parsing it."""
    return f"({text} >= '{period.start}' AND {text} <= '{period.end}')"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def format_year_month(day: str) -> str:
    """Format a date as YYYY-MM."""
    return f"substring_index(CAST({day} AS string), '-', 2)"


def date_range(start: str, end: str) -> str:
    """Return an array of dates from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    return (
        f"transform(sequence(0, datediff({end}, {start})), n -> date_add({start}, n))"
    )


def period_dates(period: Period) -> str:
    """Return an array of all dates in the period."""
    return date_range(literal(period.start), literal(period.end))
