"""Transformations from sales rows to daily time series.

Rows are always aggregated by day first. Each series then has at most one row per calendar day
regardless of data skew, so it is safe to process in a window or collect into an array.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from channelbook.functions.dates import date_range
from channelbook.functions.numbers import sum_or_zero
from channelbook.functions.sql import all_of, case_when, literal
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.settings.periods import WEEK
from channelbook.settings.verticals import Vertical

MARKET_KEYS = ("vertical", "market_id")

# STL decomposition needs at least two full weekly cycles.
MIN_DATES = 2 * WEEK

_MISSING_DAYS = "datediff(last_date, first_date) + 1 - n_dates"
_STATUS = case_when(
    [(f"n_dates < {MIN_DATES}", "'short'"), (f"{_MISSING_DAYS} > 0", "'gaps'")],
    otherwise="'ok'",
)


def daily_sales(facts_df: DataFrame) -> DataFrame:
    """Aggregate units, row counts and distinct orders by vertical and day."""
    return aggregate(
        facts_df.filter("order_date IS NOT NULL"),
        ["vertical", "order_date"],
        units=sum_or_zero("units"),
        fact_rows="count(*)",
        orders="count(DISTINCT order_id)",
    )


def has_keys(keys: Sequence[str] = MARKET_KEYS) -> str:
    """Check whether the series keys and ``sale_date`` are all non-null."""
    return all_of(f"{key} IS NOT NULL" for key in [*keys, "sale_date"])


def is_current_history(verticals: Iterable[Vertical]) -> str:
    """Check whether a sale is on or after its vertical's ``history_start``, if one is set."""
    return all_of(
        f"vertical != {literal(vertical.name)} OR sale_date >= {literal(vertical.history_start)}"
        for vertical in verticals
        if vertical.history_start
    )


def sum_by_day(sales_df: DataFrame, keys: Sequence[str] = MARKET_KEYS) -> DataFrame:
    """Aggregate to one row per series and ``sale_date``, with total units as ``y``."""
    return aggregate(
        sales_df, [*keys, "sale_date"], y=sum_or_zero("units"), source_rows="count(*)"
    )


def build_daily_series(
    sales_df: DataFrame,
    verticals: Iterable[Vertical] = (),
    keys: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Sum sales by day from each vertical's history start, dropping rows with null keys."""
    return sum_by_day(
        sales_df.filter(all_of([has_keys(keys), is_current_history(verticals)])), keys
    )


def build_vertical_series(
    sales_df: DataFrame, verticals: Iterable[Vertical] = (), fill: bool = False
) -> DataFrame:
    """Sum daily sales across each vertical's markets, zero-filling gaps if ``fill`` is set.

    Rows that are unusable for forecasting are grouped under a null date, so a vertical with no
    usable rows is still reported as too short.
    """
    usable_date = f"IF({is_current_history(verticals)}, sale_date, NULL)"
    masked_df = with_columns(
        sales_df.filter("vertical IS NOT NULL"), sale_date=usable_date
    )
    daily_df = sum_by_day(masked_df, ["vertical"])
    return (
        union_by_name(
            [fill_gaps(daily_df, ["vertical"]), daily_df.filter("sale_date IS NULL")]
        )
        if fill
        else daily_df
    )


def infer_frequency(
    series_df: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return each series' date range, interval in days (null if irregular) and forecast status."""
    intervals_df = with_columns(
        series_df,
        step=f"datediff(sale_date, lag(sale_date) {window_clause(keys, 'sale_date')})",
    )
    stats_df = aggregate(
        intervals_df,
        keys,
        n_dates="count(*)",
        first_date="min(sale_date)",
        last_date="max(sale_date)",
        step_days="IF(min(step) = max(step), min(step), NULL)",
    )
    return with_columns(stats_df, missing_days=_MISSING_DAYS, status=_STATUS)


def fill_gaps(
    series_df: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    first_day: str = "sale_date",
    last_day: str = "sale_date",
) -> DataFrame:
    """Fill missing dates in each series with zero sales and flag them as ``filled``.

    Args:
        first_day: SQL expression for the series start date, if earlier than its first sale.
        last_day: SQL expression for the series end date, if later than its last sale.
    """
    date_window = window_clause(keys, "sale_date")
    ranges_df = with_columns(
        series_df,
        since=f"IF(lag(sale_date) {date_window} IS NULL, {first_day}, sale_date)",
        until=f"coalesce(date_sub(lead(sale_date) {date_window}, 1), {last_day})",
    )
    daily_df = with_columns(ranges_df, day=f"explode({date_range('since', 'until')})")
    return daily_df.selectExpr(
        *keys,
        "day AS sale_date",
        "IF(day = sale_date, y, 0D) AS y",
        "day != sale_date AS filled",
    )


def pack_series(
    series_df: DataFrame, keys: Sequence[str] = MARKET_KEYS, extra: Sequence[str] = ()
) -> DataFrame:
    """Collect each series into one row with a date-sorted ``days`` array.

    Each element is a struct of ``sale_date``, ``y`` and the ``extra`` columns. ``status`` is
    ``short`` or ``gaps`` for a series that cannot be forecast, and ``ok`` otherwise.
    """
    day_struct = (
        f"IF(sale_date IS NULL, NULL, struct({', '.join(['sale_date', 'y', *extra])}))"
    )
    return _add_series_metadata(
        aggregate(series_df, keys, days=f"sort_array(collect_list({day_struct}))"), keys
    )


def merge_packed_series(
    new_df: DataFrame, existing_df: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Merge matching ``existing_df`` series into those in ``new_df``, summing sales by date."""
    history_df = existing_df.selectExpr(*keys, "map_from_entries(days) AS known")
    merged_map = "map_zip_with(map_from_entries(days), known, (day, a, b) -> coalesce(a + b, a, b))"
    merged_days = f"transform(map_entries({merged_map}), day -> struct(day.key AS sale_date, day.value AS y))"
    joined_df = new_df.join(history_df, list(keys), "left")
    return _add_series_metadata(
        with_columns(joined_df, days=f"coalesce(sort_array({merged_days}), days)"), keys
    )


def _add_series_metadata(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats_df = packed_df.selectExpr(
        *keys,
        "days",
        "bigint(size(days)) AS n_dates",
        "try_element_at(days, 1).sale_date AS first_date",
        "try_element_at(days, -1).sale_date AS last_date",
    )
    return with_columns(stats_df, status=_STATUS)
