"""Detect bursts of voucher redemptions, which can indicate a leaked code."""

from pyspark.sql import DataFrame

from channelbook.functions.numbers import sum_or_zero
from channelbook.operators.frames import aggregate, with_columns, window_clause

MAX_GAP_MINUTES = 10
MAX_GAP = f"INTERVAL {MAX_GAP_MINUTES} MINUTES"
IS_BURST = "orders >= 3"


def get_redemptions(facts: DataFrame) -> DataFrame:
    """Return redemptions with a non-null discount code, order id and order time."""
    required_columns = ["discount_code", "order_id", "order_time"]
    return facts.select(*required_columns, "discount").dropna(subset=required_columns)


def find_runs(rows: DataFrame) -> DataFrame:
    """Sessionize each code's redemptions into maximal runs with gaps of at most ``MAX_GAP``.

    Time is bucketed into slots of length ``MAX_GAP``, so rows in a slot always share a run. Rows
    are pre-aggregated by slot, so even a hot code's window scales with time slots rather than
    bookings. An order counts once per run: only where it has no previous slot in that run.
    """
    minutes = "bigint(CAST(order_time - TIMESTAMP_NTZ '0001-01-01' AS INTERVAL MINUTE))"
    order_slots = aggregate(
        rows,
        ["discount_code", "order_id", f"{minutes} DIV {MAX_GAP_MINUTES} AS slot"],
        first_at="min(order_time)",
        last_at="max(order_time)",
        spend="sum(discount)",
    )
    time_bounds = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
    slots = aggregate(
        with_columns(
            order_slots,
            previous_slot=f"lag(slot) {window_clause(['discount_code', 'order_id'], 'slot')}",
        ),
        ["discount_code", "slot", "previous_slot"],
        **time_bounds,
        orders="count(*)",
        spend="sum(spend)",
    )
    order_by = "first_at, previous_slot"
    preceding = window_clause(
        ["discount_code"],
        f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    run_starts = with_columns(
        slots, start=f"IF(first_at <= max(last_at) {preceding} + {MAX_GAP}, NULL, slot)"
    )
    runs = aggregate(
        with_columns(
            run_starts, run=f"max(start) {window_clause(['discount_code'], order_by)}"
        ),
        ["discount_code", "run"],
        **time_bounds,
        orders="sum(IF(previous_slot >= run, 0, orders))",
        voucher_spend=f"double({sum_or_zero('spend')})",
    )
    return runs.drop("run")
