"""Test that stored tables stay consistent across repeated, out-of-order and interrupted loads."""

import random
from datetime import datetime

import pytest

from channelbook.errors import InputError
from channelbook.operators import merge as merges
from channelbook.operators.frames import aggregate
from channelbook.plans import loading, reports
from channelbook.plans.attribution_sql import LABELLED
from channelbook.plans.reports_sql import MONTHLY_REPORTS
from channelbook.settings.periods import Period
from channelbook.settings.verticals import VERTICALS
from channelbook.sources.stored import VersionedTable
from tests.shop_data import make_export_row, generate_messy_tables, write_inputs
from tests.support import (
    SimulatedInterruption,
    assert_matches_sql,
    assert_same_rows,
    day,
    physical_plan,
    stopping,
    table,
)


def deliver(input_dir, date_predicate):
    tables = generate_messy_tables()
    for vertical in VERTICALS.values():
        rows = tables[vertical.table]
        tables[vertical.table] = [
            row for row in rows if date_predicate(row["export_date"])
        ]
    return write_inputs(input_dir, **tables)


def write_bookings(input_dir, *orders):
    """Write bus bookings to an input directory from (order ID, order month, export date) tuples."""
    rows = [
        make_export_row(
            "bus",
            order_id=order_id,
            order_time=datetime(2023, month, 5),
            units=1,
            export_date=export_date and day(export_date),
        )
        for order_id, month, export_date in orders
    ]
    return write_inputs(input_dir, bus_bookings=rows)


def test_partitions_are_replaced_preserved_or_cleared(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    target.replace_partitions(
        table(spark, "p string, n int", [("a", 1), ("b", 1), ("c", 1)]), "p"
    )
    target.replace_partitions(
        table(spark, "p string, n int", [("a", 2)]), "p", ["b"], batch=2
    )

    reopened = VersionedTable(spark, tmp_path)
    assert_same_rows(reopened.read(), [("a", 2), ("c", 1)])
    assert reopened.read(["b"]).isEmpty()
    assert reopened.has_batch(2)
    assert reopened.unused_folders() == []
    reopened.replace(reopened.read())
    assert len(reopened.unused_folders()) == 2


def test_vacuum_removes_only_superseded_versions_from_same_run(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(1))
    target = VersionedTable(spark, tmp_path, vacuum=True)
    for row_count in (2, 3, 4):
        target.replace(spark.range(row_count))
    assert sorted(path.name[:9] for path in tmp_path.glob("v*")) == [
        "v00000001",
        "v00000004",
    ]
    assert VersionedTable(spark, tmp_path).read().count() == 4


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    second_writer = VersionedTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, messy_dir, tmp_path
):
    def assign_batch(export_date):
        return random.Random(str(export_date)).randrange(3)

    batch_dirs = [
        deliver(tmp_path / f"in{n}", lambda dt, n=n: assign_batch(dt) == n)
        for n in range(3)
    ]
    output_dir = tmp_path / "out"
    loading.upsert_order_exports(spark, batch_dirs[2], output_dir)
    with stopping(), pytest.raises(SimulatedInterruption):
        loading.upsert_order_exports(spark, batch_dirs[0], output_dir)
    for n in (0, 2, 1, 0):
        merged_df = loading.upsert_order_exports(spark, batch_dirs[n], output_dir)

    fact_rows = (
        loading.load_order_exports(spark, messy_dir)
        .select(*merged_df.columns)
        .collect()
    )
    latest_dates = {}
    for row in sorted(fact_rows, key=lambda row: str(row.export_date or "")):
        latest_dates[row.vertical, row.order_id] = row.export_date
    expected = [
        row
        for row in fact_rows
        if row.order_id is None
        or row.export_date == latest_dates[row.vertical, row.order_id]
    ]
    assert len(expected) < len(fact_rows)
    assert_same_rows(merged_df, expected)


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path):
    def upsert_batch(name, *orders):
        rows = [
            make_export_row("bus", order_id=order_id, export_date=day(dt))
            for order_id, dt in orders
        ]
        input_dir = write_inputs(tmp_path / name, bus_bookings=rows)
        return loading.upsert_order_exports(spark, input_dir, tmp_path)

    upsert_batch(
        "a",
        ("1", "2023-05-09"),
        ("2", "2023-06-09"),
        ("3", "2023-06-09"),
        ("4", "2023-07-09"),
    )
    merged_df = upsert_batch("b", ("2", "2023-08-09"), ("4", "2023-08-09"))

    export_months_df = merged_df.selectExpr("order_id", "month(export_date)")
    assert_same_rows(export_months_df, [("1", 5), ("2", 8), ("3", 6), ("4", 8)])
    rewritten = sorted(
        path.name for path in tmp_path.glob("current_orders/v00000002-*/part=*")
    )
    assert rewritten == ["part=2023-06", "part=2023-08"]


def test_daily_sales_refresh_deduplicates_repeated_and_overlapping_loads(
    spark, messy_dir, tmp_path
):
    def is_new(export_date):
        return export_date is not None and export_date >= day("2023-11-01")

    initial_dir = deliver(tmp_path / "a", lambda dt: not is_new(dt))
    incremental_dir = deliver(tmp_path / "b", is_new)
    loading.refresh_daily_sales(spark, initial_dir, tmp_path)
    with stopping(), pytest.raises(SimulatedInterruption):
        loading.refresh_daily_sales(spark, incremental_dir, tmp_path)
    for input_dir in (messy_dir, incremental_dir, incremental_dir, initial_dir):
        merged_df = loading.refresh_daily_sales(spark, input_dir, tmp_path)

    full_refresh_sql = f"""
        SELECT vertical, label, order_date, count(*) AS fact_rows, coalesce(sum(units), 0) AS units,
            CASE count(*) FILTER (export_date >= '2023-11-01') WHEN 0 THEN 'unchanged'
                WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
        FROM ({LABELLED}) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""
    assert_matches_sql(merged_df, full_refresh_sql, messy_dir)


@pytest.mark.parametrize(
    "merge", [loading.upsert_order_exports, loading.refresh_daily_sales]
)
def test_distinct_rows_with_same_export_date_are_not_dropped(spark, tmp_path, merge):
    def merge_and_sum_units(input_dir, **options):
        return (
            merge(spark, input_dir, tmp_path, **options)
            .selectExpr("sum(units)")
            .first()[0]
        )

    first = write_bookings(
        tmp_path / "a", ("1", 7, None), (None, 7, None), ("2", 7, "2023-07-06")
    )
    second = write_bookings(tmp_path / "b", ("3", 7, None), ("4", 7, "2023-07-07"))
    assert [
        merge_and_sum_units(input_dir) for input_dir in (first, second, first, second)
    ] == [3, 5, 5, 5]
    conflicting = write_bookings(tmp_path / "c", ("5", 7, "2023-07-06"))
    with pytest.raises(InputError, match="bus 2023-07-06"):
        merge_and_sum_units(conflicting)
    assert (
        merge_and_sum_units(conflicting, changed_days="add")
        == merge_and_sum_units(conflicting)
        == 6
    )


def test_replace_mode_overwrites_changed_export_date(spark, tmp_path):
    initial_dir = write_bookings(
        tmp_path / "a", ("1", 7, "2023-07-06"), ("2", 7, "2023-07-07")
    )
    corrected_dir = write_bookings(tmp_path / "b", ("3", 7, "2023-07-06"))
    loading.upsert_order_exports(spark, initial_dir, tmp_path)
    merged_df = loading.upsert_order_exports(
        spark, corrected_dir, tmp_path, changed_days="replace"
    )
    assert_same_rows(merged_df.select("order_id"), [("2",), ("3",)])


def test_shuffle_size_scales_with_batch_or_period_not_history(
    spark, tmp_path, monkeypatch
):
    history = [(f"old-{n}", 5, "2023-05-06") for n in range(20_000)]
    august = [("1", 8, "2023-08-06"), ("2", 8, "2023-08-06"), ("2", 9, "2023-09-06")]
    input_dir = write_bookings(
        tmp_path / "all", *history, *august, ("old-1", 8, None), ("3", 8, None)
    )
    loading.upsert_order_exports(spark, input_dir, tmp_path)
    shuffle_row_counts = []

    def aggregate_spy(df, keys, **aggregations):
        if "order_id" in keys:
            shuffle_row_counts.append(df.count())
        return aggregate(df, keys, **aggregations)

    monkeypatch.setattr(merges, "aggregate", aggregate_spy)
    single_order_dir = write_bookings(tmp_path / "one", ("old-7", 5, "2023-10-01"))
    loading.upsert_order_exports(spark, single_order_dir, tmp_path)
    assert shuffle_row_counts == [2]
    period = Period(day("2023-08-01"), day("2023-08-31"))
    report_df = reports.current_actuals_report(spark, input_dir, period)
    assert shuffle_row_counts == [2, 6]
    assert (
        report_df.filter("vertical = 'bus' AND channel = 'total'").first().orders == 2
    )
    assert "GreaterThan(export_date,2023-08-06)" in physical_plan(report_df)


def test_interrupted_backfill_resumes_with_missing_months(spark, messy_dir, tmp_path):
    with stopping(after=1), pytest.raises(SimulatedInterruption):
        reports.monthly_report_backfill(spark, messy_dir, tmp_path, months_per_pass=3)
    assert VersionedTable(spark, tmp_path / "report_history").read().count() == 3 * 103

    history_df = reports.monthly_report_backfill(
        spark, messy_dir, tmp_path, resume=True
    )
    assert_matches_sql(history_df, MONTHLY_REPORTS, messy_dir)
    assert sum("/v00000001-" in path for path in history_df.inputFiles()) == 3


def test_restating_month_leaves_other_months_unchanged(
    spark, messy_dir, empty_dir, tmp_path
):
    before = reports.monthly_report_backfill(spark, messy_dir, tmp_path).collect()
    august = Period(day("2023-08-10"), day("2023-08-10"))
    after = reports.monthly_report_backfill(
        spark, empty_dir, tmp_path, august
    ).collect()
    assert len(after) == len(before)
    assert {row.month_start for row in set(after) - set(before)} == {day("2023-08-01")}
