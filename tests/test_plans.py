"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import datetime

import pytest

from channelbook.cli import JOBS
from channelbook.operators import lookups
from channelbook.operators.code_sheet import get_latest_per_prefix, tag_by_code_prefix
from channelbook.operators.vouchers import shared_code_users, voucher_spend_per_order
from channelbook.plans import forecasts, vouchers
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import REPORT_PERIOD
from channelbook.settings.verticals import VERTICALS
from tests.shop_data import make_export_row, generate_messy_tables, write_inputs
from tests.support import assert_same_rows, day, physical_plan

LAZY_JOBS = [job for job in JOBS.values() if "output" not in job.__annotations__]
COPIES = 50_000


def name_of(job):
    return job.__name__


@pytest.fixture(scope="module")
def report_plan(spark, sample_dir):
    return physical_plan(ShopDataset(spark, sample_dir).report(REPORT_PERIOD))


def find_table_scan(plan, table_name):
    (scan,) = (line for line in plan.splitlines() if f"/{table_name}.parquet" in line)
    return scan


def test_report_scans_each_table_once_and_shuffles_orders_once(report_plan):
    assert report_plan.count("FileScan") == 10
    assert len(re.findall(r"Exchange hashpartitioning\(.*order_id", report_plan)) == 1
    assert not re.search("Python|SortMergeJoin", report_plan)


@pytest.mark.parametrize(
    ("table", "pushed"),
    [
        ("hotel_bookings", "GreaterThanOrEqual(registered_date,2023-07-01"),
        ("hotel_bookings", "In(channel"),
        ("flight_invoices", "EqualTo(invoice_status,issue-succeeded)"),
        ("bus_bookings", "LessThan(pay_at,2023-12-21"),
        ("train_tickets", "GreaterThanOrEqual(paid_at,2023-07-01)"),
        ("spend_ledger", "LessThanOrEqual(spend_date,2023-12-20)"),
        ("reported_orders", "GreaterThanOrEqual(report_date,2023-07-01)"),
    ],
)
def test_filters_are_pushed_down(report_plan, table, pushed):
    assert pushed in find_table_scan(report_plan, table).partition("PushedFilters")[2]


def test_budget_pacing_reads_only_planned_months(spark, sample_dir):
    plan = physical_plan(JOBS["budget_pacing"](spark, sample_dir))
    for table_name in (
        "spend_ledger",
        *(vertical.table for vertical in VERTICALS.values()),
    ):
        pushed_filters = find_table_scan(plan, table_name).partition("PushedFilters")[2]
        assert re.search(
            r"GreaterThanOrEqual\(\w+,2023-05-01.*LessThan", pushed_filters
        ), table_name


def test_unused_columns_are_pruned(report_plan):
    assert not re.search(
        "mobile|phone_number|remark|payee|export_date|utm_tag", report_plan
    )


@pytest.mark.parametrize("job", LAZY_JOBS, ids=name_of)
def test_jobs_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, messy_dir, job
):
    plan = physical_plan(job(spark, messy_dir))
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.stl_decompose,
        forecasts.forecast_intervals,
        forecasts.actual_and_forecast,
        forecasts.project_period_total,
        forecasts.forecast_backtest,
    ],
    ids=name_of,
)
def test_each_series_is_fitted_once(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))
    assert (
        plan.count("fit_series("),
        plan.count("FileScan"),
        plan.count("Exchange"),
    ) == (1, 1, 2)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the messy tables, skewed by duplicating one order per vertical and one sales row."""
    tables = generate_messy_tables()
    timestamp = datetime(2023, 8, 1)
    order = {
        "order_id": "1",
        "mobile": "12",
        "discount_code": "abcde",
        "tag": "loyalty campaign",
    }
    order |= {"sales_channel": "Super_App", "status": "issue-succeeded", "discount": 5}
    for vertical in VERTICALS.values():
        order_time = str(timestamp) if vertical.time_as_text else timestamp
        tables[vertical.table] += [
            make_export_row(vertical.name, order_time=order_time, **order)
        ] * COPIES
    sale = {
        "vertical": "train",
        "market_id": 1,
        "sale_date": day("2023-12-01"),
        "units": 1.0,
    }
    tables["sales_history"] += [sale] * COPIES
    return write_inputs(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "train_report",
        "rolling_cost_per_order",
        "channel_overlap",
        "top_voucher_codes",
        "voucher_spend_per_order",
        "customer_acquisition",
        "cohort_retention",
        "cross_sell_conversion",
        "project_period_total",
        "sales_spikes",
    ],
)
def test_hot_keys_are_partially_aggregated_before_shuffle(
    spark, crowded_dir, capsys, name
):
    result_df = JOBS[name](spark, crowded_dir)
    result_df.collect()
    result_df.explain("formatted")
    stage_row_counts = re.findall(
        r"QueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, stage_row_counts)) < COPIES / 2


def test_only_discounted_orders_are_shuffled_twice(spark, capsys):
    tickets_df = spark.range(0, 600, 1, 2).selectExpr(
        "'train' AS vertical",
        "string(id DIV 3) AS order_id",
        "'crm' AS label",
        "1D AS units",
        "CASE id DIV 3 % 4 WHEN 0 THEN 5.00 WHEN 1 THEN NULL ELSE 0 END AS discount",
    )
    orders_df = voucher_spend_per_order(tickets_df)
    assert len(orders_df.collect()) == 200
    orders_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", plan) == ["200", "50"]
    assert not re.search("Sort|ObjectHashAggregate", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    users_df = shared_code_users(
        ShopDataset(spark, sample_dir).facts("train", details=["mobile"])
    )
    for ranked_df in (users_df, vouchers.top_voucher_codes(spark, sample_dir)):
        assert re.search("WindowGroupLimit .*Partial", physical_plan(ranked_df))


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    code_expr = "concat(IF(id % 10 > 0, 'abcde', ''), id) AS discount_code"
    facts_df = session.range(0, 100_000, 1, 8).selectExpr(code_expr)

    prefix_lookup_df = get_latest_per_prefix(
        ShopDataset(session, messy_dir).voucher_codes()
    )
    max_codes_df = (
        tag_by_code_prefix(facts_df, prefix_lookup_df)
        .groupBy("tag")
        .agg({"discount_code": "max"})
    )
    assert_same_rows(max_codes_df, [("campaign", "abcde99999"), (None, "99990")])
    assert "skew=true" in physical_plan(max_codes_df)
