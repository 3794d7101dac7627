"""Test the actuals report against hand-calculated results and check its output files."""

import csv
from datetime import datetime

import pytest

from channelbook.plans import attribution, audits, planning, reports
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import REPORT_PERIOD, Period
from tests.shop_data import make_export_row, generate_messy_tables, write_inputs
from tests.support import assert_same_rows, day

JULY = Period(day("2023-07-01"), day("2023-07-31"))


def read_csv_files(directory):
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture(scope="module")
def hotel_dir(tmp_path_factory):
    fields = ("order_id", "tag", "discount_code", "utm_campaign", "units", "discount")
    bookings = [
        ("001", "Loyalty", "l1", None, 2, 100),
        ("002", "loyalty campaign", "c1", None, 1, 50),
        ("003", "journey-cross", "x1", None, 3, 30),
        ("004", "guarantee", "g1", "123", 4, 70),
        ("005", None, None, "456", 2, None),
        ("006", "Affiliate", "a1", None, 1, 20),
        ("007", "journey", "j1", "789", 2, 40),
        ("008", None, "z1", None, 5, 10),
    ]
    defaults = {"sales_channel": "web_app", "order_time": datetime(2023, 7, 31, 9)}
    rows = [
        {**defaults, **dict(zip(fields, booking, strict=True))} for booking in bookings
    ]
    rows += [
        {**rows[0], "sales_channel": "B2B"},
        {**rows[0], "order_time": datetime(2023, 6, 30)},
    ]
    costs = {"adwords": "1,200", "affiliate": "30", "offline": "500", "sms": ""}
    base_entry = {"spend_date": "2023-07-15", "product": "Domestic Hotel"}
    return write_inputs(
        tmp_path_factory.mktemp("hotel"),
        hotel_bookings=[make_export_row("hotel", **row) for row in rows],
        spend_ledger=[
            {
                **base_entry,
                "row_pos": row_pos,
                "action_in_channels": action,
                "cost_tt": cost,
            }
            for row_pos, (action, cost) in enumerate(costs.items())
        ],
        channel_map=[
            {"action_in_channels": action, "channel_type": action} for action in costs
        ],
        reported_orders=[
            {"report_date": JULY.end, "vertical": "hotel", "paid_orders": 4}
        ],
    )


def test_hotel_report_matches_expected_rows(spark, hotel_dir):
    expected = [
        ("adwords", 12000, 4, 12, 3000, 1000, 0.5),
        ("loyalty", 1000, 1, 2, 1000, 500, 0.125),
        ("crm", 400, 1, 2, 400, 200, 0.125),
        ("campaign", 500, 1, 1, 500, 500, 0.125),
        ("affiliate", 500, 1, 1, 500, 500, 0.125),
        ("cross_sell", 300, 1, 3, 300, 100, 0.125),
        ("other_voucher", 100, 1, 5, 100, 20, 0.125),
        ("other", 0, 1, 2, 0, 0, 0.125),
        *(
            (channel, 0, 0, 0, 0, 0, 0)
            for channel in ("pr", "sms", "social", "display", "seo")
        ),
        ("offline", 5000, None, None, None, None, None),
        ("total", 19800, 8, 20, 1850, 740, 1),
    ]
    assert reports.hotel_report(spark, hotel_dir, JULY).collect() == expected


def test_deduplication_adjustment_nets_paid_search_against_guarantees(spark, hotel_dir):
    adjustment_df = planning.deduplicate_line(spark, hotel_dir, JULY).filter(
        "vertical = 'hotel'"
    )
    assert adjustment_df.collect() == [("hotel", 11, 8, -3, -0.375)]


def test_deduplicates_ticket_vouchers_per_order_and_orders_in_total(spark, tmp_path):
    fields = ("order_id", "discount_code", "discount", "empty_seat_fraction")
    tickets = [
        ("1", "x", 5, 0.5),
        ("1", "x", 5, None),
        ("1", "x", 6, 0.0),
        ("1", None, 9, None),
    ]
    tickets += [("2", "x", 5, None), (None, "x", 7, None)]
    rows = [
        make_export_row(
            "train",
            order_time="2023-07-09 10:00:00",
            **dict(zip(fields, row, strict=True)),
        )
        for row in tickets
    ]
    report_df = reports.train_report(spark, write_inputs(tmp_path, train_tickets=rows))
    assert_same_rows(
        report_df.filter("orders > 0").select("channel", "bdg", "orders", "tickets"),
        [("other_voucher", 16, 2, 5.5), ("other", 0, 1, 1), ("total", 16, 2, 6.5)],
    )


def test_maximum_amounts_do_not_overflow(spark, tmp_path):
    booking = {
        "sales_channel": "AP",
        "order_time": datetime(2023, 7, 2),
        "discount_code": "x",
    }
    rows = [make_export_row("hotel", discount="9" * 16, **booking)] * 1000
    report_df = reports.hotel_report(spark, write_inputs(tmp_path, hotel_bookings=rows))
    assert report_df.filter("channel = 'total'").first().bdg == pytest.approx(1e20)


def test_report_writes_single_sorted_csv_and_overwrites_on_rerun(
    spark, hotel_dir, tmp_path
):
    reports.actuals_report(
        spark, hotel_dir, tmp_path, Period(day("2020-01-01"), day("2020-01-31"))
    )
    reports.actuals_report(spark, hotel_dir, tmp_path, JULY)

    rows = read_csv_files(tmp_path / "actuals.csv")
    assert len(list((tmp_path / "actuals.csv").glob("*.csv"))) == 1
    assert next(iter(rows[0])) == "channel"
    assert [int(row["row_no"]) for row in rows] == list(range(1, 104))
    assert (rows[14]["channel"], float(rows[14]["bdg"])) == ("total", 19800)
    unparseable_df = spark.read.parquet(f"{tmp_path}/unreadable_entries.parquet")
    assert unparseable_df.select("row_pos", "bad_date", "bad_cost").collect() == [
        (3, False, True)
    ]


def test_report_is_independent_of_row_order_and_join_strategy(
    spark, messy_dir, tmp_path
):
    tables = {name: rows[::-1] for name, rows in generate_messy_tables().items()}
    reversed_dir = write_inputs(tmp_path, **tables)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    expected = ShopDataset(spark, messy_dir).report(REPORT_PERIOD).collect()
    assert_same_rows(ShopDataset(session, reversed_dir).report(REPORT_PERIOD), expected)


def test_reconciled_spend_matches_report_total(spark, tmp_path):
    tables = {
        name: generate_messy_tables()[name] for name in ("spend_ledger", "channel_map")
    }
    input_dir = write_inputs(tmp_path, **tables)
    report_df = ShopDataset(spark, input_dir).report(REPORT_PERIOD)
    report_total_df = report_df.filter("channel = 'total'").groupBy().sum("bdg")
    reconciled_total_df = (
        audits.spend_reconciliation(spark, input_dir).groupBy().sum("reported_cost")
    )
    assert_same_rows(reconciled_total_df, report_total_df.collect())


@pytest.mark.parametrize(
    ("vertical", "channel"), [("train", "campaign"), ("hotel", "other")]
)
def test_channel_export_is_sorted_by_date_and_reconciles_with_report(
    spark, messy_dir, tmp_path, vertical, channel
):
    attribution.export_channel_rows(
        spark, messy_dir, tmp_path, vertical="bus", channel="crm"
    )
    attribution.export_channel_rows(
        spark, messy_dir, tmp_path, vertical=vertical, channel=channel
    )

    rows = read_csv_files(tmp_path / "channel_rows.csv")
    report_df = (
        ShopDataset(spark, messy_dir)
        .report(REPORT_PERIOD, vertical)
        .filter(f"channel = '{channel}'")
    )
    assert [row["order_date"] for row in rows] == sorted(
        row["order_date"] for row in rows
    )
    assert any(row["order_id"].startswith("00") for row in rows)
    assert sum(float(row["units"] or 0) for row in rows) == pytest.approx(
        report_df.first().tickets
    )
