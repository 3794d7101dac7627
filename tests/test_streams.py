"""Streaming results match batch results regardless of micro-batching, failures and restarts."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from channelbook.errors import InputError
from channelbook.operators.measures import aggregate_measures
from channelbook.plans import attribution, forecasts, streams
from channelbook.plans.shop import ShopDataset
from channelbook.settings.verticals import VERTICALS
from channelbook.sources.feeds import Feed
from channelbook.sources.inputs import InputReader
from channelbook.streaming import code_bursts, projections
from channelbook.streaming.facts import summarize_deliveries
from channelbook.streaming.running import start
from channelbook.streaming.ticket_actuals import (
    read_current_ticket_actuals,
    start_ticket_actuals_stream,
)
from tests.shop_data import (
    make_arrow_table,
    make_export_row,
    generate_messy_tables,
    write_inputs,
)
from tests.support import assert_same_rows, day, stopping


class StreamHarness:
    """Runs a streaming job with isolated source and output directories."""

    def __init__(self, spark, job, input_dir, base_dir, vacuum=False):
        self._arrivals = base_dir / "arrivals"
        self._output = base_dir / "output"
        self._files = 0
        config = Feed(str(self._arrivals), 1, vacuum=vacuum)
        self.run = lambda: job(spark, input_dir, self._output, config)

    def deliver(self, **tables):
        self._files += 1
        for name, rows in tables.items():
            table_dir = self._arrivals / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{self._files}.parquet"
            )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash just after writing a batch."""
        (commits_dir,) = self._output.glob("*/checkpoint/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_with_mishaps(self, tables, writes_manifests=True):
        for chunk in range(3):
            self.deliver(**{name: rows[chunk::3] for name, rows in tables.items()})
            if chunk == 0:
                self.run()
                self.forget_last_commit()
            elif chunk == 1 and writes_manifests:
                with stopping(), pytest.raises(StreamingQueryException):
                    self.run()
        self.deliver(**dict.fromkeys(tables, ()))
        return self.run()


def select_messy_tables(*names):
    return {
        name: rows for name, rows in generate_messy_tables().items() if name in names
    }


def test_facts_are_appended_exactly_once(spark, messy_dir, tmp_path):
    stream = StreamHarness(spark, streams.stream_attributed_facts, messy_dir, tmp_path)
    summary = stream.run_with_mishaps(
        select_messy_tables(*(v.table for v in VERTICALS.values())), False
    )

    facts = attribution.attributed_facts(spark, messy_dir)
    assert_same_rows(summary, summarize_deliveries(facts).collect())
    stored_facts = spark.read.parquet(f"{tmp_path}/output/live_facts/result")
    assert_same_rows(stored_facts.select(*facts.columns), facts.collect())


def test_orders_split_across_batches_are_counted_once(spark, messy_dir, tmp_path):
    stream = StreamHarness(spark, streams.stream_train_actuals, messy_dir, tmp_path)
    tickets = (
        ShopDataset(spark, messy_dir)
        .attributed("train")
        .filter("order_date IS NOT NULL")
    )
    expected = aggregate_measures(tickets, ["order_date", "label"]).collect()
    assert_same_rows(
        stream.run_with_mishaps(select_messy_tables("train_tickets")), expected
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backlog_is_deduplicated_without_in_memory_aggregation(spark, tmp_path, capsys):
    backlog = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "DATE'2023-07-01' AS order_date",
        "'sms' AS label",
        "string(IF(id < 3000, id DIV 3, -1)) AS order_id",
        "true AS ticket_row",
        "0.5D AS units",
        "CAST(2 + id % 2 AS decimal(18, 2)) AS discount",
    )
    backlog.write.parquet(f"{tmp_path}/tickets")
    tickets = spark.readStream.schema(backlog.schema).parquet(f"{tmp_path}/tickets")
    query = start_ticket_actuals_stream(tickets, f"{tmp_path}/output")
    query.awaitTermination()
    expected = [(day("2023-07-01"), "sms", 1001, 30_000, 5005)]
    assert_same_rows(read_current_ticket_actuals(spark, f"{tmp_path}/output"), expected)

    query.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Aggregate" not in plan and "Sort" not in plan
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 3003
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 2000


def test_streaming_projections_match_batch(spark, messy_dir, tmp_path):
    stream = StreamHarness(spark, streams.stream_period_projection, messy_dir, tmp_path)
    expected = forecasts.project_period_total(spark, messy_dir).collect()
    assert_same_rows(
        stream.run_with_mishaps(select_messy_tables("sales_history")), expected
    )


def test_late_row_fills_gap_without_changing_other_markets(spark, empty_dir, tmp_path):
    def make_sales(market, *days):
        row = {"vertical": "bus", "market_id": market, "units": 2.0}
        return [{**row, "sale_date": day(f"2023-07-{n:02d}")} for n in days]

    stream = StreamHarness(spark, streams.stream_period_projection, empty_dir, tmp_path)
    other_sales = [row for market in range(2, 60) for row in make_sales(market, 1)]
    unchanged = [("bus", market, "short", 2, None, None) for market in range(2, 60)]
    stream.deliver(sales_history=make_sales(1, 1, *range(3, 16)) + other_sales)
    assert_same_rows(stream.run(), [("bus", 1, "gaps", 28, None, None), *unchanged])
    stream.deliver(sales_history=make_sales(1, 2))
    assert_same_rows(stream.run(), [("bus", 1, "ok", 30, 22, 52), *unchanged])


def test_batch_writes_only_updated_series_until_compaction(
    spark, empty_dir, tmp_path, monkeypatch
):
    def write_sales_batch(num_markets):
        sale = {"vertical": "bus", "sale_date": day("2023-07-01"), "units": 1.0}
        stream.deliver(
            sales_history=[
                {**sale, "market_id": market} for market in range(num_markets)
            ]
        )

    def count_rows_per_version():
        versions = sorted(tmp_path.glob("output/projections/result/v*"))
        return [pq.read_table(version).num_rows for version in versions]

    monkeypatch.setattr(projections, "BATCHES_PER_COMPACTION", 3)
    stream = StreamHarness(
        spark, streams.stream_period_projection, empty_dir, tmp_path, vacuum=True
    )
    for num_markets in (8000, 10, 20, 30, 50):
        write_sales_batch(num_markets)
    actuals = stream.run().groupBy("actual").count()
    assert_same_rows(actuals, [(5, 10), (4, 10), (3, 10), (2, 20), (1, 7950)])
    assert count_rows_per_version() == [8000, 50]


def test_budget_alerts_match_reference_implementation(spark, messy_dir, tmp_path):
    shop = ShopDataset(spark, messy_dir)
    costs = defaultdict(lambda: defaultdict(int))
    budgets = defaultdict(float)
    for row in shop.marketing_plan().collect():
        budgets[row.month_start, row.vertical, row.channel] += row.plan_spend or 0
    for row in shop.spend().orderBy("spend_date").collect():
        if row.channel_type in (
            "adwords",
            "display",
            "sms",
            "seo",
            "pr",
            "social",
            "offline",
        ):
            key = row.spend_date.replace(day=1), row.vertical, row.channel_type
            costs[key][row.spend_date] += row.cost
    expected = []
    for key, daily_costs in costs.items():
        if sum(daily_costs.values()) > budgets[key]:
            running_totals = zip(
                daily_costs, accumulate(daily_costs.values()), strict=True
            )
            crossed_on = next(
                date for date, total in running_totals if total > budgets[key]
            )
            expected.append((*key, sum(daily_costs.values()), budgets[key], crossed_on))

    stream = StreamHarness(spark, streams.stream_budget_alerts, messy_dir, tmp_path)
    assert_same_rows(
        stream.run_with_mishaps(select_messy_tables("spend_ledger")), expected
    )


def test_budget_alert_is_inserted_updated_and_deleted(spark, tmp_path):
    plan_key = {"month_start": day("2023-07-01"), "vertical": "bus", "channel": "sms"}
    input_dir = write_inputs(
        tmp_path / "lookups",
        channel_map=[{"action_in_channels": "text", "channel_type": "sms"}],
        marketing_plan=[{**plan_key, "plan_spend": 100.0}],
    )
    stream = StreamHarness(spark, streams.stream_budget_alerts, input_dir, tmp_path)

    def get_alerts_after_spend(spend_date, cost):
        entry = {"product": "Bus", "action_in_channels": "text"}
        stream.deliver(
            spend_ledger=[{**entry, "spend_date": spend_date, "cost_tt": cost}]
        )
        return stream.run().select("spent", "crossed_on").collect()

    assert get_alerts_after_spend("2023-07-20", "11") == [(110, day("2023-07-20"))]
    assert get_alerts_after_spend("2023-07-05", "10.01") == [(210.1, day("2023-07-05"))]
    assert get_alerts_after_spend("2023-07-25", "-11.01") == []


def test_code_bursts_match_reference_implementation(spark, empty_dir, tmp_path):
    rng, bookings = random.Random(5), []
    code_specs = (
        ("busy", 900, [0, 7, 9, 10]),
        ("few", 3, [10] * 9 + [11]),
        ("one", 1, [10]),
    )
    for code, num_orders, gaps in code_specs:
        event_time = datetime(2023, 11, 3, 22)
        for _ in range(700):
            event_time += timedelta(
                minutes=rng.choice(gaps), microseconds=rng.random() < 0.004
            )
            bookings.append(
                (
                    code,
                    event_time,
                    str(rng.randrange(num_orders)),
                    rng.choice([None, 5]),
                )
            )
    bookings += [
        ("one", event_time, "x", 1),
        ("one", event_time + timedelta(minutes=10), "y", 1),
    ]

    sessions = []
    for booking in sorted(bookings, key=lambda booking: booking[:2]):
        previous = sessions[-1][-1] if sessions else (None,)
        if previous[0] != booking[0] or booking[1] - previous[1] > timedelta(
            minutes=10
        ):
            sessions.append([])
        sessions[-1].append(booking)
    expected = [
        (
            *session[0][:2],
            session[-1][1],
            len({b[2] for b in session}),
            sum(b[3] or 0 for b in session),
        )
        for session in sessions
    ]

    rows = [
        make_export_row(
            "bus",
            discount_code=code.upper(),
            order_time=ts,
            order_id=order_id,
            discount=discount,
        )
        for code, ts, order_id, discount in bookings
    ]
    stream = StreamHarness(spark, streams.stream_code_bursts, empty_dir, tmp_path)
    stream.run_with_mishaps({"bus_bookings": [*rows[:-2], {}]})
    stream.deliver(bus_bookings=rows[-2:])
    assert_same_rows(stream.run(), [burst for burst in expected if burst[3] >= 3])


def test_late_booking_recomputes_only_affected_code_and_day(
    spark, empty_dir, tmp_path, monkeypatch
):
    def make_booking(code, day_of_month, minute):
        order_time = datetime(2023, 7, day_of_month, 12, minute)
        return make_export_row(
            "bus", discount_code=code, order_time=order_time, order_id=str(minute)
        )

    stream = StreamHarness(spark, streams.stream_code_bursts, empty_dir, tmp_path)
    stream.deliver(
        bus_bookings=[make_booking(*args) for args in product("abc", (1, 9), range(3))]
    )
    stream.run()
    recomputed = []
    original_find_runs = code_bursts.find_runs

    def spy_find_runs(df):
        recomputed.extend(df.selectExpr("discount_code", "day(order_time)").collect())
        assert not any("order_day=2023-07-09" in path for path in df.inputFiles())
        return original_find_runs(df)

    monkeypatch.setattr(code_bursts, "find_runs", spy_find_runs)
    stream.deliver(bus_bookings=[make_booking("b", 1, 5)])
    assert sorted(row.orders for row in stream.run().collect()) == [3, 3, 3, 3, 3, 4]
    assert recomputed == [("b", 1)] * 4


# Synthetic records, deliberately malformed with an unclosed quote.
@pytest.mark.parametrize("damage", ['2,2023-07-02,"Bus,a,5', '2,2023-07-02,Bus,a,"5'])
def test_stream_fails_on_malformed_csv(spark, empty_dir, tmp_path, damage):
    source_dir = tmp_path / "spend_ledger.csv"
    source_dir.mkdir()
    header = "row_pos,Date,Product,Action_In_Channels,Cost_TT"
    valid_record = "1,2023-07-01,Bus,a,5"
    (source_dir / "good.csv").write_text(f"{header}\n{valid_record}\n")
    ledger = ShopDataset(spark, empty_dir, Feed(str(tmp_path))).spend_ledger()
    (source_dir / "late.csv").write_text(f"{header}\n{damage}\n{valid_record}\n")
    with pytest.raises(StreamingQueryException, match=r"late\.csv"):
        start(ledger.writeStream.format("noop"), str(tmp_path), None).awaitTermination()
    with pytest.raises(InputError, match=r"late\.csv has a malformed record"):
        streams.stream_budget_alerts(spark, empty_dir, feed=Feed(str(tmp_path)))


def test_stream_reads_csv_files(spark, tmp_path):
    channel_map = [{"action_in_channels": "a", "channel_type": "pr"}]
    input_dir = write_inputs(tmp_path / "in", channel_map=channel_map)
    source_dir = tmp_path / "spend_ledger.csv"
    source_dir.mkdir()
    header = "row_pos,Date,Product,Action_In_Channels,Cost_TT"
    for n in (1, 2):
        (source_dir / f"{n}.csv").write_text(
            f'{header}\n{n},2023-07-0{n},Bus,a,"1,000"\n'
        )
    alerts = streams.stream_budget_alerts(spark, input_dir, feed=Feed(str(tmp_path), 1))
    assert alerts.select("spent", "crossed_on").collect() == [
        (20000, day("2023-07-01"))
    ]


def test_single_file_table_is_read_as_one_batch(spark, sample_dir):
    expected = forecasts.project_period_total(spark, sample_dir).collect()
    assert_same_rows(streams.stream_period_projection(spark, sample_dir), expected)


def test_stream_rejects_source_missing_required_column(spark, empty_dir, tmp_path):
    bookings = make_arrow_table("bus_bookings", []).drop_columns(["pay_at"])
    pq.write_table(bookings, tmp_path / "bus_bookings.parquet")
    with pytest.raises(InputError, match="pay_at"):
        streams.stream_code_bursts(spark, empty_dir, feed=Feed(str(tmp_path)))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("bus_bookings", "discount_code"),
        ("bus_bookings", "pay_at"),
        ("sales_history", "market_id"),
        ("sales_history", "sale_date"),
        ("sales_history", "units"),
    ],
)
def test_stream_fails_when_later_file_is_missing_column(spark, tmp_path, name, column):
    source_dir = tmp_path / f"{name}.parquet"
    empty_table = make_arrow_table(name, [])
    source_dir.mkdir()
    all_null = pa.Table.from_pylist([{}], empty_table.schema)
    pq.write_table(all_null, source_dir / "first.parquet")
    reader = InputReader(spark, str(tmp_path), Feed())
    is_export = name == "bus_bookings"
    df = reader.order_export(VERTICALS["bus"]) if is_export else reader.sales_history()
    writer = df.writeStream.format("noop")
    start(writer, f"{tmp_path}/output", None).awaitTermination()
    pq.write_table(all_null.drop_columns([column]), source_dir / "later.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"later.parquet lacks the column {column}"
    ):
        start(writer, f"{tmp_path}/output", None).awaitTermination()


def test_running_stream_picks_up_new_files(spark, empty_dir, tmp_path):
    source_dir = tmp_path / "train_tickets.parquet"
    source_dir.mkdir()
    tickets = ShopDataset(spark, empty_dir, Feed(str(tmp_path))).attributed("train")
    voucher = {"discount_code": "x", "discount": 5}
    ticket = make_export_row("train", order_id="1", order_time="2023-07-01", **voucher)
    query = start_ticket_actuals_stream(
        tickets, f"{tmp_path}/output", every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            pq.write_table(
                make_arrow_table("train_tickets", [ticket]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(source_dir / f"{count}.parquet")
            # A file listing that started before the rename can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()
            actuals = read_current_ticket_actuals(spark, f"{tmp_path}/output")
            assert actuals.collect() == [
                (day("2023-07-01"), "other_voucher", 1, count, 5)
            ]
    finally:
        query.stop()
