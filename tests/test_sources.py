"""Test reading manually exported files and writing results without data loss."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from channelbook.cli import main
from channelbook.errors import InputError
from channelbook.plans import attribution_sql, forecasts, loading, reports, reports_sql
from channelbook.plans.attribution import (
    attribute_bus,
    attribute_int_flight,
    attributed_facts,
)
from channelbook.sources.folders import scratch_folder
from channelbook.sources.inputs import InputReader
from channelbook.sources.readers import read_csv, read_sheet_export
from channelbook.sources.sinks import write_csv, write_table
from tests.shop_data import (
    SCHEMAS,
    make_arrow_table,
    make_export_row,
    generate_messy_tables,
    write_inputs,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    physical_plan,
    table,
)

MAP_HEADER = ["action_in_channels", "channel_type"]


def save_csv(path: Path, header, rows, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the messy tables as spreadsheet CSVs with title-case headers and reordered columns."""
    input_dir = tmp_path_factory.mktemp("csv")
    for name, rows in generate_messy_tables().items():
        columns = (
            list(SCHEMAS[name]) if name == "spend_ledger" else list(SCHEMAS[name])[::-1]
        )
        header = [column.replace("_", " ").title() + " " for column in columns] + [
            "Notes"
        ]
        csv_rows = [[*(row.get(column) for column in columns), "x"] for row in rows]
        save_csv(input_dir / f"{name}.csv", header, csv_rows, "utf-8-sig")
    return str(input_dir)


def test_csv_and_parquet_inputs_produce_same_report(spark, csv_dir, messy_dir):
    report_df = reports.actuals_report(spark, csv_dir)
    assert_matches_sql(report_df, reports_sql.ACTUALS_REPORT, messy_dir)


def test_csv_and_parquet_inputs_produce_same_facts(spark, csv_dir, messy_dir):
    facts_df = attributed_facts(spark, csv_dir)
    assert_matches_sql(facts_df, attribution_sql.ATTRIBUTED_FACTS, messy_dir)
    parquet_rows = loading.load_order_exports(spark, messy_dir).collect()
    assert len(parquet_rows) == 3000
    assert_same_rows(loading.load_order_exports(spark, csv_dir), parquet_rows)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        "007",
        " a ",
        "",
        None,
        '"',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "#",
        "۱۲",
    ]
    rows = [(value, value) for value in values]
    written_df = write_csv(
        table(spark, "a string, b string", rows), str(tmp_path / "texts")
    )
    assert_same_rows(written_df, rows)
    assert_same_rows(read_csv(spark, str(tmp_path / "texts")), rows)


def test_csv_columns_are_resolved_by_name_across_files(spark, tmp_path):
    table_dir = tmp_path / "channel_map.csv"
    save_csv(table_dir / "a.csv", MAP_HEADER, [["a", "sms"]])
    save_csv(table_dir / "b [1] 50%.csv", MAP_HEADER[::-1], [["seo", "b"]])
    save_csv(
        table_dir / "c.csv",
        ["Note", "Channel Type", MAP_HEADER[0]],
        [["x\ny", "pr", "c"]],
    )
    expected = [("a", "sms"), ("b", "seo"), ("c", "pr")]
    assert_same_rows(InputReader(spark, tmp_path).channel_map(), expected)
    save_csv(table_dir / "d.csv", MAP_HEADER[:1], [["d"]])
    with pytest.raises(
        InputError, match=r"channel_map lacks .* channel_type in .*/d\.csv"
    ):
        InputReader(spark, tmp_path).channel_map()


@pytest.mark.parametrize("files", [2, 12])
def test_required_columns_are_validated_in_every_parquet_file(spark, tmp_path, files):
    table_dir = tmp_path / "bus_bookings.parquet"
    table_dir.mkdir()
    bookings = make_arrow_table(
        "bus_bookings", [make_export_row("bus", discount_code="x", tag="campaign")]
    )
    for file_index in range(1, files):
        pq.write_table(bookings, table_dir / f"{file_index}.parquet")
    renamed_bookings = bookings.rename_columns({"discount_code": "Discount Code"})
    pq.write_table(renamed_bookings, table_dir / "z z.parquet")
    assert [row.label for row in attribute_bus(spark, tmp_path).collect()] == [
        "campaign"
    ] * files
    pq.write_table(bookings.drop_columns(["discount_code"]), table_dir / "z z.parquet")
    with pytest.raises(InputError, match=r"discount_code in .*/z z\.parquet"):
        attribute_bus(spark, tmp_path)


# Synthetic records, deliberately malformed for this test.
@pytest.mark.parametrize(
    "damage",
    [
        'a,"sms,x',
        'a,sms,"x',
        'a,sms,"x\nb,pr,"y',
        'a,"s"ms,x',
        "a,sms,1,200",
        "a,sms",
        'a,b,"',
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, damage):
    lines = [
        "action_in_channels,channel_type,note",
        "a,pr,",
        damage,
        *["a,pr,x"] * 1000,
    ]
    (tmp_path / "channel_map.csv").write_text("\n".join(lines))
    with pytest.raises(InputError, match=r"channel_map\.csv has a malformed record"):
        InputReader(spark, tmp_path).channel_map()


def test_quote_in_unquoted_field_is_read_literally(spark, tmp_path):
    (tmp_path / "channel_map.csv").write_text(
        'action_in_channels,channel_type\n40" tv,pr\nb,9"\n'
    )
    assert_same_rows(
        InputReader(spark, tmp_path).channel_map(), [('40" tv', "pr"), ("b", '9"')]
    )


def test_cast_error_reports_value_column_and_file(spark, tmp_path, capsys):
    header = ["vertical", "market_id", "sale_date", "Units"]
    save_csv(
        tmp_path / "sales_history.csv", header, [["bus", 1, "2023-07-01", "1,200"]]
    )
    message = 'sales_history: cannot read "1,200" as double in the column Units of '
    with pytest.raises(SparkRuntimeException, match=rf"{message}.*/sales_history\.csv"):
        InputReader(spark, tmp_path).sales_history().collect()
    assert main(["forecast_report", "--input", str(tmp_path)]) == 2
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("note", ['a, "b"', "a\nb"])
def test_large_csv_is_split_across_partitions(spark, tmp_path, note):
    session = spark.newSession()
    for setting in (
        "files.maxPartitionBytes",
        "adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.{setting}", "10k")
    rows = [(f"action {n}", note) for n in range(10_000)]
    save_csv(tmp_path / "channel_map.csv", MAP_HEADER, rows)
    channel_map_df = InputReader(session, tmp_path).channel_map()
    actual = channel_map_df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted(row[:2] for row in actual) == sorted(rows)
    assert len({row[2] for row in actual}) > 2
    assert ("Exchange" in physical_plan(channel_map_df)) == ("\n" in note)


def test_unused_export_columns_are_optional(spark, tmp_path):
    input_dir = Path(write_inputs(tmp_path, **generate_messy_tables()))
    expected = reports.actuals_report(spark, input_dir).collect()
    for name, column in (
        ("bus_bookings", "utm_tag"),
        ("int_hotel_bookings", "channel"),
    ):
        path = input_dir / f"{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns([column]), path)
    assert_same_rows(reports.actuals_report(spark, input_dir), expected)
    with pytest.raises(InputError, match="utm_tag"):
        loading.load_order_exports(spark, input_dir)


@pytest.mark.parametrize(
    "written", ["%d/%m/%Y", "%-m/%-d/%Y", "%d.%m.%Y", "%b %d, %Y", "%Y%m%d"]
)
def test_sales_file_date_pattern_is_inferred(spark, tmp_path, written):
    sales = [(day(f"2023-07-{n:02d}").strftime(written), 2) for n in range(1, 15)]
    save_csv(tmp_path / "daily_sales" / "train.csv", ["Paid At", "count_seat"], sales)
    report_df = forecasts.forecast_report(spark, tmp_path, horizon=2)
    assert_same_rows(report_df, [("train", "ok", 28, 4, 32)])


def test_ambiguous_dates_require_explicit_pattern(spark, tmp_path):
    save_csv(
        tmp_path / "sales_history.csv",
        SCHEMAS["sales_history"],
        [["bus", 1, "2/7/2023", 1]],
    )
    with pytest.raises(InputError, match="day-first or month-first"):
        InputReader(spark, tmp_path).sales_history()
    (tmp_path / "date_patterns.json").write_text('{"sales_history": "d/M/yyyy"}')
    assert InputReader(spark, tmp_path).sales_history().first().sale_date == day(
        "2023-07-02"
    )


def test_input_error_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(
        InputError, match="neither channel_map.parquet nor channel_map.csv"
    ):
        InputReader(spark, tmp_path).channel_map()
    path = Path(write_inputs(tmp_path)) / "bus_bookings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["pay_at"]), path)
    with pytest.raises(InputError, match=r"bus_bookings lacks the column\(s\) pay_at"):
        reports.actuals_report(spark, tmp_path)


def test_column_is_required_only_by_jobs_that_use_it(spark, tmp_path):
    path = Path(write_inputs(tmp_path)) / "hotel_bookings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["fulfilled", "export_date"]), path)
    assert reports.hotel_report(spark, tmp_path).count() == 15
    with pytest.raises(InputError, match="fulfilled"):
        reports.fulfilled_hotel_report(spark, tmp_path)


def test_vertical_config_overrides_column_names_and_time_pattern(spark, tmp_path):
    overrides = {
        "columns": {"discount": "Voucher (total)"},
        "time_pattern": "dd/MM/yyyy HH:mm",
    }
    (tmp_path / "verticals.json").write_text(json.dumps({"int_flight": overrides}))
    header = ["", "refrence_no", "Booking Date", "discount_code_tag", "discount_name"]
    ticket = ["0", "007", "02/07/2023 23:59", "Journey", "J1", "12.5"]
    save_csv(
        tmp_path / "int_flight_tickets.csv", [*header, "Voucher (total)"], [ticket]
    )
    expected = [("007", day("2023-07-02"), "Journey", "j1", 12.5, 1, "crm")]
    assert attribute_int_flight(spark, tmp_path).collect() == expected


def test_sheet_without_row_pos_is_numbered_in_file_order(spark, tmp_path):
    rows = [(f"abcde{n}", f"tag {n}") for n in range(500)]
    save_csv(
        tmp_path / "voucher_codes.csv", ["discountcode", "discountcategory "], rows
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    prefix_lookup_df = loading.load_code_sheet(session, tmp_path)
    assert prefix_lookup_df.collect() == [("abcde", 500, "tag 499", 500, 500)]


def test_multi_file_sheet_requires_row_pos(spark, tmp_path):
    for part in "ab":
        save_csv(tmp_path / f"{part}.csv", ["code"], [[part]])
    with pytest.raises(InputError, match="row_pos"):
        read_sheet_export(spark, str(tmp_path))


def test_ledger_columns_after_sixth_are_ignored(spark, tmp_path):
    header = [
        "Date",
        "Product",
        "Owner",
        "Action_In_Channels",
        "Kind",
        "Cost_TT",
        "",
        "Cost_TT",
    ]
    entry = ["2023-07-01", "Bus", "", "a", "", "1,200", "", "9"]
    save_csv(tmp_path / "spend_ledger.csv", header, [entry])
    save_csv(
        tmp_path / "channel_map.csv",
        ["action_in_channels", "channel_type"],
        [["a", "sms"]],
    )
    expected = [(1, day("2023-07-01"), "bus", "a", "sms", 12000)]
    assert loading.clean_spend(spark, tmp_path).collect() == expected


def test_daily_sales_files_support_per_vertical_headers(spark, tmp_path):
    dates = [f"2023-07-{n:02d}" for n in range(1, 15)]
    hotel_rows = [(date, "45.00000000000000000000") for date in dates] + [
        ("", "3"),
        (dates[0], ""),
    ]
    sales_dir = tmp_path / "daily_sales"
    save_csv(
        sales_dir / "Inthotel.csv",
        ["Registered Date", "Sum of Room Nights"],
        hotel_rows,
    )
    save_csv(
        sales_dir / "train.csv",
        ["count_seat", "Paid At"],
        [(2, date) for date in dates],
    )

    expected = [("Inthotel", "ok", 630, 90, 720), ("train", "ok", 28, 4, 32)]
    assert_same_rows(forecasts.forecast_report(spark, tmp_path, horizon=2), expected)
    assert loading.load_sales_series(spark, tmp_path, tmp_path / "out").count() == 28
    assert (
        spark.read.parquet(f"{tmp_path}/out/sales_without_keys.parquet").first().units
        == 3
    )


def test_rerun_removes_stale_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for vertical in ("bus", "train"):
        df = table(session, "vertical string, units int", [(vertical, 1)])
        written_df = write_table(df, str(tmp_path / "facts"), ["vertical"])
    assert written_df.collect() == [("train", 1)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = scratch_folder(spark, "test")
    second_dir = scratch_folder(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
