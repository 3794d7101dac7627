"""Jobs that validate the raw inputs and load them into clean tables."""

from collections.abc import Callable
from functools import partial
from os.path import normpath

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import InputError
from channelbook.forecasting import series
from channelbook.operators import quality
from channelbook.operators import spend as ledgers
from channelbook.operators.code_sheet import get_latest_per_prefix
from channelbook.operators.frames import cast_to_double, with_columns
from channelbook.operators.merge import add_daily_sales, upsert_orders
from channelbook.plans.shop import ShopDataset
from channelbook.session import run_concurrently
from channelbook.sources.folders import output_folder
from channelbook.sources.schemas import ALL_MARKETS_ID
from channelbook.sources.sinks import write_table
from channelbook.sources.stored import VersionedTable

FACT_COLUMNS = (
    "vertical",
    "order_id",
    "order_date",
    "sales_channel",
    "status",
    "fulfilled",
    "tag",
    "discount_code",
    "utm_campaign",
    "discount",
    "units",
    "mobile",
    "export_date",
)

CURRENT_ORDER_COLUMNS = (
    "vertical",
    "order_id",
    "order_date",
    "status",
    "discount_code",
    "discount",
    "units",
    "export_date",
)


def _make_table_writer(
    spark: SparkSession, output: str | None
) -> Callable[..., DataFrame]:
    output_dir = output_folder(spark, output)
    return lambda df, name, *partition_by: write_table(
        df, f"{output_dir}/{name}.parquet", partition_by
    )


def load_order_exports(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize all rows of the six order exports to one schema and write ``order_facts``."""
    details = [
        "sales_channel",
        "status",
        "utm_campaign",
        "fulfilled",
        "mobile",
        "export_date",
    ]
    facts = ShopDataset(spark, input_dir).facts(details=details)
    result = _make_table_writer(spark, output)(
        facts.select(*FACT_COLUMNS), "order_facts", "vertical"
    )
    return cast_to_double(result, "discount")


def clean_spend(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the ledger into the typed ``spend`` table and quarantine unparseable entries."""
    shop = ShopDataset(spark, input_dir)
    write = _make_table_writer(spark, output)
    ledger = shop.spend_ledger()
    result, _ = run_concurrently(
        spark,
        partial(
            write,
            ledgers.clean_spend(ledger, shop.channel_map()).drop("date_text"),
            "spend",
        ),
        partial(write, ledgers.get_unparseable_entries(ledger), "unreadable_entries"),
    )
    return cast_to_double(result, "cost")


def load_code_sheet(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest category for each voucher code prefix to ``code_families``."""
    latest_per_prefix = get_latest_per_prefix(
        ShopDataset(spark, input_dir).voucher_codes()
    )
    return _make_table_writer(spark, output)(
        latest_per_prefix.drop("first_category"), "code_families"
    )


def load_sales_series(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Sum daily sales per market into ``sales_series`` and quarantine rows with missing keys."""
    shop = ShopDataset(spark, input_dir)
    write = _make_table_writer(spark, output)
    sales = shop.sales_history()
    result, _ = run_concurrently(
        spark,
        partial(
            write,
            series.build_daily_series(sales, shop.verticals.values()),
            "sales_series",
        ),
        partial(write, sales.filter(f"NOT {series.has_keys()}"), "sales_without_keys"),
    )
    return result


def daily_sales(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate orders into daily sales per vertical; forecast jobs can use ``output`` as input."""
    if output and normpath(output) == normpath(input_dir):
        raise InputError(
            "The output folder is the input, whose sales_history would be replaced"
        )
    daily_totals = series.daily_sales(ShopDataset(spark, input_dir).reportable())
    history = with_columns(
        daily_totals, market_id=f"bigint({ALL_MARKETS_ID})", sale_date="order_date"
    )
    result = _make_table_writer(spark, output)(
        history.drop("order_date"), "sales_history"
    )
    return result.withColumnRenamed("sale_date", "order_date").select(
        *daily_totals.columns
    )


def validate_ledger(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write entries that need correction or review to ``ledger_quarantine``, with the reasons."""
    shop = ShopDataset(spark, input_dir)
    problems = quality.find_ledger_problems(shop.spend_ledger(), shop.channel_map())
    return _make_table_writer(spark, output)(problems, "ledger_quarantine")


def validate_order_exports(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write incomplete, inconsistent and excluded rows to ``flagged_facts``; count them by export."""
    shop = ShopDataset(spark, input_dir)
    facts = shop.facts()
    flagged = quality.flag_quality_issues(facts, shop.verticals.values())
    return quality.count_findings(
        facts, _make_table_writer(spark, output)(flagged, "flagged_facts")
    )


def upsert_order_exports(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    changed_days: str = "refuse",
) -> DataFrame:
    """Upsert a batch of exports into ``current_orders``; redelivered orders replace existing rows.

    Args:
        changed_days: How to handle an export date redelivered with different rows: ``refuse`` the
            batch, ``add`` the rows to that date, or ``replace`` that date's stored rows.
    """
    batch = ShopDataset(spark, input_dir).facts(details=["export_date"])
    table = VersionedTable(spark, f"{output_folder(spark, output)}/current_orders")
    upsert_orders(table, batch.select(*CURRENT_ORDER_COLUMNS), changed_days)
    return cast_to_double(table.read(), "discount")


def refresh_daily_sales(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    changed_days: str = "refuse",
) -> DataFrame:
    """Add a batch of exports to the daily ``channel_sales`` totals, including late-arriving rows.

    Args:
        changed_days: How to handle an export date redelivered with different rows: ``refuse`` the
            batch, or ``add`` the rows to that date.
    """
    table = VersionedTable(spark, f"{output_folder(spark, output)}/channel_sales")
    add_daily_sales(
        table,
        ShopDataset(spark, input_dir).attributed(details=["export_date"]),
        changed_days,
    )
    return table.read()
