"""Jobs that attribute order rows to marketing channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from channelbook.errors import InputError
from channelbook.functions.dates import format_year_month
from channelbook.functions.sql import literal
from channelbook.operators.facts import filter_period
from channelbook.operators.frames import cast_to_double, with_columns
from channelbook.plans.shop import ShopDataset
from channelbook.settings.layout import ORGANIC_LINE
from channelbook.settings.periods import REPORT_PERIOD, Period
from channelbook.settings.verticals import LABELS, ORGANIC, PAID_SEARCH
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import write_csv, write_table

OUTPUT_COLUMNS = ("order_id", "order_date", "tag", "discount_code", "discount", "units")

FACT_DETAILS = ("mobile", "export_date")
FACT_COLUMNS = (
    "vertical",
    "order_id",
    "order_date",
    "discount_code",
    "discount",
    "units",
    "label",
    "is_paid",
    *FACT_DETAILS,
)


def _attributed_rows(
    spark: SparkSession, input_dir: str, vertical: str, *extra: str
) -> DataFrame:
    facts = ShopDataset(spark, input_dir).attributed(vertical)
    return cast_to_double(facts.select(*OUTPUT_COLUMNS, "label", *extra), "discount")


def attribute_hotel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each consumer hotel row, including guarantees, and flag the paid-search sample."""
    return _attributed_rows(spark, input_dir, "hotel", "is_paid")


def attribute_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each issued consumer flight row by its tag, and flag the paid-search sample."""
    return _attributed_rows(spark, input_dir, "flight", "is_paid")


def attribute_bus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each non-failed bus row; rows without a voucher code are organic."""
    return _attributed_rows(spark, input_dir, "bus")


def attribute_int_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each international flight ticket that belongs to an order."""
    return _attributed_rows(spark, input_dir, "int_flight")


def attribute_int_hotel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each international hotel row by its discount, tag and code."""
    return _attributed_rows(spark, input_dir, "Inthotel")


def attribute_train(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each train ticket from the voucher code sheet, and label it by that tag."""
    return _attributed_rows(spark, input_dir, "train")


def attributed_facts(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write all labelled rows to ``attributed_facts``, partitioned by vertical and month."""
    facts = (
        ShopDataset(spark, input_dir)
        .attributed(details=FACT_DETAILS)
        .select(*FACT_COLUMNS)
    )
    facts_with_month = with_columns(facts, order_month=format_year_month("order_date"))
    path = f"{output_folder(spark, output)}/attributed_facts.parquet"
    written = write_table(facts_with_month, path, ["vertical", "order_month"])
    return cast_to_double(written.drop("order_month"), "discount")


def export_channel_rows(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    period: Period = REPORT_PERIOD,
    vertical: str = "train",
    channel: str = "campaign",
) -> DataFrame:
    """Write the order rows behind one report line as ``channel_rows.csv``, in date order.

    Paid search has no rows of its own, so for it the shop's sample of such orders is written.
    """
    label = ORGANIC if channel == ORGANIC_LINE else channel
    if label not in LABELS:
        raise InputError(f"No order rows stand behind the channel {channel!r}")
    facts = filter_period(
        ShopDataset(spark, input_dir).attributed(vertical, details=["mobile"]), period
    )
    channel_rows = facts.filter(
        "is_paid" if label == PAID_SEARCH else f"label = {literal(label)}"
    )

    # Use the source partition ID as a tiebreaker so the sort can split a skewed date across tasks.
    sorted_rows = (
        channel_rows.select(
            *OUTPUT_COLUMNS, "mobile", spark_partition_id().alias("source")
        )
        .orderBy("order_date", "source")
        .drop("source")
    )
    path = f"{output_folder(spark, output)}/channel_rows.csv"
    return cast_to_double(write_csv(sorted_rows, path), "discount")
