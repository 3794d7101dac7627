"""Jobs that analyze voucher code spend, tagging and misuse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.models.code_channels import suggest_channels
from channelbook.operators import sketches, vouchers
from channelbook.operators.code_sheet import get_latest_per_prefix
from channelbook.operators.facts import filter_period
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import REPORT_PERIOD, Period


def voucher_spend_per_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate ticket rows by order, counting each voucher once and flagging inconsistent amounts."""
    shop = ShopDataset(spark, input_dir)
    ticket_verticals = [
        name for name, vertical in shop.verticals.items() if vertical.ticket_rows
    ]
    return vouchers.voucher_spend_per_order(shop.attributed(*ticket_verticals))


def train_code_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each code used on train orders with its tag, flagging codes missing from the sheet."""
    shop = ShopDataset(spark, input_dir)
    return vouchers.code_catalog(
        shop.facts("train"), get_latest_per_prefix(shop.voucher_codes())
    )


def sheet_recategorization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return train sales whose channel changed because later sheet rows overrode earlier ones."""
    shop = ShopDataset(spark, input_dir)
    code_families = get_latest_per_prefix(shop.voucher_codes())
    return vouchers.recategorized_sales(
        shop.reportable("train"), code_families, shop.verticals["train"]
    )


def tag_rule_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tags with multiple channel keywords, whose channel depends on each vertical's rule order."""
    return vouchers.tag_conflicts(ShopDataset(spark, input_dir).attributed())


def top_voucher_codes(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD, count: int = 10
) -> DataFrame:
    """Return the top voucher codes by spend for each vertical and channel."""
    return vouchers.top_codes(
        filter_period(ShopDataset(spark, input_dir).attributed(), period), count
    )


def approx_discount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate discount quantiles by vertical and channel."""
    return sketches.discount_quantiles(ShopDataset(spark, input_dir).attributed())


def approx_frequent_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the most frequently redeemed codes in each vertical."""
    return sketches.frequent_codes(ShopDataset(spark, input_dir).facts())


def voucher_sharing_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared personal codes."""
    shop = ShopDataset(spark, input_dir)
    return vouchers.sharing_groups(
        shop.facts(*shop.verticals_with("mobile"), details=["mobile"])
    )


def code_channel_classifier(
    spark: SparkSession, input_dir: str, train_before: date = date(2023, 11, 1)
) -> DataFrame:
    """Predict a channel for each new or untagged code, training on the text of earlier codes."""
    return suggest_channels(ShopDataset(spark, input_dir).attributed(), train_before)
