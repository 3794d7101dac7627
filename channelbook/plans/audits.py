"""Jobs that reconcile report metrics against other sources and legacy reports."""

from pyspark.sql import DataFrame, SparkSession

from channelbook.functions.sql import is_in
from channelbook.operators import reconciliation
from channelbook.operators.facts import filter_period
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import REPORT_PERIOD, Period


def spend_reconciliation(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Show how much ledger spend is reported, double-counted or excluded, and why."""
    shop = ShopDataset(spark, input_dir)
    return reconciliation.reconcile_ledger(
        shop.spend_ledger(), shop.channel_map(), period
    )


def ledger_spend(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate ledger spend by vertical, action and channel type, including unmapped actions."""
    shop = ShopDataset(spark, input_dir)
    return reconciliation.spend_by_action(
        shop.spend_ledger(), shop.channel_map(), period
    )


def filtered_out_sales(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Summarize sales dropped by the storefront and status filters, flagging misspelled values."""
    shop = ShopDataset(spark, input_dir)
    facts = filter_period(shop.facts(), period)
    return reconciliation.filtered_out_sales(facts, shop.verticals.values())


def paid_search_units(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return both estimates of each vertical's paid-search units, with the underlying totals."""
    shop = ShopDataset(spark, input_dir)
    return reconciliation.compare_paid_units(
        shop.attributed(), shop.paid_orders(), period
    )


def guarantee_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly hotel guarantee orders and discounts, which have no line in the report."""
    return reconciliation.guarantee_cost(
        ShopDataset(spark, input_dir).attributed("hotel")
    )


def channel_overlap(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count the orders shared by each pair of channels, including paid search and vouchers."""
    facts = filter_period(ShopDataset(spark, input_dir).attributed(), period)
    return reconciliation.channel_overlap(facts)


def period_rule_comparison(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare orders and units with legacy reports, which used different date filters."""
    shop = ShopDataset(spark, input_dir)
    return reconciliation.compare_period_rules(
        shop.attributed(), period, shop.verticals.values()
    )


def paid_campaign_reconciliation(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Reconcile the ad platform's order counts with the shop's, by campaign."""
    shop = ShopDataset(spark, input_dir)
    sampled_verticals = [
        name for name, vertical in shop.verticals.items() if vertical.paid_sample
    ]
    platform_orders = shop.campaign_orders().filter(
        is_in("vertical", sampled_verticals)
    )
    return reconciliation.reconcile_campaigns(
        shop.attributed(*sampled_verticals), platform_orders, period
    )


def late_row_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how late-arriving rows changed monthly channel metrics after month-end close."""
    facts = ShopDataset(spark, input_dir).attributed(details=["export_date"])
    return reconciliation.late_row_restatement(facts)
