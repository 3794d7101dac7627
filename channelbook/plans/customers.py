"""Jobs that compare channels by customer acquisition and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.models.repeat_purchase import score_new_customers
from channelbook.operators import customers
from channelbook.operators.facts import filter_period
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import REPORT_PERIOD, Period


def new_vs_returning(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate flight orders and voucher spend by channel for new and returning customers."""
    flights = ShopDataset(spark, input_dir).attributed(
        "flight", details=["new_customer"]
    )
    return customers.new_vs_returning(filter_period(flights, period))


def customer_acquisition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's first-purchase channel and lifetime purchase totals."""
    return customers.customer_acquisition(ShopDataset(spark, input_dir).purchases())


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly cohort retention by acquisition channel."""
    return customers.cohort_retention(ShopDataset(spark, input_dir).purchases())


def cross_sell_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hotel orders that follow the same customer's flight or train purchase, by channel."""
    purchases = ShopDataset(spark, input_dir).purchases(
        "hotel", *customers.TRIP_VERTICALS
    )
    return customers.cross_sell_conversion(purchases)


def repeat_purchase_model(
    spark: SparkSession,
    input_dir: str,
    train_before: date = date(2023, 9, 1),
    score_from: date = date(2023, 10, 1),
) -> DataFrame:
    """Score new customers by their probability of a repeat purchase within 30 days."""
    purchases = ShopDataset(spark, input_dir).purchases(details=["new_customer"])
    return score_new_customers(purchases, train_before, score_from)
