"""Test each job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from channelbook.plans import (
    attribution,
    attribution_sql,
    audits,
    audits_sql,
    channels,
    channels_sql,
    customers,
    customers_sql,
    forecasts,
    forecasts_sql,
    loading,
    loading_sql,
    planning,
    planning_sql,
    profit,
    profit_sql,
    reports,
    reports_sql,
    vouchers,
    vouchers_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    reports.actuals_report: reports_sql.ACTUALS_REPORT,
    reports.hotel_report: reports_sql.HOTEL_REPORT,
    reports.flight_report: reports_sql.FLIGHT_REPORT,
    reports.bus_report: reports_sql.BUS_REPORT,
    reports.int_flight_report: reports_sql.INT_FLIGHT_REPORT,
    reports.int_hotel_report: reports_sql.INT_HOTEL_REPORT,
    reports.train_report: reports_sql.TRAIN_REPORT,
    reports.brand_report: reports_sql.BRAND_REPORT,
    reports.fulfilled_hotel_report: reports_sql.FULFILLED_HOTEL_REPORT,
    reports.legacy_actuals_report: reports_sql.LEGACY_ACTUALS_REPORT,
    reports.current_actuals_report: reports_sql.CURRENT_ACTUALS_REPORT,
    reports.monthly_report_backfill: reports_sql.MONTHLY_REPORTS,
    loading.clean_spend: loading_sql.CLEAN_SPEND,
    loading.load_code_sheet: loading_sql.CODE_FAMILIES,
    loading.daily_sales: loading_sql.DAILY_SALES,
    loading.validate_ledger: loading_sql.LEDGER_PROBLEMS,
    loading.validate_order_exports: loading_sql.ORDER_FINDINGS,
    attribution.attribute_hotel: attribution_sql.HOTEL_ROWS,
    attribution.attribute_flight: attribution_sql.FLIGHT_ROWS,
    attribution.attribute_bus: attribution_sql.BUS_ROWS,
    attribution.attribute_int_flight: attribution_sql.INT_FLIGHT_ROWS,
    attribution.attribute_int_hotel: attribution_sql.INT_HOTEL_ROWS,
    attribution.attribute_train: attribution_sql.TRAIN_ROWS,
    attribution.attributed_facts: attribution_sql.ATTRIBUTED_FACTS,
    attribution.export_channel_rows: attribution_sql.TRAIN_CAMPAIGN_ROWS,
    planning.deduplicate_line: planning_sql.DEDUPLICATE_LINE,
    planning.channel_classes: planning_sql.CHANNEL_CLASSES,
    planning.adjust_totals: planning_sql.ADJUSTED_TOTALS,
    planning.budget_pacing: planning_sql.BUDGET_PACING,
    profit.channel_profit: profit_sql.CHANNEL_PROFIT,
    profit.customer_payback: profit_sql.CUSTOMER_PAYBACK,
    forecasts.infer_frequency: forecasts_sql.SERIES_FREQUENCY,
    forecasts.fill_series_gaps: forecasts_sql.FILLED_SERIES,
    forecasts.sales_spikes: forecasts_sql.SALES_SPIKES,
    forecasts.level_shifts: forecasts_sql.LEVEL_SHIFTS,
    audits.spend_reconciliation: audits_sql.SPEND_RECONCILIATION,
    audits.ledger_spend: audits_sql.SPEND_BY_ACTION,
    audits.filtered_out_sales: audits_sql.FILTERED_OUT_SALES,
    audits.paid_search_units: audits_sql.PAID_SEARCH_UNITS,
    audits.guarantee_cost: audits_sql.GUARANTEE_COST,
    audits.channel_overlap: audits_sql.CHANNEL_OVERLAP,
    audits.period_rule_comparison: audits_sql.PERIOD_RULE_COMPARISON,
    audits.paid_campaign_reconciliation: audits_sql.PAID_CAMPAIGNS,
    audits.late_row_restatement: audits_sql.LATE_ROW_RESTATEMENT,
    channels.channel_cube: channels_sql.CHANNEL_CUBE,
    channels.rolling_cost_per_order: channels_sql.ROLLING_COST_PER_ORDER,
    channels.channel_month_over_month: channels_sql.MONTH_OVER_MONTH,
    vouchers.voucher_spend_per_order: vouchers_sql.VOUCHER_SPEND_PER_ORDER,
    vouchers.train_code_catalog: vouchers_sql.TRAIN_CODE_CATALOG,
    vouchers.sheet_recategorization: vouchers_sql.RECATEGORIZED_SALES,
    vouchers.tag_rule_conflicts: vouchers_sql.TAG_CONFLICTS,
    vouchers.top_voucher_codes: vouchers_sql.TOP_CODES,
    vouchers.voucher_sharing_groups: vouchers_sql.SHARING_GROUPS,
    customers.new_vs_returning: customers_sql.NEW_VS_RETURNING,
    customers.customer_acquisition: customers_sql.CUSTOMER_ACQUISITION,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.cross_sell_conversion: customers_sql.CROSS_SELL_CONVERSION,
}


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, folder):
    input_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, input_dir), SQL_BY_JOB[job], input_dir)
