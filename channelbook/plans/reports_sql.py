"""DuckDB queries for the actuals report."""

from channelbook.plans.attribution_sql import LABELLED, with_spend
from channelbook.plans.loading_sql import FACTS, LEDGER

_MEASURES = "bdg, orders, tickets, cpo, cpt, os"

HALF_YEAR = "SELECT DATE '2023-07-01' AS since, DATE '2023-12-20' AS until"

LEGACY_PERIOD_FILTER = """CASE
    WHEN vertical IN ('hotel', 'flight') THEN order_time BETWEEN since AND until::TIMESTAMP
    WHEN vertical = 'train' THEN day_text BETWEEN since::TEXT AND until::TEXT
    ELSE true END"""

_LINES = """
SELECT (row_number() OVER (ORDER BY block_no, line_no))::INT AS row_no, vertical, channel
FROM (
    SELECT block_no, vertical, unnest(channels) AS channel, unnest(range(len(channels))) AS line_no
    FROM (
        SELECT *, CASE WHEN block_no <= 5
            THEN ['adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'cross_sell',
                'other_voucher', 'other', 'pr', 'sms', 'social', 'display', 'seo', 'offline',
                'total']
            ELSE ['adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'other_voucher', 'display',
                'sms', 'seo', 'pr', 'social', 'other', 'total', 'offline'] END AS channels
        FROM (VALUES (1, 'hotel'), (2, 'flight'), (3, 'bus'), (4, 'int_flight'), (5, 'Inthotel'),
            (6, 'train'), (7, 'brand')) blocks(block_no, vertical)))
"""


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return a SQL division: null if either operand is null, otherwise 0 for a zero denominator."""
    return f"""CASE WHEN {numerator} IS NULL THEN NULL WHEN {denominator} = 0 THEN 0
        ELSE ({numerator})::DOUBLE / {denominator} END"""


def build_report_sql(
    periods_sql: str = HALF_YEAR,
    counts_order: str = "order_date BETWEEN since AND until",
    ledger_predicate: str = "entry_date BETWEEN since AND until",
    labelled: str = LABELLED,
) -> str:
    """Build a query for the full report of each ``(since, until)`` row in ``periods_sql``."""
    period_facts_sql = f"SELECT * FROM ({labelled}) JOIN periods ON {counts_order}"
    return f"""
    WITH periods AS ({periods_sql}),
    facts AS ({with_spend(period_facts_sql, "since, until")}),
    labels AS (
        SELECT since, until, vertical, replace(label, 'organic', 'other') AS channel,
            count(DISTINCT order_id) AS own_orders, sum(units) AS own_units, sum(spend) AS vouchers
        FROM facts GROUP BY ALL
    ), totals AS (
        SELECT since, until, vertical, count(DISTINCT order_id) AS all_orders,
            coalesce(sum(units), 0) AS all_units,
            count(DISTINCT order_id) FILTER (is_paid) AS sample_orders,
            coalesce(sum(units) FILTER (is_paid), 0) AS sample_units
        FROM facts GROUP BY ALL
    ), costs AS (
        SELECT since, until, vertical, channel_type AS channel, sum(cost) AS cost
        FROM ({LEDGER}) JOIN channel_map USING (action_in_channels) JOIN periods ON {ledger_predicate}
        WHERE channel_type IN
            ('adwords', 'affiliate', 'display', 'sms', 'seo', 'pr', 'social', 'offline')
        GROUP BY ALL
    ), platform AS (
        SELECT since, until, vertical, sum(paid_orders) AS paid
        FROM reported_orders JOIN periods ON report_date BETWEEN since AND until GROUP BY ALL
    ), cells AS (
        SELECT since, until, row_no, vertical, channel, coalesce(all_orders, 0) AS total_orders,
            channel = 'cross_sell' AND vertical <> 'hotel' OR vertical = 'brand' AND channel IN
                ('adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'other_voucher') AS blank,
            blank OR vertical = 'brand' OR channel = 'offline' AND vertical <> 'train' AS no_sales,
            CASE WHEN NOT blank THEN coalesce(vouchers, 0) + coalesce(cost, 0) END AS spent,
            CASE WHEN no_sales THEN NULL WHEN channel = 'adwords' THEN coalesce(paid, 0)
                WHEN channel = 'total' THEN total_orders
                ELSE coalesce(own_orders, 0) END::BIGINT AS orders,
            CASE WHEN no_sales THEN NULL WHEN channel = 'total' THEN coalesce(all_units, 0)
                WHEN channel <> 'adwords' THEN coalesce(own_units, 0)
                WHEN vertical IN ('hotel', 'flight')
                    THEN orders * sample_units / nullif(sample_orders, 0)
                WHEN vertical = 'train' AND total_orders = 0 THEN 0
                ELSE orders * all_units / nullif(all_orders, 0) END AS tickets
        FROM (SELECT * FROM periods, ({_LINES}))
            LEFT JOIN labels USING (since, until, vertical, channel)
            LEFT JOIN costs USING (since, until, vertical, channel)
            LEFT JOIN totals USING (since, until, vertical)
            LEFT JOIN platform USING (since, until, vertical)
    ), summed AS (
        SELECT *, CASE WHEN channel = 'total' THEN sum(spent) OVER block ELSE spent END AS money,
            CASE WHEN channel = 'total' AND vertical IN ('hotel', 'flight')
                THEN sum(spent) FILTER (channel <> 'offline') OVER block ELSE money END AS base
        FROM cells WINDOW block AS (PARTITION BY since, until, vertical)
    )
    SELECT since, until, row_no, vertical, channel, money::DOUBLE AS bdg, orders, tickets,
        {safe_divide_sql("base", "orders")} AS cpo, {safe_divide_sql("base", "tickets")} AS cpt,
        {safe_divide_sql("orders", "total_orders")} AS os
    FROM summed"""


def _vertical_report_sql(vertical: str) -> str:
    return f"SELECT channel, {_MEASURES} FROM ({build_report_sql()}) WHERE vertical = '{vertical}'"


ACTUALS_REPORT = (
    f"SELECT row_no, vertical, channel, {_MEASURES} FROM ({build_report_sql()})"
)
HOTEL_REPORT = _vertical_report_sql("hotel")
FLIGHT_REPORT = _vertical_report_sql("flight")
BUS_REPORT = _vertical_report_sql("bus")
INT_FLIGHT_REPORT = _vertical_report_sql("int_flight")
INT_HOTEL_REPORT = _vertical_report_sql("Inthotel")
TRAIN_REPORT = _vertical_report_sql("train")
BRAND_REPORT = _vertical_report_sql("brand")

FULFILLED_HOTEL_REPORT = f"""
SELECT vertical, channel, {_MEASURES}
FROM ({build_report_sql(counts_order="fulfilled AND order_date BETWEEN since AND until")})
WHERE vertical IN ('hotel', 'Inthotel')
"""

LEGACY_ACTUALS_REPORT = f"""
SELECT row_no, vertical, channel, {_MEASURES}
FROM ({build_report_sql(HALF_YEAR, LEGACY_PERIOD_FILTER, "spend_date BETWEEN since::TEXT AND until::TEXT")})
"""

_LATEST_FACTS = f"""
SELECT * FROM ({LABELLED}) f WHERE NOT EXISTS (
    SELECT 1 FROM ({FACTS}) later WHERE later.vertical = f.vertical AND later.order_id = f.order_id
        AND later.export_date > coalesce(f.export_date, DATE '-infinity'))
"""

CURRENT_ACTUALS_REPORT = f"""
SELECT row_no, vertical, channel, {_MEASURES} FROM ({build_report_sql(labelled=_LATEST_FACTS)})
"""

_MONTHS = "SELECT make_date(2023, m, 1) AS since, last_day(since) AS until FROM range(5, 13) t(m)"

MONTHLY_REPORTS = f"""
SELECT since AS month_start, vertical, channel, {_MEASURES} FROM ({build_report_sql(_MONTHS)})
"""
