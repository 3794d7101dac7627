"""DuckDB reference queries for the reconciliations."""

from channelbook.plans.attribution_sql import IN_PERIOD, LABELLED
from channelbook.plans.loading_sql import FACTS, LEDGER

_IS_REPORTED_CHANNEL = """channel_type IN ('display', 'sms', 'seo', 'pr', 'social', 'offline')
    OR vertical <> 'brand' AND channel_type IN ('adwords', 'affiliate')"""
from channelbook.plans.reports_sql import HALF_YEAR, LEGACY_PERIOD_FILTER

SPEND_RECONCILIATION = f"""
WITH entries AS (
    SELECT row_pos, vertical, entry_date, cost, count(m.action_in_channels) AS mapped,
        count(*) FILTER ({_IS_REPORTED_CHANNEL}) AS shown
    FROM ({LEDGER}) l LEFT JOIN channel_map m ON l.action_in_channels = m.action_in_channels
    WHERE cost IS NOT NULL GROUP BY ALL
), fates AS (
    SELECT *, CASE WHEN entry_date IS NULL THEN 'bad_date'
        WHEN entry_date NOT {IN_PERIOD} THEN 'outside_period'
        WHEN vertical IS NULL THEN 'unknown_product' WHEN mapped = 0 THEN 'unmapped_action'
        WHEN shown = 0 THEN 'unreported_type' ELSE 'reported' END AS fate
    FROM entries
)
SELECT vertical, fate, count(*) AS entries, sum(cost)::DOUBLE AS entered_cost,
    sum(CASE WHEN fate = 'reported' THEN cost * shown ELSE 0 END)::DOUBLE AS reported_cost
FROM fates GROUP BY 1, 2
"""

SPEND_BY_ACTION = f"""
SELECT vertical, spent.action_in_channels, channel_type, entries, cost::DOUBLE AS cost,
    count(channel_map.action_in_channels) AS mappings, coalesce({_IS_REPORTED_CHANNEL}, false) AS is_reported,
    coalesce(sum(cost) FILTER ({_IS_REPORTED_CHANNEL}), 0)::DOUBLE AS reported_cost
FROM (
    SELECT vertical, action_in_channels, count(*) AS entries, sum(cost) AS cost
    FROM ({LEDGER}) WHERE entry_date {IN_PERIOD} AND vertical IS NOT NULL AND cost IS NOT NULL
    GROUP BY 1, 2) spent
    LEFT JOIN channel_map ON spent.action_in_channels = channel_map.action_in_channels
GROUP BY 1, 2, 3, 4, 5
"""

FILTERED_OUT_SALES = f"""
SELECT vertical, sales_channel, status, coalesce(CASE vertical
        WHEN 'hotel' THEN lower(trim(sales_channel, ' ')) IN ('b2c - domestic', 'super_app', 'ap',
            'mobile_app', 'web_app', 'carrier_app', 'telesales')
        WHEN 'flight' THEN lower(trim(status, ' ')) = 'issue-succeeded'
            AND lower(trim(sales_channel, ' '))
                IN ('super_app', 'mobile_app', 'website', 'carrier_app', 'unknown')
        END, false) AS misspelled,
    count(*) AS fact_rows, count(DISTINCT order_id) AS orders, coalesce(sum(units), 0) AS units
FROM ({FACTS}) WHERE NOT reportable AND order_date {IN_PERIOD} GROUP BY 1, 2, 3, 4
"""

PAID_SEARCH_UNITS = f"""
SELECT vertical, coalesce(paid, 0) AS paid_orders, coalesce(a, 0) AS sample_orders,
    coalesce(b, 0) AS sample_units, coalesce(c, 0) AS total_orders, coalesce(d, 0) AS total_units,
    paid_orders * sample_units / nullif(a, 0) AS units_from_sample,
    paid_orders * total_units / nullif(c, 0) AS units_from_total
FROM (
    SELECT vertical, count(DISTINCT order_id) FILTER (is_paid) AS a,
        sum(units) FILTER (is_paid) AS b, count(DISTINCT order_id) AS c, sum(units) AS d
    FROM ({LABELLED}) WHERE order_date {IN_PERIOD} GROUP BY 1
) FULL JOIN (
    SELECT vertical, sum(paid_orders)::BIGINT AS paid FROM reported_orders
    WHERE report_date {IN_PERIOD}
        AND vertical IN ('hotel', 'flight', 'bus', 'int_flight', 'Inthotel', 'train')
    GROUP BY 1
) USING (vertical)
"""

GUARANTEE_COST = f"""
WITH stays AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start
    FROM ({LABELLED}) WHERE vertical = 'hotel' AND order_date IS NOT NULL
)
SELECT month_start, label, count(DISTINCT order_id) AS orders, coalesce(sum(units), 0) AS units,
    coalesce(sum(discount), 0)::DOUBLE AS voucher_spend,
    voucher_spend / nullif(max(month_spend), 0) AS spend_share
FROM stays JOIN (SELECT month_start, sum(discount) AS month_spend FROM stays GROUP BY 1)
    USING (month_start)
WHERE label LIKE 'guarantee%' GROUP BY 1, 2
"""

CHANNEL_OVERLAP = f"""
WITH facts AS (SELECT * FROM ({LABELLED}) WHERE order_id IS NOT NULL AND order_date {IN_PERIOD}),
claims AS (
    SELECT *, count(*) OVER (PARTITION BY vertical, label) AS orders
    FROM (SELECT vertical, order_id, label FROM facts
        UNION SELECT vertical, order_id, 'adwords' FROM facts WHERE is_paid)
)
SELECT vertical, a.label AS channel_a, b.label AS channel_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b
FROM claims a JOIN claims b USING (vertical, order_id) WHERE a.label < b.label GROUP BY ALL
"""

PERIOD_RULE_COMPARISON = f"""
SELECT vertical, label, count(DISTINCT order_id) FILTER (order_date {IN_PERIOD}) AS orders,
    coalesce(sum(f.units) FILTER (order_date {IN_PERIOD}), 0) AS units,
    count(DISTINCT order_id) FILTER (legacy) AS legacy_orders,
    coalesce(sum(f.units) FILTER (legacy), 0) AS legacy_units
FROM (SELECT *, {LEGACY_PERIOD_FILTER} AS legacy FROM ({LABELLED}), ({HALF_YEAR})) f GROUP BY 1, 2
"""

PAID_CAMPAIGNS = f"""
WITH own AS (
    SELECT vertical, utm_campaign, count(DISTINCT order_id) AS orders, sum(units) AS units
    FROM ({LABELLED}) WHERE is_paid AND order_date {IN_PERIOD} GROUP BY 1, 2
), platform AS (
    SELECT vertical, utm_campaign, sum(paid_orders)::BIGINT AS paid FROM reported_orders
    WHERE vertical IN ('hotel', 'flight') AND utm_campaign IS NOT NULL AND report_date {IN_PERIOD}
    GROUP BY 1, 2
)
SELECT vertical, utm_campaign, coalesce(orders, 0) AS own_orders, coalesce(units, 0) AS own_units,
    coalesce(paid, 0) AS platform_orders, platform_orders - own_orders AS gap
FROM own FULL JOIN platform USING (vertical, utm_campaign)
"""

LATE_ROW_RESTATEMENT = f"""
SELECT vertical, label, date_trunc('month', order_date)::DATE AS month_start,
    count(DISTINCT order_id) FILTER (NOT late) AS orders_at_close,
    coalesce(sum(units) FILTER (NOT late), 0) AS units_at_close,
    count(DISTINCT order_id) AS orders_final, coalesce(sum(units), 0) AS units_final,
    count(*) FILTER (late) AS late_rows
FROM (SELECT *, coalesce(export_date > last_day(order_date) + 1, false) AS late FROM ({LABELLED}))
WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""
