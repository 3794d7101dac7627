"""DuckDB queries for the profit analyses."""

from channelbook.plans.attribution_sql import IN_PERIOD, LABELLED, with_spend
from channelbook.plans.customers_sql import PURCHASES
from channelbook.plans.loading_sql import SPEND
from channelbook.plans.reports_sql import ACTUALS_REPORT

CHANNEL_PROFIT = f"""
WITH claims AS (
    SELECT DISTINCT vertical, order_id, replace(label, 'organic', 'other') AS channel
    FROM ({LABELLED}) WHERE order_id IS NOT NULL AND order_date {IN_PERIOD}
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY vertical, order_id) AS parts FROM claims
    UNION ALL SELECT DISTINCT vertical, order_id, 'total', 1 FROM claims
    UNION ALL SELECT DISTINCT vertical, order_id, 'adwords', 1 FROM claims
), earned AS (
    SELECT vertical, channel, count(DISTINCT order_id) AS booked,
        fsum(revenue / parts) AS sold, fsum(margin / parts) AS kept
    FROM shares JOIN order_values USING (vertical, order_id) GROUP BY 1, 2
)
SELECT vertical, channel, bdg, orders,
    CASE WHEN channel <> 'adwords' THEN coalesce(booked, 0) END AS valued_orders,
    coalesce(sold, 0) * if(channel = 'adwords', os, 1) AS revenue,
    coalesce(kept, 0) * if(channel = 'adwords', os, 1) AS margin,
    margin - bdg AS net_margin, revenue / nullif(bdg, 0) AS roas
FROM ({ACTUALS_REPORT}) LEFT JOIN earned USING (vertical, channel)
WHERE vertical <> 'brand' AND (channel = 'cross_sell' AND vertical = 'hotel' OR channel IN
    ('adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'other_voucher', 'other', 'total'))
"""

CUSTOMER_PAYBACK = f"""
WITH purchases AS ({with_spend(PURCHASES, "order_id")}),
members AS (
    SELECT DISTINCT mobile, date_trunc('month', first_date)::DATE AS cohort_month, first_vertical,
        first_label
    FROM purchases
), cohorts AS (
    SELECT cohort_month, first_vertical, first_label, count(*) AS customers,
        count(*) / sum(count(*)) OVER (PARTITION BY cohort_month, first_vertical) AS share
    FROM members WHERE cohort_month BETWEEN '2023-05-01' AND '2023-12-01' GROUP BY 1, 2, 3
), costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS cohort_month, vertical AS first_vertical,
        sum(cost) AS cost
    FROM ({SPEND}) GROUP BY 1, 2
), owned AS (
    SELECT vertical, order_id, first(mobile ORDER BY order_date, mobile) AS mobile,
        min(order_date) AS bought_on, coalesce(sum(spend), 0) AS vouchers
    FROM purchases WHERE order_id IS NOT NULL GROUP BY 1, 2
), earned AS (
    SELECT cohort_month, first_vertical, first_label,
        date_diff('month', cohort_month, bought_on) AS age,
        sum(coalesce(margin, 0) - vouchers) AS worth
    FROM owned JOIN members USING (mobile)
        LEFT JOIN (SELECT vertical, order_id, sum(margin) AS margin FROM order_values GROUP BY 1, 2)
            USING (vertical, order_id)
    GROUP BY 1, 2, 3, 4
)
SELECT cohort_month, first_vertical, first_label, age::INT AS months_since, customers,
    coalesce(cost, 0) * share AS acquisition_cost, coalesce(worth, 0)::DOUBLE AS contribution,
    sum(coalesce(worth, 0)) OVER (PARTITION BY cohort_month, first_vertical, first_label
        ORDER BY age) - acquisition_cost AS balance
FROM (SELECT *, unnest(range(13 - month(cohort_month))) AS age FROM cohorts)
    LEFT JOIN costs USING (cohort_month, first_vertical)
    LEFT JOIN earned USING (cohort_month, first_vertical, first_label, age)
"""
