"""DuckDB reference queries for the customer analyses."""

from channelbook.plans.attribution_sql import IN_PERIOD, LABELLED, with_spend
from channelbook.plans.reports_sql import safe_divide_sql

PURCHASES = f"""
SELECT *, first(order_date) OVER life AS first_date, first(vertical) OVER life AS first_vertical,
    first(label) OVER life AS first_label
FROM ({LABELLED}) WHERE mobile IS NOT NULL AND order_date IS NOT NULL
WINDOW life AS (PARTITION BY mobile ORDER BY order_date, vertical, label)
"""

NEW_VS_RETURNING = f"""
SELECT label,
    CASE new_customer WHEN true THEN 'new' WHEN false THEN 'returning' ELSE 'unknown' END
        AS segment,
    count(DISTINCT order_id) AS orders, coalesce(sum(units), 0) AS tickets,
    coalesce(sum(discount) FILTER (label <> 'organic'), 0)::DOUBLE AS voucher_spend,
    {safe_divide_sql("voucher_spend", "orders")} AS cpo
FROM ({LABELLED}) WHERE vertical = 'flight' AND order_date {IN_PERIOD} GROUP BY 1, 2
"""

CUSTOMER_ACQUISITION = f"""
SELECT mobile, first_date, first_vertical, first_label, max(order_date) AS last_date,
    count(DISTINCT vertical || ' ' || order_id) AS orders, count(DISTINCT vertical) AS verticals,
    coalesce(sum(spend), 0)::DOUBLE AS voucher_spend
FROM ({with_spend(PURCHASES, "mobile")}) GROUP BY 1, 2, 3, 4
"""

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT date_trunc('month', first_date)::DATE AS cohort_month, first_label,
        date_diff('month', first_date, order_date)::INT AS months_since,
        count(DISTINCT mobile) AS active_customers,
        count(DISTINCT mobile) FILTER (label = 'organic') AS organic_customers
    FROM ({PURCHASES}) GROUP BY 1, 2, 3
)
SELECT a.*, a.active_customers / b.active_customers AS retention
FROM activity a JOIN activity b USING (cohort_month, first_label) WHERE b.months_since = 0
"""

CROSS_SELL_CONVERSION = f"""
WITH purchases AS ({PURCHASES}),
stays AS (
    SELECT DISTINCT order_id, mobile, order_date, label FROM purchases
    WHERE vertical = 'hotel' AND order_id IS NOT NULL
), trips AS (
    SELECT DISTINCT mobile, order_date, vertical FROM purchases
    WHERE vertical IN ('flight', 'int_flight', 'train')
), matched AS (
    SELECT label, s.mobile, vertical, s.order_date - t.order_date AS wait
    FROM stays s LEFT JOIN trips t
        ON s.mobile = t.mobile AND t.order_date BETWEEN s.order_date - 14 AND s.order_date
    QUALIFY row_number() OVER (PARTITION BY order_id, s.mobile, s.order_date, label
        ORDER BY t.order_date DESC, vertical) = 1
)
SELECT label, coalesce(vertical, 'none') AS trip_vertical, count(*) AS stays,
    count(DISTINCT mobile) AS customers, avg(wait) AS mean_days_after
FROM matched GROUP BY 1, 2
"""
