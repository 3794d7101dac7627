"""DuckDB queries for the voucher analyses."""

from channelbook.plans.attribution_sql import (
    IN_PERIOD,
    LABELLED,
    ticket_label_sql,
    with_spend,
)
from channelbook.plans.loading_sql import CODE_FAMILIES, FACTS

VOUCHER_SPEND_PER_ORDER = f"""
SELECT vertical, order_id, label, count(*) AS ticket_rows, sum(units) AS units,
    count(DISTINCT discount) AS amounts,
    coalesce(sum(DISTINCT discount), 0)::DOUBLE AS voucher_spend, amounts > 1 AS disagrees
FROM ({LABELLED}) WHERE ticket_row AND order_id IS NOT NULL GROUP BY 1, 2, 3
"""

TRAIN_CODE_CATALOG = f"""
SELECT discount_code, prefix IS NOT NULL AS in_sheet, category AS tag, count(*) AS ticket_rows,
    count(DISTINCT order_id) AS orders, min(order_date) AS first_date, max(order_date) AS last_date
FROM ({FACTS}) LEFT JOIN ({CODE_FAMILIES}) ON left(discount_code, 5) = prefix
WHERE vertical = 'train' GROUP BY 1, 2, 3
"""

_RELABELLED = f"""
SELECT *, date_trunc('month', order_date)::DATE AS month_start, {ticket_label_sql("old")} AS old_label
FROM ({LABELLED}) LEFT JOIN (
    SELECT left(lower(discountcode), 5) AS prefix, first(discountcategory ORDER BY row_pos) AS old
    FROM voucher_codes GROUP BY 1) ON left(discount_code, 5) = prefix
WHERE vertical = 'train' AND order_date IS NOT NULL
"""

RECATEGORIZED_SALES = f"""
SELECT month_start, old_label, label AS new_label, count(DISTINCT order_id) AS orders,
    sum(units) AS tickets, coalesce(sum(spend), 0)::DOUBLE AS voucher_spend
FROM ({with_spend(_RELABELLED, "month_start, old_label")})
WHERE old_label <> label GROUP BY 1, 2, 3
"""

TAG_CONFLICTS = f"""
WITH tags AS (
    SELECT lower(tag) AS tag, vertical, label,
        [word FOR word IN ['affiliate', 'campaign', 'cross', 'guarantee', 'journey', 'loyalty']
            IF contains(t, word)] AS words
    FROM ({LABELLED})
)
SELECT tag, vertical, label, array_to_string(words, ',') AS keywords, count(*) AS fact_rows, labels
FROM tags JOIN (
    SELECT tag, count(DISTINCT nullif(label, 'organic')) AS labels FROM tags GROUP BY 1) USING (tag)
WHERE len(words) >= 2 GROUP BY ALL
"""

_VOUCHER_FACTS = f"""
SELECT * FROM ({LABELLED})
WHERE order_date {IN_PERIOD} AND discount_code IS NOT NULL AND label <> 'organic'
"""

TOP_CODES = f"""
SELECT vertical, label, (row_number() OVER (
        PARTITION BY vertical, label ORDER BY money DESC, discount_code))::INT AS code_rank,
    discount_code, orders, money::DOUBLE AS voucher_spend,
    money::DOUBLE / nullif(sum(money) OVER (PARTITION BY vertical, label), 0) AS spend_share
FROM (
    SELECT vertical, label, discount_code, count(DISTINCT order_id) AS orders,
        coalesce(sum(spend), 0) AS money
    FROM ({with_spend(_VOUCHER_FACTS, "discount_code")}) GROUP BY 1, 2, 3)
QUALIFY code_rank <= 10
"""

SHARING_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT discount_code, mobile FROM ({FACTS})
        WHERE discount_code IS NOT NULL AND mobile IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY discount_code) BETWEEN 2 AND 5
), links AS (
    SELECT DISTINCT a.mobile, b.mobile AS other FROM uses a JOIN uses b USING (discount_code)
), reached(origin, mobile) AS (
    SELECT mobile, mobile FROM links GROUP BY mobile HAVING mobile = min(other)
    UNION SELECT origin, other FROM reached JOIN links USING (mobile)
)
SELECT mobile, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_codes
FROM (SELECT mobile, min(origin) AS group_id FROM reached GROUP BY 1)
    JOIN (SELECT mobile, count(*) AS shared_codes FROM uses GROUP BY 1) USING (mobile)
"""
