"""DuckDB reference queries for the attributed order rows."""

from channelbook.plans.loading_sql import CODE_FAMILIES, FACTS

IN_PERIOD = "BETWEEN DATE '2023-07-01' AND DATE '2023-12-20'"


def ticket_label_sql(tag_column: str) -> str:
    """Build the SQL expression that labels an international flight or train ticket by its tag."""
    return f"""CASE WHEN discount_code IS NULL THEN 'organic'
        WHEN lower({tag_column}) LIKE '%loyalty%' THEN 'loyalty'
        WHEN lower({tag_column}) LIKE '%campaign%' THEN 'campaign'
        WHEN lower({tag_column}) LIKE '%affiliate%' THEN 'affiliate'
        WHEN lower({tag_column}) LIKE '%journey%' THEN 'crm'
        ELSE 'other_voucher' END"""


LABELLED = rf"""
WITH tagged AS (
    SELECT f.* REPLACE (CASE WHEN vertical = 'train' THEN category ELSE tag END AS tag),
        coalesce(regexp_full_match(utm_campaign, '\p{{Nd}}+'), false) AS digits
    FROM ({FACTS}) f LEFT JOIN ({CODE_FAMILIES}) ON left(discount_code, 5) = prefix
    WHERE reportable
)
SELECT *, vertical IN ('int_flight', 'train') AS ticket_row,
    CASE WHEN vertical IN ('int_flight', 'train') THEN {ticket_label_sql("tag")}
        WHEN vertical = 'bus' AND discount_code IS NULL THEN 'organic'
        WHEN vertical = 'Inthotel' AND discount = 0 THEN 'organic'
        WHEN vertical = 'hotel' AND t LIKE '%affiliate-guarantee%' THEN 'guarantee_affiliate'
        WHEN t LIKE '%affiliate%' THEN 'affiliate'
        WHEN vertical = 'hotel' AND t LIKE '%guarantee%' AND digits THEN 'guarantee_adwords'
        WHEN vertical = 'hotel' AND t LIKE '%guarantee%' THEN 'guarantee_organic'
        WHEN vertical = 'hotel' AND t LIKE '%cross%' THEN 'cross_sell'
        WHEN t LIKE '%campaign%' THEN 'campaign'
        WHEN t LIKE '%journey%' THEN 'crm'
        WHEN vertical <> 'Inthotel' AND t LIKE '%loyalty%' THEN 'loyalty'
        WHEN vertical = 'Inthotel' AND discount_code LIKE 'slih%' THEN 'loyalty'
        WHEN discount_code IS NOT NULL THEN 'other_voucher'
        ELSE 'organic' END AS label,
    coalesce(digits AND (vertical = 'flight' OR vertical = 'hotel' AND (discount_code IS NULL
        OR t LIKE '%guarantee%' AND t NOT LIKE '%affiliate-guarantee%')), false) AS is_paid
FROM (SELECT *, lower(tag) AS t FROM tagged)
"""


def with_spend(labelled_sql: str, group_keys: str) -> str:
    """Build a query that adds ``spend`` to labelled rows, counting ticket vouchers once per group."""
    return f"""
    SELECT *, CASE WHEN label = 'organic' THEN NULL WHEN NOT ticket_row THEN discount
        WHEN order_id IS NOT NULL AND row_number() OVER (
            PARTITION BY {group_keys}, vertical, order_id, label, discount) = 1 THEN discount END AS spend
    FROM ({labelled_sql})"""


def _rows(vertical: str, extra_columns: str = "") -> str:
    return f"""
    SELECT order_id, order_date, tag, discount_code, discount::DOUBLE AS discount, units, label
        {extra_columns}
    FROM ({LABELLED}) WHERE vertical = '{vertical}'"""


HOTEL_ROWS = _rows("hotel", ", is_paid")
FLIGHT_ROWS = _rows("flight", ", is_paid")
BUS_ROWS = _rows("bus")
INT_FLIGHT_ROWS = _rows("int_flight")
INT_HOTEL_ROWS = _rows("Inthotel")
TRAIN_ROWS = _rows("train")

ATTRIBUTED_FACTS = f"""
SELECT vertical, order_id, order_date, discount_code, discount::DOUBLE AS discount, units, label,
    is_paid, mobile, export_date
FROM ({LABELLED})
"""

TRAIN_CAMPAIGN_ROWS = f"""
SELECT order_id, order_date, tag, discount_code, discount::DOUBLE AS discount, units, mobile
FROM ({LABELLED})
WHERE vertical = 'train' AND order_date {IN_PERIOD}
    AND lower(tag) LIKE '%campaign%' AND lower(tag) NOT LIKE '%loyalty%'
"""
