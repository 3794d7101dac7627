"""DuckDB queries for the clean tables and input validation checks."""

_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def _null_if_missing(column: str) -> str:
    return f"CASE WHEN {column} NOT IN {_NULL_MARKERS} THEN {column} END"


def _parse_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column} >= '0001' THEN try_cast({column} AS DATE) END"""


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


FACTS = f"""
WITH raw AS (
    SELECT 'hotel' AS vertical, booking_id AS id, registered_date AS order_time, channel,
        fulfilled, tag AS raw_tag, discount_code AS code, utm_campaign AS utm,
        discount_code_value::DECIMAL(24, 2) * 10 AS discount, room_nights AS units,
        mobile AS phone, export_date
    FROM hotel_bookings
    UNION ALL BY NAME
    SELECT 'flight' AS vertical, invoice_id AS id, created_date AS order_time, channel,
        invoice_status AS state, discount_code_tag AS raw_tag, discount_code AS code,
        utm_campaign AS utm, discount_amount AS discount, ticket_count AS units, mobile AS phone,
        is_new_user_total AS new_customer, export_date
    FROM flight_invoices
    UNION ALL BY NAME
    SELECT 'bus' AS vertical, book_id AS id, pay_at AS order_time, ticket_status AS state,
        discount_code_tag AS raw_tag, discount_code AS code, utm_tag AS utm,
        discount_amount AS discount, number_of_seats_per_book AS units, export_date
    FROM bus_bookings
    UNION ALL BY NAME
    SELECT 'int_flight' AS vertical, reference_no AS id, booking_date AS order_time,
        discount_code_tag AS raw_tag, discount_name AS code, order_voucher_amount AS discount,
        1 AS units, phone_number AS phone, export_date
    FROM int_flight_tickets
    UNION ALL BY NAME
    SELECT 'Inthotel' AS vertical, booking_id AS id, registered_date AS order_time, channel,
        fulfilled, tag AS raw_tag, discount_code AS code, discount_value AS discount,
        room_nights AS units, mobile AS phone, export_date
    FROM int_hotel_bookings
    UNION ALL BY NAME
    SELECT 'train' AS vertical, order_id AS id, left(paid_at, 10) AS day_text,
        discount_code AS code, coalesce(discount_price, 0) AS discount,
        1 + coalesce({nan_to_null("empty_seat_fraction_per_route")}, 0) AS units,
        mobile_number AS phone, export_date
    FROM train_tickets
)
SELECT vertical, {_null_if_missing("id")} AS order_id, order_time, day_text,
    coalesce(order_time::DATE, {_parse_date("day_text")}) AS order_date,
    {_null_if_missing("channel")} AS sales_channel, {_null_if_missing("state")} AS status, fulfilled,
    {_null_if_missing("raw_tag")} AS tag, lower({_null_if_missing("code")}) AS discount_code,
    {_null_if_missing("utm")} AS utm_campaign, discount, units::DOUBLE AS units,
    right({_null_if_missing("phone")}, 10) AS mobile, new_customer, export_date,
    coalesce(CASE vertical
        WHEN 'hotel' THEN channel IN ('B2C - Domestic', 'Super_App', 'AP', 'Mobile_App',
            'web_app', 'Carrier_App', 'Telesales')
        WHEN 'flight' THEN state = 'issue-succeeded'
            AND channel IN ('Super_App', 'Mobile_App', 'Website', 'Carrier_App', 'Unknown')
        WHEN 'bus' THEN state IS DISTINCT FROM 'FAILED'
        WHEN 'int_flight' THEN id NOT IN {_NULL_MARKERS}
        ELSE true END, false) AS reportable
FROM raw
"""

LEDGER = rf"""
SELECT *, {_parse_date("spend_date")} AS entry_date,
    CASE product WHEN 'Domestic Hotel' THEN 'hotel' WHEN 'Domestic Flight' THEN 'flight'
        WHEN 'Bus' THEN 'bus' WHEN 'Int. Flight' THEN 'int_flight' WHEN 'Int. Hotel' THEN 'Inthotel'
        WHEN 'Train' THEN 'train' WHEN 'Brand' THEN 'brand' END AS vertical,
    CASE WHEN regexp_full_match(bare, '-?[0-9]{{1,12}}(\.[0-9]{{1,2}})?')
        THEN try_cast(bare AS DECIMAL(24, 2)) * 10 END AS cost
FROM (SELECT *, trim(replace(cost_tt, ',', ''), ' ') AS bare FROM spend_ledger)
"""

SPEND = f"""
SELECT row_pos, entry_date AS spend_date, vertical, action_in_channels, channel_type, cost
FROM ({LEDGER}) JOIN channel_map USING (action_in_channels)
WHERE entry_date IS NOT NULL AND vertical IS NOT NULL AND cost IS NOT NULL
"""

CLEAN_SPEND = f"SELECT * REPLACE (cost::DOUBLE AS cost) FROM ({SPEND})"

CODE_FAMILIES = """
SELECT left(lower(discountcode), 5) AS prefix, max(row_pos) AS row_pos,
    first(discountcategory ORDER BY row_pos DESC) AS category, count(*) AS sheet_rows,
    count(DISTINCT discountcategory) AS categories
FROM voucher_codes WHERE discountcode IS NOT NULL GROUP BY 1
"""

DAILY_SALES = f"""
SELECT vertical, order_date, coalesce(sum(units), 0) AS units, count(*) AS fact_rows,
    count(DISTINCT order_id) AS orders
FROM ({FACTS}) WHERE reportable AND order_date IS NOT NULL GROUP BY 1, 2
"""

LEDGER_PROBLEMS = f"""
WITH entries AS (
    SELECT *,
        (SELECT count(*) FROM channel_map m WHERE m.action_in_channels = l.action_in_channels) AS n,
        row_number() OVER (PARTITION BY spend_date, product, action_in_channels, cost_tt, payee,
            team ORDER BY row_pos) AS copy_no
    FROM ({LEDGER}) l
), checked AS (
    SELECT row_pos, unnest([
        CASE WHEN entry_date IS NULL THEN 'bad_date' END,
        CASE WHEN bare IS NULL OR bare = '' THEN 'blank_cost' WHEN cost IS NULL THEN 'bad_cost' END,
        CASE WHEN vertical IS NULL THEN 'unknown_product' END,
        CASE WHEN n = 0 THEN 'unmapped_action' WHEN n > 1 THEN 'multiple_mappings' END,
        CASE WHEN copy_no > 1 THEN 'double_entry' END]) AS problem, spend_date, cost_tt
    FROM entries
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

ORDER_FINDINGS = f"""
SELECT vertical, count(*) AS rows_read,
    count(*) FILTER (order_id IS NULL) AS no_order_id,
    count(*) FILTER (order_date IS NULL) AS no_date,
    count(*) FILTER (units IS NULL OR units <= 0) AS bad_units,
    count(*) FILTER (discount < 0) AS negative_discount,
    count(*) FILTER (discount_code IS NOT NULL AND (discount IS NULL OR discount = 0))
        AS code_without_discount,
    count(*) FILTER (discount_code IS NULL AND discount > 0) AS discount_without_code,
    count(*) FILTER (NOT reportable) AS filtered_out
FROM ({FACTS}) GROUP BY 1
"""
