"""DuckDB reference queries that the tests use to verify the data quality reports."""

from martwright.plans.warehouse.sql import CURRENT, ORDER_DAYS

CHECK_PRIMARY_KEY = """
SELECT key_name, snapshot_date, key_value, if(key_value IS NULL, 'null', 'duplicate') AS violation,
       count(*) AS row_count
FROM (
    SELECT partner_kind, snapshot_date, partner_name FROM partner_snapshots
    WHERE partner_kind IN ('customer', 'supplier')
    UNION ALL SELECT 'product', snapshot_date, stock_item_name FROM stock_item_snapshots
    UNION ALL SELECT 'logon', snapshot_date, logon_name FROM people_snapshots WHERE is_salesperson
    UNION ALL
    SELECT 'salesperson', snapshot_date, full_name FROM people_snapshots WHERE is_salesperson
) AS keys (key_name, snapshot_date, key_value)
GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""{CURRENT}
SELECT reference_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'line_order', order_id FROM order_lines ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'line_item', stock_item_id
    FROM order_lines ANTI JOIN items USING (stock_item_id)
    UNION ALL SELECT 'order_customer', customer_id
    FROM order_headers ANTI JOIN customers ON partner_id = customer_id
    UNION ALL SELECT 'order_person', salesperson_person_id
    FROM order_headers ANTI JOIN people ON person_id = salesperson_person_id
    UNION ALL SELECT 'item_supplier', supplier_id
    FROM items ANTI JOIN suppliers ON partner_id = supplier_id
    UNION ALL SELECT 'customer_city', delivery_city_id
    FROM customers ANTI JOIN places ON city_id = delivery_city_id
) AS missing (reference_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def _not_null_check_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS rule_name,
           NULL::INTEGER AS max_length, count(*) AS checked_rows,
           count(*) - count({column}) AS violations
    FROM {table}"""


def _lengths(table: str, **max_lengths: int) -> list[str]:
    return [
        f"""SELECT '{table}', '{column}', 'max_length', {max_length}, count(*),
                   count(*) FILTER (length({column}) > {max_length}) FROM {table}"""
        for column, max_length in max_lengths.items()
    ]


CHECK_COLUMNS = " UNION ALL ".join(
    [
        _not_null_check_sql("order_headers", "order_date"),
        *(
            _not_null_check_sql("order_lines", column)
            for column in ("quantity", "unit_price", "tax_rate")
        ),
        *_lengths("partner_snapshots", partner_name=100, website_url=256),
        *_lengths("partner_snapshots", phone_number=20, fax_number=20),
        *_lengths("stock_item_snapshots", stock_item_name=100, brand=50, item_size=20),
        *_lengths("people_snapshots", full_name=50, preferred_name=50, logon_name=50),
        *_lengths(
            "people_snapshots", phone_number=20, fax_number=20, email_address=256
        ),
    ]
)

EMPTY_EXTRACT_GUARD = f"""
SELECT order_date, count(order_id) AS staged_rows, if(staged_rows = 0, 50001, NULL) AS error_code,
       if(staged_rows = 0, 'No records found. Check with source system.', NULL) AS error_message
FROM {ORDER_DAYS} LEFT JOIN order_headers USING (order_date) LEFT JOIN order_lines USING (order_id)
GROUP BY order_date
"""

CHECK_LOOKALIKE_NAMES = f"""{CURRENT}
SELECT key_name, lower(rtrim(name, ' ')) AS folded_name, count(DISTINCT name) AS spellings,
       count(*) AS row_count
FROM (
    SELECT 'customer', customer_name FROM customer_rows
    UNION ALL SELECT 'supplier', supplier_name FROM supplier_rows
    UNION ALL SELECT 'product', product_name FROM product_rows
    UNION ALL SELECT 'salesperson', full_name FROM salesperson_rows
) AS names (key_name, name)
GROUP BY ALL HAVING spellings > 1
"""

DUPLICATE_ORDER_LINES = """
SELECT order_id, stock_item_id, quantity, unit_price, tax_rate, min(order_line_id) AS first_line_id,
       count(*) - 1 AS repeats,
       (repeats * quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS repeated_amount
FROM order_lines WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL
GROUP BY order_id, stock_item_id, quantity, unit_price, tax_rate HAVING count(*) > 1
"""

ORDER_ENTRY_LAG = """
SELECT DISTINCT days_late, count(*) OVER (PARTITION BY days_late) AS order_count,
       100 * cume_dist() OVER (ORDER BY days_late) AS entered_percentage
FROM (SELECT (entered_at::DATE - order_date)::INTEGER AS days_late FROM order_headers)
WHERE days_late IS NOT NULL
"""
