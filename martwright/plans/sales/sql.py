"""DuckDB reference queries that the tests use to verify the sales jobs' results."""

from martwright.plans.warehouse.sql import CURRENT, CURRENT_FACTS

MONTH = "date_trunc('month', order_date)::DATE"
AMOUNT = "sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2)"

SALES_BY_CATEGORY_MONTH = f"""{CURRENT_FACTS}
SELECT {MONTH} AS start_of_month, customer_category_name, count(*) AS fact_rows,
       count(DISTINCT customer_name) AS customer_count, sum(quantity)::BIGINT AS quantity,
       {AMOUNT} AS total_before_tax, sum(total_after_tax)::DECIMAL(28, 2) AS total_after_tax
FROM facts JOIN customer_members USING (customer_name) GROUP BY ALL
"""

SALES_BY_GEOGRAPHY = f"""{CURRENT_FACTS}
SELECT CASE grouping(country_name, state_name, city_name)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
       END AS geo_level,
       country_name, state_name, city_name, count(*) AS fact_rows, {AMOUNT} AS total_before_tax
FROM facts GROUP BY ROLLUP (country_name, state_name, city_name) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_MONTH = f"""{CURRENT_FACTS}
SELECT start_of_month,
       row_number() OVER (PARTITION BY start_of_month
                          ORDER BY total_before_tax DESC, product_name)::INTEGER AS sales_rank,
       product_name, quantity, total_before_tax
FROM (SELECT {MONTH} AS start_of_month, product_name, sum(quantity)::BIGINT AS quantity,
             {AMOUNT} AS total_before_tax
      FROM facts GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

SALESPERSON_RUNNING_SALES = f"""{CURRENT_FACTS}
SELECT *,
       sum(day_sales) OVER (PARTITION BY salesperson_name, {MONTH}
                            ORDER BY order_date)::DECIMAL(28, 2) AS month_to_date,
       sum(day_sales) OVER (PARTITION BY salesperson_name
                            ORDER BY order_date)::DECIMAL(28, 2) AS running_sales
FROM (SELECT salesperson_name, order_date, {AMOUNT} AS day_sales FROM facts GROUP BY ALL)
"""

SUPPLIER_QUARTERLY_SALES = f"""{CURRENT_FACTS}
SELECT *, 100 * total_before_tax::DOUBLE
          / nullif(sum(total_before_tax) OVER (PARTITION BY year_number, quarter_number), 0)::DOUBLE
          AS share_percentage
FROM (SELECT supplier_name, year(order_date)::INTEGER AS year_number,
             quarter(order_date)::INTEGER AS quarter_number,
             count(DISTINCT product_name) AS product_count, {AMOUNT} AS total_before_tax,
             sum(total_after_tax - total_before_tax)::DECIMAL(28, 2) AS tax_amount
      FROM facts GROUP BY ALL)
"""

SALES_AS_WAS_AND_AS_IS = f"""
WITH brands AS (
    SELECT snapshot_date, stock_item_name, brand FROM stock_item_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, stock_item_name
                               ORDER BY stock_item_id) = 1
), orders AS (
    SELECT order_id, (SELECT min(snapshot_date) FROM stock_item_snapshots
                      WHERE snapshot_date >= order_date) AS snapshot_date
    FROM order_headers
)
SELECT earlier.brand AS brand_then, latest.brand AS brand_now,
       latest.snapshot_date IS NOT NULL AS still_listed, count(*) AS line_count,
       {AMOUNT} AS total_before_tax
FROM order_lines
JOIN orders USING (order_id)
JOIN stock_item_snapshots USING (stock_item_id, snapshot_date)
JOIN brands earlier USING (stock_item_name, snapshot_date)
LEFT JOIN (FROM brands WHERE snapshot_date = (SELECT max(snapshot_date) FROM brands)) latest
     USING (stock_item_name)
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL
"""

CUSTOMER_LATEST_ORDER = f"""{CURRENT},
latest AS (
    SELECT customer_id, order_id, order_date, count(*) OVER (PARTITION BY customer_id) AS orders
    FROM order_headers WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
)
SELECT partner_id AS customer_id, partner_name AS customer_name, coalesce(orders, 0) AS order_count,
       order_id AS last_order_id, order_date AS last_order_date,
       if(order_id IS NULL, NULL, coalesce(amount, 0)) AS last_order_value,
       (snapshot_date - order_date)::INTEGER AS days_since
FROM customers
LEFT JOIN latest ON latest.customer_id = partner_id
LEFT JOIN (SELECT order_id, {AMOUNT} AS amount FROM order_lines GROUP BY ALL) USING (order_id)
"""

UNSOLD_PRODUCTS = f"""{CURRENT},
sales AS (
    SELECT stock_item_id, max(order_date) AS last_sold_on
    FROM order_lines JOIN order_headers USING (order_id)
    WHERE quantity > 0 AND order_date <= (SELECT max(snapshot_date) FROM items) GROUP BY ALL
)
SELECT stock_item_id, stock_item_name, partner_name AS supplier_name, last_sold_on
FROM items LEFT JOIN suppliers ON partner_id = supplier_id LEFT JOIN sales USING (stock_item_id)
WHERE last_sold_on IS NULL OR last_sold_on < items.snapshot_date - 29
"""

APPROX_FREQUENT_ITEMS = """
SELECT stock_item_id, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM order_lines WHERE stock_item_id IS NOT NULL
GROUP BY stock_item_id QUALIFY 100 * approx_lines >= total_lines
"""

# Exact values for validating the two sketch-based estimates.
EXACT_BUYERS_PER_ITEM = """
SELECT stock_item_id, count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM order_lines JOIN order_headers USING (order_id)
WHERE stock_item_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
"""
ORDER_VALUES_BY_MONTH = f"""
SELECT start_of_month, list(order_value ORDER BY order_value)
FROM (SELECT {MONTH} AS start_of_month, order_id, {AMOUNT} AS order_value
      FROM order_lines JOIN order_headers USING (order_id) GROUP BY ALL)
WHERE start_of_month IS NOT NULL AND order_value IS NOT NULL GROUP BY ALL
"""
