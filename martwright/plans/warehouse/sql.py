"""DuckDB reference queries that compute the warehouse jobs' expected results for tests."""

from martwright.plans.epidemic.sql import VACCINATION_VIEW

SNAPSHOT_TABLES = {
    "lookups": "lookup_snapshots",
    "partners": "partner_snapshots",
    "items": "stock_item_snapshots",
    "people": "people_snapshots",
}
DATE_KEY = "CAST(strftime(order_date, '%Y%m%d') AS INTEGER)"
LINE_TOTALS = """
    CAST(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS total_before_tax,
    CAST(round(round(quantity * unit_price::DECIMAL(28, 2) * (100 + tax_rate) * 0.01, 6), 2)
         AS DECIMAL(18, 2)) AS total_after_tax
"""

# Master data with a ``day`` column: each table's latest snapshot (sentinel date), or all snapshots.
LATEST_SNAPSHOT_CTES = ", ".join(
    f"""{name} AS (SELECT *, DATE '9999-12-31' AS day FROM {table}
                   WHERE snapshot_date = (SELECT max(snapshot_date) FROM {table}))"""
    for name, table in SNAPSHOT_TABLES.items()
)
ALL_SNAPSHOT_CTES = ", ".join(
    f"{name} AS (SELECT *, snapshot_date AS day FROM {table})"
    for name, table in SNAPSHOT_TABLES.items()
)

EXTRACT_CTES = """
customers AS (SELECT * FROM partners WHERE partner_kind = 'customer'),
suppliers AS (SELECT * FROM partners WHERE partner_kind = 'supplier'),
places AS (
    SELECT city.day, city.lookup_id AS city_id, city.lookup_name AS city_name, state.state_code,
           state.lookup_name AS state_name, country.lookup_name AS country_name, country.formal_name
    FROM lookups city
    LEFT JOIN lookups state ON state.lookup_kind = 'state_province'
         AND state.day = city.day AND state.lookup_id = city.parent_id
    LEFT JOIN lookups country ON country.lookup_kind = 'country'
         AND country.day = city.day AND country.lookup_id = state.parent_id
    WHERE city.lookup_kind = 'city'
), customer_rows AS (
    SELECT c.day, c.partner_id AS id, c.partner_name AS customer_name,
           category.lookup_name AS customer_category_name,
           d.city_name AS delivery_city_name, d.state_code AS delivery_state_code,
           d.state_name AS delivery_state_name, d.country_name AS delivery_country_name,
           d.formal_name AS delivery_formal_name,
           p.city_name AS postal_city_name, p.state_code AS postal_state_code,
           p.state_name AS postal_state_name, p.country_name AS postal_country_name,
           p.formal_name AS postal_formal_name
    FROM customers c
    LEFT JOIN lookups category ON category.lookup_kind = 'customer_category'
         AND category.day = c.day AND category.lookup_id = c.category_id
    LEFT JOIN places d ON d.day = c.day AND d.city_id = c.delivery_city_id
    LEFT JOIN places p ON p.day = c.day AND p.city_id = c.postal_city_id
), supplier_rows AS (
    SELECT s.day, partner_id AS id, partner_name AS supplier_name,
           lookup_name AS supplier_category_name, phone_number, fax_number, website_url
    FROM suppliers s
    LEFT JOIN lookups l ON lookup_kind = 'supplier_category' AND l.day = s.day
         AND lookup_id = category_id
), product_rows AS (
    SELECT i.day, stock_item_id AS id, stock_item_name AS product_name,
           lookup_name AS product_colour, brand AS product_brand, item_size AS product_size
    FROM items i
    LEFT JOIN lookups l ON lookup_kind = 'colour' AND l.day = i.day AND lookup_id = colour_id
), salesperson_rows AS (
    SELECT day, person_id AS id, full_name, preferred_name, logon_name, phone_number, fax_number,
           email_address
    FROM people WHERE is_salesperson
), customer_members AS (
    SELECT * EXCLUDE (id, delivery_state_name, delivery_formal_name, postal_state_name,
                      postal_formal_name)
    FROM customer_rows WHERE customer_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, customer_name ORDER BY id) = 1
), supplier_members AS (
    SELECT * EXCLUDE (id) FROM supplier_rows WHERE supplier_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, supplier_name ORDER BY id) = 1
), product_members AS (
    SELECT * EXCLUDE (id) FROM product_rows WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, product_name ORDER BY id) = 1
), salesperson_members AS (
    SELECT * EXCLUDE (id) FROM salesperson_rows WHERE full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, full_name ORDER BY id) = 1
), city_rows AS (
    SELECT day, delivery_city_name AS city_name, delivery_state_code AS state_code,
           delivery_state_name AS state_name, delivery_country_name AS country_name,
           delivery_formal_name AS country_formal_name
    FROM customer_rows
), city_members AS (
    SELECT * FROM city_rows WHERE city_name || state_name || country_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, city_name, state_name, country_name
                               ORDER BY state_code NULLS LAST, country_formal_name NULLS LAST) = 1
), load_days AS (
    SELECT day FROM customers INTERSECT SELECT day FROM suppliers
    INTERSECT SELECT day FROM items INTERSECT SELECT day FROM salesperson_rows
)"""

# Natural keys for each dimension, and the attributes tracked by SCD Type 2 dimensions.
NATURAL_KEYS = {
    "city": "city_name, state_name, country_name",
    "customer": "customer_name",
    "product": "product_name",
    "salesperson": "full_name",
    "supplier": "supplier_name",
}
DIMENSION_TABLES = {
    "city": "dim_cities",
    "customer": "dim_customers",
    "product": "dim_products",
    "salesperson": "dim_salespeople",
    "supplier": "dim_suppliers",
}
TRACKED_COLUMNS = {
    "customer": """[customer_category_name, delivery_city_name, delivery_state_code,
                    delivery_country_name, postal_city_name, postal_state_code,
                    postal_country_name]""",
    "product": "[product_colour, product_brand, product_size]",
    "supplier": "[supplier_category_name, phone_number, fax_number, website_url]",
}


def _order_lines_ctes(snapshot_date_expr: str) -> str:
    """Build CTEs for order lines joined to a snapshot (``described``) and valid ``facts``."""
    return f"""
    orders AS (SELECT *, {snapshot_date_expr} AS day FROM order_headers),
    logons AS (
        SELECT day, logon_name, min(full_name) AS salesperson_name
        FROM salesperson_members GROUP BY ALL HAVING count(*) = 1
    ), described AS (
        SELECT coalesce(o.order_id, l.order_id) AS order_id, order_line_id, o.day, order_date,
               entered_at, quantity, unit_price, tax_rate, c.partner_name AS customer_name,
               city_name, state_name, country_name, stock_item_name AS product_name,
               s.partner_name AS supplier_name, p.logon_name, salesperson_name,
               CASE WHEN order_line_id IS NULL THEN 'no_lines'
                    WHEN o.order_id IS NULL THEN 'no_order'
                    WHEN order_date IS NULL THEN 'no_date'
                    WHEN c.partner_name IS NULL THEN 'customer'
                    WHEN city_name || state_name || country_name IS NULL THEN 'city'
                    WHEN stock_item_name IS NULL THEN 'product'
                    WHEN s.partner_name IS NULL THEN 'supplier'
                    WHEN salesperson_name IS NULL THEN 'salesperson'
                    WHEN quantity IS NULL OR unit_price IS NULL OR tax_rate IS NULL THEN 'measure'
               END AS reason
        FROM orders o
        FULL JOIN order_lines l ON l.order_id = o.order_id
        LEFT JOIN customers c ON c.day = o.day AND c.partner_id = o.customer_id
        LEFT JOIN places ON places.day = o.day AND city_id = c.delivery_city_id
        LEFT JOIN items i ON i.day = o.day AND i.stock_item_id = l.stock_item_id
        LEFT JOIN suppliers s ON s.day = o.day AND s.partner_id = i.supplier_id
        LEFT JOIN people p ON p.day = o.day AND person_id = salesperson_person_id
        LEFT JOIN logons ON logons.day = o.day AND logons.logon_name = p.logon_name
    ), facts AS (
        SELECT *, {DATE_KEY} AS date_key, {LINE_TOTALS} FROM described WHERE reason IS NULL
    )"""


def _versions(kind: str, days: str = "true", folded: str = "{}") -> str:
    """Build the SCD Type 2 ``<kind>_versions`` CTE from the loads matching the ``days`` predicate.

    Consecutive loads with equal tracked values form one version. ``folded`` is a SQL template that
    normalizes the natural key and tracked values before comparison.
    """
    natural_key = folded.format(NATURAL_KEYS[kind])
    tracked_values = (
        f"list_transform({TRACKED_COLUMNS[kind]}, lambda v: {folded.format('v')})"
    )
    members_cte = f"{kind}_members" if folded == "{}" else f"folded_{kind}_members"
    return f"""
    {kind}_loads AS (
        SELECT day, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day
        FROM (SELECT DISTINCT day FROM {kind}_rows WHERE {days})
    ), {kind}_runs AS (
        SELECT *, {natural_key} AS member, {tracked_values} AS tracked,
               n - row_number() OVER (PARTITION BY member, tracked ORDER BY n) AS run
        FROM {members_cte} JOIN {kind}_loads USING (day)
    ), {kind}_spans AS (
        SELECT * EXCLUDE (day, next_day, member, tracked, run), day AS start_date,
               first_value(next_day) OVER (PARTITION BY member, tracked, run ORDER BY n DESC) - 1
                   AS end_date
        FROM {kind}_runs
        QUALIFY row_number() OVER (PARTITION BY member, tracked, run ORDER BY n) = 1
    ), {kind}_versions AS (
        SELECT row_number() OVER (ORDER BY n, {NATURAL_KEYS[kind]}) AS {kind}_key, * EXCLUDE (n)
        FROM {kind}_spans
    )"""


def _scd1_cte(kind: str, days: str = "true") -> str:
    """Build the ``<kind>_current`` CTE with each member's latest record matching ``days``."""
    return f"""
    {kind}_current AS (
        SELECT row_number() OVER (ORDER BY first_seen, {NATURAL_KEYS[kind]}) AS {kind}_key, *
        FROM (SELECT *, min(day) OVER (PARTITION BY {NATURAL_KEYS[kind]}) AS first_seen
              FROM {kind}_members WHERE {days}
              QUALIFY day = max(day) OVER (PARTITION BY {NATURAL_KEYS[kind]}))
    )"""


def _dimension_as_of_sql(kind: str, day: str) -> str:
    """Return a SQL fragment for the dimension rows that exist after the load on ``day``."""
    if kind in TRACKED_COLUMNS:
        return f"{kind}_versions WHERE start_date <= {day}"
    return f"{kind}_current WHERE first_seen <= {day}"


def _key_remap_join_sql(key: str) -> str:
    """Return the join clause that maps a fact's foreign key to its repaired value."""
    return f"""LEFT JOIN moves to_{key}
               ON to_{key}.fact_column = '{key}' AND to_{key}.key_value = {key}"""


def _snapshot_bounds_sql(kind: str) -> tuple[str, str]:
    return f"(SELECT min(day) FROM {kind}_rows)", f"(SELECT max(day) FROM {kind}_rows)"


def _scd2_preload_sql(kind: str) -> str:
    first, last = _snapshot_bounds_sql(kind)
    return f"""{ALL_SNAPSHOTS}, {_versions(kind, f"day IN ({first}, {last})")}
    SELECT *, CASE count(*) OVER (PARTITION BY {NATURAL_KEYS[kind]})
                   WHEN 2 THEN if(end_date IS NULL, 'changed', 'replaced')
                   ELSE if(end_date IS NULL, if(start_date = {first}, 'kept', 'new'), 'dropped')
              END AS row_action
    FROM {kind}_versions"""


def _scd1_preload_sql(kind: str) -> str:
    first, last = _snapshot_bounds_sql(kind)
    return f"""{ALL_SNAPSHOTS}, {_scd1_cte(kind, f"day IN ({first}, {last})")}
    SELECT * EXCLUDE (day, first_seen), first_seen > {first} AS is_new
    FROM {kind}_current WHERE day = {last}"""


def _scd2_load_sql(kind: str) -> str:
    return f"{ALL_SNAPSHOTS}, {_versions(kind)} FROM {kind}_versions"


def _scd1_load_sql(kind: str) -> str:
    return f"""{ALL_SNAPSHOTS}, {_scd1_cte(kind)}
    SELECT * EXCLUDE (day, first_seen) FROM {kind}_current"""


CURRENT = f"WITH {LATEST_SNAPSHOT_CTES}, {EXTRACT_CTES}"
ALL_SNAPSHOTS = f"WITH RECURSIVE {ALL_SNAPSHOT_CTES}, {EXTRACT_CTES}"
CURRENT_FACTS = CURRENT + "," + _order_lines_ctes("DATE '9999-12-31'")
ORDER_DAYS = """(
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM order_headers
)"""

DIM_DATE_LOAD = f"""
SELECT {DATE_KEY} AS date_key, order_date AS date_value, year(order_date)::SMALLINT AS year_number,
       month(order_date)::TINYINT AS month_number, day(order_date)::TINYINT AS day_number,
       quarter(order_date)::TINYINT AS quarter_number,
       date_trunc('month', order_date)::DATE AS start_of_month,
       last_day(order_date) AS end_of_month, monthname(order_date) AS month_name,
       dayname(order_date) AS day_of_week_name
FROM {ORDER_DAYS}
"""

CUSTOMERS_EXTRACT = f"{CURRENT} SELECT * EXCLUDE (day, id) FROM customer_rows"
SUPPLIERS_EXTRACT = f"{CURRENT} SELECT * EXCLUDE (day, id) FROM supplier_rows"
PRODUCTS_EXTRACT = f"{CURRENT} SELECT * EXCLUDE (day, id) FROM product_rows"
SALESPEOPLE_EXTRACT = f"{CURRENT} SELECT * EXCLUDE (day, id) FROM salesperson_rows"
ORDERS_EXTRACT = f"""{CURRENT_FACTS}
SELECT order_date, quantity, unit_price, tax_rate, customer_name, city_name, state_name,
       country_name, product_name AS stock_item_name, supplier_name, logon_name
FROM described WHERE order_date = (SELECT max(snapshot_date) FROM partner_snapshots)
"""

CITIES_TRANSFORM = _scd1_preload_sql("city")
SALESPEOPLE_TRANSFORM = _scd1_preload_sql("salesperson")
CUSTOMERS_TRANSFORM = _scd2_preload_sql("customer")
PRODUCTS_TRANSFORM = _scd2_preload_sql("product")
SUPPLIERS_TRANSFORM = _scd2_preload_sql("supplier")

CITIES_LOAD = _scd1_load_sql("city")
SALESPEOPLE_LOAD = _scd1_load_sql("salesperson")
CUSTOMERS_LOAD = _scd2_load_sql("customer")
PRODUCTS_LOAD = _scd2_load_sql("product")
SUPPLIERS_LOAD = _scd2_load_sql("supplier")

ORDERS_TRANSFORM = f"""{CURRENT_FACTS}, {", ".join(map(_scd1_cte, NATURAL_KEYS))}
SELECT customer_key, city_key, product_key, salesperson_key, supplier_key, date_key, customer_name,
       city_name, state_name, country_name, product_name, supplier_name, salesperson_name,
       quantity, unit_price, tax_rate, total_before_tax, total_after_tax
FROM facts
JOIN customer_current USING (customer_name)
JOIN city_current USING (city_name, state_name, country_name)
JOIN product_current USING (product_name)
JOIN supplier_current USING (supplier_name)
JOIN salesperson_current ON full_name = salesperson_name
"""

ORDERS_LOAD = f"""{CURRENT_FACTS}
SELECT date_key, count(*) AS fact_rows, sum(quantity)::BIGINT AS quantity,
       sum(total_before_tax)::DECIMAL(28, 2) AS total_before_tax,
       sum(total_after_tax)::DECIMAL(28, 2) AS total_after_tax
FROM (FROM facts UNION ALL FROM facts WHERE date_key = (SELECT min(date_key) FROM facts))
GROUP BY date_key
"""

ORDERS_LATE_RELOAD = f"""{CURRENT_FACTS}
SELECT date_key, count(*) - count(*) FILTER (entered_at >= TIMESTAMP '2024-03-01') AS first_rows,
       count(*) AS final_rows, first_rows < final_rows AS reloaded,
       sum(total_before_tax)::DECIMAL(28, 2) AS total_before_tax
FROM facts GROUP BY date_key
"""

ORDERS_REJECTED = f"""{CURRENT_FACTS}
SELECT order_id, order_line_id, reason FROM described WHERE reason IS NOT NULL
"""

ORDERS_RECONCILIATION = f"""{CURRENT_FACTS}
SELECT order_date, count(DISTINCT order_id) AS order_count, count(*) AS staged_rows,
       count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS staged_amount,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS loaded_amount
FROM (SELECT *, quantity * unit_price::DECIMAL(28, 2) AS amount FROM described)
WHERE reason IS DISTINCT FROM 'no_order' GROUP BY order_date
"""

ALL_RUNS = f"""{ALL_SNAPSHOTS},
{_order_lines_ctes("(SELECT min(day) FROM load_days WHERE day >= order_date)")},
{", ".join(_versions(kind, "day IN (FROM load_days)") for kind in TRACKED_COLUMNS)},
versioned_facts AS (
    SELECT f.*, c.start_date AS customer_start_date, p.start_date AS product_start_date,
           s.start_date AS supplier_start_date
    FROM facts f
    ASOF JOIN customer_versions c ON c.customer_name = f.customer_name AND c.start_date <= f.day
    ASOF JOIN product_versions p ON p.product_name = f.product_name AND p.start_date <= f.day
    ASOF JOIN supplier_versions s ON s.supplier_name = f.supplier_name AND s.start_date <= f.day
)"""

WAREHOUSE_REFRESH = f"""{ALL_RUNS}
SELECT date_key, customer_name, customer_start_date, city_name, state_name, country_name,
       product_name, product_start_date, supplier_name, supplier_start_date, salesperson_name,
       quantity, unit_price, tax_rate, total_before_tax, total_after_tax
FROM versioned_facts
"""

WAREHOUSE_LATE_ARRIVALS = f"""{ALL_RUNS}
SELECT (SELECT min(run.day) FROM load_days run
        WHERE run.day >= greatest(line.day, line.entered_at::DATE)) AS loaded_on,
       {DATE_KEY} AS date_key, customer_start_date, product_start_date, supplier_start_date,
       count(*) AS line_count, sum(total_after_tax)::DECIMAL(28, 2) AS total_after_tax
FROM (FROM versioned_facts
      UNION ALL BY NAME FROM described WHERE reason <> 'no_lines' AND day IS NOT NULL) line
GROUP BY 1, 2, 3, 4, 5
"""

WAREHOUSE_STEPWISE_LOAD = f"""{ALL_RUNS},
{", ".join(_scd1_cte(kind, "day IN (FROM load_days)") for kind in ("city", "salesperson"))}
SELECT run.day AS load_date, 'fact_orders' AS table_name,
       (SELECT count(*) FROM described WHERE day = run.day) AS stage_rows,
       (SELECT count(*) FROM facts WHERE day = run.day AND quantity <> 0) AS preload_rows,
       (SELECT count(*) FROM facts WHERE day <= run.day AND quantity > 0) AS stored_rows,
       (SELECT coalesce(sum(total_after_tax), 0)::DECIMAL(28, 2) FROM facts
        WHERE day <= run.day AND quantity > 0) AS total_after_tax
FROM load_days run
""" + "".join(
    f"""UNION ALL
    SELECT run.day, '{table}', (SELECT count(*) FROM {kind}_rows WHERE day = run.day),
           (SELECT count(*) FROM {_dimension_as_of_sql(kind, "run.day") if kind in TRACKED_COLUMNS else staged}),
           (SELECT count(*) FROM {_dimension_as_of_sql(kind, "run.day")}), NULL
    FROM load_days run
    """
    for kind, table in DIMENSION_TABLES.items()
    for staged in [f"{kind}_members WHERE day = run.day"]
)

REPORTING_CATALOG = f"""{ALL_RUNS},
{", ".join(_scd1_cte(kind, "day IN (FROM load_days)") for kind in ("city", "salesperson"))},
publications (publication_number, last_run, cut_off) AS (
    SELECT 1, max(day), TIMESTAMP '2021-07-01' FROM load_days WHERE day < ANY (FROM load_days)
    UNION ALL SELECT 2, max(day), TIMESTAMP 'infinity' FROM load_days
)
SELECT publication_number, 'fact_orders' AS object_name, count(date_key) AS row_count,
       sum(total_after_tax) AS total_value
FROM publications LEFT JOIN facts ON day <= last_run GROUP BY ALL
UNION ALL SELECT publication_number, 'dim_date', count(DISTINCT date_key), NULL
FROM publications LEFT JOIN facts ON day <= last_run GROUP BY ALL
UNION ALL SELECT publication_number, 'percent_population_vaccinated', count(report_date),
       sum(rolling_people_vaccinated)::DECIMAL(38, 2)
FROM publications LEFT JOIN ({VACCINATION_VIEW}) ON report_date < cut_off GROUP BY ALL
""" + "".join(
    f"""UNION ALL
    SELECT publication_number, '{table}',
           (SELECT count(*) FROM {_dimension_as_of_sql(kind, "last_run")}), NULL
    FROM publications
    """ for kind, table in DIMENSION_TABLES.items()
)

WAREHOUSE_RESTART = f"""
SELECT date_key, count(*) AS fact_rows,
       count(DISTINCT (customer_name, customer_start_date)) AS customer_versions,
       count(DISTINCT (product_name, product_start_date)) AS product_versions,
       count(DISTINCT (supplier_name, supplier_start_date)) AS supplier_versions,
       sum(total_before_tax)::DECIMAL(28, 2) AS total_before_tax,
       sum(total_after_tax)::DECIMAL(28, 2) AS total_after_tax, 0::BIGINT AS orphan_rows
FROM ({WAREHOUSE_REFRESH}) GROUP BY date_key
"""

WAREHOUSE_REBUILD = f"""{CURRENT_FACTS}
SELECT 'dim_date' AS table_name, count(*) AS row_count, min({DATE_KEY})::BIGINT AS lowest_key
FROM {ORDER_DAYS}
UNION ALL SELECT 'dim_cities', count(*), min(1) FROM city_members
UNION ALL SELECT 'dim_customers', count(*), min(1) FROM customer_members
UNION ALL SELECT 'dim_salespeople', count(*), min(1) FROM salesperson_members
UNION ALL SELECT 'dim_products', count(*), min(1) FROM product_members
UNION ALL SELECT 'dim_suppliers', count(*), min(1) FROM supplier_members
UNION ALL SELECT 'fact_orders', count(*), NULL FROM facts
"""

WAREHOUSE_DAILY_RUN = f"""{ALL_SNAPSHOTS},
run_days AS (
    SELECT day FROM (FROM load_days ORDER BY day DESC LIMIT 2)
    WHERE day IN (SELECT order_date FROM order_headers)
),
{_order_lines_ctes("(SELECT day FROM run_days WHERE day = order_date)")},
{", ".join(_versions(kind, "day IN (FROM run_days)") for kind in TRACKED_COLUMNS)},
{", ".join(_scd1_cte(kind, "day IN (FROM run_days)") for kind in ("city", "salesperson"))},
stored (table_name, added_on, end_date) AS (
    SELECT 'dim_customers', start_date, end_date FROM customer_versions
    UNION ALL SELECT 'dim_products', start_date, end_date FROM product_versions
    UNION ALL SELECT 'dim_suppliers', start_date, end_date FROM supplier_versions
    UNION ALL SELECT 'dim_cities', first_seen, NULL FROM city_current
    UNION ALL SELECT 'dim_salespeople', first_seen, NULL FROM salesperson_current
    UNION ALL SELECT 'dim_date', day, NULL FROM run_days
    UNION ALL SELECT 'fact_orders', day, NULL FROM facts
)
SELECT table_name, count(*) FILTER (added_on < (SELECT max(day) FROM load_days)) AS rows_before,
       count(added_on) AS rows_after, count(end_date) AS rows_ended
FROM (VALUES ('dim_date'), ('dim_cities'), ('dim_customers'), ('dim_salespeople'),
             ('dim_products'), ('dim_suppliers'), ('fact_orders')) AS star (table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name
"""

PRODUCTS_HISTORY_CASELESS = f"""{ALL_SNAPSHOTS},
folded_product_members AS (
    SELECT * EXCLUDE (id) FROM product_rows WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, lower(rtrim(product_name, ' ')) ORDER BY id) = 1
), {_versions("product", folded="lower(rtrim({}, ' '))")}
SELECT * EXCLUDE (product_key) FROM product_versions
"""

PRODUCTS_HISTORY_NULL_BLIND = f"""{ALL_SNAPSHOTS}, {_versions("product")},
loaded AS (
    SELECT n, next_day, product_name, row_number() OVER (PARTITION BY product_name ORDER BY n) AS i,
           {{'product_colour': product_colour, 'product_brand': product_brand,
             'product_size': product_size, 'start_date': day}} AS version
    FROM product_members JOIN product_loads USING (day)
), in_force AS (
    FROM loaded WHERE i = 1
    UNION ALL
    SELECT b.n, b.next_day, b.product_name, b.i,
           if(b.n > a.n + 1 OR a.version.product_colour <> b.version.product_colour
              OR a.version.product_brand <> b.version.product_brand
              OR a.version.product_size <> b.version.product_size, b.version, a.version)
    FROM in_force a JOIN loaded b ON b.product_name = a.product_name AND b.i = a.i + 1
)
SELECT product_name, unnest(version), last(next_day ORDER BY n) - 1 AS end_date
FROM in_force GROUP BY product_name, version
"""

PRODUCTS_SAME_DAY_RELOAD = f"""
SELECT * EXCLUDE (product_key)
         REPLACE (last_day(start_date) AS start_date, last_day(end_date + 1) - 1 AS end_date),
       row_number() OVER (PARTITION BY product_name ORDER BY product_key)::INTEGER AS version_number
FROM ({PRODUCTS_LOAD})
"""

PRODUCTS_AS_OF = f"""
SELECT last_day(month) AS as_of_date, versions.* EXCLUDE (product_key)
FROM (SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date),
                                    INTERVAL 1 MONTH)) AS month
      FROM stock_item_snapshots)
JOIN ({PRODUCTS_LOAD}) versions
  ON last_day(month) BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
"""

PRODUCT_ATTRIBUTE_CHANGES = """
WITH attributes AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS n
    FROM (SELECT * REPLACE (colour_id::VARCHAR AS colour_id, supplier_id::VARCHAR AS supplier_id)
          FROM stock_item_snapshots)
    UNPIVOT INCLUDE NULLS (
        value FOR attribute_name IN (stock_item_name, colour_id, brand, item_size, supplier_id)
    )
)
SELECT stock_item_id, b.snapshot_date, attribute_name, a.value AS old_value, b.value AS new_value,
       a.value IS NULL OR b.value IS NULL AS involves_null
FROM attributes a JOIN attributes b USING (stock_item_id, attribute_name)
WHERE b.n = a.n + 1 AND a.value IS DISTINCT FROM b.value
"""

DIMENSION_CHURN = (
    f"{ALL_SNAPSHOTS}, {', '.join(map(_versions, TRACKED_COLUMNS))}"
    + " UNION ALL ".join(f"""
    SELECT '{kind}' AS dimension_name, day AS load_date,
           count(*) FILTER (movement = 'new') AS new_members,
           count(*) FILTER (movement = 'returned') AS returned_members,
           count(*) FILTER (movement = 'changed') AS changed_members,
           count(*) FILTER (movement = 'unchanged') AS unchanged_members,
           count(*) FILTER (movement = 'dropped') AS dropped_members
    FROM {kind}_loads LEFT JOIN (
        SELECT coalesce(b.n, a.n + 1) AS n,
               CASE WHEN b.n IS NULL THEN 'dropped'
                    WHEN b.n = min(b.n) OVER (PARTITION BY b.member) THEN 'new'
                    WHEN a.n IS NULL THEN 'returned'
                    WHEN a.tracked IS DISTINCT FROM b.tracked THEN 'changed'
                    ELSE 'unchanged' END AS movement
        FROM {kind}_runs a FULL JOIN {kind}_runs b ON b.member = a.member AND b.n = a.n + 1
    ) USING (n) GROUP BY day""" for kind in TRACKED_COLUMNS)
)

# Union the legacy warehouse's cities and members into a common schema.
STORED_DIMENSION_CTES = """
WITH named AS (
    SELECT member_kind AS table_name, 'member_key' AS column_name, member_key AS key_value,
           if(member_name IS NULL, NULL, [member_name]) AS name,
           member_kind <> 'salesperson' AS versioned, start_date, end_date,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (end_date)))) AS content
    FROM stored_members WHERE member_kind IN ('customer', 'product', 'supplier', 'salesperson')
    UNION ALL
    SELECT 'stored_cities', 'city_key', city_key,
           if(city_name || state_name || country_name IS NULL, NULL,
              [city_name, state_name, country_name]),
           false, NULL, NULL, to_json(struct_pack(*COLUMNS(*)))
    FROM stored_cities
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n, coalesce(end_date, DATE 'infinity') AS last_day,
           replace(table_name, 'stored_cities', 'city') || '_key' AS fact_column
    FROM named
)"""
FACT_KEYS = [f"{kind}_key" for kind in NATURAL_KEYS]

WAREHOUSE_AUDIT = f"""{STORED_DIMENSION_CTES},
cells AS (
    SELECT 'stored_facts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_facts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'stored_dates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_dates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), faults (table_name, rule_name, column_name, key_value) AS (
    SELECT table_name, 'missing_value', column_name, NULL::BIGINT FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT table_name, 'missing_value', column_name, NULL FROM named WHERE key_value IS NULL
    UNION ALL
    SELECT table_name, 'missing_value', 'start_date', NULL FROM named
    WHERE versioned AND start_date IS NULL
    UNION ALL
    SELECT table_name, 'orphan_fact', column_name, try_cast(cell AS BIGINT) FROM cells
    ANTI JOIN (SELECT fact_column, key_value FROM numbered
               UNION SELECT 'date_key', date_key FROM stored_dates)
           ON fact_column = column_name AND key_value::VARCHAR = cell
    WHERE table_name = 'stored_facts' AND column_name LIKE '%key' AND cell IS NOT NULL
    UNION ALL
    SELECT 'stored_dates', 'repeated_key', 'date_key', date_key FROM stored_dates
    QUALIFY count(date_key) OVER (PARTITION BY date_key) > 1
    UNION ALL
    SELECT table_name, 'repeated_key', column_name, key_value FROM named
    QUALIFY count(key_value) OVER (PARTITION BY table_name, key_value) > 1
    UNION ALL
    SELECT table_name, if(versioned, 'overlapping_version', 'repeated_member'), column_name,
           key_value
    FROM numbered a
    WHERE EXISTS (
        FROM numbered b WHERE b.table_name = a.table_name AND b.name = a.name AND b.n <> a.n
        AND (NOT a.versioned OR (a.start_date <= least(a.last_day, b.last_day)
                                 AND b.start_date <= least(a.last_day, b.last_day)))
    )
)
SELECT *, count(*) AS row_count FROM faults GROUP BY ALL
"""

WAREHOUSE_REPAIR = f"""{STORED_DIMENSION_CTES},
complete AS (
    SELECT *, key_value IS NOT NULL AND (start_date IS NOT NULL OR NOT versioned) AS is_complete
    FROM numbered
), sorted_out AS MATERIALIZED (
    SELECT *, CASE WHEN NOT is_complete OR count(DISTINCT content) OVER by_key > 1
                        THEN 'quarantined'
                   WHEN row_number() OVER (by_key ORDER BY last_day) > 1 THEN 'dropped'
              END AS action_name
    FROM complete WINDOW by_key AS (PARTITION BY table_name, key_value, is_complete)
), compared AS (
    SELECT *, min(key_value) OVER (PARTITION BY table_name, name, if(versioned, start_date, NULL))
                  AS lowest_key
    FROM sorted_out
    WHERE action_name IS NULL AND name IS NOT NULL AND (NOT versioned OR start_date <= last_day)
), moves AS (
    SELECT a.fact_column, a.key_value, coalesce(lowest_key, a.key_value) AS new_key
    FROM sorted_out a LEFT JOIN compared USING (n) WHERE a.action_name IS NULL
), followed AS (
    SELECT date_key, [{", ".join(FACT_KEYS)}] AS old_keys,
           [{", ".join(f"to_{key}.new_key" for key in FACT_KEYS)}] AS new_keys,
           length(date_key::VARCHAR) = 8 AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
           AND quantity::DOUBLE + unit_price + tax_rate + total_before_tax + total_after_tax
               IS NOT NULL AS is_complete
    FROM stored_facts
    {" ".join(_key_remap_join_sql(key) for key in FACT_KEYS)}
), changes (table_name, action_name, key_value, new_key, new_end_date) AS (
    SELECT table_name, action_name, key_value, NULL::BIGINT, NULL::DATE FROM sorted_out
    UNION ALL
    SELECT table_name, 'merged', key_value, lowest_key, NULL FROM compared
    WHERE key_value > lowest_key
    UNION ALL
    SELECT table_name, 'shortened', a.key_value, NULL, min(b.start_date) - 1
    FROM compared a JOIN compared b USING (table_name, name)
    WHERE a.versioned AND a.key_value = a.lowest_key
      AND b.start_date > a.start_date AND b.start_date <= a.last_day
    GROUP BY table_name, a.key_value
    UNION ALL
    SELECT 'stored_facts',
           CASE WHEN is_complete IS NOT TRUE OR list_count(new_keys) < 5 THEN 'quarantined'
                WHEN new_keys <> old_keys THEN 'repointed' END,
           date_key, NULL, NULL
    FROM followed
)
SELECT table_name, action_name, key_value, count(*) AS row_count, new_key, new_end_date
FROM changes WHERE action_name IS NOT NULL GROUP BY ALL
"""

ORDERS_APPEND_DAY = f"""
WITH members AS (
    SELECT member_kind AS kind, if(kind = 'salesperson', logon_name, member_name) AS name,
           min(member_key) AS member_key
    FROM stored_members WHERE end_date IS NULL OR member_kind = 'salesperson'
    GROUP BY ALL HAVING count(DISTINCT member_key) = 1
), cities AS (
    SELECT city_name, state_name, country_name, min(city_key) AS city_key
    FROM stored_cities GROUP BY ALL HAVING count(DISTINCT city_key) = 1
)
FROM stored_facts
UNION ALL
SELECT c.member_key, city_key, p.member_key, e.member_key, s.member_key, {DATE_KEY}, quantity,
       unit_price, tax_rate, {LINE_TOTALS}
FROM ({ORDERS_EXTRACT})
JOIN cities USING (city_name, state_name, country_name)
JOIN members c ON c.kind = 'customer' AND c.name = customer_name
JOIN members p ON p.kind = 'product' AND p.name = stock_item_name
JOIN members s ON s.kind = 'supplier' AND s.name = supplier_name
JOIN members e ON e.kind = 'salesperson' AND e.name = logon_name
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND tax_rate IS NOT NULL
"""
