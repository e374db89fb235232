"""DuckDB reference queries for testing each streaming job's output after all rows have arrived."""

from martwright.plans.epidemic.sql import text_count_sql
from martwright.plans.patients.sql import FORMATTED_PHONE, PATIENTS, build_scorecard_sql
from martwright.plans.warehouse.sql import CURRENT_FACTS, LINE_TOTALS, PRODUCTS_LOAD

STREAM_FACT_LOAD = f"""{CURRENT_FACTS}
SELECT order_line_id, date_key, customer_name, city_name, state_name, country_name, product_name,
       supplier_name, salesperson_name, quantity, unit_price, tax_rate, total_before_tax,
       total_after_tax
FROM facts
"""

STREAM_DAILY_ORDER_TOTALS = f"""
SELECT order_date, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(total_before_tax)::DECIMAL(28, 2) AS total_before_tax,
       sum(total_after_tax)::DECIMAL(28, 2) AS total_after_tax
FROM (SELECT *, {LINE_TOTALS} FROM order_lines JOIN order_headers USING (order_id))
WHERE order_date IS NOT NULL AND total_after_tax IS NOT NULL GROUP BY order_date
"""

STREAM_PRODUCT_HISTORY = PRODUCTS_LOAD

# Surrogate keys are excluded because they depend on arrival order.
LATEST_SALESPEOPLE = """
SELECT full_name, preferred_name, logon_name, phone_number, fax_number, email_address,
       snapshot_date AS last_seen
FROM people_snapshots WHERE is_salesperson AND full_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY snapshot_date DESC, person_id) = 1
"""

STREAM_LATEST_PHONE = f"""{PATIENTS}
SELECT master_key, {FORMATTED_PHONE} AS phone_number, date_updated FROM newest
"""

STREAM_QUALITY_SCORECARD = build_scorecard_sql(
    "prot_code, date_trunc('month', evaluated_on)::DATE AS start_of_month"
)

STREAM_ROLLING_VACCINATIONS = f"""
SELECT *, sum(doses) OVER (PARTITION BY location_name ORDER BY report_day)::BIGINT AS rolling_doses
FROM (SELECT location_name, report_date::DATE AS report_day,
             sum({text_count_sql("new_vaccinations")})::BIGINT AS doses
      FROM epidemic_vaccinations GROUP BY ALL)
WHERE location_name IS NOT NULL AND report_day IS NOT NULL AND doses IS NOT NULL
"""

STREAM_PEAK_INFECTION = """
SELECT location_name, population, max(total_cases) AS highest_infection_count,
       min(report_date) FILTER (total_cases = highest) AS peak_date,
       highest_infection_count / nullif(population, 0) * 100 AS infection_percentage
FROM (SELECT *, max(total_cases) OVER (PARTITION BY location_name, population) AS highest
      FROM epidemic_deaths)
GROUP BY location_name, population
"""
