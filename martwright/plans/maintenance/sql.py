"""DuckDB reference queries that produce the expected results for the maintenance job tests."""

from martwright.plans.epidemic.sql import ROUNDED_POPULATION, text_count_sql

INSERT_SELECT = f"""
SELECT location_name, report_date::DATE AS report_day, {ROUNDED_POPULATION} AS population,
       {text_count_sql("new_deaths")} AS new_deaths, NULL::DECIMAL(18, 0) AS new_vaccinations
FROM epidemic_deaths
UNION ALL
SELECT location_name, report_date::DATE, NULL, NULL, {text_count_sql("new_vaccinations")}
FROM epidemic_vaccinations
"""

UPSERT_BY_KEY = """
WITH batch AS (FROM patient_phones WHERE date_updated >= TIMESTAMP '2024-01-01')
FROM batch
UNION ALL
FROM (FROM patient_phones EXCEPT ALL FROM batch) ANTI JOIN batch USING (master_key, phone_type)
"""

UPDATE_FROM_JOIN = """
WITH earliest AS (FROM people_snapshots QUALIFY snapshot_date = min(snapshot_date) OVER ()),
latest AS (FROM people_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ())
SELECT person_id, earliest.full_name, latest.phone_number, latest.fax_number, latest.email_address,
       true AS was_matched
FROM earliest JOIN latest USING (person_id)
UNION ALL
SELECT person_id, full_name, phone_number, fax_number, email_address, false
FROM earliest ANTI JOIN latest USING (person_id)
"""

PUBLISH_SNAPSHOT = """
WITH passing AS (
    SELECT snapshot_date FROM stock_item_snapshots GROUP BY snapshot_date
    HAVING count(*) = count(DISTINCT stock_item_name)
        OR snapshot_date < (SELECT max(snapshot_date) FROM stock_item_snapshots)
)
SELECT stock_item_name, stock_item_id, snapshot_date, brand, item_size
FROM stock_item_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM passing) AND stock_item_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_item_name ORDER BY stock_item_id) = 1
"""

ASSIGN_SURROGATE_KEYS = """
SELECT partner_name AS customer_name, min(snapshot_date) AS first_seen,
       row_number() OVER (ORDER BY first_seen, partner_name) AS customer_key
FROM partner_snapshots WHERE partner_kind = 'customer' AND partner_name IS NOT NULL
GROUP BY partner_name
"""
