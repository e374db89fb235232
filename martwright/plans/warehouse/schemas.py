"""Schemas for the warehouse's fact and intermediate tables. Dimensions define their own."""

from martwright.operators.scd import ROW_ACTION, Dimension

_FACT_KEYS = """
    customer_key bigint NOT NULL, city_key bigint NOT NULL, product_key bigint NOT NULL,
    salesperson_key bigint NOT NULL, supplier_key bigint NOT NULL, date_key int NOT NULL
"""
_FACT_NAMES = """
    customer_name string, city_name string, state_name string, country_name string,
    product_name string, supplier_name string, salesperson_name string
"""
_MEASURES = """
    quantity int NOT NULL, unit_price decimal(18,2) NOT NULL, tax_rate decimal(18,3) NOT NULL,
    total_before_tax decimal(18,2) NOT NULL, total_after_tax decimal(18,2) NOT NULL
"""

FACT_SCHEMA = f"{_FACT_KEYS}, {_MEASURES}"
FACT_PRELOAD_SCHEMA = f"{_FACT_KEYS}, {_FACT_NAMES}, {_MEASURES}"
STREAMED_FACT_SCHEMA = f"order_line_id bigint, date_key int, {_FACT_NAMES}, {_MEASURES}"

QUARANTINE_SCHEMA = "order_id bigint, order_line_id bigint, reason string"
REJECT_SCHEMA = f"{QUARANTINE_SCHEMA}, date_key int"
LEDGER_SCHEMA = "order_id bigint, order_line_id bigint, date_key int"

EXTRACT_SCHEMAS = {
    "customers": """
        customer_name string, customer_category_name string,
        delivery_city_name string, delivery_state_code string, delivery_state_name string,
        delivery_country_name string, delivery_formal_name string,
        postal_city_name string, postal_state_code string, postal_state_name string,
        postal_country_name string, postal_formal_name string
    """,
    "suppliers": """
        supplier_name string, supplier_category_name string, phone_number string,
        fax_number string, website_url string
    """,
    "products": """
        product_name string, product_colour string, product_brand string, product_size string
    """,
    "salespeople": """
        full_name string, preferred_name string, logon_name string, phone_number string,
        fax_number string, email_address string
    """,
    "orders": """
        order_date date, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3),
        customer_name string, city_name string, state_name string, country_name string,
        stock_item_name string, supplier_name string, logon_name string
    """,
}
# Staging tables also include source IDs, used to deduplicate by name and identify rejected rows.
STAGE_IDS = {
    name: ("order_id", "order_line_id") if name == "orders" else ("source_id",)
    for name in EXTRACT_SCHEMAS
}
STAGE_SCHEMAS = {
    name: ", ".join([schema, *(f"{column} bigint" for column in STAGE_IDS[name])])
    for name, schema in EXTRACT_SCHEMAS.items()
}


def preload_schema(dimension: Dimension) -> str:
    """Return the dimension's schema plus a column for each row's action in the next load."""
    action_field = (
        f"{ROW_ACTION} string" if dimension.keeps_history else "is_new boolean"
    )
    return f"{dimension.schema}, {action_field}"
