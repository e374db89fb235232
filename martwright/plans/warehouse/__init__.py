"""The order warehouse: a star schema loaded from operational snapshots and orders."""

from martwright.plans.warehouse.audit import warehouse_audit
from martwright.plans.warehouse.calendar import dim_date_load
from martwright.plans.warehouse.catalog import (
    reporting_catalog,
    warehouse_register,
    warehouse_store_sheets,
)
from martwright.plans.warehouse.dimensions import (
    cities_load,
    cities_transform,
    customers_load,
    customers_transform,
    products_load,
    products_transform,
    salespeople_load,
    salespeople_transform,
    suppliers_load,
    suppliers_transform,
)
from martwright.plans.warehouse.facts import (
    orders_late_reload,
    orders_load,
    orders_reconciliation,
    orders_rejected,
    orders_transform,
)
from martwright.plans.warehouse.history import (
    dimension_churn,
    product_attribute_changes,
    products_as_of,
    products_history_caseless,
    products_history_null_blind,
    products_same_day_reload,
)
from martwright.plans.warehouse.legacy import orders_append_day
from martwright.plans.warehouse.repair import warehouse_repair

__all__ = [
    "warehouse_register",
    "warehouse_store_sheets",
    "warehouse_audit",
    "warehouse_repair",
    "orders_append_day",
    "reporting_catalog",
    "dim_date_load",
    "cities_transform",
    "customers_transform",
    "salespeople_transform",
    "products_transform",
    "suppliers_transform",
    "cities_load",
    "customers_load",
    "salespeople_load",
    "products_load",
    "suppliers_load",
    "orders_transform",
    "orders_load",
    "orders_late_reload",
    "orders_rejected",
    "orders_reconciliation",
    "product_attribute_changes",
    "products_history_null_blind",
    "products_history_caseless",
    "products_same_day_reload",
    "products_as_of",
    "dimension_churn",
]
