"""Sales reports, estimates and forecasts."""

from martwright.plans.sales.activity import (
    customer_latest_order,
    sales_as_was_and_as_is,
    unsold_products,
)
from martwright.plans.sales.estimates import (
    approx_buyers_per_item,
    approx_frequent_items,
    approx_order_value_quantiles,
)
from martwright.plans.sales.forecast import (
    product_demand_backtest,
    product_demand_forecast,
)
from martwright.plans.sales.reports import (
    sales_by_category_month,
    sales_by_geography,
    salesperson_running_sales,
    supplier_quarterly_sales,
    top_products_by_month,
)

__all__ = [
    "sales_by_category_month",
    "sales_by_geography",
    "top_products_by_month",
    "salesperson_running_sales",
    "supplier_quarterly_sales",
    "sales_as_was_and_as_is",
    "customer_latest_order",
    "unsold_products",
    "approx_buyers_per_item",
    "approx_order_value_quantiles",
    "approx_frequent_items",
    "product_demand_forecast",
    "product_demand_backtest",
]
