"""Definitions of the warehouse's five dimensions and their source extracts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from operator import attrgetter

from pyspark.sql import DataFrame

from martwright.operators.ordering import first_per_key, lowest
from martwright.operators.scd import ComparisonRule, Dimension
from martwright.plans.warehouse.master_data import (
    CONTACT_COLUMNS,
    SOURCE_ID,
    MasterData,
)
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import SNAPSHOT_DATE, list_snapshot_dates


@dataclass(frozen=True)
class Feed:
    """A dimension's source extract. ``precedence`` breaks ties between duplicate natural keys."""

    dimension: Dimension
    source_rows: Callable[[MasterData], DataFrame]
    extract: Callable[[MasterData], DataFrame]
    precedence: tuple[str, ...] = (SOURCE_ID,)

    def under(self, rule: ComparisonRule) -> "Feed":
        """Return a copy of this feed that uses ``rule`` for change detection."""
        return replace(self, dimension=replace(self.dimension, rule=rule))

    def load_days(self, all_snapshots: MasterData) -> list[date]:
        """Return the snapshot dates on which the source has rows for this dimension."""
        return list_snapshot_dates(self.source_rows(all_snapshots))

    def members(self, master: MasterData, *columns: str) -> DataFrame:
        """Return one row per snapshot date and natural key, optionally limited to ``columns``."""
        return self.members_in(self.extract(master), *columns)

    def members_in(self, extract_df: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate an extract as in `members`, dropping rows with a null in the natural key."""
        columns = columns or self.dimension.columns
        date_columns = [SNAPSHOT_DATE] if SNAPSHOT_DATE in extract_df.columns else []
        key_exprs = self.dimension.identity()
        keyed_df = extract_df.dropna(subset=self.dimension.natural_key).withColumns(
            key_exprs
        )
        projected_df = keyed_df.select(
            *date_columns, *key_exprs, *dict.fromkeys([*columns, *self.precedence])
        )
        deduplicated_df = first_per_key(
            projected_df, [*date_columns, *key_exprs], lowest(*self.precedence)
        )
        return deduplicated_df.select(*date_columns, *columns)

    def stage(
        self, all_snapshots: MasterData, load_dates: Sequence[date], scratch: Scratch
    ) -> DataFrame:
        """Extract members for ``load_dates`` in one pass and stage them, partitioned by date."""
        return scratch.materialize(
            self.members(all_snapshots.during(load_dates)), SNAPSHOT_DATE
        )


CITIES = Feed(
    Dimension(
        name="cities",
        key="city_key",
        natural_key=("city_name", "state_name", "country_name"),
        columns=(
            "city_name",
            "state_code",
            "state_name",
            "country_name",
            "country_formal_name",
        ),
        keeps_history=False,
    ),
    source_rows=attrgetter("customers"),
    extract=MasterData.delivery_cities,
    precedence=("state_code", "country_formal_name"),
)

CUSTOMERS = Feed(
    Dimension(
        name="customers",
        key="customer_key",
        natural_key=("customer_name",),
        columns=(
            "customer_name",
            "customer_category_name",
            "delivery_city_name",
            "delivery_state_code",
            "delivery_country_name",
            "postal_city_name",
            "postal_state_code",
            "postal_country_name",
        ),
        keeps_history=True,
    ),
    source_rows=attrgetter("customers"),
    extract=MasterData.customer_details,
)

SALESPEOPLE = Feed(
    Dimension(
        name="salespeople",
        key="salesperson_key",
        natural_key=("full_name",),
        columns=("full_name", *CONTACT_COLUMNS),
        keeps_history=False,
    ),
    source_rows=attrgetter("salespeople"),
    extract=MasterData.salesperson_details,
)

PRODUCTS = Feed(
    Dimension(
        name="products",
        key="product_key",
        natural_key=("product_name",),
        columns=("product_name", "product_colour", "product_brand", "product_size"),
        keeps_history=True,
    ),
    source_rows=attrgetter("items"),
    extract=MasterData.product_details,
)

SUPPLIERS = Feed(
    Dimension(
        name="suppliers",
        key="supplier_key",
        natural_key=("supplier_name",),
        columns=(
            "supplier_name",
            "supplier_category_name",
            "phone_number",
            "fax_number",
            "website_url",
        ),
        keeps_history=True,
    ),
    source_rows=attrgetter("suppliers"),
    extract=MasterData.supplier_details,
)

FEEDS = (CITIES, CUSTOMERS, SALESPEOPLE, PRODUCTS, SUPPLIERS)


def get_dimension_members(master: MasterData) -> dict[Feed, DataFrame]:
    """Return the members of each of the five dimensions, keyed by feed."""
    return {feed: feed.members(master) for feed in FEEDS}
