"""Customers, suppliers, products and salespeople, denormalized from the snapshot tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.joins import join_lookups
from martwright.sources.snapshots import (
    SNAPSHOT_DATE,
    earliest_snapshot,
    get_latest_snapshot_date,
    latest_snapshot,
    snapshot_on,
)
from martwright.sources.tables import read_table

SOURCE_ID = "source_id"
LOCATION_COLUMNS = (
    "city_name",
    "state_code",
    "state_name",
    "country_name",
    "formal_name",
)
CONTACT_COLUMNS = (
    "preferred_name",
    "logon_name",
    "phone_number",
    "fax_number",
    "email_address",
)


class MasterData:
    """Master data for a single snapshot date, or for all dates at once.

    With ``every_day``, ``snapshot_date`` is included in each result and join key, so a backfill
    extracts once rather than once per day. Ids only match rows of their own kind, and unmatched
    rows are kept with null lookup columns. Tables are read lazily.
    """

    def __init__(
        self, table_reader: Callable[[str], DataFrame], every_day: bool = True
    ):
        self._table_named = table_reader
        self.day_columns = [SNAPSHOT_DATE] if every_day else []

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, **overrides: DataFrame
    ) -> "MasterData":
        """Read all snapshots from ``source_dir``, substituting any ``overrides`` by table name."""
        read_source = partial(read_table, spark, source_dir)
        return cls(
            lambda name: overrides[name] if name in overrides else read_source(name)
        )

    def current_date(self) -> date:
        """Return the latest partner snapshot date, or today if there is none."""
        return get_latest_snapshot_date(self.partners) or date.today()

    def during(self, snapshot_dates: Sequence[date]) -> "MasterData":
        """Filter each table to ``snapshot_dates``, keeping the snapshot date column."""
        date_filter = col(SNAPSHOT_DATE).isin(list(snapshot_dates))
        return MasterData(lambda name: self._table_named(name).filter(date_filter))

    def latest(self) -> "MasterData":
        """Select each table's own latest snapshot."""
        return self._one_day(latest_snapshot)

    def earliest(self) -> "MasterData":
        """Select each table's own earliest snapshot."""
        return self._one_day(earliest_snapshot)

    def on(self, day: date) -> "MasterData":
        """Select each table's snapshot for ``day``."""
        return self._one_day(partial(snapshot_on, day=day))

    @cached_property
    def lookups(self) -> DataFrame:
        return self._table_named("lookup_snapshots")

    @cached_property
    def partners(self) -> DataFrame:
        return self._table_named("partner_snapshots")

    @cached_property
    def items(self) -> DataFrame:
        return self._table_named("stock_item_snapshots")

    @cached_property
    def people(self) -> DataFrame:
        return self._table_named("people_snapshots")

    @cached_property
    def customers(self) -> DataFrame:
        return self.partners.filter("partner_kind = 'customer'")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.partners.filter("partner_kind = 'supplier'")

    @cached_property
    def salespeople(self) -> DataFrame:
        return self.people.filter("is_salesperson")

    @cached_property
    def places(self) -> DataFrame:
        """A lookup from ``city_id`` to the city, state and country `LOCATION_COLUMNS`."""
        countries = self._lookup("country", "country_id", "country_name", "formal_name")
        states = self._lookup(
            "state_province",
            "state_id",
            "state_name",
            "state_code",
            "parent_id AS country_id",
        )
        cities = self._lookup("city", "city_id", "city_name", "parent_id AS state_id")
        states = self.follow(states, "state_id", country_id=countries)
        cities = self.follow(cities, "city_id", state_id=states)
        return cities.select(*self.day_columns, "city_id", *LOCATION_COLUMNS)

    def customer_details(self) -> DataFrame:
        """Return customers with their category and their delivery and postal locations."""
        delivery_locations = self._places_as("delivery")
        postal_locations = self._places_as("postal")
        joined_df = self.follow(
            self.customers,
            "partner_id",
            category_id=self._lookup(
                "customer_category", "category_id", "customer_category_name"
            ),
            delivery_city_id=delivery_locations,
            postal_city_id=postal_locations,
        )
        address_columns = [
            f"{prefix}_{name}"
            for prefix in ("delivery", "postal")
            for name in LOCATION_COLUMNS
        ]
        name_exprs = ("partner_name AS customer_name", "customer_category_name")
        return self._extract(joined_df, "partner_id", *name_exprs, *address_columns)

    def delivery_cities(self) -> DataFrame:
        """Return the cities used in at least one customer's delivery address."""
        city_ids = self.customers.selectExpr(
            *self.day_columns, "delivery_city_id AS city_id"
        )
        cities = self.places.join(city_ids.distinct(), city_ids.columns, "left_semi")
        return self._extract(
            cities,
            "city_id",
            *LOCATION_COLUMNS[:-1],
            "formal_name AS country_formal_name",
        )

    def supplier_details(self) -> DataFrame:
        """Return suppliers with their category and contact details."""
        categories = self._lookup(
            "supplier_category", "category_id", "supplier_category_name"
        )
        return self._extract(
            self.follow(self.suppliers, "partner_id", category_id=categories),
            "partner_id",
            "partner_name AS supplier_name",
            "supplier_category_name",
            "phone_number",
            "fax_number",
            "website_url",
        )

    def product_details(self) -> DataFrame:
        """Return stock items with their colour, brand and size."""
        colours = self._lookup("colour", "colour_id", "product_colour")
        return self._extract(
            self.follow(self.items, "stock_item_id", colour_id=colours),
            "stock_item_id",
            "stock_item_name AS product_name",
            "product_colour",
            "brand AS product_brand",
            "item_size AS product_size",
        )

    def salesperson_details(self) -> DataFrame:
        """Return the names and contact details of the people flagged as salespeople."""
        return self._extract(
            self.salespeople, "person_id", "full_name", *CONTACT_COLUMNS
        )

    def follow(self, df: DataFrame, row_id: str, **lookups: DataFrame) -> DataFrame:
        """Left join each lookup to ``df``, using its keyword name as the join key."""
        joins = [(lookup, [*self.day_columns, key]) for key, lookup in lookups.items()]
        return join_lookups(df, joins, row_id=row_id)

    def _one_day(
        self, select_snapshot: Callable[[DataFrame], DataFrame]
    ) -> "MasterData":
        return MasterData(
            lambda name: select_snapshot(self._table_named(name)), every_day=False
        )

    def _lookup(
        self, kind: str, id_alias: str, name_alias: str, *extra_columns: str
    ) -> DataFrame:
        return self.lookups.filter(col("lookup_kind") == kind).selectExpr(
            *self.day_columns,
            f"lookup_id AS {id_alias}",
            f"lookup_name AS {name_alias}",
            *extra_columns,
        )

    def _places_as(self, prefix: str) -> DataFrame:
        return self.places.toDF(
            *self.day_columns,
            *(f"{prefix}_{name}" for name in ("city_id", *LOCATION_COLUMNS)),
        )

    def _extract(self, df: DataFrame, id_column: str, *columns: str) -> DataFrame:
        return df.selectExpr(*self.day_columns, f"{id_column} AS {SOURCE_ID}", *columns)
