"""Builders for small test source tables. All names, numbers and notes are synthetic."""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.schemas import SOURCE_SCHEMAS

Rows = Sequence[Mapping[str, object]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
}


def arrow_schema(table: str) -> pa.Schema:
    fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SOURCE_SCHEMAS[table])
    return pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])


def add_file(source_dir: Path | str, table: str, rows: Rows) -> None:
    """Atomically add a Parquet file to a table's directory. Missing columns are written as null."""
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), temp_path)
    temp_path.rename(path)


def write_sources(source_dir: Path, **tables: Rows) -> str:
    """Write every source table, leaving it empty if no rows are provided."""
    for table in SOURCE_SCHEMAS:
        add_file(source_dir, table, tables.get(table, ()))
    return str(source_dir)


def make_records(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the table's leading columns, in schema order."""
    return [dict(zip(arrow_schema(table).names, row)) for row in rows]


def make_clean_master_data(*days: date) -> dict[str, list[dict]]:
    """Build identical daily snapshots of customer 1, supplier 2, stock item 1 and salesperson 1."""
    daily_rows = {
        "lookup_snapshots": [
            (1, "country", "Utopia", None, "Republic of Utopia", None),
            (2, "state_province", "North", "N", None, 1),
            (3, "city", "Ayr", None, None, 2),
        ],
        "partner_snapshots": [
            (1, "customer", "Corner Shop", None, 3, 3),
            (2, "supplier", "Mill"),
        ],
        "stock_item_snapshots": [(1, "Kettle", None, "Brew", "M", 2)],
        "people_snapshots": [
            (1, "Ada Quill", "Ada", "ada", None, None, None, True, 30)
        ],
    }
    return {
        table: make_records(
            table, *((row[0], day, *row[1:]) for day in days for row in rows)
        )
        for table, rows in daily_rows.items()
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality edge-case values so that collisions are frequent.

    Foreign keys reference rows of the wrong kind, names repeat or differ only in case, each
    snapshot table has its own dates, a hot key holds about a third of the rows, and nulls are common.
    """
    rng = random.Random(seed)

    def pick(*values, null_rate=0.1):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_skewed(*values, null_rate=0.05):
        return values[0] if rng.random() < 0.33 else pick(*values, null_rate=null_rate)

    return {
        **_make_edge_case_master_data(rng, pick),
        **_make_edge_case_orders(rng, pick, pick_skewed),
        **_make_edge_case_series(rng, pick, pick_skewed),
        **_make_edge_case_people(rng, pick, pick_skewed),
        **_make_edge_case_stored_star(rng, pick, pick_skewed),
    }


SNAPSHOT_DAYS = [
    date(2023, 12, 29),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 4),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Élan",
    "élan",
    "ÉLAN ",
    " élan",
    "\U0001f600",
    "～",
    "x" * 300,
]
# Synthetic values; those on the second line are intentionally malformed.
COUNT_TEXTS = [
    *(
        "1",
        "7",
        "99",
        "100",
        "-3",
        "+4",
        "007",
        " 12 ",
        "",
        "  ",
        "2147483647",
        "-2147483648",
    ),
    *("2147483648", "12.0", "1,250", "n/a", "1e3", "5\n", "\t5", "٣", "-", 'a"b\r\n'),
]


def _make_edge_case_master_data(rng, pick) -> dict[str, list[dict]]:
    def make_snapshots(table, ids, days, make_row):
        state = {row_id: make_row(row_id) for row_id in ids}
        rows = []
        for day in days:
            for row_id in ids:
                changes = zip(state[row_id], make_row(row_id))
                state[row_id] = [
                    new if rng.random() < 0.15 else old for old, new in changes
                ]
                if rng.random() < (0.98 if table == "lookup_snapshots" else 0.9):
                    rows.append((row_id, day, *state[row_id]))
        return make_records(table, *rows)

    def pick_name(prefix, row_id):
        regular_names = [f"{prefix} {row_id}"] * 14
        return pick(
            *regular_names,
            f"{prefix} 1",
            f"{prefix.upper()} {row_id} ",
            pick(*EDGE_CASE_TEXTS),
            null_rate=0.04,
        )

    def pick_text():
        return pick("a", "b", "A ", pick(*EDGE_CASE_TEXTS), null_rate=0.3)

    def make_lookup(row_id):
        kinds = ("country", "state_province", "city", "colour", "customer_category")
        kind = (*kinds, "supplier_category")[row_id // 4]
        parent_id = pick(
            *[row_id // 4 * 4 - 4 + n for n in range(4)] * 6, row_id, null_rate=0.02
        )
        return (
            kind,
            pick("Ayr", "Ayr", "Bree", "ayr", null_rate=0.02),
            pick_text(),
            pick_text(),
            parent_id,
        )

    def make_partner(row_id):
        kind = "customer" if row_id < 12 else "supplier" if row_id < 18 else "prospect"
        city_ids = [*range(8, 12)] * 4 + [4]
        addresses = pick(*city_ids, null_rate=0.03), pick(*city_ids)
        return (
            kind,
            pick_name(kind, row_id),
            pick(*range(15, 24)),
            *addresses,
            pick_text(),
            pick_text(),
            pick_text(),
        )

    def make_item(row_id):
        supplier_id = pick(*[*range(12, 18)] * 4, 1, null_rate=0.03)
        return (
            pick_name("item", row_id),
            pick(*range(11, 16)),
            pick_text(),
            pick_text(),
            supplier_id,
        )

    def make_person(row_id):
        details = (
            pick_name("person", row_id),
            pick_text(),
            pick_name("logon", row_id),
            pick_text(),
            pick_text(),
            pick_text(),
        )
        return (
            *details,
            pick(*[True] * 6, False, null_rate=0.05),
            pick(-3, 20, 41, 2**31 - 1),
        )

    first, last = SNAPSHOT_DAYS[0], SNAPSHOT_DAYS[-1]
    table_specs = {
        "lookup_snapshots": (
            make_lookup,
            range(24),
            [*SNAPSHOT_DAYS, last + timedelta(2)],
        ),
        "partner_snapshots": (
            make_partner,
            range(19),
            [first - timedelta(9), *SNAPSHOT_DAYS],
        ),
        "stock_item_snapshots": (
            make_item,
            range(16),
            [*SNAPSHOT_DAYS, last + timedelta(1)],
        ),
        "people_snapshots": (make_person, range(10), [first, *SNAPSHOT_DAYS[2:]]),
    }
    return {
        table: make_snapshots(table, ids, days, make_row)
        for table, (make_row, ids, days) in table_specs.items()
    }


def _make_edge_case_orders(rng, pick, pick_skewed) -> dict[str, list[dict]]:
    days = [
        day + timedelta(offset)
        for day in SNAPSHOT_DAYS
        for offset in (0, 0, 1, -28, -29)
    ]
    entry_times = [datetime(2024, 3, 1), datetime(2024, 2, 29, 23, 59, 59, 999999)]
    headers = [
        (
            order_id,
            pick_skewed(*range(14)),
            pick_skewed(*range(11)),
            pick(*days),
            pick(*entry_times, null_rate=0.7),
        )
        for order_id in range(150)
    ]
    prices = [
        Decimal(price)
        for price in ("499.96", "0.10", "0", "1.15", "-2.05", "98765432.10")
    ]
    tax_rates = [Decimal(rate) for rate in ("0.001", "5", "15", "0", "-100", "33.333")]
    lines = [
        (
            line_id,
            pick_skewed(*range(155)),
            pick_skewed(*range(13), 99),
            pick(1, 1, 3, 0, -1, 96000, null_rate=0.04),
            pick(*prices, null_rate=0.04),
            pick(*tax_rates, null_rate=0.04),
        )
        for line_id in range(600)
    ]
    rng.shuffle(headers)
    return {
        "order_headers": make_records("order_headers", *headers),
        "order_lines": make_records("order_lines", *lines),
    }


def _make_edge_case_series(rng, pick, pick_skewed) -> dict[str, list[dict]]:
    locations = [
        "Canada",
        "upper CANADA ",
        "Cañada",
        'Isle, "of"\nMist',
        "",
        "\U0001f600",
        "～",
    ]
    # The range covers a month boundary and a DST transition (02:00 to 03:00 in many time zones).
    days = [
        datetime(2021, 2, 24) + timedelta(offset) for offset in (*range(16), 18, 30)
    ]
    timestamps = [
        *days,
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 1, 12, 0, 0, 1),
    ]
    deaths = [
        (
            pick("L1", ""),
            pick("North", "North", "South", ""),
            pick_skewed(*locations),
            pick(*timestamps, null_rate=0.05),
            pick(200.0, 200.0, 1234.5, 0.0, 0.4, -6.5, 3e9, 1e19),
            pick(0.0, 10.0, 25.0, 2.5, -4.0),
            pick(0.0, 1.0, 8.0, 64.0, 0.5, -2.0),
            pick(*COUNT_TEXTS),
            pick(*COUNT_TEXTS),
        )
        for _ in range(400)
    ]
    doses = [
        (pick_skewed(*locations), pick(*timestamps), pick(*COUNT_TEXTS))
        for _ in range(200)
    ]
    return {
        "epidemic_deaths": make_records(
            "epidemic_deaths", *deaths, *rng.sample(deaths, 20)
        ),
        "epidemic_vaccinations": make_records(
            "epidemic_vaccinations", *doses, *rng.sample(doses, 20)
        ),
    }


def _make_edge_case_people(rng, pick, pick_skewed) -> dict[str, list[dict]]:
    keys = [f"292{number:02d}" for number in range(30)] + [
        "29200 ",
        " 29201",
        "291",
        "292",
        "",
    ]
    patients = [
        (
            pick_skewed(*keys),
            pick(279, 279, 280),
            pick(1, 2),
            pick(279, 280),
            pick(1, 1, 0),
            pick("Ann", "ann", "\U0001f600", "～", null_rate=0.3),
            pick("Bell", "", null_rate=0.3),
            pick(date(1900, 1, 1), date(1980, 5, 6), null_rate=0.3),
            pick("East Clinic", "West Clinic", "", null_rate=0.2),
            pick(date(2020, 1, 1), null_rate=0.6),
        )
        for _ in range(120)
    ]

    def pick_phone():
        suffix = f"{rng.randrange(100, 200):04d}"
        valid = [
            f"(202) 555-{suffix}",
            f"202555{suffix}",
            f" 202/555*{suffix}",
            f"\U0001f600.2555{suffix}",
        ]
        invalid = [
            f"202555{suffix}x",
            f"1-202-555-{suffix}",
            f"202\t555{suffix}",
            "caXlls CAcallsLLS 1",
        ]
        return pick(*valid * 2, *invalid, "000-000-0000", "202.555.01", "", "  ", "\t")

    phone_types = [
        "CELL",
        "HOME",
        "cell",
        "Home",
        "CELL",
        "HOME",
        "CELL ",
        "HOME\n",
        "WORK",
    ]
    timestamps = [
        datetime(1969, 1, 1),
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
    ]
    timestamps += [datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 15)]
    phones = [
        (
            pick_skewed(*keys),
            pick_phone(),
            pick(*phone_types),
            pick(*timestamps, null_rate=0.2),
        )
        for _ in range(250)
    ]

    notes = [
        "due Incl",
        "INCL",
        "incl",
        "not current",
        "Current",
        "invalid",
        "a\nEXCL",
        "pending",
    ]
    notes += [
        "exception",
        "incl ",
        "current\n",
        "ıncl",
        "İNVALID",
        "",
        "x" * 5000 + "incl",
    ]
    days = [date(2023, 4, 30), date(2023, 5, 1), date(2024, 2, 29)]
    recommendations = [
        (
            pick_skewed(*keys),
            pick_skewed("A", "a", "B", "", "C", "D"),
            pick(*notes),
            pick(*days),
        )
        for _ in range(500)
    ]

    titles = ["Salesman", "SALESMAN", "Salesman ", "accountant", "Lead Salesman", ""]
    amounts = [100, 103, 0, -7, 2**31 - 1]
    salaries = [
        (pick_skewed(*range(12)), pick(*titles), pick(*amounts)) for _ in range(60)
    ]
    return {
        "patient_records": make_records("patient_records", *patients, *patients[:9]),
        "patient_phones": make_records("patient_phones", *phones, *phones[:9]),
        "care_recommendations": make_records("care_recommendations", *recommendations),
        "employee_salaries": make_records("employee_salaries", *salaries),
    }


def _make_edge_case_stored_star(rng, pick, pick_skewed) -> dict[str, list[dict]]:
    days = [date(2023, 1, day) for day in (1, 2, 3, 9, 10)]
    name_prefixes = {"customer": "customer", "product": "item", "supplier": "supplier"}
    members = [
        {
            "member_key": pick(*[number] * 8, number % 5, 2**40, null_rate=0.04),
            "member_kind": kind,
            "member_name": pick(*[f"{prefix} {number % 18}"] * 9, "", null_rate=0.04),
            "start_date": pick(*days, null_rate=0.05),
            "end_date": pick(*days, null_rate=0.9 if number < 18 else 0.2),
            "logon_name": pick(f"logon {number}", null_rate=0.04),
        }
        for kind, prefix in {
            **name_prefixes,
            "salesperson": "person",
            "visitor": "person",
        }.items()
        for number in range(36)
    ]
    conflicting_versions = [
        {**row, "end_date": pick(*days, null_rate=0.5)}
        for row in rng.sample(members, 30)
    ]
    place_names = ["Ayr", "Bree", "ayr"]
    locations = [
        (a, None, b, c)
        for a in place_names
        for b in place_names
        for c in (*place_names, None)
    ]
    cities = [
        (pick(*[n] * 9, 3, null_rate=0.03), *locations[n % len(locations)])
        for n in range(42)
    ]

    date_keys = [20230101, 20230102, 20240304, 20230229, 0, 230101, 2**40]
    dates = [
        (key, days[0], pick(2023), 1, 1, 1, days[0], days[0], "")
        for key in date_keys[1::2]
    ]
    amounts = [Decimal("1.00"), Decimal("-2.50")]
    facts = [
        (
            *(pick_skewed(*range(38), null_rate=0.02) for _ in range(5)),
            pick_skewed(*date_keys[:3] * 4, *date_keys),
            pick(1, -1, null_rate=0.02),
            *(pick(*amounts, null_rate=0.01) for _ in range(4)),
        )
        for _ in range(600)
    ]
    return {
        "stored_dates": make_records("stored_dates", *dates, dates[0], (None,)),
        "stored_cities": make_records("stored_cities", *cities, *cities[:2]),
        "stored_members": [*members, *conflicting_versions, *rng.sample(members, 9)],
        "stored_facts": make_records("stored_facts", *facts, *facts[:9]),
    }
