"""Tests for epidemic, patient and workforce jobs, with synthetic data and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.plans import epidemic, maintenance, patients, workforce
from martwright.plans.maintenance import published_rows
from tests.comparing import sort_rows, collect_sorted
from tests.tables import add_file, make_records, write_sources

DAYS = [datetime(2021, 1, day) for day in (1, 2, 3, 4)]
SERIES_COLUMNS = ["location_name", "report_date"]


@pytest.fixture
def one_country(tmp_path):
    deaths = [("X", "North", "Ayr", day, 200.0) for day in DAYS]
    doses = zip(["Ayr"] * 5, [*DAYS[:3], *DAYS[2:]], ["50", None, "20", "30", "150"])
    return write_sources(
        tmp_path / "sources",
        epidemic_deaths=make_records("epidemic_deaths", *deaths),
        epidemic_vaccinations=make_records("epidemic_vaccinations", *doses),
    )


def test_reports_with_same_timestamp_share_running_total(spark, one_country):
    totals = epidemic.rolling_vaccinations(spark, one_country, location="AY").collect()
    assert [row[-2:] for row in totals] == [
        (50, 25.0),
        (100, 50.0),
        (100, 50.0),
        (250, 125.0),
    ]


def test_view_reflects_source_changes_but_temp_table_does_not(spark, one_country):
    epidemic.vaccination_view(spark, one_country, view_name="doses")
    epidemic.rolling_vaccinations_temp(spark, one_country, location="ayr")
    late_report = make_records("epidemic_vaccinations", ("Ayr", DAYS[1], "7"))
    add_file(one_country, "epidemic_vaccinations", late_report)

    final_total_sql = "SELECT max(rolling_people_vaccinated) FROM "
    assert spark.sql(final_total_sql + "doses").first()[0] == 257
    assert spark.sql(final_total_sql + "population_vaccinated").first()[0] == 250


def test_decimal_percentage_is_rounded_once(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        epidemic_deaths=make_records(
            "epidemic_deaths", ("X", "North", "Ayr", DAYS[0], 10.5)
        ),
        epidemic_vaccinations=make_records(
            "epidemic_vaccinations", ("Ayr", DAYS[0], "5")
        ),
    )
    row = epidemic.rolling_vaccinations_temp(spark, source_dir, "ayr").first()
    assert (row.population, row.rolling_percentage) == (
        11,
        Decimal("45.4545454545454545"),
    )


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (epidemic.browse_deaths, SERIES_COLUMNS, False),
        (epidemic.case_series, SERIES_COLUMNS, False),
        (epidemic.fatality_rate, SERIES_COLUMNS, False),
        (epidemic.fatality_rate_for, SERIES_COLUMNS, False),
        (epidemic.infection_rate_for, SERIES_COLUMNS, False),
        (epidemic.rolling_vaccinations, SERIES_COLUMNS, False),
        (epidemic.peak_infection, ["infection_percentage"], True),
        (epidemic.peak_mortality, ["death_percentage"], True),
        (patients.quality_scorecard, ["prot_code"], False),
    ],
)
def test_report_rows_are_sorted(
    spark, awkward_dir, as_if_large, job, columns, descending
):
    keys = [
        tuple(row[name] for name in columns)
        for row in job(spark, awkward_dir).collect()
    ]
    assert keys == sort_rows(keys)[:: -1 if descending else 1]


def test_exploration_rerun_overwrites_previous_output(spark, one_country, tmp_path):
    for location, expected_count in [("ayr", 4), ("elsewhere", 0)]:
        counts_df = epidemic.epidemic_exploration(
            spark, one_country, str(tmp_path), location
        )
        assert dict(counts_df.collect())["rolling_vaccinations"] == expected_count
        assert (
            published_rows(spark, str(tmp_path / "fatality_rate_for")).count()
            == expected_count
        )


def test_csv_import_splits_typed_and_quarantined_rows(spark, tmp_path):
    # The counts in the second and third rows are intentionally malformed.
    (tmp_path / "sheet.csv").write_bytes(
        b"iso_code,continent,location_name,report_date,population,total_cases,new_cases,"
        b"total_deaths,new_deaths\r\n"
        b'A,"","Ayr, Upper",2021-01-01 12:00:00,200,9,1, 07,""\r\n'
        b'B,,Bree,2021-01-02,200,9,1,"1,250",n/a\r\n'
        b"C,,Cole,2021-01-03,200,9,1,,12.0\r\n"
    )
    epidemic.epidemic_sheet_import(
        spark, str(tmp_path / "sheet.csv"), str(tmp_path), "\r\n"
    )
    assert collect_sorted(published_rows(spark, str(tmp_path / "deaths_typed"))) == [
        ("A", "", "Ayr, Upper", datetime(2021, 1, 1, 12), 200.0, 9.0, 1.0, 7, 0)
    ]
    quarantine_df = published_rows(spark, str(tmp_path / "deaths_quarantine"))
    assert collect_sorted(
        quarantine_df.select("iso_code", "bad_column", "bad_text")
    ) == [
        ("B", "total_deaths", "1,250"),
        ("C", "new_deaths", "12.0"),
    ]


def test_outreach_list_filters_by_custom_organization_and_key_prefix(spark, tmp_path):
    birth_date = date(1980, 5, 6)
    index_date = date(2020, 1, 1)
    source_dir = write_sources(
        tmp_path,
        patient_records=make_records(
            "patient_records",
            ("71", 5, 1, 6, 1, "Visiting", "Name", None, "Elsewhere", index_date),
            ("71", 6, 1, 6, 1, "Ann", None, birth_date, "East Clinic", None),
            ("72", 5, 2, 5, 0, "Inactive", "Record", birth_date, "East Clinic", None),
            (
                "81",
                5,
                3,
                5,
                1,
                "Other",
                "Prefix",
                birth_date,
                "East Clinic",
                index_date,
            ),
        ),
        patient_phones=make_records(
            "patient_phones",
            ("71", "2025550103x", "CELL", DAYS[2]),
            ("71", "202/555*0104", "home", DAYS[1]),
            ("71", "2025550102", "HOME", DAYS[0]),
            ("72", "2025550108", "CELL", DAYS[0]),
        ),
    )
    outreach_df = patients.patient_outreach_list(
        spark, source_dir, organization=5, key_prefix="7"
    )
    assert collect_sorted(outreach_df) == [
        ("71", "Ann", None, birth_date, "East Clinic", "202-555-0104"),
        ("72", None, None, None, None, None),
    ]


def test_performance_rate_subtracts_exceptions_but_not_exclusions(spark, tmp_path):
    statuses = {
        "alpha": [
            "Current",
            "not current",
            "invalid",
            *["Incl"] * 4,
            "EXCL",
            "exception",
        ],
        "beta": ["current", *["incl"] * 16],
        "gamma": ["current", "incl", "Exception"],
        "delta": ["pending", "incl "],
    }
    recommendations = [
        ("1", code, status) for code in statuses for status in statuses[code]
    ]
    source_dir = write_sources(
        tmp_path,
        care_recommendations=make_records("care_recommendations", *recommendations),
    )
    assert collect_sorted(patients.quality_scorecard(spark, source_dir)) == [
        ("alpha", 2, 1, 4, 1, 1, Decimal("66.7")),
        ("beta", 1, 0, 16, 0, 0, Decimal("6.3")),
        ("gamma", 1, 0, 1, 0, 1, None),
    ]


def test_job_summaries(spark, tmp_path):
    ages = {1: 30, 2: 31, 3: 40, 4: 50}
    people = [
        {"person_id": n, "snapshot_date": date(2024, 1, 1), "age": ages[n]}
        for n in ages
    ]
    salaries = [
        (1, "Ship's Cook", 100),
        (2, "SHIP'S COOK", 103),
        (3, None, 50),
        (9, "Ghost", 1),
    ]
    source_dir = write_sources(
        tmp_path,
        people_snapshots=people,
        employee_salaries=make_records("employee_salaries", *salaries),
    )

    workforce.job_summary(spark, source_dir)
    assert collect_sorted(spark.table("job_summary")) == [
        (None, 0, 40, 50),
        ("SHIP'S COOK", 1, 31, 103),
        ("Ship's Cook", 1, 30, 100),
    ]
    filtered_df = workforce.job_summary_for(
        spark, source_dir, job_titles=("ship's cook", "%", ".*")
    )
    assert collect_sorted(filtered_df) == [("ship's cook", 2, 30, 101)]


def test_customer_surrogate_keys_are_stable_across_runs(spark, tmp_path):
    def make_snapshot(month, *names):
        rows = (
            (n, date(2024, month, 1), "customer", name) for n, name in enumerate(names)
        )
        return make_records("partner_snapshots", *rows)

    source_dir = write_sources(
        tmp_path / "sources", partner_snapshots=make_snapshot(1, "b", "c")
    )
    maintenance.assign_surrogate_keys(spark, source_dir, str(tmp_path))
    add_file(source_dir, "partner_snapshots", make_snapshot(2, "a", "c"))
    keys_df = maintenance.assign_surrogate_keys(spark, source_dir, str(tmp_path))
    assert collect_sorted(keys_df.select("customer_name", "customer_key")) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize(
    ("newest_names", "month"), [("ab", 2), ("aa", 1), (["a", None], 1)]
)
def test_latest_product_snapshot_is_published_only_if_valid(
    spark, tmp_path, caplog, newest_names, month
):
    items = [(0, date(2024, 1, 1), "a")]
    items += [(n, date(2024, 2, 1), name) for n, name in enumerate(newest_names)]
    table = "stock_item_snapshots"
    source_dir = write_sources(tmp_path, **{table: make_records(table, *items)})
    published_df = maintenance.publish_snapshot(spark, source_dir)
    assert {row.snapshot_date.month for row in published_df.collect()} == {month}
    assert ("was not published" in caplog.text) == (month == 1)
