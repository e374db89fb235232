"""DuckDB reference queries that produce the expected results for the epidemic job tests."""


def text_count_sql(column: str) -> str:
    """Build SQL to parse a string count: 0 if blank, null if not a valid 32-bit integer."""
    text = f"trim({column}, ' ')"
    return f"""CASE WHEN {text} = '' THEN 0
                    WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER)
               END"""


def _percent(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0) * 100"


ROUNDED_POPULATION = "TRY_CAST(round(population) AS DECIMAL(18, 0))"
LOCATION_FILTER = "regexp_matches(location_name, '[cC][aA][nN][aA][dD][aA]')"
COUNTRIES = "(FROM epidemic_deaths WHERE continent IS NOT NULL)"

BROWSE_DEATHS = "SELECT * FROM epidemic_deaths"

CASE_SERIES = """
SELECT location_name, report_date, total_cases, new_cases, total_deaths, population
FROM epidemic_deaths
"""

FATALITY_RATE = f"""
SELECT location_name, report_date, total_cases, total_deaths,
       {_percent(text_count_sql("total_deaths"), "total_cases")} AS death_percentage
FROM epidemic_deaths
"""

FATALITY_RATE_FOR = f"{FATALITY_RATE} WHERE {LOCATION_FILTER}"

INFECTION_RATE_FOR = f"""
SELECT location_name, report_date, total_cases, population,
       {_percent("total_cases", "population")} AS infection_percentage
FROM epidemic_deaths WHERE {LOCATION_FILTER}
"""

PEAK_INFECTION = f"""
SELECT location_name, population, max(total_cases) AS highest_infection_count,
       max({_percent("total_cases", "population")}) AS infection_percentage
FROM epidemic_deaths GROUP BY ALL
"""

PEAK_MORTALITY = f"""
SELECT location_name, population, max({text_count_sql("total_deaths")}) AS death_count,
       max({_percent(text_count_sql("total_deaths"), "population")}) AS death_percentage
FROM {COUNTRIES} GROUP BY ALL
"""

GLOBAL_TOTALS = f"""
SELECT sum(new_cases) AS new_total_cases, sum({text_count_sql("new_deaths")})::BIGINT AS new_total_deaths,
       {_percent("new_total_deaths", "new_total_cases")} AS death_percentage
FROM {COUNTRIES}
"""

CONTINENT_DEATH_TOTALS = f"""
SELECT continent, count(*) AS location_count, sum(cases) AS case_count,
       sum(deaths)::BIGINT AS death_count, sum(people) AS population,
       {_percent("death_count", "population")} AS death_percentage
FROM (SELECT continent, location_name, max(total_cases) AS cases,
             max({text_count_sql("total_deaths")}) AS deaths, max(population) AS people
      FROM {COUNTRIES} WHERE location_name IS NOT NULL GROUP BY ALL)
GROUP BY continent
"""

DAILY_GLOBAL_TOTALS = f"""
SELECT *,
       sum(new_cases) OVER (ORDER BY report_day RANGE INTERVAL 6 DAYS PRECEDING) AS cases_7_days,
       (sum(new_deaths) OVER (ORDER BY report_day))::BIGINT AS running_deaths,
       {_percent("new_deaths", "new_cases")} AS death_percentage
FROM (SELECT report_date::DATE AS report_day, sum(new_cases) AS new_cases,
             sum({text_count_sql("new_deaths")})::BIGINT AS new_deaths
      FROM {COUNTRIES} WHERE report_date IS NOT NULL GROUP BY ALL)
"""

EPIDEMIC_SERIES_AUDIT = """
WITH days AS (
    SELECT location_name, report_date::DATE AS day, count(*) AS reports, max(total_cases) AS total
    FROM epidemic_deaths WHERE location_name IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, day - lag(day) OVER series - 1 AS gap,
           total < lag(total IGNORE NULLS) OVER series AS has_fallen
    FROM days WINDOW series AS (PARTITION BY location_name ORDER BY day)
)
SELECT location_name, min(day) AS first_day, max(day) AS last_day,
       sum(reports)::BIGINT AS row_count, last_day - first_day + 1 - count(*) AS missing_days,
       count(*) FILTER (reports > 1) AS repeated_days,
       coalesce(max(gap), 0)::INTEGER AS longest_gap, count(*) FILTER (has_fallen) AS falling_days
FROM compared GROUP BY location_name
"""

CASE_GROWTH_FIT = f"""
SELECT location_name, date_trunc('month', report_day)::DATE AS start_of_month,
       count(*)::INTEGER AS day_count,
       exp(regr_slope(ln(cases), day(report_day) - 1)) AS daily_growth_factor,
       exp(regr_intercept(ln(cases), day(report_day) - 1)) AS fitted_first_day
FROM (SELECT location_name, report_date::DATE AS report_day, max(new_cases) AS cases
      FROM {COUNTRIES}
      WHERE location_name IS NOT NULL AND report_date IS NOT NULL AND new_cases > 0 GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 7
"""

VACCINATION_VIEW = f"""
SELECT continent, location_name, report_date, population, new_vaccinations,
       sum({text_count_sql("new_vaccinations")})
           OVER (PARTITION BY location_name ORDER BY report_date)::BIGINT
           AS rolling_people_vaccinated
FROM {COUNTRIES} JOIN epidemic_vaccinations USING (location_name, report_date)
WHERE new_vaccinations IS NOT NULL
"""

ROLLING_VACCINATIONS = f"""
SELECT *, {_percent("rolling_people_vaccinated", "population")} AS rolling_percentage
FROM ({VACCINATION_VIEW}) WHERE {LOCATION_FILTER}
"""

# DuckDB divides decimals as doubles, so compute the percentage with scaled integer arithmetic.
ROLLING_VACCINATIONS_TEMP = f"""
WITH typed AS (
    SELECT continent, location_name, report_date, {ROUNDED_POPULATION} AS population,
           ({text_count_sql("new_vaccinations")})::DECIMAL(18, 0) AS new_vaccinations,
           rolling_people_vaccinated::DECIMAL(18, 0) AS rolling_people_vaccinated
    FROM ({ROLLING_VACCINATIONS})
), scaled AS (
    SELECT *, rolling_people_vaccinated::HUGEINT * 1_000_000_000_000_000_000 AS part,
           nullif(population, 0)::HUGEINT AS whole
    FROM typed
)
SELECT * EXCLUDE (part, whole),
       (sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))))
           ::DECIMAL(38, 0) * 0.0000000000000001 AS rolling_percentage
FROM scaled
"""

LATEST_VACCINATION_COVERAGE = f"""
SELECT location_name, report_date, population, rolling_people_vaccinated AS doses,
       {_percent("doses", "population")} AS coverage_percentage
FROM ({VACCINATION_VIEW})
QUALIFY row_number() OVER (PARTITION BY location_name
                           ORDER BY report_date DESC, population DESC NULLS LAST) = 1
"""

VACCINATION_MILESTONES = f"""
SELECT location_name, milestone, report_date AS reached_at, rolling_people_vaccinated,
       (report_date::DATE - first_report::DATE)::INTEGER AS days_taken
FROM (SELECT *, min(report_date) OVER (PARTITION BY location_name) AS first_report,
             unnest([10, 50, 100]) AS milestone
      FROM ({VACCINATION_VIEW}))
WHERE population > 0 AND 100 * rolling_people_vaccinated >= milestone * population
QUALIFY row_number() OVER (PARTITION BY location_name, milestone ORDER BY report_date) = 1
"""

UNPAIRED_VACCINATIONS = f"""
SELECT location_name, count(DISTINCT [report_date]) AS report_dates,
       min(report_date) AS first_report, max(report_date) AS last_report,
       sum({text_count_sql("new_vaccinations")})::BIGINT AS doses
FROM epidemic_vaccinations ANTI JOIN {COUNTRIES} USING (location_name, report_date)
WHERE new_vaccinations IS NOT NULL GROUP BY location_name
"""

ANALYSES = {
    "browse_deaths": BROWSE_DEATHS,
    "case_series": CASE_SERIES,
    "fatality_rate": FATALITY_RATE,
    "fatality_rate_for": FATALITY_RATE_FOR,
    "infection_rate_for": INFECTION_RATE_FOR,
    "peak_infection": PEAK_INFECTION,
    "peak_mortality": PEAK_MORTALITY,
    "global_totals": GLOBAL_TOTALS,
    "vaccination_view": VACCINATION_VIEW,
    "rolling_vaccinations": ROLLING_VACCINATIONS,
    "rolling_vaccinations_temp": ROLLING_VACCINATIONS_TEMP,
}
EPIDEMIC_EXPLORATION = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis_name, count(*) AS row_count FROM ({query})"
    for name, query in ANALYSES.items()
)
