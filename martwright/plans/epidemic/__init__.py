"""Analyses of daily case, death and vaccination time series."""

from martwright.plans.epidemic.cases import (
    browse_deaths,
    case_growth_fit,
    case_series,
    continent_death_totals,
    daily_global_totals,
    epidemic_series_audit,
    fatality_rate,
    fatality_rate_for,
    global_totals,
    infection_rate_for,
    peak_infection,
    peak_mortality,
)
from martwright.plans.epidemic.exploration import epidemic_exploration
from martwright.plans.epidemic.sheets import (
    epidemic_sheet_export,
    epidemic_sheet_import,
)
from martwright.plans.epidemic.vaccinations import (
    latest_vaccination_coverage,
    rolling_vaccinations,
    rolling_vaccinations_temp,
    unpaired_vaccinations,
    vaccination_milestones,
    vaccination_view,
)

__all__ = [
    "epidemic_exploration",
    "browse_deaths",
    "case_series",
    "fatality_rate",
    "fatality_rate_for",
    "infection_rate_for",
    "peak_infection",
    "peak_mortality",
    "global_totals",
    "continent_death_totals",
    "daily_global_totals",
    "epidemic_series_audit",
    "case_growth_fit",
    "rolling_vaccinations",
    "rolling_vaccinations_temp",
    "vaccination_view",
    "latest_vaccination_coverage",
    "vaccination_milestones",
    "unpaired_vaccinations",
    "epidemic_sheet_export",
    "epidemic_sheet_import",
]
