"""The whole epidemic exploration as one job."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.parallel import run_in_parallel
from martwright.plans.epidemic import cases, vaccinations
from martwright.sources.published import store
from martwright.sources.scratch import resolve_output_folder


def epidemic_exploration(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    location: str = cases.DEFAULT_LOCATION,
) -> DataFrame:
    """Store eleven analyses for charts, each replacing its own table, and count their rows."""
    folder = resolve_output_folder(spark, output_dir)

    def keep(name: str, rows: DataFrame) -> dict[str, DataFrame]:
        return {name: store(rows, f"{folder}/{name}")}

    def run(job: Callable[..., DataFrame], *arguments: str) -> dict[str, DataFrame]:
        return keep(job.__name__, job(spark, source_dir, *arguments))

    def run_vaccinations() -> dict[str, DataFrame]:
        # Totals are per location, so those of the chosen locations are a part of the stored whole.
        everywhere = keep(
            "vaccination_view", vaccinations.rolling_doses(spark, source_dir)
        )
        chosen = cases.filter_by_location(everywhere["vaccination_view"], location)
        return {
            **everywhere,
            **keep("rolling_vaccinations", vaccinations.with_percentage(chosen)),
            **keep(
                "rolling_vaccinations_temp", vaccinations.with_exact_percentage(chosen)
            ),
        }

    steps = [
        run_vaccinations,
        partial(run, cases.browse_deaths),
        partial(run, cases.case_series),
        partial(run, cases.fatality_rate),
        partial(run, cases.fatality_rate_for, location),
        partial(run, cases.infection_rate_for, location),
        partial(run, cases.peak_infection),
        partial(run, cases.peak_mortality),
        partial(run, cases.global_totals),
    ]
    counts = (
        rows.selectExpr(f"'{name}' AS analysis_name", "count(*) AS row_count")
        for stored in run_in_parallel(spark, steps)
        for name, rows in stored.items()
    )
    return reduce(DataFrame.union, counts)
