"""Compare sketch estimates against exact results, and forecasts against held-out weeks."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from martwright.plans import sales
from martwright.plans.sales import sql
from martwright.plans.sales.forecast import (
    DemandModel,
    aggregate_daily_demand,
    build_market,
)
from martwright.plans.sales.market import Market
from martwright.plans.warehouse.orders import Orders
from tests.comparing import connect_duckdb, collect_sorted
from tests.conftest import sample_tables
from tests.tables import add_file, make_records, write_sources

LAST_SATURDAY = date(2024, 5, 25)


@pytest.fixture(params=["large", "awkward", "empty"])
def source_dir(request):
    if request.param == "large":
        return sample_tables("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_buyer_estimates_are_within_five_percent(spark, source_dir):
    exact = sorted(connect_duckdb(source_dir).sql(sql.EXACT_BUYERS_PER_ITEM).fetchall())
    estimates = collect_sorted(sales.approx_buyers_per_item(spark, source_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, source_dir):
    values_by_month = dict(
        connect_duckdb(source_dir).sql(sql.ORDER_VALUES_BY_MONTH).fetchall()
    )
    quantiles = collect_sorted(sales.approx_order_value_quantiles(spark, source_dir))
    assert [row[:2] for row in quantiles] == [
        (m, p) for m in sorted(values_by_month) for p in (50, 90, 99)
    ]
    for month, percentile, count, value in quantiles:
        values = values_by_month[month]
        assert count == len(values)
        assert value in values
        assert bisect_left(values, value) <= count * (percentile + 0.5) / 100
        assert bisect_right(values, value) >= count * (percentile - 0.5) / 100


def write_sales_sources(output_dir, weeks, lines_per_day):
    """Write sales sources for 40 items, with six business days per week.

    Each item gets ``lines_per_day(item, weeks_ago)`` order lines of five units per business day.
    """
    days = [LAST_SATURDAY - timedelta(n) for n in range(7 * weeks) if n % 7 != 6]
    headers = [(order_id, 1, 1, day) for order_id, day in enumerate(days)]
    order_items = [
        (order_id, item)
        for order_id, day in enumerate(days)
        for item in range(40)
        for _ in range(lines_per_day(item, (LAST_SATURDAY - day).days // 7))
    ]
    items = [(item, LAST_SATURDAY) for item in range(40)]
    return write_sources(
        output_dir,
        order_headers=make_records("order_headers", *headers, (-1, 1, 1, None)),
        order_lines=make_records(
            "order_lines",
            *(
                (line_id, *order_item, 5)
                for line_id, order_item in enumerate(order_items)
            ),
            *[(-1, -1, 3, 9), (-2, 0, 3, -50), (-3, 0, 3, None), (-4, 0, None, 9)],
        ),
        stock_item_snapshots=make_records("stock_item_snapshots", *items),
    )


def test_forecast_ignores_demand_spike_and_detects_discontinued_items(spark, tmp_path):
    unsold_item = 0
    discontinued_item = 1
    steady_item = 2

    def lines_per_day(item, weeks_ago):
        if item == unsold_item or (item == discontinued_item and weeks_ago < 3):
            return 0
        return 6 if weeks_ago in (1, 2) else 2

    holiday = LAST_SATURDAY + timedelta(days=9)
    source_dir = write_sales_sources(tmp_path, 20, lines_per_day)
    forecast_df = sales.product_demand_forecast(
        spark, source_dir, weeks=2, closed_days=(holiday,)
    )
    units = {
        (r.stock_item_id, r.weeks_ahead): r.forecast_quantity
        for r in forecast_df.collect()
    }

    assert len(units) == 80
    assert units[unsold_item, 1] == 0
    assert units[discontinued_item, 1] < 1
    assert units[steady_item, 1] == pytest.approx(6 * 2 * 5, rel=0.05)
    assert units[steady_item, 2] == pytest.approx(5 * 2 * 5, rel=0.05)


def test_forecast_works_with_one_week_of_history(spark, tmp_path):
    forecast_df = sales.product_demand_forecast(
        spark, write_sales_sources(tmp_path, 1, lambda item, weeks_ago: 1)
    )
    assert collect_sorted(forecast_df.select("forecast_quantity").distinct()) == [
        (30.0,)
    ]
    assert forecast_df.agg({"week_start": "min"}).first()[
        0
    ] == LAST_SATURDAY + timedelta(days=1)


def test_forecast_ignores_orders_after_as_of_date(spark, tmp_path):
    source_dir = write_sales_sources(
        tmp_path, 3, lambda item, weeks_ago: 1 if weeks_ago else 4
    )
    forecast_df = sales.product_demand_forecast(
        spark, source_dir, as_of=LAST_SATURDAY - timedelta(6)
    )
    assert collect_sorted(forecast_df.select("forecast_quantity").distinct()) == [
        (30.0,)
    ]


@pytest.mark.parametrize(
    "day", [date(2025, 5, 25), date(9999, 1, 1), date(1924, 5, 25)]
)
def test_forecast_is_robust_to_mistyped_order_year(spark, tmp_path, day):
    source_dir = write_sales_sources(tmp_path, 12, lambda item, weeks_ago: 1)
    add_file(
        source_dir, "order_headers", make_records("order_headers", (9000, 1, 1, day))
    )
    add_file(source_dir, "order_lines", make_records("order_lines", (9000, 9000, 1, 5)))
    forecast_rows = sales.product_demand_forecast(spark, source_dir, weeks=1).collect()
    assert {row.week_start for row in forecast_rows} == {
        LAST_SATURDAY + timedelta(days=1)
    }
    assert sum(row.forecast_quantity for row in forecast_rows) == pytest.approx(
        40 * 30, rel=0.01
    )


def test_market_extrapolates_trend_regardless_of_current_date():
    last_day = date(2999, 1, 1)
    market = Market.of(
        {last_day - timedelta(n): round(1e6 / 1.02 ** (n // 7)) for n in range(140)}
    )
    assert market.as_of == last_day
    weekly_totals = [
        market.usual_week() * market.week_size(weeks_ahead) for weeks_ahead in (1, 2)
    ]
    assert weekly_totals == pytest.approx([7e6 * 1.02, 7e6 * 1.02**2], rel=0.001)


def test_regression_trains_on_full_history(spark, tmp_path):
    def fit_recent_rate_weight(name, historical_lines_per_day):
        def lines_per_day(item, weeks_ago):
            return (
                1 if weeks_ago < 12 else historical_lines_per_day(item, weeks_ago // 4)
            )

        demand_df = aggregate_daily_demand(
            Orders.read(spark, write_sales_sources(tmp_path / name, 44, lines_per_day))
        )
        return DemandModel.fit(demand_df, build_market(demand_df, None)).weights[
            "recent_rate"
        ]

    # Both datasets have the same totals and last twelve weeks; only the earlier history differs.
    persistent_weight = fit_recent_rate_weight(
        "lasting", lambda item, period: 2 * ((item + (period - 3) // 4) % 2)
    )
    alternating_weight = fit_recent_rate_weight(
        "swinging", lambda item, period: 2 * ((item + period) % 2)
    )
    assert alternating_weight < 0 < persistent_weight


def test_backtest_scores_rolling_origins_without_data_leakage(spark, tmp_path):
    source_dir = write_sales_sources(
        tmp_path, 20, lambda item, weeks_ago: 2 if weeks_ago < 4 else 1
    )
    scores = collect_sorted(
        sales.product_demand_backtest(spark, source_dir).select("origin", "bias")
    )
    assert [day for day, _ in scores[::3]] == [
        LAST_SATURDAY - timedelta(n) for n in (84, 56, 28)
    ]
    assert [bias for _, bias in scores] == pytest.approx([0] * 6 + [-0.5] * 3, abs=0.01)


def test_model_outperforms_baselines_on_held_out_weeks(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    noisy_dir = write_sales_sources(
        tmp_path, 30, lambda item, weeks_ago: rng.random() < (item + 5) / 100
    )
    for source_dir in (sample_dir, noisy_dir):
        scores_by_method = sales.product_demand_backtest(spark, source_dir).groupBy(
            "method"
        )
        best_method, _, coverage = (
            scores_by_method.avg("weighted_error", "covered_share").sort(2).first()
        )
        assert best_method == "model"
        assert coverage == pytest.approx(0.9, abs=0.08)


def test_every_current_item_has_non_negative_forecast(spark, source_dir):
    forecast_df = sales.product_demand_forecast(spark, source_dir)
    items = (
        connect_duckdb(source_dir)
        .sql(f"{sql.CURRENT} SELECT stock_item_id FROM items")
        .fetchall()
    )
    assert forecast_df.filter(
        "forecast_quantity BETWEEN 0 AND 1e12"
    ).count() == 4 * len(items)
    assert forecast_df.filter("upper_quantity < floor(forecast_quantity)").isEmpty()
