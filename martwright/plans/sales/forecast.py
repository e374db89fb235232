"""Weekly demand forecasts for every stock item.

Demand is the product of three components, each estimated from the order history:

* total weekly order lines across all items, from each weekday's level and the trend;
* the item's share of all lines, which is robust to holidays and seasonal peaks. A regression
  pooled over all items learns the weights of the recent and long-run shares;
* the item's typical quantity per line, from a geometric mean that is robust to one-off bulk orders.

Spark aggregates the history. Only one total per calendar day and a few model statistics are
collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce
from itertools import accumulate
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    get,
    greatest,
    lead,
    lit,
    log,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.literals import array_literal
from martwright.parallel import run_in_parallel
from martwright.plans.sales.market import CALENDAR_WEEKS, Market
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import Orders
from martwright.sources.scratch import cached, materialize

WEEK = timedelta(weeks=1)
RECENT_PERIOD = 4 * WEEK
# The regression trains on every past `RECENT_PERIOD`; sample weights decay by this per period.
DECAY_FACTOR = 0.8
# Prior probability that an item is discontinued, before considering the time since its last sale.
DISCONTINUATION_PROBABILITY = 0.02
# Prior feature weights, which dominate when there is little training history.
PRIOR_WEIGHTS = {"recent_rate": 0.3, "long_run_rate": 0.7, "still_selling": 0.0}
# Target probability that demand does not exceed the upper quantity.
SERVICE_LEVEL = 0.9


def aggregate_daily_demand(orders: Orders) -> DataFrame:
    """Aggregate ``lines``, ``units`` and ``log_units`` by item and day, excluding returns."""
    return (
        orders.lines_with("order_date")
        .filter("stock_item_id IS NOT NULL AND quantity > 0")
        .groupBy("stock_item_id", "order_date")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("log_units"),
        )
    )


def build_market(demand: DataFrame, as_of: date | None) -> Market:
    """Build a `Market` from the total order lines per day."""
    return Market.of(dict(demand.groupBy("order_date").sum("lines").collect()), as_of)


@dataclass(frozen=True)
class DemandModel:
    """Demand model with parameters pooled across all items.

    ``quantity_factor`` converts a geometric mean quantity to an arithmetic mean. ``safety_factor``
    is the number of standard deviations that would have met past demand at the `SERVICE_LEVEL`.
    """

    market: Market
    weights: Mapping[str, float]
    quantity_factor: float
    safety_factor: float = NormalDist().inv_cdf(SERVICE_LEVEL)

    @classmethod
    def fit(cls, demand: DataFrame, market: Market) -> "DemandModel":
        """Fit weighted least squares on all history, lightly regularized toward `PRIOR_WEIGHTS`."""
        # A count's variance grows with its rate; inverse weighting stops best sellers dominating.
        sample_weight = DECAY_FACTOR ** (col("origin") - 1) / (col("long_run_rate") + 1)
        columns = [*PRIOR_WEIGHTS, "next_rate"]
        cross_products = [
            array(
                *(
                    F.sum(sample_weight * col(feature) * col(column))
                    for column in columns
                )
            )
            for feature in PRIOR_WEIGHTS
        ]
        median_ratio = percentile_approx(
            col("mean_quantity") / col("typical_quantity"), 0.5
        )
        with cached(
            _build_item_histories(demand, market).filter("origin > 0")
        ) as training_df:
            *sums, quantity_factor = training_df.agg(
                *cross_products, median_ratio
            ).first()
            return cls(
                market, _solve_weights(sums), quantity_factor or 1.0
            )._calibrated(training_df)

    def predict(self, demand: DataFrame, items: DataFrame) -> DataFrame:
        """Add a typical week's ``weekly_units`` and variances, using 0 for items never sold."""
        forecast_cols = self._ordinary_week()
        history = _build_item_histories(demand, self.market).filter("origin = 0")
        forecasts = history.withColumns(forecast_cols).select(
            "stock_item_id", *forecast_cols
        )
        return items.join(forecasts, "stock_item_id", "left").fillna(
            0.0, list(forecast_cols)
        )

    def upper_quantity(self, weeks: Column) -> Column:
        """Compute the upper prediction bound for ``weeks`` typical weeks from `predict` output."""
        centre, stddev = _sqrt_demand_stats(weeks)
        return F.round((centre + self.safety_factor * zeroifnull(stddev)) ** 2).cast(
            "bigint"
        )

    def _ordinary_week(self) -> dict[str, Column]:
        """Return the mean and variance expressions for demand in a typical week.

        Assumes Poisson line counts, log-normal quantities and estimation error in the demand level.
        """
        predicted_rate = sum(
            col(feature) * weight for feature, weight in self.weights.items()
        )
        lines = greatest(predicted_rate, lit(0.0))
        quantity = col("typical_quantity") * self.quantity_factor
        sample_sizes = (col("lines"), max(CALENDAR_WEEKS * self.market.usual_week(), 1))
        return {
            "weekly_units": lines * quantity,
            "weekly_variance": lines * (quantity * self.quantity_factor) ** 2,
            "level_variance": (lines * quantity) ** 2
            * sum(1 / n for n in sample_sizes),
        }

    def _calibrated(self, training_df: DataFrame) -> "DemandModel":
        """Return a copy with ``safety_factor`` calibrated on the training residuals.

        The factor can only increase, because in-sample residuals understate forecast error.
        """
        weeks = lit(RECENT_PERIOD / WEEK)
        centre, stddev = _sqrt_demand_stats(weeks)
        z_score = try_divide(sqrt(col("next_units") * weeks) - centre, stddev)
        forecasts = training_df.withColumns(self._ordinary_week())
        (empirical_factor,) = forecasts.agg(
            percentile_approx(z_score, SERVICE_LEVEL)
        ).first()
        return replace(
            self, safety_factor=max(empirical_factor or 0.0, self.safety_factor)
        )


def product_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    weeks: int = 4,
    closed_days: tuple[date, ...] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Forecast weekly units for each current stock item, starting after the last day of business.

    ``upper_quantity`` should cover demand in about 90% of weeks. Known holidays, passed as
    ``closed_days``, reduce that week's forecast. Orders dated after ``as_of`` are ignored, as are
    outliers dated after the last day of sustained order activity.
    """
    demand = materialize(aggregate_daily_demand(Orders.read(spark, source_dir)))
    market = build_market(demand, as_of)
    model = DemandModel.fit(demand, market)
    volume_factors = [market.week_size(week + 1, closed_days) for week in range(weeks)]
    return (
        model.predict(demand, MasterData.read(spark, source_dir).latest().items)
        .select(
            "*",
            posexplode(array_literal(volume_factors, "double")).alias("week", "size"),
        )
        .select(
            "stock_item_id",
            "stock_item_name",
            (col("week") + 1).alias("weeks_ahead"),
            date_add(lit(market.as_of), col("week") * 7 + 1).alias("week_start"),
            F.round(col("weekly_units") * col("size"), 2).alias("forecast_quantity"),
            model.upper_quantity(col("size")).alias("upper_quantity"),
        )
    )


def product_demand_backtest(
    spark: SparkSession,
    source_dir: str,
    weeks: int = 4,
    origins: int = 3,
    as_of: date | None = None,
) -> DataFrame:
    """Run a rolling-origin backtest of the forecast model and two naive baselines.

    Each of the last ``origins`` holdout periods of ``weeks`` weeks is forecast using only data up
    to its ``origin``. ``weighted_error`` is the sum of per-item absolute errors divided by total
    units sold (WAPE). ``bias`` is the same ratio for signed errors. ``covered_share`` is the
    fraction of items whose demand did not exceed the model's upper quantity.
    """
    demand = materialize(aggregate_daily_demand(Orders.read(spark, source_dir)))
    market = build_market(demand, as_of)
    past_markets = (
        market.until(market.as_of - WEEK * weeks * (n + 1)) for n in range(origins)
    )
    scores = run_in_parallel(
        spark,
        [
            partial(_backtest_forecast, demand, past_market, weeks)
            for past_market in past_markets
        ],
    )
    return reduce(DataFrame.union, scores)


def _backtest_forecast(demand: DataFrame, market: Market, weeks: int) -> DataFrame:
    model = DemandModel.fit(demand, market)
    as_of = market.as_of
    effective_weeks = sum(market.week_size(week + 1) for week in range(weeks))
    item_totals = demand.groupBy("stock_item_id").agg(
        _sum_between("units", as_of, as_of + WEEK * weeks).alias("actual"),
        _sum_between("units", as_of - WEEK, as_of).alias("last_week"),
        (
            _sum_between("units", as_of - RECENT_PERIOD, as_of) * (WEEK / RECENT_PERIOD)
        ).alias("recent_average"),
    )
    methods = ["model", "recent_average", "last_week"]
    error = col("forecast") * weeks - col("actual")
    coverage_flag = when(col("method") == "model", col("is_covered").cast("int"))
    return (
        model.predict(demand, item_totals)
        .withColumn(
            "is_covered", col("actual") <= model.upper_quantity(lit(effective_weeks))
        )
        .withColumn("model", col("weekly_units") * effective_weeks / weeks)
        .unpivot(["actual", "is_covered"], methods, "method", "forecast")
        .groupBy(lit(as_of).alias("origin"), "method")
        .agg(
            count("*").alias("item_count"),
            F.sum("actual").alias("actual_quantity"),
            F.round(try_divide(F.sum(F.abs(error)), F.sum("actual")), 4).alias(
                "weighted_error"
            ),
            F.round(try_divide(F.sum(error), F.sum("actual")), 4).alias("bias"),
            F.round(avg(coverage_flag), 4).alias("covered_share"),
        )
    )


def _build_item_histories(demand: DataFrame, market: Market) -> DataFrame:
    """Build point-in-time features and next-period targets for each item and forecast origin.

    ``origin`` is the number of `RECENT_PERIOD` intervals before the as-of date. A rate is the
    item's share of all lines in a date range, scaled to a typical week's line count. All origins
    come from one aggregation and a window partitioned by item, with one row per period.
    """
    period_lines = market.lines_by_period(RECENT_PERIOD.days)
    cumulative_lines = list(accumulate(reversed(period_lines)))[::-1]
    origin, period = col("origin"), col("period")

    def to_weekly_rate(
        amount: Column, line_totals: Sequence[int], index: Column
    ) -> Column:
        total_lines = greatest(get(array_literal(line_totals, "bigint"), index), lit(1))
        return zeroifnull(amount) * market.usual_week() / total_lines

    measures = ("lines", "units", "log_units")
    periods_ago = floor(
        datediff(lit(market.as_of), "order_date") / RECENT_PERIOD.days
    ).cast("int")
    item_window = Window.partitionBy("stock_item_id").orderBy(period.desc())
    period_totals = struct(period, *(F.sum(name).alias(name) for name in measures))
    item_periods = (
        demand.filter(col("order_date") <= market.as_of)
        .withColumn("period", periods_ago)
        .groupBy("stock_item_id", "period")
        .agg(
            *(F.sum(F.sum(name)).over(item_window).alias(name) for name in measures),
            F.max("order_date").alias("last_sold_on"),
            period_totals.alias("own"),
            lead(period_totals).over(item_window).alias("later"),
        )
    )
    # Forward-fill each period's cumulative values until the item's next period with sales.
    origins = sequence(period, coalesce(col("later.period") + 1, lit(0)))
    has_outcome = get(array_literal([1, *period_lines], "bigint"), origin) > 0
    next_period = when(col("later.period") == origin - 1, col("later"))
    recent_rate = to_weekly_rate(
        when(period == origin, col("own.lines")), period_lines, origin
    )
    long_run_rate = to_weekly_rate(col("lines"), cumulative_lines, origin)

    # Bayes' rule: an active item goes this long without a sale with probability
    # exp(-expected lines). Count whole weeks only, so weekends and holidays are not inactivity.
    days_since_sale = (
        datediff(lit(market.as_of), "last_sold_on") - origin * RECENT_PERIOD.days
    )
    active_probability = 1 / (
        1
        + DISCONTINUATION_PROBABILITY
        * expm1(long_run_rate * floor(days_since_sale / 7))
    )
    return (
        item_periods.withColumn("origin", explode(origins))
        .filter(has_outcome)
        .select(
            "stock_item_id",
            origin,
            (recent_rate * active_probability).alias("recent_rate"),
            (long_run_rate * active_probability).alias("long_run_rate"),
            active_probability.alias("still_selling"),
            exp(col("log_units") / col("lines")).alias("typical_quantity"),
            (col("units") / col("lines")).alias("mean_quantity"),
            "lines",
            to_weekly_rate(next_period["lines"], period_lines, origin - 1).alias(
                "next_rate"
            ),
            to_weekly_rate(next_period["units"], period_lines, origin - 1).alias(
                "next_units"
            ),
        )
    )


def _sqrt_demand_stats(weeks: Column) -> tuple[Column, Column]:
    """Estimate the centre and standard deviation of sqrt(demand), which is far less skewed."""
    mean = col("weekly_units") * weeks
    variance = col("weekly_variance") * weeks + col("level_variance") * weeks**2
    return sqrt(mean), sqrt(try_divide(variance, 4 * mean))


def _solve_weights(
    cross_products: Sequence[Sequence[float | None]],
) -> dict[str, float]:
    """Solve the normal equations, treating each prior weight as one pseudo-observation."""
    equations = np.nan_to_num(np.array(cross_products, dtype=float))
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = np.linalg.solve(
        equations[:, :-1] + np.eye(len(prior)), equations[:, -1] + prior
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def _sum_between(column: str, start_exclusive: date, end_inclusive: date) -> Column:
    in_period = (col("order_date") > start_exclusive) & (
        col("order_date") <= end_inclusive
    )
    return F.sum(when(in_period, col(column)).otherwise(0))
