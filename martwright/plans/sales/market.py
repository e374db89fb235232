"""Overall demand baseline and trend, estimated from daily order line counts."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import combinations
from statistics import median

# Lookback windows, in weeks, for the per-weekday median baseline and for the trend.
CALENDAR_WEEKS = 8
TREND_WEEKS = 26
# A day is an outlier if its line count is below this fraction of the trailing week's median.
STRAY_SHARE = 0.1
# Fallback forecast origin when there are no orders and no as-of date is given.
NO_HISTORY = date(1970, 1, 1)


@dataclass(frozen=True)
class Market:
    """Daily order line counts across all items, up to and including ``as_of``."""

    lines: Mapping[date, int]
    as_of: date

    @classmethod
    def of(cls, lines: Mapping[date, int], as_of: date | None = None) -> "Market":
        """Build a market ending on the last day of sustained activity, up to ``as_of`` if given.

        A day qualifies if its trailing week has at least half the median number of active days and
        its count is not far below that week's median. This stops an order with a mistyped date from
        shifting the end date.
        """
        history = {day: count for day, count in lines.items() if day <= (as_of or day)}

        def get_trailing_week_counts(day: date) -> list[int]:
            days = (
                day - timedelta(offset) for offset in range(min(7, day.toordinal()))
            )
            return [history[d] for d in days if d in history]

        trailing_weeks = {day: get_trailing_week_counts(day) for day in history}
        median_active_days = median(
            [len(week) for week in trailing_weeks.values()] or [0]
        )
        sustained_days = (
            day
            for day, week in trailing_weeks.items()
            if 2 * len(week) >= median_active_days
            and history[day] >= STRAY_SHARE * median(week)
        )
        return cls(lines, date.max).until(
            max(sustained_days, default=as_of or NO_HISTORY)
        )

    def until(self, day: date) -> "Market":
        """Return the market as of ``day``, dropping any later counts."""
        return Market({d: count for d, count in self.lines.items() if d <= day}, day)

    def lines_by_period(self, period_days: int) -> list[int]:
        """Sum line counts into buckets of ``period_days`` days, counting back from ``as_of``."""
        totals = [0] * (
            (self.as_of - min(self.lines, default=self.as_of)).days // period_days + 1
        )
        for day, count in self.lines.items():
            totals[(self.as_of - day).days // period_days] += count
        return totals

    def usual_week(self) -> float:
        """Return the baseline weekly line count: the sum of the recent per-weekday medians."""
        return sum(self._weekday_levels)

    def week_size(self, weeks_ahead: int, closed_days: Collection[date] = ()) -> float:
        """Forecast a week's volume relative to `usual_week`, adjusted for trend and closed days."""
        week_end = self.as_of + timedelta(weeks=weeks_ahead)
        baselines = self._weekday_levels
        lines = sum(
            baselines[n] for n in range(7) if week_end - timedelta(n) not in closed_days
        )
        weeks_since_baseline = weeks_ahead + (CALENDAR_WEEKS - 1) / 2
        return (
            lines
            / (self.usual_week() or 1)
            * math.exp(self._growth * weeks_since_baseline)
        )

    @cached_property
    def _weekday_levels(self) -> list[float]:
        return [
            median(self._alike(offset, CALENDAR_WEEKS) or [0]) for offset in range(7)
        ]

    @cached_property
    def _growth(self) -> float:
        """Weekly log growth rate as the median pairwise slope (Theil-Sen), robust to spikes."""
        weekly_totals = map(
            sum, zip(*(self._alike(offset, TREND_WEEKS) for offset in range(7)))
        )
        log_totals = [
            (age, math.log(total)) for age, total in enumerate(weekly_totals) if total
        ]
        if len(log_totals) < CALENDAR_WEEKS:
            return 0.0
        return median(
            (new - old) / (b - a) for (a, new), (b, old) in combinations(log_totals, 2)
        )

    def _alike(self, days_back: int, max_weeks: int) -> list[int]:
        """Return one weekday's line counts, newest first, for up to ``max_weeks`` weeks."""
        first_day = min(self.lines, default=self.as_of)
        days = (
            self.as_of - timedelta(days_back, weeks=week) for week in range(max_weeks)
        )
        return [self.lines.get(day, 0) for day in days if day >= first_day]
