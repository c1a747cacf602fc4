"""Least squares on a straight trend plus twelve month-of-year levels, as native aggregates.

The fit at any period is a weighted sum of the history, and the weights depend only on the
calendar. One ``sum`` therefore forecasts every series at once, straight from the daily rows: it
combines before the shuffle, and months without sales need no rows because they add nothing.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_start
from shelfcast.functions.literals import sql_double, sql_doubles
from shelfcast.functions.units import total_units
from shelfcast.operators.lookups import create_local_df
from shelfcast.schema import PERIOD
from shelfcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline

# Twelve levels and a slope, with one degree of freedom to spare.
MIN_SEASONAL_POINTS = 14
DEFAULT_INTERVAL_WIDTH = 0.8


def normal_quantile(width: float) -> float:
    """Half the width of a central normal interval, in standard deviations, to six places."""
    return round(NormalDist().inv_cdf((1 + width) / 2), 6)


class SeasonalDesign:
    """What least squares needs to know about a history, whatever the series' values.

    A history too short for seasons has a single level, which makes the fit a straight line, or a
    constant if there is only one point.
    """

    def __init__(self, history: range) -> None:
        if not history:
            raise ValueError("a forecast needs at least one month of history")
        self.history = history
        self.levels = MONTHS_PER_YEAR if len(history) >= MIN_SEASONAL_POINTS else 1
        self._periods_by_level = defaultdict(list)
        for period in history:
            self._periods_by_level[period % self.levels].append(period)
        self.spread = sum(self.offset(period) ** 2 for period in history)

    @property
    def model(self) -> str:
        if self.levels > 1:
            return "seasonal"
        return "line" if self.spread else "last"

    @property
    def degrees_of_freedom(self) -> int:
        return len(self.history) - self.levels - bool(self.spread)

    def peers(self, period: int) -> list[int]:
        """The history periods that share a period's level."""
        return self._periods_by_level[period % self.levels]

    def offset(self, period: int) -> Fraction:
        """How far a period lies from the mean of its peers."""
        peers = self.peers(period)
        return period - Fraction(sum(peers), len(peers))

    def slope_weight(self, period: int) -> Fraction:
        """What one unit in a period adds to the fitted slope."""
        return self.offset(period) / self.spread if self.spread else Fraction(0)

    def weights(self, at: int) -> list[Fraction]:
        """What one unit in each history period adds to the fit at period ``at``."""
        peers, offset = self.peers(at), self.offset(at)
        return [
            Fraction(period in peers, len(peers)) + self.slope_weight(period) * offset
            for period in self.history
        ]

    def leverage(self, at: int) -> Fraction:
        """The variance of the fit at a period, in units of the noise variance."""
        return Fraction(1, len(self.peers(at))) + self.slope_weight(at) * self.offset(
            at
        )


def forecast_units(period: int) -> Column:
    """Aggregate over sales rows: the group's forecast for a period from all earlier periods.

    The weights are scaled to whole numbers, so for whole or half units the sum is exact and does
    not depend on the order of the rows.
    """
    weights = SeasonalDesign(range(period)).weights(period)
    scale = math.lcm(*(weight.denominator for weight in weights))
    whole = sql_doubles(weight * scale for weight in weights)
    return F.expr(f"coalesce(sum(item_cnt_day * get({whole}, {PERIOD})), 0) / {scale}")


def fit_with_intervals(
    series: DataFrame,
    periods: Sequence[int],
    timeline: Timeline = DEFAULT_TIMELINE,
    width: float = DEFAULT_INTERVAL_WIDTH,
) -> DataFrame:
    """One row per series and period, with the fit and its prediction interval.

    ``series`` has key columns and ``y``, an array over the history. In the result ``y`` is the
    period's own value, null in the future. Residuals are formed one by one rather than from sums
    of squares, which would cancel badly for a series that the model fits closely.
    """
    keys = [column for column in series.columns if column != "y"]
    design = SeasonalDesign(timeline.history)
    slope = " + ".join(
        f"y[{t}] * {sql_double(design.slope_weight(t))}" for t in design.history
    )
    levels = ", ".join(
        f"({' + '.join(f'y[{t}]' for t in design.peers(level))}) / {len(design.peers(level))}"
        for level in range(design.levels)
    )
    span = range(max(*periods, timeline.last) + 1)
    offsets = sql_doubles(map(design.offset, span))
    margins = sql_doubles(
        normal_quantile(width) * math.sqrt(1 + design.leverage(t)) for t in span
    )

    def fit(period: str) -> str:
        return f"(levels[{period} % {design.levels}] + slope * {offsets}[{period}])"

    residuals = f"transform(y, (value, t) -> value - {fit('t')})"
    squared_error = f"aggregate({residuals}, 0D, (total, r) -> total + r * r)"
    return (
        series.selectExpr(*keys, "y", f"{slope} as slope", f"array({levels}) as levels")
        .selectExpr(
            "*",
            f"sqrt(try_divide({squared_error}, {design.degrees_of_freedom})) as residual_sd",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, periods))})) as {PERIOD}")
        .withColumn("ds", period_start(PERIOD, timeline))
        .selectExpr(
            *keys,
            PERIOD,
            "ds",
            f"get(y, {PERIOD}) as y",
            f"{fit(PERIOD)} as yhat",
            "residual_sd",
            f"{fit(PERIOD)} - residual_sd * {margins}[{PERIOD}] as yhat_lower",
            f"{fit(PERIOD)} + residual_sd * {margins}[{PERIOD}] as yhat_upper",
        )
    )


def forecast_since_launch(
    sales: DataFrame,
    keys: Sequence[str],
    horizon: int,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast ``horizon`` months for each series from its first period with a sales row on."""
    designs = [
        SeasonalDesign(range(launch, timeline.months)) for launch in timeline.history
    ]
    weights = create_local_df(
        sales.sparkSession,
        (
            (
                design.history.start,
                period,
                at,
                design.model,
                len(design.history),
                float(weight),
            )
            for design in designs
            for at in range(timeline.next, timeline.next + horizon)
            for period, weight in zip(design.history, design.weights(at))
        ),
        f"launch int, {PERIOD} int, ahead int, model string, n_points int, weight double",
    )
    return (
        sales.groupBy(*keys, PERIOD)
        .agg(total_units().alias("units"))
        .withColumn("launch", F.min(PERIOD).over(Window.partitionBy(*keys)))
        .join(F.broadcast(weights), ["launch", PERIOD])
        .groupBy(*keys, "ahead", "model", "n_points")
        .agg(F.expr("sum(units * weight) as yhat"))
        .withColumns({PERIOD: F.col("ahead"), "ds": period_start("ahead", timeline)})
        .select(*keys, PERIOD, "ds", "model", "n_points", "yhat")
    )
