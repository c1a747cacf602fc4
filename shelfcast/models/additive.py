"""Additive model with a piecewise-linear trend and yearly seasonality, vectorized across series.

Implements the model from Taylor and Letham, "Forecasting at Scale" (2018), for monthly data: the
slope may change at fixed candidate changepoints, and a Laplace prior keeps most changes at zero.
The intercept, base slope and seasonality have no prior, so they can be projected out, leaving a
small lasso problem for the slope changes. All series share one calendar and hence one design
matrix, so a task fits its whole batch of series with a few matrix products.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.seasonal import (
    DEFAULT_INTERVAL_WIDTH,
    SeasonalDesign,
    normal_quantile,
)
from shelfcast.models.tasks import as_list_array, as_matrix, ship_package
from shelfcast.schema import PERIOD
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

MAX_CHANGEPOINTS = 25
# Limit changepoints to this leading fraction of the history, so that the final slope is estimated
# from several months.
CHANGEPOINT_RANGE = 0.8
# Laplace prior scale for slope changes, with series scaled to magnitude 1 and history to length 1.
CHANGE_PRIOR_SCALE = 0.05

_MIN_NOISE_VARIANCE = 1e-6
_SOLVER_STEPS = 1000
_OVER_RELAXATION = 1.8


class Components(NamedTuple):
    """Fitted component matrices: one row per series, one column per period including the horizon."""

    trend: np.ndarray
    seasonal: np.ndarray
    deviation: np.ndarray


class AdditiveModel:
    """Additive model that precomputes the calendar-dependent matrices shared by all series."""

    def __init__(self, months: int, horizon: int = 1) -> None:
        design = SeasonalDesign(range(months))
        self.months, self.levels = months, design.levels
        self.degrees_of_freedom = design.degrees_of_freedom
        periods = np.arange(months + horizon)
        self.time = periods / max(months - 1, 1)
        last_changepoint = max(int(months * CHANGEPOINT_RANGE) - 1, 0)
        grid = np.linspace(
            0, last_changepoint, min(MAX_CHANGEPOINTS, last_changepoint) + 1
        )
        self.changepoints = np.rint(grid[1:]).astype(int)

        self.bends = np.maximum(self.time[:, None] - self.time[self.changepoints], 0)
        self.straight = np.column_stack(
            [self.time, np.eye(self.levels)[periods % self.levels]]
        )
        self.solve_straight = np.linalg.pinv(self.straight[:months])
        # Project the linear trend and seasonality out of the changepoint (hinge) features.
        self.net_bends = (
            self.bends - self.straight @ self.solve_straight @ self.bends[:months]
        )
        self.gram = self.net_bends[:months].T @ self.net_bends[:months]

    def fit(self, series: np.ndarray) -> Components:
        """Return the maximum a posteriori (MAP) components for each row of ``series``."""
        scale = np.abs(series).max(axis=1, keepdims=True)
        y = np.divide(series, scale, out=np.zeros_like(series), where=scale > 0)
        deltas = self.slope_changes(y)
        changepoint_trend = deltas @ self.bends.T
        coefficients = (y - changepoint_trend[:, : self.months]) @ self.solve_straight.T
        fitted = changepoint_trend + coefficients @ self.straight.T
        levels = coefficients[:, 1:]
        seasonal = (levels - levels.mean(axis=1, keepdims=True)) @ self.straight[
            :, 1:
        ].T
        std_dev = self._deviation(y - fitted[:, : self.months], deltas)
        return Components(
            (fitted - seasonal) * scale, seasonal * scale, std_dev * scale
        )

    def penalty(self, y: np.ndarray) -> np.ndarray:
        """Return the lasso penalty for each series: noise variance divided by the prior scale.

        Noise is estimated from first differences of the year-over-year differences. This removes
        seasonality and most of the trend, so slope changes are not mistaken for noise.
        """
        differences = np.diff(y[:, self.levels :] - y[:, : -self.levels], axis=1)
        variance_factor = 4 if self.levels > 1 else 6
        variance = (differences**2).sum(axis=1) / max(
            differences.shape[1] * variance_factor, 1
        )
        return np.maximum(variance, _MIN_NOISE_VARIANCE)[:, None] / CHANGE_PRIOR_SCALE

    def slope_changes(self, y: np.ndarray) -> np.ndarray:
        """Estimate the slope change at each changepoint. Most series have none and skip the solver."""
        xty = y @ self.net_bends[: self.months]
        penalty = self.penalty(y)
        has_changes = (np.abs(xty) > penalty).any(axis=1)
        deltas = np.zeros_like(xty)
        if has_changes.any():
            deltas[has_changes] = _solve_lasso(
                self.gram, xty[has_changes], penalty[has_changes]
            )
        return deltas

    def _deviation(self, residuals: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the predictive standard deviation of a new observation.

        Combines observation noise, uncertainty in the intercept, slope and seasonality, and future
        slope changes. Future changes are assumed to occur at the same rate as the changepoints and
        with the same mean magnitude as the fitted changes.
        """
        residual_dof = np.maximum(
            self.degrees_of_freedom - np.count_nonzero(deltas, axis=1), 1
        )
        noise_variance = (residuals**2).sum(axis=1) / residual_dof
        leverage = ((self.straight @ self.solve_straight) ** 2).sum(axis=1)
        changepoint_rate = len(self.changepoints)
        mean_abs_delta = np.abs(deltas).sum(axis=1) / max(changepoint_rate, 1)
        lead_time = np.maximum(self.time - self.time[self.months - 1], 0)
        trend_variance = np.outer(
            2 * mean_abs_delta**2 * changepoint_rate, lead_time**3 / 3
        )
        return np.sqrt(np.outer(noise_variance, 1 + leverage) + trend_variance)


def _solve_lasso(gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Minimize ``d @ gram @ d / 2 - xty @ d + penalty * |d|`` for each row using ADMM.

    The iteration count is fixed, so a series' fit does not depend on the other series in its batch.
    Falls back to all zeros when the result does not improve on the zero solution.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    shrinkage = 1 / (eigenvalues + penalty)
    sparse_coef = np.zeros_like(xty)
    dual = np.zeros_like(xty)
    for _ in range(_SOLVER_STEPS):
        ridge_coef = (
            (xty + penalty * (sparse_coef - dual)) @ eigenvectors * shrinkage
        ) @ eigenvectors.T
        prox_input = sparse_coef + _OVER_RELAXATION * (ridge_coef - sparse_coef) + dual
        dual = np.clip(prox_input, -1, 1)
        sparse_coef = prox_input - dual
    objective = (sparse_coef @ gram / 2 - xty) * sparse_coef + penalty * np.abs(
        sparse_coef
    )
    return sparse_coef * (objective.sum(axis=1, keepdims=True) < 0)


def with_components(
    series: DataFrame, timeline: Timeline = DEFAULT_TIMELINE, horizon: int = 1
) -> DataFrame:
    """Fit each row's ``y`` array and add ``trend``, ``seasonal`` and ``deviation`` array columns."""
    ship_package(series.sparkSession)

    @F.arrow_udf(", ".join(f"{name} array<double>" for name in Components._fields))
    def components(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = AdditiveModel(timeline.months, horizon)
        for y in batches:
            matrices = model.fit(as_matrix(y))
            yield pa.StructArray.from_arrays(
                list(map(as_list_array, matrices)), Components._fields
            )

    return series.withColumn("fit", components("y")).select(*series.columns, "fit.*")


def decompose(
    series: DataFrame,
    timeline: Timeline = DEFAULT_TIMELINE,
    horizon: int = 1,
    width: float = DEFAULT_INTERVAL_WIDTH,
) -> DataFrame:
    """Decompose each series into trend and seasonality, returning one row per series and period.

    Each row has ``y``, the components, their sum ``yhat`` and its prediction interval.
    """
    keys = [column for column in series.columns if column != "y"]
    margin = f"{normal_quantile(width)}D * deviation"
    return (
        with_components(series, timeline, horizon)
        .selectExpr(
            *keys,
            f"posexplode(arrays_zip(y, trend, seasonal, deviation)) as ({PERIOD}, at)",
        )
        .selectExpr(*keys, PERIOD, "at.*", "at.trend + at.seasonal as yhat")
        .selectExpr(
            "*", f"yhat - {margin} as yhat_lower", f"yhat + {margin} as yhat_upper"
        )
        .drop("deviation")
    )
