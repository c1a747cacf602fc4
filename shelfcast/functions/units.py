"""Arithmetic and aggregate expressions for unit sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training labels and published forecasts are clipped to this range.
MIN_UNITS = 0.0
MAX_UNITS = 20.0


def clip(value: Column, low: float = MIN_UNITS, high: float = MAX_UNITS) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least(greatest(...))``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return F.when(value <= 0, 0.0).otherwise(value)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def total_units(condition: str = "true") -> Column:
    """Sum net units over the sales rows that match a SQL condition, treating nulls as 0."""
    return F.expr(f"coalesce(sum(if({condition}, item_cnt_day, null)), 0)")


def units_in(period: int) -> Column:
    """Sum net units for one period."""
    return total_units(f"date_block_num = {period}")


def daily_statistic(statistic: str) -> Column:
    """Aggregate daily counts by ``sum`` or ``mean``; return null if there are none."""
    _validate_statistic(statistic)
    return F.expr(f"{statistic}(item_cnt_day)")


def pooled_statistic(statistic: str, period: int) -> Column:
    """Compute a period's ``daily_statistic`` from pre-aggregated ``total`` and ``n_counts``."""
    _validate_statistic(statistic)
    total, count = (
        f"sum(if(date_block_num = {period}, {c}, null))" for c in ("total", "n_counts")
    )
    return F.expr(total if statistic == "sum" else f"try_divide({total}, {count})")


def _validate_statistic(statistic: str) -> None:
    if statistic not in ("sum", "mean"):
        raise ValueError(f"the statistic must be 'sum' or 'mean', not {statistic!r}")


def clipped_units() -> Column:
    """Sum units after clipping each daily count, so that product returns contribute 0."""
    return coalesce_zero(F.sum(clip(F.col("item_cnt_day"))))


def training_label(units: Column) -> Column:
    """Build the monthly label by clipping ``clipped_units`` again and truncating to an integer."""
    return clip(units).cast("int")
