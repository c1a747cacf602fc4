"""Monthly lag features per shop-item pair."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import PERIOD

LAGS = (1, 2, 3, 4, 12)


def lag_column_names(columns: Sequence[str], lags: Sequence[int] = LAGS) -> list[str]:
    """Return the names of the columns that ``with_lags`` adds, in order."""
    return [f"{column}_lag_{lag}" for lag in lags for column in columns]


def with_lags(
    rows: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    partition_columns: Sequence[str] = (),
    checkpoint: Callable[[DataFrame], DataFrame] | None = None,
    start_period: int | None = None,
) -> DataFrame:
    """Add each column's value from exactly ``lag`` periods earlier, or 0 if that row is missing.

    ``rows`` must have at most one row per shop-item pair and period. The windows use range frames
    over periods, so a gap never picks up an older row, and they all share one sort.
    ``partition_columns`` must be determined by the pair, and the rows must already be partitioned
    by them.

    ``checkpoint`` writes a table and returns a scan of it. It receives one row per pair, which
    stores each value once instead of once per lag. The result reads only that table, without a
    shuffle.

    Periods before ``start_period`` are used only as lag inputs, and are checkpointed only if a lag
    needs them.
    """
    pair_keys = ["item_id", "shop_id", *partition_columns]
    period_filter = "true" if start_period is None else f"{PERIOD} >= {start_period}"
    if checkpoint:
        lagged_df = _explode_histories_with_lags(
            checkpoint(_collect_histories(rows, pair_keys, lags, start_period)),
            pair_keys,
            columns,
            lags,
        )
        return lagged_df.where(period_filter).select(
            *rows.columns, *lag_column_names(columns, lags)
        )
    lag_values = (
        f"first({column}) over (partition by {', '.join(pair_keys)} order by {PERIOD}"
        f" range between {lag} preceding and {lag} preceding)"
        for lag in lags
        for column in columns
    )
    lag_exprs = (
        f"coalesce({v}, 0) as {name}"
        for v, name in zip(lag_values, lag_column_names(columns, lags))
    )
    return rows.selectExpr("*", *lag_exprs).where(period_filter)


def _collect_histories(
    rows: DataFrame,
    pair_keys: Sequence[str],
    lags: Sequence[int],
    start_period: int | None,
) -> DataFrame:
    """Return one row per pair, collecting the other columns into aligned ``NAME_history`` arrays."""
    value_columns = [column for column in rows.columns if column not in pair_keys]
    histories = rows.groupBy(*pair_keys).agg(
        F.collect_list(F.struct(*value_columns)).alias("months")
    )
    if start_period is not None:
        lag_conditions = "".join(
            f" or array_contains(wanted, m.{PERIOD} + {lag})" for lag in lags
        )
        histories = (
            histories.where(f"array_max(months.{PERIOD}) >= {start_period}")
            .selectExpr(
                "*", f"filter(months.{PERIOD}, p -> p >= {start_period}) as wanted"
            )
            .selectExpr(
                *pair_keys,
                f"filter(months, m -> m.{PERIOD} >= {start_period}{lag_conditions}) as months",
            )
        )
    return histories.selectExpr(
        *pair_keys, *(f"months.{name} as {name}_history" for name in value_columns)
    )


def _explode_histories_with_lags(
    histories: DataFrame,
    pair_keys: Sequence[str],
    columns: Sequence[str],
    lags: Sequence[int],
) -> DataFrame:
    """Explode each history into one row per period, with its current and lagged values."""
    period_history = f"{PERIOD}_history"
    index_exprs = (
        f"int(array_position({period_history}, {PERIOD} - {lag})) - 1 as _at_{lag}"
        for lag in lags
    )
    current_exprs = (
        f"get({history}, _at) as {history.removesuffix('_history')}"
        for history in histories.drop(*pair_keys, period_history).columns
    )
    lag_values = (
        f"get({column}_history, _at_{lag})" for lag in lags for column in columns
    )
    lag_exprs = (
        f"coalesce({v}, 0) as {name}"
        for v, name in zip(lag_values, lag_column_names(columns, lags))
    )
    return (
        histories.selectExpr("*", f"posexplode({period_history}) as (_at, {PERIOD})")
        .selectExpr("*", *index_exprs)
        .selectExpr(*pair_keys, PERIOD, *current_exprs, *lag_exprs)
    )
