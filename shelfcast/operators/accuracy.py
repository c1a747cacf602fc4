"""Forecast error metrics and model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schema import LABEL, PERIOD

# Mean squared errors within this tolerance are treated as a tie.
ERROR_TIE_TOLERANCE = 1e-9


def summarise_errors(
    df: DataFrame, actual_col: str, methods: Sequence[str]
) -> DataFrame:
    """Compute MSE and RMSE for each method's forecast column: overall, per period and per shop."""
    sse_df = df.groupBy(PERIOD, "shop_id").agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum(pow({m} - {actual_col}, 2)) as {m}") for m in methods),
    )
    scope_expr = "case grouping_id() when 1 then 'period' when 2 then 'shop' else 'all' end as scope"
    return (
        sse_df.groupingSets([[], [PERIOD], ["shop_id"]], PERIOD, "shop_id")
        .agg(
            F.expr(scope_expr),
            F.sum("n").alias("n_rows"),
            *(F.expr(f"sum({m}) / sum(n) as {m}") for m in methods),
        )
        .withColumn("scope_id", F.coalesce("shop_id", PERIOD))
        .unpivot(["scope", "scope_id", "n_rows"], list(methods), "method", "mse")
        .selectExpr("method", "scope", "scope_id", "n_rows", "mse", "sqrt(mse) as rmse")
    )


def select_best_methods(
    df: DataFrame, key: str, actual_col: str, methods: Sequence[str]
) -> DataFrame:
    """Select the ``method`` with the lowest ``mse`` per key, breaking ties by order in ``methods``."""
    mse_df = df.groupBy(key).agg(
        *(F.expr(f"avg(pow({m} - {actual_col}, 2)) as {m}") for m in methods)
    )
    min_mse = f"array_min(array({', '.join(methods)}))"
    when_clauses = " ".join(
        f"when {m} - {min_mse} <= {ERROR_TIE_TOLERANCE} then named_struct('method', '{m}', 'mse', {m})"
        for m in methods
    )
    return mse_df.selectExpr(key, f"case {when_clauses} end as best").select(
        key, "best.*"
    )


def summarise_splits(
    df: DataFrame, train_start: int, score_periods: range, labeled_periods: range
) -> DataFrame:
    """Compute walk-forward split sizes and the training-mean baseline RMSE per scoring period.

    Each split trains on the rows from ``train_start`` up to, but excluding, its scoring period.
    Only ``labeled_periods`` have actuals. Rows are pre-aggregated to one per period, so the input
    is not duplicated for each split.
    """
    first_period = F.min(PERIOD).over(Window.partitionBy("item_id", "shop_id"))
    period_stats_df = (
        df.where(f"{PERIOD} >= {train_start}")
        .withColumn("debut", first_period)
        .groupBy(PERIOD)
        .agg(
            F.expr("count(*) as n"),
            F.expr(f"count_if(debut = {PERIOD}) as unseen"),
            F.expr(f"sum({LABEL}) as total"),
            F.expr(f"var_pop({LABEL}) as variance"),
        )
    )
    train_filter = f"filter (where {PERIOD} < score_period)"
    score_filter = f"filter (where {PERIOD} = score_period)"
    splits_df = (
        period_stats_df.selectExpr(
            "*",
            f"explode(sequence({score_periods[0]}, {score_periods[-1]})) as score_period",
        )
        .groupBy("score_period")
        .agg(
            F.expr(f"sum(n) {train_filter} as train_rows"),
            F.expr(f"sum(n) {score_filter} as score_rows"),
            F.expr(f"sum(unseen) {score_filter} as unseen_rows"),
            F.expr(f"sum(total) {train_filter} / sum(n) {train_filter} as train_mean"),
            F.expr(f"max(total / n) {score_filter} as score_mean"),
            F.expr(f"max(variance) {score_filter} as variance"),
        )
    )
    spine_df = df.sparkSession.range(
        score_periods.start, score_periods.stop, numPartitions=1
    )
    rmse_expr = "sqrt(variance + pow(score_mean - train_mean, 2))"
    return (
        spine_df.selectExpr("int(id) as score_period")
        .join(splits_df, "score_period", "left")
        .selectExpr(
            "score_period",
            *(
                f"coalesce({name}, 0) as {name}"
                for name in ("train_rows", "score_rows", "unseen_rows")
            ),
            "train_mean",
            f"if(score_period < {labeled_periods.stop}, {rmse_expr}, null) as baseline_rmse",
        )
    )
