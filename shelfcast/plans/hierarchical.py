"""Top-down, middle-out and bottom-up forecasts, with prediction intervals and backtests.

The ``forecast_`` jobs that take an output directory report invalid sale dates there and write the
forecast as CSV with the header ``ID,item_cnt_month``, overwriting any previous forecast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.units import clip
from shelfcast.models import additive, seasonal
from shelfcast.models.examples import Examples
from shelfcast.models.linear import Ridge
from shelfcast.models.stacking import apply_blends, fit_blends
from shelfcast.operators import accuracy, hierarchy, panels
from shelfcast.operators.hierarchy import METHODS
from shelfcast.operators.skew import join_to_targets
from shelfcast.plans.job import Job
from shelfcast.schema import LABEL, PAIR_KEYS, PERIOD
from shelfcast.sources import forecast_files
from shelfcast.sources.scratch import materialize
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

BLENDERS = {"linear": Ridge(penalty=0), "ridge": Ridge()}


def forecast_top_down(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast company sales and allocate them by each pair's share in the same month last year."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.top_down(job.sales, job.targets, timeline=timeline)
    return job.deliver("top_down", forecast_df.select("id", LABEL))


def forecast_middle_out(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast each shop's sales and allocate them by its items' shares in the previous month."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.middle_out(job.sales, job.targets, timeline=timeline)
    return job.deliver("middle_out", forecast_df.select("id", LABEL, "by_item_share"))


def forecast_bottom_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast each target shop-item pair from its own monthly history."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.bottom_up(job.sales, job.targets, timeline)
    return job.deliver("bottom_up", forecast_df.select("id", LABEL))


def forecast_top_down_additive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast top-down with a piecewise linear company trend."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.top_down(
        job.sales, job.targets, hierarchy.additive_parents, timeline
    )
    return job.deliver(
        "top_down_additive", forecast_df.select("id", "share", "parent_forecast", LABEL)
    )


def forecast_middle_out_additive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast middle-out with a piecewise linear trend for each shop."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.middle_out(
        job.sales, job.targets, hierarchy.additive_parents, timeline
    )
    return job.deliver(
        "middle_out_additive",
        forecast_df.select("id", "share", "parent_forecast", LABEL),
    )


def forecast_bottom_up_additive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast each target pair with its own piecewise linear trend and yearly seasonality."""
    job = Job(spark, input_dir, output_dir)
    job.check_dates()
    forecast_df = hierarchy.bottom_up_additive(job.sales, job.targets, timeline)
    return job.deliver(
        "bottom_up_additive", forecast_df.select("id", "y", "trend", "seasonal", LABEL)
    )


def additive_series_forecast(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Decompose company and shop unit sales into trend and seasonality, through next month."""
    series_df = panels.build_company_and_shop_series(
        Job(spark, input_dir).sales, timeline
    )
    return additive.decompose(series_df, timeline).drop("yhat_lower", "yhat_upper")


def additive_forecast_intervals(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return additive fits with 80% prediction intervals covering noise and future changepoints."""
    series_df = panels.build_company_and_shop_series(
        Job(spark, input_dir).sales, timeline
    )
    return additive.decompose(series_df, timeline).drop("trend", "seasonal")


def series_forecast_intervals(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return company and shop fitted values and next-month forecasts with 80% intervals."""
    series_df = panels.build_company_and_shop_series(
        Job(spark, input_dir).sales, timeline
    )
    fitted_df = seasonal.fit_with_intervals(
        series_df, range(timeline.next + 1), timeline
    )
    return fitted_df.drop("residual_sd")


def pair_forecast_intervals(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast next month with an 80% prediction interval for every pair with sales history."""
    series_df = panels.build_unit_series(
        Job(spark, input_dir).sales, PAIR_KEYS, timeline
    )
    return seasonal.fit_with_intervals(series_df, [timeline.next], timeline).drop(
        PERIOD, "ds", "y"
    )


def item_horizon_forecast(
    spark: SparkSession,
    input_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each item's total units for ``horizon`` months, from its history since launch."""
    sales_df = Job(spark, input_dir).sales
    return seasonal.forecast_since_launch(sales_df, ["item_id"], horizon, timeline)


def hierarchy_coherence(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compare the three methods' forecast totals for each shop and for the company."""
    return hierarchy.coherence(Job(spark, input_dir).sales, timeline)


def backtest_forecasts(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Backtest the three methods on the most recent months and return forecasts with actuals."""
    job = Job(spark, input_dir)
    return hierarchy.replay(job.sales, job.targets, timeline.backtest).drop(*PAIR_KEYS)


def backtest_metrics(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute each method's backtest MSE and RMSE overall, per month and per shop."""
    job = Job(spark, input_dir)
    backtest_df = hierarchy.replay(job.sales, job.targets, timeline.backtest)
    return accuracy.summarise_errors(backtest_df, "actual", METHODS)


def forecast_best_method(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast each item using the method with the lowest backtest MSE for that item."""
    predictions_df = _backtest_and_forecast(Job(spark, input_dir), timeline)
    backtest_df = predictions_df.where(f"{PERIOD} < {timeline.next}")
    best_methods_df = accuracy.select_best_methods(
        backtest_df, "item_id", "actual", METHODS
    )
    when_clauses = " ".join(f"when '{method}' then {method}" for method in METHODS)
    forecasts_df = join_to_targets(
        predictions_df.where(f"{PERIOD} = {timeline.next}"), best_methods_df
    )
    return forecasts_df.selectExpr(
        "id", "method", "mse", f"case method {when_clauses} end as {LABEL}"
    )


def blend_hierarchical_forecasts(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Fit least-squares and ridge blends of the three methods, and forecast with both."""
    predictions_df = _backtest_and_forecast(Job(spark, input_dir), timeline)
    examples = Examples.tabular(
        predictions_df, ["id", PERIOD], METHODS, "actual", PERIOD
    )
    blends = fit_blends(examples, BLENDERS, timeline.next)
    train_examples = examples.before(timeline.next)
    blend_structs = (
        F.struct(
            F.lit(name).alias("blender"),
            "id",
            clip(F.col(name)).alias(LABEL),
            F.lit(blend.rmse(train_examples, "actual"))
            .cast("double")
            .alias("train_rmse"),
        )
        for name, blend in blends.items()
    )
    return apply_blends(examples, blends, timeline.next).select(
        F.inline(F.array(*blend_structs))
    )


def export_forecast_file(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Write the top-down forecast to a single file, ``top_down.csv``, and return its lines."""
    job = Job(spark, input_dir, output_dir)
    path = f"{job.output_dir}/top_down.csv"
    forecast_df = hierarchy.top_down(job.sales, job.targets, timeline=timeline)
    forecast_files.write_forecast_file(forecast_df, path)
    return forecast_files.read_forecast_lines(spark, path)


def publish_forecast_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    version: int = forecast_files.DEFAULT_VERSION,
) -> DataFrame:
    """Fill the template with each method's forecast and publish them as one version."""
    job = Job(spark, input_dir, output_dir)
    forecasts_df = hierarchy.replay(job.sales, job.targets, [timeline.next])
    return forecast_files.publish_version(
        forecasts_df, METHODS, job.template, job.output_dir, version
    )


def _backtest_and_forecast(job: Job, timeline: Timeline) -> DataFrame:
    periods = [*timeline.backtest, timeline.next]
    return materialize(hierarchy.replay(job.sales, job.targets, periods), "replay")
