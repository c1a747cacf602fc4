"""Monthly sales aggregations along the sales and product hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import format_year_month
from shelfcast.operators import catalog, panels, quality, sketches
from shelfcast.plans.job import Job
from shelfcast.schema import PAIR_KEYS
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline


def monthly_hierarchy_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum monthly units for the company, each shop and each shop-item pair."""
    return panels.compute_hierarchy_totals(Job(spark, input_dir).sales)


def base_month_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pair's monthly share of company, shop and item units, to allocate forecasts."""
    return panels.compute_monthly_shares(Job(spark, input_dir).sales)


def category_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map item categories to broader groups, each with a stable code."""
    return catalog.group_categories(Job(spark, input_dir).categories)


def category_monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum monthly units by category and by category group."""
    job = Job(spark, input_dir)
    return catalog.category_totals(job.sales, job.item_groups)


def dense_pair_series(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build a zero-filled monthly series for every shop-item combination, for per-series models."""
    return panels.build_dense_series(Job(spark, input_dir).sales, timeline)


def observed_pair_series(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build a zero-filled monthly series for only the pairs with sales history."""
    series_df = panels.build_dense_series(
        Job(spark, input_dir).sales, timeline, observed_only=True
    )
    return series_df.drop("pair_observed")


def pair_month_pivot(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Pivot each pair's total units into one column per month."""
    return panels.pivot_by_month(Job(spark, input_dir).sales, "sum", timeline).fillna(0)


def pair_month_mean_pivot(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Pivot each pair's mean daily units into one column per month."""
    return panels.pivot_by_month(Job(spark, input_dir).sales, "mean", timeline).fillna(
        0
    )


def calendar_month_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each pair's units and mean scaled price by the calendar month of the sale date."""
    panel_df = panels.build_calendar_panel(Job(spark, input_dir).sales)
    return panel_df.select(
        format_year_month("month").alias("month_label"),
        *PAIR_KEYS,
        "units",
        "scaled_price"
    )


def target_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each target's category and sales history to identify cold-start forecasts."""
    job = Job(spark, input_dir)
    return quality.describe_targets(job.targets, job.sales, job.item_groups)


def approx_top_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find items with at least 0.5% of a month's rows, as these dominate the forecast error."""
    return sketches.find_frequent_items(Job(spark, input_dir).sales)
