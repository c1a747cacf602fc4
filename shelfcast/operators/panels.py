"""Monthly aggregations of daily sales: totals, shares, time series arrays and pivot tables."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_day, period_start
from shelfcast.functions.literals import sql_double
from shelfcast.functions.units import clip, pooled_statistic, total_units, units_in
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.skew import build_assortment
from shelfcast.schema import CELL_KEYS, PAIR_KEYS, PERIOD
from shelfcast.sources.scratch import materialize
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

SHEET_SALES_PER_TASK = 250_000
_MONTH_COLUMN_PATTERN = re.compile(r"m_[0-9]+")


def compute_hierarchy_totals(sales: DataFrame) -> DataFrame:
    """Compute units and row counts per period at company, shop and pair level in one shuffle."""
    level_expr = "case grouping_id() when 0 then 'pair' when 1 then 'shop' else 'total' end as level"
    return (
        sales.groupingSets([CELL_KEYS, [PERIOD, "shop_id"], [PERIOD]], *CELL_KEYS)
        .agg(
            F.expr(level_expr),
            total_units().alias("units"),
            F.count("*").alias("n_rows"),
        )
        .select("level", *CELL_KEYS, "units", "n_rows")
    )


def monthly_units(sales: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Sum net ``units`` by period and ``keys``."""
    return sales.groupBy(PERIOD, *keys).agg(total_units().alias("units"))


def compute_monthly_shares(sales: DataFrame) -> DataFrame:
    """Compute each shop-item pair's share of the company, shop and item units per period.

    A share is null when its denominator is 0.
    """
    shop_totals = monthly_units(sales, ["shop_id"]).select(
        PERIOD,
        "shop_id",
        F.col("units").alias("shop_units"),
        F.sum("units").over(Window.partitionBy(PERIOD)).alias("company_units"),
    )
    # Each window partition has one row per shop, regardless of how many sales rows the item has.
    item_units = F.sum("units").over(Window.partitionBy("item_id", PERIOD))
    return (
        monthly_units(sales)
        .withColumn("item_units", item_units)
        .join(broadcast_if_small(shop_totals), [PERIOD, "shop_id"])
        .selectExpr(
            *CELL_KEYS,
            "units",
            "try_divide(units, company_units) as share_of_total",
            "try_divide(units, shop_units) as share_of_shop",
            "try_divide(units, item_units) as share_of_item",
        )
    )


def aggregate_shop_month_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales to one row per shop and period for shop- and company-level operations."""
    return sales.groupBy(PERIOD, "shop_id").agg(total_units().alias("item_cnt_day"))


def build_unit_series(
    sales: DataFrame, keys: Sequence[str], timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return one row per key with its monthly units in the array column ``y``.

    If ``keys`` is empty, return the company-wide series.
    """
    return sales.groupBy(*keys).agg(
        F.array(*map(units_in, timeline.history)).alias("y")
    )


def fill_missing_series(
    series_col: str, timeline: Timeline = DEFAULT_TIMELINE
) -> Column:
    """Replace a null series with an array of zeros."""
    return F.expr(f"coalesce({series_col}, array_repeat(0D, {timeline.months}))")


def build_company_and_shop_series(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build the series for each shop and for the company (``level`` total, null ``shop_id``)."""
    sales_by_level = aggregate_shop_month_sales(sales).selectExpr(
        PERIOD,
        "item_cnt_day",
        "stack(2, 'shop', shop_id, 'total', null) as (level, shop_id)",
    )
    return build_unit_series(sales_by_level, ["level", "shop_id"], timeline)


def build_dense_series(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE, observed_only: bool = False
) -> DataFrame:
    """Return one row per period for every shop-item pair, or only for pairs with sales.

    Each series is shuffled as a single array and exploded into rows after the last shuffle.
    """
    series = build_unit_series(sales, PAIR_KEYS, timeline)
    if not observed_only:
        series = _cross_join_shops_and_items(sales).join(series, PAIR_KEYS, "left")
    return (
        series.withColumns(
            {"pair_observed": F.isnotnull("y"), "y": fill_missing_series("y", timeline)}
        )
        .selectExpr(*PAIR_KEYS, "pair_observed", f"posexplode(y) as ({PERIOD}, y)")
        .select(
            *PAIR_KEYS,
            PERIOD,
            period_start(PERIOD, timeline).alias("ds"),
            "y",
            "pair_observed",
        )
    )


def _cross_join_shops_and_items(sales: DataFrame) -> DataFrame:
    """Cross join the distinct shops and items.

    Rows fan out twice, so the partition count is fixed to prevent size-based coalescing.
    """
    num_partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = sales.select("item_id").distinct().repartition(num_partitions, "item_id")
    return build_assortment(items, sales.select("shop_id").distinct()).repartition(
        num_partitions, *PAIR_KEYS
    )


def pivot_by_month(
    sales: DataFrame, statistic: str = "sum", timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Pivot to one row per pair, with the sum or mean of daily counts in ``m_NN`` period columns.

    A period with no counts is null. Rows are repartitioned by pair before pivoting, so each wide
    row is built once and never shuffled. Spark would size partitions by the bytes of the narrow
    input, so both aggregations derive their partition count from the sales row count instead.
    The first aggregation also groups by input partition, which spreads out skewed keys.
    """
    default_parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(sales.count() / SHEET_SALES_PER_TASK), default_parallelism
    )
    partial_keys = [*CELL_KEYS, "source"]
    partial_aggs = (
        sales.select(*CELL_KEYS, "item_cnt_day", F.spark_partition_id().alias("source"))
        .repartition(num_partitions, *partial_keys)
        .groupBy(*partial_keys)
        .agg(
            F.sum("item_cnt_day").alias("total"),
            F.count("item_cnt_day").alias("n_counts"),
        )
    )
    month_exprs = (
        pooled_statistic(statistic, p).alias(f"m_{p:02d}") for p in timeline.history
    )
    return (
        partial_aggs.repartition(num_partitions, *PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(*month_exprs)
    )


def unpivot_months(wide_df: DataFrame) -> DataFrame:
    """Unpivot the ``m_NN`` columns into rows, dropping nulls and keeping zeros."""
    month_cols = [
        column for column in wide_df.columns if _MONTH_COLUMN_PATTERN.fullmatch(column)
    ]
    keys = [column for column in wide_df.columns if column not in month_cols]
    return (
        wide_df.unpivot(keys, month_cols, "sheet_column", "units")
        .where("units is not null")
        .selectExpr(
            *keys,
            f"int(substring(sheet_column, 3)) as {PERIOD}",
            "sheet_column",
            "units",
        )
    )


def minmax_scale(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a copy of each column scaled to [0, 1] under its mapped name. Constants scale to 0."""
    ranges = df.selectExpr(*(f"array(min({c}), max({c}))" for c in columns)).first()
    return df.withColumns(
        {
            name: _minmax_scale_column(column, *bounds)
            for (column, name), bounds in zip(columns.items(), ranges)
        }
    )


def _minmax_scale_column(column: str, low: float | None, high: float | None) -> Column:
    if low == high:
        return F.expr(f"if({column} is null, null, 0D)")
    return clip(
        F.expr(f"({column} - {sql_double(low)}) / {sql_double(high - low)}"), 0.0, 1.0
    )


def build_calendar_panel(sales: DataFrame) -> DataFrame:
    """Compute ``units`` and mean ``scaled_price`` per pair and calendar month.

    ``month`` is the first day of the month of sale. The price range is computed over all rows,
    before those with invalid dates are dropped. Scaling is linear, so it can be applied to the
    means and the sales are scanned only once.
    """
    month = F.trunc(parse_day("sale_date"), "month").alias("month")
    price_aggs = (
        F.expr(f"{func}(item_price) as {func}_price") for func in ("min", "max", "mean")
    )
    panel = sales.groupBy(month, *PAIR_KEYS).agg(
        total_units().alias("units"), *price_aggs
    )
    panel = materialize(panel, "calendar-cells")
    scaled_price = _minmax_scale_column(
        "mean_price", *panel.selectExpr("min(min_price)", "max(max_price)").first()
    )
    return panel.dropna(subset="month").select(
        "month", *PAIR_KEYS, "units", scaled_price.alias("scaled_price")
    )
