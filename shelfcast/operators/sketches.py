"""Approximate aggregations using mergeable sketches, which keep shuffle size per group bounded."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import PERIOD

# A theta sketch with 2**14 entries is exact up to that cardinality, with about 0.8% error above it.
_DISTINCT_LOG_ENTRIES = 14
# The maximum error of a frequent-items sketch with n counters is this factor * row count / n.
_FREQUENCY_ERROR_FACTOR = 3.5


def estimate_grid_size(sales: DataFrame) -> DataFrame:
    """Estimate distinct shops, items and pairs per period, plus the grid size and fill rate.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    """
    distinct_exprs = {
        "n_shops": "shop_id",
        "n_items": "item_id",
        "n_pairs": "xxhash64(shop_id, item_id)",
    }
    estimates = (
        F.expr(
            f"theta_sketch_estimate(theta_sketch_agg({expr}, {_DISTINCT_LOG_ENTRIES})) as {name}"
        )
        for name, expr in distinct_exprs.items()
    )
    return (
        sales.groupBy(PERIOD)
        .agg(F.count("*").alias("n_rows"), *estimates)
        .selectExpr("*", "n_shops * n_items as grid_rows")
        .selectExpr("*", "n_pairs / grid_rows as fill_rate")
    )


def estimate_price_bands(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute each item's exact price range and approximate 1st, 50th and 99th percentiles."""
    percentiles = F.percentile_approx(
        "item_price", [0.01, 0.5, 0.99], math.ceil(1 / rank_error)
    )
    return (
        sales.where("item_price is not null")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_prices"),
            F.min("item_price").alias("min_price"),
            percentiles.alias("p"),
            F.max("item_price").alias("max_price"),
        )
        .selectExpr(
            "item_id",
            "n_prices",
            "min_price",
            "p[0] p01",
            "p[1] p50",
            "p[2] p99",
            "max_price",
        )
    )


def find_frequent_items(
    sales: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the items with at least ``min_share`` of each period's rows, with estimated counts.

    Items up to ``tolerance`` below that share may also be returned. The estimation error is at most
    half the tolerance, so a threshold at the midpoint keeps every frequent item and excludes every
    item below ``min_share - tolerance``.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / (tolerance / 2))
    return (
        sales.groupBy(PERIOD)
        .agg(
            F.count("*").alias("period_rows"),
            F.expr(f"approx_top_k(item_id, {top_k}, {num_counters}) as top"),
        )
        .selectExpr(PERIOD, "period_rows", "inline(top) as (item_id, est_rows)")
        .where(F.col("est_rows") >= threshold * F.col("period_rows"))
        .select(PERIOD, "item_id", "period_rows", "est_rows")
    )
