"""Streaming aggregations that incrementally maintain totals, labels, forecasts and encodings.

Each query is a stateful aggregation that combines map-side, has no watermark and upserts only the
keys changed by a micro-batch. Every ``track_`` function starts a query; the matching ``read_``
function returns its latest result at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import parse_day
from shelfcast.functions.units import (
    clipped_units,
    floor_at_zero,
    total_units,
    training_label,
)
from shelfcast.models.seasonal import forecast_units
from shelfcast.operators.encodings import SMOOTHING
from shelfcast.operators.grid import filter_to_target_shops
from shelfcast.operators.lookups import join_summary
from shelfcast.operators.skew import join_to_targets
from shelfcast.schema import (
    CELL_KEYS,
    ITEM_MONTH_KEYS,
    LABEL,
    PAIR_KEYS,
    PERIOD,
    SHOP_MONTH_KEYS,
)
from shelfcast.sources.store import Commit, Store
from shelfcast.streaming.runtime import start, start_upserts
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

_SHOP_DAY_KEYS = ["shop_id", "sale_day"]


def track_monthly_labels(
    sales_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the row count, net units and training label of each shop-item-month cell."""
    return start_upserts(
        _aggregate_cell_totals(sales_df), store, "cells", CELL_KEYS, every
    )


def read_monthly_labels(store: Store) -> DataFrame:
    """Return the latest row for each shop-item-month cell seen so far."""
    return store.latest("cells", CELL_KEYS)


def track_shop_days(
    sales_df: DataFrame, store: Store, every: str | None = None, grace_days: int = 7
) -> StreamingQuery:
    """Maintain row counts and units per shop and sale date, counting late rows separately."""
    totals_df = (
        sales_df.withColumn("sale_day", parse_day("sale_date"))
        .where("sale_day is not null")
        .selectExpr("*", f"datediff(loaded_at, sale_day) > {grace_days} as late")
        .groupBy(*_SHOP_DAY_KEYS)
        .agg(
            F.expr("count_if(not late) as n_on_time"),
            F.expr("count_if(late) as n_late"),
            total_units("not late").alias("units_on_time"),
            total_units("late").alias("units_late"),
        )
    )
    return start_upserts(totals_df, store, "shop_days", _SHOP_DAY_KEYS, every)


def read_shop_days(store: Store) -> DataFrame:
    """Return the latest row for each shop and sale date seen so far."""
    return store.latest("shop_days", _SHOP_DAY_KEYS)


def track_pair_forecasts(
    sales_df: DataFrame,
    store: Store,
    every: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> StreamingQuery:
    """Maintain the bottom-up forecast of each shop-item pair.

    The forecast is a weighted sum of the sales rows, so the state is two numbers per pair and late
    data needs no refit. All pairs are tracked, so a pair requested later has its full history.
    """
    forecasts_df = sales_df.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_rows"),
        floor_at_zero(forecast_units(timeline.next)).alias(LABEL),
    )
    return start_upserts(forecasts_df, store, "forecasts", PAIR_KEYS, every)


def read_pair_forecasts(store: Store, targets_df: DataFrame) -> DataFrame:
    """Return one forecast row per target, filled with zeros for pairs not seen yet."""
    joined_df = join_to_targets(targets_df, store.latest("forecasts", PAIR_KEYS))
    return joined_df.select("id", "n_rows", LABEL).fillna(0)


def track_item_encodings(
    sales_df: DataFrame, store: Store, targets_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the inputs to the smoothed item encodings: item-month label sums and active shops.

    A single sale can shift the global mean and therefore every encoding. Storing these two small
    tables instead of the encodings keeps the write volume proportional to the batch size.
    """

    def upsert_aggregates(commit: Commit, changed_df: DataFrame) -> None:
        cells_df = changed_df = commit.write("cells", changed_df, partitioned=True)
        if not store.is_empty:
            existing_df = store.latest(
                "cells", CELL_KEYS, among=changed_df.select(*ITEM_MONTH_KEYS)
            )
            cells_df = changed_df.unionByName(
                existing_df.join(changed_df, CELL_KEYS, "left_anti")
            )
        commit.write(
            "item_months",
            cells_df.groupBy(*ITEM_MONTH_KEYS).agg(F.sum(LABEL).alias("label_sum")),
        )
        commit.write(
            "shop_months",
            changed_df.selectExpr(*SHOP_MONTH_KEYS, "true as active").distinct(),
        )

    labels_df = _aggregate_cell_totals(
        filter_to_target_shops(sales_df, targets_df)
    ).select(*CELL_KEYS, LABEL)
    keys_by_table = {
        "cells": CELL_KEYS,
        "item_months": ITEM_MONTH_KEYS,
        "shop_months": SHOP_MONTH_KEYS,
    }
    return start(labels_df, store, upsert_aggregates, keys_by_table, every)


def read_item_encodings(store: Store, smoothing: float = SMOOTHING) -> DataFrame:
    """Return each item's grid row count, label sum and smoothed target encoding."""
    shop_counts_df = (
        store.latest("shop_months", SHOP_MONTH_KEYS)
        .groupBy(PERIOD)
        .agg(F.count("*").alias("shops"))
    )
    item_months_df = join_summary(
        store.latest("item_months", ITEM_MONTH_KEYS), shop_counts_df, [PERIOD]
    )
    item_totals_df = item_months_df.groupBy("item_id").agg(
        F.sum("shops").alias("grid_rows"), F.sum("label_sum").alias("label_sum")
    )
    return join_summary(
        item_totals_df,
        item_months_df.selectExpr("sum(label_sum) / sum(shops) as mean"),
        [],
    ).selectExpr(
        *item_totals_df.columns,
        f"(label_sum + {smoothing} * mean) / (grid_rows + {smoothing}) as item_enc",
    )


def _aggregate_cell_totals(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("n_rows"),
        total_units().alias("units"),
        training_label(clipped_units()).alias(LABEL),
    )
