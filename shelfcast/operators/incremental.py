"""Incremental updates of stored monthly tables from sales batches, including late-arriving rows.

A merge reads only the batch and the stored totals for the periods and items it can affect; earlier
sales rows are never reread. Each batch is named and written as a single commit, so ingestion is
idempotent and safe to retry after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.units import clipped_units, training_label
from shelfcast.operators.grid import Grid, filter_to_target_shops
from shelfcast.operators.lags import LAGS, with_lags
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.panels import monthly_units
from shelfcast.schema import (
    CELL_KEYS,
    ITEM_MONTH_KEYS,
    LABEL,
    PAIR_KEYS,
    PERIOD,
    SHOP_MONTH_KEYS,
)
from shelfcast.sources.scratch import materialize, short_lived_tables
from shelfcast.sources.store import Commit, Store

_TABLE_KEYS = dict.fromkeys(["monthly_units", "cells", "lags"], CELL_KEYS)


def merge_monthly_units(store: Store, batch_df: DataFrame, batch_name: str) -> None:
    """Merge a sales batch into the store's ``monthly_units`` table, which is keyed by cell."""
    if not store.has(batch_name):
        store.tidy(_TABLE_KEYS)
        with store.commit(batch_name) as commit, short_lived_tables(store.spark):
            _upsert_cell_units(store, commit, "monthly_units", monthly_units(batch_df))


def refresh_lags(
    store: Store, batch_df: DataFrame, targets: DataFrame, batch_name: str
) -> None:
    """Incrementally refresh the store's ``lags`` table, the labelled grid with its lag features.

    A row depends only on its own item's sales and on which shops are active in each month. An item
    is therefore recomputed only if it is in the batch or is active in a month that gains a shop.
    Recomputation is limited to the batch's months and the months that use them as a lag, and only
    new and changed rows are written. ``targets`` must contain the same shops in every refresh.
    """
    if store.has(batch_name):
        return
    store.tidy(_TABLE_KEYS)
    delta_df = (
        filter_to_target_shops(batch_df, targets)
        .groupBy(*CELL_KEYS)
        .agg(clipped_units().alias("units"))
    )
    with store.commit(batch_name) as commit, short_lived_tables(store.spark):
        upserted_labels = _compute_labels(
            _upsert_cell_units(store, commit, "cells", delta_df)
        )
        shop_months = upserted_labels.select(*SHOP_MONTH_KEYS).distinct()
        if store.is_empty:
            rows = _build_lag_rows(
                upserted_labels, commit.write("shop_months", shop_months)
            )
        else:
            new_shop_months = shop_months.join(
                store.rows("shop_months"), SHOP_MONTH_KEYS, "left_anti"
            )
            rows = _compute_changed_rows(
                store, upserted_labels, commit.write("shop_months", new_shop_months)
            )
        commit.write("lags", rows)


def _upsert_cell_units(
    store: Store, commit: Commit, table: str, delta_df: DataFrame
) -> DataFrame:
    """Upsert the cells in ``delta_df``, adding their ``units`` to any stored totals."""
    if not store.is_empty:
        delta_df = materialize(delta_df, "delivered-cells")
        combined_df = delta_df.unionByName(
            store.latest(table, CELL_KEYS, among=delta_df.select(*CELL_KEYS))
        )
        delta_df = combined_df.groupBy(*CELL_KEYS).agg(F.sum("units").alias("units"))
    return commit.write(table, delta_df, partitioned=True)


def _compute_labels(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEYS, training_label(F.col("units")).alias(LABEL))


def _build_lag_rows(labels: DataFrame, shop_months: DataFrame) -> DataFrame:
    return with_lags(Grid(labels, broadcast_if_small(shop_months)).rows, [LABEL])


def _compute_changed_rows(
    store: Store, upserted_labels: DataFrame, new_shop_months: DataFrame
) -> DataFrame:
    """Compute the rows that a batch inserts or updates, without reading the stored lags.

    A row is inserted if its shop or item is new in that month. It is updated if its shop-item
    pair's label changed in that month or in one of its lagged months.
    """
    shop_months = store.rows("shop_months").unionByName(new_shop_months)
    affected_periods = _expand_periods_by_lags(
        _collect_periods(upserted_labels), +1
    ) & _collect_periods(shop_months)
    new_shop_period_cells = store.rows("cells", _collect_periods(new_shop_months))
    affected_items = (
        upserted_labels.select("item_id")
        .union(new_shop_period_cells.select("item_id"))
        .distinct()
    )
    stored_df = store.latest(
        "cells",
        CELL_KEYS,
        materialize(affected_items, "items"),
        _expand_periods_by_lags(affected_periods, -1),
    )
    stored_df = materialize(_compute_labels(stored_df), "stored-labels")

    new_item_months = (
        upserted_labels.select(*ITEM_MONTH_KEYS)
        .distinct()
        .join(stored_df, ITEM_MONTH_KEYS, "left_anti")
    )
    dependent_periods = ", ".join(f"{PERIOD} + {lag}" for lag in (0, *LAGS))
    updated_keys = (
        upserted_labels.join(
            stored_df.withColumnRenamed(LABEL, "before"), CELL_KEYS, "left"
        )
        .where(f"{LABEL} != coalesce(before, 0)")
        .selectExpr(f"explode(array({dependent_periods})) as {PERIOD}", *PAIR_KEYS)
        .distinct()
    )
    labels = upserted_labels.unionByName(
        stored_df.join(upserted_labels, CELL_KEYS, "left_anti")
    )
    rows = _build_lag_rows(labels, shop_months).where(
        F.col(PERIOD).isin(affected_periods)
    )
    return _semi_join_any(
        rows,
        new_shop_months,
        materialize(new_item_months, "new-items"),
        materialize(updated_keys, "altered"),
    )


def _collect_periods(rows: DataFrame) -> set[int]:
    return {period for (period,) in rows.select(PERIOD).distinct().collect()}


def _expand_periods_by_lags(periods: set[int], direction: int) -> set[int]:
    """Return the periods along with their shifts by each lag, forward (+1) or backward (-1)."""
    return {period + direction * lag for period in periods for lag in (0, *LAGS)}


def _semi_join_any(rows: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the rows that match at least one of ``key_dfs``, each of which must be distinct."""
    match_flags = [f"_in_{i}" for i in range(len(key_dfs))]
    joined_df = rows
    for flag, key_df in zip(match_flags, key_dfs):
        joined_df = joined_df.join(
            key_df.withColumn(flag, F.lit(True)), key_df.columns, "left"
        )
    return joined_df.where(" or ".join(match_flags)).select(rows.columns)
