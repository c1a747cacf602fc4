"""The training grid: each month's active shops cross-joined with its active items.

Rows are labelled with units sold. The grid is mostly zeros and several times larger than the source
sales, so the two are not joined. Instead, sales are aggregated to one row per item and month, which
holds that item's non-zero labels. Those rows are partitioned by item and then expanded to the
month's shops within each partition. Operations per item or per shop-item pair, such as lags,
therefore do not shuffle the grid.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_bigints
from shelfcast.functions.units import clipped_units, training_label
from shelfcast.operators.lookups import broadcast_if_small, create_local_df
from shelfcast.operators.ordering import with_row_index
from shelfcast.operators.skew import build_assortment
from shelfcast.schema import (
    CELL_KEYS,
    ITEM_MONTH_KEYS,
    LABEL,
    PAIR_KEYS,
    PERIOD,
    SHOP_MONTH_KEYS,
)
from shelfcast.sources.scratch import materialize

ROWS_PER_TASK = 500_000
# With at most this many shops per month, shops are broadcast and an item's rows fit in one task.
# Above it, shops and labels are joined, and items span partitions like any other skewed key.
FEW_SHOPS = 2_000
ITEM_RANGE = "item_range"


class MonthExtent(NamedTuple):
    """Shop count, item count and label sum for one period of the grid."""

    period: int
    n_shops: int
    n_items: int
    label_sum: int

    @property
    def n_rows(self) -> int:
        return self.n_shops * self.n_items


def filter_to_target_shops(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter sales to the shops being forecast."""
    return sales.join(
        broadcast_if_small(targets.select("shop_id").distinct()), "shop_id", "left_semi"
    )


def compute_cell_labels(sales: DataFrame) -> DataFrame:
    """Compute the training label for each cell (period, shop and item) that has sales rows."""
    return sales.groupBy(*CELL_KEYS).agg(training_label(clipped_units()).alias(LABEL))


@dataclass(frozen=True)
class Grid:
    """A sparse representation of the grid: its labelled ``cells`` and each period's active shops.

    ``groups`` optionally provides extra columns per ``item_id`` to join onto every row. When
    ``by_range`` is set and there are few shops, ``numbered_rows`` is range-partitioned by item.
    """

    cells: DataFrame
    shop_months: DataFrame
    groups: DataFrame | None = None
    by_range: bool = False

    @classmethod
    def from_sales(cls, sales: DataFrame, groups: DataFrame | None = None) -> "Grid":
        """Aggregate the sales once. A shop or item is active in a period if it has any row."""
        cells = materialize(compute_cell_labels(sales), "cells")
        return cls(
            cells, broadcast_if_small(cells.select(SHOP_MONTH_KEYS).distinct()), groups
        )

    def before(self, period: int) -> "Grid":
        """Return the grid filtered to periods before ``period``."""
        predicate = f"{PERIOD} < {period}"
        cells = self.cells.where(predicate)
        shop_months = self.shop_months.where(predicate)
        return replace(self, cells=cells, shop_months=shop_months)

    def in_item_ranges(self) -> "Grid":
        """Return a copy range-partitioned by item, so running totals also avoid a grid shuffle."""
        return replace(self, by_range=True)

    @cached_property
    def months(self) -> list[MonthExtent]:
        """Statistics for each non-empty period, sorted by period."""
        shop_counts = self.shop_months.groupBy(PERIOD).count()
        item_stats = self.cells.groupBy(PERIOD).agg(
            F.count_distinct("item_id"), F.sum(LABEL)
        )
        return sorted(
            MonthExtent(*row)
            for row in F.broadcast(shop_counts).join(item_stats, PERIOD).collect()
        )

    @property
    def n_rows(self) -> int:
        return sum(month.n_rows for month in self.months)

    @property
    def label_mean(self) -> float:
        """The mean label, zeros included; 0 for an empty grid."""
        return sum(month.label_sum for month in self.months) / max(self.n_rows, 1)

    @property
    def has_few_shops(self) -> bool:
        return all(month.n_shops <= FEW_SHOPS for month in self.months)

    @cached_property
    def tasks(self) -> int:
        """The partition count for the grid; Spark would base it on the size before expansion.

        Partitions are small enough to sort in memory. A small grid still uses all cores.
        """
        cores = self.cells.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.n_rows / ROWS_PER_TASK), cores)

    @property
    def columns(self) -> list[str]:
        group_columns = (
            [] if self.groups is None else self.groups.drop("item_id").columns
        )
        return [*CELL_KEYS, LABEL, *group_columns]

    @property
    def range_columns(self) -> list[str]:
        """Extra partition columns a window needs to avoid reshuffling the output of ``place``."""
        return (
            [ITEM_RANGE] if self.by_range and self.n_rows and self.has_few_shops else []
        )

    @cached_property
    def rows(self) -> DataFrame:
        """One labelled row per period, shop and item of the grid, partitioned by item."""
        return self._expand(self._item_months(), self.shop_months).select(self.columns)

    @cached_property
    def numbered_rows(self) -> DataFrame:
        """``rows`` with ``row_index``, the position when ordered by period, shop and item.

        Each month is a Cartesian product, so the index is derived from the shop and item ranks.
        Only the item-months are sorted, never the full grid.
        """
        items, _ = with_row_index(self._item_months(), ITEM_MONTH_KEYS, "item_index")
        # The item index is cumulative across months, so it already covers one shop per month.
        row_offsets = accumulate(
            (month.n_rows - month.n_items for month in self.months), initial=0
        )
        month_offsets = create_local_df(
            self.cells.sparkSession,
            (
                (month.period, month.n_items, offset)
                for month, offset in zip(self.months, row_offsets)
            ),
            f"{PERIOD} int, n_items bigint, earlier_rows bigint",
        )
        shop_rank = f"row_number() over (partition by {PERIOD} order by shop_id) - 1"
        shops = self.shop_months.selectExpr("*", f"{shop_rank} as shop_rank")
        items = self.place(items).join(F.broadcast(month_offsets), PERIOD)
        row_index = "earlier_rows + shop_rank * n_items + item_index as row_index"
        return self._expand(items, shops).selectExpr(
            *self.columns, *self.range_columns, row_index
        )

    def scoring_rows(self, targets: DataFrame, period: int) -> DataFrame:
        """Return one row in ``period`` per distinct target pair, with a placeholder label of 0."""
        pairs = self.spread(targets.select(*PAIR_KEYS).distinct())
        rows = pairs.selectExpr(f"{period} as {PERIOD}", *PAIR_KEYS, f"0 as {LABEL}")
        return self._with_groups(rows).select(self.columns)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by item, or by all available cell keys if items may be skewed."""
        keys = (
            ["item_id"]
            if self.has_few_shops
            else [key for key in CELL_KEYS if key in rows.columns]
        )
        return rows.repartition(self.tasks, *keys)

    def place(self, rows: DataFrame) -> DataFrame:
        """Co-partition rows of any items with ``numbered_rows``, adding the ``range_columns``."""
        if not self.range_columns:
            return self.spread(rows)
        bounds, range_ids = self._item_ranges
        bucketizer = Bucketizer(splits=bounds, inputCol="item_id", outputCol=ITEM_RANGE)
        range_id = F.expr(f"{sql_bigints(range_ids)}[int({ITEM_RANGE})]").alias(
            ITEM_RANGE
        )
        bucketed_df = bucketizer.transform(rows).select(*rows.columns, range_id)
        return bucketed_df.repartition(self.tasks, ITEM_RANGE)

    @cached_property
    def _item_ranges(self) -> tuple[list[float], list[int]]:
        """The bounds of item ranges with similar row counts, and an ascending ID for each range.

        Sequential IDs would collide under hash partitioning, so IDs are chosen to hash evenly.
        """
        n_ranges = max(self.tasks, 2)
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        item_months = self.cells.select(ITEM_MONTH_KEYS).distinct()
        bounds = set(
            item_months.approxQuantile("item_id", probabilities, 0.1 / n_ranges)
        )
        candidates = self.cells.sparkSession.range(64 * n_ranges)
        range_ids = (
            candidates.groupBy(F.expr(f"pmod(hash(id), {n_ranges})"))
            .agg(F.min("id"))
            .collect()
        )
        return [-math.inf, *sorted(bounds), math.inf], sorted(
            range_id for _, range_id in range_ids
        )

    def _item_months(self) -> DataFrame:
        if not self.has_few_shops:
            return self.spread(
                self._with_groups(self.cells.select(ITEM_MONTH_KEYS).distinct())
            )
        nonzero_entry = f"if({LABEL} > 0, struct(shop_id, {LABEL}), null)"
        labels = F.expr(f"map_from_entries(collect_list({nonzero_entry})) as labels")
        return self._with_groups(
            self.spread(self.cells).groupBy("item_id", PERIOD).agg(labels)
        )

    def _expand(self, item_months: DataFrame, shop_months: DataFrame) -> DataFrame:
        if not self.has_few_shops:
            rows = build_assortment(item_months, shop_months, [PERIOD])
            return rows.join(self.cells, CELL_KEYS, "left").fillna(0, LABEL)
        label = F.expr("coalesce(try_element_at(labels, shop_id), 0)")
        return item_months.join(F.broadcast(shop_months), PERIOD).withColumn(
            LABEL, label
        )

    def _with_groups(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self.groups is None else rows.join(self.groups, "item_id", "left")
        )
