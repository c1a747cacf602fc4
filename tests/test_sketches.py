"""Test that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import numpy as np
import pytest

from shelfcast.operators import sketches
from shelfcast.plans import cleaning, features, features_sql, panels
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def sales(spark):
    """Return skewed sales: one item has a third of the rows, 80 have about 0.5% each, the rest one row each."""
    return spark.range(0, 150_000, 1, 6).selectExpr(
        "0 as date_block_num",
        "id % 47 as shop_id",
        "case id % 3 when 0 then -1 when 1 then floor(sqrt(id % 6400))"
        " else id + 100 end as item_id",
        "double(pmod(hash(id), 100000)) as item_price",
    )


def assert_valid_price_bands(bands, sales_pdf):
    prices = {
        item: np.sort(group)
        for item, group in sales_pdf.dropna().groupby("item_id").item_price
    }
    assert {row.item_id for row in bands} == set(prices)
    for row in bands:
        item_prices = prices[row.item_id]
        n = len(prices[row.item_id])
        assert (row.n_prices, row.min_price, row.max_price) == (
            n,
            item_prices[0],
            item_prices[-1],
        )
        for q, price in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (
                np.abs(np.flatnonzero(item_prices == price) + 1 - q * n).min()
                <= 0.0005 * n + 1
            )


def assert_valid_frequent_items(frequent_items, sales_pdf):
    for period, period_pdf in sales_pdf.groupby("date_block_num"):
        counts = period_pdf.item_id.value_counts()
        n = len(period_pdf)
        period_items = [row for row in frequent_items if row.date_block_num == period]
        assert set(counts.index[counts >= 0.005 * n]) <= {
            row.item_id for row in period_items
        }
        for row in period_items:
            assert row.period_rows == n and counts[row.item_id] >= 0.004 * n
            assert abs(row.est_rows - counts[row.item_id]) <= 0.0005 * n


def test_grid_size_estimates_are_within_tolerance_and_ignore_duplicates(sales):
    sales_pdf = sales.toPandas()
    row = sketches.estimate_grid_size(sales).first()
    assert (row.n_rows, row.n_shops, row.grid_rows) == (150_000, 47, 47 * row.n_items)
    assert row.n_items == pytest.approx(sales_pdf.item_id.nunique(), rel=0.03)
    assert row.n_pairs == pytest.approx(
        sales_pdf.groupby(["shop_id", "item_id"]).ngroups, rel=0.03
    )
    assert (
        sketches.estimate_grid_size(sales.union(sales).repartition(1)).first()[2:]
        == row[2:]
    )


def test_price_bands_are_within_error_bounds_for_frequent_items(sales):
    frequent_df = sales.where("item_id < 100")
    assert_valid_price_bands(
        sketches.estimate_price_bands(frequent_df).collect(), frequent_df.toPandas()
    )


def test_finds_frequent_items_in_long_tailed_data(sales):
    assert_valid_frequent_items(
        sketches.find_frequent_items(sales).collect(), sales.toPandas()
    )


def test_approx_jobs_are_within_error_bounds(spark, input_dir):
    sales = run_sql(
        "select date_block_num, item_id, item_price from daily_sales", input_dir
    )
    assert_valid_price_bands(
        cleaning.approx_price_bands(spark, input_dir).collect(), sales.to_pandas()
    )
    assert_valid_frequent_items(
        panels.approx_top_items(spark, input_dir).collect(), sales.to_pandas()
    )
    grid_pdf = run_sql(features_sql.MONTHLY_SALES_GRID, input_dir).to_pandas()
    sizes = collect_sorted_rows(
        features.approx_grid_size(spark, input_dir), "date_block_num", "grid_rows"
    )
    assert dict(sizes) == grid_pdf.date_block_num.value_counts().to_dict()
