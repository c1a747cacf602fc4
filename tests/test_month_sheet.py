"""Test that the monthly pivot table is built with bounded partition sizes."""

import re

import pytest

from shelfcast.operators import panels
from shelfcast.timeline import Timeline
from tests.support import collect_sorted_rows, make_sale, create_sales_df


@pytest.mark.parametrize(("statistic", "value"), [("sum", 3), ("mean", 1.5)])
def test_partitions_scale_with_sales_and_pivoted_rows_are_not_shuffled(
    spark, monkeypatch, capsys, statistic, value
):
    monkeypatch.setattr(panels, "SHEET_SALES_PER_TASK", 3)
    items = range(spark.sparkContext.defaultParallelism + 3)
    counts = [(0, 1), (0, 2), (1, None)]
    sales_df = create_sales_df(
        spark, [make_sale(p, 0, item, n) for item in items for p, n in counts]
    )
    pivoted_df = panels.pivot_by_month(sales_df, statistic, Timeline(months=3))
    pivoted_df.explain()
    _, before_last_shuffle = capsys.readouterr().out.split("Exchange", maxsplit=1)
    assert "pivotfirst" not in before_last_shuffle
    assert pivoted_df.rdd.getNumPartitions() == len(items)
    assert collect_sorted_rows(pivoted_df) == [
        (0, item, value, None, None) for item in items
    ]


@pytest.mark.parametrize(("statistic", "value"), [("sum", 820), ("mean", 20.5)])
def test_aggregations_are_sized_by_row_count_and_merge_key_across_partitions(
    spark, monkeypatch, capsys, statistic, value
):
    monkeypatch.setattr(panels, "SHEET_SALES_PER_TASK", 3)
    sales_df = spark.range(0, 41, numPartitions=3).selectExpr(
        "int(id div 99) as date_block_num",
        "id div 99 as shop_id",
        "id div 98 as item_id",
        "double(nullif(id, 0)) as item_cnt_day",
    )
    pivoted_df = panels.pivot_by_month(sales_df, statistic, Timeline(months=2))
    pivoted_df.explain()
    plan = capsys.readouterr().out
    n_partitions = max(14, spark.sparkContext.defaultParallelism)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(n_partitions)] * 2
    assert "ENSURE_REQUIREMENTS" not in plan
    assert collect_sorted_rows(pivoted_df) == [(0, 0, value, None)]


def test_unpivot_adds_no_unbounded_shuffle(spark, capsys):
    counts = [(0, 1), (0, -1), (1, None), (2, -3)]
    sales_df = create_sales_df(
        spark, [make_sale(period, 4, 5, n) for period, n in counts]
    )
    unpivoted_df = panels.unpivot_months(
        panels.pivot_by_month(sales_df, timeline=Timeline(months=3))
    )
    unpivoted_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert collect_sorted_rows(unpivoted_df) == [
        (4, 5, 0, "m_00", 0),
        (4, 5, 2, "m_02", -3),
    ]
