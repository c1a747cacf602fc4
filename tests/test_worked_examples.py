"""End-to-end job tests on synthetic sales data whose expected results can be computed by hand.

A linear series is forecast exactly, so every forecast below is derived from a known linear trend.
"""

import numpy as np
import pytest

from shelfcast import schema
from shelfcast.operators.lookups import create_local_df
from shelfcast.operators.panels import unpivot_months
from shelfcast.plans import cleaning, features, hierarchical, panels
from tests.support import collect_sorted_rows, make_sale, make_sales_rows, write_table

# Units sold in period t, keyed by (shop, item). Shop 1 totals 2t + 10, and shop 2 totals t - 33,
# so it nets to 0 in the last month. The company total is 3t - 23.
LINEAR_TRENDS = {
    (1, 10): lambda t: 2 * t,
    (1, 11): lambda t: 10,
    (2, 10): lambda t: t,
    (2, 12): lambda t: -33,
}
TARGETS = [(0, 1, 10), (1, 1, 11), (2, 2, 10), (3, 2, 12), (4, 1, 99), (5, 1, 10)]


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes the input tables and returns their directory.

    Sales are generated from ``LINEAR_TRENDS`` by default.
    """

    def write_inputs(sales=None, targets=TARGETS):
        default_sales = [
            make_sale(t, *pair, trend(t))
            for pair, trend in LINEAR_TRENDS.items()
            for t in range(34)
        ]
        write_table(tmp_path, schema.SALES, make_sales_rows(sales or default_sales))
        write_table(tmp_path, schema.TARGETS, targets)
        return str(tmp_path)

    return write_inputs


def assert_rows(df, expected):
    assert collect_sorted_rows(df) == [pytest.approx(row, abs=1e-8) for row in expected]


def compute_expected_forecasts(shop: int, item: int, t: int) -> dict[str, float]:
    pair_trend = LINEAR_TRENDS.get((shop, item), lambda t: 0)
    shop_trend = {1: lambda t: 2 * t + 10, 2: lambda t: t - 33}[shop]
    return {
        "top_down": (3 * t - 23) * pair_trend(t - 12) / (3 * (t - 12) - 23),
        "middle_out": shop_trend(t - 1)
        and max(shop_trend(t) * pair_trend(t - 1) / shop_trend(t - 1), 0),
        "bottom_up": max(pair_trend(t), 0),
        "actual": pair_trend(t),
    }


def compute_squared_errors(method: str, keep=lambda shop, item, t: True) -> list[float]:
    backtest_keys = [
        (shop, item, t) for _, shop, item in TARGETS for t in range(27, 34)
    ]
    return [
        (
            compute_expected_forecasts(*key)[method]
            - compute_expected_forecasts(*key)["actual"]
        )
        ** 2
        for key in backtest_keys
        if keep(*key)
    ]


def test_unpivot_months_drops_nulls_and_keeps_zeros(spark):
    rows = [(1, 0, None, -2.5), (2, None, None, None)]
    wide_df = create_local_df(
        spark, rows, "shop_id long, m_00 double, m_01 double, m_33 double"
    )
    assert collect_sorted_rows(unpivot_months(wide_df)) == [
        (1, 0, "m_00", 0),
        (1, 33, "m_33", -2.5),
    ]


def test_middle_out_forecasts_zero_for_shop_with_zero_net_sales(spark, inputs):
    best_seller_forecasts = (78 * 66 / 76, 78 * 66 / 99)
    assert_rows(
        hierarchical.forecast_middle_out(spark, inputs()),
        [
            (0, *best_seller_forecasts),
            (1, 78 * 10 / 76, 78),
            (2, 0, 33 / 99),
            (3, 0, 1),
            (4, 0, 0),
            (5, *best_seller_forecasts),
        ],
    )


def test_coherence_clips_only_shop_item_forecasts_at_zero(spark, inputs):
    assert_rows(
        hierarchical.hierarchy_coherence(spark, inputs()),
        [
            ("shop", 1, 79 * 54 / 43, 78, 78),
            ("shop", 2, 79 * -11 / 43, 1, 34),
            ("total", None, 79, 79, 112),
        ],
    )


def test_backtest_metrics_count_duplicate_target_twice(spark, inputs):
    metrics = hierarchical.backtest_metrics(spark, inputs()).collect()
    assert len(metrics) == 3 * (1 + 7 + 2)
    for row in metrics:
        squared_errors = compute_squared_errors(
            row.method,
            lambda shop, _, t: {"all": None, "period": t, "shop": shop}[row.scope]
            == row.scope_id,
        )
        assert row[3:] == pytest.approx(
            (
                len(squared_errors),
                np.mean(squared_errors),
                np.mean(squared_errors) ** 0.5,
            ),
            abs=1e-8,
        )


def test_best_method_selects_lowest_mse_per_item(spark, inputs):
    # Methods clipped at zero cannot forecast returns (negative sales), and all methods tie for an
    # item with no sales history.
    best_methods = {10: "bottom_up", 11: "bottom_up", 12: "middle_out", 99: "top_down"}
    expected = []
    for id_, shop, item in TARGETS:
        mse_by_method = {
            method: np.mean(
                compute_squared_errors(method, lambda _, item_id, t: item_id == item)
            )
            for method in ("top_down", "middle_out", "bottom_up")
        }
        assert min(mse_by_method, key=mse_by_method.get) == best_methods[item]
        expected.append(
            (
                id_,
                best_methods[item],
                min(mse_by_method.values()),
                compute_expected_forecasts(shop, item, 34)[best_methods[item]],
            )
        )
    assert_rows(hierarchical.forecast_best_method(spark, inputs()), expected)


def test_shares_are_null_when_total_is_zero(spark, inputs):
    assert_rows(
        panels.base_month_shares(spark, inputs()).where("date_block_num = 33"),
        [
            (33, 1, 10, 66, 66 / 76, 66 / 76, 66 / 99),
            (33, 1, 11, 10, 10 / 76, 10 / 76, 1),
            (33, 2, 10, 33, 33 / 76, None, 33 / 99),
            (33, 2, 12, -33, -33 / 76, None, 1),
        ],
    )


def test_flags_outliers_strictly_beyond_factor_of_ten_from_median(spark, inputs):
    prices_and_counts = [
        (0, 21),
        (9, 20),
        (10, 1),
        (100, 1),
        (1000, 1),
        (1001, 1),
        (100, 1),
        (100, 1),
        (None, None),
    ]
    sales = [
        make_sale(0, 1, 1, count, item_price=price)
        for price, count in prices_and_counts
    ]
    assert collect_sorted_rows(cleaning.flag_outlier_sales(spark, inputs(sales))) == [
        (0, "item_cnt_day", 1, 21, 1),
        (0, "item_price", 1, 0, 100),
        (1, "item_price", 1, 9, 100),
        (5, "item_price", 1, 1001, 100),
    ]


def test_prices_are_scaled_before_invalid_dates_are_filtered(spark, inputs):
    sales = [
        make_sale(0, 1, 1, 5, item_price=10),
        make_sale(7, 1, 1, -1, item_price=40, sale_date="2.1.2013"),
        make_sale(1, 1, 1, None, item_price=None),
        make_sale(1, 1, 1, item_price=110, sale_date="30.02.2013"),
    ]
    panel_df = panels.calendar_month_panel(spark, inputs(sales))
    assert_rows(panel_df, [("2013-01", 1, 1, 4, 0.15), ("2013-02", 1, 1, 0, None)])


def test_walk_forward_training_starts_at_thirteenth_month(spark, inputs):
    sales = [
        make_sale(11, 1, 2, 9),
        make_sale(28, 1, 1, 2),
        make_sale(29, 1, 1, 5),
        make_sale(29, 1, 2, 1),
    ]
    splits_df = features.walk_forward_splits(
        spark, inputs(sales, [(0, 1, 1), (1, 1, 1), (2, 1, 3)])
    )
    assert_rows(
        splits_df.where("score_period in (27, 28, 29, 30, 34)"),
        [
            (27, 0, 0, 0, None, None),
            (28, 0, 1, 1, None, None),
            (29, 1, 2, 1, 2, 5**0.5),
            (30, 3, 0, 0, 8 / 3, None),
            (34, 3, 2, 1, 8 / 3, None),
        ],
    )
