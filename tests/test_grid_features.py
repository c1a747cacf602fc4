"""Test the grid, target encodings, lags and calendar features against hand-computed values."""

import pytest

from shelfcast.operators import encodings
from shelfcast.operators.grid import Grid
from shelfcast.operators.lags import with_lags
from shelfcast.operators.lookups import create_local_df
from shelfcast.schema import LABEL, PERIOD
from tests.support import collect_sorted_rows, make_sale, create_sales_df

# Item ID and label of the single grid row in each period. The mean label is 2.4.
ITEMS = [1, 2, 1, 2, 1, 3, 1, 2, 1, 2]
LABELS = [2, 0, 4, 1, 0, 5, 6, 0, 3, 3]


def build_grid_with_one_row_per_period(spark, labels=LABELS):
    sales = [
        make_sale(period, 0, *item_label)
        for period, item_label in enumerate(zip(ITEMS, labels))
    ]
    groups_df = create_local_df(
        spark, [], "item_id long, item_category_id long, group_code int"
    )
    return Grid.from_sales(create_sales_df(spark, sales), groups_df)


def collect_in_time_order(df):
    return df.toArrow().sort_by(PERIOD).to_pydict()


def test_grid_cross_joins_shops_and_items_within_each_month(spark):
    sales_df = create_sales_df(
        spark,
        [make_sale(0, 0, 10, 3), make_sale(0, 1, 11, -1), make_sale(1, 1, 12, 50)],
    )
    assert collect_sorted_rows(Grid.from_sales(sales_df).numbered_rows) == [
        (0, 0, 10, 3, 0),
        (0, 0, 11, 0, 1),
        (0, 1, 10, 0, 2),
        (0, 1, 11, 0, 3),
        (1, 1, 12, 20, 4),
    ]


def test_encoding_values_and_best_method_selection(spark):
    grid = build_grid_with_one_row_per_period(spark)
    encoded_df = encodings.encode(grid)

    columns = collect_in_time_order(encoded_df)
    leave_one_out = [3.25, 4 / 3, 2.75, 1, 3.75, 2.4, 2.25, 4 / 3, 3, 1 / 3]
    smoothed = {1: 255 / 105, 2: 244 / 104, 3: 245 / 101}
    assert columns["item_loo"] == columns["item_kfold"] == pytest.approx(leave_one_out)
    assert columns["item_smooth"] == pytest.approx([smoothed[item] for item in ITEMS])
    assert columns["item_expanding"] == pytest.approx(
        [2.4, 2.4, 2, 0, 3, 2.4, 2, 0.5, 3, 1 / 3]
    )

    scores = {score[:2]: score for score in encodings.score_encodings(grid)}
    item_scores = [scores["item", method] for method in encodings.ENCODING_FORMULAS]
    expected = [0.122912, 0.122912, 0.549319, 0.162102]
    assert [score.correlation for score in item_scores] == pytest.approx(
        expected, abs=1e-6
    )
    assert [score.method for score in item_scores if score.is_best] == ["smooth"]
    assert scores["shop", "smooth"].correlation is None


def test_encode_best_builds_only_selected_encodings(spark):
    grid = build_grid_with_one_row_per_period(spark)
    best_df, scores = encodings.encode_best(grid)
    best_encodings = collect_in_time_order(best_df)
    all_encodings = collect_in_time_order(encodings.encode(grid))
    for key, method, _, _ in (score for score in scores if score.is_best):
        assert best_encodings[f"{key}_enc"] == pytest.approx(
            all_encodings[f"{key}_{method}"]
        )
    stored_columns = spark.read.parquet(*best_df.inputFiles()).columns
    assert stored_columns == [
        *grid.columns,
        "fold",
        *(f"{key}_expanding" for key in encodings.ENCODING_KEYS),
    ]


def test_task_count_scales_with_grid_size_without_cap(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.operators.grid.ROWS_PER_TASK", 2)
    sales_df = create_sales_df(spark, [make_sale(0, n, n) for n in range(200)])
    assert Grid.from_sales(sales_df).tasks == 20_000


def test_kfold_encoding_uses_out_of_fold_rows_only(spark):
    columns = collect_in_time_order(
        encodings.encode(build_grid_with_one_row_per_period(spark), ["kfold"], folds=2)
    )
    assert columns["item_kfold"] == pytest.approx(
        [4.5, 1.5, 4.5, 1.5, 4.5, 2.4, 2, 0.5, 2, 0.5]
    )


def test_selects_first_method_when_labels_are_constant(spark):
    grid = build_grid_with_one_row_per_period(spark, [3] * 10)
    scores = encodings.score_encodings(grid)
    assert {score.correlation for score in scores} == {None}
    assert [score.method for score in scores if score.is_best] == ["kfold"] * 4


def test_past_only_encodings_do_not_leak_current_or_future_labels(spark):
    baseline, perturbed = (
        collect_in_time_order(
            encodings.encode_past_only(
                build_grid_with_one_row_per_period(spark, labels)
            )
        )["item_enc"]
        for labels in (LABELS, LABELS[:6] + [20] * 4)
    )
    assert baseline[0] is None
    assert baseline[:7] == perturbed[:7]
    assert baseline[7] != perturbed[7]


def test_lags_are_zero_for_missing_periods(spark):
    sales_df = create_sales_df(
        spark, [make_sale(0, 1, 1, 5), make_sale(1, 1, 1, 7), make_sale(3, 1, 1, 9)]
    )
    columns = collect_in_time_order(
        with_lags(Grid.from_sales(sales_df).rows, [LABEL], (1, 2))
    )
    assert columns["item_cnt_month_lag_1"] == [0, 5, 0]
    assert columns["item_cnt_month_lag_2"] == [0, 0, 7]
