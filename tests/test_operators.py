"""Test ordering, medians, lookups and joins on inputs small enough to verify by hand."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import bloom, lookups, medians, ordering, panels, repair, skew
from shelfcast.operators.lookups import create_local_df
from shelfcast.schema import FLAGS
from shelfcast.sources.scratch import materialize
from tests.support import (
    collect_sorted_rows,
    make_sale,
    create_sales_df,
    create_targets_df,
)


def test_row_index_is_dense_across_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("id * 37 % 1000 * 2 as value")
    indexed_df, n_rows = ordering.with_row_index(df, ["value"], "position")
    assert n_rows == 1000
    assert collect_sorted_rows(indexed_df) == [(2 * n, n) for n in range(1000)]


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(13, [3, 3, 3, 2, 2]), (10, [2, 2, 2, 2, 2]), (3, [1, 1, 1])]
)
def test_contiguous_fold_assigns_remainder_to_first_folds(spark, n_rows, sizes):
    folds = (
        spark.range(n_rows).select(ordering.contiguous_fold("id", n_rows, 5)).collect()
    )
    assert [row[0] for row in folds] == [
        fold for fold, n in enumerate(sizes) for _ in range(n)
    ]


@pytest.mark.parametrize(("n_rows", "held_out"), [(13, 2), (30, 3), (1, 1), (0, 0)])
def test_holdout_marks_last_ten_percent_as_validation(spark, n_rows, held_out):
    validation_df = ordering.holdout_tail(spark.range(n_rows), ["id"]).where(
        "is_validation"
    )
    assert collect_sorted_rows(validation_df, "id") == [
        (n,) for n in range(n_rows - held_out, n_rows)
    ]


@pytest.mark.parametrize("limit", [1, 20, 10_000])
def test_medians_are_exact_above_and_below_group_size_limit(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(medians, "MAX_SORTED_GROUP_ROWS", limit)
    rng = random.Random(limit)
    groups = {
        key: [rng.choice([None, 1.0, rng.random()]) for _ in range(key)]
        for key in range(1, 30)
    }
    groups |= {
        98: [None] * 25,
        99: [rng.random() for _ in range(2000)],
        None: [1.0, 2.0] * 15,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]

    result_df = medians.group_medians(
        create_local_df(spark, rows, "key int, x double"), ["key"], ["x"]
    )

    assert result_df.count() == len(groups)
    for key, n_rows, median in result_df.collect():
        non_null_values = [value for value in groups[key] if value is not None]
        assert (n_rows, median) == (
            len(groups[key]),
            statistics.median(non_null_values) if non_null_values else None,
        )


def test_imputation_uses_only_unflagged_values_in_group(spark):
    group_rows = [
        make_sale(0, 1, 1, count, item_price=price)
        for count, price in ((2, 1), (3, 2), (999, 9))
    ]
    sales_df = create_sales_df(spark, [*group_rows, make_sale(1, 1, 1, 999)])
    valid_flags = [
        (2, "item_cnt_day"),
        (2, "item_cnt_day"),
        (0, "item_price"),
        (3, "item_cnt_day"),
    ]
    invalid_flags = [(1, "Item_Price"), (1, None), (8, "item_price")]
    flags_df = create_local_df(
        spark, [(*flag, None) for flag in valid_flags + invalid_flags], FLAGS.ddl
    )

    imputed_df = repair.impute_flagged_cells(sales_df, flags_df).select(
        sales_df.columns
    )

    assert collect_sorted_rows(imputed_df, "row_id", "item_price", "item_cnt_day") == [
        (0, 5.5, 2),
        (1, 2, 3),
        (2, 9, 2),
        (3, 100, None),
    ]
    assert collect_sorted_rows(
        repair.impute_flagged_cells(imputed_df, flags_df), *sales_df.columns
    ) == collect_sorted_rows(imputed_df)
    assert collect_sorted_rows(repair.unmatched_flags(sales_df, flags_df)) == [
        (1, None, "unknown_field", 1),
        (1, "Item_Price", "unknown_field", 1),
        (8, "item_price", "unknown_row", 1),
    ]


@pytest.mark.parametrize(("n_rows", "broadcast"), [(2, True), (3, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, as_if_large, capsys, n_rows, broadcast
):
    joined_df = spark.range(10).join(
        lookups.broadcast_if_small(spark.range(n_rows)), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert joined_df.count() == n_rows


def test_collect_if_small_checks_string_size_before_collecting(spark, monkeypatch):
    strings_df = spark.range(3).selectExpr("repeat('x', 400) as header")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.delattr(type(strings_df), "toArrow")
    assert lookups.collect_if_small(strings_df) is None


@pytest.mark.parametrize("how", ["inner", "left_semi", "left"])
def test_saturated_bloom_filter_does_not_change_join_result(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(bloom, "MAX_PAGES", 1)
    large_df = spark.range(3000).selectExpr("nullif(id % 2000, 5) as id")
    small_df = materialize(
        spark.range(0, 4000, 7).selectExpr("id", "-id as value"), "few"
    )
    assert collect_sorted_rows(
        bloom.broadcast_or_bloom_join(large_df, small_df, ["id"], how)
    ) == collect_sorted_rows(large_df.join(small_df, "id", how))


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_TARGETS_PER_LANE", 10)
    targets_df = create_targets_df(spark, [(1, 7)] * 500 + [(2, 7), (1, 8), (1, 9)])
    pairs_df = create_local_df(
        spark, [(1, 7, "a"), (1, 8, "b")], "shop_id long, item_id long, x string"
    )
    items_df = create_local_df(spark, [(7, "c"), (9, "d")], "item_id long, y string")

    joined_df = skew.join_to_targets(targets_df, items_df, pairs_df).withColumn(
        "task", F.spark_partition_id()
    )

    rows = joined_df.collect()
    assert sorted(row.id for row in rows) == list(range(503))
    match_counts = Counter((row.x, row.y) for row in rows)
    assert match_counts == {
        ("a", "c"): 500,
        (None, "c"): 1,
        ("b", None): 1,
        (None, "d"): 1,
    }
    assert max(Counter(row.task for row in rows).values()) < 200


def test_dense_series_can_be_limited_to_observed_pairs(spark):
    sales_df = create_sales_df(
        spark, [make_sale(0, 0, 10), make_sale(0, 1, 11), make_sale(1, 1, 12)]
    )
    assert panels.build_dense_series(sales_df).count() == 6 * 34
    assert panels.build_dense_series(sales_df, observed_only=True).count() == 3 * 34


def test_minmax_scale_maps_constant_column_to_zero(spark):
    df = create_local_df(spark, [(1, 7), (2, 7), (3, None)], "a double, b double")
    scaled_df = panels.minmax_scale(df, {"a": "x", "b": "y"})
    assert collect_sorted_rows(scaled_df, "x", "y") == [(0, 0), (0.5, 0), (1, None)]
