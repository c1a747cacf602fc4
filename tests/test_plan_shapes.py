"""Tests for physical plan properties that determine whether a job scales to large data."""

import re

import pytest

from shelfcast.operators import lookups, repair, skew
from shelfcast.plans import cleaning, features, hierarchical, panels
from shelfcast.sources.inputs import InputTables
from tests.support import get_test_data_dir


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan, with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the key columns of each hash-partitioned shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\), ", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.input_quality_report,
        panels.dense_pair_series,
        panels.base_month_shares,
        panels.target_coverage,
        hierarchical.backtest_forecasts,
        hierarchical.pair_forecast_intervals,
        features.attach_key_means,
        features.target_encode_expanding,
    ],
)
def test_plan_has_no_cartesian_product_python_udf_or_shuffle_by_shop(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)
    assert ["shop_id"] not in get_shuffle_keys(plan)


def test_assortment_uses_salted_join_only_above_broadcast_limit(
    spark, plan_of, monkeypatch
):
    items_df = spark.range(7).toDF("item_id")
    shops_df = spark.range(3_000).toDF("shop_id")
    assert not get_shuffle_keys(plan_of(skew.build_assortment(items_df, shops_df)))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2_999)
    assortment_df = skew.build_assortment(items_df, shops_df)
    assert get_shuffle_keys(plan_of(assortment_df)) == [["_lane"]] * 2
    assert sorted(assortment_df.collect()) == [
        (i, s) for i in range(7) for s in range(3_000)
    ]


@pytest.mark.parametrize(
    "job",
    [
        features.lag_features,
        features.target_encode_kfold,
        features.target_encode_past_only,
    ],
)
def test_grid_is_not_shuffled_after_expansion(spark, odd_dir, plan_of, job):
    after_expansion, _ = re.split(
        r"BroadcastHashJoin .* Inner", plan_of(job(spark, odd_dir)), maxsplit=1
    )
    assert "Window" in after_expansion and "Exchange" not in after_expansion


def test_expanding_encoding_shuffles_grid_once_without_joins(spark, odd_dir, plan_of):
    plan = plan_of(features.target_encode_expanding(spark, odd_dir))
    after_expansion, _ = re.split(r"BroadcastHashJoin .* Inner", plan, maxsplit=1)
    assert after_expansion.count("Exchange") == 1 and "Join" not in after_expansion


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_imputation_shuffles_small_fraction_of_rows(spark, as_if_large, monkeypatch):
    inputs = InputTables(spark, get_test_data_dir("sf0.01"))
    step_dfs = []
    original_materialize = repair.materialize

    def spy_materialize(df, purpose):
        step_dfs.append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(repair, "materialize", spy_materialize)
    step_dfs.append(repair.impute_flagged_cells(inputs.sales, inputs.flags))
    assert step_dfs[-1].count() == inputs.sales.count()
    for df in step_dfs:
        df.collect()
        assert (
            0
            < count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            < 0.1 * inputs.sales.count()
        )


def test_price_review_applies_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(cleaning.item_price_review(spark, odd_dir))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2
