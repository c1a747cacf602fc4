"""Test that jobs needing only feature moments do not materialize the training rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.models.moments import compute_moments_and_keep_group
from shelfcast.plans import features, features_sql
from shelfcast.plans.job import Job
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def features_path(odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features") / "features.parquet")
    pq.write_table(run_sql(features_sql.FEATURE_TABLE, odd_dir), path)
    return path


@pytest.fixture(autouse=True)
def no_stored_table(monkeypatch):
    monkeypatch.setattr(
        Job, "store", lambda job, name, df: pytest.fail(f"{name} is stored")
    )


@pytest.mark.parametrize(("n_rows", "kept"), [(30, 2), (30, None), (2, 2), (0, 2)])
def test_computes_moments_and_keeps_group_in_single_pass(
    spark, monkeypatch, n_rows, kept
):
    monkeypatch.setattr("shelfcast.models.tasks.FAN_IN", 2)
    source_df = spark.range(0, n_rows, numPartitions=3).selectExpr(
        "int(id % 3) as stage",
        f"nullif(id % 4, 0) + {2**60} as key",
        "id % 12 / 7 as x",
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = source_df.mapInArrow(count_rows, source_df.schema)
    expected = collect_sorted_rows(source_df)
    moments, group_df = compute_moments_and_keep_group(
        df, "stage", ["x", "key"], kept, ["key"]
    )
    assert collect_sorted_rows(group_df) == [row for row in expected if row[0] == kept]
    assert rows_read.value == n_rows
    assert list(moments) == sorted({stage for stage, *_ in expected})
    for stage, stage_moments in moments.items():
        x = np.array([row[2] for row in expected if row[0] == stage])
        actual = stage_moments.n, stage_moments.mean[0], stage_moments.deviation[0]
        assert actual == pytest.approx((len(x), x.mean(), x.std()))


def test_feature_statistics_does_not_store_feature_table(spark, odd_dir):
    expected = run_sql(features_sql.FEATURE_STATISTICS, odd_dir)
    assert_same_rows(features.feature_statistics(spark, odd_dir).toArrow(), expected)
