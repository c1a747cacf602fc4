"""Exact medians per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.skew import find_skewed_keys
from shelfcast.sources.scratch import materialize

MAX_SORTED_GROUP_ROWS = 100_000


def group_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and each column's median per group, ignoring nulls and keeping its name.

    Groups are counted first. Those with up to ``MAX_SORTED_GROUP_ROWS`` rows are sorted as arrays,
    after a single shuffle for all columns. Larger groups are range-partitioned across tasks.
    """
    keys = list(keys)
    df = df.select(*keys, *columns)
    skewed_keys = find_skewed_keys(df, keys, MAX_SORTED_GROUP_ROWS)
    if skewed_keys is None:
        return _medians_by_sorting(df, keys, columns)
    unskewed_medians = _medians_by_sorting(
        df.join(skewed_keys, keys, "left_anti"), keys, columns
    )
    skewed_medians = _medians_by_range_partitioning(
        df.join(skewed_keys, keys, "left_semi"), keys, columns
    )
    return unskewed_medians.unionByName(skewed_keys.join(skewed_medians, keys, "left"))


def _medians_by_sorting(
    df: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    sorted_arrays = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(F.expr(f"sort_array(collect_list({c})) as {c}") for c in columns),
    )
    median_exprs = (
        f"(get({c}, int((size({c}) - 1) / 2)) + get({c}, int(size({c}) / 2))) / 2 as {c}"
        for c in columns
    )
    return sorted_arrays.selectExpr(*keys, "n_rows", *median_exprs)


def _medians_by_range_partitioning(
    df: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Range-partition the value counts, then search only the partitions that hold the median."""
    group_keys = [*keys, "_column"]
    values = df.unpivot(keys, list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    counts = values.groupBy(*group_keys, "_value").agg(F.count("*").alias("_n"))
    counts = counts.repartitionByRange(*group_keys, "_value").withColumn(
        "_run", F.spark_partition_id()
    )
    counts = materialize(counts, "value-counts")

    # True when the rank interval (_upto - _n, _upto] includes one of the two middle values.
    contains_median = "2 * _upto >= _total and 2 * (_upto - _n) <= _total"
    group_window = Window.partitionBy(*group_keys)
    median_partitions = (
        counts.groupBy(*group_keys, "_run")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(group_window.orderBy("_run")))
        .withColumn("_total", F.sum("_n").over(group_window))
        .where(contains_median)
        .selectExpr(*group_keys, "_run", "_total", "_upto - _n as _before")
    )
    partition_window = Window.partitionBy(*group_keys, "_run").orderBy("_value")
    return (
        counts.join(broadcast_if_small(median_partitions), [*group_keys, "_run"])
        .withColumn("_upto", F.col("_before") + F.sum("_n").over(partition_window))
        .where(contains_median)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"avg(_value) filter (where _column = '{c}') as {c}")
                for c in columns
            )
        )
    )
