"""Global row ordering and indexing without moving all data to a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_bigints
from shelfcast.operators.lookups import (
    broadcast_if_small,
    collect_if_small,
    create_local_df,
)
from shelfcast.sources.scratch import materialize

# monotonically_increasing_id() is the partition ID times this, plus the position in the partition.
_IDS_PER_PARTITION = 1 << 33
_SLOTS_PER_SHARD = 8


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based row index, and return the result with its row count.

    ``order_by`` must have no ties. Rows are numbered within each partition of a distributed sort,
    then offset by the sizes of the preceding partitions. The sorted rows are materialized first,
    so partition boundaries cannot change between the two steps.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        index_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "ordered")
    partition_id = f"int({index_col} div {_IDS_PER_PARTITION})"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = sql_bigints(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    index = F.expr(f"{offsets}[{partition_id}] + {index_col} % {_IDS_PER_PARTITION}")
    return sorted_df.withColumn(index_col, index), sum(partition_sizes.values())


def shuffle_into_shards(
    df: DataFrame, keys: Sequence[str], shard_size: int, n_shards: int
) -> DataFrame:
    """Order rows by a hash of their unique keys, in ``n_shards`` partitions of ``shard_size`` rows.

    The last partition holds the remainder. Full rows are shuffled once and never materialized.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(*keys))
    if n_shards == 1:
        sharded_df = hashed_df.repartition(1)
    else:
        sharded_df = _with_shard_id(
            hashed_df, keys, shard_size, n_shards
        ).repartitionById(n_shards, "_shard")
    return sharded_df.sortWithinPartitions("_draw", *keys).select(*df.columns)


def _with_shard_id(
    hashed_df: DataFrame, keys: Sequence[str], shard_size: int, n_shards: int
) -> DataFrame:
    """Add ``_shard``: the row's position by ``_draw`` and the keys, divided by ``shard_size``.

    Rows are bucketed into slots by the leading bits of the ``_draw`` hash, and cumulative row
    counts give each slot's offset. Most slots fall within one shard. Only the keys in slots that
    span multiple shards are sorted, to find the shard boundaries.
    """
    slot_bits = (n_shards * _SLOTS_PER_SHARD).bit_length()
    rows = hashed_df.withColumn("_slot", F.shiftright("_draw", 64 - slot_bits))
    order_by = ["_draw", *keys]
    slot_sizes = sorted(rows.groupBy("_slot").count().collect())
    offsets = accumulate((n for _, n in slot_sizes), initial=0)
    slots = create_local_df(
        hashed_df.sparkSession,
        (
            (slot, offset, offset % shard_size + n > shard_size)
            for (slot, n), offset in zip(slot_sizes, offsets)
        ),
        "_slot bigint, _first bigint, _is_split boolean",
    )
    rank = F.row_number().over(Window.partitionBy("_slot").orderBy(*order_by)) - 1
    boundaries = (
        rows.join(broadcast_if_small(slots.where("_is_split")), "_slot")
        .withColumn("_rank", rank)
        .where(f"_rank > 0 and (_first + _rank) % {shard_size} = 0")
        .groupBy("_slot")
        .agg(F.collect_list(F.struct(*order_by)).alias("_starts"))
    )
    slots = broadcast_if_small(
        materialize(slots.join(boundaries, "_slot", "left"), "shard-starts")
    )
    boundaries_crossed = F.array_size(
        F.filter("_starts", lambda boundary: boundary <= F.struct(*order_by))
    )
    shard_id = F.expr(f"_first div {shard_size}") + F.coalesce(
        boundaries_crossed, F.lit(0)
    )
    return rows.join(slots, "_slot").select(
        *hashed_df.columns, shard_id.cast("int").alias("_shard")
    )


def contiguous_fold(index_col: str, n_rows: int, folds: int) -> Column:
    """Return a row's fold when ``n_rows`` are split into contiguous folds, larger folds first."""
    fold_size, remainder = divmod(n_rows, folds)
    return F.expr(
        f"int(if({index_col} < {remainder * (fold_size + 1)}, {index_col} div {fold_size + 1},"
        f" ({index_col} - {remainder}) div {max(fold_size, 1)}))"
    )


def holdout_tail(
    df: DataFrame, order_by: Sequence[str], fraction: float = 0.1
) -> DataFrame:
    """Add ``is_validation``, true for the last ``fraction`` of the rows, rounded up."""
    indexed_df, n_rows = with_row_index(df, order_by, "_position")
    n_validation = math.ceil(Fraction(str(fraction)) * n_rows)
    is_validation = F.col("_position") >= n_rows - n_validation
    return indexed_df.withColumn("is_validation", is_validation).drop("_position")


def label_encode(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add each string's zero-based rank among the column's distinct values, in code point order."""
    labels = df.select(input_col).dropna().distinct()
    collected_labels = collect_if_small(labels)
    if collected_labels is None:
        codes, _ = with_row_index(labels, [input_col], output_col)
    else:
        indexed_labels = enumerate(sorted(collected_labels[input_col].to_pylist()))
        codes = F.broadcast(
            create_local_df(
                df.sparkSession, indexed_labels, f"{output_col} int, {input_col} string"
            )
        )
    return df.join(codes, input_col, "left").select(
        *df.columns, F.col(output_col).cast("int")
    )
