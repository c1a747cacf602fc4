"""Interleave sources to match target weights with Pfair scheduling, using only DataFrame operations.

Each source is shuffled and split into blocks, and the mix has one slot per block. Block ``j`` of a
source with share ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline. This meets every deadline, so
after any number of slots each source is less than one block from its share (Baruah et al., 1996).

Shares are exact integer ratios. Sources and blocks stay in DataFrames, so there is no limit on the
number of either.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import PassthroughColumns
from shelfcast.llm.runtime import get_shuffle_partitions, checkpoint_to_parquet
from shelfcast.llm.timetable import assign_slots
from shelfcast.operators.lookups import create_local_df

BLOCK_SIZE = 4
# Generate each source's blocks in chunks of this size to spread large sources across tasks.
_PIECE_BLOCKS = 1024
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"

Weights = Mapping[str | None, float] | DataFrame


def compute_damped_weights(
    docs: DataFrame, exponent: float = 0.5, *, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a ``weight`` per ``source`` that downsamples large sources and keeps small ones whole.

    The base weight is the source's document count. A source that is ``x`` times the mean size is
    capped at ``x ** exponent`` times the mean. A null source is treated like any other.

    ``block_size`` should match the mix. A partial last block occupies a whole slot, so it counts as
    a full block, and the minimum weight is one block.
    """
    source_counts = checkpoint_to_parquet(
        docs.groupBy("source").count(), "source-sizes"
    )
    n_docs = F.col("count")
    mean_docs = source_counts.agg(F.avg("count")).first()[0] or 1
    sample_rate = F.least(F.pow(n_docs / mean_docs, exponent - 1), F.lit(1))
    weight = (
        F.greatest(sample_rate * F.ceil(n_docs / block_size), F.lit(1)) * block_size
    )
    return source_counts.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the longest mix with the given weights that uses each ``source`` at most ``epochs`` times.

    The result has one row per use of a document, with its ``epoch``, its source's ``target_share``,
    its ``block`` and that block's ``release``, ``deadline`` and ``slot``. Sort by ``position`` to
    read the mix in order. Blocks are measured in documents, or in ``size`` (e.g. token count) if
    given; each document then counts at least 1 and belongs to the block in which it starts. A
    source's last block may be partial.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` whose ``weight`` is read to
    16 decimal places. The weight for None is shared by the null source and all unlisted sources.
    Sources with no weight or no documents get no slots. Rows with a duplicate or null id are all
    used, consecutively.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    integer_weights = _build_integer_weights(docs.sparkSession, weights)
    passthrough = PassthroughColumns(docs, "doc_id", "source")
    sized_docs = docs.select(
        "*", F.greatest(F.lit(1) if size is None else size, F.lit(1)).cast("bigint")
    )
    shuffled_docs = _shuffle_within_streams(
        sized_docs.toDF(*passthrough.rows.columns, "size"), integer_weights, seed
    )

    shard_sizes = checkpoint_to_parquet(
        shuffled_docs.groupBy("stream", "shard").agg(F.sum("size").alias("total")),
        "shards",
    )
    streams = checkpoint_to_parquet(
        shard_sizes.groupBy("stream")
        .agg(F.sum("total").alias("length"))
        .join(integer_weights.where("part > 0"), "stream")
        .selectExpr(
            "*", f"({epochs} * length + {block_size - 1}) div {block_size} as n_blocks"
        ),
        "streams",
    )
    docs_by_epoch = (
        _with_start_offsets(shuffled_docs, shard_sizes)
        .join(streams.select("stream", "length"), "stream")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("start", F.col("start") + F.col("epoch") * F.col("length"))
        .withColumn("block", F.expr(f"start div {block_size}"))
    )
    output_columns = "epoch", "target_share", "block", "release", "deadline", "slot"
    return passthrough.restore(
        docs_by_epoch.join(_build_schedule(streams), ["stream", "block"]),
        **{name: F.col(name) for name in output_columns},
        position=F.col("slot") * block_size + F.col("start") % block_size,
    )


def to_integer_ratio(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratio as the weights."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(map(abs, exact_weights)) or 1
    shares = [weight / total for weight in exact_weights]
    common_denominator = math.lcm(*(share.denominator for share in shares))
    return [int(share * common_denominator) for share in shares]


def _stream_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of sources, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def _build_integer_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return each ``stream`` with its integer weight as ``part``."""
    if isinstance(weights, DataFrame):
        scaled_weight = F.col("weight").cast("decimal(38, 16)") * 10**16
        source_weights = weights.select(
            "source", scaled_weight.cast(_INTEGER_DECIMAL_TYPE).alias("part")
        )
    else:
        scaled_weights = map(Decimal, to_integer_ratio(list(weights.values())))
        source_weights = create_local_df(
            spark,
            zip(weights, scaled_weights),
            f"source string, part {_INTEGER_DECIMAL_TYPE}",
        )
    stream_weights = source_weights.select(
        _stream_key(F.col("source")).alias("stream"), "part"
    )
    is_valid = F.expr("count(*) = 1 and count_if(part >= 0) = 1").alias("is_sound")
    if (
        not stream_weights.groupBy("stream")
        .agg(is_valid)
        .where("not is_sound")
        .isEmpty()
    ):
        raise ValueError(
            "a source takes a single weight, which must not be null or negative"
        )
    return stream_weights


def _build_schedule(streams: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``stream`` until any stream is exhausted."""
    total_weight, max_blocks, max_blocks_per_weight = streams.selectExpr(
        "coalesce(sum(part), 1)",
        "coalesce(max(n_blocks), 0)",
        "coalesce(max((n_blocks + 1) / double(part)), 0)",
    ).first()
    total_weight = int(total_weight)
    if (
        max_blocks + 2
    ) * total_weight >= 10**38 or max_blocks_per_weight * total_weight >= 2**62:
        raise ValueError(
            "the weights are too far apart for exact release times and deadlines"
        )

    def deadline_sql(block_column: str) -> str:
        return f"(({block_column} + 1) * {total_weight}BD + part - 1) div part"

    # The mix ends at the first slot assigned to a block past the end of its stream.
    n_slots = streams.selectExpr(f"min({deadline_sql('n_blocks')})").first()[0] or 0
    block_range_sql = f"sequence(first, least(first + {_PIECE_BLOCKS - 1}, last))"
    blocks = (
        streams.selectExpr(
            "*", f"least(n_blocks, {n_slots} * part div {total_weight}BD) as last"
        )
        .selectExpr("*", f"explode(sequence(0L, last, {_PIECE_BLOCKS}L)) as first")
        .repartition(get_shuffle_partitions(streams.sparkSession), "stream", "first")
        .selectExpr("*", f"explode({block_range_sql}) as block")
        .selectExpr(
            "stream",
            "block",
            "block = n_blocks as is_missing",
            f"double(part) / {total_weight}D as target_share",
            f"block * {total_weight}BD div part as release",
            f"{deadline_sql('block')} as deadline",
        )
    )
    schedule = checkpoint_to_parquet(assign_slots(blocks, n_slots), "timetable")
    end_slot = schedule.where("is_missing").agg(F.min("slot")).first()[0] or 0
    return schedule.where(F.col("slot") < end_slot).drop("is_missing")


def _shuffle_within_streams(
    docs: DataFrame, integer_weights: DataFrame, seed: int
) -> DataFrame:
    """Add each row's ``stream``, a pseudorandom sort key ``draw`` and its ``shard``.

    Shards are range partitions of ``draw``. They spread a large source across all tasks, and the
    number of shards does not affect the order.
    """
    shard_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    stream = _stream_key(F.when(F.col("part").isNotNull(), F.col("source")))
    return (
        docs.withColumn("stream", _stream_key(F.col("source")))
        .join(integer_weights, "stream", "left")
        .withColumns({"stream": stream, "draw": F.xxhash64(F.lit(seed), "doc_id")})
        .withColumn("shard", F.shiftright("draw", 64 - shard_bits))
        .drop("part")
    )


def _with_start_offsets(docs: DataFrame, shard_sizes: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative size of the stream's preceding rows in shuffled order."""
    shard_window = Window.partitionBy("stream").orderBy("shard")
    shard_offset = F.sum("total").over(shard_window) - F.col("total")
    running_total_window = (
        Window.partitionBy("stream", "shard")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return docs.join(
        shard_sizes.select("stream", "shard", shard_offset.alias("offset")),
        ["stream", "shard"],
    ).withColumn(
        "start",
        F.col("offset") + F.sum("size").over(running_total_window) - F.col("size"),
    )
