"""Number rows by their position in the source text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.ordering import with_row_index
from shelfcast.sources.scratch import materialize

SPLITS_PER_RUN = 4096


def with_file_position(df: DataFrame, index_col: str) -> DataFrame:
    """Materialize a text or CSV scan and add a 0-based row index, ordered by file and line.

    Tasks number their rows as they read them, and a per-split offset turns those numbers into a
    global index. Offsets are a two-level prefix sum: a running total within each group ("run") of
    consecutive splits, plus the row count of all preceding groups.
    """
    split_cols = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    lines = materialize(
        df.withColumns(split_cols | {index_col: F.monotonically_increasing_id()}),
        "lines",
    )
    splits = lines.groupBy(*split_cols).agg(
        F.min(index_col).alias("first"), F.count("*").alias("n")
    )
    splits, _ = with_row_index(splits, list(split_cols), "place")
    splits = splits.withColumn("run", F.expr(f"place div {SPLITS_PER_RUN}"))
    run_offsets = splits.groupBy("run").agg(
        F.expr("sum(sum(n)) over (order by run) - sum(n) as before")
    )
    split_offsets = splits.join(run_offsets, "run").selectExpr(
        *split_cols,
        "before + sum(n) over (partition by run order by place) - n - first as _offset",
    )
    joined = lines.join(broadcast_if_small(split_offsets), list(split_cols))
    return joined.selectExpr(f"{index_col} + _offset as {index_col}", *df.columns)
