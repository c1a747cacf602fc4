"""Broadcast joins to small lookup tables, guarded by a size check."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from shelfcast.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds the broadcast limits.

    The row limit bounds the size of fixed-width columns. Variable-width columns, such as strings
    and arrays, are measured in Spark before any rows are collected.
    """
    variable_width_columns = [
        f.name for f in df.schema if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    if variable_width_columns:
        size_exprs = (
            F.sum(F.octet_length(F.col(name).cast("string")))
            for name in variable_width_columns
        )
        if sum(size or 0 for size in df.agg(*size_exprs).first()) > MAX_BROADCAST_BYTES:
            return None
    rows = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    is_small = (
        rows.num_rows <= MAX_BROADCAST_ROWS and rows.nbytes <= MAX_BROADCAST_BYTES
    )
    return rows if is_small else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Compute the small side of a join once, and add a broadcast hint if it is within the limits.

    Spark overestimates the size of an aggregate over a large table, such as its distinct shops,
    and would shuffle the other side on a few hot keys. Above the limits, the DataFrame is
    materialized instead, giving a shuffle join whose skewed partitions are split by AQE.
    """
    return _broadcast_rows(df, collect_if_small(df))


def broadcast_if_small_or_none(df: DataFrame) -> DataFrame | None:
    """Like ``broadcast_if_small``, but return None if empty so the caller can skip the join."""
    rows = collect_if_small(df)
    return _broadcast_rows(df, rows) if rows is None or rows.num_rows else None


def _broadcast_rows(df: DataFrame, rows: pa.Table | None) -> DataFrame:
    if rows is None:
        return materialize(df, "lookup")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``summary`` on ``keys``; its columns are null for unmatched rows.

    With no keys, ``summary`` is a single-row global aggregate whose values are added as literals.
    """
    if keys:
        return df.join(broadcast_if_small(summary), list(keys), "left")
    row = summary.first()
    return df.withColumns(
        {
            field.name: F.lit(row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )
