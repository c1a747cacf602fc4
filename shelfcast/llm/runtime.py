"""Spark session helpers for long-text operators: worker setup, checkpointing and parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.tasks import ship_package
from shelfcast.session import default_settings
from shelfcast.sources.folders import folder_for_block
from shelfcast.sources.scratch import make_scratch_path

ARROW_BATCH_BYTES = 8 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes and rarely repeat, and readers buffer an entire row group.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit their Arrow batch size.

    Spark reads the limit only when an action runs, so it remains set on the session. An existing
    limit is not overridden.
    """
    ship_package(spark)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its shuffle files."""
    return materialize_at(rows, make_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``checkpoint_to_parquet``, for a large table only needed inside the ``with`` block."""
    spark = rows.sparkSession
    with folder_for_block(spark, make_scratch_path(spark, purpose), "table") as path:
        yield materialize_at(rows, path)


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so the result survives executor loss."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
