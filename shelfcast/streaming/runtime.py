"""Helpers for starting streaming queries that write to a store with exactly-once semantics."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.schema import SALES
from shelfcast.session import default_settings
from shelfcast.sources.folders import exists, read_bytes
from shelfcast.sources.store import Commit, Store

_BATCH_PREFIX = "batch-"

# Sales may arrive months late, so state is never evicted. RocksDB keeps it on disk, off the heap.
# A streaming query captures these settings when it starts.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age.

    Spark's default ``maxFileAge`` would skip files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def read_sales_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream sales rows from the Parquet files in a directory and its subdirectories."""
    reader = create_file_stream_reader(spark, max_files_per_trigger).schema(SALES.ddl)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[Commit, DataFrame], object],
    keys_by_table: Mapping[str, Sequence[str]] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that makes one commit per micro-batch.

    ``keys_by_table`` maps each upserted table to its key columns. ``every`` is the trigger
    interval; without it, the query processes all available data and stops. The checkpoint is kept
    in the store's directory. On restart Spark replays the last batch; if that batch is already
    committed, it is evaluated to update the state store but not written again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"{_BATCH_PREFIX}{batch_id}"
        if store.has(commit_name):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(commit_name) as commit:
            write_batch(commit, batch_df)
        store.tidy(keys_by_table or {})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(stream_df.sparkSession, _STATE_STORE_CONF):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", _checkpoint(store))
            .trigger(**trigger)
            .start()
        )


def read_batch_files(store: Store, commit: Commit) -> DataFrame:
    """Read the source ``file`` URLs of a commit's micro-batch from the stream's checkpoint.

    Unlike the batch's rows, the checkpoint also includes zero-byte files.
    """
    spark = store.spark
    batch_id = int(commit.name.removeprefix(_BATCH_PREFIX))

    def get_next_log_offset(after_batch_id: int) -> int:
        if after_batch_id < 0:
            return 0
        offsets = read_bytes(spark, f"{_checkpoint(store)}/offsets/{after_batch_id}")
        return json.loads(offsets.splitlines()[-1])["logOffset"] + 1

    log_offsets = range(
        get_next_log_offset(batch_id - 1), get_next_log_offset(batch_id)
    )
    uncompacted_paths = (
        f"{_checkpoint(store)}/sources/0/{offset}" for offset in log_offsets
    )
    paths = [
        path if exists(spark, path) else f"{path}.compact" for path in uncompacted_paths
    ]
    entries_df = spark.read.json(paths, "path string, batchId bigint")
    return entries_df.where(f"batchId >= {log_offsets.start}").selectExpr(
        "path as file"
    )


def _checkpoint(store: Store) -> str:
    return f"{store.folder}/_checkpoint"


def start_upserts(
    stream_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch's changed rows into one table."""
    return start(
        stream_df,
        store,
        lambda commit, batch_df: commit.write(table, batch_df),
        {table: keys},
        every,
    )
