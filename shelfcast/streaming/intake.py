"""Streaming ingestion jobs that validate incoming sales and append them to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.lookups import MAX_BROADCAST_ROWS
from shelfcast.operators.quality import with_validation_status
from shelfcast.schema import SALES_RECORD_KEYS
from shelfcast.sources.deliveries import (
    Delivery,
    read_text,
    record_delivery,
    relative_path,
)
from shelfcast.sources.store import Commit, Store
from shelfcast.streaming.runtime import (
    create_file_stream_reader,
    read_batch_files,
    start,
)
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline


def watch_deliveries(
    spark: SparkSession, input_dir: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest each CSV file in a directory once, into ``sales``, ``quarantine`` and ``ledger``.

    Files ingested by an earlier run are not read again. Each micro-batch is capped at
    ``MAX_BROADCAST_ROWS`` files so that their headers can be broadcast, which avoids shuffling
    their lines. Remaining files are picked up by later micro-batches.
    """

    def ingest_batch(commit: Commit, text_df: DataFrame) -> None:
        files_df = read_batch_files(store, commit).select(
            relative_path(spark, input_dir).alias("file_name")
        )
        record_delivery(commit, Delivery.from_text(text_df, input_dir), files_df)

    return start(
        read_text(create_file_stream_reader(spark, MAX_BROADCAST_ROWS), input_dir),
        store,
        ingest_batch,
        every=every,
    )


def validate_sales(
    sales_df: DataFrame,
    store: Store,
    every: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> StreamingQuery:
    """Append valid rows to ``clean`` and invalid rows, intact with a status, to ``quarantine``."""

    def route_by_status(commit: Commit, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            commit.write("clean", batch_df.where("status = 'ok'"))
            commit.write("quarantine", batch_df.where("status != 'ok'"))
        finally:
            batch_df.unpersist()

    return start(
        with_validation_status(sales_df, timeline), store, route_by_status, every=every
    )


def deduplicate_sales(
    sales_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each distinct sales record to ``records`` once, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a record to one task, whereas an aggregation
    combines them map-side. A record is new if it has been seen at only one batch timestamp.
    """
    new_records_df = (
        sales_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*SALES_RECORD_KEYS)
        .agg(F.expr("min(batch_time) = max(batch_time) as is_new"))
        .where("is_new")
        .drop("is_new")
    )
    return start(
        new_records_df,
        store,
        lambda commit, batch_df: commit.write("records", batch_df),
        every=every,
    )
