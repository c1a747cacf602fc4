"""Incremental sales ingestion jobs. Each maintains a store in its output directory.

Jobs that accept ``every`` are streaming jobs. By default they stop after processing all available
data; given a trigger interval such as ``"5 minutes"``, they keep running. In both cases, the next
run resumes where the previous one stopped. Sales streams read new files from the
``daily_sales.parquet`` subdirectory of the input directory.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import incremental
from shelfcast.schema import CELL_KEYS, SALES
from shelfcast.sources.deliveries import Delivery, infer_types, read_text
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.store import Store
from shelfcast.streaming import intake, totals
from shelfcast.streaming.runtime import read_sales_stream
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline


def inspect_delivered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each CSV file in a landing directory."""
    return infer_types(Delivery.from_text(read_text(spark.read, input_dir), input_dir))


def load_delivered_files(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest new CSV files from a landing directory and return the ledger of all files."""
    store = Store(spark, output_dir)
    intake.watch_deliveries(spark, input_dir, store, every).awaitTermination()
    return store.rows("ledger")


def merge_delivery(
    spark: SparkSession, input_dir: str, output_dir: str, name: str
) -> DataFrame:
    """Idempotently merge the sales batch ``name`` into the stored monthly units."""
    store = Store(spark, output_dir)
    incremental.merge_monthly_units(store, InputTables(spark, input_dir).sales, name)
    return store.last_changes("monthly_units", CELL_KEYS)


def refresh_lags(
    spark: SparkSession, input_dir: str, output_dir: str, name: str
) -> DataFrame:
    """Idempotently update the stored grid and its lag features with the sales batch ``name``."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    incremental.refresh_lags(store, inputs.sales, inputs.targets, name)
    return store.last_changes("lags", CELL_KEYS)


def validate_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Stream sales into clean and quarantine tables, and return the quarantined rows."""
    store = Store(spark, output_dir)
    intake.validate_sales(
        _read_incoming_sales(spark, input_dir), store, every, timeline
    ).awaitTermination()
    return store.rows("quarantine")


def deduplicate_arrivals(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream sales into a deduplicated table."""
    store = Store(spark, output_dir)
    intake.deduplicate_sales(
        _read_incoming_sales(spark, input_dir), store, every
    ).awaitTermination()
    return store.rows("records")


def track_monthly_labels(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update each pair's monthly units and training label from the sales stream."""
    store = Store(spark, output_dir)
    totals.track_monthly_labels(
        _read_incoming_sales(spark, input_dir), store, every
    ).awaitTermination()
    return totals.read_monthly_labels(store)


def track_shop_days(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update daily shop totals from the sales stream, counting late-arriving rows separately."""
    store = Store(spark, output_dir)
    totals.track_shop_days(
        _read_incoming_sales(spark, input_dir), store, every
    ).awaitTermination()
    return totals.read_shop_days(store)


def track_pair_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Update each target's bottom-up forecast from the sales stream."""
    store = Store(spark, output_dir)
    sales = _read_incoming_sales(spark, input_dir)
    totals.track_pair_forecasts(sales, store, every, timeline).awaitTermination()
    return totals.read_pair_forecasts(store, InputTables(spark, input_dir).targets)


def track_item_encodings(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update each item's smoothed encoding from the sales stream."""
    store = Store(spark, output_dir)
    sales = _read_incoming_sales(spark, input_dir)
    targets = InputTables(spark, input_dir).targets
    totals.track_item_encodings(sales, store, targets, every).awaitTermination()
    return totals.read_item_encodings(store)


def _read_incoming_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales_stream(spark, f"{folder}/{SALES.name}.parquet")
