"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import folder_for_block, create_temp_folder

_run_folders: dict[str, str] = {}
_local_folder: str | None = None
_lock = threading.Lock()
_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    return _make_unique_path(get_application_folder(spark), purpose)


def _make_unique_path(folder: str, purpose: str) -> str:
    return f"{folder}/{purpose}-{uuid.uuid4().hex[:12]}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            checkpoint_folder = get_checkpoint_folder(spark)
            _run_folders[app_id] = create_temp_folder(
                spark, checkpoint_folder, "shelfcast"
            )
        return _run_folders[app_id]


def set_local_folder(folder: str | None) -> None:
    """Name the folder for local sessions that others start without ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then works in the folder given to
    ``set_local_folder``, or else in its SQL warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_folder or spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the application folder, unless it is already set."""
    folder = get_application_folder(spark)
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a Parquet table in the shared folder and return a scan of it.

    The table survives executor loss and truncates the lineage. Downstream steps benefit from
    column pruning, and Spark has accurate size statistics when choosing between broadcast and
    shuffle joins.
    """
    path = _make_unique_path(
        _table_folder.get() or get_application_folder(frame.sparkSession), purpose
    )
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes within this context when it exits."""
    with folder_for_block(spark, get_application_folder(spark), "tables") as folder:
        token = _table_folder.set(folder)
        try:
            yield
        finally:
            _table_folder.reset(token)


def write_parquet(frame: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new Parquet table, disabling dictionary encoding if it has no string columns.

    Such tables write twice as fast without it and are barely larger.
    """
    has_strings = any(dtype == "string" for _, dtype in frame.dtypes)
    frame.write.option("parquet.enable.dictionary", has_strings).parquet(
        path, compression=compression
    )
