"""Helpers for running NumPy on Arrow batches in Spark tasks, for inference and aggregation."""

import gc
import io
import math
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from itertools import groupby
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.folders import write_bytes
from shelfcast.sources.scratch import make_scratch_path, write_parquet

T = TypeVar("T")

# Maximum number of partial results that any one process receives during a tree reduce.
FAN_IN = 16

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source to the Python workers, once per Spark application."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was loaded from an archive the workers already have.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{make_scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def as_vector(df: DataFrame, columns: Sequence[str], element_type: str) -> Column:
    """Flatten numeric and (nested) array columns into one array for much faster transfer to Python."""
    depths = {name: dtype.count("array<") for name, dtype in df.dtypes}
    array_exprs = []
    for depth, names in groupby(columns, key=lambda column: depths.get(column, 0)):
        if depth == 0:
            array_exprs.append(
                f"array({', '.join(f'{element_type}({name})' for name in names)})"
            )
        else:
            flattened = (
                "flatten(" * (depth - 1) + name + ")" * (depth - 1) for name in names
            )
            array_exprs += (
                f"cast({expr} as array<{element_type}>)" for expr in flattened
            )
    return F.expr(
        f"concat({', '.join(array_exprs)})" if len(array_exprs) > 1 else array_exprs[0]
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_prediction(
    df: DataFrame,
    predict_fn: Callable[[np.ndarray], np.ndarray],
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``predict_fn`` to ``input_cols``. Only those leave the JVM."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def prediction(vectors: pa.Array) -> pa.Array:
        return pa.array(predict_fn(as_matrix(vectors)).astype(np.float64))

    return df.withColumn(output_col, prediction(as_vector(df, input_cols, "float")))


def reduce_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[T]],
    merge_fn: Callable[[T, T], T],
    n_partitions: int,
) -> T | None:
    """Run ``aggregate_fn`` on each partition and merge its results. Return None if there are none."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        results = aggregate_fn(batches)
        first = next(results, None)
        if first is not None:
            partial = pickle.dumps(reduce(merge_fn, results, first))
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "partial": [partial]}
            )

    partials_df = df.mapInArrow(process_partition, "task bigint, partial binary")
    return _merge_partials(partials_df, merge_fn, n_partitions)


def reduce_and_filter(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], T],
    merge_fn: Callable[[T, T], T],
    keep: Column,
) -> tuple[T | None, DataFrame]:
    """Return the merged aggregate of all batches (None if empty) and the rows matching ``keep``.

    ``df`` is evaluated once. Only the matching rows and one partial result per task are written to
    scratch storage, and the returned DataFrame reads from there.
    """
    spark = df.sparkSession
    ship_package(spark)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        acc = None
        for batch in batches:
            acc = (
                aggregate_fn(batch)
                if acc is None
                else merge_fn(acc, aggregate_fn(batch))
            )
            rows = batch.drop_columns("_keep").filter(batch["_keep"]).to_struct_array()
            task = pa.nulls(len(rows), pa.int64())
            partial = pa.nulls(len(rows), pa.binary())
            yield pa.record_batch({"task": task, "partial": partial, "row": rows})
        if acc is not None:
            task = [TaskContext.get().partitionId()]
            partial = [pickle.dumps(acc)]
            yield pa.record_batch(
                {"task": task, "partial": partial, "row": pa.nulls(1, rows.type)}
            )

    schema = StructType.fromDDL("task bigint, partial binary").add("row", df.schema)
    path = make_scratch_path(spark, "summaries")
    flagged_df = df.withColumn("_keep", keep)
    write_parquet(
        flagged_df.mapInArrow(process_partition, schema.toNullable()), path, "zstd"
    )
    output_df = spark.read.schema(schema).parquet(path)
    partials_df = output_df.where("task is not null").drop("row")
    n_tasks = partials_df.selectExpr("coalesce(max(task) + 1, 0)").first()[0]
    return _merge_partials(partials_df, merge_fn, n_tasks), output_df.where(
        "task is null"
    ).select("row.*")


@cache
def _freeze_worker_gc() -> None:
    """Exclude existing objects, such as imported modules, from garbage collection.

    Spark runs a collection after every task, and scanning them can cost more than a short task.
    """
    gc.freeze()


def _merge_partials(
    partials_df: DataFrame, merge_fn: Callable[[T, T], T], n_tasks: int
) -> T | None:
    """Tree-reduce partial results (at most one ``partial`` per ``task``), with one shuffle per level.

    Partials are always merged in task order, so floating-point sums are deterministic.
    """

    def merge_in_task_order(table: pa.Table) -> T:
        return reduce(
            merge_fn, map(pickle.loads, table.sort_by("task")["partial"].to_pylist())
        )

    def merge_group(table: pa.Table) -> pa.Table:
        parent = table["task"][0].as_py() // fan_in
        return pa.table(
            {"task": [parent], "partial": [pickle.dumps(merge_in_task_order(table))]}
        )

    fan_in = FAN_IN
    while n_tasks > fan_in:
        n_tasks = math.ceil(n_tasks / fan_in)
        partials_df = (
            partials_df.selectExpr("*", f"int(task div {fan_in}) as parent")
            .repartitionById(n_tasks, "parent")
            .groupBy("parent")
            .applyInArrow(merge_group, "task bigint, partial binary")
        )
    table = partials_df.toArrow()
    return merge_in_task_order(table) if table.num_rows else None
