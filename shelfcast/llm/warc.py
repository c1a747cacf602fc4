"""Write pages to WARC archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore only lists candidate records, along with the offset at which the next record would
start. The real records form the chain that starts at byte 0. Pointer jumping resolves that chain,
first within each byte range and then across ranges in a logarithmic number of joins.

Tasks open files through PyArrow, which supports shared mounts, HDFS and the common object
stores.
"""

import io
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.columns import coalesce_empty
from shelfcast.llm.groups import salted_join, aggregate_by_key
from shelfcast.llm.runtime import (
    configure_workers,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)
from shelfcast.llm.warc_records import WarcReader, gzip_member, build_page_record
from shelfcast.sources.folders import published

log = logging.getLogger(__name__)

RANGE_BYTES = 4 << 20

_CANDIDATE_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["length", "offset", "successor", "exit"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and one file per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the pages with the lowest id (nulls
    last) become response records and the rest become revisit records. Null html is written as an
    empty payload, and a null url or id omits the corresponding field. Other columns are ignored.
    The output directory is published only once all files are complete, and is empty if there are
    no pages.
    """
    spark = pages.sparkSession
    configure_workers(spark)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    large_pages = rows.where(F.length("payload") >= min_revisit_bytes)
    duplicates = aggregate_by_key(
        large_pages, "content", min_rows=2, first=F.min("page_id")
    )
    original_id = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    records = salted_join(
        rows, duplicates, "content", F.struct("page_id", "url"), "left"
    ).select("page_id", "url", "payload", original_id.alias("original"))
    with published(spark, output_dir) as staging_dir:
        # Spark's writer creates the directory when it writes the manifest of completed files.
        manifest = records.mapInArrow(
            lambda batches: _write_file(batches, staging_dir, timestamp, compress),
            "file string, records bigint",
        )
        manifest.write.parquet(f"{staging_dir}/_manifest")


def _write_file(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file and rename it, so task retries leave one complete file."""
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06d}.warc{'.gz' if compress else ''}"
    fs, path = _resolve_filesystem(output_dir)
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    n_records = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            records = (
                build_page_record(**page, date=date) for page in batch.to_pylist()
            )
            stream.write(b"".join(map(gzip_member, records) if compress else records))
            n_records += batch.num_rows
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [filename], "records": [n_records]})


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the records of the uncompressed or per-record gzipped archives at ``path``.

    Each row has the record's ``file`` and ``offset``, its header ``fields`` keyed by lowercase
    name, its ``http_header`` if any, and its ``payload``. Empty files and directories yield no
    rows. Raises ValueError if a file's record chain breaks before the end of the file, unless
    ``allow_damage`` is set, in which case the records before the break are returned.
    """
    configure_workers(spark)
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.select(F.col("path").alias("file"), "length", starts.alias("start"))
    candidates = ranges.repartition(get_shuffle_partitions(spark)).mapInArrow(
        lambda batches: (
            _scan_record_candidates(**row, size=range_bytes)
            for row in _iter_rows(batches)
        ),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    max_length = files.agg(F.max("length")).first()[0] or 1
    entry_points = _find_range_entry_points(
        checkpoint_to_parquet(candidates, "warc-candidates"),
        (max_length - 1) // range_bytes,
    )

    complete_files = entry_points.where("exit = length").select(
        F.col("file").alias("path")
    )
    if (
        corrupt_file := files.select("path")
        .join(complete_files, "path", "left_anti")
        .first()
    ):
        if not allow_damage:
            raise ValueError(f"the records of {corrupt_file.path} do not reach its end")
        log.warning("some archives are damaged, such as %s", corrupt_file.path)

    splits = entry_points.select("file", "length", "offset", F.col("exit").alias("end"))
    return splits.repartition(get_shuffle_partitions(spark)).mapInArrow(
        lambda batches: (_read_records(**row) for row in _iter_rows(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _scan_record_candidates(
    file: str, length: int, start: int, size: int
) -> pa.RecordBatch:
    """List the candidate records in a byte range, each with its ``successor`` and ``exit`` offsets.

    ``exit`` is where the candidate's chain ends. It lies beyond the range unless the chain breaks
    within it.
    """
    with _open_archive(file, length) as archive:
        candidates = (
            (offset, archive.successor(offset))
            for offset in archive.magic_offsets(start, start + size)
        )
        links = np.array([link for link in candidates if link[1] is not None], np.int64)
    offsets, successors = links.reshape(-1, 2).T
    tails = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    while not np.array_equal(tails, tails[tails]):
        tails = tails[tails]
    constants = ([value] * len(offsets) for value in (file, length))
    return pa.record_batch(
        [*constants, offsets, successors, successors[tails]], schema=_CANDIDATE_SCHEMA
    )


def _find_range_entry_points(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return the candidates at which the record chain starting at byte 0 enters each range.

    After ``k`` iterations, ``jump`` points ``2 ** k`` ranges ahead and the first ``2 ** k`` entry
    points are marked as ``reached``.
    """
    join_keys = ["file", "offset"]
    exits = candidates.select(
        "file", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    nodes = candidates.join(exits.distinct(), join_keys, "left_semi").withColumns(
        {"jump": F.col("exit"), "reached": F.col("offset") == 0}
    )
    nodes = checkpoint_to_parquet(nodes, "warc-chain")
    for _ in range(max_hops.bit_length()):
        jump_targets = nodes.where("reached and jump is not null").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_jumps = nodes.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("onward")
        )
        updated_nodes = (
            nodes.join(jump_targets, join_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .withColumns(
                {"jump": F.col("onward"), "reached": F.coalesce("landed", "reached")}
            )
        )
        nodes = checkpoint_to_parquet(
            updated_nodes.drop("landed", "onward"), "warc-chain"
        )
    return nodes.where("reached")


def _read_records(file: str, length: int, offset: int, end: int) -> pa.RecordBatch:
    rows = []
    with _open_archive(file, length) as archive:
        while offset < end:
            records, next_offset = archive.read(offset)
            rows += [
                (file, offset, record.fields, *record.split_block())
                for record in records
            ]
            offset = next_offset
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_archive(file: str, length: int) -> Iterator[WarcReader]:
    fs, path = _resolve_filesystem(file)
    with fs.open_input_file(path) as raw:
        yield WarcReader(io.BufferedReader(raw, 1 << 20), length)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not URL-encoded) to a PyArrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
