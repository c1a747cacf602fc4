"""File and folder utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a saved model, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(
    spark: SparkSession, path: str, content: bytes, parts: Sequence[str] = ()
) -> None:
    """Create a file from ``content`` followed by the files in ``parts``, which are streamed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        target.write(content)
        for part in parts:
            part_fs, part_path = _resolve_hadoop_path(spark, part)
            with closing(part_fs.open(part_path)) as source:
                source.transferTo(target)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{_make_unique_name(prefix)}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path for a temporary folder that is deleted when the context exits."""
    path = f"{parent}/{_make_unique_name(prefix)}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` on success.

    Readers therefore never see partial output. Existing output at ``path`` is not deleted but
    archived in the sibling ``_previous`` folder. As with streaming checkpoints, the file system
    must support atomic renames.
    """
    parent, name = posixpath.split(qualify_path(spark, path))
    with folder_for_block(spark, parent, "_draft") as staging_path:
        yield f"{staging_path}/{name}"
        if exists(spark, path):
            _move(spark, path, f"{parent}/_previous/{_make_unique_name(name)}")
        _move(spark, f"{staging_path}/{name}", path)


@contextmanager
def published_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Publish a folder like ``published``, but raise FileExistsError instead of overwriting."""
    with folder_for_block(
        spark, posixpath.dirname(qualify_path(spark, path)), "_draft"
    ) as staging_path:
        yield staging_path
        if not exists(spark, path):
            _move(spark, staging_path, path)
            # If a concurrent writer won the race, the rename nested our staging folder in theirs.
            nested_path = f"{path}/{posixpath.basename(staging_path)}"
            if not exists(spark, nested_path):
                return
            _move(spark, nested_path, staging_path)
        raise FileExistsError(f"another writer has published {path}")


def list_expired_outputs(spark: SparkSession, folder: str, keep: int = 1) -> list[str]:
    """List a folder's archived outputs, excluding the ``keep`` most recent versions of each.

    No job reads them again. The library never deletes output from earlier runs, so pass these
    paths to whatever enforces your retention policy.
    """
    versions = defaultdict(list)
    for entry in reversed(list_visible_names(spark, f"{folder}/_previous")):
        versions[entry.rsplit("-", 2)[0]].append(f"{folder}/_previous/{entry}")
    return sorted(
        path for newest_first in versions.values() for path in newest_first[keep:]
    )


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:16]}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, qualify_path(spark, target))
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
