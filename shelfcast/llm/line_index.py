"""An LSM-style index of all line hashes seen so far, stored as sorted runs in levels.

Each run is a Parquet table bucketed and sorted by hash, so Spark can sort-merge join a new batch
against the runs without shuffling or sorting them again.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.runtime import SHUFFLE_CLEANUP_CONF, get_shuffle_partitions
from shelfcast.session import default_settings
from shelfcast.sources.folders import published, qualify_path, list_visible_names

_INDEX_DDL = "line_hash binary, doc_id bigint"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    """A sorted run of the lines first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:06d}-{self.last:06d}-level-{self.level}-buckets-{self.buckets}"


class LineIndex:
    """A folder of sorted runs that maps each unique ``line_hash`` to the ``doc_id`` that owns it.

    Every ``fan_out`` runs of one level are compacted into one run of the next level, so the run
    count grows logarithmically. Runs are immutable and committed by a single rename, so the folder
    listing is the complete state and another application can resume from it. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 3) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.fan_out = fan_out

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Other runs were compacted and can be deleted."""
        matches = filter(
            None,
            map(
                _RUN_NAME_PATTERN.fullmatch, list_visible_names(self.spark, self.folder)
            ),
        )
        all_runs = (IndexRun(*map(int, match.groups())) for match in matches)
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def owners(self) -> DataFrame:
        """Return the ``line_hash`` and owning ``doc_id`` of every indexed line."""
        return self._union(self.runs())

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of (``line_hash``, ``doc_id``) rows and return the newly added lines.

        A new line is owned by the largest ``doc_id`` that contains it in the batch.
        """
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        new_run = IndexRun(
            batch_id,
            batch_id,
            0,
            runs[0].buckets if runs else get_shuffle_partitions(self.spark),
        )
        new_lines = lines.groupBy("line_hash").agg(
            F.max("doc_id").cast("bigint").alias("doc_id")
        )
        with default_settings(
            self.spark, _SORTED_BUCKET_SCAN_CONF | SHUFFLE_CLEANUP_CONF
        ):
            for run in runs:
                new_lines = new_lines.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_run, new_lines)
            self._compact()
        return self._read(new_run)

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fan_out :]) == self.fan_out:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            merged_run = latest_runs[0]._replace(
                last=latest_runs[-1].last, level=latest_runs[0].level + 1
            )
            self._write(
                merged_run,
                self._union(latest_runs).repartition(merged_run.buckets, "line_hash"),
            )

    def _union(self, runs: Sequence[IndexRun]) -> DataFrame:
        return self.spark.read.schema(_INDEX_DDL).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )

    def _write(self, run: IndexRun, lines: DataFrame) -> None:
        writer = lines.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        with published(
            self.spark, f"{self.folder}/{run.name}"
        ) as staging_path, self._table() as table:
            writer.option("parquet.enable.dictionary", False).saveAsTable(
                table, "parquet", path=staging_path
            )

    def _read(self, run: IndexRun) -> DataFrame:
        location = f"{self.folder}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table() as table:
            self.spark.sql(
                f"create table {table} ({_INDEX_DDL}) using parquet clustered by (line_hash)"
                f" sorted by (line_hash) into {run.buckets} buckets location '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Yield a temporary name for an external table, and drop the table on exit.

        A table is required because bucketing metadata can only be stored in the catalog.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"drop table if exists {name}")
