"""Append-only Parquet tables with atomic, named commits.

A commit is a numbered folder with one subfolder per table, published by a single rename that fails
if the revision already exists. Multi-table writes are therefore atomic, an interrupted commit
leaves the tables unchanged, and a retried job can look up its commit by name. Upserts are
merge-on-read: only changed rows are written, and readers select the latest record for each key.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schema import PERIOD
from shelfcast.sources.folders import (
    exists,
    published_once,
    read_bytes,
    get_size_in_bytes,
    list_visible_names,
    write_bytes,
)

REVISION = "revision"
ITEM_BUCKETS = 4
# Number of live commits at which ``Store.tidy`` triggers compaction.
MAX_LIVE_COMMITS = 24
_MANIFEST_FILE = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """A single commit. Every commit in a store must write the same tables.

    A compaction commit has no ``name`` and supersedes earlier commits from revision ``first`` on.
    """

    folder: str
    revision: int
    first: int
    name: str | None
    schemas: dict[str, str] = field(default_factory=dict)
    item_buckets: dict[str, int] = field(default_factory=dict)

    def write(self, table: str, df: DataFrame, partitioned: bool = False) -> DataFrame:
        """Append rows to a table and return them as read back from the written files.

        A ``partitioned`` table is partitioned by period and item bucket, so that later commits
        only need to read the partitions they affect.
        """
        path = f"{self.folder}/{table}"
        versioned = df.withColumn(REVISION, F.lit(self.revision))
        self.schemas[table] = versioned.schema.toDDL()
        if partitioned:
            self.item_buckets[table] = ITEM_BUCKETS
            bucketed = versioned.withColumn(
                "part", F.concat_ws("-", PERIOD, _item_bucket(ITEM_BUCKETS))
            )
            sorted_df = bucketed.hint("rebalance", "part").sortWithinPartitions(
                "part", "item_id"
            )
            sorted_df.write.partitionBy("part").parquet(path)
        else:
            versioned.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(
            path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class Store:
    """The tables under one folder. If two jobs write concurrently, the second to commit fails."""

    spark: SparkSession
    folder: str
    _known: dict[int, Commit] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def is_empty(self) -> bool:
        return self._last_revision() < 0

    def has(self, name: str) -> bool:
        """Return whether a commit with this name has completed."""
        is_live = any(commit.name == name for commit in self.commits_to_read)
        return is_live or exists(self.spark, self._merged_name(name))

    @contextmanager
    def commit(self, name: str) -> Iterator[Commit]:
        """Open a commit whose writes become visible when the context exits without an error."""
        revision = self._last_revision() + 1
        if self.has(name):
            raise FileExistsError(f"{self.folder} already has a commit named {name!r}")
        with self._new_commit(revision, revision, name) as commit:
            yield commit

    def rows(self, table: str, periods: Collection[int] | None = None) -> DataFrame:
        """Return all rows appended to a table, optionally filtered to ``periods``."""
        return self._log(self.commits_to_read, table, periods).drop(REVISION)

    def latest(
        self,
        table: str,
        keys: Sequence[str],
        among: DataFrame | None = None,
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest record for each key, after an optional semi join with ``among``."""
        log = self._log(self.commits_to_read, table, periods, among)
        return _get_latest_records(
            log if among is None else log.join(among, among.columns, "left_semi"), keys
        )

    def last_changes(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, with the changes made by the last commit.

        ``outcome`` is the change type, and each ``NAME_before`` is the value before that commit.
        """
        commits = self.commits_to_read
        log = self._log(commits, table)
        last_revision = commits[-1].revision
        value_cols = [
            column for column in log.columns if column not in (*keys, REVISION)
        ]
        before_filter = f"filter (where {REVISION} < {last_revision})"
        return log.groupBy(*keys).agg(
            *(
                F.expr(f"max_by({c}, {REVISION}) {before_filter} as {c}_before")
                for c in value_cols
            ),
            *(F.expr(f"max_by({c}, {REVISION}) as {c}") for c in value_cols),
            F.expr(
                f"case when min({REVISION}) = {last_revision} then 'inserted'"
                f" when max({REVISION}) = {last_revision} then 'updated' else 'kept' end as outcome"
            ),
        )

    def tidy(self, keys: Mapping[str, Sequence[str]]) -> None:
        """Compact the newest commits once there are ``MAX_LIVE_COMMITS`` or more.

        Compaction is size-tiered: a commit is included only once the later commits together reach
        its size, so each row is rewritten a logarithmic number of times.
        """
        commits = self.commits_to_read
        if len(commits) >= MAX_LIVE_COMMITS:
            sizes = [get_size_in_bytes(self.spark, commit.folder) for commit in commits]
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(keys, skip=next(eligible_indices, len(commits) - 2))

    def compact(self, keys: Mapping[str, Sequence[str]], skip: int = 0) -> None:
        """Merge all but the ``skip`` oldest commits into a single commit that supersedes them.

        ``keys`` maps each upserted table to its deduplication key; other tables keep all rows.
        """
        to_merge = self.commits_to_read[skip:]
        for marker in (
            self._merged_name(old.name) for old in to_merge if old.name is not None
        ):
            if not exists(self.spark, marker):
                write_bytes(self.spark, marker, b"")
        with self._new_commit(
            to_merge[-1].revision + 1, to_merge[0].first, None
        ) as commit:
            for table in to_merge[-1].schemas:
                log = self._log(to_merge, table)
                df = (
                    _get_latest_records(log, keys[table])
                    if table in keys
                    else log.drop(REVISION)
                )
                commit.write(table, df, partitioned=table in to_merge[-1].item_buckets)

    @property
    def commits_to_read(self) -> list[Commit]:
        """The live commits (those not superseded by compaction), oldest first."""
        commits, revision = [], self._last_revision()
        while revision >= 0:
            commits.insert(0, self._known.get(revision) or self._read_commit(revision))
            revision = commits[0].first - 1
        self._known.clear()
        self._known.update({commit.revision: commit for commit in commits})
        return commits

    def _last_revision(self) -> int:
        """Return the latest revision, or -1 if the store is empty.

        The folder is listed only until commits are cached; new ones are then probed by number.
        """
        revision = max(
            self._known or map(int, list_visible_names(self.spark, self.folder)),
            default=-1,
        )
        while exists(self.spark, self._path(revision + 1)):
            revision += 1
        return revision

    def _path(self, revision: int) -> str:
        return f"{self.folder}/{revision:08d}"

    def _merged_name(self, name: str) -> str:
        return f"{self.folder}/_merged/name={quote(name, safe='')}"

    def _read_commit(self, revision: int) -> Commit:
        manifest = json.loads(
            read_bytes(self.spark, f"{self._path(revision)}/{_MANIFEST_FILE}")
        )
        return Commit(self._path(revision), **manifest)

    @contextmanager
    def _new_commit(
        self, revision: int, first_revision: int, name: str | None
    ) -> Iterator[Commit]:
        with published_once(self.spark, self._path(revision)) as staging_path:
            commit = Commit(staging_path, revision, first_revision, name)
            yield commit
            manifest = {
                key: value for key, value in asdict(commit).items() if key != "folder"
            }
            write_bytes(
                self.spark,
                f"{staging_path}/{_MANIFEST_FILE}",
                json.dumps(manifest).encode(),
            )

    def _log(
        self,
        commits: Sequence[Commit],
        table: str,
        periods: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's rows and revisions, pruning partitions by ``periods`` and ``among``."""
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        bucket_counts = {commit.item_buckets.get(table) for commit in commits} - {None}
        affected_partitions = {
            n: _get_affected_partitions(among, n) for n in bucket_counts
        }

        def iter_paths(commit: Commit) -> Iterator[str]:
            folder = f"{commit.folder}/{table}"
            num_buckets = commit.item_buckets.get(table)
            if num_buckets is None or (periods is None and among is None):
                yield folder
                return
            for name in list_visible_names(self.spark, folder):
                period, bucket = map(int, name.removeprefix("part=").rsplit("-", 1))
                is_affected = affected_partitions[num_buckets] & {
                    (period, bucket),
                    (None, bucket),
                }
                if is_affected and (periods is None or period in periods):
                    yield f"{folder}/{name}"

        reader = self.spark.read.schema(commits[-1].schemas[table])
        log = reader.parquet(
            *(path for c in commits for path in iter_paths(c)), recursiveFileLookup=True
        )
        return log if periods is None else log.where(F.col(PERIOD).isin(list(periods)))


def _item_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash(F.col("item_id").cast("bigint")), num_buckets)


def _get_affected_partitions(
    among: DataFrame | None, num_buckets: int
) -> set[tuple[int | None, int]]:
    """Return the distinct (period, item bucket) partitions that rows in ``among`` can match.

    There are few enough to collect to the driver. A period of None matches any period.
    """
    if among is None or "item_id" not in among.columns:
        return {(None, bucket) for bucket in range(num_buckets)}
    period = PERIOD if PERIOD in among.columns else F.lit(None)
    return set(
        map(tuple, among.select(period, _item_bucket(num_buckets)).distinct().collect())
    )


def _get_latest_records(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [column for column in log.columns if column not in (*keys, REVISION)]
    return log.groupBy(*keys).agg(*(F.max_by(c, REVISION).alias(c) for c in value_cols))
