"""Labeled training examples, prepared once and shared by all models."""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.moments import Moments, compute_grouped_moments, total
from shelfcast.models.tasks import as_matrix, as_vector, ship_package
from shelfcast.operators.ordering import shuffle_into_shards
from shelfcast.sources.scratch import short_lived_tables

# Python task startup is a significant share of an epoch on a small shard. Above SMALL_SHARD_COUNT
# shards, adjacent shards are therefore grouped into one task, up to ROWS_PER_TASK rows.
SMALL_SHARD_COUNT = 48
ROWS_PER_TASK = 1 << 16


class Block(NamedTuple):
    """A batch of examples as NumPy arrays."""

    inputs: np.ndarray
    labels: np.ndarray

    def where(self, keep: np.ndarray) -> "Block":
        return Block(*(values[keep] for values in self))


class ShardedExamples(NamedTuple):
    """Examples as pickled blocks, in ``count`` partitions of ``per_task`` consecutive shards."""

    blocks: DataFrame
    count: int
    per_task: int


@dataclass(frozen=True)
class Examples:
    """A materialized table with unique ``keys``, features, a label and a ``stage`` column.

    The stage is a small integer, such as the period. A model fitted with a ``before`` cutoff sees
    only rows from earlier stages, so walk-forward fits and holdout sets can share one table.
    ``moments`` holds per-stage moments for at least the label column.
    """

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    label: str
    stage: str
    moments: Mapping[int, Moments]

    @classmethod
    def tabular(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        stage: str,
    ) -> "Examples":
        """Create examples from a DataFrame with scalar numeric features."""
        return cls(
            df,
            keys,
            features,
            label,
            stage,
            compute_grouped_moments(df, stage, [*features, label]),
        )

    @property
    def n_rows(self) -> int:
        return sum(stats.n for stats in self.moments.values())

    def between(self, start: int, end: int) -> "Examples":
        """Return the examples with a stage from ``start`` (inclusive) to ``end`` (exclusive)."""
        filtered_df = self.rows.where(
            f"int({self.stage}) between {start} and {end - 1}"
        )
        moments = {
            stage: stats
            for stage, stats in self.moments.items()
            if start <= stage < end
        }
        return Examples(
            filtered_df, self.keys, self.features, self.label, self.stage, moments
        )

    def before(self, cutoff: int) -> Moments | None:
        """Return the combined moments of all stages before ``cutoff``, or None if there are none."""
        return total(stats for stage, stats in self.moments.items() if stage < cutoff)

    def label_mean(self, before: int) -> float:
        """Return the mean training label, or 0 if there are no training rows.

        The mean is rounded to single precision to mask differences caused by summation order.
        """
        moments = self.before(before)
        return (
            float(np.float32(moments.select([self.label]).mean[0])) if moments else 0.0
        )

    @contextmanager
    def in_shards(self, rows_per_shard: int) -> Iterator[ShardedExamples]:
        """Shuffle and cache the rows in shards of exactly ``rows_per_shard``; the last may have fewer.

        A hash of the keys determines each row's shard and position, so a lost partition is
        recomputed identically and results do not depend on the cluster.
        """
        spark = self.rows.sparkSession
        n_shards = max(1, math.ceil(self.n_rows / rows_per_shard))
        shards_per_task = max(
            1,
            min(
                math.ceil(n_shards / SMALL_SHARD_COUNT), ROWS_PER_TASK // rows_per_shard
            ),
        )
        rows_per_task = shards_per_task * rows_per_shard
        n_tasks = math.ceil(n_shards / shards_per_task)
        ship_package(spark)
        with short_lived_tables(spark):
            vector = as_vector(self.rows, [self.label, *self.features], "float").alias(
                "_values"
            )
            blocks_df = (
                shuffle_into_shards(
                    self.rows.select(*self.keys, vector),
                    self.keys,
                    rows_per_task,
                    n_tasks,
                )
                .select("_values")
                .mapInArrow(_pack_examples, "block binary")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            try:
                yield ShardedExamples(blocks_df, n_tasks, shards_per_task)
            finally:
                blocks_df.unpersist()


class Model(Protocol):
    """A fitted model, as returned by ``Learner.fit``."""

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the model's predictions from ``features`` as the column ``output_col``."""


class Learner(Protocol):
    """An estimator for walk-forward training. Its ``repr`` should include its hyperparameters."""

    def fit(self, examples: Examples, before: int) -> Model:
        """Train on the examples from stages earlier than ``before``. At least one must exist."""


def unpack_examples(batches: Iterator[pa.RecordBatch]) -> Block | None:
    """Deserialize and concatenate a partition's blocks. Return None if the partition is empty."""
    blocks = [
        pickle.loads(value.as_buffer()) for batch in batches for value in batch["block"]
    ]
    return Block(*map(np.concatenate, zip(*blocks))) if blocks else None


def _pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = as_matrix(batch["_values"])
        yield pa.record_batch(
            {"block": [pickle.dumps(Block(matrix[:, 1:], matrix[:, 0]))]}
        )
