"""Column means and co-moments: the sufficient statistics for feature scaling and least squares."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.tasks import (
    as_matrix,
    as_vector,
    reduce_and_filter,
    reduce_partitions,
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and centered cross-products of named columns.

    Moments of disjoint sets of rows can be merged with ``+`` (Chan, Golub and LeVeque, 1979).
    Centering avoids precision loss on large IDs and gives constant columns exactly zero variance.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[str], matrix: np.ndarray) -> "Moments":
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        centered = shifted - offset
        return cls(
            tuple(columns), len(matrix), matrix[0] + offset, centered.T @ centered
        )

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.columns, n, self.mean + delta * (other.n / n), scatter)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviation of each column."""
        return np.sqrt(np.diag(self.covariance))

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(column) for column in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        pair = self.select([col1, col2])
        std_product = pair.deviation.prod()
        return float(pair.covariance[0, 1] / std_product) if std_product else None


def total(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments into one result. Return None if the input is empty."""
    partials = list(partials)
    return reduce(Moments.__add__, partials) if partials else None


def compute_grouped_moments(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute moments of a materialized table by a low-cardinality column, such as the period."""
    vectors_df = _assemble_vectors(df, group_col, columns)
    aggregate_fn = partial(map, partial(_compute_batch_moments, columns))
    moments = reduce_partitions(
        vectors_df, aggregate_fn, _merge_moments, vectors_df.rdd.getNumPartitions()
    )
    return dict(sorted((moments or {}).items()))


def compute_moments_and_keep_group(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    group_to_keep: int | None,
    keys: Sequence[str],
) -> tuple[dict[int, Moments], DataFrame]:
    """Compute moments by group and return them with the rows of ``group_to_keep``.

    Unlike ``compute_grouped_moments``, this takes an unmaterialized DataFrame and evaluates it in a
    single pass. The returned rows have the group column, the ``keys`` unchanged and the remaining
    ``columns`` as doubles.
    """
    vectors_df = _assemble_vectors(df, group_col, columns, keys)
    predicate = F.col("_group").eqNullSafe(group_to_keep)
    moments, group_df = reduce_and_filter(
        vectors_df, partial(_compute_batch_moments, columns), _merge_moments, predicate
    )
    value_exprs = (
        f"_values[{i}] as {name}" for i, name in enumerate(columns) if name not in keys
    )
    group_df = group_df.selectExpr(f"_group as {group_col}", *keys, *value_exprs)
    return dict(sorted((moments or {}).items())), group_df


def _assemble_vectors(
    df: DataFrame, group_col: str, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    vector = as_vector(df, columns, "double")
    return df.select(
        F.expr(f"int({group_col}) as _group"), vector.alias("_values"), *keys
    )


def _compute_batch_moments(
    columns: Sequence[str], batch: pa.RecordBatch
) -> dict[int, Moments]:
    groups = batch["_group"].to_numpy()
    matrix = as_matrix(batch["_values"])
    return {int(g): Moments.of(columns, matrix[groups == g]) for g in np.unique(groups)}


def _merge_moments(
    left: dict[int, Moments], right: dict[int, Moments]
) -> dict[int, Moments]:
    return left | {
        g: left[g] + stats if g in left else stats for g, stats in right.items()
    }
