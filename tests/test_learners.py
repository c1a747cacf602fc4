"""Test ridge, boosted trees and neural networks against single-process reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfcast.models.examples import Examples
from shelfcast.models.moments import Moments, total
from shelfcast.sources.scratch import materialize

FEATURES = ["a", "b", "c", "constant"]
_rng = np.random.default_rng(0)
X = np.column_stack(
    [_rng.normal(size=(3000, 2)).round(1), _rng.poisson(0.3, 3000), np.ones(3000)]
)
Y = (2 + X[:, 0] + 2 * (X[:, 1] > 0) * X[:, 2] + _rng.normal(0, 0.3, 3000)).astype(
    np.float32
)
STAGE = np.arange(3000) % 4
TRAIN_MASK = STAGE < 3


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic examples with a known signal, split into four stages."""
    columns = {
        "id": np.arange(3000),
        "stage": STAGE,
        "y": Y,
        **dict(zip(FEATURES, X.T)),
    }
    df = materialize(spark.createDataFrame(pa.table(columns)), "planted")
    return Examples.tabular(df, ["id"], FEATURES, "y", "stage")


def collect_predictions(model, examples):
    return (
        model.score(examples.rows, FEATURES, "p")
        .toArrow()
        .sort_by("id")["p"]
        .to_numpy()
    )


def test_merging_moments_is_numerically_stable_with_large_offsets():
    matrix = np.column_stack([2.0**50 + np.arange(100), np.full(100, 0.1)])
    moments = total(
        Moments.of(["id", "constant"], chunk) for chunk in np.split(matrix, [1, 30])
    )
    assert moments.deviation.tolist() == [pytest.approx(np.arange(100).std()), 0]
    assert moments.correlation("id", "constant") is None
