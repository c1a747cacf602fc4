"""Test helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.operators.lookups import create_local_df

TABLES = (
    schema.SALES,
    schema.FLAGS,
    schema.ITEMS,
    schema.CATEGORIES,
    schema.SHOPS,
    schema.TARGETS,
    schema.TEMPLATE,
    schema.FILE_LINES,
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_test_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_sale(
    period: int, shop_id: int, item_id: int, count: float | None = 1.0, **overrides
) -> dict:
    """Build a valid sales record dated the 15th of its period, applying column ``overrides``."""
    year, month = 2013 + period // 12, period % 12 + 1
    return {
        "sale_date": f"15.{month:02d}.{year}",
        "date_block_num": period,
        "shop_id": shop_id,
        "item_id": item_id,
        "item_price": 100.0,
        "item_cnt_day": count,
        "loaded_at": datetime(year, month, 16, 3),
    } | overrides


def make_sales_rows(sales: Iterable[dict]) -> list[tuple]:
    """Convert ``make_sale`` records to tuples in schema order; ``row_id`` defaults to the index."""
    records = ({"row_id": index} | row for index, row in enumerate(sales))
    return [tuple(row[column] for column in schema.SALES.columns) for row in records]


def create_sales_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, make_sales_rows(sales), schema.SALES.ddl)


def create_targets_df(
    spark: SparkSession, pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Create forecast targets for (shop, item) pairs, with sequential IDs starting at 0."""
    return create_local_df(
        spark, [(id_, *pair) for id_, pair in enumerate(pairs)], schema.TARGETS.ddl
    )


def write_table(
    data_dir: Path, table: schema.TableSpec, rows: Iterable[Sequence]
) -> None:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), data_dir / f"{table.name}.parquet"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.sql(
                f"create view {table.name} as from '{data_dir}/{table.name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        while pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        left, right = (
            array.drop_null().to_numpy(zero_copy_only=False) for array in (left, right)
        )
        if left.dtype.kind == "f":
            np.testing.assert_allclose(
                left, right, 1e-12, tolerance, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def build_seasonal_design_matrix(periods: Sequence[int]) -> np.ndarray:
    """Build a design matrix with a linear trend and twelve month-of-year indicators."""
    periods = np.asarray(periods)
    return np.column_stack([periods, np.eye(12)[periods % 12]])


def fit_reference_ridge(x, y, penalty: float) -> tuple[np.ndarray, float]:
    """Fit ridge regression via augmented least squares and return (weights, intercept)."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    x_augmented = np.vstack(
        [x - x.mean(axis=0), np.sqrt(penalty * len(y)) * np.eye(x.shape[1])]
    )
    weights = np.linalg.lstsq(
        x_augmented, np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def mse(predicted, actual) -> float:
    return float(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def read_csv_lines(directory: Path) -> list[list[str]]:
    """Return the lines of each CSV file in a directory."""
    return [path.read_text().splitlines() for path in sorted(directory.glob("*.csv"))]
