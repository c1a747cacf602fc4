"""Test that jobs return complete results when the sales history is empty, tiny or truncated."""

import pytest

from shelfcast import schema
from shelfcast.plans import features
from shelfcast.schema import CELL_KEYS, PERIOD
from shelfcast.timeline import Timeline
from tests.odd_tables import make_edge_case_sales, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    make_sales_rows,
    write_table,
)


@pytest.fixture
def with_sales(tmp_path):
    """Return a function that writes the edge-case tables with custom sales and returns their directory."""

    def write_inputs(sales):
        write_edge_case_tables(tmp_path)
        write_table(tmp_path, schema.SALES, make_sales_rows(sales))
        return str(tmp_path)

    return write_inputs


def test_feature_table_ignores_sales_after_cutoff(spark, odd_dir, with_sales):
    timeline = Timeline(months=26)
    truncated_dir = with_sales(
        row for row in make_edge_case_sales() if row[PERIOD] < 26
    )
    actual_df = features.feature_table(spark, odd_dir, timeline=timeline)
    expected_df = features.feature_table(spark, truncated_dir, timeline=timeline)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert collect_sorted_rows(actual_df, *CELL_KEYS)[-1][0] == 26
