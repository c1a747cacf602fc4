"""Tests for the tables a job writes to its output directory."""

import pyarrow.parquet as pq

from shelfcast.plans.job import Job
from tests.support import collect_sorted_rows


def test_stored_table_uses_zstd_compression(spark, odd_dir, tmp_path):
    df = spark.range(0, 100, numPartitions=1).selectExpr("id", "id / 7 as value")
    assert collect_sorted_rows(
        Job(spark, odd_dir, str(tmp_path)).store("table", df)
    ) == collect_sorted_rows(df)
    (part_file,) = (tmp_path / "table.parquet").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(1).compression == "ZSTD"
