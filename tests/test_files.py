"""Tests for CSV inputs, forecast files, publishing and the CLI."""

import logging
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast import cli, schema
from shelfcast.operators.lookups import create_local_df
from shelfcast.plans import hierarchical, hierarchical_sql
from shelfcast.sources import forecast_files
from shelfcast.sources.csv_tables import read_csv_table, write_csv_table
from shelfcast.sources.folders import list_expired_outputs, published, write_bytes
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.scratch import (
    get_checkpoint_folder,
    materialize,
    make_scratch_path,
    set_local_folder,
    short_lived_tables,
)
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    get_test_data_dir,
    collect_sorted_rows,
    run_sql,
)

SALES_CSV = """item_cnt_day,till,item_id,date,shop_id,item_price,date_block_num
1.0,"a, b",20,02.01.2013,3,NaN,0
-2,c,21,31.02.2013,3,9.5,1
"""


def test_resolves_columns_by_name_and_assigns_row_ids_by_position(spark, tmp_path):
    (tmp_path / "sales_train.csv").write_text("\ufeff" + SALES_CSV, newline="\r\n")
    inputs = InputTables(spark, str(tmp_path))
    assert inputs.sales.dtypes == list(schema.SALES.columns.items())
    assert collect_sorted_rows(inputs.sales) == [
        (0, "02.01.2013", 0, 3, 20, None, 1, None),
        (1, "31.02.2013", 1, 3, 21, 9.5, -2, None),
    ]
    assert inputs.flags.isEmpty()
    with pytest.raises(FileNotFoundError, match="forecast_targets"):
        inputs.read(schema.TARGETS)


def test_row_ids_are_consecutive_across_files_and_splits(
    spark, tmp_path, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr("shelfcast.sources.positions.SPLITS_PER_RUN", 3)
    (tmp_path / "daily_sales.csv").mkdir()
    for part in range(2):
        lines = (
            f"1,c,{item},1.1.2013,3,9.5,0\n"
            for item in range(100 * part, 100 * part + 100)
        )
        content = SALES_CSV.splitlines(keepends=True)[0] + "".join(lines)
        (tmp_path / "daily_sales.csv" / f"{part}.csv").write_text(content)
    sales_df = InputTables(spark, str(tmp_path)).sales
    assert collect_sorted_rows(sales_df, "row_id", "item_id") == [
        (n, n) for n in range(200)
    ]


def test_validates_parquet_schema_and_widens_types(spark, tmp_path):
    columns = {"item_id": pa.array([3], pa.int16()), "ID": [1], "shop_id": [2]}
    for name in ("forecast_targets", "item_catalog"):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    inputs = InputTables(spark, str(tmp_path))
    assert inputs.targets.dtypes == list(schema.TARGETS.columns.items())
    assert collect_sorted_rows(inputs.targets) == [(1, 2, 3)]
    with pytest.raises(ValueError, match="lacks the column item_name"):
        inputs.read(schema.ITEMS)


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["ID,shop_id\n1,2\n"], "lacks the column item_id"),
        (["ID,shop_id,item_id\n1,two,3\n"], "FAILED_READ_FILE"),
        (
            ["ID,shop_id,item_id\n1,2,3\n", "ID,item_id,shop_id\n2,3,2\n"],
            "FAILED_READ_FILE",
        ),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, files, complaint):
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv_table(spark, str(tmp_path), schema.TARGETS).collect()


@given(
    st.lists(
        st.text(st.sampled_from('"\\,#\n\r\t \0\x85\ufeff\u2028a🎁')), min_size=200
    )
)
def test_csv_round_trip_preserves_special_characters(spark, names):
    path = make_scratch_path(spark, "shops")
    write_csv_table(create_local_df(spark, enumerate(names), schema.SHOPS.ddl), path)
    loaded_rows = collect_sorted_rows(read_csv_table(spark, path, schema.SHOPS))
    assert loaded_rows == [(shop, name or None) for shop, name in enumerate(names)]


def test_job_runs_end_to_end_on_csv_and_overwrites_output(spark, tmp_path, caplog):
    data_dir = get_test_data_dir("sf0.001")
    output_dir = tmp_path / "out"
    sales_pdf = run_sql(
        "select * exclude (row_id, loaded_at) from daily_sales", data_dir
    ).to_pandas()
    sales_pdf.rename(columns={"sale_date": "date"}).to_csv(
        tmp_path / "daily_sales.csv", index=False
    )
    targets_pdf = run_sql(
        'select item_id, id "ID", shop_id from forecast_targets', data_dir
    ).to_pandas()
    targets_pdf.to_csv(tmp_path / "test.csv", index=False)
    (output_dir / "top_down").mkdir(parents=True)
    (output_dir / "top_down" / "stale.csv").write_text("ID,item_cnt_month\n-1,1\n")
    (output_dir / "notes.txt").write_text("keep")

    with caplog.at_level(logging.WARNING):
        forecast_df = hierarchical.forecast_top_down(
            spark, str(tmp_path), str(output_dir)
        )

    assert_same_rows(
        forecast_df.toArrow(), run_sql(hierarchical_sql.TOP_DOWN_FORECAST, data_dir)
    )
    assert {lines[0] for lines in read_csv_lines(output_dir / "top_down")} == {
        "ID,item_cnt_month"
    }
    assert (output_dir / "notes.txt").read_text() == "keep"
    assert "have an invalid date" in caplog.text
    assert len(read_csv_lines(output_dir / "invalid_dates")[0]) > 1


def test_writes_all_partitions_to_single_file_sorted_by_id(
    spark, as_if_large, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    forecast_df = spark.range(500).selectExpr("id * 7 % 500 - 9 as id")
    path = tmp_path / "forecast.csv"
    for df in (forecast_df.limit(3), forecast_df):
        forecast_files.write_forecast_file(
            df.selectExpr("id", "id / 3 as item_cnt_month"), str(path)
        )
    assert path.read_text().splitlines()[:2] == ["ID,item_cnt_month", "-9,-3.0"]
    lines_df = forecast_files.read_forecast_lines(spark, str(path))
    assert collect_sorted_rows(lines_df) == [
        (id_, id_ + 11, id_ / 3) for id_ in range(-9, 491)
    ]


def test_failed_write_keeps_previous_output_and_removes_staging_file(spark, tmp_path):
    path = tmp_path / "result"
    path.write_text("earlier")
    with pytest.raises(ConnectionError), published(spark, str(path)) as staging_path:
        write_bytes(spark, staging_path, b"half")
        raise ConnectionError("a failure made up for the test")
    assert list(tmp_path.iterdir()) == [path] and path.read_text() == "earlier"


def test_retention_expires_all_but_latest_replaced_output(spark, tmp_path):
    for run in range(4):
        for name in ("top-down", "top"):
            with published(spark, str(tmp_path / name)) as staging_path:
                write_bytes(spark, staging_path, f"{name} {run}".encode())
    expired = [
        Path(path).read_text()
        for path in list_expired_outputs(spark, str(tmp_path), keep=1)
    ]
    assert expired == ["top 0", "top 1", "top-down 0", "top-down 1"]


def test_publish_recovers_from_failure_and_preserves_other_versions(
    spark, tmp_path, monkeypatch
):
    forecasts_df = create_local_df(
        spark, [(1, -2, 3), (2, 30, 4), (3, 5, 5)], "id long, a double, b double"
    )
    template_df = create_local_df(
        spark, [(2, 0.5), (1, 0.5), (9, 0.5)], schema.TEMPLATE.ddl
    )
    original_write = forecast_files.write_forecast

    def publish(version):
        return forecast_files.publish_version(
            forecasts_df, ["a", "b"], template_df, str(tmp_path), version
        )

    def fail_on_method_b(df, path, method):
        original_write(
            df if method == "a" else df.selectExpr("id", "1 / (id - 9) as b"),
            path,
            method,
        )

    publish(5)
    previous_files = sorted((tmp_path / "version=5").rglob("*"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ):
        patch.setattr(forecast_files, "write_forecast", fail_on_method_b)
        publish(6)
    assert [path.name for path in (tmp_path / "version=6").iterdir()] == ["a"]

    assert collect_sorted_rows(publish(6), "method", "id", "item_cnt_month") == [
        *(("a", 1, 0), ("a", 2, 20), ("a", 9, 0)),
        *(("b", 1, 3), ("b", 2, 4), ("b", 9, 0)),
    ]
    unmatched = {
        line
        for file in read_csv_lines(tmp_path / "version=6/unmatched_ids")
        for line in file
    }
    assert unmatched == {"ID,problem", "3,not_in_template", "9,not_a_target"}
    assert (
        read_csv_lines(tmp_path / "version=6/summary")[0][1] == f"1,1,{20 / 3},{7 / 3}"
    )
    assert sorted((tmp_path / "version=5").rglob("*")) == previous_files


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with short_lived_tables(spark):
        inner_df = materialize(outer_df, "inner")
        files = [Path(urlparse(url).path) for url in inner_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert materialize(outer_df, "later").count() == 3


def test_checkpoint_dir_is_required_on_cluster(monkeypatch):
    def make_fake_session(conf, master="yarn"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    local_session = make_fake_session(
        {"spark.sql.warehouse.dir": "/tables"}, "local[2]"
    )
    monkeypatch.setattr("shelfcast.sources.scratch._local_folder", None)
    assert get_checkpoint_folder(local_session) == "/tables"
    set_local_folder("/local")
    assert get_checkpoint_folder(local_session) == "/local"
    assert (
        get_checkpoint_folder(make_fake_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session({}))


def test_cli_passes_options_and_writes_report(spark, odd_dir, tmp_path):
    argv = [
        "item_horizon_forecast",
        odd_dir,
        str(tmp_path),
        "--horizon",
        "2",
        "--months",
        "20",
    ]
    cli.run_job(spark, cli.build_parser().parse_args(argv))
    report_df = spark.read.parquet(str(tmp_path / "item_horizon_forecast.parquet"))
    assert set(collect_sorted_rows(report_df, "date_block_num")) == {(20,), (21,)}


def test_readme_and_cli_help_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if f"`{name}`" not in readme or name not in usage
    ] == []
