"""Exactly-once tests for the store, batch loads and streaming jobs under retries and failures."""

import os
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import schema
from shelfcast.operators import incremental
from shelfcast.operators.grid import Grid
from shelfcast.operators.lags import with_lags
from shelfcast.operators.lookups import create_local_df
from shelfcast.plans import arrivals, features_sql, hierarchical_sql
from shelfcast.schema import CELL_KEYS, LABEL
from shelfcast.sources.store import Commit, Store
from tests.odd_tables import make_edge_case_sales
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_sale,
    create_sales_df,
    make_sales_rows,
    create_targets_df,
    write_table,
)

HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"


def fail_after_writing(patch, table):
    original_write = Commit.write

    def write_and_fail(commit, name, df, **options):
        result = original_write(commit, name, df, **options)
        if name == table:
            raise ConnectionError("a failure made up for the test")
        return result

    patch.setattr(Commit, "write", write_and_fail)


def uncommit_last_batch(store_dir):
    """Delete the last checkpoint commit to simulate a crash right after the store commit."""
    commits_dir = store_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes sales to the landing directory and runs a streaming job."""

    def write_and_run(job, sales):
        landing_dir = tmp_path / "daily_sales.parquet"
        if sales:
            batch_dir = landing_dir / str(len(list(landing_dir.glob("*"))))
            batch_dir.mkdir(parents=True)
            write_table(batch_dir, schema.SALES, make_sales_rows(sales))
        return job(spark, str(tmp_path), str(tmp_path / "store"))

    return write_and_run


def test_compaction_preserves_table_contents_and_commit_names(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def commit_rows(name, rows):
        with store.commit(name) as commit:
            for table in ("keyed", "appended"):
                commit.write(
                    table, create_local_df(spark, rows, "key int, value string")
                )

    commit_rows("first/one", [(1, "a"), (2, "b")])
    commit_rows("second_one", [(2, None)])
    store.compact({"keyed": ["key"]})
    commit_rows("@snapshot", [(3, "c")])
    assert len(store.commits_to_read) == 2
    assert collect_sorted_rows(store.latest("keyed", ["key"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert collect_sorted_rows(store.rows("appended")) == [
        (1, "a"),
        (2, None),
        (2, "b"),
        (3, "c"),
    ]
    assert store.has("first/one") and store.has("second_one") and not store.has("one")
    with pytest.raises(FileExistsError):
        commit_rows("first/one", [])


def test_concurrent_write_conflict_fails_slower_writer(spark, tmp_path):
    slow_store = Store(spark, str(tmp_path))
    fast_store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow_store.commit("slow") as slow_commit:
        slow_commit.write("numbers", spark.range(5))
        with fast_store.commit("fast") as fast_commit:
            fast_commit.write("numbers", spark.range(1))
    assert collect_sorted_rows(slow_store.rows("numbers")) == [(0,)]
    assert slow_store.has("fast") and not slow_store.has("slow")
    assert [path.name for path in tmp_path.iterdir()] == ["00000000"]


def test_compacts_small_commits_without_rewriting_large_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.store.MAX_LIVE_COMMITS", 4)
    store = Store(spark, str(tmp_path))
    for index, n_rows in enumerate([100_000, *[1] * 7]):
        with store.commit(f"delivery {index}") as commit:
            commit.write("appended", spark.range(n_rows, numPartitions=1))
        store.tidy({})
        assert len(store.commits_to_read) < 4
    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.commits_to_read[0].name == "delivery 0"
    assert reopened_store.rows("appended").count() == 100_007
    assert all(reopened_store.has(f"delivery {index}") for index in range(8))


@pytest.mark.parametrize(
    ("table", "periods"), [("monthly_units", {33}), ("cells", {21, 29, 30, 31, 32, 33})]
)
def test_incremental_load_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, table, periods
):
    store = Store(spark, str(tmp_path))
    targets_df = create_targets_df(spark, [(1, 1)])
    scanned_partitions = set()
    original_log = Store._log

    def ingest_batch(name, sales):
        if table == "cells":
            incremental.refresh_lags(
                store, create_sales_df(spark, sales), targets_df, name
            )
        else:
            incremental.merge_monthly_units(store, create_sales_df(spark, sales), name)

    def spy_on_log(*args):
        log_df = original_log(*args)
        scanned_partitions.update(
            re.findall(rf"/{table}/part=(\d+)-(\d+)/", " ".join(log_df.inputFiles()))
        )
        return log_df

    ingest_batch(
        "history",
        [
            make_sale(period, 1, item_id)
            for period in range(34)
            for item_id in range(12)
        ],
    )
    monkeypatch.setattr(Store, "_log", spy_on_log)
    ingest_batch("latest", [make_sale(33, 1, 7, 4)])
    assert {int(period) for period, _ in scanned_partitions} == periods
    assert len({bucket for _, bucket in scanned_partitions}) == 1
    assert collect_sorted_rows(store.latest(table, CELL_KEYS).where("units > 1")) == [
        (33, 1, 7, 5)
    ]


def test_empty_file_is_recorded_in_ledger(spark, tmp_path, configure):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    (tmp_path / "in").mkdir()
    for name in ("a 1.csv", "b.csv", "c.csv"):
        (tmp_path / "in" / name).touch()
        ledger_df = arrivals.load_delivered_files(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )
    empty_stats = (0, 0, 0, 0, 0, 0, None, None)
    assert collect_sorted_rows(ledger_df) == [
        ("a 1.csv", *empty_stats),
        ("b.csv", *empty_stats),
        ("c.csv", *empty_stats),
    ]


def test_files_are_loaded_exactly_once_regardless_of_age(
    spark, tmp_path, configure, monkeypatch
):
    job = arrivals.load_delivered_files
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    landing_dir = tmp_path / "in box"
    store = Store(spark, str(tmp_path / "store"))
    (landing_dir / "late").mkdir(parents=True)
    (landing_dir / "a+ü 1.csv").write_text(
        f"{HEADER}\n" + "2.1.2013,0,1,2,3,1\n" * 200 + HEADER
    )
    job(spark, str(landing_dir), store.folder)
    (landing_dir / "late" / "b.csv").write_text(
        f"note,{HEADER}\nx,4.1.2013,0,1,2,3,5\nshort\n"
    )
    os.utime(landing_dir / "late" / "b.csv", (1, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch, "quarantine")
        job(spark, str(landing_dir), store.folder)
    assert store.rows("sales").count() == 200

    job(spark, str(landing_dir), store.folder)
    assert collect_sorted_rows(job(spark, str(landing_dir), store.folder)) == [
        ("a+ü 1.csv", 200, 0, 0, 1, 0, 200, date(2013, 1, 2), date(2013, 1, 2)),
        ("late/b.csv", 1, 0, 1, 0, 0, 5, date(2013, 1, 4), date(2013, 1, 4)),
    ]
    assert store.rows("sales").count() == 201
    assert collect_sorted_rows(store.rows("quarantine")) == [
        ("a+ü 1.csv", HEADER, "bad_date"),
        ("late/b.csv", "short", "bad_width"),
    ]


def test_infers_schema_from_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,none\n1,1,\n-2,2.5,NaN\ntoo,few\n")
    assert collect_sorted_rows(
        arrivals.inspect_delivered_files(spark, str(tmp_path))
    ) == [
        ("a.csv", 0, "n", "bigint", 2, 0),
        ("a.csv", 1, "x", "double", 2, 0),
        ("a.csv", 2, "none", "string", 0, 2),
    ]


def test_merge_delivery_is_idempotent(spark, tmp_path, monkeypatch):
    def merge_batch(name, sales):
        write_table(tmp_path, schema.SALES, make_sales_rows(sales))
        return arrivals.merge_delivery(
            spark, str(tmp_path), str(tmp_path / "store"), name
        )

    late_sales = [
        make_sale(0, 1, 1, 3),
        make_sale(0, 1, 2, None),
        make_sale(5, 1, 1, 4),
    ]
    merge_batch(
        "early", [make_sale(0, 1, 1, 2), make_sale(0, 1, 2), make_sale(1, 1, 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_writing(patch, "monthly_units")
        merge_batch("late", late_sales)
    merge_batch("late", late_sales)
    assert collect_sorted_rows(merge_batch("late", late_sales)) == [
        (0, 1, 1, 2, 5, "updated"),
        (0, 1, 2, 1, 1, "updated"),
        (1, 1, 1, 1, 1, "kept"),
        (5, 1, 1, None, 4, "inserted"),
    ]


def test_incremental_lag_refresh_matches_full_rebuild(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    targets_df = create_targets_df(spark, [(1, 1), (2, 1)])
    batches = {
        "history": [
            make_sale(0, 1, 1, 0.5),
            make_sale(0, 1, 2),
            make_sale(12, 1, 1),
            make_sale(12, 2, 3),
            make_sale(6, 2, 4),
        ],
        "late count and late shop": [make_sale(0, 1, 1, 0.5), make_sale(0, 2, 3, 7)],
    }
    for name in (*batches, "history"):
        incremental.refresh_lags(
            store, create_sales_df(spark, batches[name]), targets_df, name
        )

    all_sales_df = create_sales_df(
        spark, [row for rows in batches.values() for row in rows]
    )
    rebuilt_df = with_lags(Grid.from_sales(all_sales_df).rows, [LABEL])
    assert collect_sorted_rows(store.latest("lags", CELL_KEYS)) == collect_sorted_rows(
        rebuilt_df
    )
    changes_df = store.last_changes("lags", CELL_KEYS)
    updated_keys = collect_sorted_rows(
        changes_df.where("outcome = 'updated'"), *CELL_KEYS
    )
    assert updated_keys == [(0, 1, 1), (12, 1, 1), (12, 2, 3)]
    assert changes_df.where("outcome = 'inserted'").count() == 4


def test_running_totals_recover_from_failures_before_and_after_commit(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.store.MAX_LIVE_COMMITS", 2)
    job = arrivals.track_monthly_labels
    deliver(job, [make_sale(9, 1, 1, 25), make_sale(9, 1, 2, 5)])
    uncommit_last_batch(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch, "cells")
        deliver(
            job,
            [make_sale(9, 1, 1, -3), make_sale(9, 1, 2, -3), make_sale(0, 1, 1, None)],
        )
    assert collect_sorted_rows(deliver(job, [])) == [
        (0, 1, 1, 1, 0, 0),
        (9, 1, 1, 2, 22, 20),
        (9, 1, 2, 2, 2, 5),
    ]
    assert [
        commit.name for commit in Store(spark, str(tmp_path / "store")).commits_to_read
    ] == [None]


def test_deduplicates_across_restarts(deliver, tmp_path):
    sale = make_sale(0, 1, 1, None, sale_date=None)
    other_sale = make_sale(0, 1, 1, 2, sale_date=None)
    deliver(arrivals.deduplicate_arrivals, [sale] * 3)
    uncommit_last_batch(tmp_path / "store")
    deduped_df = deliver(arrivals.deduplicate_arrivals, [sale, other_sale, other_sale])
    assert collect_sorted_rows(deduped_df, "item_cnt_day") == [(None,), (2,)]


def test_validation_routes_each_row_exactly_once(spark, deliver, tmp_path):
    deliver(
        arrivals.validate_arrivals,
        [make_sale(0, 1, 1, -1), make_sale(0, 1, 2, None, sale_date="")],
    )
    uncommit_last_batch(tmp_path / "store")
    late_sales = [
        make_sale(0, 1, 3, None, sale_date="1.2.2013"),
        make_sale(0, 1, 4, None),
    ]
    quarantined_rows = collect_sorted_rows(
        deliver(arrivals.validate_arrivals, late_sales), "item_id", "status"
    )
    assert quarantined_rows == [(2, "bad_date"), (3, "wrong_period"), (4, "no_count")]
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).rows("clean"), "item_id"
    ) == [(1,)]


def test_rows_loaded_after_seven_days_count_as_late(deliver):
    on_time = make_sale(0, 1, 1, 2)
    delayed_7_days, delayed_8_days = (
        on_time | {"loaded_at": on_time["loaded_at"].replace(day=d)} for d in (22, 23)
    )
    totals_df = deliver(
        arrivals.track_shop_days,
        [on_time, delayed_7_days, delayed_8_days, make_sale(0, 1, 1, sale_date="")],
    )
    assert collect_sorted_rows(totals_df) == [(1, date(2013, 1, 15), 2, 1, 4, 2)]


def deliver_in_reverse_order(deliver, job, tmp_path, odd_dir):
    pq.write_table(
        run_sql("from forecast_targets", odd_dir), tmp_path / "forecast_targets.parquet"
    )
    deliver(job, make_edge_case_sales()[900:])
    return deliver(job, make_edge_case_sales()[:900])


def test_streaming_forecasts_match_batch(deliver, tmp_path, odd_dir):
    forecasts_df = deliver_in_reverse_order(
        deliver, arrivals.track_pair_forecasts, tmp_path, odd_dir
    )
    expected = run_sql(hierarchical_sql.BOTTOM_UP_FORECAST, odd_dir)
    assert_same_rows(forecasts_df.drop("n_rows").toArrow(), expected)
    pair_counts = Counter(
        (row["shop_id"], row["item_id"]) for row in make_edge_case_sales()
    )
    targets = run_sql("from forecast_targets", odd_dir).to_pylist()
    assert dict(collect_sorted_rows(forecasts_df, "id", "n_rows")) == {
        target["id"]: pair_counts[target["shop_id"], target["item_id"]]
        for target in targets
    }


def test_streaming_encodings_match_batch(deliver, tmp_path, odd_dir):
    encodings_df = deliver_in_reverse_order(
        deliver, arrivals.track_item_encodings, tmp_path, odd_dir
    )
    batch_sql = (
        f"select distinct item_id, item_enc from ({features_sql.SMOOTHED_ENCODINGS})"
    )
    assert_same_rows(
        encodings_df.select("item_id", "item_enc").toArrow(),
        run_sql(batch_sql, odd_dir),
    )
