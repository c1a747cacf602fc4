import csv
import io
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions import csv_lines, dates, units
from shelfcast.functions.literals import sql_double, sql_doubles
from shelfcast.operators.lookups import create_local_df
from shelfcast.timeline import Timeline
from tests.odd_tables import EDGE_CASE_DATES
from tests.support import make_sale, create_sales_df


def evaluate(spark, column_fn, values, sql_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def day_by_hand(text):
    match = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


@given(
    st.lists(
        st.from_regex(r" ?[0-3]?[0-9][./][01]?[0-9]\.[0-9]{3,4}\n?", fullmatch=True)
    )
)
def test_parse_day_accepts_only_valid_dates(spark, date_strings):
    date_strings = EDGE_CASE_DATES + date_strings
    assert evaluate(spark, dates.parse_day, date_strings) == list(
        map(day_by_hand, date_strings)
    )


def test_periods_are_relative_to_timeline_origin(spark):
    timeline = Timeline(date(2020, 11, 1))
    days = [date(2020, 10, 31), date(2020, 11, 30), date(2021, 1, 1)]
    assert evaluate(
        spark, lambda day: dates.date_to_period(day, timeline), days, "date"
    ) == [-1, 0, 2]
    assert (
        evaluate(spark, lambda period: dates.period_start(period, timeline), [2], "int")
        == days[2:]
    )


def test_timeline_must_start_on_first_day_of_month():
    with pytest.raises(ValueError, match="first day"):
        Timeline(date(2020, 11, 2))


def test_shift_years_maps_leap_day_to_february_28(spark):
    assert evaluate(spark, dates.shift_years, [date(2012, 2, 29)], "date") == [
        date(2013, 2, 28)
    ]


def test_clip_and_floor_preserve_nulls(spark):
    assert evaluate(spark, units.clip, [-1, 7, 25, None], "double") == [0, 7, 20, None]
    assert evaluate(spark, units.floor_at_zero, [-1, 25, None], "double") == [
        0,
        25,
        None,
    ]


@pytest.mark.parametrize(
    ("counts", "net", "label"),
    [
        ([25, -3], 22, 20),
        ([5, -3], 2, 5),
        ([15, 15], 30, 20),
        ([1.5, 1], 2.5, 2),
        ([None], 0, 0),
    ],
)
def test_training_label_clips_daily_counts_then_monthly_total(
    spark, counts, net, label
):
    sales_df = create_sales_df(spark, [make_sale(0, 1, 1, count) for count in counts])
    totals_df = sales_df.agg(
        units.total_units(), units.training_label(units.clipped_units())
    )
    assert tuple(totals_df.first()) == (net, label)


@given(st.lists(st.lists(st.text('a,"\\ é'), min_size=2), min_size=20), st.booleans())
def test_split_fields_round_trips_csv_records(spark, records, quote_all):
    text = io.StringIO()
    csv.writer(
        text, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert (
        evaluate(spark, csv_lines.split_fields, text.getvalue().splitlines()) == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed_lines = ['"a,b', 'a",b', '"a"b,c', ' "a",b', '"a""']
    assert evaluate(spark, csv_lines.split_fields, malformed_lines) == [None] * len(
        malformed_lines
    )


@given(st.lists(st.floats(allow_nan=False), min_size=1))
def test_double_literals_preserve_full_precision(spark, values):
    row = spark.sql(
        f"select {sql_doubles(values)} as a, {sql_double(values[0])} as b"
    ).first()
    assert tuple(row) == (values, values[0])
