"""Data quality checks and profiling for the input tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    format_year_month,
    parse_day,
    date_to_period,
    shift_years,
)
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.skew import join_to_targets
from shelfcast.schema import CELL_KEYS, PAIR_KEYS, PERIOD, SALES_RECORD_KEYS
from shelfcast.sources.scratch import materialize
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}

_SALES_CHECKS = {
    "invalid_date": "sale_period is null",
    "date_outside_period": "sale_period != date_block_num",
    "null_price": "item_price is null",
    "nonpositive_price": "item_price <= 0",
    "null_count": "item_cnt_day is null",
    "negative_count": "item_cnt_day < 0",
    "unlisted_shop": "shop_listed is null",
}


def extract_date_parts(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Extract each row's sale date, date parts and load delay. All are null for invalid dates."""
    period = date_to_period("sale_day", timeline)
    return sales.withColumn("sale_day", parse_day("sale_date")).select(
        "row_id",
        "sale_day",
        format_year_month("sale_day").alias("month_label"),
        F.weekday("sale_day").alias("weekday"),
        period.alias("calendar_period"),
        (period == F.col(PERIOD)).alias("in_period"),
        shift_years("sale_day").alias("next_year_day"),
        F.datediff("loaded_at", "sale_day").alias("days_to_load"),
    )


def invalid_dates(sales: DataFrame) -> DataFrame:
    """Return each unparseable ``sale_date`` string with its row count, ``n_rows``.

    The check is part of the aggregate expression, so it runs once per distinct string rather than
    once per row.
    """
    n_rows = F.when(F.isnull(parse_day("sale_date")), F.count("*"))
    return (
        sales.groupBy("sale_date")
        .agg(n_rows.alias("n_rows"))
        .where("n_rows is not null")
    )


def with_validation_status(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Add ``sale_day`` and ``status``, which is the first failed validation rule or ``ok``."""
    status = (
        F.when(F.isnull("sale_day"), "bad_date")
        .when(date_to_period("sale_day", timeline) != F.col(PERIOD), "wrong_period")
        .when(F.isnull("item_cnt_day"), "no_count")
        .otherwise("ok")
    )
    return sales.withColumn("sale_day", parse_day("sale_date")).withColumn(
        "status", status
    )


def find_duplicate_records(sales: DataFrame) -> DataFrame:
    """Return one row per duplicated record, with the extra units its duplicates add."""
    return (
        sales.groupBy(*SALES_RECORD_KEYS)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
        .selectExpr(
            "first_row_id",
            *CELL_KEYS,
            "n_copies",
            "coalesce((n_copies - 1) * item_cnt_day, 0) as extra_units",
        )
    )


def check_sales(
    sales: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Count the sales rows that fail each check, pre-aggregating by item before the item join."""
    item_counts = (
        sales.withColumn("sale_day", parse_day("sale_date"))
        .withColumn("sale_period", date_to_period("sale_day", timeline))
        .join(
            broadcast_if_small(shops.selectExpr("shop_id", "true as shop_listed")),
            "shop_id",
            "left",
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in _SALES_CHECKS.items()
            ),
        )
        .join(items.selectExpr("item_id", "true as item_listed"), "item_id", "left")
    )
    failure_exprs = {name: f"sum({name})" for name in _SALES_CHECKS}
    return _summarize_checks(
        item_counts,
        "sum(n)",
        failure_exprs | {"unlisted_item": "sum(if(item_listed, 0, n))"},
    )


def check_items(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the items with no match in the categories table."""
    known_categories = categories.selectExpr("item_category_id", "true as listed")
    category_counts = items.groupBy("item_category_id").count()
    joined = category_counts.join(known_categories, "item_category_id", "left")
    return _summarize_checks(
        joined, "sum(count)", {"no_category": "sum(if(listed, 0, count))"}
    )


def check_targets(targets: DataFrame, template: DataFrame) -> DataFrame:
    """Count duplicate target pairs and ids missing from either the targets or the template."""
    ids = targets.selectExpr("id", "true as is_target").join(
        template.selectExpr("id", "true as in_template"), "id", "full"
    )
    summaries = (
        _summarize_checks(
            targets.groupBy(*PAIR_KEYS).count(),
            "sum(count)",
            {"repeated_pair": "sum(count - 1)"},
        ),
        _summarize_checks(
            ids,
            "count(is_target)",
            {"not_in_template": "count_if(in_template is null)"},
        ),
        _summarize_checks(
            ids, "count(in_template)", {"not_a_target": "count_if(is_target is null)"}
        ),
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_checks(
    df: DataFrame, checked_expr: str, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per check from global aggregates, even if the input is empty."""
    count_exprs = {"n_checked": checked_expr, **failure_exprs}
    totals = df.selectExpr(
        *(f"coalesce({expr}, 0) as {name}" for name, expr in count_exprs.items())
    )
    summary = totals.unpivot("n_checked", list(failure_exprs), "check_name", "n_failed")
    return summary.select("check_name", "n_checked", "n_failed")


def describe_targets(
    targets: DataFrame, sales: DataFrame, item_groups: DataFrame
) -> DataFrame:
    """Return each target's category, group, ``history`` type, active period count and last period."""
    pair_history = sales.groupBy(*PAIR_KEYS).agg(
        F.count_distinct(PERIOD).alias("active_periods"),
        F.max(PERIOD).alias("last_period"),
    )
    pair_history = materialize(pair_history, "pair-histories")
    seen_items = (
        pair_history.select("item_id")
        .distinct()
        .selectExpr("item_id", "true as item_seen")
    )
    seen_shops = (
        pair_history.select("shop_id")
        .distinct()
        .selectExpr("shop_id", "true as shop_seen")
    )
    return (
        join_to_targets(targets, item_groups, seen_items, pair_history)
        .join(broadcast_if_small(seen_shops), "shop_id", "left")
        .selectExpr(
            "id",
            "item_category_id",
            "group_code",
            "case when last_period is not null then 'seen_pair'"
            " when item_seen is null then 'new_item'"
            " when shop_seen is null then 'new_shop' else 'new_pair' end as history",
            "int(coalesce(active_periods, 0)) as active_periods",
            "last_period",
        )
    )


class ColumnProfile(NamedTuple):
    """Summary statistics for a numeric column and the narrowest type it can be safely cast to."""

    column_name: str
    narrow_type: str
    n_null: int
    min_value: float | None
    max_value: float | None
    mean_value: float | None
    n_changed: int


COLUMN_PROFILE_DDL = (
    "column_name string, narrow_type string, n_null bigint,"
    " min_value double, max_value double, mean_value double, n_changed bigint"
)


def profile_numeric_columns(df: DataFrame) -> list[ColumnProfile]:
    """Profile all integer and double columns in one pass.

    Integers are only downcast to a type that fits their full range, so they never overflow.
    Doubles are downcast to float, and ``n_changed`` counts the values altered by that cast.
    """
    numeric_cols = [
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype in (*_INTEGER_BITS, "double")
    ]
    profiles = df.agg(
        *(_build_profile_expr(name, dtype) for name, dtype in numeric_cols)
    ).first()
    return [ColumnProfile(*profile) for profile in profiles]


def _build_profile_expr(name: str, dtype: str) -> Column:
    if dtype == "double":
        narrow_type = "'float'"
        n_changed_expr = f"count_if(double(float({name})) != {name})"
    else:
        when_clauses = " ".join(
            f"when min({name}) >= {-(2 ** (bits - 1))} and max({name}) <= {2 ** (bits - 1) - 1}"
            f" then '{candidate}'"
            for candidate, bits in _INTEGER_BITS.items()
        )
        narrow_type = f"case {when_clauses} else 'smallint' end"
        n_changed_expr = "0"
    return F.expr(
        f"struct('{name}', {narrow_type}, count_if({name} is null),"
        f" double(min({name})), double(max({name})), avg({name}), {n_changed_expr}) as {name}"
    )


def downcast_columns(df: DataFrame, profiles: Sequence[ColumnProfile]) -> DataFrame:
    """Cast each profiled column to its ``narrow_type``."""
    return df.withColumns(
        {p.column_name: F.col(p.column_name).cast(p.narrow_type) for p in profiles}
    )
