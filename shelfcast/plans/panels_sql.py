"""DuckDB reference queries for the monthly sales aggregation jobs."""

from shelfcast.functions.dates_sql import PERIOD_START, SALE_DAY
from shelfcast.operators.catalog import CATEGORY_GROUPS

TOTAL_UNITS = "coalesce(sum(item_cnt_day), 0)"

CELL_UNITS = f"select date_block_num, shop_id, item_id, {TOTAL_UNITS} units from daily_sales group by all"

MONTHLY_HIERARCHY_TOTALS = f"""
    select 'pair' "level", date_block_num, shop_id, item_id, {TOTAL_UNITS} units, count(*) n_rows
    from daily_sales group by date_block_num, shop_id, item_id
    union all
    select 'shop', date_block_num, shop_id, null, {TOTAL_UNITS}, count(*)
    from daily_sales group by date_block_num, shop_id
    union all
    select 'total', date_block_num, null, null, {TOTAL_UNITS}, count(*)
    from daily_sales group by date_block_num"""

MONTHLY_SHARES = f"""
    select *,
           units / nullif(sum(units) over (partition by date_block_num), 0) share_of_total,
           units / nullif(sum(units) over (partition by date_block_num, shop_id), 0) share_of_shop,
           units / nullif(sum(units) over (partition by date_block_num, item_id), 0) share_of_item
    from ({CELL_UNITS})"""

CATEGORY_GROUP_CODES = f"""
    with ranges (low, high, name) as (values {", ".join(map(str, CATEGORY_GROUPS))})
    select item_category_id, coalesce(name, item_category_name) group_name,
           if(group_name is null, null, dense_rank() over (order by group_name nulls last) - 1)::int
               group_code
    from item_categories left join ranges on item_category_id between low and high"""

ITEM_GROUPS = f"""
    select item_id, item_category_id, group_code
    from item_catalog left join ({CATEGORY_GROUP_CODES}) using (item_category_id)"""

CATEGORY_MONTHLY_TOTALS = f"""
    with sales as (from daily_sales left join ({ITEM_GROUPS}) using (item_id))
    select 'category' "level", date_block_num, group_code, item_category_id, {TOTAL_UNITS} units,
           count(distinct item_id) n_items
    from sales group by date_block_num, group_code, item_category_id
    union all
    select 'group', date_block_num, group_code, null, {TOTAL_UNITS}, count(distinct item_id)
    from sales group by date_block_num, group_code"""

DENSE_PAIR_SERIES = f"""
    with cells as ({CELL_UNITS}),
    shop_months as (
        select shop_id, unnest(range(34))::int date_block_num
        from (select distinct shop_id from cells)),
    item_months as (
        select item_id, unnest(range(34))::int date_block_num
        from (select distinct item_id from cells))
    select shop_id, item_id, date_block_num, {PERIOD_START} ds, coalesce(units, 0) y,
           count(units) over (partition by shop_id, item_id) > 0 pair_observed
    from shop_months join item_months using (date_block_num)
    left join cells using (date_block_num, shop_id, item_id)"""

OBSERVED_PAIR_SERIES = f"""
    select * exclude (pair_observed) from ({DENSE_PAIR_SERIES}) where pair_observed"""


def _build_month_pivot_sql(agg_func: str) -> str:
    month_columns = ", ".join(
        f"coalesce({agg_func}(item_cnt_day) filter (where date_block_num = {period}), 0) m_{period:02d}"
        for period in range(34)
    )
    return f"select shop_id, item_id, {month_columns} from daily_sales group by shop_id, item_id"


PAIR_MONTH_SUMS = _build_month_pivot_sql("sum")
PAIR_MONTH_MEANS = _build_month_pivot_sql("avg")


def build_calendar_panel_sql(sales_table: str) -> str:
    """Return SQL that aggregates a sales table or subquery by calendar month, shop and item."""
    return f"""
        with scaled as (
            select *, {SALE_DAY} sale_day, item_price - min(item_price) over () above,
                   max(item_price) over () - min(item_price) over () span
            from {sales_table})
        select strftime(sale_day, '%Y-%m') month_label, shop_id, item_id, {TOTAL_UNITS} units,
               avg(above / if(span = 0, 1, span)) scaled_price
        from scaled where sale_day is not null group by all"""


CALENDAR_MONTH_PANEL = build_calendar_panel_sql("daily_sales")

TARGET_COVERAGE = f"""
    with pairs as (
        select shop_id, item_id, count(distinct date_block_num) periods,
               max(date_block_num) last_period
        from daily_sales group by all)
    select id, item_category_id, group_code,
           case when periods > 0 then 'seen_pair'
                when item_id not in (select item_id from pairs) then 'new_item'
                when shop_id not in (select shop_id from pairs) then 'new_shop'
                else 'new_pair' end history,
           coalesce(periods, 0)::int active_periods, last_period
    from forecast_targets left join ({ITEM_GROUPS}) using (item_id)
    left join pairs using (shop_id, item_id)"""
