"""DuckDB SQL reference queries for the cleaning jobs."""

from shelfcast.functions.dates_sql import DATED_SALES, SALE_PERIOD
from shelfcast.sources.deliveries_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    SPLIT_LINES,
)

_QUALITY_CHECKS = (
    ("invalid_date", "dated", "sale_day is null"),
    ("date_outside_period", "dated", f"{SALE_PERIOD} <> date_block_num"),
    ("null_price", "dated", "item_price is null"),
    ("nonpositive_price", "dated", "item_price <= 0"),
    ("null_count", "dated", "item_cnt_day is null"),
    ("negative_count", "dated", "item_cnt_day < 0"),
    ("unlisted_shop", "dated", "shop_id not in (select shop_id from shops)"),
    ("unlisted_item", "dated", "item_id not in (select item_id from item_catalog)"),
    (
        "no_category",
        "item_catalog",
        "not exists (from item_categories c where c.item_category_id = t.item_category_id)",
    ),
    (
        "repeated_pair",
        "forecast_targets",
        "id not in (select min(id) from forecast_targets group by shop_id, item_id)",
    ),
    (
        "not_in_template",
        "forecast_targets",
        "id not in (select id from forecast_template)",
    ),
    (
        "not_a_target",
        "forecast_template",
        "id not in (select id from forecast_targets)",
    ),
)
INPUT_QUALITY_REPORT = f"with dated as ({DATED_SALES}) " + " union all ".join(
    f"""select '{name}' check_name, (select count(*) from {table}) n_checked, count(*) n_failed
        from {table} t where {condition}"""
    for name, table, condition in _QUALITY_CHECKS
)

SALE_DATE_PARTS = f"""
    select row_id, sale_day, strftime(sale_day, '%Y-%m') month_label,
           (isodow(sale_day) - 1)::int "weekday", {SALE_PERIOD} calendar_period,
           calendar_period = date_block_num in_period,
           (sale_day + interval 1 year)::date next_year_day,
           (loaded_at::date - sale_day)::int days_to_load
    from ({DATED_SALES})"""

INVALID_SALE_DATES = f"""
    select sale_date, count(*) n_rows from ({DATED_SALES}) where sale_day is null group by all"""

REPEATED_SALES_ROWS = """
    select min(row_id) first_row_id, date_block_num, shop_id, item_id, count(*) n_copies,
           (count(*) - 1) * coalesce(item_cnt_day, 0) extra_units
    from daily_sales
    group by sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
    having count(*) > 1"""

_NARROW_INTEGER_TYPE = """
    case when count({0}) = count(try_cast({0} as smallint)) then 'smallint'
         when count({0}) = count(try_cast({0} as int)) then 'int' else 'bigint' end"""
_DOWNCAST_EXPRESSIONS = {
    **{
        c: (_NARROW_INTEGER_TYPE.format(c), c)
        for c in ("row_id", "date_block_num", "shop_id", "item_id")
    },
    **{
        c: ("'float'", f"try_cast({c} as float)::double")
        for c in ("item_price", "item_cnt_day")
    },
}
NARROW_COLUMN_TYPES = " union all ".join(
    f"""select '{c}' column_name, {narrow_type} narrow_type, count(*) - count({c}) n_null,
               min({c})::double min_value, max({c})::double max_value, avg({c}) mean_value,
               count(*) filter (where {downcast_expr} is distinct from {c}) n_changed
        from daily_sales"""
    for c, (narrow_type, downcast_expr) in _DOWNCAST_EXPRESSIONS.items()
)

ITEM_PRICE_EXTREMES = " union all ".join(
    f"""select item_id, '{side}' side,
               row_number() over (partition by item_id order by item_price {sort_order}, row_id)::int
                   as place,
               row_id, shop_id, date_block_num, item_price
        from daily_sales where item_price is not null qualify place <= 5"""
    for side, sort_order in (("low", "asc"), ("high", "desc"))
)

MONTHLY_PAIR_MEDIANS = """
    select date_block_num, shop_id, item_id, count(*) n_rows,
           median(item_price) median_price, median(item_cnt_day) median_count
    from daily_sales group by all"""

SUSPECT_CELLS = """
    select row_id, 'item_price' field_name, item_id, item_price cell_value,
           median(item_price) over (partition by item_id) item_median
    from daily_sales
    qualify cell_value <= 0 or cell_value > 10 * item_median or 10 * cell_value < item_median
    union all
    select row_id, 'item_cnt_day', item_id, item_cnt_day,
           median(item_cnt_day) over (partition by item_id) item_median
    from daily_sales qualify item_cnt_day > 20 and item_cnt_day > 10 * item_median"""

UNMATCHED_FLAGS = """
    select row_id, field_name,
           case when row_id not in (select row_id from daily_sales) then 'unknown_row'
                when (field_name in ('item_price', 'item_cnt_day')) is not true then 'unknown_field'
           end problem,
           count(*) n_flags
    from flagged_cells group by all having problem is not null"""

REPAIRED_SALES_WITH_DATES = """
    with marked as (
        select *,
               row_id in (select row_id from flagged_cells
                          where field_name = 'item_price') price_flagged,
               row_id in (select row_id from flagged_cells
                          where field_name = 'item_cnt_day') count_flagged
        from daily_sales)
    select * replace (
        if(price_flagged, median(if(price_flagged, null, item_price)) over cell, item_price)
            as item_price,
        if(count_flagged, round_even(median(if(count_flagged, null, item_cnt_day)) over cell, 0),
           item_cnt_day) as item_cnt_day)
    from marked window cell as (partition by date_block_num, shop_id, item_id)"""

REPAIRED_SALES = (
    f"select * exclude (sale_date, loaded_at) from ({REPAIRED_SALES_WITH_DATES})"
)

SALES_FILE_TYPES = f"""
    with lines as ({SPLIT_LINES}),
    heads as (
        select file_name, len(fields) width, unnest(fields) column_name,
               generate_subscripts(fields, 1) place
        from lines where line_no = 1),
    cells as (
        select h.*, l.fields[place] cell, nullif(nullif(cell, ''), 'NaN') present
        from heads h left join (from lines where line_no <> 1) l
          on l.file_name = h.file_name and len(l.fields) = h.width)
    select file_name, (place - 1)::int "position", column_name,
           case when bool_and(regexp_full_match(present, {INTEGER_PATTERN})
                              and try_cast(present as bigint) is not null)
                     filter (where present is not null) then 'bigint'
                when bool_and(regexp_full_match(present, {DECIMAL_PATTERN})) then 'double'
                else 'string' end inferred_type,
           count(present) n_present, count(cell) - count(present) n_missing
    from cells group by file_name, place, column_name"""

DIMENSION_ROWS = """
    select 'item_catalog' table_name, item_id id, nullif(item_name, '') "name", item_category_id
    from item_catalog
    union all
    select 'item_categories', item_category_id, nullif(item_category_name, ''), null
    from item_categories
    union all
    select 'shops', shop_id, nullif(shop_name, ''), null from shops"""
