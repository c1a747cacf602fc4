"""DuckDB SQL for the training samples of the recurrent networks."""

from shelfcast.functions.dates_sql import PERIOD_START
from shelfcast.plans.cleaning_sql import REPAIRED_SALES_WITH_DATES
from shelfcast.plans.panels_sql import build_calendar_panel_sql

_TARGET_MONTHS = "select *, unnest(range(34)) date_block_num from forecast_targets"

SEQUENCE_SAMPLES = f"""
    with cells as (
        select date_block_num, shop_id, item_id, avg(item_cnt_day) units
        from daily_sales group by all),
    series as (
        select id, list(coalesce(units, 0) order by date_block_num) steps
        from ({_TARGET_MONTHS}) left join cells using (date_block_num, shop_id, item_id)
        group by id)
    select id, steps[1:33] x, steps[34] "label", steps[2:34] x_next from series"""

SEQUENCE_PRICE_SAMPLES = f"""
    with panel as ({build_calendar_panel_sql(f"({REPAIRED_SALES_WITH_DATES})")}),
    series as (
        select id,
               list([coalesce(units, 0), coalesce(scaled_price, 0)] order by date_block_num) steps
        from (select *, strftime({PERIOD_START}, '%Y-%m') month_label from ({_TARGET_MONTHS}))
        left join panel using (month_label, shop_id, item_id) group by id)
    select id, steps[1:33] x, steps[34][1] "label", steps[2:34] x_next,
           row_number() over (order by id desc) <= (count(*) over () + 9) // 10 is_validation
    from series"""
