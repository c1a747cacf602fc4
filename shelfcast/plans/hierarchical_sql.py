"""What the hierarchical forecasts return, in DuckDB's SQL.

Unlike the jobs, these statements fill every series with zeros and run a regression on it.
"""

from shelfcast.functions.dates_sql import PERIOD_START
from shelfcast.plans.panels_sql import CELL_UNITS, MONTHLY_HIERARCHY_TOTALS


def _build_fit_ctes(first: int, last: int) -> str:
    """Common tables: each series of the hierarchy, fitted on the periods before each ``m``."""
    return f"""
    totals as (
        select *, concat_ws('/', level, shop_id, item_id) series from ({MONTHLY_HIERARCHY_TOTALS})),
    names as (select distinct series, level, shop_id, item_id from totals),
    points as (
        select series, m, date_block_num t, if(t < m, coalesce(units, 0), null) y
        from (select *, unnest(range(m + 1)) date_block_num
              from (select series, unnest(range({first}, {last + 1})) m from names))
        left join totals using (series, date_block_num)),
    centred as (
        select *, avg(y) over peers season, count(y) over peers n,
               t - avg(t) filter (where t < m) over peers d
        from points window peers as (partition by series, m, t % 12)),
    sloped as (
        select *, season + d * sum(d * (y - season)) over fit
                              / sum(d * d) filter (where t < m) over fit yhat
        from centred window fit as (partition by series, m)),
    fits as (
        select *, sqrt(sum((y - yhat) ** 2) over (partition by series, m) / (m - 13)) s
        from sloped join names using (series)),
    ahead as (select level, shop_id, item_id, m, yhat, s from fits where t = m)"""


def _build_walk_forward_sql(first: int, last: int) -> str:
    return f"""
    with {_build_fit_ctes(first, last)},
    cells as (
        select *, sum(units) over (partition by date_block_num) of_company,
               sum(units) over (partition by date_block_num, shop_id) of_shop,
               sum(units) over (partition by date_block_num, item_id) of_item
        from ({CELL_UNITS})),
    last_year as (
        select shop_id, item_id, date_block_num + 12 m, units / nullif(of_company, 0) company_share
        from cells),
    last_month as (
        select shop_id, item_id, date_block_num + 1 m, units / nullif(of_shop, 0) shop_share,
               units / nullif(of_item, 0) item_share
        from cells)
    select id, shop_id, item_id, m::int date_block_num, coalesce(units, 0) actual,
           coalesce(company_share * company, 0) top_down, greatest(shop_share * shop, 0) middle_out,
           greatest(item_share * shop, 0) by_item_share, greatest(own, 0) bottom_up
    from (select *, unnest(range({first}, {last + 1})) m from forecast_targets)
    left join (select shop_id, item_id, date_block_num m, units from cells)
        using (shop_id, item_id, m)
    left join last_year using (shop_id, item_id, m)
    left join last_month using (shop_id, item_id, m)
    left join (select m, yhat company from ahead where level = 'total') using (m)
    left join (select shop_id, m, yhat shop from ahead where level = 'shop') using (shop_id, m)
    left join (select shop_id, item_id, m, yhat own from ahead where level = 'pair')
        using (shop_id, item_id, m)"""


_NEXT_MONTH_FORECASTS = _build_walk_forward_sql(34, 34)
_BACKTEST = _build_walk_forward_sql(27, 33)
_UNPIVOT_METHODS = "unpivot (forecast for method in (top_down, middle_out, bottom_up))"

TOP_DOWN_FORECAST = f"select id, top_down item_cnt_month from ({_NEXT_MONTH_FORECASTS})"
MIDDLE_OUT_FORECAST = f"select id, middle_out item_cnt_month, by_item_share from ({_NEXT_MONTH_FORECASTS})"
BOTTOM_UP_FORECAST = (
    f"select id, bottom_up item_cnt_month from ({_NEXT_MONTH_FORECASTS})"
)

SERIES_FORECAST_INTERVALS = f"""
    with {_build_fit_ctes(34, 34)},
    margins as (
        select *, t::int date_block_num, 1.281552 * s * sqrt(1 + 1 / n + d * d / 3024) margin
        from fits where level <> 'pair')
    select level, shop_id, date_block_num, {PERIOD_START} ds, y, yhat,
           yhat - margin yhat_lower, yhat + margin yhat_upper
    from margins"""

PAIR_FORECAST_INTERVALS = f"""
    with {_build_fit_ctes(34, 34)}
    select shop_id, item_id, yhat, s residual_sd,
           yhat - 1.281552 * s * sqrt(1.5 + 324 / 3024) yhat_lower,
           yhat + 1.281552 * s * sqrt(1.5 + 324 / 3024) yhat_upper
    from ahead where level = 'pair'"""

ITEM_HORIZON_FORECAST = f"""
    with months as (
        select item_id, date_block_num t, sum(units) units from ({CELL_UNITS}) group by all),
    launches as (
        select item_id, min(t) launch, (34 - min(t))::int n_points from months group by all),
    points as (
        select item_id, n_points, t, if(t < 34, coalesce(units, 0), null) y
        from (select *, unnest(range(launch, 37)) t from launches)
        left join months using (item_id, t)),
    centred as (
        select *, avg(y) over peers season, t - avg(t) filter (where t < 34) over peers d
        from points window peers as (partition by item_id, if(n_points >= 14, t % 12, 0)))
    select item_id, t::int date_block_num, {PERIOD_START} ds,
           case when n_points >= 14 then 'seasonal' when n_points > 1 then 'line'
                else 'last' end model,
           n_points,
           season + coalesce(d * sum(d * (y - season)) over item
                             / nullif(sum(d * d) filter (where t < 34) over item, 0), 0) yhat
    from centred window item as (partition by item_id) qualify t >= 34"""

HIERARCHY_COHERENCE = f"""
    with {_build_fit_ctes(34, 34)},
    shares as (
        select shop_id, units / nullif(sum(units) over (), 0) part
        from totals where level = 'shop' and date_block_num = 22),
    per_shop as (
        select shop_id,
               coalesce(max(part), 0) * (select yhat from ahead where level = 'total') top_down,
               sum(yhat) filter (where level = 'shop') middle_out,
               sum(greatest(yhat, 0)) filter (where level = 'pair') bottom_up
        from ahead left join shares using (shop_id) where level <> 'total' group by shop_id)
    select 'shop' "level", * from per_shop
    union all
    select 'total', null, coalesce(sum(columns(* exclude (shop_id))), 0) from per_shop"""

BACKTEST_FORECASTS = (
    f"select * exclude (shop_id, item_id, by_item_share) from ({_BACKTEST})"
)

BACKTEST_METRICS = f"""
    with errors as (select *, (forecast - actual) ** 2 squared from ({_BACKTEST}) {_UNPIVOT_METHODS}),
    scoped as (
        select method, 'shop' "scope", shop_id scope_id, squared from errors
        union all select method, 'period', date_block_num, squared from errors
        union all select method, 'all', null, squared from errors)
    select method, "scope", scope_id, count(*) n_rows, avg(squared) mse, sqrt(avg(squared)) rmse
    from scoped group by all"""

BEST_METHOD_FORECAST = f"""
    with errors as (
        select item_id, method, avg((forecast - actual) ** 2) mse
        from ({_BACKTEST}) {_UNPIVOT_METHODS} group by all),
    tied as (from errors qualify mse - min(mse) over (partition by item_id) <= 1e-9),
    winners as (
        from tied qualify 1 = row_number() over (
            partition by item_id
            order by list_position(['top_down', 'middle_out', 'bottom_up'], method)))
    select id, method, mse, forecast item_cnt_month
    from (from ({_NEXT_MONTH_FORECASTS}) {_UNPIVOT_METHODS}) join winners using (item_id, method)"""

FORECAST_FILE_LINES = f"""
    select id, 1 + row_number() over (order by id) line_no, item_cnt_month
    from ({TOP_DOWN_FORECAST})"""

PUBLISHED_FORECASTS = f"""
    with filled as (
        select id, coalesce(top_down, 0) top_down, coalesce(middle_out, 0) middle_out,
               coalesce(bottom_up, 0) bottom_up
        from forecast_template left join ({_NEXT_MONTH_FORECASTS}) using (id))
    select method, id, 6 "version", least(greatest(forecast, 0), 20) item_cnt_month
    from filled {_UNPIVOT_METHODS}"""
