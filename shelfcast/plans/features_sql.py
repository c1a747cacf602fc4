"""DuckDB reference queries for the grid, encoding and feature jobs."""

from shelfcast.functions.dates_sql import DATED_SALES, SALE_PERIOD
from shelfcast.plans.cleaning_sql import REPAIRED_SALES
from shelfcast.plans.panels_sql import ITEM_GROUPS

_CELL_KEYS = "date_block_num, shop_id, item_id"
_KEY_COLUMNS = {
    "shop": "shop_id",
    "item": "item_id",
    "category": "item_category_id",
    "group": "group_code",
}
_LAGS = (1, 2, 3, 4, 12)
_LAGGED_COLUMNS = ["item_cnt_month", *(f"{key}_enc" for key in _KEY_COLUMNS)]
_FEATURES = [
    *(f"{name}_lag_{lag}" for lag in _LAGS for name in _LAGGED_COLUMNS),
    *(
        "shop_id",
        "item_id",
        "item_category_id",
        "group_code",
        "month",
        "year",
        "days_of_month",
    ),
]
_IN_TARGET_SHOPS = "shop_id in (select shop_id from forecast_targets)"


def build_sales_grid_sql(sales_table: str) -> str:
    """Return SQL that builds the training grid from a sales table or subquery."""
    return f"""
        with kept as (from {sales_table} where {_IN_TARGET_SHOPS}),
        labels as (
            select {_CELL_KEYS}, floor(least(sum(least(greatest(item_cnt_day, 0), 20)), 20)) units
            from kept group by all)
        select {_CELL_KEYS}, coalesce(units, 0)::int item_cnt_month, item_category_id, group_code
        from (select distinct date_block_num, shop_id from kept)
        join (select distinct date_block_num, item_id from kept) using (date_block_num)
        left join labels using ({_CELL_KEYS})
        left join ({ITEM_GROUPS}) using (item_id)"""


def build_lags_sql(table: str, columns: list[str]) -> str:
    """Return SQL that adds lags of ``columns`` to ``table``, using one self-join per lag."""
    lag_columns = ", ".join(
        f"coalesce(l{k}.{c}, 0) {c}_lag_{k}" for k in _LAGS for c in columns
    )
    joins = " ".join(
        f"""left join {table} l{k} on l{k}.date_block_num + {k} = r.date_block_num
                and l{k}.shop_id = r.shop_id and l{k}.item_id = r.item_id"""
        for k in _LAGS
    )
    return f"select r.*, {lag_columns} from {table} r {joins}"


MONTHLY_SALES_GRID = build_sales_grid_sql("daily_sales")


def _numbered(grid_sql: str) -> str:
    return f"""
        select *, item_cnt_month y, avg(item_cnt_month) over () g,
               row_number() over (order by {_CELL_KEYS}) - 1 row_index,
               (ntile(5) over (order by {_CELL_KEYS}) - 1)::int fold
        from ({grid_sql})"""


GRID_FOLDS = (
    f"select {_CELL_KEYS}, row_index, fold from ({_numbered(MONTHLY_SALES_GRID)})"
)

KEY_LABEL_STATS = f"with grid as ({MONTHLY_SALES_GRID}) " + " union all ".join(
    f"""select '{name}' key_name, key_value, count(*) n_rows, sum(item_cnt_month)::bigint label_sum,
               avg(item_cnt_month) label_mean
        from (select *, {column}::bigint key_value from grid) group by key_value"""
    for name, column in (_KEY_COLUMNS | {"all": "null"}).items()
)

_KEY_MEANS = ", ".join(
    f"""(select avg(item_cnt_month) from grid
         where {column} is not distinct from t.{column}) {key}_mean"""
    for key, column in _KEY_COLUMNS.items()
)
TARGET_KEY_MEANS = f"""
    with grid as ({MONTHLY_SALES_GRID})
    select id, {_KEY_MEANS}
    from (from forecast_targets left join ({ITEM_GROUPS}) using (item_id)) t"""

_ENCODING_EXPRESSIONS = {
    "kfold": """(sum(y) over (partition by {0}) - sum(y) over (partition by {0}, fold))
        / nullif(count(*) over (partition by {0}) - count(*) over (partition by {0}, fold), 0)""",
    "loo": "(sum(y) over (partition by {0}) - y) / nullif(count(*) over (partition by {0}) - 1, 0)",
    "smooth": """(sum(y) over (partition by {0}) + 100 * g)
        / (count(*) over (partition by {0}) + 100)""",
    "expanding": """avg(y) over (
        partition by {0} order by row_index rows between unbounded preceding and 1 preceding)""",
}


def _build_all_encodings_sql(grid_sql: str) -> str:
    columns = ", ".join(
        f"coalesce({expression.format(column)}, g) {key}_{method}"
        for key, column in _KEY_COLUMNS.items()
        for method, expression in _ENCODING_EXPRESSIONS.items()
    )
    return f"select *, {columns} from ({_numbered(grid_sql)})"


def _build_encoding_sql(method: str) -> str:
    columns = ", ".join(f"{key}_{method} {key}_enc" for key in _KEY_COLUMNS)
    return f"select {_CELL_KEYS}, {columns} from ({_build_all_encodings_sql(MONTHLY_SALES_GRID)})"


KFOLD_ENCODINGS = _build_encoding_sql("kfold")
LEAVE_ONE_OUT_ENCODINGS = _build_encoding_sql("loo")
SMOOTHED_ENCODINGS = _build_encoding_sql("smooth")
EXPANDING_ENCODINGS = _build_encoding_sql("expanding")

_PAST_TOTALS = " ".join(
    f"""join (select {column} {key}_value, date_block_num {key}_period,
                     sum(sum(item_cnt_month)) over earlier {key}_sum,
                     sum(count(*)) over earlier {key}_n
              from grid group by 1, 2
              window earlier as (partition by {column} order by date_block_num
                                 rows between unbounded preceding and 1 preceding))
        on {key}_value is not distinct from {column} and {key}_period = date_block_num"""
    for key, column in (_KEY_COLUMNS | {"all": "true"}).items()
)
_PAST_MEANS = ", ".join(
    f"(coalesce({key}_sum, 0) + 100 * all_sum / all_n) / (coalesce({key}_n, 0) + 100) {key}_enc"
    for key in _KEY_COLUMNS
)
PAST_ONLY_ENCODINGS = f"""
    with grid as materialized ({MONTHLY_SALES_GRID})
    select {_CELL_KEYS}, {_PAST_MEANS} from grid {_PAST_TOTALS}"""

_CORRELATIONS = " union all ".join(
    f"""select '{key}' key_name, '{method}' "method", {priority} place,
               if(max({key}_{method}) - min({key}_{method}) > 1e-12 and max(y) > min(y),
                  corr({key}_{method}, y), null) correlation
        from encoded"""
    for key in _KEY_COLUMNS
    for priority, method in enumerate(_ENCODING_EXPRESSIONS)
)
# Scores the encodings. The enclosing query must define an ``encoded`` CTE.
_SCORES = f"""
    select key_name, method, correlation,
           place = min(place) filter (where top is null or top - correlation <= 1e-12)
                   over (partition by key_name) is_best
    from (select *, max(correlation) over (partition by key_name) top from ({_CORRELATIONS}))"""

ENCODING_SCORES = f"with encoded as materialized ({_build_all_encodings_sql(MONTHLY_SALES_GRID)}) {_SCORES}"

_GRID_AND_TARGETS = f"""
    select {_CELL_KEYS}, item_cnt_month from ({MONTHLY_SALES_GRID})
    union all select distinct 34, shop_id, item_id, 0 from forecast_targets"""

LAG_FEATURES = f"""
    with cells as materialized ({_GRID_AND_TARGETS}) {build_lags_sql("cells", ["item_cnt_month"])}"""

_WEEKDAY_COUNTS = ", ".join(
    f"count(*) filter (where isodow(sale_day) = {day + 1})::int dow_{day}"
    for day in range(7)
)
CALENDAR_FEATURES = f"""
    with known as (
        select distinct date_block_num, sale_day from ({DATED_SALES})
        where {_IN_TARGET_SHOPS} and {SALE_PERIOD} = date_block_num),
    days as (
        from known
        union all
        select 34, (sale_day + interval 1 year)::date from known where date_block_num = 22)
    select date_block_num, date_block_num % 12 + 1 "month", date_block_num // 12 "year",
           {_WEEKDAY_COUNTS}, count(sale_day)::int days_of_month
    from (select range::int date_block_num from range(35)) left join days using (date_block_num)
    group by date_block_num"""

WALK_FORWARD_SPLITS = f"with cells as materialized ({_GRID_AND_TARGETS}) " + " union all ".join(
    f"""(with training as (from cells where date_block_num between 12 and {period - 1}),
         scoring as (from cells where date_block_num = {period})
         select {period} score_period, (select count(*) from training) train_rows,
                count(*) score_rows,
                (select count(*) from scoring anti join training
                    using (shop_id, item_id)) unseen_rows,
                (select avg(item_cnt_month) from training) train_mean,
                sqrt(avg((item_cnt_month - (select avg(item_cnt_month) from training)) ** 2)
                     filter (where date_block_num < 34)) baseline_rmse
         from scoring)""" for period in range(27, 35)
)


def _build_features_sql(encode_before: int, last_period: int) -> str:
    best_encodings = ", ".join(
        f"""case (select method from scores where key_name = '{key}' and is_best)
                {" ".join(f"when '{method}' then {key}_{method}" for method in _ENCODING_EXPRESSIONS)}
            end {key}_enc""" for key in _KEY_COLUMNS
    )
    return f"""
        with grid as materialized ({build_sales_grid_sql(f"({REPAIRED_SALES})")}),
        encoded as materialized (
            {_build_all_encodings_sql(f"from grid where date_block_num < {encode_before}")}),
        scores as materialized ({_SCORES}),
        cells as materialized (
            from grid left join (select {_CELL_KEYS}, {best_encodings} from encoded) using ({_CELL_KEYS})
            union all by name
            select distinct 34 date_block_num, shop_id, item_id, 0 item_cnt_month,
                   item_category_id, group_code
            from forecast_targets left join ({ITEM_GROUPS}) using (item_id))
        select {_CELL_KEYS}, item_cnt_month, coalesce(item_category_id, 0) item_category_id,
               coalesce(group_code, 0) group_code, "month", "year", days_of_month,
               {", ".join(f"{name}::double {name}" for name in _FEATURES if "_lag_" in name)}
        from ({build_lags_sql("cells", _LAGGED_COLUMNS)}) join ({CALENDAR_FEATURES}) using (date_block_num)
        where date_block_num between 12 and {last_period}"""


FEATURE_TABLE = _build_features_sql(encode_before=34, last_period=34)
PAST_ONLY_FEATURE_TABLE = _build_features_sql(encode_before=33, last_period=33)

_KNOWN_FEATURES_CTE = f"""
    with features as materialized ({FEATURE_TABLE}),
    known as (from features where date_block_num < 34)"""
_SCALE = 'if(min("{0}") = max("{0}"), 1, stddev_pop("{0}"))'

FEATURE_STATISTICS = _KNOWN_FEATURES_CTE + " union all ".join(
    f"""select '{name}' feature, avg("{name}") mean_value, {_SCALE.format(name)} scale_value,
               nullif(corr("{name}", item_cnt_month), 'nan') correlation
        from known"""
    for name in _FEATURES
)

_Z_SCORES = ", ".join(
    f"""("{name}" - (select coalesce(avg("{name}"), 0) from known))
        / (select coalesce({_SCALE.format(name)}, 1) from known) z_{name}"""
    for name in _FEATURES
)
SCALED_FEATURES = f"{_KNOWN_FEATURES_CTE} select {_CELL_KEYS}, item_cnt_month, {_Z_SCORES} from features"
