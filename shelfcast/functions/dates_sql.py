"""DuckDB SQL equivalents of the date expressions, for the reference queries used in tests."""

# Parses ``sale_date`` as a date, or null if it is invalid.
SALE_DAY = r"""
    case when regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
          and sale_date not like '%.0000'
         then try_strptime(sale_date, '%d.%m.%Y')::date end"""

# Period index of ``sale_day``.
SALE_PERIOD = "((year(sale_day) - 2013) * 12 + month(sale_day) - 1)::int"

# First day of the period in ``date_block_num``.
PERIOD_START = "(date '2013-01-01' + to_months(date_block_num::int))::date"

DATED_SALES = f"select *, {SALE_DAY} as sale_day from daily_sales"
