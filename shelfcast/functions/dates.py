"""Column expressions for day-first date parsing, monthly periods and date parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline

# Matches exactly day.month.year with 1-2, 1-2 and 4 digits. Year 0000 is rejected.
DAY_FIRST_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_day(text: Column | str) -> Column:
    """Parse a ``day.month.year`` string, returning null for other formats or invalid dates.

    The parts are rearranged into ISO order and cast, so the result is independent of the session's
    time zone and parser policy, and invalid input never raises.
    """
    day = F.substring_index(text, ".", 1)
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    year = F.substring_index(text, ".", -1)
    iso_date = F.concat_ws("-", year, month, day)
    return F.when(F.rlike(text, F.lit(DAY_FIRST_PATTERN)), iso_date.try_cast("date"))


def date_to_period(day: Column | str, timeline: Timeline = DEFAULT_TIMELINE) -> Column:
    """Return a date's period index, which is negative before the timeline origin."""
    origin_month = timeline.origin.year * MONTHS_PER_YEAR + timeline.origin.month
    return F.year(day) * MONTHS_PER_YEAR + F.month(day) - origin_month


def period_start(period: Column | str, timeline: Timeline = DEFAULT_TIMELINE) -> Column:
    """Return the first day of a period."""
    return F.add_months(F.expr(f"date '{timeline.origin}'"), period)


def format_year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2013-01``."""
    return F.substring(day, 1, 7)


def shift_years(day: Column | str, years: int = 1) -> Column:
    """Shift a date by ``years``. 29 February maps to 28 February in non-leap years."""
    return F.add_months(day, MONTHS_PER_YEAR * years)
