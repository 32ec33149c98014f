"""Column expressions for date ranges, validity intervals and ages."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, localtimestamp, months_between, regexp_extract

# The mean length of the tropical year.
DAYS_PER_YEAR = 365.2422


def in_period(date_col: Column, start: date, end: date) -> Column:
    """Check whether the date is in the half-open range ``[start, end)``; ``between`` would include ``end``."""
    return (date_col >= lit(start)) & (date_col < lit(end))


def active_at(start: Column, end: Column, as_of: Column | None = None) -> Column:
    """Check whether ``as_of`` (default: now) is in ``[start, end)``. A null ``end`` means open-ended."""
    as_of = localtimestamp() if as_of is None else as_of
    return (start <= as_of) & (end.isNull() | (end > as_of))


def days_to_years(days: Column) -> Column:
    """Convert a number of days to fractional years."""
    return days / DAYS_PER_YEAR


def whole_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the calendar months between two dates, rounded to the nearest month. Partial months assume 31 days."""
    return F.round(months_between(end, start)).cast("int")


def extract_year(text: Column | str) -> Column:
    """Extract the year from a date string that starts with four ASCII digits. Accepts ``1901-00-00``."""
    return regexp_extract(text, r"\A[0-9]{4}", 0).try_cast("int")
