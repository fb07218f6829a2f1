"""Date and calendar expressions.

All of these are built-in Column expressions, so they stay inside whole-stage
code generation and predicates on them can be pushed down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is accepted only in the exact layout yyyy-MM-dd, no padding.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; any other text (or an impossible
    day such as 2017-02-30) gives null instead of an error."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def day_of_week_sunday1(d) -> Column:
    """Sunday=1 .. Saturday=7 (the numbering the batch model trains on)."""
    return F.dayofweek(_col(d))


def iso_weekday(d) -> Column:
    """Monday=1 .. Sunday=7 (ISO numbering)."""
    return F.weekday(_col(d)) + F.lit(1)


def weekday_monday0(d) -> Column:
    """Monday=0 .. Sunday=6 (the numbering of the per-series what-if model)."""
    return F.weekday(_col(d))


def weekday_number(d, numbering: str = "sunday1") -> Column:
    numbering = numbering.lower()
    if numbering == "sunday1":
        return day_of_week_sunday1(d)
    if numbering == "iso":
        return iso_weekday(d)
    if numbering == "monday0":
        return weekday_monday0(d)
    raise ValueError(f"unknown weekday numbering: {numbering}")


def with_calendar(df, date_col: str = "date", weekday: str = "sunday1"):
    """Add day_of_year, day_of_week and month columns for ``date_col``."""
    d = F.col(date_col)
    return (df.withColumn("day_of_year", F.dayofyear(d))
              .withColumn("day_of_week", weekday_number(d, weekday))
              .withColumn("month", F.month(d)))


def promo_flag(onpromotion) -> Column:
    """1 when any item of the family is on promotion that day, else 0 (null counts as 0)."""
    return F.when(_col(onpromotion) > 0, F.lit(1)).otherwise(F.lit(0))


def year_range(date_col: str, year: int) -> Column:
    """``date`` within a calendar year, written as a range so it reaches the scan."""
    return (F.col(date_col) >= F.lit(f"{year:04d}-01-01").cast("date")) & \
           (F.col(date_col) < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def utc_date(ts) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
