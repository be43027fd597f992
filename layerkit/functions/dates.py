"""Date functions for the feed's month/day/year release dates.

All of them are native Spark expressions, so they stay inside whole-stage code
generation.  Ages are whole days times 86400: the session time zone and daylight
saving never shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month/day/year value: 1-2 digit month and day, 4-digit year, nothing else.
MONTH_DAY_YEAR_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_DAY_YEAR = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_month_day_year(c: Column | str) -> Column:
    """Date of a strict month/day/year text, else NULL (never raises).

    The shape test runs first, so two-digit years, ISO dates, padded or trailing
    text give NULL; ``try_to_date`` then rejects impossible days such as 2/30.
    Year 0000 names no calendar year and gives NULL too.
    """
    c = _col(c)
    shaped = c.rlike(MONTH_DAY_YEAR_SHAPE) & ~c.endswith("/0000")
    return F.when(shaped, F.try_to_date(c, MONTH_DAY_YEAR))


def normalize_date(c: Column | str, dst: str = ISO_DATE) -> Column:
    """Rewrite a month/day/year text as an ISO string; NULL when it does not parse."""
    return F.date_format(valid_month_day_year(c), dst)


def parse_date(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """Convert an ISO date string to a date; NULL when it does not parse."""
    return F.try_to_date(_col(c), fmt)


def as_of_date(value: dt.date | str | None = None) -> Column:
    """The day ages are measured to: today, or a pinned date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def epoch_seconds(c: Column | str) -> Column:
    """Unix seconds of a date at midnight UTC, independent of the session zone."""
    return F.unix_date(_col(c)).cast("long") * F.lit(SECONDS_PER_DAY)


def age_seconds(c: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from a date to ``as_of`` times 86400 as a 64-bit integer.

    NULL stays NULL and a date after ``as_of`` gives a negative age.  The day
    count is widened before multiplying so ages of centuries cannot overflow.
    """
    end = as_of if isinstance(as_of, Column) else as_of_date(as_of)
    return F.datediff(end, _col(c)).cast("long") * F.lit(SECONDS_PER_DAY)
