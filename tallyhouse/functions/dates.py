"""Column expressions for date rules."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import col


def yyyymmdd_to_date(c) -> Column:
    """An integer yyyymmdd to a date; NULL unless it has exactly eight digits
    and names a real calendar day (20240229 is valid, 20230229 is not).

    Pure integer arithmetic with an explicit calendar check, so no text is
    formatted or parsed per row."""
    c = col(c)
    y = (c / 10_000).cast("int")
    m = ((c / 100).cast("int") % 100)
    d = c % 100
    month_ok = c.between(10_000_000, 99_999_999) & m.between(1, 12)
    first = F.make_date(y, F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    day_ok = d.between(1, 31) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(month_ok & day_ok, F.make_date(y, m, d))


def years_before(ts: dt.datetime, years: int) -> dt.datetime:
    """``ts`` moved back whole calendar years; 29 February clamps to the 28th."""
    year = ts.year - years
    day = min(ts.day, calendar.monthrange(year, ts.month)[1])
    return ts.replace(year=year, day=day)


def bound_date(c, as_of: dt.datetime, years: int) -> Column:
    """Keep a date only if, taken as midnight, it lies within
    [as_of - years, as_of]; otherwise NULL. Both bounds are constants, so the
    comparison folds and can be pushed to the scan. Timestamps without time
    zone are compared, so the result never depends on the session's zone."""
    c = col(c)
    ts = c.cast("timestamp_ntz")
    low = F.lit(years_before(as_of, years).isoformat(sep=" ")).cast("timestamp_ntz")
    high = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.when((ts >= low) & (ts <= high), c)


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def months_between_months(later, earlier) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
