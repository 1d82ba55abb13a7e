"""Date and time expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Timestamps are zone-free (``timestamp_ntz``); literals are built from
text so the session time zone never shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A date literal."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def as_date(c: ColumnOrName) -> Column:
    """The calendar date of a timestamp, with no zone shift; NULL stays NULL."""
    return F.to_date(_col(c))


def age_years(birth: ColumnOrName, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of`` on a 365.25-day year.

    ``floor(days / 365.25)``: a birthday can read a year low, as the report
    has always computed it.
    """
    days = F.datediff(date_lit(as_of), _col(birth))
    return F.floor(days / F.lit(365.25)).cast("int")


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar months between two dates, ignoring the day of month.

    28 February to 1 March is one month; the result may be negative.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def months_before(as_of: dt.datetime, months: int) -> Column:
    """``as_of`` minus whole calendar months, time of day kept.

    The day is clamped to the target month's end (31 May -> 30 April).
    """
    return ntz(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))


def within_months(ts: ColumnOrName, as_of: dt.datetime, months: int = 1) -> Column:
    """True for times at or after ``as_of`` minus ``months``; no upper bound."""
    return _col(ts) >= months_before(as_of, months)


def date_stamp(name: str, day: dt.date) -> str:
    """``<name>_<yyyy_MM_dd>``, the stamp of a dated export."""
    return f"{name}_{day:%Y_%m_%d}"


def is_date_key(key: ColumnOrName) -> Column:
    """True when a ``yyyyMMdd`` integer key is a real Gregorian date.

    Plain integer arithmetic (month 1-12, day 1 to the month's length, with
    the leap-year rule for February), so it costs no string formatting or
    parsing per row and can never raise. NULL gives NULL.
    """
    k = _col(key)
    y, m, d = F.floor(k / 10000), F.floor(k / 100) % 100, k % 100
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    february = F.when(leap, F.lit(29)).otherwise(F.lit(28))
    # 31 for Jan, Mar, May, Jul, Aug, Oct, Dec and 30 for the other months but February.
    other = F.lit(30) + (m + F.floor(m / 8)) % 2
    month_days = F.when(m == 2, february).otherwise(other)
    return y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= month_days)


def parse_date_key(key: ColumnOrName) -> Column:
    """The date of a ``yyyyMMdd`` integer key, NULL when it is not a real date."""
    text = F.lpad(_col(key).cast("string"), 8, "0")
    return F.when(is_date_key(key), F.try_to_date(text, "yyyyMMdd"))


def date_key_reason(key: ColumnOrName, first: int, last: int) -> Column:
    """Why a ``yyyyMMdd`` key is invalid, or NULL when it is a date in range."""
    k = _col(key)
    return (
        F.when(k.isNull(), F.lit("null_date_key"))
        .when(k == 0, F.lit("zero_date_key"))
        .when(~is_date_key(k), F.lit("not_a_date"))
        .when((k < first) | (k > last), F.lit("out_of_range"))
    )
