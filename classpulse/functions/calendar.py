"""Calendar keys that group sessions in time.

``week`` joins the calendar year to the ISO week number, as the stored reports do:
2026-12-29 gives ``202653`` and 2027-01-04 gives ``202701``. ``week_month`` files a
week under the month of the first Monday of its calendar year plus ``7 x (week - 1)``
days, the reports' own rule.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: str | Column = "start_time") -> Column:
    return F.date_format(_col(ts), "yyyyMM")


def wall_clock(value: datetime) -> Column:
    """A naive time as a literal; going through text keeps every time zone out of it."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_key(ts: str | Column = "start_time") -> Column:
    return F.date_format(_col(ts), "yyyyMMdd")


def week_key(ts: str | Column = "start_time") -> Column:
    t = _col(ts)
    return F.concat(F.lpad(F.year(t).cast("string"), 4, "0"),
                    F.lpad(F.weekofyear(t).cast("string"), 2, "0"))


def week_month(week: str | Column = "week") -> Column:
    """Month key of a ``YYYYWW`` week key, by the first-Monday rule."""
    w = _col(week)
    year = F.substring(w, 1, 4).cast("int")
    number = F.substring(w, 5, 2).cast("int")
    first_monday = F.next_day(F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), 1), "Mon")
    return F.date_format(F.date_add(first_monday, (number - 1) * 7), "yyyyMM")


def day_name(ts: str | Column = "start_time") -> Column:
    """Full English day name of a timestamp."""
    return F.date_format(_col(ts), "EEEE")


def is_workday(ts: str | Column = "start_time") -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_col(ts)).between(2, 6)


def parse_us_date(text: str | Column) -> Column:
    """Parse ``month-day-year`` text (``8-5-2019``, ``08-05-2019``) as a timestamp;
    impossible dates and other text give null."""
    return F.try_to_timestamp(_col(text), F.lit("M-d-yyyy")).cast("timestamp_ntz")
