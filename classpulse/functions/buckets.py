"""Column expressions that bucket stored hours and weekday names.

All of them read the values as stored by the booking system: the hour is not
derived from the start time and weekday names are matched exactly, so
``'monday'``, ``'Tue'`` or ``'Monday '`` fall through to the catch-all value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts of the model, by start hour.
HOUR_GROUPS = [
    ("Early morning", [5, 6, 7]),
    ("Morning", [8, 9, 10, 11]),
    ("Noon", [12]),
    ("Afternoon", [13, 14, 15, 16]),
    ("Evening", [17, 18]),
    ("Night", [0, 1, 2, 3, 4, 19, 20, 21, 22, 23]),
]

# Weekday groups of the model.
WEEKDAY_GROUPS = [
    ("M-W", ["Monday", "Tuesday", "Wednesday"]),
    ("Thursday", ["Thursday"]),
    ("Friday", ["Friday"]),
    ("Saturday", ["Saturday"]),
    ("Sunday", ["Sunday"]),
]

WORKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]

# Schedule slots of the reports: weekday day parts, and one slot per weekend day.
WEEKDAY_SLOTS = [
    ("Weekday Early Morning", [5, 6, 7]),
    ("Weekday Morning", [8, 9, 10, 11]),
    ("Weekday Noon", [12]),
    ("Weekday Afternoon", [13, 14, 15, 16]),
    ("Weekday Evening", [17, 18]),
    ("Weekday Night", [0, 1, 2, 3, 4, 19, 20, 21, 22, 23]),
]
WEEKEND_SLOTS = ["Saturday", "Sunday"]

# Sortable weekday labels, Monday first.
WEEKDAY_LABELS = [
    ("Monday", "0_Mon"),
    ("Tuesday", "1_Tue"),
    ("Wednesday", "2_Wed"),
    ("Thursday", "3_Thu"),
    ("Friday", "4_Fri"),
    ("Saturday", "5_Sat"),
    ("Sunday", "6_Sun"),
]

# Value given to an hour or weekday that matches no bucket: the text 'null', not SQL null.
UNMATCHED = "null"
NO_SLOT = "noMatch"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(value: Column, table: list[tuple[str, list]], default: str) -> Column:
    expr = None
    for label, members in table:
        cond = value.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def hour_group(start_hour: str | Column = "start_hour") -> Column:
    """Day part of a stored start hour; anything else, null included, gives 'null'."""
    return _lookup(_col(start_hour), HOUR_GROUPS, UNMATCHED)


def weekday_group(weekday: str | Column = "weekday") -> Column:
    """Weekday group of a stored weekday name; anything else gives 'null'."""
    return _lookup(_col(weekday), WEEKDAY_GROUPS, UNMATCHED)


def schedule_slot(start_hour: str | Column = "start_hour",
                  weekday: str | Column = "weekday") -> Column:
    """Report slot from the stored hour and weekday; other combinations give 'noMatch'."""
    hour, day = _col(start_hour), _col(weekday)
    expr = None
    for label, hours in WEEKDAY_SLOTS:
        cond = day.isin(WORKDAYS) & hour.isin(hours)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(day.isin(WEEKEND_SLOTS) & hour.between(0, 23), day)
    return F.coalesce(expr.otherwise(F.lit(NO_SLOT)), F.lit(NO_SLOT))


def weekday_label(weekday: str | Column = "weekday") -> Column:
    """Label that sorts Monday first; unknown names and null give null."""
    day = _col(weekday)
    expr = None
    for name, label in WEEKDAY_LABELS:
        expr = (F.when(day == name, F.lit(label)) if expr is None
                else expr.when(day == name, F.lit(label)))
    return expr


def room_key(branch_id: str | Column = "branch_id",
             classroom: str | Column = "classroom") -> Column:
    """``<branch>_<room>``: equal room names in different branches stay apart.

    ``concat`` is null when either part is null, which is what the model needs.
    """
    return F.concat(_col(branch_id).cast("string"), F.lit("_"), _col(classroom))
