"""Strict wall-clock parsing and calendar parts of report times.

Report times arrive as text in the layout ``yyyy-MM-dd HH:mm:ss`` without a zone.  A text is
readable only when it has exactly that shape, names a real calendar day and has hour 0-23,
minute and second 0-59.  Everything here is a Catalyst expression, so it stays inside
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_LAYOUT = "yyyy-MM-dd HH:mm:ss"
TS_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Weekday names as reports record them, Monday first (weekday_no 1..7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Days counted as the weekend by the weekend flag.
WEEKEND_DAYS = ["Friday", "Saturday", "Sunday"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_is_valid(text: Column | str) -> Column:
    """True when ``text`` is a readable wall-clock time; false (never null) otherwise."""
    return parse_wallclock(text).isNotNull()


def parse_wallclock(text: Column | str) -> Column:
    """The ``timestamp_ntz`` a readable time text names, else null (never an error)."""
    t = _c(text)
    # The cast alone would take other layouts too.
    return F.when(t.rlike(TS_SHAPE), t.try_cast("timestamp_ntz"))


def day_part(hour: Column | str) -> Column:
    """Part of the day of an integer hour: NIGHT 0-4, PRE-JOB 5-8, MORNING 9-12,
    AFTERNOON 13-17, EVENING 18-23; null for a null hour."""
    h = _c(hour)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h <= 4, "NIGHT").when(h <= 8, "PRE-JOB").when(h <= 12, "MORNING")
            .when(h <= 17, "AFTERNOON").otherwise("EVENING"))


def day_decade(day: Column | str) -> Column:
    """First digit of the zero-padded day of month: 1-9 -> 0, 10-19 -> 1, 20-29 -> 2, 30-31 -> 3."""
    return F.floor(_c(day) / 10).cast("int")


def weekday_number(day_of_week: Column | str) -> Column:
    """1 for Monday through 7 for Sunday, by exact name; null for anything else."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), _c(day_of_week)).cast("int")
    return F.when(pos > 0, pos)


def weekend_flag(day_of_week: Column | str) -> Column:
    """``Weekend`` for Friday, Saturday and Sunday, ``Weekday`` for every other value."""
    return F.when(_c(day_of_week).isin(*WEEKEND_DAYS), "Weekend").otherwise("Weekday")


def round_to_day(ts: Column | str) -> Column:
    """Date of the nearest midnight: up to 11:59:59 the same date, from 12:00:00 the next."""
    return F.to_date(_c(ts) + F.expr("INTERVAL 12 HOURS"))
