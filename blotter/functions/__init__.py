"""Column expressions shared by the jobs; all are built-in Spark functions (no Python UDFs)."""

from blotter.functions.calendar import (
    TS_LAYOUT, WEEKDAYS, day_decade, day_part, parse_wallclock, round_to_day, time_is_valid,
    weekday_number, weekend_flag,
)
