"""Date and time expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulfil.functions.numeric import operand

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def day_name(day: Column | str) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(day))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(day, DAY_NAMES.index("Sunday") - F.weekday(day))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-03``."""
    return F.date_format(day, "yyyy-MM")


def year_quarter(day: Column | str) -> Column:
    """Format a date as year and quarter, e.g. ``2024-Q1``."""
    return F.concat(F.year(day), F.lit("-Q"), F.quarter(day))


def midnight_utc(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def hour_start_utc(timestamp: Column | str) -> Column:
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(operand(end)) - F.unix_micros(operand(start))
