"""Column expressions for timezone-naive (wall-clock) timestamps.

Sales timestamps have no time zone. ``date_format``, ``date_trunc`` and ``try_to_timestamp`` convert
through the session time zone and shift nonexistent local times, such as those in a DST gap, so
they are never used to produce output values here.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names as stored in ``day_of_week``, in report order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIME_SHAPE = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null for invalid input.

    Without a ``time_format``, the input must match ``yyyy-MM-dd HH:mm:ss`` exactly; a plain cast
    would also accept a truncated value such as ``2011-10``.
    """
    if time_format is None:
        return F.when(text.rlike(_TIME_SHAPE), text.try_cast("timestamp_ntz"))
    pattern = F.lit(time_format)
    is_valid = F.try_to_timestamp(text, pattern).isNotNull()
    return F.to_timestamp_ntz(F.when(is_valid, text), pattern)


def normalize_timestamp(text: Column, time_format: str) -> Column:
    """Reformat ``text`` as ``yyyy-MM-dd HH:mm:ss``.

    Return null unless the entire string is a valid timestamp in ``time_format``.
    """
    # Spark accepts any number of digits for a single pattern letter, so restrict it to one or two.
    regex = ""
    for token in (
        match[0] for match in re.finditer(r"'[^']*'|\[.*\]|(.)\1*", time_format)
    ):
        if token in ("M", "d", "H", "h", "m", "s"):
            regex += r"\d\d?"
        elif token[0] in "ydHhms" or token == "MM":
            regex += rf"\d{{{len(token)},}}"
        else:
            regex += (
                ".*" if token[0].isalpha() or token[0] in "'[" else re.escape(token)
            )
    timestamp = parse_timestamp(F.when(text.rlike(rf"^{regex}\z"), text), time_format)
    normalized = F.substring_index(timestamp.cast("string"), ".", 1)
    return F.when(normalized.rlike(_TIME_SHAPE), normalized)


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of the month, as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, e.g. ``2011-01``."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def weekday_name(timestamp: Column) -> Column:
    """Return the full English weekday name for ``timestamp``."""
    return F.lit(list(WEEKDAYS))[F.weekday(timestamp)]


def weekday_number(day_name: Column) -> Column:
    """Map a weekday name to 1 (Monday) through 7 (Sunday), or 0 for an unknown name."""
    return F.array_position(F.lit(list(WEEKDAYS)), day_name)
