"""Date and timestamp helpers. Neither system records a time zone, so none of these depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_format,
    explode,
    hour,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    regexp_substr,
    sequence,
    trunc,
    when,
)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DISPLAY_FORMAT = "dd-MM-yyyy"

# Timestamp formats in staged text: as exported by the databases, and as reformatted by a spreadsheet.
_DATABASE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_SPREADSHEET_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"

_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of a day as a timestamp literal that supports predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def is_in_date_range(
    moment: Column, start: date, end: date, end_included: bool
) -> Column:
    """Check whether a timestamp falls within a date range. The start is always inclusive."""
    before_end = moment <= midnight(end) if end_included else moment < midnight(end)
    return (moment >= midnight(start)) & before_end


def try_parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, allowing single-digit months and days. Return null for other formats or invalid dates."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def format_display_date(day: Column) -> Column:
    """Format a date as ``DD-MM-YYYY``."""
    return date_format(day, DISPLAY_FORMAT)


def try_parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` or ``DD/MM/YYYY HH:MM``. Other formats and invalid times return null."""
    normalized = regexp_replace(text, _SPREADSHEET_TIME_PATTERN, "$3-$2-$1 $4:00")
    return regexp_substr(normalized, lit(_DATABASE_TIME_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def truncate_to_day(moment: Column) -> Column:
    """Return the date part of a timestamp."""
    return moment.cast("date")


def truncate_to_month(moment: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(moment), "month")


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return explode(
        sequence(truncate_to_day(midnight(start)), truncate_to_day(midnight(end)))
    )


def truncate_to_slot(moment: Column, minutes: int) -> Column:
    """Truncate a timestamp to the start of its time slot. Slots are aligned to the hour."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"slots of {minutes} minutes do not divide the hour")
    minute = F.minute(moment)
    since_midnight = make_dt_interval(lit(0), hour(moment), minute - minute % minutes)
    return truncate_to_day(moment).cast("timestamp_ntz") + since_midnight


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(midnight(_EPOCH), moment)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def descending_time_key(moment: Column) -> Column:
    """Return a sort key that orders timestamps newest first, for use in structs, where ``desc`` is not allowed."""
    return midnight(_EPOCH) - moment


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division; ``/`` would convert to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
