"""Date and time expressions for the road network's local time, independent of the session time zone."""

LOCAL_ZONE = "Europe/Amsterdam"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds between two wall-clock timestamps."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def minutes_between(start: str, end: str) -> str:
    """Return the minutes between two wall-clock timestamps to six decimals, avoiding decimal division."""
    return f"CAST(({end} - {start}) / 60 AS decimal(18,6))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours between two wall-clock timestamps."""
    return f"(CAST({seconds_between(start, end)} AS double) / 3600)"


def to_local_time(instant: str) -> str:
    """Convert an instant to local wall-clock time."""
    utc = f"{_EPOCH} + unix_micros({instant}) * INTERVAL '0.000001' SECOND"
    return f"convert_timezone('UTC', '{LOCAL_ZONE}', {utc})"


def first_utc_time(local: str) -> str:
    """Convert a local time to UTC, using the earlier occurrence if it is ambiguous.

    Nonexistent times in the spring DST gap use the standard (winter) offset.
    """
    return f"convert_timezone('{LOCAL_ZONE}', 'UTC', {local})"


def last_utc_time(local: str) -> str:
    """Convert like ``first_utc_time``, but use the later occurrence in the autumn DST overlap."""
    earlier_utc = first_utc_time(local)
    later_utc = f"{earlier_utc} + INTERVAL 1 HOUR"
    return f"IF(convert_timezone('UTC', '{LOCAL_ZONE}', {later_utc}) = {local}, {later_utc}, {earlier_utc})"


def utc_to_instant(utc_time: str) -> str:
    """Convert a UTC wall-clock timestamp to an instant."""
    return f"timestamp_seconds({seconds_between(_EPOCH, utc_time)})"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'MM')"


def is_workday(day: str) -> str:
    """Check whether a date falls on Monday to Friday. Holidays are not excluded."""
    return f"(weekday({day}) < 5)"


def calendar_parts(day: str) -> dict[str, str]:
    """Extract calendar year, month, ISO week and ISO weekday: 30 December 2024 is year 2024, week 1."""
    return {
        "year": f"CAST(year({day}) AS smallint)",
        "month": f"CAST(month({day}) AS smallint)",
        "iso_week": f"CAST(weekofyear({day}) AS smallint)",
        "iso_weekday": f"CAST(weekday({day}) + 1 AS smallint)",
    }
