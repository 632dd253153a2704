"""UTC time arithmetic, parsing and formatting.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so a job produces the same result in any session.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date, hours and minutes, then optional seconds, fraction and "Z".
_ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?Z?\z"
_MINUTE_LENGTH = len("2024-10-25T03:00")
_SECOND_LENGTH = len("2024-10-25T03:00:00")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def period_number(time: Column | str, interval: timedelta) -> Column:
    """Return the index of the interval containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(time), to_micros(interval))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(interval))))


def ceil_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(to_micros(interval))))


def shift(time: Column | str, interval: timedelta, n: Column | int = 1) -> Column:
    """Shift a timestamp by ``n`` intervals of elapsed time; a day is always 24 hours."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(n).cast("long") * to_micros(interval)
    )


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in whole units, rounded down."""
    diff_micros = F.unix_micros(end) - F.unix_micros(start)
    return (
        diff_micros if unit == MICROSECOND else floor_div(diff_micros, to_micros(unit))
    )


def period_boundaries_between(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Return multiples of ``step`` in ``[start, end)`` as epoch microseconds, or null if none."""
    first = F.unix_micros(ceil_time(start, step))
    last = F.unix_micros(end) - 1
    return F.when(first <= last, F.sequence(first, last, F.lit(to_micros(step))))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def format_utc_hour(time: Column | str) -> Column:
    """Format the UTC hour as a path-safe string, such as ``2030-01-31T09``."""
    return F.substring_index(iso_minutes(time), ":", 1)


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def wall_clock(time: Column | str, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as ``TIMESTAMP_NTZ`` truncated to seconds."""
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.unix_seconds(time)
    )
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hours_in_day(date: Column | str, zone: str) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on a DST transition."""

    def get_day_start(day: Column | str) -> Column:
        time_of_day = [F.lit(0)] * 3
        return F.make_timestamp(
            F.year(day), F.month(day), F.day(day), *time_of_day, F.lit(zone)
        )

    return elapsed(get_day_start(date), get_day_start(F.date_add(date, 1)), HOUR)


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss[.fraction]][Z]`` as UTC, returning null if invalid."""
    stripped = F.rtrim(text, F.lit("Z"))
    suffix = F.when(F.octet_length(stripped) == _MINUTE_LENGTH, ":00Z").otherwise("Z")
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        F.concat(stripped, suffix).try_cast("timestamp_ltz"),
    )


def _format_iso(time: Column | str, length: int) -> Column:
    return F.replace(
        wall_clock(time).cast("string").substr(1, length), F.lit(" "), F.lit("T")
    )


def iso_seconds(time: Column | str) -> Column:
    """Format a timestamp in UTC for record keys, such as ``2024-10-25T03:00:00Z``."""
    return F.concat(_format_iso(time, _SECOND_LENGTH), F.lit("Z"))


def iso_minutes(time: Column | str) -> Column:
    """Format a timestamp in UTC for market requests, such as ``2024-10-25T03:00``."""
    return _format_iso(time, _MINUTE_LENGTH)
