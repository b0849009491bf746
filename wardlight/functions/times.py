"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    instr,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(span: timedelta) -> int:
    """Convert ``span`` to microseconds."""
    return span // timedelta(microseconds=1)


def interval(span: timedelta) -> str:
    """Format ``span`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(span)} microseconds"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if invalid. Assume UTC when no time zone is given.

    Spark's cast validates the date but also accepts a year or a time on its own. Checking two separator
    positions rejects those inputs at a fraction of the cost of a regex.
    """
    has_date_and_time = (instr(text, "T") == 11) & (substring(text, 17, 1) == ":")
    # Spark resolves "Z" twice as fast as the equivalent "+00:00" offset.
    with_timezone = (
        when(text.endswith("+00:00"), replace(text, lit("+00:00"), lit("Z")))
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(has_date_and_time, with_timezone.try_cast("timestamp"))


def shift_time(timestamp: Column | str, span: timedelta) -> Column:
    """Add ``span``, which may be negative, to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros(span))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``period``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(period))))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the ``period`` containing ``timestamp``, counted from the epoch."""
    return call_function(
        "div", unix_micros(floor_time(timestamp, period)), lit(micros(period))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", period_number(timestamp, SECOND), epoch).cast(
        "string"
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a string produced by `format_utc_timestamp`."""
    return concat(text, lit("Z")).cast("timestamp")
