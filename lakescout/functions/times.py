"""Arithmetic on timezone-naive UTC timestamps.

Many Spark date functions convert these values through the session time zone, which shifts
timestamps that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

MICROS_PER_SECOND = 1_000_000

# ISO 8601 date and time. Groups: local time, offset sign, offset hours, offset minutes.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)


def to_naive_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def utc_now() -> datetime:
    """Return the current naive UTC time, truncated to seconds."""
    return to_naive_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def epoch_seconds(time: datetime) -> int:
    """Return the number of whole seconds since the Unix epoch."""
    return (to_naive_utc(time) - _EPOCH) // timedelta(seconds=1)


def timestamp_literal(time: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(time).isoformat()).cast("timestamp_ntz")


def units_between(start: Column, end: Column, unit: timedelta = _MICROSECOND) -> Column:
    """Return the number of whole units from ``start`` to ``end``; microseconds by default."""
    return call_function("div", end - start, lit(unit))


def ntz_to_timestamp(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type a watermark accepts."""
    return timestamp_micros(units_between(timestamp_literal(_EPOCH), time))


def timestamp_to_ntz(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + lit(_MICROSECOND) * unix_micros(instant)


def ceil_to_interval(time: Column, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the Unix epoch."""
    micros_to_boundary = pmod(
        units_between(time, timestamp_literal(_EPOCH)), lit(seconds * MICROS_PER_SECOND)
    )
    return time + lit(_MICROSECOND) * micros_to_boundary


def clock_text(time: Column) -> Column:
    """Format a timestamp like ``2025-06-01 08:30:00``."""
    return substring_index(time.cast("string"), ".", 1)


def iso_text(time: Column) -> Column:
    """Format a timestamp like ``2025-06-01T08:30:00+00:00``, padding any fraction to six digits."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("2025-06-01T08:30:00.000000"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC. No offset means UTC; invalid input yields null."""
    local, sign, hours, minutes = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, n) for n in (1, 2, 3, 4)
    )
    offset = make_dt_interval(
        hours=concat(sign, lit("0"), hours).cast("int"),
        mins=concat(sign, lit("0"), minutes).cast("int"),
    )
    return replace(local, lit(","), lit(".")).try_cast("timestamp_ntz") - offset
