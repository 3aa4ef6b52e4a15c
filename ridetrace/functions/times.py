"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName, as_column

ISO_TIME = "yyyy-MM-dd HH:mm:ss"
SUNDAY = 6
PEAK_HOURS = (6, 7, 8, 16, 17, 18)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def minutes_between(
    start: ColumnOrName, end: ColumnOrName, whole: bool = False
) -> Column:
    """Return the signed minutes from ``start`` to ``end``: fractional, or floored if ``whole``."""
    minutes = seconds_between(start, end) / 60
    return F.floor(minutes) if whole else minutes


def add_seconds(time: ColumnOrName, seconds: ColumnOrName | int) -> Column:
    """Add a signed number of whole seconds to ``time``."""
    offset_s = F.lit(seconds) if isinstance(seconds, int) else as_column(seconds)
    return as_column(time) + offset_s.cast("interval second")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the signed number of microseconds from the epoch to ``time``."""
    since_epoch = as_column(time) - F.expr(_EPOCH)
    return F.call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))


def period_number(time: ColumnOrName, length_s: int) -> Column:
    """Return the epoch-based index of the ``length_s``-second bucket containing ``time``."""
    return F.floor(seconds_between(F.expr(_EPOCH), time) / length_s)


def period_start(time: ColumnOrName, length_s: int) -> Column:
    """Floor ``time`` to the start of its ``length_s``-second bucket."""
    return add_seconds(F.expr(_EPOCH), period_number(time, length_s) * length_s)


def day_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return F.to_date(time).cast("timestamp_ntz")


def from_epoch_ms(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC wall-clock timestamp; return null on overflow."""
    return F.try_add(
        F.expr(_EPOCH), F.try_multiply(F.expr("INTERVAL '0.001' SECOND"), millis)
    )


def parse_time(text: ColumnOrName, pattern: str = ISO_TIME) -> Column:
    """Parse ``text`` as a timestamp using ``pattern``; return null if parsing fails.

    The text is parsed as UTC, so a time that falls in a daylight saving gap is kept as written.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
    return add_seconds(F.expr(_EPOCH), F.unix_seconds(instant))


def format_time(time: ColumnOrName, pattern: str = ISO_TIME) -> Column:
    """Format ``time`` as a string. Unlike ``date_format``, this ignores the session time zone."""
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    return F.when(F.isnotnull(time), F.to_csv(F.struct(time), options))


def ten_minute_slot(time: ColumnOrName) -> Column:
    """Return the ten-minute slot of the day as three digits: 06:13:04 gives ``061``."""
    return F.lpad(
        (F.hour(time) * 10 + F.floor(F.minute(time) / 10)).cast("string"), 3, "0"
    )


def whole_minutes_s(minutes: ColumnOrName) -> Column:
    """Round ``minutes`` to the nearest integer (half to even) and convert it to seconds."""
    return F.rint(minutes).cast("bigint") * 60


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= SUNDAY - 1


def is_peak(time: ColumnOrName) -> Column:
    """Return whether ``time`` falls in the morning or evening peak hours."""
    return F.hour(time).isin(*PEAK_HOURS)
