"""Instants, local days and weeks. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import _col

# Health export wall time with its UTC offset, e.g. 2024-01-01 23:30:00 -0800.
EXPORT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

# ISO-8601 text as browsers write it: 2024-01-10T00:00:00.000Z.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_ISO_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

# Expiry shown to clinicians: medium date and short time, e.g. Jan 5, 2024, 3:07 PM.
EXPIRY_DISPLAY_FORMAT = "MMM d, yyyy, h:mm a"


def export_instant(c) -> Column:
    """UTC instant of a strictly formatted export time with a real calendar time, else null."""
    c = _col(c)
    return F.when(c.rlike(EXPORT_TIME_REGEX), F.try_to_timestamp(c, F.lit(EXPORT_TIME_FORMAT)))


def export_offset_minutes(c) -> Column:
    """The '+hhmm' offset of a strictly formatted export time, in minutes; else null."""
    c = _col(c)
    tail = F.substring(c, -5, 5)
    minutes = F.substring(tail, 2, 2).try_cast("int") * 60 + F.substring(tail, 4, 2).try_cast("int")
    signed = F.when(F.substring(tail, 1, 1) == "-", -minutes).otherwise(minutes)
    return F.when(c.rlike(EXPORT_TIME_REGEX), signed)


def shift_minutes(ts, minutes) -> Column:
    """Instant moved by a number of minutes; used to get local wall time in UTC terms."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + _col(minutes).cast("long") * F.lit(60_000_000))


def local_day(ts, offset_min) -> Column:
    """Calendar date of an instant at a given UTC offset."""
    return F.to_date(shift_minutes(ts, offset_min))


def week_start(day) -> Column:
    """Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(day)))


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def truncate_ms(ts) -> Column:
    return F.date_trunc("millisecond", _col(ts))


def parse_iso(c) -> Column:
    """Instant of ISO-8601 text, truncated to milliseconds; null if unreadable."""
    c = _col(c)
    return F.when(c.rlike(_ISO_REGEX), truncate_ms(c.try_cast("timestamp")))


def iso_text(ts) -> Column:
    """UTC ISO-8601 text with milliseconds, as stored in browser code lists."""
    return F.date_format(_col(ts), ISO_UTC_FORMAT)


def expiry_display(ts) -> Column:
    return F.date_format(_col(ts), EXPIRY_DISPLAY_FORMAT)


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def whole_days_between(later, earlier) -> Column:
    """Floor of the difference in days."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("int")


def ts_lit(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")
