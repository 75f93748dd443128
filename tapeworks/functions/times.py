"""UTC time arithmetic on epoch milliseconds, independent of the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# A timestamp is 64 bits of microseconds. The last month is left for the bounds of periods and windows.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - 32 * DAY


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a naive time is taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def epoch_ms(moment: datetime) -> int:
    return (as_utc(moment) - _EPOCH) // timedelta(milliseconds=1)


def valid_epoch_ms(ms: Column) -> Column:
    """Null for a clock reading that no timestamp can hold, some 292,000 years from 1970."""
    return when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), ms)


def time_order(label: str) -> tuple[int, str]:
    """A sort key for dates and hours as text, whose years may have a sign or over four digits."""
    year, month, rest = label.rsplit("-", 2)
    return int(year), month + rest


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """The greatest multiple of ``step`` that does not exceed the integer ``value``."""
    return value - pmod(value, step)


def period_start(ms: Column, width_ms: int | Column) -> Column:
    """The start, as a timestamp, of the epoch-aligned period that holds ``ms``."""
    return timestamp_millis(floor_to_multiple(ms, width_ms))


def truncate_to_second(ms: Column) -> Column:
    """A message's clock reading as a timestamp without its milliseconds."""
    return period_start(valid_epoch_ms(ms), SECOND)


def utc_date(ms: Column) -> Column:
    return date_from_unix_date((floor_to_multiple(ms, DAY) / DAY).cast("int"))


def partition_columns(instant: Column) -> dict[str, Column]:
    """The zero-padded UTC year, month, day and hour that name an archive folder."""
    ms = unix_millis(instant)
    date = utc_date(ms)
    return {
        "year": _zero_pad(F.year(date), 4),
        "month": _zero_pad(F.month(date), 2),
        "day": _zero_pad(dayofmonth(date), 2),
        "hour": _format_time_field(ms, HOUR, 24),
    }


def partition_date() -> Column:
    """The day of a row's archive folder as ``yyyy-MM-dd`` text."""
    return concat_ws("-", "year", "month", "day")


def format_utc_timestamp(instant: Column) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    ms = unix_millis(instant)
    return concat(
        utc_date(ms).cast("string"),
        lit(" "),
        _format_time_field(ms, HOUR, 24),
        lit(":"),
        _format_time_field(ms, MINUTE, 60),
        lit(":"),
        _format_time_field(ms, SECOND, 60),
    )


def format_utc_hour(instant: Column) -> Column:
    """The instant's UTC hour as ``yyyy-MM-ddTHH``, which fits a path."""
    ms = unix_millis(instant)
    return concat(
        utc_date(ms).cast("string"), lit("T"), _format_time_field(ms, HOUR, 24)
    )


def parse_utc_timestamp(text: Column) -> Column:
    """The inverse of :func:`utc_text`; null for any other text."""
    well_formed = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, concat(text, lit("Z"))).try_cast("timestamp")


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO 8601 date and time, UTC unless it names an offset; null for any other text."""
    local = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return (
        when(text.rlike(local + r"(Z|[+-]\d\d(:?\d\d)?)\z"), text)
        .when(text.rlike(local + r"\z"), concat(text, lit("Z")))
        .try_cast("timestamp")
    )


def _format_time_field(ms: Column, unit_ms: int, units_per_turn: int) -> Column:
    return _zero_pad(pmod(floor(pmod(ms, DAY) / unit_ms), units_per_turn), 2)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
