"""Timestamp expressions. Logs store TIMESTAMP values; all derived tables store TIMESTAMP_NTZ values in UTC."""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000

# The format used by nearly all sources, then the full ISO 8601 syntax: a calendar, week or ordinal date, a time with
# optional minutes, seconds and fraction, and an offset, each with or without separators.
_COMMON_ISO_PATTERN = r"^\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d+)?"
_FULL_ISO_PATTERN = re.compile(
    r"^(?P<year>\d{4})-?(?:(?P<month>\d\d)-?(?P<day>\d\d)|W(?P<week>\d\d)-?(?P<weekday>[1-7])|(?P<ordinal>\d{3}))"
    r"(?:[Tt ](?P<hour>\d\d)(?::?(?P<minute>[0-5]\d)(?::?(?P<second>[0-5]\d))?)?(?:[.,](?P<fraction>\d+))?"
    r"(?:[Zz]|(?P<sign>[+-])(?P<zonehour>[01]\d)(?::?(?P<zoneminute>[0-5]\d))?)?)?"
)

# Years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. Naive datetimes are assumed to be in UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_literal(dt: datetime | None) -> Column:
    """Return ``dt`` as a TIMESTAMP_NTZ literal in UTC."""
    return F.lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC. A cast would depend on the session time zone and its DST rules."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def since_epoch(column: str) -> Column:
    """Return the interval from the Unix epoch to a TIMESTAMP_NTZ value."""
    return F.col(column) - _epoch()


def interval_to_hours(interval: Column) -> Column:
    """Convert an interval to hours. Avoids ``timestamp_diff``, which depends on the session time zone."""
    microseconds = (interval.cast("decimal(18,6)") * 1_000_000).cast("bigint")
    return microseconds / _MICROS_PER_HOUR


def ntz_to_date(timestamp: Column | str) -> Column:
    """Return the date of a TIMESTAMP_NTZ value."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days between two TIMESTAMP_NTZ values, so 23:59 to 00:01 is one day."""
    return F.datediff(ntz_to_date(end), ntz_to_date(start))


def hours_interval(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ value with microsecond precision, e.g. ``2025-03-01 08:00:05.120000``.

    Avoids ``date_format``, which shifts timestamps that fall in the session time zone's DST gap.
    """
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def _timestamp_from_iso_groups(groups: Column) -> Column:
    """Build a timestamp from ``_FULL_ISO_PATTERN`` capture groups, or return null if the date or hour is invalid."""
    text_parts = {
        name: groups[index - 1] for name, index in _FULL_ISO_PATTERN.groupindex.items()
    }
    int_parts = {
        name: F.concat(F.lit("0"), digits).try_cast("int")
        for name, digits in text_parts.items()
    }

    def make_date(month: Column, day: Column) -> Column:
        return F.concat_ws("-", text_parts["year"], month, day).try_cast("date")

    week_date = F.date_add(
        F.trunc(make_date(F.lit(1), F.lit(4)), "week"),
        7 * int_parts["week"] + int_parts["weekday"] - 8,
    )
    ordinal_date = F.date_add(make_date(F.lit(1), F.lit(1)), int_parts["ordinal"] - 1)
    date = (
        F.when(
            text_parts["month"] != "", make_date(text_parts["month"], text_parts["day"])
        )
        .when(F.weekofyear(week_date) == int_parts["week"], week_date)
        .when(F.year(ordinal_date) == int_parts["year"], ordinal_date)
    )
    unit_seconds = (
        F.when(text_parts["second"] != "", 1)
        .when(text_parts["minute"] != "", 60)
        .otherwise(3600)
    )
    fraction = F.concat(F.lit("0."), F.rpad(text_parts["fraction"], 12, "0")).cast(
        "decimal(12, 12)"
    )
    seconds = (
        3600 * int_parts["hour"]
        + 60 * int_parts["minute"]
        + int_parts["second"]
        + fraction * unit_seconds
    )
    offset = F.when(text_parts["sign"] == "-", -60).otherwise(60) * (
        60 * int_parts["zonehour"] + int_parts["zoneminute"]
    )
    midnight_micros = (F.unix_date(date).cast("bigint") * 86_400 - offset) * 1_000_000
    return F.when(
        seconds <= 86_400,
        F.timestamp_micros(midnight_micros + (seconds * 1_000_000).cast("bigint")),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    pattern = _FULL_ISO_PATTERN.pattern.replace("(?P<", "(?<") + r"\z"
    groups = F.split(
        F.regexp_replace(
            text,
            pattern,
            "/".join(f"${{{name}}}" for name in _FULL_ISO_PATTERN.groupindex),
        ),
        "/",
    )
    return (
        # A cast is independent of the session time zone only when the offset is explicit.
        F.when(
            text.rlike(rf"{_COMMON_ISO_PATTERN}(Z|[+-]\d\d:\d\d)\z"),
            text.try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"{_COMMON_ISO_PATTERN}\z"),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .when(
            text.rlike(pattern),
            F.transform(F.array(groups), _timestamp_from_iso_groups)[0],
        )
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp. Return null if invalid."""
    millis = F.when(text.rlike(r"^-?\d+\z"), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis))
