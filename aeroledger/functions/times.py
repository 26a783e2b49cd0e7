"""Date and timestamp expressions. All of them use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.functions.text import ColumnOrName, column, is_full_match

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

DATE_PATTERN = r"\d{4}-\d\d-\d\d"

_DATE_PATTERN = rf"(?!0000){DATE_PATTERN}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = r"[0-5]\d"

# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string. Return null for any other format or an invalid date."""
    return F.when(is_full_match(text, _DATE_PATTERN), column(text).try_cast("date"))


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse the YYYY-MM-DD prefix of a string without time zone conversion. Return null if it is invalid."""
    return parse_iso_date(F.substring(text, 1, len("YYYY-MM-DD")))


def extract_last_date(text: ColumnOrName) -> Column:
    """Extract the last YYYY-MM-DD or YYYY.MM.DD date that appears in a path."""
    return parse_iso_date(
        F.translate(F.regexp_extract(text, r"\A.*(\d{4}[-.]\d\d[-.]\d\d)", 1), ".", "-")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a millisecond-precision timestamp, or null outside the years 1 to 9999.

    The fraction is rounded to microseconds before truncation, because 0.04 is stored as 0.03999996.
    """
    whole_seconds = F.floor(seconds)
    millis = F.floor(F.rint((seconds - whole_seconds) * MICROS_PER_SECOND) / 1000)
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_millis(whole_seconds * 1000 + millis),
    )


def parse_release_time(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS with an optional fraction and +HHMM or -HHMM offset, truncated to milliseconds.

    Timestamps without an offset are treated as UTC. Any other format gives null.
    """
    pattern = rf"{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}(?:\.\d+)?(?:[+-]{_HOUR_PATTERN}{_MINUTE_OR_SECOND_PATTERN})?"
    # Strip the offset and apply it arithmetically, because Spark rejects offsets beyond 18 hours.
    has_offset = F.substring(text, -5, 1).isin("+", "-")
    local_time = F.when(has_offset, F.left(text, F.length(text) - 5)).otherwise(
        column(text)
    )
    offset = F.when(has_offset, F.substring(text, -5, 5).try_cast("int")).otherwise(0)
    return F.when(is_full_match(text, pattern), _to_utc_timestamp(local_time, offset))


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset (Z, +HH, +HHMM or +HH:MM), truncated to milliseconds; else null."""
    pattern = rf"{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}(?::{_MINUTE_OR_SECOND_PATTERN}(?:[.,]\d+)?)?(?:Z|[+-]{_HOUR_PATTERN}(?::?{_MINUTE_OR_SECOND_PATTERN})?)"
    parts_pattern = r"\A(.{16})([\d:.,]*)(.*)"
    seconds = F.regexp_replace(
        F.translate(F.regexp_extract(text, parts_pattern, 2), ",", "."), r"\A\z", ":00"
    )
    offset = F.rpad(
        F.translate(F.regexp_extract(text, parts_pattern, 3), "Z:", "+"), 5, "0"
    ).try_cast("int")
    return F.when(
        is_full_match(text, pattern),
        _to_utc_timestamp(F.concat(F.substring(text, 1, 16), seconds), offset),
    )


def _to_utc_timestamp(local_time: Column, offset: Column) -> Column:
    """Convert a local time string and its UTC `offset`, a signed HHMM integer, to a millisecond-precision timestamp."""
    offset_minutes = offset - (offset / 100).cast("long") * 40
    local_as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    return F.timestamp_millis(F.unix_millis(local_as_utc) - offset_minutes * 60_000)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, such as 2026-03-02T04:48:37.189769+00:00. A zero fraction is omitted."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.replace(
        F.btrim(F.to_json(F.array(timestamp), options), F.lit('["]')),
        F.lit(".000000"),
        F.lit(""),
    )


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def format_iso_millis(dt: datetime) -> str:
    """A run time as documents record it, such as 2026-03-15T06:00:00.000Z."""
    return to_utc(dt).isoformat(timespec="milliseconds") + "Z"
