"""Date parsing and UTC calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column

_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_SECONDS_PER_DAY = 86_400


def format_iso_date(date: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return column(date).cast("string")


def format_iso_month(date: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(format_iso_date(date), "-", 2)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    time_suffix = F.format_string(
        "_%02d%02d%02d",
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.concat(F.date_format(utc_date(timestamp), "yyyyMMdd"), time_suffix)


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a day/month/year date, returning null for other formats and invalid dates."""
    reordered = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.when(column(text).rlike(_DAY_FIRST_PATTERN), reordered.try_cast("date"))


def parse_mixed_date(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp as a date, converting offsets to UTC and falling back to day/month/year."""
    text = column(text)
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    return (
        F.when(
            text.rlike(rf"{_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?\z"),
            text.try_cast("timestamp_ntz").cast("date"),
        )
        .when(
            text.rlike(
                rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"
            ),
            utc_date(with_seconds.try_cast("timestamp")),
        )
        .otherwise(parse_day_first(text))
    )
