"""Strict parsers for the timestamps, dates and amounts that extracts store as strings.

Spark's casts are lenient (they trim whitespace and accept ``2020-6-1``), so each parser first matches
the whole string against a pattern. Invalid input returns null. Results do not depend on the session's
time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
TIMESTAMP_STRING_LENGTH = len("YYYY-MM-DDTHH:MM:SSZ")
MONEY_TYPE = "decimal(24,2)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\dZ"
_AMOUNT_PATTERN = r"-?\d{1,12}(\.\d\d?)?"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the whole string matches ``pattern``, or null for null input."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def _read(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.when(
        is_full_match(text, pattern), F.col(text) if isinstance(text, str) else text
    ).try_cast(data_type)


def valid_time(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SSZ`` string as a timestamp."""
    return _read(text, _TIMESTAMP_PATTERN, "timestamp_ltz")


def valid_date(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date."""
    return _read(text, _DATE_PATTERN, "date")


def valid_amount(text: Column | str) -> Column:
    """Parse an exact decimal with an optional minus sign, 1 to 12 integer digits and up to two decimal places."""
    return _read(text, _AMOUNT_PATTERN, "decimal(14,2)")


def _parse_compact_date(
    text: Column | str, year_at: int, month_at: int, day_at: int
) -> Column:
    parts = (
        F.substring(text, year_at, 4),
        F.substring(text, month_at, 2),
        F.substring(text, day_at, 2),
    )
    return F.when(F.length(text) == 8, valid_date(F.concat_ws("-", *parts)))


def date_from_mdy(text: Column | str) -> Column:
    """Parse an ``MMDDYYYY`` string as a date."""
    return _parse_compact_date(text, year_at=5, month_at=1, day_at=3)


def date_from_ymd(text: Column | str) -> Column:
    """Parse a ``YYYYMMDD`` string as a date."""
    return _parse_compact_date(text, year_at=1, month_at=5, day_at=7)


# Parsers for the date formats used by billing systems, in the order they are tried.
DATE_PARSERS = {
    "MMDDYYYY": date_from_mdy,
    "YYYYMMDD": date_from_ymd,
    "YYYY-MM-DD": valid_date,
}


def mixed_form_date(text: Column | str) -> Column:
    """Parse a date using the first format in ``DATE_PARSERS`` that yields a valid result."""
    return F.coalesce(*(parse(text) for parse in DATE_PARSERS.values()))


def detect_date_format(text: Column | str) -> Column:
    """Return the name of the format that ``mixed_form_date`` uses, or ``invalid`` if none matches."""
    matches = (
        F.when(parse(text).isNotNull(), format_name)
        for format_name, parse in DATE_PARSERS.items()
    )
    return F.coalesce(*matches, F.lit("invalid"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, the inverse of ``valid_time``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    formatted = F.format_string(
        "%sT%02d:%02d:%02dZ", utc_date(timestamp).cast("string"), *time_parts
    )
    return F.when(second_of_day.isNotNull(), formatted)


def total_amount(amount: Column | str) -> Column:
    """Aggregate amounts to an exact decimal sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)
