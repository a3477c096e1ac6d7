"""Date, age and length-of-stay expressions that follow the state's reporting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFANT_DAYS = 366
DAYS_PER_DECADE = 3652.5


def format_mdy(day: Column | str) -> Column:
    """Format a date as ``MMDDYYYY``."""
    return F.date_format(day, "MMddyyyy")


def format_ymd(day: Column | str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.date_format(day, "yyyyMMdd")


def weekday_code(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Saturday) to 6 (Friday)."""
    return F.dayofweek(day) % 7


def stay_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count calendar days from ``start_date`` to ``end_date``; negative if the end precedes the start."""
    return F.datediff(end_date, start_date)


def at_least_one_day(days: Column) -> Column:
    """Clamp a day count to at least 1, so a same-day stay counts as one day. Nulls are preserved."""
    return F.when(days < 1, 1).otherwise(days)


def age_in_days(birth_date: Column | str, day: Column | str) -> Column:
    """Return an infant's age in days (at least 1), or 0 for non-infants and null dates."""
    age_days = F.datediff(day, birth_date)
    return F.when(age_days < INFANT_DAYS, at_least_one_day(age_days)).otherwise(0)


def age_in_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age in completed years. Negative ages are truncated toward zero.

    A 29 February birthday falls on 28 February in non-leap years.
    """
    years = F.year(day) - F.year(birth_date)
    days_since_birthday = F.datediff(day, F.add_months(birth_date, years * 12))
    return (
        F.when((years > 0) & (days_since_birthday < 0), years - 1)
        .when((years < 0) & (days_since_birthday > 0), years + 1)
        .otherwise(years)
    )


def age_in_decades(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age in fractional decades, for use as a continuous model feature."""
    return F.datediff(day, birth_date) / DAYS_PER_DECADE


def age_band(years: Column, width: int) -> Column:
    """Return the state's age category: ``(years + 1) // width``, zero-padded to two characters."""
    band = F.floor((years + 1) / width).cast("string")
    return F.lpad(band, F.greatest(F.length(band), F.lit(2)), "0")
