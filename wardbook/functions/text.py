"""Expressions that format identifiers, zip codes and charges for discharge abstracts."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The state's placeholders for missing values, and the maximum charge allowed in a record.
UNKNOWN_SSN = "000000001"
UNKNOWN_ZIP = "XXXXX"
MAX_CHARGE = 9_999_999


def record_number(ssn: Column | str) -> Column:
    """The abstract record number: the social security number as written."""
    return F.coalesce(ssn, F.lit(UNKNOWN_SSN))


def bare_ssn(ssn: Column | str) -> Column:
    """Return the SSN without dashes, or ``UNKNOWN_SSN`` if null."""
    return F.replace(record_number(ssn), F.lit("-"), F.lit(""))


def patient_zip(zip_code: Column | str) -> Column:
    """Return the patient's full zip code, or ``UNKNOWN_ZIP`` if null."""
    return F.coalesce(zip_code, F.lit(UNKNOWN_ZIP))


def strip_zip_extension(zip_code: Column | str) -> Column:
    """Remove the four-digit extension from a zip code."""
    return F.substring(zip_code, 1, 5)


def facility_number(facility_id: Column | str, length: int) -> Column:
    """Return the last ``length`` characters of a facility ID, or an empty string if null."""
    return F.coalesce(F.right(facility_id, F.lit(length)), F.lit(""))


def normalize_county_name(county: Column | str) -> Column:
    """Remove " County" from a county name to match the gazetteer."""
    return F.replace(county, F.lit(" County"), F.lit(""))


def cap_charge(amount: Column) -> Column:
    """Truncate an amount toward zero to whole dollars and cap it at ``MAX_CHARGE``. Nulls are preserved."""
    return F.when(amount > MAX_CHARGE, MAX_CHARGE).otherwise(amount.cast("bigint"))


def to_ascii(text: Column | str) -> Column:
    """Strip accents using canonical decomposition (NFD) and drop any remaining non-ASCII characters."""
    accented_chars, ascii_chars = _build_ascii_translation()
    return F.regexp_replace(
        F.translate(text, accented_chars, ascii_chars), r"\P{ASCII}", ""
    )


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map decomposable characters to their ASCII base characters."""
    # All such characters are in the Basic Multilingual Plane.
    decomposed = {
        char: unicodedata.normalize("NFD", char)
        for char in map(chr, range(0x80, 0x10000))
    }
    base_by_char = {
        char: parts[0] for char, parts in decomposed.items() if parts[0].isascii()
    }
    return "".join(base_by_char), "".join(base_by_char.values())
