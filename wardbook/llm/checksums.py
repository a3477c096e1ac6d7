"""Column expressions that validate the check digits of account and ID numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(number: Column) -> Column:
    """Remove all non-digit characters from ``number``."""
    return F.regexp_replace(number, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of ``number`` pass the Luhn (mod 10) checksum."""

    def weight_digit(char: Column, index: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(
        F.split(F.reverse(extract_digits(number)), ""), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN (uppercase letters, digits and spaces) passes the length and mod-97 checks."""
    iban = F.replace(account, F.lit(" "))
    chars = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(iban).between(15, 34) & (
        F.aggregate(chars, F.lit(0), update_remainder) == 1
    )
