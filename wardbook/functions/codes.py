"""The state's code sets, and expressions that map source values to them.

Matching is case- and whitespace-sensitive unless a function documents otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.literals import string_array, string_map

UNKNOWN_GROUP = "99"
ETHNICITY_CODES = {"hispanic": "E1", "nonhispanic": "E2"}
RACE_CODES = {
    "native": "R1",
    "asian": "R2",
    "black": "R3",
    "hawaiian": "R4",
    "white": "R5",
    "other": "R9",
}

# Postal abbreviations of the fifty states.
STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}

# Spoken languages as (name, reporting code, speakers per thousand residents).
LANGUAGES = (
    ("English", "ENG", 582),
    ("Spanish", "SPA", 288),
    ("Mandarin", "CMN", 32),
    ("Tagalog", "TGL", 22),
    ("Vietnamese", "VIE", 15),
    ("Korean", "KOR", 10),
    ("Farsi", "PES", 5),
    ("Armenian", "ARM", 5),
    ("Arabic", "ARA", 5),
    ("Hindi", "HIN", 5),
)
LANGUAGE_CODES = {language: code for language, code, _ in LANGUAGES}
LANGUAGE_WEIGHTS = {language: weight for language, _, weight in LANGUAGES}

# Payer categories of government programs, keyed by lowercase name. Dual eligibles report as Medicare.
GOVERNMENT_CATEGORIES = {
    "medicare": "01",
    "medi-cal": "02",
    "medical": "02",
    "dual eligible": "01",
}
MEDI_CAL = "02"
PRIVATE_COVERAGE = "03"
OTHER_GOVERNMENT = "06"
OTHER_INDIGENT = "07"
SELF_PAY = "08"
OTHER_PAYER = "09"
UNINSURED_CATEGORIES = (OTHER_INDIGENT, SELF_PAY, OTHER_PAYER)

# Coverage types by plan type. Only licensed managed care (1) reports a plan number.
COVERAGE_TYPES = {"HMO": "1", "PPO": "2", "EPO": "2", "POS": "2"}
NO_COVERAGE = "0"
COVERAGE_TYPES_WITHOUT_PLAN = (NO_COVERAGE, "2", "3")

# Plan numbers of the licensed insurers, keyed by name. Jobs accept a custom mapping for other insurers.
PLAN_CODES = {
    "Brevanta": "0476",
    "Corlune": "0043",
    "Drusel": "0126",
    "Fenqua": "0176",
    "Galmir": "0152",
    "Ithora": "0303",
    "Jorvel": "0055",
}
NO_PLAN = "0000"

# Allowed values of the administrative fields.
ACUTE_CARE = "1"
ADMISSION_TYPES = ("1", "2", "3", "4", "5", "9")
EMERGENCY_ADMISSION, NEWBORN_ADMISSION = "1", "4"
POINTS_OF_ORIGIN = ("1", "2", "4", "5", "6", "8", "D", "E", "F", "G")
NEWBORN_POINTS_OF_ORIGIN = ("5", "6")
EMERGENCY_ROUTES = ("1", "2")
DIRECT_ROUTE = "3"
RESUSCITATION_ORDERS = ("Y", "N")
DISPOSITIONS = tuple(
    "00 01 02 03 04 05 06 07 20 21 43 50 51 61 62 63 64 65 66 69 70 "
    "81 82 83 84 85 86 87 88 89 90 91 92 93 94 95".split()
)

# Source codes of delivery procedures and their diagnosis-related groups (DRGs), in ascending precedence.
BIRTH = "66348005"
EPISIOTOMY = "85548006"
CESAREAN = "11466000"
DELIVERY_GROUPS = {BIRTH: "807", EPISIOTOMY: "768", CESAREAN: "788"}
CHILDBIRTH_CATEGORY = "14"

# Source codes of long-acting contraceptives, and their reporting codes with percentage weights.
COIL, IMPLANT = "65200003", "169553002"
CONTRACEPTIVE_DEVICES = {COIL: "coil", IMPLANT: "implant"}
CONTRACEPTIVE_RECODES = {
    COIL: {"0UH97HZ": 99, "0UH98HZ": 1},
    IMPLANT: {"0JHD3HZ": 10, "0JHF3HZ": 90},
}


def recode(
    value: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null or unmapped values."""
    return F.coalesce(F.try_element_at(string_map(mapping), value), F.lit(default))


def sex_code(gender: Column | str) -> Column:
    """Map gender to F or M, defaulting to U."""
    return recode(gender, {"F": "F", "M": "M"}, "U")


def ethnicity_code(ethnicity: Column | str) -> Column:
    """Map ethnicity to E1 or E2, defaulting to 99."""
    return recode(ethnicity, ETHNICITY_CODES, UNKNOWN_GROUP)


def race_code(race: Column | str) -> Column:
    """Map race to its code (R1 to R9), defaulting to 99."""
    return recode(race, RACE_CODES, UNKNOWN_GROUP)


def language_code(language: Column | str) -> Column:
    """Map a language to its three-letter code, defaulting to ``-``. Empty strings are preserved."""
    return recode(language, {**LANGUAGE_CODES, "": ""}, "-")


def payer_category(
    payer_name: Column | str,
    ownership: Column,
    other_government: str = OTHER_GOVERNMENT,
) -> Column:
    """Derive the payer category from ownership and, for government programs, the case-insensitive name."""
    government_category = recode(
        F.lower(payer_name), GOVERNMENT_CATEGORIES, other_government
    )
    ownership_category = recode(
        ownership, {"PRIVATE": PRIVATE_COVERAGE, "NO_INSURANCE": SELF_PAY}, OTHER_PAYER
    )
    return F.when(ownership == "GOVERNMENT", government_category).otherwise(
        ownership_category
    )


def plan_code(
    payer_name: Column | str, plan_codes: Mapping[str, str] = PLAN_CODES
) -> Column:
    """Look up the insurer's plan number, defaulting to 0000."""
    return recode(payer_name, plan_codes, NO_PLAN)


def coverage_type(plan_type: Column | str) -> Column:
    """Map a plan type to its coverage type, defaulting to ``-``."""
    return recode(plan_type, COVERAGE_TYPES, "-")


def reported_coverage_type(category: Column, coverage: Column) -> Column:
    """Override the billed coverage type with ``NO_COVERAGE`` for uninsured payer categories."""
    return F.when(category.isin(*UNINSURED_CATEGORIES), NO_COVERAGE).otherwise(coverage)


def reported_plan(coverage: Column, plan: Column) -> Column:
    """Override the plan number with ``NO_PLAN`` for coverage types known not to have one."""
    return F.when(coverage.isin(*COVERAGE_TYPES_WITHOUT_PLAN), NO_PLAN).otherwise(plan)


def is_delivery(procedure_code: Column) -> Column:
    """Return whether a source procedure code represents a delivery."""
    return procedure_code.isin(*DELIVERY_GROUPS)


def delivery_group(procedure_code: Column) -> Column:
    """Aggregate procedure codes to the DRG of the highest-precedence delivery, or null if there is none."""
    precedence = F.array_position(string_array(DELIVERY_GROUPS), procedure_code)
    return F.get(
        string_array(DELIVERY_GROUPS.values()), F.max(precedence).cast("int") - 1
    )


def major_category(group: Column) -> Column:
    """Return the major diagnostic category of a delivery DRG, or null for any other group."""
    return F.when(group.isin(*DELIVERY_GROUPS.values()), CHILDBIRTH_CATEGORY)


def delivery_group_category(group: Column) -> Column:
    """Return the category used in summary tables: the DRG for deliveries, otherwise an empty string."""
    return F.when(group.isin(*DELIVERY_GROUPS.values()), group).otherwise("")
