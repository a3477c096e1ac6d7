"""Assign a diagnosis-related group (DRG) to every discharge, including non-deliveries.

The official grouper needs reference tables that the extracts lack: the diagnosis-to-group mapping,
operating-room procedures and complication lists. This simplified grouper uses the same structure and
DRG numbers but classifies by body system: each discharge gets the residual ("other ...") medical or
surgical DRG of its major diagnostic category (MDC). It is suitable for test data and approximate case
mix, and must never be used for payment. Its version label distinguishes it from the official grouper.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import product
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.codes import major_category, recode
from wardbook.functions.dates import age_in_years
from wardbook.functions.literals import string_array
from wardbook.plans.diagnoses import ABSTRACT_KEY, mapped_diagnoses
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.sources.extracts import Extracts

GROUPER_VERSION = "WB01"
GROUP_FIELDS = ("msdrg", "mdc", "cat_code", "sev_code", "grouper")

# MDC by ICD-10 code range. Each key starts a range that ends just before the next key.
CATEGORY_FROM_CODE = {
    "A00": "18",
    "C00": "03",
    "C15": "06",
    "C22": "07",
    "C26": "06",
    "C30": "03",
    "C33": "04",
    "C40": "08",
    "C43": "09",
    "C45": "17",
    "C50": "09",
    "C51": "13",
    "C60": "12",
    "C64": "11",
    "C69": "02",
    "C70": "01",
    "C73": "10",
    "C76": "17",
    "D10": "03",
    "D12": "06",
    "D14": "04",
    "D16": "08",
    "D17": "09",
    "D25": "13",
    "D29": "12",
    "D30": "11",
    "D31": "02",
    "D32": "01",
    "D34": "10",
    "D36": "17",
    "D50": "16",
    "E00": "10",
    "F00": "19",
    "F10": "20",
    "F20": "19",
    "G00": "01",
    "H00": "02",
    "H60": "03",
    "I00": "05",
    "I60": "01",
    "I70": "05",
    "J00": "03",
    "J09": "04",
    "K00": "03",
    "K20": "06",
    "K70": "07",
    "K90": "06",
    "L00": "09",
    "M00": "08",
    "N00": "11",
    "N40": "12",
    "N60": "09",
    "N70": "13",
    "O00": "14",
    "P00": "15",
    "Q00": "01",
    "Q10": "02",
    "Q16": "03",
    "Q20": "05",
    "Q30": "04",
    "Q35": "03",
    "Q39": "06",
    "Q44": "07",
    "Q50": "13",
    "Q53": "12",
    "Q56": "11",
    "Q65": "08",
    "Q80": "09",
    "Q85": "23",
    "R00": "05",
    "R04": "04",
    "R10": "06",
    "R20": "09",
    "R25": "01",
    "R30": "11",
    "R40": "01",
    "R50": "23",
    "S00": "21",
    "U00": "04",
    "V00": "00",
    "Z00": "23",
}

# (medical, surgical) DRGs per MDC, each ordered by tier: major complication, lesser complication, none.
RESIDUAL_GROUPS = {
    "01": ("091 092 093", "040 041 042"),
    "02": ("124 125 125", "115 115 115"),
    "03": ("154 155 156", "143 144 145"),
    "04": ("205 206 206", "166 167 168"),
    "05": ("314 315 316", "264 264 264"),
    "06": ("393 394 395", "356 357 358"),
    "07": ("441 442 443", "423 424 425"),
    "08": ("564 565 566", "515 516 517"),
    "09": ("606 607 607", "579 580 581"),
    "10": ("643 644 645", "628 629 630"),
    "11": ("698 699 700", "673 674 675"),
    "12": ("729 729 730", "717 717 718"),
    "13": ("760 760 761", "749 749 750"),
    "14": ("831 832 833", "817 818 819"),
    "15": ("793 794 794", "981 982 983"),
    "16": ("814 815 816", "802 803 804"),
    "17": ("843 844 845", "829 829 830"),
    "18": ("867 868 869", "853 854 855"),
    "19": ("887 887 887", "876 876 876"),
    "20": ("896 897 897", "981 982 983"),
    "21": ("922 923 923", "907 908 909"),
    "23": ("947 948 948", "939 940 941"),
}
UNGROUPABLE = "00"
UNGROUPABLE_GROUPS = "999 999 999"

# Delivery DRGs in the same tier order, keyed by the procedure-derived DRG, and the keys that are surgical.
DELIVERY_FAMILIES = {"768": "768 768 768", "788": "786 787 788", "807": "805 806 807"}
SURGICAL_DELIVERIES = ("768", "788")

# The excluded sex for each sex-specific MDC, and the valid age ranges for the pregnancy and newborn MDCs.
EXCLUDED_SEX = {"12": "F", "13": "M", "14": "M"}
POSSIBLE_AGES = {"14": (9, 64), "15": (0, 0)}

# A procedure is classified as surgical if its description matches this pattern.
SURGERY_PATTERN = "amputation|bypass|drainage|excision|fusion|repair|replacement|resection|surgery|transplant|\\w+ectomy"

# Minimum number of additional body systems in a row's diagnoses for a major or a lesser complication.
MAJOR_COMPLICATION_SYSTEMS = 4
COMPLICATION_SYSTEMS = 2


def body_system(icd_code: Column) -> Column:
    """Return the MDC of a diagnosis code, or ``00`` for an external cause or a malformed code."""
    # Build a lookup array for prefixes A00-Z99. A letter in the third position sorts after 9 and is clamped to it.
    range_starts = list(CATEGORY_FROM_CODE)
    categories = list(CATEGORY_FROM_CODE.values())
    prefixes = map("".join, product(ascii_uppercase, digits, digits))
    category_lookup = string_array(
        categories[bisect_right(range_starts, prefix) - 1] for prefix in prefixes
    )
    letter, tens, units = (
        F.ascii(F.substring(icd_code, pos, 1)) - ord(base_char)
        for pos, base_char in enumerate("A00", 1)
    )
    index = 100 * letter + 10 * tens + F.least(units, F.lit(9))
    return F.when(
        icd_code.rlike(r"\A[A-Z]\d\w"), F.get(category_lookup, index)
    ).otherwise(UNGROUPABLE)


def conflicts_with_sex(category: Column, sex: Column) -> Column:
    """Return whether the MDC is invalid for the patient's sex, or null if undetermined."""
    return recode(category, EXCLUDED_SEX) == sex


def conflicts_with_age(category: Column, age: Column) -> Column:
    """Return whether the MDC is invalid for the patient's age in years, or null if undetermined."""
    return F.coalesce(
        *(
            F.when(category == mdc, ~age.between(*age_range))
            for mdc, age_range in POSSIBLE_AGES.items()
        )
    )


def with_surgery(visits: DataFrame, procedure_lines: DataFrame) -> DataFrame:
    """Add ``operated``: true if the encounter has a surgical procedure, otherwise null."""
    surgeries = procedure_lines.where(
        F.col("description").rlike(rf"(?i)\b({SURGERY_PATTERN})\b")
    )
    return visits.join(
        surgeries.select(ENCOUNTER_KEY).distinct().withColumn("operated", F.lit(True)),
        ENCOUNTER_KEY,
        "left",
    )


def with_full_grouping(abstracts: DataFrame, extracts: Extracts) -> DataFrame:
    """Populate ``GROUP_FIELDS``. Requires patient columns, ``diag_p``, ``operated`` and the delivery ``msdrg``.

    Complications are derived from the distinct body systems across all of a row's claim lines, so line order
    and duplicates have no effect. ``cat_code`` is M (medical), S (surgical) or X (ungroupable). ``sev_code`` is 1
    if a major complication determined the DRG, 2 if a lesser one did, and otherwise 0. A row whose MDC
    conflicts with the patient's demographics is ungroupable, and ``conflict`` is set to ``sex`` or ``age``.
    """
    diagnoses = mapped_diagnoses(extracts.claim_lines, extracts.diagnosis_map)
    body_systems = diagnoses.groupBy(*ABSTRACT_KEY).agg(
        F.collect_set(body_system(F.col("icd_code"))).alias("systems")
    )
    delivery_drg = F.col("msdrg")
    mdc = F.col("mdc")
    cat_code = F.col("cat_code")
    conflict = F.when(conflicts_with_sex(mdc, F.col("sex")), "sex")
    conflict = conflict.when(
        conflicts_with_age(mdc, age_in_years("born", "start_day")), "age"
    )
    is_surgical = F.coalesce(delivery_drg.isin(*SURGICAL_DELIVERIES), "operated")
    residual_families = {
        category + drg_type: drgs
        for category, families in RESIDUAL_GROUPS.items()
        for drg_type, drgs in zip("MS", families)
    }
    family_key = F.when(
        mdc != UNGROUPABLE, F.coalesce(delivery_drg, F.concat(mdc, cat_code))
    )
    family_drgs = F.split(
        recode(family_key, residual_families | DELIVERY_FAMILIES, UNGROUPABLE_GROUPS),
        " ",
    )
    other_system_count = F.size(
        F.array_except("systems", F.array(mdc, F.lit(UNGROUPABLE)))
    )
    tier = (
        F.when(other_system_count >= MAJOR_COMPLICATION_SYSTEMS, 1)
        .when(other_system_count >= COMPLICATION_SYSTEMS, 2)
        .otherwise(3)
    )
    drg = F.element_at("groups", F.col("tier"))
    severity = (
        F.when(drg != F.element_at("groups", 3), F.col("tier"))
        .otherwise(0)
        .cast("string")
    )
    return (
        abstracts.join(body_systems, ABSTRACT_KEY, "left")
        .withColumn(
            "mdc",
            F.coalesce(major_category(delivery_drg), body_system(F.col("diag_p"))),
        )
        .withColumn("conflict", conflict)
        .withColumn(
            "mdc", F.when(F.col("conflict").isNull(), mdc).otherwise(UNGROUPABLE)
        )
        .withColumn(
            "cat_code",
            F.when(mdc == UNGROUPABLE, "X").when(is_surgical, "S").otherwise("M"),
        )
        .withColumns({"groups": family_drgs, "tier": tier})
        .withColumns(
            {"msdrg": drg, "sev_code": severity, "grouper": F.lit(GROUPER_VERSION)}
        )
        .drop("operated", "systems", "groups", "tier")
    )
