"""Supplemental fields that a standard abstract leaves empty: additional races, homelessness and external causes.

No values are randomly sampled here. A field stays empty if it can't be derived from the source records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.codes import RACE_CODES, recode
from wardbook.layouts import EXTERNAL_CAUSE_SLOTS
from wardbook.operators.joins import join_dimension
from wardbook.operators.slots import collect_slot_arrays
from wardbook.plans.diagnoses import ABSTRACT_KEY, mapped_diagnoses
from wardbook.plans.linkage import link_registrations
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Extracts

RACE_FLAGS = {
    "race_aman": "R1",
    "race_asian": "R2",
    "race_black": "R3",
    "race_nhpi": "R4",
    "race_white": "R5",
    "race_other": "R9",
}

# Maps a single race code to its normalized group. Hispanic ethnicity takes precedence over any race.
RACE_GROUPS = {"R5": "1", "R3": "2", "R2": "4", "R1": "5", "R4": "6", "R9": "8"}
HISPANIC_GROUP = "3"
MULTIRACIAL_GROUP = "7"
UNKNOWN_RACE_GROUP = "0"

ADDITIONAL_RACE_FIELDS = ("race2", "race3", "race4", "race5")
PATIENT_SUPPLEMENT_FIELDS = (
    *ADDITIONAL_RACE_FIELDS,
    *RACE_FLAGS,
    "race_grp",
    "homeless",
)

# Address terms that registration staff enter for homeless patients, and the state's placeholder zip code for them.
NO_HOME = r"(?i)\b(homeless|no fixed (abode|address)|transient|unhoused)\b"
HOMELESS_ZIP = "ZZZZZ"


def homeless_indicator(zip_code: Column) -> Column:
    """Return Y if the address, city, county or zip code indicates homelessness, else U for a null address, else N."""
    is_homeless = F.concat_ws(" ", "address", "city", "county").rlike(NO_HOME) | (
        zip_code == HOMELESS_ZIP
    )
    return F.when(is_homeless, "Y").when(F.col("address").isNull(), "U").otherwise("N")


def build_patient_supplements(patients: DataFrame) -> DataFrame:
    """Return the ``PATIENT_SUPPLEMENT_FIELDS`` for each patient.

    Races are collected from all of a person's linked registrations. Matching is case-insensitive and
    accepts single values or delimited lists.
    """
    linked_patients = patients.join(link_registrations(patients), PATIENT_KEY)
    race_names = linked_patients.select(
        "person_id", F.explode(F.split(F.lower("race"), "[,;/]")).alias("name")
    )
    races_by_person = race_names.groupBy("person_id").agg(
        F.collect_set(recode(F.trim("name"), RACE_CODES)).alias("races")
    )
    linked_patients = join_dimension(
        linked_patients, races_by_person, "person_id", spread_by=PATIENT_KEY
    )

    known_races = F.when(F.size("races") > 0, F.sort_array("races"))
    additional_races = F.array_except(known_races, F.array(recode("race", RACE_CODES)))
    race_group = (
        F.when(F.lower(F.trim("ethnicity")) == "hispanic", HISPANIC_GROUP)
        .when(F.size("races") > 1, MULTIRACIAL_GROUP)
        .otherwise(recode(F.get("races", 0), RACE_GROUPS, UNKNOWN_RACE_GROUP))
    )
    return linked_patients.select(
        PATIENT_KEY,
        *(
            F.get(additional_races, index).alias(name)
            for index, name in enumerate(ADDITIONAL_RACE_FIELDS)
        ),
        *(
            F.array_contains(known_races, code).cast("int").cast("string").alias(name)
            for name, code in RACE_FLAGS.items()
        ),
        race_group.alias("race_grp"),
        homeless_indicator(F.col("zip")).alias("homeless"),
    )


def with_external_causes(rows: DataFrame, tables: Extracts) -> DataFrame:
    """Add each row's first twelve distinct external causes (ICD-10 V00 to Y99), from all its claim lines.

    The discharge file reads them from the ``causes`` array, and the submission from ``external_causes``.
    """
    cause_lines = mapped_diagnoses(tables.claim_lines, tables.diagnosis_map).where(
        F.col("icd_code").rlike(r"\A[V-Y]\d")
    )
    deduplicated_df = cause_lines.groupBy(*ABSTRACT_KEY, "icd_code").agg(
        F.min("line_no").alias("line_no"), F.min_by("poa", "line_no").alias("poa")
    )
    causes = collect_slot_arrays(
        deduplicated_df,
        ABSTRACT_KEY,
        ["line_no"],
        EXTERNAL_CAUSE_SLOTS,
        causes=F.struct("icd_code", "poa"),
    )
    fixed_width_expr = "transform(causes, it -> rpad(replace(it.icd_code, '.'), 7) || rpad(coalesce(it.poa, ''), 1))"
    return rows.join(causes, ABSTRACT_KEY, "left").withColumn(
        "external_causes", F.array_join(F.expr(fixed_width_expr), "")
    )
