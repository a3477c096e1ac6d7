"""Patient demographic and county codes, ages at each encounter, and study cohort selection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import ethnicity_code, is_delivery, race_code
from wardbook.functions.dates import age_band, age_in_days, age_in_years, format_mdy
from wardbook.functions.parsing import valid_date
from wardbook.functions.text import (
    bare_ssn,
    normalize_county_name,
    patient_zip,
    record_number,
)
from wardbook.operators.joins import join_dimension
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
)
from wardbook.plans.options import END_OF_RECORDS, INPATIENT, Cohort
from wardbook.sources.extracts import Extracts, Source, open_extracts

PATIENT_KEY = "patient_id"

# County codes for out-of-state or unknown addresses, and for addresses marked as invalid.
UNKNOWN_COUNTY, INVALID_COUNTY = "00", "-"

AGE_FIELDS = (
    "agdyadm",
    "agdydsch",
    "agyradm",
    "agyrdsch",
    "agecatadm",
    "agecatdsch",
    "agecatdsch10",
)


def encode_patients(patients: DataFrame) -> DataFrame:
    """Return patients with parsed dates (``born``, ``died``) and state reporting codes alongside the raw values."""
    return patients.select(
        PATIENT_KEY,
        valid_date("birth_date").alias("born"),
        valid_date("death_date").alias("died"),
        F.col("gender").alias("sex"),
        "ethnicity",
        ethnicity_code("ethnicity").alias("ethncty"),
        "race",
        race_code("race").alias("race1"),
        "marital",
        bare_ssn("ssn").alias("ssn"),
        record_number("ssn").alias("abstrec"),
        "address",
        "city",
        "state_name",
        "county",
        patient_zip("zip").alias("patzip"),
    )


def with_county_code(patients: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``patcnty``, the gazetteer's code for the patient's county."""
    counties = gazetteer.groupBy(F.col("county").alias("county_name")).agg(
        F.min("county_code").alias("patcnty")
    )
    normalized_df = patients.withColumn("county_name", normalize_county_name("county"))
    joined_df = join_dimension(
        normalized_df, counties, "county_name", spread_by=PATIENT_KEY
    )
    lookup_code = F.coalesce("patcnty", F.lit(UNKNOWN_COUNTY))
    county_code = F.when(F.col("county_name") == "Invalid", INVALID_COUNTY).otherwise(
        lookup_code
    )
    return joined_df.withColumn("patcnty", county_code).drop("county_name")


def with_identity_fields(rows: DataFrame, country: str) -> DataFrame:
    """Add the derived and constant identity fields. Apply this last to avoid shuffling redundant columns."""
    birth_date = format_mdy("born")
    return rows.withColumns(
        {
            "bthdate": birth_date,
            "dob_raw": birth_date,
            "rln": F.col("ssn"),
            "country": F.lit(country),
        }
    )


def join_patients(visits: DataFrame, tables: Extracts, how: str = "inner") -> DataFrame:
    """Join the ``encode_patients`` columns; by default, drop encounters with no matching patient."""
    return join_encounter_dimension(
        visits, tables, encode_patients(tables.patients), PATIENT_KEY, how
    )


def with_ages(visits: DataFrame) -> DataFrame:
    """Add the ``AGE_FIELDS`` to encounters that already include the patient's date of birth."""
    ages_df = visits.withColumns(
        {
            "agdyadm": age_in_days("born", "start_day"),
            "agdydsch": age_in_days("born", "stop_day"),
            "agyradm": age_in_years("born", "start_day"),
            "agyrdsch": age_in_years("born", "stop_day"),
        }
    )
    return ages_df.withColumns(
        {
            "agecatadm": age_band(F.col("agyradm"), 5),
            "agecatdsch": age_band(F.col("agyrdsch"), 5),
            "agecatdsch10": age_band(F.col("agyrdsch"), 10),
        }
    )


def select_cohort_patients(tables: Extracts, cohort: Cohort) -> DataFrame:
    """Filter the patients table to ``cohort``, and add ``age`` and ``is_mother``."""
    patients = tables.patients
    for column, filter_value in (
        ("gender", cohort.gender),
        ("state_name", cohort.state),
        ("city", cohort.city),
    ):
        if filter_value is not None:
            patients = patients.where(F.col(column) == filter_value)
    patients = patients.withColumn(
        "age", age_in_years(valid_date("birth_date"), F.lit(cohort.as_of))
    )
    patients = patients.where(F.col("age").isNotNull())
    if cohort.ages is not None:
        patients = patients.where(
            F.col("age").between(cohort.ages.first, cohort.ages.last)
        )
    mothers = (
        tables.procedure_lines.where(is_delivery(F.col("code")))
        .select(PATIENT_KEY)
        .distinct()
    )
    flagged_df = patients.join(
        mothers.withColumn("is_mother", F.lit(True)),
        PATIENT_KEY,
        "inner" if cohort.mothers_only else "left",
    )
    return flagged_df.fillna({"is_mother": False})


def patient_demographics(
    spark: SparkSession, source: Source, country: str = "US"
) -> DataFrame:
    """Return each patient's demographic, identity and address fields as reported in an abstract."""
    tables = open_extracts(spark, source)
    patients = with_county_code(encode_patients(tables.patients), tables.gazetteer)
    identity_columns = (
        "bthdate",
        "dob_raw",
        "sex",
        "ethncty",
        "race1",
        "ssn",
        "rln",
        "abstrec",
    )
    address_columns = ("address", "city", "state_name", "patcnty", "patzip", "country")
    return with_identity_fields(patients, country).select(
        PATIENT_KEY, *identity_columns, *address_columns
    )


def encounter_ages(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return ages and age bands at admission and discharge for each encounter with a matching patient."""
    tables = open_extracts(spark, source)
    visits = join_patients(
        distinct_encounters(tables.encounters, encounter_class), tables
    )
    return with_ages(visits).select(ENCOUNTER_KEY, PATIENT_KEY, *AGE_FIELDS)


def patient_cohort(
    spark: SparkSession,
    source: Source,
    gender: str | None = "F",
    ages: str | None = "15-50",
    place: str | None = "California",
    as_of: date = END_OF_RECORDS,
) -> DataFrame:
    """Select a study cohort by gender, age on ``as_of`` and location, and flag the mothers.

    ``ages`` is ``first-last`` and ``place`` is ``state`` or ``city,state``; pass None to disable a filter.
    Patients without a valid date of birth are excluded. A mother is a patient with a delivery on any procedure line.
    """
    patients = select_cohort_patients(
        open_extracts(spark, source), Cohort.parse(gender, ages, place, as_of=as_of)
    )
    return patients.select(PATIENT_KEY, "age", "city", "is_mother")
