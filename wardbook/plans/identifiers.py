"""The numbers of a released file: gapless record numbers, and patient numbers that hide the SSN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.operators.numbering import with_row_numbers, with_running_distinct_count
from wardbook.operators.sizing import materialize_if_large
from wardbook.plans.diagnoses import ABSTRACT_KEY
from wardbook.plans.patients import PATIENT_KEY, encode_patients
from wardbook.sources.extracts import Source, open_extracts

# Record and patient numbers start at base + 1, so that they fill the full field width.
DATA_ID_BASE = 1_000_000_000
PATIENT_NUMBER_BASE = 100_000_000_000

RECORD_ORDER = [PATIENT_KEY, "start_text", *ABSTRACT_KEY]


def with_record_numbers(abstracts: DataFrame) -> DataFrame:
    """Sort abstract rows by ``RECORD_ORDER`` and add ``counter`` and ``data_id``."""
    return with_row_numbers(abstracts, RECORD_ORDER, "counter").withColumn(
        "data_id", F.col("counter") + DATA_ID_BASE
    )


def assign_patient_numbers(
    patients: DataFrame, visits: DataFrame, stable: bool = False
) -> DataFrame:
    """Filter encoded patients to those present in ``visits`` and add ``pat_id``.

    The discharge file defines ``pat_id`` as the running distinct count of SSNs. A patient's rows are
    contiguous and share one SSN, so the count runs over patients instead of the much larger file. Under
    this definition, a registration with a repeated SSN reuses the preceding patient's number; with
    ``stable`` it gets the number of that SSN's first registration instead.
    """
    patients_with_visits = materialize_if_large(
        patients.join(visits.select(PATIENT_KEY).distinct(), PATIENT_KEY, "left_semi")
    )
    if stable:
        return with_stable_patient_numbers(patients_with_visits)
    numbered_patients = with_running_distinct_count(
        patients_with_visits, "ssn", [PATIENT_KEY], "pat_id"
    )
    return numbered_patients.withColumn("pat_id", F.col("pat_id") + PATIENT_NUMBER_BASE)


def with_stable_patient_numbers(patients: DataFrame) -> DataFrame:
    """Add one gapless ``pat_id`` per SSN, and ``sharing``, the count of patients with that SSN."""
    ssn_lookup = patients.groupBy("ssn").agg(
        F.min(PATIENT_KEY).alias("first_patient"), F.count("*").alias("sharing")
    )
    ssn_lookup = with_row_numbers(ssn_lookup, ["first_patient"], "place").select(
        "ssn", (F.col("place") + PATIENT_NUMBER_BASE).alias("pat_id"), "sharing"
    )
    return join_dimension(patients, ssn_lookup, "ssn", "inner", spread_by=PATIENT_KEY)


def stable_patient_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return a patient number for each patient. Patients share a number if and only if they share an SSN."""
    patients = encode_patients(open_extracts(spark, source).patients)
    return with_stable_patient_numbers(patients).select(
        PATIENT_KEY, "ssn", "pat_id", "sharing"
    )
