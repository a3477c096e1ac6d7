"""Prune the extracts to the columns and rows that an abstract needs, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import KeyBloomFilter
from wardbook.plans.encounters import ENCOUNTER_KEY, filter_encounters
from wardbook.plans.options import AbstractOptions
from wardbook.plans.patients import PATIENT_KEY, select_cohort_patients
from wardbook.session import run_concurrently
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.files import reads_csv
from wardbook.sources.schemas import REPORTED_COLUMNS, LINE_TABLES
from wardbook.sources.scratch import materialize

# Columns needed in addition to the reported ones, to order rows, select a cohort or supplement an abstract.
_WORKING_COLUMNS = {
    "patients": ["death_date", "drivers", "passport", "marital"],
    "procedure_lines": ["line_no", "patient_id", "description"],
    "claim_lines": ["line_no"],
    "coverages": ["line_no"],
    "observations": ["obs_time"],
    "hospitals": ["line_no", "hospital_name", "facility_id"],
    "diagnosis_map": ["line_no", "source_code", "icd_code"],
}


def open_abstract_tables(
    spark: SparkSession, source: Source, *extra_tables: str
) -> Extracts:
    """Open the tables that every abstract reads, plus ``extra_tables``, parsing each CSV file only once.

    CSV-backed tables are pruned to the columns that an abstract uses and materialized concurrently.
    """
    tables = open_extracts(spark, source)
    table_names = [*(REPORTED_COLUMNS | _WORKING_COLUMNS), *extra_tables]

    def materialize_if_csv(name: str) -> DataFrame:
        table = tables.table(name)
        columns = [*REPORTED_COLUMNS.get(name, ()), *_WORKING_COLUMNS.get(name, ())]
        return (
            materialize(table.select(columns or F.col("*")))
            if reads_csv(table)
            else table
        )

    return tables.replacing(
        **dict(
            zip(table_names, run_concurrently(spark, materialize_if_csv, table_names))
        )
    )


def prefilter_tables(tables: Extracts, options: AbstractOptions) -> Extracts:
    """Prefilter encounters, claims, procedures and observations by ``options``, using Bloom filters.

    Rows are filtered at scan time, so a skewed encounter's rows stay distributed across all tasks.
    False positives are dropped later because they have no match in the abstract's joins.
    """
    encounters = filter_encounters(
        tables.encounters, options.encounter_class, options.years
    )
    if options.cohort:
        encounters = KeyBloomFilter(
            select_cohort_patients(tables, options.cohort), PATIENT_KEY
        )(encounters)
    encounter_filter = KeyBloomFilter(encounters, ENCOUNTER_KEY)

    def load_table(name: str) -> DataFrame:
        return (
            encounter_filter(tables.table(name))
            if name in LINE_TABLES
            else tables.table(name)
        )

    return Extracts(load_table).replacing(encounters=encounters)
